"""Scores read into sets, players compared with all others, and donors named by their row."""

from pyspark.sql import functions as F

from courtside.operators import records
from courtside.operators.spread import spread
from courtside.plans import features, roster

MATCHES = "winner_name string, loser_name string, score string, best_of int"


def test_odd_scores(spark):
    # Made up: unfinished, unreadable and missing scores.
    rows = [
        ("A", "B", "6-4 6-7(5) 13-12(3)", 3), ("A", "B", " 6-3   2-1 RET ", 3), ("B", "A", "W/O", 3), ("B", "A", None, 3),
        ("B", "A", "  ", 3), ("B", "A", "6-4 ?", 3), ("B", "A", "RET", None), ("A", "B", "7-5 6-5", 1), ("A", "B", "6-0 6-0", 0),
    ]
    scored = records.read_scores(spark.createDataFrame(rows, MATCHES))
    assert [r["readable"] for r in scored.collect()] == [True, True, True, False, False, False, True, True, True]
    found = {r["player_name"]: tuple(r)[1:] for r in records.score_records(scored).collect()}
    # matches, then sets, games, tie-breaks and deciders played and won, then retirements
    assert found == {"A": (5, 7, 6, 95, 58, 2, 1, 2, 2, 1), "B": (5, 7, 1, 95, 37, 2, 1, 2, 0, 1)}
    assert records.score_records(scored.limit(0)).count() == 0


def test_comparison_ranks_among_all_players(spark, small):
    found = roster.player_comparison(spark, small).toPandas()
    assert len(found) == 20 * len(found[["player_a", "player_b"]].drop_duplicates()) > 0
    assert (found.player_a < found.player_b).all()
    players = roster.refreshed_roster(spark, small).toPandas().sort_values("id").drop_duplicates("name", keep="last").set_index("name")
    for r in found.sample(200, random_state=1).itertuples():
        known = players[r.statistic].astype(float).round(4).dropna()
        for name, value, share in ((r.player_a, r.a_value, r.a_percentile), (r.player_b, r.b_value, r.b_percentile)):
            if name not in known:
                assert value != value and share != share
            else:
                assert abs(value - known[name]) < 1e-9
                assert abs(share - 100 * (known < known[name]).mean()) < 1e-9


def test_slow_steps_use_every_core_on_small_tables(spark):
    dealt = spread(spark.range(1_000)).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) >= spark.sparkContext.defaultParallelism


def test_a_large_player_lookup_is_joined_without_broadcast(spark, small):
    matches = features.attach_player_stats(spark, small)
    expected = sorted(map(str, matches.collect()))
    spark.conf.set("courtside.broadcast.maxBytes", "1")
    try:
        assert sorted(map(str, features.attach_player_stats(spark, small).collect())) == expected
    finally:
        spark.conf.unset("courtside.broadcast.maxBytes")


def test_a_player_who_met_everyone_adds_few_rows(spark):
    met = spark.createDataFrame([r for i in range(1, 201) for r in ((0, i, 1, 1), (i, 0, 1, 0))], "player long, opponent long, matches long, wins long")
    pairs = spark.createDataFrame([(i, 0, i) for i in range(1, 201)], "pair long, a long, b long")
    assert records.opponents_of_fewer(pairs, met).count() == 200
