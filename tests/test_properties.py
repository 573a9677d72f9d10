"""Properties that must hold whatever the data: counts, symmetry, partitioning, skew splits."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from data_folders import folder
from courtside.functions.columns import tag_hash
from courtside.operators.career import career_stats
from courtside.operators.history import player_matches, rolling_form
from courtside.operators.matchups import players_by_name, attach_players, orient, matchup_identity, stat_differences
from courtside.operators.sequence import number_rows, over_chunks, windowed
from courtside.operators.split import stratified_folds, stratified_split
from courtside.plans.features import matchups_as_stored
from courtside.plans.matches import load_clean_matches
from courtside.plans.roster import roster
from courtside.sources.storage import materialize


def skewed(spark, n=3000, seed=7):
    """Made-up rows where one key holds a third of all rows, with repeated order keys."""
    rnd = random.Random(seed)
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randrange(50)}", rnd.randrange(40), float(rnd.randrange(10)))
            for i in range(n)]
    return spark.createDataFrame(rows, "key string, t long, x double")


def test_number_rows_matches_row_number(spark):
    df = skewed(spark).withColumn("uid", F.monotonically_increasing_id())
    got = number_rows(df, ["key"], [F.col("t").asc(), F.col("uid").asc()], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("t", "uid")))
    assert sorted(map(tuple, got.select("uid", "pos").collect())) == sorted(map(tuple, want.select("uid", "pos").collect()))


def test_global_numbering_has_no_gaps(spark):
    got = number_rows(skewed(spark), [], [F.col("t").desc()], "pos").select("pos").collect()
    assert sorted(r.pos for r in got) == list(range(1, 3001))


def test_chunked_window_equals_one_partition(spark):
    df = skewed(spark).withColumn("uid", F.monotonically_increasing_id())
    df = number_rows(df, ["key"], [F.col("t").asc(), F.col("uid").asc()], "pos")
    cols = {"m": lambda w: F.avg("x").over(w.rowsBetween(-4, 0)),
            "p": lambda w: F.sum("x").over(w.rowsBetween(-5, -1))}
    chunked = over_chunks(df, ["key"], "pos", 5, cols, chunk_rows=7)
    plain = df.select("*", F.avg("x").over(Window.partitionBy("key").orderBy("pos").rowsBetween(-4, 0)).alias("m"),
                      F.sum("x").over(Window.partitionBy("key").orderBy("pos").rowsBetween(-5, -1)).alias("p"))
    a = sorted(map(tuple, chunked.select("uid", "m", "p").collect()))
    b = sorted(map(tuple, plain.select("uid", "m", "p").collect()))
    assert a == b and len(a) == 3000


def test_hot_groups_split_gives_the_same_windows(spark):
    df = skewed(spark).withColumn("uid", F.monotonically_increasing_id())
    order = [F.col("t").asc(), F.col("uid").asc()]
    cols = {"m": lambda w: F.avg("x").over(w.rowsBetween(-4, 0))}
    split = windowed(df, ["key"], order, "pos", 4, cols, chunk_rows=50)
    direct = windowed(df, ["key"], order, "pos", 4, cols, chunk_rows=10**9)
    a = sorted(map(tuple, split.select("uid", "pos", "m").collect()))
    b = sorted(map(tuple, direct.select("uid", "pos", "m").collect()))
    assert a == b and len(a) == 3000


def test_career_the_same_when_every_player_is_hot(spark):
    m = load_clean_matches(spark, folder("sf0.001"))
    normal = career_stats(rolling_form(player_matches(m), 20))
    spark.conf.set("courtside.window.chunkRows", "25")
    try:
        chunked = career_stats(rolling_form(player_matches(m), 20))
        rows = sorted(map(tuple, chunked.collect()))
    finally:
        spark.conf.unset("courtside.window.chunkRows")
    assert rows == sorted(map(tuple, normal.collect()))


def test_two_rows_per_match_and_wins_equal_losses(spark):
    m = load_clean_matches(spark, folder("sf0.001"))
    rows = player_matches(m)
    assert rows.count() == 2 * m.count()
    won = rows.groupBy("won_match").count().collect()
    assert len({r["count"] for r in won}) == 1


def test_rates_in_unit_interval_and_repartition_invariant(spark):
    m = load_clean_matches(spark, folder("sf0.001"))
    base = career_stats(rolling_form(player_matches(m), 20))
    again = career_stats(rolling_form(player_matches(m.repartition(13, "score")), 20))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))
    bad = base.filter((F.col("career_win_rate") < 0) | (F.col("career_win_rate") > 1)).count()
    assert bad == 0


def test_swapping_players_negates_differences(spark):
    data = folder("sf0.001")
    lookup = players_by_name(roster(spark, data))
    joined = attach_players(orient(matchup_identity(load_clean_matches(spark, data))), lookup,
                            "player_a_name", "player_b_name")
    swapped = joined.select("match_id", *[F.col(c).alias(c.replace("a_", "@").replace("b_", "a_").replace("@", "b_"))
                                          for c in joined.columns if c.startswith(("a_", "b_"))])
    fwd = sorted(map(tuple, joined.select("match_id", *stat_differences()).collect()))
    back = sorted(map(tuple, swapped.select("match_id", *[(-c) for c in stat_differences()]).collect()))
    # back holds minus the differences of the swapped pairs, so it must equal fwd row for row.
    assert len(fwd) == len(back) == joined.count()
    assert fwd == back


def test_folds_partition_training_rows(spark):
    split = stratified_split(matchups_as_stored(spark, folder("sf0.001")))
    folds = stratified_folds(split)
    assert folds.count() == split.filter(~F.col("is_test")).count()
    sizes = folds.groupBy("target", "fold").count().collect()
    for t in (0, 1):
        counts = [r["count"] for r in sizes if r.target == t]
        assert len(counts) == 10 and max(counts) - min(counts) <= 1


def test_a_class_is_ranked_by_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("concat('m', id) as match_id", "cast(id % 2 as int) as target")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = materialize(stratified_split(rows))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()) < 5_000
    order = Window.partitionBy("target").orderBy(tag_hash("split6", F.col("match_id")), "match_id")
    assert split.withColumn("rank", F.row_number().over(order)).filter("rank != _class_rank").count() == 0
    assert split.filter("is_test").count() == 2_000
