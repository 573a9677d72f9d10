"""Hand-worked cases: small tables built here, with the results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators import clean, matchups, metrics, players
from courtside.operators.career import career_stats
from courtside.operators.history import rolling_form, rolling_surface_partitioned
from courtside.sources import schemas

D = dt.date


def player_rows(spark, rows):
    """One player's rows: (match_num, surface, won, aces)."""
    data = [
        ("T", n, D(2020, 1, 1) + dt.timedelta(days=n), s, "P", "Q", None, None, w, "W" if w else "L", None, None, None, None, None, None,
         float(a) if a is not None else None, None)
        for n, s, w, a in rows
    ]
    schema = (
        "tourney_id string, match_num long, match_date date, surface string, player_name string, "
        "opponent_name string, player_rank double, opponent_rank double, won_match int, match_result string, "
        "player_1st_serve_in double, player_1st_serve_won double, player_2nd_serve_won double, "
        "player_serve_games double, player_bp_saved double, player_bp_faced double, player_ace double, player_df double"
    )
    return spark.createDataFrame(data, schema)


CASE = [(1, "Hard", 1, 10), (2, "Clay", 0, None), (3, "Clay", 1, 4), (4, "Hard", 0, None), (5, None, 1, None)]


def test_rolling_window_of_two(spark):
    rows = player_rows(spark, CASE)
    rolled = rolling_form(rows, window=2).orderBy("seq").collect()
    assert [r.rolling_win_rate for r in rolled] == [1.0, 0.5, 0.5, 0.5, 0.5]
    assert [r.rolling_ace for r in rolled] == [10.0, 10.0, 4.0, 4.0, None]
    assert [r.rolling_win_rate_hard for r in rolled] == [1.0, 1.0, None, 0.0, 0.0]
    part = {r.match_num: r.rolling_win_rate_hard for r in rolling_surface_partitioned(rows, 2).collect()}
    assert part == {1: 1.0, 2: None, 3: None, 4: 0.5, 5: None}


def test_career_of_the_worked_player(spark):
    c = career_stats(rolling_form(player_rows(spark, CASE), 2)).first()
    assert (c.total_matches, c.total_wins, c.career_win_rate) == (5, 3, 0.6)
    assert c.career_avg_player_ace == 7.0 and c.latest_rolling_ace == 4.0
    assert (c.hard_win_rate, c.clay_win_rate, c.grass_win_rate) == (0.5, 0.5, None)


def test_one_win_in_32_rounds_half_to_even(spark):
    rows = player_rows(spark, [(i, "Hard", 1 if i == 1 else 0, None) for i in range(1, 33)])
    assert career_stats(rolling_form(rows, 20)).first().career_win_rate == 0.0312


def test_dates(spark):
    df = spark.createDataFrame([("20200106",), ("20200106.0",), ("20200230",), ("",), (None,)], "tourney_date string")
    got = [r.match_date for r in clean.parse_match_date(clean.blank_to_null(df)).collect()]
    assert got == [D(2020, 1, 6), D(2020, 1, 6), None, None, None]
    iso = spark.createDataFrame([("2019-03-18",), ("2019-03-18 10:00:00",), ("18/03/2019",), (None,)], "date string")
    assert [r.match_date for r in clean.parse_match_date(iso).collect()] == [D(2019, 3, 18), D(2019, 3, 18), None, None]
    with pytest.raises(ValueError):
        clean.parse_match_date(spark.createDataFrame([("x",)], "other string"))


def test_surface_codes_and_text(spark):
    codes = spark.createDataFrame([(1,), (4,), (9,), (None,)], "surface int")
    assert [r.surface for r in clean.decode_surface(codes).collect()] == ["Hard", "Carpet", "Unknown", "Unknown"]
    text = spark.createDataFrame([(" Clay",), ("",), (None,)], "surface string")
    assert [r.surface for r in clean.decode_surface(text).collect()] == [" Clay", "Unknown", "Unknown"]


def test_names_hands_heights(spark):
    reg = spark.createDataFrame(
        [(1, None, "Solo", "R", 180.0), (2, None, None, "L", 185.0), (3, "A", " B ", None, float("nan")),
         (4, "Tab\t", "x", "U", None)],
        "player_id long, name_first string, name_last string, hand string, height double",
    )
    built = {r.id: r for r in players.build_players(reg).collect()}
    assert [built[i].name for i in sorted(built)] == ["Solo", "A  B", "Tab\t x"]
    assert [built[i].hand for i in sorted(built)] == [1, 0, 0]
    assert [built[i].height for i in sorted(built)] == [180.0, 182.5, 182.5]


def test_update_overwrites_with_null_and_keeps_namesakes(spark):
    roster = spark.createDataFrame(
        [(1, "Ann", 1, 170.0) + (1.0,) * 19, (2, "Ann", 0, 171.0) + (2.0,) * 19, (3, "Bob", 1, 180.0) + (3.0,) * 19],
        schemas.PLAYER_TABLE,
    )
    career = spark.createDataFrame([("Ann",)], "player_name string")
    for f in schemas.CAREER.fields[1:]:
        career = career.withColumn(f.name, F.lit(None).cast(f.dataType))
    career = career.withColumn("avg_win_rate", F.lit(0.75))
    out = {r.id: r for r in players.update_player_stats(roster, career).collect()}
    assert out[1].overall_wr == 0.75 and out[2].overall_wr == 0.75 and out[1].first_in is None
    assert out[3].first_in == 3.0 and len(out) == 3


def test_differences_count_null_as_zero_and_surface_rules(spark):
    roster = spark.createDataFrame(
        [(1, "A", 1, 180.0) + (None,) * 19, (2, "B", 0, 170.0) + (5.0,) * 19], schemas.PLAYER_TABLE
    )
    base = {f.name: None for f in schemas.CLEAN_MATCHES.fields}
    rows = []
    for i, s in enumerate(["clay", " Clay", None]):
        r = dict(base, tourney_id="T", match_num=i, surface=s, winner_name="A", loser_name="B", winner_id=1, loser_id=2)
        rows.append(tuple(r[f.name] for f in schemas.CLEAN_MATCHES.fields))
    m, skipped = matchups.build_matchups(spark.createDataFrame(rows, schemas.CLEAN_MATCHES), roster)
    got = {r.match_id: r for r in m.collect()}
    assert skipped.count() == 0
    for r in got.values():
        sign = 1 if r.player_a_name == "A" else -1
        assert r.diff_first_in == -5.0 * sign
    assert abs(got["T_0"].diff_surface_wr) == 5.0 and got["T_1"].diff_surface_wr == 0.0 and got["T_2"].diff_surface_wr == 0.0


def test_metrics_on_fixed_scores(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.2)], "target int, p double")
    df = df.withColumn("prediction", metrics.threshold(F.col("p")))
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.6)
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == pytest.approx(2 / 3)
    assert rep["0"].f1 == pytest.approx(0.5)
    assert metrics.roc_auc(df).first().auc == pytest.approx(0.5833, abs=1e-4)
    assert df.agg(metrics.log_loss(df)).first()[0] == pytest.approx(0.7808, abs=1e-4)
