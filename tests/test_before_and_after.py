"""Pre-match features, season holdout, ratings, audits and name matching against plain versions of them."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtside.operators import audit
from courtside.operators.career import opponent_averages
from courtside.operators.names import reconcile
from courtside.operators.split import folds_of_all, latest_seasons
from courtside.operators.strength import player_strength
from courtside.plans import matches, roster
from courtside.sources.storage import materialize


@pytest.fixture(scope="module")
def cleaned(spark, small):
    return materialize(matches.load_clean_matches(spark, small))


def swapped(matches):
    """The same matches with winner and loser exchanged."""
    other = {"winner": "loser", "loser": "winner"}
    names = {c: c.split("_", 1) for c in matches.columns}
    return matches.select(*[F.col(f"{other[n[0]]}_{n[1]}" if n[0] in other else c).alias(c) for c, n in names.items()])


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_latest_seasons_and_folds(spark):
    assert latest_seasons({2001: 80, 2002: 12, 2003: 5, 2004: 3}) == 2002
    assert latest_seasons({2001: 80, 2002: 10, 2003: 10}) == 2003
    rows = spark.createDataFrame([(f"m{i}", i % 3 == 0) for i in range(100)], "match_id string, up boolean").select("match_id", F.col("up").cast("int").alias("target"))
    sizes = Counter((r["target"], r["fold"]) for r in folds_of_all(rows).collect())
    assert sum(sizes.values()) == 100 and len(sizes) == 20
    assert all(max(s) - min(s) <= 1 for s in ([n for (t, _), n in sizes.items() if t == k] for k in (0, 1)))


def test_strengths_balance_results(cleaned):
    rated = {r["player_id"]: r for r in player_strength(cleaned).collect()}
    s = {i: (r["rating"] - 1500) * math.log(10) / 400 for i, r in rated.items()}
    results = [(r["winner_id"], r["loser_id"]) for r in cleaned.collect() if r["winner_id"] != r["loser_id"]]
    expected = Counter()
    for a, b in results:
        chance = 1 / (1 + math.exp(s[b] - s[a]))
        expected[a] += chance
        expected[b] += 1 - chance
    assert set(rated) == set(expected)
    assert max(abs(r["wins"] - expected[i] - s[i]) for i, r in rated.items()) < 1e-3
    assert sum(s.values()) == pytest.approx(0, abs=1e-3)
    assert player_strength(cleaned.limit(0)).count() == 0


def test_audit_sets_aside_what_it_does_not_accept(cleaned):
    checked = audit.with_faults(cleaned)
    counts = audit.fault_counts(checked).agg(F.sum("rows_read"), F.sum("accepted_rows")).first()
    assert counts[0] == cleaned.count() and counts[0] - counts[1] == checked.filter(F.size("faults") > 0).count() > 0
    distinct = cleaned.select("tourney_id", "match_num").distinct().count()
    assert checked.filter(F.array_contains("faults", "repeated")).count() == cleaned.count() - distinct


def test_identities_add_up(spark):
    rows = [(1, "Ann"), (1, "Ann"), (1, "ann"), (2, "Ann"), (3, "Unknown Player"), (4, "B"), (4, "A")]
    found = {r["player_id"]: tuple(r)[1:] for r in audit.career_identities(spark.createDataFrame(rows, "player_id long, player_name string")).collect()}
    assert found == {1: ("Ann", 3, 1, 1, 1), 2: ("Ann", 1, 0, 2, 1), 3: (None, 1, 1, 0, 0), 4: ("A", 2, 1, 0, 0)}


def test_opponent_averages_ignore_who_won(cleaned):
    a, b = opponent_averages(cleaned), opponent_averages(swapped(cleaned))
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 and a.count() > 0


def test_names_alike(spark):
    used = [("ana  ROSÉ", 1, 0), (" Ana Rosé", 0, 1), ("Ana Rose", 1, 0), ("Bo Li", 1, 0), ("bo li", 1, 0), ("bo li", 0, 1), (" ", 1, 0), (None, 0, 1)]
    stored = [("Ana Rosé",), ("Ana Rosé",), ("Bo Li",), ("BO LI",)]
    found = reconcile(spark.createDataFrame(used, "name string, match_uses int, request_uses int"), spark.createDataFrame(stored, "name string"))
    assert {tuple(r) for r in found.collect()} == {
        ("ana  ROSÉ", 1, 0, 1, "Ana Rosé"), (" Ana Rosé", 0, 1, 1, "Ana Rosé"), ("Ana Rose", 1, 0, 0, None), ("bo li", 1, 1, 2, None)
    }


def test_rebuilt_player_table_replaces_the_last(spark, small):
    first = roster.refresh_player_table(spark, small).collect()
    again = roster.refresh_player_table(spark, small)
    assert sorted(first) == sorted(again.collect()) and again.filter("overall_wr is not null").count() > 0
