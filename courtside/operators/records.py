"""Records of players beyond wins and losses: sets and games, common opponents, standing among all players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import PLAYER_STAT_COLUMNS, UNKNOWN_PLAYER, nan_to_null, r4
from courtside.sources.storage import materialize

RETIRED, WALKOVER = "RET", "W/O"
COUNTS = ("sets", "games", "tiebreaks", "deciders")
# Games of the winner and of the loser, then the loser's points in the tie-break; longer numbers are unreadable.
_SET = r"^(\d{1,9})-(\d{1,9})(\(\d{1,9}\))?$"
COMPARED = ("height", *PLAYER_STAT_COLUMNS)


def _tiebreak(s: Column) -> Column:
    high, low = F.greatest(s["won"], s["lost"]), F.least(s["won"], s["lost"])
    return ((high == 7) & (low == 6)) | ((high == 13) & (low == 12))


def _finished(s: Column) -> Column:
    high, low = F.greatest(s["won"], s["lost"]), F.least(s["won"], s["lost"])
    return ((high >= 6) & (high - low >= 2)) | _tiebreak(s)


def _won(s: Column) -> Column:
    return s["won"] > s["lost"]


def _games(sets: Column, own: str) -> Column:
    return F.aggregate(sets, F.lit(0).cast("long"), lambda total, s: total + s[own])


def read_scores(matches: DataFrame) -> DataFrame:
    """Add ``words`` of each score, its ``sets`` (games ``won`` and ``lost`` by the match winner) and whether it is ``readable``.

    A score is readable when it has words and all of them are sets, a retirement or a walkover.
    """
    words = F.filter(F.split(F.coalesce("score", F.lit("")), r"\s+"), lambda w: w != "")
    rows = matches.withColumn("words", words)
    known = F.forall("words", lambda w: w.rlike(_SET) | w.isin(RETIRED, WALKOVER))
    sets = F.transform(
        F.filter("words", lambda w: w.rlike(_SET)),
        lambda w: F.struct(*[F.regexp_extract(w, _SET, i).cast("long").alias(n) for i, n in ((1, "won"), (2, "lost"))]),
    )
    return rows.withColumn("sets", sets).withColumn("readable", (F.size("words") > 0) & known)


def score_records(scored: DataFrame) -> DataFrame:
    """Per player: sets, games, tie-breaks and deciding sets played and won, and matches given up.

    ``scored`` comes from :func:`read_scores`; unreadable scores and walkovers are left out.  An unfinished
    set counts in games only.  A match without ``best_of`` has no deciding set.
    """
    played = scored.filter("readable").filter(~F.array_contains("words", WALKOVER))
    played = played.withColumn("done", F.filter("sets", _finished))
    decider = F.filter(F.slice("done", F.greatest("best_of", F.lit(1)), F.lit(1)), lambda s: F.col("best_of") > 0)
    ties = F.filter("done", _tiebreak)
    totals = {"sets": F.size("done"), "games": _games(F.col("sets"), "won") + _games(F.col("sets"), "lost"), "tiebreaks": F.size(ties), "deciders": F.size(F.coalesce(decider, F.array()))}
    winner = {"sets": F.size(F.filter("done", _won)), "games": _games(F.col("sets"), "won"), "tiebreaks": F.size(F.filter(ties, _won)), "deciders": F.size(F.coalesce(F.filter(decider, _won), F.array()))}

    def side(name: str, won: dict[str, Column], retired: Column) -> Column:
        counts = [c.cast("long").alias(n) for k in COUNTS for c, n in ((totals[k], k), (won[k], f"{k}_won"))]
        return F.struct(F.col(name).alias("player_name"), *counts, retired.cast("long").alias("retirements"))

    loser = {k: totals[k] - winner[k] for k in COUNTS}
    sides = F.array(side("winner_name", winner, F.lit(0)), side("loser_name", loser, F.array_contains("words", RETIRED)))
    sums = [F.sum(n).alias(n) for k in COUNTS for n in (k, f"{k}_won")]
    return played.select(F.inline(sides)).groupBy("player_name").agg(F.count(F.lit(1)).alias("matches"), *sums, F.sum("retirements").alias("retirements"))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Unordered pairs of different names that were asked about, once each; ``player_a`` is the first in binary order."""
    named = requests.filter("p1 != p2 and p1 != '' and p2 != ''")
    return named.select(F.least("p1", "p2").alias("player_a"), F.greatest("p1", "p2").alias("player_b")).distinct()


def opponents_of_fewer(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Each ``pair`` with every opponent, and the record against them, of whichever player has met fewer.

    ``pairs`` have players ``a`` and ``b``; ``many`` is the one who has met more.  Pairs with a player who has no
    record are left out.
    """
    met = records.groupBy("player").agg(F.count(F.lit(1)).alias("met"))
    known = pairs.join(met.toDF("a", "a_met"), "a").join(met.toDF("b", "b_met"), "b")
    a_is_few = F.col("a_met") <= F.col("b_met")
    few, many = F.when(a_is_few, F.col("a")).otherwise(F.col("b")), F.when(a_is_few, F.col("b")).otherwise(F.col("a"))
    sided = known.select("pair", few.alias("few"), many.alias("many"), a_is_few.alias("a_is_few"))
    return sided.join(records.toDF("few", "opponent", "few_matches", "few_wins"), "few").drop("few")


def common_opponents(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """How both players of each pair did against the opponents that both have met.

    ``rows`` has one row per player and match.  The records are added up per player and opponent first, so a
    pair meets each opponent once, however many matches there were.  The opponents of the player who has met
    fewer are looked up among the other's, so one who has met nearly everyone adds no more rows to a pair.
    Players and pairs are numbered, which keeps these many rows short.
    """
    known = rows.filter((F.col("player_name") != F.col("opponent_name")) & ~F.array_contains(F.array("player_name", "opponent_name"), UNKNOWN_PLAYER))
    named = materialize(known.groupBy("player_name", "opponent_name").agg(F.count(F.lit(1)).alias("matches"), F.sum(F.col("won_match").cast("long")).alias("wins")))
    # Everyone met somebody, so every opponent is a player too.
    numbers = materialize(named.select("player_name").distinct().withColumn("number", F.monotonically_increasing_id()))
    records = named.join(numbers.toDF("player_name", "player"), "player_name").join(numbers.toDF("opponent_name", "opponent"), "opponent_name")
    records = materialize(records.select("player", "opponent", "matches", "wins"))
    pairs = materialize(pairs.withColumn("pair", F.monotonically_increasing_id()))
    numbered = pairs.join(numbers.toDF("player_a", "a"), "player_a").join(numbers.toDF("player_b", "b"), "player_b").select("pair", "a", "b")
    both = opponents_of_fewer(numbered, records).join(records.toDF("many", "opponent", "many_matches", "many_wins"), ["many", "opponent"])
    sides = {"a": ("few", "many"), "b": ("many", "few")}
    both = both.select("pair", *[
        F.when(F.col("a_is_few"), F.col(f"{own}_{c}")).otherwise(F.col(f"{other}_{c}")).alias(f"{s}_{c}")
        for s, (own, other) in sides.items() for c in ("matches", "wins")
    ])
    sums = [F.sum(f"{s}_{c}").alias(f"{s}_{c}") for s in "ab" for c in ("matches", "wins")]
    rates = [F.avg(F.col(f"{s}_wins") / F.col(f"{s}_matches")).alias(f"{s}_win_rate") for s in "ab"]
    met = both.groupBy("pair").agg(F.count(F.lit(1)).alias("common_opponents"), *sums, *rates)
    return pairs.join(met, "pair", "left").drop("pair").fillna(0, ["common_opponents", "a_matches", "a_wins", "b_matches", "b_wins"])


def compare_players(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Both values of every statistic for each pair of known players, and the share of players with lower ones.

    ``players`` has one row per name.  Values are rounded to four decimals and counted before they are ranked,
    so the ranking sees each value once and does not grow with the number of players.
    """
    entries = [F.struct(F.lit(c).alias("statistic"), r4(nan_to_null(F.col(c).cast("double"))).alias("value")) for c in COMPARED]
    long = players.select("name", F.inline(F.array(*entries)))
    counts = long.filter("value is not null").groupBy("statistic", "value").agg(F.count(F.lit(1)).alias("n"))
    each = Window.partitionBy("statistic")
    lower = F.coalesce(F.sum("n").over(each.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    standing = counts.select("statistic", "value", (F.lit(100.0) * lower / F.sum("n").over(each)).alias("percentile"))
    asked = pairs.select(F.explode(F.array("player_a", "player_b")).alias("name")).distinct()
    placed = long.join(asked, "name").join(standing, ["statistic", "value"], "left")
    sides = [placed.select(F.col("name").alias(f"player_{s}"), "statistic", F.col("value").alias(f"{s}_value"), F.col("percentile").alias(f"{s}_percentile")) for s in "ab"]
    both = pairs.join(sides[0], "player_a").join(sides[1], ["player_b", "statistic"])
    return both.select("player_a", "player_b", "statistic", "a_value", "b_value", "a_percentile", "b_percentile")
