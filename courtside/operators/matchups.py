"""Matchup features: each match as player A versus player B, with A-minus-B differences.

Both players are looked up by exact name in the stored player table (one row per name,
the highest id winning).  The lookup side has one row per name, so the join never
multiplies matches; it is broadcast when its measured size allows, and otherwise a
sort-merge join whose skewed keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import (
    COURT_COLUMNS,
    DIFF_SOURCES,
    FEATURES,
    match_id,
    tag_hash,
)
from courtside.operators.players import PLAYER_COLUMNS, dedupe_players
from courtside.operators.sequence import conf_int

BROADCAST_BYTES_CONF = "courtside.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

FLIP_TAG = "flip6"
IDENTITY_COLUMNS = (
    "match_id", "surface", "tourney_date", "player_a_name", "player_b_name",
    "winner_name", "loser_name", "winner_id", "loser_id", "target",
)
MATCHUP_COLUMNS = IDENTITY_COLUMNS + FEATURES


def matchup_identity(matches: DataFrame, *carried: str) -> DataFrame:
    """Identifying columns of each match row, and any others asked for."""
    return matches.select(
        match_id(F.col("tourney_id"), F.col("match_num")).alias("match_id"),
        "surface",
        F.col("match_date").alias("tourney_date"),
        "winner_name", "loser_name", "winner_id", "loser_id", *carried,
    )


def a_is_winner(mid: Column, tag: str = FLIP_TAG) -> Column:
    """Reproducible fair coin per match: A is the winner when h(tag, match_id) mod 100 < 50."""
    return F.pmod(tag_hash(tag, mid), F.lit(100)) < F.lit(50)


def orient(identity: DataFrame, tag: str = FLIP_TAG) -> DataFrame:
    """Add player A and B names and target (1 when A won)."""
    flip = a_is_winner(F.col("match_id"), tag)
    return identity.withColumns(
        {
            "player_a_name": F.when(flip, F.col("winner_name")).otherwise(F.col("loser_name")),
            "player_b_name": F.when(flip, F.col("loser_name")).otherwise(F.col("winner_name")),
            "target": F.when(flip, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        }
    )


def players_by_name(players: DataFrame) -> DataFrame:
    """One player row per exact name (highest id), prepared as the lookup side."""
    return dedupe_players(players)


def _side(lookup: DataFrame, prefix: str) -> DataFrame:
    return lookup.select(*[F.col(c).alias(f"{prefix}{c}") for c in PLAYER_COLUMNS])


def _lookup_bytes(lookup: DataFrame) -> int:
    """Size of the lookup rows in memory: eight bytes a column, and the names."""
    row = F.lit(8 * len(PLAYER_COLUMNS)) + F.coalesce(F.octet_length("name"), F.lit(0))
    return lookup.agg(F.sum(row)).first()[0] or 0


def attach_players(rows: DataFrame, lookup: DataFrame, left: str, right: str) -> DataFrame:
    """Left-join the player row of name column ``left`` (prefix ``a_``) and ``right`` (``b_``)."""
    small = _lookup_bytes(lookup) <= conf_int(rows, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES)
    a, b = _side(lookup, "a_"), _side(lookup, "b_")
    if small:
        a, b = F.broadcast(a), F.broadcast(b)
    out = rows.join(a, rows[left] == a["a_name"], "left")
    return out.join(b, out[right] == b["b_name"], "left")


def stat_differences() -> list[Column]:
    """A minus B for the 17 stored statistics; a NULL operand counts as 0."""
    return [
        (F.coalesce(F.col(f"a_{c}").cast("double"), F.lit(0.0))
         - F.coalesce(F.col(f"b_{c}").cast("double"), F.lit(0.0))).alias(f"diff_{c}")
        for c in DIFF_SOURCES
    ]


def surface_difference(surface: Column) -> Column:
    """A minus B win rate on the title-cased (not trimmed) surface; 0 for any other."""
    titled = F.initcap(surface)
    out = F.lit(0.0)
    for name, col in reversed(COURT_COLUMNS):
        out = F.when(
            titled == F.lit(name),
            F.coalesce(F.col(f"a_{col}"), F.lit(0.0)) - F.coalesce(F.col(f"b_{col}"), F.lit(0.0)),
        ).otherwise(out)
    return out.alias("diff_surface_wr")


def with_lookups(matches: DataFrame, players: DataFrame, *carried: str) -> DataFrame:
    """Oriented match rows with both players' rows attached (NULL when absent)."""
    oriented = orient(matchup_identity(matches, *carried))
    return attach_players(oriented, players_by_name(players), "player_a_name", "player_b_name")


def build_matchups(matches: DataFrame, players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matchups, skipped): kept matches with 18 features and a label, and the matches
    dropped because a player is not in the table (with their match ids)."""
    joined = with_lookups(matches, players)
    kept = F.col("a_id").isNotNull() & F.col("b_id").isNotNull()
    matchups = joined.filter(kept).select(
        *IDENTITY_COLUMNS, *stat_differences(), surface_difference(F.col("surface"))
    )
    skipped = joined.filter(~kept).select(
        "match_id", "winner_name", "loser_name",
        F.col("a_id").isNull().alias("a_missing"), F.col("b_id").isNull().alias("b_missing"),
    )
    return matchups, skipped


def attach_player_ids(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Per match row: roster ids of winner and loser (NULL when absent) and whether both exist."""
    ident = matchup_identity(matches)
    joined = attach_players(ident, players_by_name(players), "winner_name", "loser_name")
    return joined.select(
        "match_id", "winner_name", "loser_name",
        F.col("a_id").alias("winner_roster_id"), F.col("b_id").alias("loser_roster_id"),
        (F.col("a_id").isNotNull() & F.col("b_id").isNotNull()).alias("kept"),
    )


def class_balance(matchups: DataFrame, label: str = "target") -> DataFrame:
    """Rows per label and the positive-class weight (negatives / positives).

    The per-label counts are one row per class; the weight is a window over those rows.
    """
    counts = matchups.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    everything = Window.partitionBy()
    neg = F.sum(F.when(F.col(label) == 0, F.col("row_count"))).over(everything)
    pos = F.sum(F.when(F.col(label) == 1, F.col("row_count"))).over(everything)
    weight = F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos.cast("double"))
    return counts.select(F.col(label).cast("int").alias(label), "row_count", weight.alias("pos_weight"))
