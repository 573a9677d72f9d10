"""The stored player table: building it from the register, lookups and keyed updates.

Players are matched by exact name, as the prediction service looks them up.  Names are not
unique; wherever one row per name is needed, the row with the highest id wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import PLAYER_STAT_COLUMNS, nan_to_null, strip_ws
from courtside.operators.career import career_profile
from courtside.operators.sequence import windowed
from courtside.sources import schemas

PLAYER_COLUMNS = tuple(f.name for f in schemas.PLAYER_TABLE.fields)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, a missing part taken as empty, then
    stripped of white space at both ends only (inner spaces stay)."""
    return strip_ws(F.concat_ws(" ", F.coalesce(first, F.lit("")), F.coalesce(last, F.lit(""))))


def with_full_name(register: DataFrame, out: str = "full_name") -> DataFrame:
    return register.withColumn(out, full_name(F.col("name_first"), F.col("name_last")))


def drop_nameless(named: DataFrame, column: str = "full_name") -> DataFrame:
    """Drop persons whose full name is empty."""
    return named.filter(F.length(F.col(column)) > 0)


def hand_flag(hand: Column) -> Column:
    """1 for a right-handed player ('R' exactly), 0 otherwise, NULL included."""
    return F.when(hand == F.lit("R"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def median_height(register: DataFrame) -> DataFrame:
    """Exact median of the known heights (NULL and NaN left out) and their count.

    ``median`` is exact and interpolates between the two middle values; its buffer holds
    one entry per distinct height, which stays small.
    """
    h = nan_to_null(F.col("height"))
    return register.agg(F.median(h).alias("median_height"), F.count(h).alias("known_heights"))


def fill_height(register: DataFrame, median: float | None) -> DataFrame:
    """Known heights cut to whole centimetres; unknown ones the (uncut) median."""
    h = nan_to_null(F.col("height"))
    return register.withColumn(
        "height", F.coalesce(F.floor(h).cast("double"), F.lit(median).cast("double"))
    )


def register_median(register: DataFrame) -> float | None:
    """The median height as one number (a single aggregate brought to the Spark driver)."""
    return median_height(register).first()["median_height"]


def build_players(register: DataFrame) -> DataFrame:
    """Fresh player table rows from the register, statistics empty.

    The median height is taken over the whole register before nameless rows are dropped.
    Ids number the remaining rows 1, 2, ... in ascending ``player_id`` order.
    """
    filled = fill_height(register, register_median(register))
    named = drop_nameless(with_full_name(filled, "name"), "name")
    numbered = windowed(named, [], [F.col("player_id").asc()], "id", 0, {})
    return numbered.select(
        "id", "name", hand_flag(F.col("hand")).alias("hand"), "height",
        *[F.lit(None).cast("double").alias(c) for c in PLAYER_STAT_COLUMNS],
    )


def clean_player_table(players: DataFrame) -> DataFrame:
    """The player table with NaN statistics read as NULL, in stored column order."""
    return players.select(
        *[nan_to_null(F.col(c)).alias(c) if c not in ("id", "name", "hand") else F.col(c) for c in PLAYER_COLUMNS]
    )


def dedupe_players(players: DataFrame) -> DataFrame:
    """One row per name: the row with the highest id (a partial max_by aggregate)."""
    picked = players.groupBy("name").agg(F.max_by(F.struct(*PLAYER_COLUMNS), F.col("id")).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in PLAYER_COLUMNS])


def lookup_players(players: DataFrame, names: DataFrame, name_col: str = "asked_name") -> DataFrame:
    """Every (asked name, player row) pair whose names are exactly equal."""
    asked = names.select(F.col(name_col).alias("asked_name")).filter(F.col("asked_name").isNotNull()).distinct()
    return asked.join(players, asked["asked_name"] == players["name"], "inner").select(
        "asked_name", *[players[c] for c in PLAYER_COLUMNS]
    )


def list_players(players: DataFrame) -> DataFrame:
    """Every stored name numbered by binary order, duplicates kept."""
    return windowed(players.select("name"), [], [F.col("name").asc()], "position", 0, {}).select("position", "name")


def update_player_stats(players: DataFrame, career: DataFrame) -> DataFrame:
    """Overwrite the 19 statistics of every player whose name matches a career row.

    Matched rows take the career values even where those are NULL; unmatched rows keep
    theirs; career players without a stored row add nothing.  Career names are unique,
    so the left join never multiplies rows.
    """
    profile = career_profile(career).withColumnRenamed("name", "_career_name")
    prof = profile.select("_career_name", *[F.col(c).alias(f"_new_{c}") for c in PLAYER_STAT_COLUMNS])
    joined = players.join(prof, players["name"] == prof["_career_name"], "left")
    matched = F.col("_career_name").isNotNull()
    return joined.select(
        "id", "name", "hand", "height",
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PLAYER_STAT_COLUMNS],
    )


def count_stage(df: DataFrame, stage: str) -> DataFrame:
    """A one-row (stage, row_count) table, computed by an aggregation on the executors."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
