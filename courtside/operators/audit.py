"""Checks of the match files: rows that later jobs would count twice, misplace or skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import SURFACES, UNKNOWN_PLAYER

FAULTS = ("repeated", "misfiled", "undated", "unnamed", "unknown_surface")


def with_faults(matches: DataFrame) -> DataFrame:
    """Cleaned matches plus ``faults``, the names of all that is wrong with each row.

    Repeated is every row beyond the first of a match; misfiled one whose event year is not that of its
    file; the surface must be written exactly as the career table expects it.
    """
    copies = Window.partitionBy("tourney_id", "match_num").orderBy("source_file")
    file_year = F.regexp_extract("source_file", r"(.{4})\.csv$", 1)
    found = {
        "repeated": F.row_number().over(copies) > 1,
        "misfiled": ~F.substring("tourney_id", 1, 4).eqNullSafe(file_year),
        "undated": F.col("match_date").isNull(),
        "unnamed": (F.col("winner_name") == UNKNOWN_PLAYER) | (F.col("loser_name") == UNKNOWN_PLAYER),
        "unknown_surface": ~F.coalesce(F.col("surface").isin(*SURFACES), F.lit(False)),
    }
    return matches.withColumn("faults", F.array_compact(F.array(*[F.when(found[f], F.lit(f)) for f in FAULTS])))


def fault_counts(checked: DataFrame) -> DataFrame:
    """Per source file: rows read, rows with each fault, and rows without any."""
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(F.array_contains("faults", f)).alias(f"{f}_rows") for f in FAULTS],
        F.count_if(F.size("faults") == 0).alias("accepted_rows"),
    )


def career_identities(rows: DataFrame) -> DataFrame:
    """Where telling players apart by name mixes people or splits one person's matches.

    ``rows`` have a ``player_id`` and ``player_name`` for each side of each match.  Per id: its matches, the
    name most of them have, its matches under other names, and the matches of others under that name.
    """
    pairs = rows.groupBy("player_id", "player_name").agg(F.count(F.lit(1)).alias("own"))
    named = F.when(F.col("player_name") != UNKNOWN_PLAYER, F.struct((-F.col("own")).alias("fewest"), "player_name"))
    ids = pairs.groupBy("player_id").agg(F.sum("own").alias("matches"), F.min(named)["player_name"].alias("main_name"))
    by_name = pairs.groupBy(F.col("player_name").alias("main_name")).agg(F.sum("own").alias("under_name"), F.count("player_id").alias("ids"))
    main = pairs.select("player_id", F.col("player_name").alias("main_name"), "own")
    found = ids.join(by_name, "main_name", "left").join(main, ["player_id", "main_name"], "left")
    own, known = F.coalesce("own", F.lit(0)), F.col("main_name").isNotNull()
    return found.select(
        "player_id", "main_name", "matches", (F.col("matches") - own).alias("missing_matches"),
        F.when(known, F.col("under_name") - own).otherwise(0).alias("foreign_matches"),
        F.when(known, F.col("ids") - 1).otherwise(0).alias("foreign_players"),
    )
