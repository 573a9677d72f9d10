"""Career table: one row per player from the rolling table, in a single aggregation.

Every column is an algebraic or max_by aggregate, so Spark combines partial results on the
map side; a player on a large share of the rows costs one partial row per task, not one
task for all of that player's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import COURT_COLUMNS, MATCH_STATS, PROFILE_STATS, ROLLED_STATS, SURFACES, UNKNOWN_PLAYER, r4
from courtside.operators.sequence import windowed
from courtside.sources import schemas


def latest_non_null(c: str, position: str = "seq") -> Column:
    """Value of ``c`` on the last row (by ``position``) where it is not NULL."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(position)))


def surface_rate(s: str) -> Column:
    """Win share over rows whose surface is exactly ``s``; NULL if there are none."""
    return r4(F.avg(F.when(F.col("surface") == F.lit(s), F.col("won_match"))))


def career_columns(position: str = "seq") -> dict[str, Column]:
    """The aggregates of the career table by name, in table order (player_name excluded)."""
    wins = F.sum("won_match").cast("long")
    matches = F.count(F.lit(1))
    rate = r4(wins / matches)
    cols = {
        "career_start": F.min("match_date"),
        "career_end": F.max("match_date"),
        "total_matches": matches,
        "total_wins": wins,
        "career_win_rate": rate,
        "highest_ranking": F.min("player_rank"),
        "avg_win_rate": rate,
    }
    cols.update({f"latest_rolling_{s}": latest_non_null(f"rolling_{s}", position) for s in ROLLED_STATS})
    cols.update({f"career_avg_player_{s}": r4(F.avg(f"player_{s}")) for s in MATCH_STATS})
    cols["career_avg_rolling_win_rate"] = r4(F.avg("rolling_win_rate"))
    cols.update({
        f"career_avg_rolling_win_rate_{s.lower()}": r4(F.avg(f"rolling_win_rate_{s.lower()}")) for s in SURFACES
    })
    cols.update({f"{s.lower()}_win_rate": surface_rate(s) for s in SURFACES})
    for s in ("ace", "df"):
        cols[f"latest_rolling_avg_{s}"] = r4(latest_non_null(f"rolling_{s}", position))
        cols[f"avg_{s}"] = r4(F.avg(f"player_{s}"))
    return cols


# Career columns that need no time order: dates, counts, rates and means.
BASIC_COLUMNS = (
    "career_start", "career_end", "total_matches", "total_wins", "career_win_rate", "highest_ranking",
    "avg_win_rate",
) + tuple(f"career_avg_player_{s}" for s in MATCH_STATS) + tuple(f"{s.lower()}_win_rate" for s in SURFACES) + (
    "avg_ace", "avg_df",
)


def career_basics(rows: DataFrame) -> DataFrame:
    """The order-free career columns straight from player rows: one partial aggregation,
    no numbering and no windows."""
    cols = career_columns()
    return rows.groupBy("player_name").agg(*[cols[n].alias(n) for n in BASIC_COLUMNS])


def career_stats(rolling: DataFrame, position: str = "seq") -> DataFrame:
    """Career table of every player (no minimum number of matches)."""
    out = rolling.groupBy("player_name").agg(*[c.alias(n) for n, c in career_columns(position).items()])
    return out.select(*[f.name for f in schemas.CAREER.fields])


def min_matches_filter(career: DataFrame, min_matches: int) -> DataFrame:
    """Keep players with at least ``min_matches`` rows (a HAVING on the aggregate)."""
    return career.filter(F.col("total_matches") >= F.lit(min_matches))


def drop_incomplete(rolling: DataFrame, subset: Sequence[str] = ("rolling_win_rate",)) -> DataFrame:
    """Optionally drop rolling rows with a NULL in any of ``subset``."""
    return rolling.dropna(subset=list(subset))


def rank_column(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... globally by ``order``.  A table that fits one chunk is ranked
    by one window; a larger one by the distributed numbering, never in one task."""
    return windowed(df, [], order, name, 0, {})


def career_leaderboard(career: DataFrame) -> DataFrame:
    """Careers ranked by number of matches, most first, ties by name in binary order."""
    slim = career.select("player_name", "total_matches", "total_wins", "career_win_rate")
    return rank_column(slim, [F.col("total_matches").desc(), F.col("player_name").asc()], "rank")


def career_profile(career: DataFrame) -> DataFrame:
    """Career columns renamed to the 19 statistics of the stored player table."""
    cols = [F.col("player_name").alias("name")]
    cols += [F.col(f"career_avg_player_{s}").alias(base) for s, base, _ in PROFILE_STATS]
    cols += [F.col(f"latest_rolling_{s}").alias(rel) for s, _, rel in PROFILE_STATS]
    cols += [F.col("avg_win_rate").alias("overall_wr")]
    cols += [F.col(f"{s.lower()}_win_rate").alias(c) for s, c in COURT_COLUMNS]
    return career.select(*cols)


def missing_summary(table: DataFrame) -> DataFrame:
    """Null count and share per column that has any, most incomplete first.

    One aggregation counts every column; the counts are then unpivoted.  ``rank`` orders
    by missing share descending, ties by column name.
    """
    cols = table.columns
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    stack = F.expr(
        "stack({n}, {pairs}) as (column, missing_count)".format(
            n=len(cols), pairs=", ".join(f"'{c}', _m{i}" for i, c in enumerate(cols))
        )
    )
    long = counts.select("_rows", stack).filter(F.col("missing_count") > 0)
    long = long.select(
        "column", "missing_count",
        (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias("missing_percent"),
    )
    w = Window.orderBy(F.col("missing_percent").desc(), F.col("column").asc())
    # One row per column of the input: a bounded table, ranked in one task.
    return long.withColumn("rank", F.row_number().over(w).cast("long"))


def opponent_averages(matches: DataFrame) -> DataFrame:
    """Per player, the mean of each serve statistic of the other side of their matches."""
    sides = [
        F.struct(F.col(f"{me}_name").alias("player_name"), *[F.col(f"{other}_{s}").alias(s) for s in MATCH_STATS])
        for me, other in (("winner", "loser"), ("loser", "winner"))
    ]
    rows = matches.select(F.inline(F.array(*sides)))
    return rows.groupBy("player_name").agg(*[r4(F.avg(s)).alias(f"career_avg_opponent_{s}") for s in MATCH_STATS])


def distinct_players(rows: DataFrame) -> DataFrame:
    """Distinct player names with the number of player rows carrying each."""
    return rows.groupBy("player_name").agg(F.count(F.lit(1)).alias("matches"))


def head_to_head(rows: DataFrame) -> DataFrame:
    """Per ordered pair (player, opponent): matches played against each other and won.

    A partial aggregation on the pair, so a frequently met pair costs one partial row per
    task; both orders of a pair appear, and the two rows' wins sum to their matches.
    Matches between two unnamed players are left out: nobody knows who met.
    """
    unnamed = (F.col("player_name") == UNKNOWN_PLAYER) & (F.col("opponent_name") == UNKNOWN_PLAYER)
    return rows.filter(~unnamed).groupBy("player_name", "opponent_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("won_match").cast("long").alias("wins"),
        F.min("match_date").alias("first_met"),
        F.max("match_date").alias("last_met"),
    )
