"""Per-player match histories: two rows per match, time order and rolling form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.functions.columns import MATCH_STATS, ROLLED_STATS, SURFACES, strip_ws
from courtside.operators.sequence import windowed

PLAYER_MATCH_COLUMNS = (
    "tourney_id", "match_num", "match_date", "surface", "player_name", "opponent_name",
    "player_rank", "opponent_rank", "won_match", "match_result",
) + tuple(f"player_{s}" for s in MATCH_STATS)

ROLLING_COLUMNS = (
    ("rolling_win_rate",)
    + tuple(f"rolling_win_rate_{s.lower()}" for s in SURFACES)
    + tuple(f"rolling_{s}" for s in ROLLED_STATS)
)


def time_order() -> list[Column]:
    """Order of one player's rows: date (missing last), the win before the loss of the
    same date, then tournament id and match number.  Only exact copies tie."""
    return [
        F.col("match_date").asc_nulls_last(),
        F.col("won_match").desc(),
        F.col("tourney_id").asc(),
        F.col("match_num").asc(),
    ]


def player_matches(matches: DataFrame) -> DataFrame:
    """Show every match once from the winner's side and once from the loser's.

    One scan produces both rows.  Only the columns that a job asks for are read and cleaned.
    """
    both = matches.select("*", F.explode(F.array(F.lit(1), F.lit(0))).alias("won_match"))
    won = F.col("won_match") == 1

    def own(c: str) -> Column:
        return F.when(won, F.col(f"winner_{c}")).otherwise(F.col(f"loser_{c}"))

    def other(c: str) -> Column:
        return F.when(won, F.col(f"loser_{c}")).otherwise(F.col(f"winner_{c}"))

    return both.select(
        "tourney_id", "match_num", "match_date", "surface",
        own("name").alias("player_name"), other("name").alias("opponent_name"),
        own("rank").alias("player_rank"), other("rank").alias("opponent_rank"),
        "won_match", F.when(won, "W").otherwise("L").alias("match_result"),
        *[own(s).alias(f"player_{s}") for s in MATCH_STATS],
    )


def number_player_rows(rows: DataFrame, name: str = "seq") -> DataFrame:
    """Number each player's rows 1, 2, ... in time order."""
    return windowed(rows, ["player_name"], time_order(), name, 0, {})


def rolling_columns(window: int) -> dict:
    """Rolling means over each row and the ``window - 1`` rows before it of the player:
    win rate, win rate on each surface among those rows (other surfaces still take a
    place) and the seven serve statistics.  Means skip NULL and are NULL when nothing is
    left."""
    if window < 1:
        raise ValueError("window must be at least 1")

    def mean(c: Column):
        return lambda w: F.avg(c).over(w.rowsBetween(-(window - 1), 0))

    def rate(c: Column):
        """The same mean of whole numbers, as the difference of two exact running totals: a row then costs
        the same for any window."""

        def over(w: WindowSpec) -> Column:
            now, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (0, -window))
            total, number = (f(c).over(now) - F.coalesce(f(c).over(before), F.lit(0)) for f in (F.sum, F.count))
            return F.try_divide(total, number)

        return over

    cols = {"rolling_win_rate": rate(F.col("won_match"))}
    for s in SURFACES:
        cols[f"rolling_win_rate_{s.lower()}"] = rate(
            F.when(F.col("surface") == F.lit(s), F.col("won_match"))
        )
    for s in ROLLED_STATS:
        cols[f"rolling_{s}"] = mean(F.col(f"player_{s}"))
    return cols


def rolling_form(rows: DataFrame, window: int = 20, position: str = "seq") -> DataFrame:
    """Player rows with their time-order position and rolling form, in one window pass
    (hot players split into bounded chunks)."""
    return windowed(rows, ["player_name"], time_order(), position, window - 1, rolling_columns(window))


def rolling_table(matches: DataFrame, window: int = 20) -> DataFrame:
    """Player rows of the cleaned matches with their position ``seq`` and rolling form."""
    return rolling_form(player_matches(matches), window)


def normalised_surface(c: Column) -> Column:
    """Surface trimmed of white space and title-cased ('clay ' is Clay)."""
    return F.initcap(strip_ws(c))


def rolling_surface_partitioned(rows: DataFrame, window: int = 20) -> DataFrame:
    """Win rate over the player's last ``window`` matches on the row's own surface.

    Only the column of the row's surface is set; rows of any other surface get NULL in
    all four.  Player rows are numbered a second time within (player, surface).
    """
    norm = normalised_surface(F.col("surface"))
    known = rows.withColumn("_surface", norm).filter(F.col("_surface").isin(*SURFACES))
    other = rows.filter(~F.coalesce(norm.isin(*SURFACES), F.lit(False)))
    rated = windowed(
        known, ["player_name", "_surface"], time_order(), "_sseq", window - 1,
        {"_rate": lambda w: F.avg("won_match").over(w.rowsBetween(-(window - 1), 0))},
    )
    names = [f"rolling_win_rate_{s.lower()}" for s in SURFACES]
    rated = rated.select(
        *rows.columns,
        *[F.when(F.col("_surface") == F.lit(s), F.col("_rate")).alias(n) for s, n in zip(SURFACES, names)],
    )
    other = other.select(*rows.columns, *[F.lit(None).cast("double").alias(n) for n in names])
    return rated.unionByName(other)


def surface_form_leaderboard(rows: DataFrame, window: int = 20, min_matches: int = 10) -> DataFrame:
    """Players ranked per surface by their win rate over their last ``window`` matches on it.

    Players with fewer than ``min_matches`` matches on a surface are left out.  Equal rates go by
    more matches there, then by name.
    """
    known = rows.withColumn("surface", normalised_surface(F.col("surface"))).filter(F.col("surface").isin(*SURFACES))
    rated = windowed(
        known, ["player_name", "surface"], time_order(), "_sseq", window - 1,
        {"_rate": lambda w: F.avg("won_match").over(w.rowsBetween(-(window - 1), 0))},
    )
    current = rated.groupBy("surface", "player_name").agg(
        F.max_by("_rate", "_sseq").alias("current_win_rate"),
        F.count(F.lit(1)).alias("surface_matches"),
        F.max("match_date").alias("last_match"),
    ).filter(F.col("surface_matches") >= min_matches)
    best = [F.desc("current_win_rate"), F.desc("surface_matches"), F.asc("player_name")]
    return windowed(current, ["surface"], best, "rank", 0, {}).select(
        "surface", "rank", "player_name", "current_win_rate", "surface_matches", "last_match"
    )


def pre_match_form(rows: DataFrame, window: int = 20, position: str = "seq") -> DataFrame:
    """Form over the up to ``window`` rows just before each row, excluding the row itself."""

    def frame(w):
        return w.rowsBetween(-window, -1)

    return windowed(
        rows, ["player_name"], time_order(), position, window,
        {
            "prior_matches": lambda w: F.count(F.lit(1)).over(frame(w)),
            "prior_win_rate": lambda w: F.avg("won_match").over(frame(w)),
            "prior_ace": lambda w: F.avg("player_ace").over(frame(w)),
            "prior_1st_serve_won": lambda w: F.avg("player_1st_serve_won").over(frame(w)),
        },
    )
