"""Column expressions and the fixed names of the match data model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surface names used by the match files, in the order the career table lists them.
SURFACES = ("Hard", "Clay", "Grass", "Carpet")
# Integer surface codes of the lower-tier file layout.
SURFACE_CODES = {1: "Hard", 2: "Clay", 3: "Grass", 4: "Carpet"}
UNKNOWN_SURFACE = "Unknown"
UNKNOWN_PLAYER = "Unknown Player"

# Raw serve-count suffixes and their standard names, in file order.
SERVE_RENAMES = {
    "1stIn": "1st_serve_in",
    "1stWon": "1st_serve_won",
    "2ndWon": "2nd_serve_won",
    "SvGms": "serve_games",
    "bpSaved": "bp_saved",
    "bpFaced": "bp_faced",
    "ace": "ace",
    "df": "df",
}
SIDE_PREFIXES = {"w_": "winner_", "l_": "loser_"}

# Per-match statistics of one player, in table order.
MATCH_STATS = (
    "1st_serve_in",
    "1st_serve_won",
    "2nd_serve_won",
    "serve_games",
    "bp_saved",
    "bp_faced",
    "ace",
    "df",
)
# The seven statistics that get rolling means (all but serve_games).
ROLLED_STATS = tuple(s for s in MATCH_STATS if s != "serve_games")

# Career statistic -> (player-table career column, player-table recent-form column).
PROFILE_STATS = (
    ("1st_serve_in", "first_in", "relative_first_in"),
    ("1st_serve_won", "first_won", "relative_first_won"),
    ("2nd_serve_won", "second_won", "relative_second_won"),
    ("ace", "avg_ace", "relative_avg_ace"),
    ("df", "avg_df", "relative_avg_df"),
    ("bp_faced", "avg_bp_faced", "relative_bp_faced"),
    ("bp_saved", "avg_bp_saved", "relative_bp_saved"),
)
# Player-table surface win-rate columns, in stored order.
COURT_COLUMNS = (
    ("Hard", "hard_court_wr"),
    ("Grass", "grass_court_wr"),
    ("Clay", "clay_court_wr"),
    ("Carpet", "carpet_court_wr"),
)
# The 19 statistics of the stored player table, in stored order.
PLAYER_STAT_COLUMNS = (
    tuple(p[1] for p in PROFILE_STATS)
    + tuple(p[2] for p in PROFILE_STATS)
    + ("overall_wr",)
    + tuple(c for _, c in COURT_COLUMNS)
)
# Features of a matchup: A minus B for these player-table columns, then the surface rate.
DIFF_SOURCES = PLAYER_STAT_COLUMNS[:15] + ("hand", "height")
FEATURES = tuple(f"diff_{c}" for c in DIFF_SOURCES) + ("diff_surface_wr",)


def r4(c: Column) -> Column:
    """Round half to even at 4 decimals after scaling, as pandas' round(4) does."""
    return F.rint(c * F.lit(1e4)) / F.lit(1e4)


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends only."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL; Spark's avg would otherwise propagate NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def empty_to_null(c: Column) -> Column:
    """The empty string becomes NULL; a value of spaces is kept."""
    return F.nullif(c, F.lit(""))


def tag_hash(tag: str, key: Column) -> Column:
    """Seeded hash: the first 8 hex digits of md5(tag + ':' + key) read as an integer.

    Used for reproducible coin flips and splits that do not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(tag + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def match_id(tourney_id: Column, match_num: Column) -> Column:
    """Identifier of a match: tourney id, '_', match number as a plain integer."""
    return F.concat_ws("_", tourney_id, match_num.cast("long").cast("string"))


def clamp01(c: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))
