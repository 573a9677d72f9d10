"""Match histories, rolling form and career tables of a data folder.

``run_full_analysis`` is the batch pipeline: clean every match file, expand each match
into two player rows, number each player's rows in time order, add rolling form, report
missing values, optionally impute, aggregate careers, keep players with enough matches and
write the tables.  The other jobs return one slice of the same plan; Catalyst prunes the
aggregates and window columns a slice does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import MATCH_STATS, ROLLED_STATS, SURFACES
from courtside.operators import career as ops
from courtside.operators.history import (
    PLAYER_MATCH_COLUMNS,
    ROLLING_COLUMNS,
    number_player_rows,
    player_matches,
    pre_match_form as prior_form,
    rolling_form,
    rolling_surface_partitioned as surface_partitioned,
    surface_form_leaderboard as surface_leaderboard,
)
from courtside.plans.matches import load_clean_matches
from courtside.sources import schemas
from courtside.sources.exports import read_csv_table, write_csv_table
from courtside.sources.storage import materialize, new_folder

ROW_KEY = ("player_name", "tourney_id", "match_num")


def numbered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows of the cleaned matches with their per-player position ``seq``."""
    return number_player_rows(player_matches(load_clean_matches(spark, folder)))


def rolling_with_position(spark: SparkSession, folder: str, window: int = 20) -> DataFrame:
    """Player rows with their per-player position ``seq`` and rolling form."""
    return rolling_form(player_matches(load_clean_matches(spark, folder)), window)


def rolling_export(rolling: DataFrame) -> DataFrame:
    """The rolling table as written: player-row columns and rolling columns."""
    return rolling.select(*PLAYER_MATCH_COLUMNS, *ROLLING_COLUMNS)


@dataclass
class AnalysisResult:
    career: DataFrame
    rolling: DataFrame
    missing: DataFrame
    imputed: DataFrame | None
    paths: dict[str, str]


def analyse(
    matches: DataFrame,
    window: int = 20,
    min_matches: int = 10,
    drop_na: bool = False,
    impute: bool = False,
    knn_neighbors: int = 5,
    knn_sample_size: int = 10_000,
    seed: int = 42,
) -> AnalysisResult:
    """The career pipeline on an already cleaned match table, without writing its tables.

    The rolling table is computed once, since all others come from it.
    """
    rolling = materialize(rolling_form(player_matches(matches), window))
    missing = ops.missing_summary(rolling_export(rolling))
    if drop_na:
        rolling = ops.drop_incomplete(rolling)
    imputed = None
    source = rolling
    if impute:
        from courtside.operators.impute import knn_impute

        imputed = knn_impute(rolling, k=knn_neighbors, sample_size=knn_sample_size, seed=seed)
        source = imputed
    career = ops.min_matches_filter(ops.career_stats(source), min_matches)
    return AnalysisResult(career, rolling, missing, imputed, {})


def run_full_analysis(
    spark: SparkSession,
    matches: DataFrame,
    out: str,
    window: int = 20,
    min_matches: int = 10,
    drop_na: bool = False,
    impute: bool = False,
    knn_neighbors: int = 5,
    knn_sample_size: int = 10_000,
) -> AnalysisResult:
    """Run the pipeline and write the rolling table, the missing-value report (taken
    before imputation) and the career table sorted by matches, as header CSV folders.

    Returns the tables read back from what was written.
    """
    res = analyse(matches, window, min_matches, drop_na, impute, knn_neighbors, knn_sample_size)
    paths = {
        "rolling": f"{out}/rolling",
        "missing_report": f"{out}/missing_report",
        "career": f"{out}/career",
    }
    rolling_out = rolling_export(res.rolling)
    write_csv_table(rolling_out, paths["rolling"])
    write_csv_table(res.missing.drop("rank").orderBy(F.col("missing_percent").desc(), "column"),
                    paths["missing_report"])
    write_csv_table(res.career.orderBy(F.col("total_matches").desc(), "player_name"), paths["career"])
    imputed = None
    if res.imputed is not None:
        paths["imputed"] = f"{out}/rolling_imputed"
        write_csv_table(rolling_export(res.imputed), paths["imputed"])
        imputed = read_csv_table(spark, paths["imputed"], rolling_out.schema)
    return AnalysisResult(
        career=read_csv_table(spark, paths["career"], schemas.CAREER),
        rolling=read_csv_table(spark, paths["rolling"], rolling_out.schema),
        missing=read_csv_table(spark, paths["missing_report"], res.missing.drop("rank").schema),
        imputed=imputed,
        paths=paths,
    )


def career_table(spark: SparkSession, folder: str, window: int = 20, min_matches: int = 10) -> DataFrame:
    """Career table of players with at least ``min_matches`` matches."""
    return ops.min_matches_filter(ops.career_stats(rolling_with_position(spark, folder, window)), min_matches)


# ---------------------------------------------------------------- jobs (spark, folder)


def full_analysis(spark: SparkSession, folder: str, window: int = 20, min_matches: int = 10) -> DataFrame:
    """Career table of the full pipeline, as written."""
    out = new_folder(spark, "analysis")
    return run_full_analysis(spark, load_clean_matches(spark, folder), out, window, min_matches).career


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's rows numbered in time order."""
    return numbered_rows(spark, folder).select(
        "player_name", "tourney_id", "match_num", "match_date", "won_match", "seq"
    )


def rolling_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_with_position(spark, folder).select(*ROW_KEY, "won_match", "rolling_win_rate")


def rolling_serve_stats(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_with_position(spark, folder).select(*ROW_KEY, *[f"rolling_{s}" for s in ROLLED_STATS])


def rolling_surface_masked(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_with_position(spark, folder).select(
        *ROW_KEY, *[f"rolling_win_rate_{s.lower()}" for s in SURFACES]
    )


def rolling_surface_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    rows = player_matches(load_clean_matches(spark, folder))
    return surface_partitioned(rows, 20).select(*ROW_KEY, *[f"rolling_win_rate_{s.lower()}" for s in SURFACES])


def pre_match_form(spark: SparkSession, folder: str) -> DataFrame:
    return prior_form(player_matches(load_clean_matches(spark, folder)), 20).select(
        *ROW_KEY, "prior_matches", "prior_win_rate", "prior_ace", "prior_1st_serve_won"
    )


def _career(spark: SparkSession, folder: str, window: int = 20) -> DataFrame:
    return ops.career_stats(rolling_with_position(spark, folder, window))


def _basics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.career_basics(player_matches(load_clean_matches(spark, folder)))


def career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _basics(spark, folder).select(
        "player_name", "career_start", "career_end", "total_matches", "total_wins",
        "career_win_rate", "highest_ranking", "avg_win_rate",
    )


def latest_form(spark: SparkSession, folder: str) -> DataFrame:
    return _career(spark, folder).select("player_name", *[f"latest_rolling_{s}" for s in ROLLED_STATS])


def career_serve_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _basics(spark, folder).select("player_name", *[f"career_avg_player_{s}" for s in MATCH_STATS])


def career_other_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _career(spark, folder).select(
        "player_name", "career_avg_rolling_win_rate",
        *[f"career_avg_rolling_win_rate_{s.lower()}" for s in SURFACES],
    )


def surface_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _basics(spark, folder).select("player_name", *[f"{s.lower()}_win_rate" for s in SURFACES])


def ace_df_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _career(spark, folder).select(
        "player_name", "latest_rolling_avg_ace", "avg_ace", "latest_rolling_avg_df", "avg_df"
    )


def min_matches_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Players with at least 50 player rows."""
    rows = player_matches(load_clean_matches(spark, folder))
    counts = rows.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("total_matches"), F.sum("won_match").cast("long").alias("total_wins")
    )
    return ops.min_matches_filter(counts, 50)


def career_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return ops.career_leaderboard(career_table(spark, folder))


def form_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Players with at least 50 matches: win rates and current form (window 25)."""
    career = career_table(spark, folder, window=25, min_matches=50)
    slim = career.select(
        "player_name", "total_matches", "total_wins", "career_win_rate",
        *[f"{s.lower()}_win_rate" for s in SURFACES],
        "latest_rolling_ace", "latest_rolling_1st_serve_won",
    )
    return ops.rank_column(slim, [F.col("total_matches").desc(), F.col("player_name").asc()],
                           "rank_by_matches")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    rolling = rolling_with_position(spark, folder)
    return ops.drop_incomplete(rolling).select(*ROW_KEY, "won_match", "rolling_win_rate")


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of the rolling table, written as a header CSV report and read back."""
    report = ops.missing_summary(rolling_export(rolling_with_position(spark, folder)))
    return read_csv_table(spark, write_csv_table(report, new_folder(spark, "missing_report")), report.schema)


def surface_form_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per surface, players with at least 10 matches on it by their win rate over the last 20."""
    return surface_leaderboard(player_matches(load_clean_matches(spark, folder)))


def top_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most incomplete columns of the rolling table (a top-k report)."""
    return missing_summary(spark, folder).filter(F.col("rank") <= 15)


def career_to_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.career_profile(career_table(spark, folder))


def scan_career(spark: SparkSession, folder: str) -> DataFrame:
    """Write the career table as header CSV and read it back with the career schema."""
    path = new_folder(spark, "career_csv")
    write_csv_table(career_table(spark, folder), path)
    return read_csv_table(spark, path, schemas.CAREER)
