"""Jobs over the raw and cleaned match files of a data folder.

A data folder holds ``tour_matches.parquet`` and ``lower_tier_matches.parquet`` (and the
player tables used by other jobs).  Each job takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import MATCH_STATS
from courtside.operators import clean
from courtside.operators import audit, records
from courtside.operators.career import distinct_players as count_players
from courtside.operators.career import head_to_head as pair_records
from courtside.operators.career import opponent_averages
from courtside.operators.history import PLAYER_MATCH_COLUMNS, player_matches as expand
from courtside.sources.storage import materialize, new_folder
from courtside.sources.tables import read_folder_matches, read_requests, table_path
from courtside.sources import schemas

KEY = ("tourney_id", "match_num")
SIDES = ("winner", "loser")


def load_clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Both match tables of ``folder`` cleaned and stacked (copies kept)."""
    tour, lower = read_folder_matches(spark, folder)
    return clean.clean_matches(tour, lower)


def union_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw UNION ALL by column name of both layouts; values as stored."""
    tour, lower = read_folder_matches(spark, folder)
    return clean.union_match_files([tour, lower])


def standardise_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Tour match serve counts under their standard winner_/loser_ names."""
    tour, _ = read_folder_matches(spark, folder)
    renamed = clean.standardise_columns(tour)
    return renamed.select(*KEY, *[f"{side}_{s}" for side in SIDES for s in MATCH_STATS])


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Tour match text columns with exactly empty strings read as NULL."""
    tour, _ = read_folder_matches(spark, folder)
    text = [f.name for f in schemas.TOUR_MATCHES.fields if f.dataType.simpleString() == "string"]
    cleaned = clean.blank_to_null(tour)
    return cleaned.select("tourney_id", "match_num", *[c for c in text if c != "tourney_id"])


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Serve, rank and games columns of both layouts as doubles, junk and NaN as NULL."""
    tour, lower = read_folder_matches(spark, folder)
    stats = ("1st_serve_in", "1st_serve_won", "2nd_serve_won", "serve_games", "bp_saved", "bp_faced",
             "rank", "rank_points")
    cols = [f"{side}_{s}" for side in SIDES for s in stats]
    frames = []
    for f in (tour, lower):
        f = clean.coerce_numeric(clean.standardise_columns(f))
        frames.append(f.select(*KEY, *[
            (F.col(c) if c in f.columns else F.lit(None)).cast("double").alias(c) for c in cols
        ]))
    return frames[0].unionByName(frames[1])


def decode_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Every match with a surface name: numeric codes decoded, missing as 'Unknown'."""
    tour, lower = read_folder_matches(spark, folder)
    frames = [clean.decode_surface(f).select(*KEY, "surface") for f in (tour, lower)]
    return frames[0].unionByName(frames[1])


def fill_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name columns of both layouts with NULL or empty values as 'Unknown Player'."""
    tour, lower = read_folder_matches(spark, folder)
    cols = ("tourney_name", "winner_name", "loser_name")
    frames = [clean.fill_names(f).select(*KEY, *cols) for f in (tour, lower)]
    return frames[0].unionByName(frames[1])


def parse_match_date(spark: SparkSession, folder: str) -> DataFrame:
    """Match date of every row from tourney_date or, in the other layout, date."""
    tour, lower = read_folder_matches(spark, folder)
    frames = [clean.parse_match_date(clean.blank_to_null(f)).select(*KEY, "match_date") for f in (tour, lower)]
    return frames[0].unionByName(frames[1])


def write_clean_matches(matches: DataFrame, path: str) -> DataFrame:
    """Write the cleaned match table as Parquet (replacing the folder) and read it back."""
    matches.write.mode("overwrite").parquet(path)
    return matches.sparkSession.read.schema(schemas.CLEAN_MATCHES).parquet(path)


def ingest_match_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean both layouts into one typed match table and write it."""
    path = out or new_folder(spark, "clean_matches")
    return write_clean_matches(load_clean_matches(spark, folder), path)


def player_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Two player rows per cleaned match, winner's and loser's."""
    return expand(load_clean_matches(spark, folder)).select(*PLAYER_MATCH_COLUMNS)


def distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct player names in the match files with their number of player rows."""
    return count_players(expand(load_clean_matches(spark, folder)))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Head-to-head records: per ordered pair of players, matches against each other and wins."""
    return pair_records(expand(load_clean_matches(spark, folder)))


def requested_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of players that prediction requests ask about."""
    return records.requested_pairs(read_requests(spark, table_path(folder, "predict_requests")))


def common_opponents(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested pair of players, how each did against the opponents both have met."""
    return records.common_opponents(requested_pairs(spark, folder), expand(load_clean_matches(spark, folder)))


def score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per player, sets, games, tie-breaks and deciding sets; matches with an unreadable score are written aside."""
    columns = (*KEY, "winner_name", "loser_name", "score", "best_of", "source_file")
    tour, lower = (clean.fill_names(m).select(*columns) for m in read_folder_matches(spark, folder))
    scored = records.read_scores(tour.unionByName(lower))
    scored.filter("not readable").select(*columns).write.parquet(new_folder(spark, "unreadable_scores"))
    return records.score_records(scored)


def career_opponent_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per player, how well their opponents served against them over the career."""
    return opponent_averages(load_clean_matches(spark, folder))


def match_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per match file, the rows with each fault; the faulty rows are written with their faults."""
    checked = materialize(audit.with_faults(load_clean_matches(spark, folder)))
    checked.filter(F.size("faults") > 0).write.parquet(new_folder(spark, "set_aside_matches"))
    return audit.fault_counts(checked)


def career_identity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per player id, the matches that its career by name lacks and those of others that it holds."""
    sides = [F.struct(F.col(f"{s}_id").alias("player_id"), F.col(f"{s}_name").alias("player_name")) for s in SIDES]
    return audit.career_identities(load_clean_matches(spark, folder).select(F.inline(F.array(*sides))))
