"""Jobs on the player register and the stored player table of a data folder.

The folder holds ``player_register.parquet`` (one person per row) and ``roster.parquet``
(the stored player table the prediction service reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import players as ops
from courtside.operators.history import player_matches
from courtside.operators.matchups import build_matchups
from courtside.operators.names import reconcile
from courtside.operators.records import compare_players, requested_pairs
from courtside.operators.split import stratified_split
from courtside.operators.strength import player_strength as strengths
from courtside.plans.analysis import career_table
from courtside.plans.matches import load_clean_matches
from courtside.sources import schemas
from courtside.sources.snapshots import publish, read_current
from courtside.sources.storage import materialize, work_dir
from courtside.sources.tables import read_folder_matches, read_player_table, read_register, read_requests, table_path


def register(spark: SparkSession, folder: str) -> DataFrame:
    return read_register(spark, table_path(folder, "player_register"))


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_player_table(spark, table_path(folder, "roster"))


def refreshed_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The stored player table with statistics refreshed from the career table.

    Materialised once: it is read several times (size check, lookups, streams).
    """
    return materialize(ops.update_player_stats(roster(spark, folder), career_table(spark, folder)))


def player_table_root(spark: SparkSession) -> str:
    """Where the jobs keep the stored player table; every job replaces what the one before it left."""
    return f"{work_dir(spark)}/player_table"


def replace_player_table(players: DataFrame, table_root: str) -> DataFrame:
    """Publish ``players`` as the new complete snapshot of the stored table and read it."""
    path = publish(players, table_root)
    return players.sparkSession.read.schema(schemas.PLAYER_TABLE).parquet(path)


def build_and_store_players(spark: SparkSession, register_df: DataFrame, table_root: str) -> tuple[DataFrame, DataFrame]:
    """Build player rows from the register, replace the stored table, and audit the load.

    Returns (stored table, audit with rows read, nameless and stored).
    """
    built = ops.build_players(register_df)
    stored = replace_player_table(built, table_root)
    named = ops.with_full_name(register_df)
    audit = ops.union_all([
        ops.count_stage(register_df, "register_read"),
        ops.count_stage(named.filter(F.length("full_name") == 0), "register_nameless"),
        ops.count_stage(stored, "players_stored"),
    ])
    return stored, audit


# ---------------------------------------------------------------- jobs (spark, folder)


def scan_players(spark: SparkSession, folder: str) -> DataFrame:
    """Register fields the player table needs; NaN height read as NULL."""
    return register(spark, folder).select(
        "player_id", "name_first", "name_last", "hand",
        F.nanvl(F.col("height"), F.lit(None).cast("double")).alias("height"),
    )


def player_full_name(spark: SparkSession, folder: str) -> DataFrame:
    return ops.with_full_name(register(spark, folder)).select("player_id", "full_name")


def drop_nameless(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drop_nameless(ops.with_full_name(register(spark, folder))).select("player_id", "full_name")


def encode_hand(spark: SparkSession, folder: str) -> DataFrame:
    return register(spark, folder).select("player_id", ops.hand_flag(F.col("hand")).alias("hand_flag"))


def median_height(spark: SparkSession, folder: str) -> DataFrame:
    return ops.median_height(register(spark, folder))


def fill_height(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return ops.fill_height(reg, ops.register_median(reg)).select("player_id", "height")


def build_players(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored player table from the register and return it; the counts of the load are
    stored beside it."""
    root = player_table_root(spark)
    stored, audit = build_and_store_players(spark, register(spark, folder), root)
    publish(audit, f"{root}_load_audit")
    return stored


def refresh_player_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored player table from the register with current career statistics.

    The table is kept in one place for later jobs; the counts of the load are stored beside it.
    """
    root = player_table_root(spark)
    built, audit = build_and_store_players(spark, register(spark, folder), root)
    career = materialize(career_table(spark, folder))
    publish(ops.update_player_stats(built, career), root)
    updated = built.join(career.select(F.col("player_name").alias("name")), "name", "left_semi")
    publish(audit.unionByName(ops.count_stage(updated, "players_updated")), f"{root}_load_audit")
    return read_current(spark, root, schemas.PLAYER_TABLE)


def player_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Rating of every player by results against rated opponents, with the register's name."""
    results = [m.select("winner_id", "loser_id") for m in read_folder_matches(spark, folder)]
    named = ops.drop_nameless(ops.with_full_name(register(spark, folder), "player_name"), "player_name")
    rated = strengths(results[0].unionByName(results[1]))
    return rated.join(named.select("player_id", "player_name"), "player_id", "left").select(
        "player_id", "player_name", "matches", "wins", "rating"
    )


def player_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested pair of players, each statistic side by side and where both stand among all players."""
    players = materialize(ops.dedupe_players(refreshed_roster(spark, folder)))
    return compare_players(requested_pairs(read_requests(spark, table_path(folder, "predict_requests"))), players)


def reconcile_player_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names in matches and requests that the stored player table lacks, and the stored name they mean."""
    def uses(df: DataFrame, columns: tuple[str, str], matches: int) -> DataFrame:
        names = df.select(F.explode(F.array(*columns)).alias("name"))
        return names.select("name", F.lit(matches).alias("match_uses"), F.lit(1 - matches).alias("request_uses"))

    used = [uses(m, ("winner_name", "loser_name"), 1) for m in read_folder_matches(spark, folder)]
    used.append(uses(read_requests(spark, table_path(folder, "predict_requests")), ("p1", "p2"), 0))
    return reconcile(ops.union_all(used), roster(spark, folder))


def replace_player_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored table with freshly built rows; ids restart at 1."""
    built = ops.build_players(register(spark, folder))
    return replace_player_table(built, player_table_root(spark)).select("id", "name", "hand", "height")


def scan_player_table(spark: SparkSession, folder: str) -> DataFrame:
    return roster(spark, folder)


def dedupe_players(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dedupe_players(roster(spark, folder))


def list_players(spark: SparkSession, folder: str) -> DataFrame:
    return ops.list_players(roster(spark, folder))


def player_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows for every distinct p1 name of the prediction requests."""
    asked = read_requests(spark, table_path(folder, "predict_requests")).select(F.col("p1").alias("asked_name"))
    return ops.lookup_players(roster(spark, folder), asked)


def update_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored table from the career table and publish it as a new snapshot."""
    updated = refreshed_roster(spark, folder)
    root = player_table_root(spark)
    publish(updated, root)
    return read_current(spark, root, schemas.PLAYER_TABLE)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of player loading, expansion, features and splitting."""
    reg = register(spark, folder)
    named = ops.with_full_name(reg)
    matches = load_clean_matches(spark, folder)
    matchups, skipped = build_matchups(matches, roster(spark, folder))
    built = materialize(matchups.select("match_id", "target"))  # counted and split without looking players up again
    split = materialize(stratified_split(built).select("is_test"))
    return ops.union_all([
        ops.count_stage(reg, "register_read"),
        ops.count_stage(named.filter(F.length("full_name") == 0), "register_nameless"),
        ops.count_stage(named.filter(F.length("full_name") > 0), "players_stored"),
        ops.count_stage(matches, "matches_read"),
        ops.count_stage(player_matches(matches), "player_rows"),
        ops.count_stage(built, "matchups_built"),
        ops.count_stage(skipped, "matchups_skipped"),
        ops.count_stage(split.filter(~F.col("is_test")), "train_rows"),
        ops.count_stage(split.filter(F.col("is_test")), "test_rows"),
    ])
