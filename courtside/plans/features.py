"""Matchup feature jobs: orientation, player lookup, differences, labels and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import FEATURES
from courtside.operators import matchups as ops
from courtside.operators.metrics import classification_report as report
from courtside.operators.metrics import roc_auc as auc
from courtside.operators.metrics import standin_score, threshold
from courtside.operators.requests import pick_winner as winner_of
from courtside.operators.split import stratified_folds as folds
from courtside.operators.split import stratified_split as split
from courtside.plans.matches import load_clean_matches
from courtside.plans.roster import roster
from courtside.sources.exports import write_csv_table
from courtside.sources.storage import new_folder


def matchups_and_skipped(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Matchups over the roster as stored, and the matches skipped for an unknown player."""
    return ops.build_matchups(load_clean_matches(spark, folder), roster(spark, folder))


def matchups_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    return matchups_and_skipped(spark, folder)[0]


def scored_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Matchups with a model-free score p and its thresholded prediction."""
    m = matchups_as_stored(spark, folder)
    return m.withColumn("p", standin_score(F.col("diff_overall_wr"))).withColumn(
        "prediction", threshold(F.col("p"))
    )


# ---------------------------------------------------------------- jobs (spark, folder)


def matchup_identity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.matchup_identity(load_clean_matches(spark, folder))


def orient_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orient(ops.matchup_identity(load_clean_matches(spark, folder))).select(
        "match_id", "player_a_name", "player_b_name", "target"
    )


def attach_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.attach_player_ids(load_clean_matches(spark, folder), roster(spark, folder))


def build_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Build the matchup table, list the skipped matches, write the table and return it."""
    matchups, skipped = matchups_and_skipped(spark, folder)
    out = new_folder(spark, "matchups")
    write_csv_table(skipped, f"{out}/skipped")
    matchups.write.mode("overwrite").parquet(f"{out}/matchups")
    return spark.read.parquet(f"{out}/matchups")


def stat_differences(spark: SparkSession, folder: str) -> DataFrame:
    return matchups_as_stored(spark, folder).select("match_id", "target", *FEATURES[:-1])


def surface_difference(spark: SparkSession, folder: str) -> DataFrame:
    return matchups_as_stored(spark, folder).select("match_id", "surface", "diff_surface_wr")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return ops.class_balance(matchups_as_stored(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split(matchups_as_stored(spark, folder)).select("match_id", "target", "is_test")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return folds(split(matchups_as_stored(spark, folder))).select("match_id", "target", "fold")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return report(scored_standin(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return auc(scored_standin(spark, folder))


def pick_winner(spark: SparkSession, folder: str) -> DataFrame:
    s = scored_standin(spark, folder)
    winner, confidence = winner_of(F.col("p"), F.col("player_a_name"), F.col("player_b_name"))
    return s.select("match_id", "player_a_name", "player_b_name", winner.alias("winner"),
                    confidence.alias("confidence"))
