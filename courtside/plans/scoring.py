"""Batch scoring of prediction requests with the trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import SURFACES
from courtside.operators import requests as ops
from courtside.operators.spread import spread
from courtside.plans.roster import roster
from courtside.plans.training import players_of_model, trained_model
from courtside.sources.tables import read_requests, table_path


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_requests(spark, table_path(folder, "predict_requests"))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return ops.validate_requests(requests_table(spark, folder)).select("request_id", "valid", "error")


def resolve_requests(spark: SparkSession, folder: str) -> DataFrame:
    valid = ops.validate_requests(requests_table(spark, folder)).filter(F.col("valid")).drop("error")
    resolved = ops.resolve_requests(valid, roster(spark, folder))
    return resolved.select("request_id", "p1", "p2", F.col("a_id").alias("p1_id"),
                           F.col("b_id").alias("p2_id"), "error")


def predict_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Winner and confidence for every valid request, an error row for every other."""
    trained = trained_model(spark, folder)
    return ops.score_requests(spread(requests_table(spark, folder)), players_of_model(spark, trained), trained.model)


def surface_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct valid, resolvable pair of requested players scored on all four surfaces."""
    trained = trained_model(spark, folder)
    players = players_of_model(spark, trained)
    checked = ops.validate_requests(requests_table(spark, folder)).filter(F.col("valid")).drop("error")
    resolved = ops.resolve_requests(checked, players).filter(F.col("error").isNull())
    pairs = resolved.select("p1", "p2").distinct()
    surfaces = F.array(*[F.lit(s) for s in SURFACES])
    swept = pairs.select("p1", "p2", F.explode(surfaces).alias("surface"))
    swept = swept.withColumn("request_id", F.lit(None).cast("long"))
    scored = ops.score_requests(spread(swept), players, trained.model)
    return scored.select("p1", "p2", "surface", "winner", "win_probability")
