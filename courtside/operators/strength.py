"""Strength of players by whom they beat and lost to.

Each result is a coin whose odds depend on the difference of two strengths.  The likeliest strengths,
with a penalty on their squares, are the coefficients of a logistic regression whose rows hold +1 for one
player and -1 for the other.  Results of one pair are added up first, so the regression reads each pair
once however often it met.  Strengths are one number per player on the Spark driver, as the coefficients
of any linear model are.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.sequence import windowed
from courtside.sources.storage import materialize

MEAN_RATING = 1500.0
POINTS = 400 / math.log(10)


def player_strength(results: DataFrame) -> DataFrame:
    """``player_id``, ``matches``, ``wins`` and ``rating`` of everyone in ``winner_id`` and ``loser_id``.

    Rows where both are equal, or either is NULL, are left out.  Ratings average 1,500.
    """
    a, b = F.least("winner_id", "loser_id").alias("a"), F.greatest("winner_id", "loser_id").alias("b")
    label = (F.col("winner_id") < F.col("loser_id")).cast("double").alias("label")
    pairs = materialize(results.filter("winner_id != loser_id").groupBy(a, b, label).agg(F.count(F.lit(1)).alias("times")))
    wins = F.when(F.col("won"), F.col("times")).otherwise(0)
    sides = [pairs.select(F.col(c).alias("player_id"), (F.col("label") == w).alias("won"), "times") for c, w in (("a", 1.0), ("b", 0.0))]
    players = sides[0].unionByName(sides[1]).groupBy("player_id").agg(F.sum("times").alias("matches"), F.sum(wins).alias("wins"))
    players = materialize(windowed(players, [], [F.col("player_id").asc()], "number", 0, {}))
    n = players.count()
    if not n:
        return players.select("player_id", "matches", "wins", F.lit(None).cast("double").alias("rating"))

    @F.udf(VectorUDT())
    def difference(i, j):
        return Vectors.sparse(n, [(i - 1, 1.0), (j - 1, -1.0)])

    number = players.select("player_id", "number")
    rows = pairs.join(number.toDF("a", "i"), "a").join(number.toDF("b", "j"), "b")
    rows = rows.select("label", F.col("times").cast("double").alias("times"), difference("i", "j").alias("features"))
    # Every step of the regression moves one number per player and partition.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()
    total = rows.agg(F.sum("times")).first()[0]
    # The regression divides the loss, but not the penalty, by the number of results.
    regression = LogisticRegression(
        weightCol="times", regParam=1 / total, fitIntercept=False, standardization=False, tol=1e-13, maxIter=1000
    )
    strengths = regression.fit(rows).coefficients.toArray()
    rows.unpersist()
    rated = players.sparkSession.createDataFrame(pa.table({"number": range(1, n + 1), "rating": MEAN_RATING + POINTS * strengths}))
    return players.join(rated, "number").select("player_id", "matches", "wins", "rating")
