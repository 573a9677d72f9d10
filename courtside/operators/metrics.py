"""Classification metrics as DataFrame aggregations.

All metrics reduce the scored rows with one aggregation (map-side combined), so only a
handful of numbers leave the executors.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = 1e-15


def _ratio(a: Column, b: Column) -> Column:
    """a / b with 0/0 (and x/0) giving 0."""
    return F.coalesce(F.try_divide(a.cast("double"), F.nullif(b, F.lit(0)).cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((y == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(p == k).alias(f"pred{k}") for k in (0, 1)],
        *[F.count_if(y == k).alias(f"act{k}") for k in (0, 1)],
    )
    for k in (0, 1):
        c = c.withColumn(f"prec{k}", _ratio(F.col(f"tp{k}"), F.col(f"pred{k}")))
        c = c.withColumn(f"rec{k}", _ratio(F.col(f"tp{k}"), F.col(f"act{k}")))
        c = c.withColumn(
            f"f1{k}",
            _ratio(F.lit(2.0) * F.col(f"prec{k}") * F.col(f"rec{k}"), F.col(f"prec{k}") + F.col(f"rec{k}")),
        )

    def row(name: str, prec: Column, rec: Column, f1: Column, sup: Column) -> Column:
        return F.struct(
            F.lit(name).alias("label"), prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"), f1.cast("double").alias("f1"), sup.cast("long").alias("support"),
        )

    n = F.col("n")
    w0, w1 = _ratio(F.col("act0"), n), _ratio(F.col("act1"), n)
    rows = F.array(
        *[row(str(k), F.col(f"prec{k}"), F.col(f"rec{k}"), F.col(f"f1{k}"), F.col(f"act{k}")) for k in (0, 1)],
        row("accuracy", F.lit(None), F.lit(None), _ratio(F.col("tp0") + F.col("tp1"), n), n),
        row("macro avg", (F.col("prec0") + F.col("prec1")) / 2, (F.col("rec0") + F.col("rec1")) / 2,
            (F.col("f10") + F.col("f11")) / 2, n),
        row("weighted avg", F.col("prec0") * w0 + F.col("prec1") * w1, F.col("rec0") * w0 + F.col("rec1") * w1,
            F.col("f10") * w0 + F.col("f11") * w1, n),
    )
    return c.select(F.inline(rows))


def roc_auc_value(df: DataFrame, label: str = "target", score: str = "p") -> float:
    """Exact area under the ROC curve (ties count half): one point per distinct score."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def roc_auc(df: DataFrame, label: str = "target", score: str = "p") -> DataFrame:
    """One row: auc, n_pos, n_neg; auc is NULL when a class is absent."""
    spark: SparkSession = df.sparkSession
    counts = df.agg(F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) == 0).alias("n_neg")).first()
    auc = roc_auc_value(df, label, score) if counts["n_pos"] and counts["n_neg"] else None
    schema = T.StructType([
        T.StructField("auc", T.DoubleType()), T.StructField("n_pos", T.LongType()), T.StructField("n_neg", T.LongType()),
    ])
    return spark.createDataFrame([(auc, counts["n_pos"], counts["n_neg"])], schema)


def p_true(label: Column, p: Column) -> Column:
    return F.when(label == 1, p).otherwise(F.lit(1.0) - p)


def log_loss(df: DataFrame, label: str = "target", p: str = "p") -> Column:
    """Aggregate expression: mean of -ln(probability of the true label), clipped."""
    q = F.least(F.greatest(p_true(F.col(label), F.col(p)), F.lit(EPS)), F.lit(1.0 - EPS))
    return F.avg(-F.log(q))


def accuracy(label: str = "target", prediction: str = "prediction") -> Column:
    return F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0))


def standin_score(diff_overall_wr: Column) -> Column:
    """A model-free score of A winning: 0.5 + half the overall win-rate difference, in [0, 1]."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(0.5) + diff_overall_wr / F.lit(2.0)))


def threshold(p: Column, cut: float = 0.5) -> Column:
    return F.when(p > F.lit(cut), F.lit(1)).otherwise(F.lit(0)).cast("int")
