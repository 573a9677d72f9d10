"""Ratings are found in steps whose traffic doesn't grow with the number of partitions."""

from pyspark.ml.classification import LogisticRegression

from courtside.operators import strength


def test_the_regression_reads_no_more_partitions_than_cores(spark, monkeypatch):
    seen, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    cores = spark.sparkContext.defaultParallelism
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(3 * cores)}
    before = {k: spark.conf.get(k) for k in conf}
    results = spark.range(500).selectExpr("id % 7 as winner_id", "id % 11 as loser_id")
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        assert strength.player_strength(results).count() == 11
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert seen and max(seen) <= cores
