"""Names that mean the same person but are written differently."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def alike_key(name: str) -> str:
    """Equal for names that differ at most in case, Unicode composition and white space; accents count."""
    folded = unicodedata.normalize("NFC", name).casefold()
    return " ".join(unicodedata.normalize("NFC", folded).split())


def name_key(name: Column) -> Column:
    """:func:`alike_key` of a column without NULL."""

    @F.arrow_udf("string")
    def key(names: pa.Array) -> pa.Array:
        return pa.array([alike_key(n) for n in names.to_pylist()], pa.string())

    return key(name)


def reconcile(used: DataFrame, stored: DataFrame) -> DataFrame:
    """Used names that no stored ``name`` equals, with the stored name meant when only one is alike.

    ``used`` has ``name``, ``match_uses`` and ``request_uses``, one row or more per name.
    """
    uses = used.filter(F.col("name").isNotNull()).groupBy("name").agg(*[F.sum(c).alias(c) for c in ("match_uses", "request_uses")])
    known = stored.select("name").filter(F.col("name").isNotNull()).distinct()
    missing = uses.join(known, "name", "left_anti").withColumn("key", name_key(F.col("name"))).filter(F.col("key") != "")
    alike = known.select("name", name_key(F.col("name")).alias("key")).groupBy("key").agg(
        F.count("name").alias("candidates"), F.min("name").alias("only")
    )
    return missing.join(alike, "key", "left").select(
        "name", "match_uses", "request_uses", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("roster_name"),
    )
