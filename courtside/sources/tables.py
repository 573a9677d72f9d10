"""Readers for the match files, the player register, the stored player table and requests.

Every reader applies an explicit schema, so no job infers types from data and files of the
same layout always line up by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import nan_to_null
from courtside.sources import schemas

# Text that match and player CSV files use for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one layout from one or more files with its explicit schema.

    CSV files are read with a header and matched to the schema by column name; the usual
    missing-value tokens become NULL.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise FileNotFoundError("no input file given")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(*paths)
    if fmt == "csv":
        groups: dict[str, list[str]] = {}
        for path, header in csv_headers(spark, paths).items():
            groups.setdefault(header, []).append(path)
        frames = [_conform_csv(spark.read.option("header", True).csv(group), schema) for group in groups.values()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
    raise ValueError(f"unsupported format {fmt!r}")


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """First line of every CSV file under ``paths``.

    One CSV read over files with different headers would align columns by position, so
    files are grouped by header and each group is read on its own.  Only the first line of
    each file is opened here.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        statuses = fs.globStatus(p) or []
        for st in statuses:
            files = [st] if st.isFile() else [f for f in fs.listStatus(st.getPath()) if f.isFile()
                                              and not f.getPath().getName().startswith(("_", "."))]
            for f in files:
                stream = fs.open(f.getPath())
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                try:
                    out[f.getPath().toString()] = (reader.readLine() or "").strip()
                finally:
                    reader.close()
    if not out:
        raise FileNotFoundError("no input file found")
    return out


def _conform_csv(raw: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            c = F.col(f"`{field.name}`")
            c = F.when(c.isin(*CSV_NULL_TOKENS[1:]), None).otherwise(c)
            cols.append(c.alias(field.name) if isinstance(field.dataType, T.StringType)
                        else c.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_match_layouts(
    spark: SparkSession,
    tour_paths: str | Sequence[str] = (),
    lower_tier_paths: str | Sequence[str] = (),
    fmt: str = "parquet",
) -> tuple[DataFrame | None, DataFrame | None]:
    """Read tour-level and lower-tier match files, each with its own schema.

    Fails when no match file at all is given.
    """
    tour = [tour_paths] if isinstance(tour_paths, str) else list(tour_paths)
    lower = [lower_tier_paths] if isinstance(lower_tier_paths, str) else list(lower_tier_paths)
    if not tour and not lower:
        raise FileNotFoundError("no match file found")
    t = read_table(spark, tour, schemas.TOUR_MATCHES, fmt) if tour else None
    low = read_table(spark, lower, schemas.LOWER_TIER_MATCHES, fmt) if lower else None
    return t, low


def read_folder_matches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both match tables of a data folder."""
    return read_match_layouts(
        spark,
        table_path(folder, "tour_matches"),
        table_path(folder, "lower_tier_matches"),
    )


def read_register(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The player register: one person per row, names kept as text."""
    return read_table(spark, path, schemas.PLAYER_REGISTER, fmt)


def read_player_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored player table with every NaN statistic read as NULL."""
    df = read_table(spark, path, schemas.PLAYER_TABLE, fmt)
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in schemas.PLAYER_TABLE.fields
        ]
    )


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Prediction requests in arrival order."""
    return read_table(spark, path, schemas.PREDICT_REQUESTS, fmt)


def read_player_table_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The stored player table read from a database over JDBC, typed like the Parquet
    table, with database NaN statistics read as NULL."""
    raw = spark.read.jdbc(url, table, properties=properties or {})
    return raw.select(
        *[
            (nan_to_null(F.col(f.name).cast("double")) if isinstance(f.dataType, T.DoubleType)
             else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schemas.PLAYER_TABLE.fields
        ]
    )


def replace_player_table_jdbc(
    players: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Replace every row of a database player table in one overwrite; ``truncate`` keeps
    the table definition and its grants."""
    players.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})
