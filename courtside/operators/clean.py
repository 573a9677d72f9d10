"""Cleaning of raw match files into one typed match table with standard column names.

Each step is a DataFrame -> DataFrame function that works on either file layout, so a job
can clean each layout on its own and stack the results by column name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import (
    MATCH_STATS,
    SERVE_RENAMES,
    SIDE_PREFIXES,
    SURFACE_CODES,
    UNKNOWN_PLAYER,
    UNKNOWN_SURFACE,
    empty_to_null,
    nan_to_null,
)
from courtside.sources import schemas

# Name fragments that mark a column as numeric serve, rank or games data.
NUMERIC_MARKERS = ("_serve", "_rank", "_bp", "_games")


def union_match_files(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a file is NULL in its rows.

    Integer surface codes become their decimal text so that the column has one type.
    Values are not cleaned.
    """
    frames = [f for f in frames if f is not None]
    if not frames:
        raise FileNotFoundError("no match file found")
    aligned = []
    for f in frames:
        if "surface" in f.columns and not isinstance(f.schema["surface"].dataType, T.StringType):
            f = f.withColumn("surface", F.col("surface").cast("string"))
        aligned.append(f)
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def standardise_columns(df: DataFrame) -> DataFrame:
    """Rename w_/l_ serve counts to winner_/loser_ standard names where present."""
    renames = {}
    for raw_prefix, prefix in SIDE_PREFIXES.items():
        for raw, std in SERVE_RENAMES.items():
            if raw_prefix + raw in df.columns:
                renames[raw_prefix + raw] = prefix + std
    return df.withColumnsRenamed(renames) if renames else df


def blank_to_null(df: DataFrame) -> DataFrame:
    """Exactly empty strings become NULL in every text column; spaces are kept."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: empty_to_null(F.col(c)) for c in text}) if text else df


def numeric_columns(columns: Iterable[str]) -> list[str]:
    return [c for c in columns if any(m in c for m in NUMERIC_MARKERS)]


def coerce_numeric(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Serve, rank and games columns become doubles; junk text and NaN become NULL."""
    cols = numeric_columns(df.columns) if columns is None else [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(F.col(c).try_cast("double")) for c in cols}) if cols else df


def nan_doubles_to_null(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    done = set(skip)
    doubles = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in done]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles}) if doubles else df


def decode_surface(df: DataFrame, column: str = "surface") -> DataFrame:
    """Numeric codes 1-4 become surface names, other codes 'Unknown'; text keeps its value.

    For text, NULL and the empty string become 'Unknown'; case and spaces are kept.
    """
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        decoded = F.coalesce(empty_to_null(c), F.lit(UNKNOWN_SURFACE))
    else:
        decoded = F.lit(UNKNOWN_SURFACE)
        for code, name in sorted(SURFACE_CODES.items(), reverse=True):
            decoded = F.when(c == F.lit(code), F.lit(name)).otherwise(decoded)
    return df.withColumn(column, decoded)


def fill_names(df: DataFrame, value: str = UNKNOWN_PLAYER) -> DataFrame:
    """NULL or empty values of every column whose name contains 'name' become ``value``."""
    cols = [f.name for f in df.schema.fields if "name" in f.name and isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.coalesce(empty_to_null(F.col(c)), F.lit(value)) for c in cols}) if cols else df


def parse_compact_date(c: Column) -> Column:
    """yyyyMMdd text, optionally ending in one '.0', as a date; anything else NULL."""
    text = F.regexp_replace(c, r"\.0$", "")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(c: Column) -> Column:
    """ISO date or date-time text, keeping the date part; other forms NULL."""
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(
            c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"),
            F.to_date(c.try_cast("timestamp_ntz")),
        )
    )


def parse_match_date(df: DataFrame, out: str = "match_date") -> DataFrame:
    """Match date from tourney_date (yyyyMMdd), else from a free-form ``date`` column.

    A table with neither column is an error.
    """
    if "tourney_date" in df.columns:
        return df.withColumn(out, parse_compact_date(F.col("tourney_date").cast("string")))
    if "date" in df.columns:
        return df.withColumn(out, parse_iso_date(F.col("date").cast("string")))
    raise ValueError("match file has neither a tourney_date nor a date column")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def clean_layout(df: DataFrame) -> DataFrame:
    """Clean one file layout into the standard match table."""
    df = standardise_columns(df)
    df = blank_to_null(df)
    df = parse_match_date(df)
    df = decode_surface(df)
    df = fill_names(df)
    coerced = [c for c in df.columns if c.startswith(("winner_", "loser_"))
               and any(c.endswith(s) for s in MATCH_STATS + ("rank",))]
    df = coerce_numeric(df, coerced)
    df = nan_doubles_to_null(df, coerced)
    return _conform(df, schemas.CLEAN_MATCHES)


def clean_matches(*layouts: DataFrame | None) -> DataFrame:
    """Clean every given layout and stack them by name into one match table.

    Copies of a match stay; each input row gives one output row.
    """
    frames = [clean_layout(f) for f in layouts if f is not None]
    if not frames:
        raise FileNotFoundError("no match file found")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

