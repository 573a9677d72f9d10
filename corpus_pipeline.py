"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns a table; all but the last keep the columns of the
documents.  The next stage reads what the one before it has written.  Stages choose rows, not ids: an
id may be missing or stand on several documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import jobs
from courtside.llm.exact_dedup import exact_duplicates
from courtside.llm.jaccard import similar_texts
from courtside.llm.language import UNKNOWN, identify_language
from courtside.llm.packing import cut_pieces, load_byte_tokenizer, pack
from courtside.llm.quality import document_statistics, score_documents
from courtside.llm.tables import numbered, read_table, stored


def _accepted(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], accept: Column) -> DataFrame:
    """Rows that meet ``accept`` once ``judge`` has added its columns; own columns keep their names and values."""
    held = [c if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)]
    found = judge(docs.toDF(*held)).filter(accept)
    return found.select(*[F.col(h).alias(c) for h, c in zip(held, docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages of the corpus."""
    model = jobs.fitted_languages(spark, folder)
    return _accepted(docs, lambda d: identify_language(d, model), (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = jobs.fitted_quality(spark, folder, stored(document_statistics(docs), "statistics"))
    return _accepted(docs, lambda d: score_documents(d, model), F.col("score") >= jobs.LIKELY)


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The one of the numbered ``rows`` with the smallest id in each group; ``groups`` has ``row`` and ``group``."""
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = ids.join(groups, "row").groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with equal text."""
    rows = numbered(docs)
    found = exact_duplicates(rows.select("row", F.col("document.text").alias("text")), "row")
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    rows = numbered(docs)
    found = similar_texts(rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all pieces in token sequences."""
    return pack(cut_pieces(docs, load_byte_tokenizer(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
