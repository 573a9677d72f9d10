"""The text operators applied to a folder of tables: each job takes (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm import chat
from courtside.llm.divergence import source_divergence
from courtside.llm.exact_dedup import exact_duplicates
from courtside.llm.jaccard import similar_texts
from courtside.llm.language import LanguageModel, fit_language_model, identify_language
from courtside.llm.lines import drop_boilerplate, host, page_lines
from courtside.llm.packing import cut_pieces, load_byte_tokenizer, pack
from courtside.llm.pieces import encode, load_pieces
from courtside.llm.quality import QualityModel, document_statistics, fit_quality_model, score_quality
from courtside.llm.tables import id_fold, read_table, stored
from courtside.llm.top_k import exact_top_k, whole_vectors
from courtside.llm.toxicity import fit_toxicity_model, score_toxicity
from courtside.llm.wavelet import document_digests, write_shards
from courtside.llm.whitening import whiten
from courtside.sources.storage import new_folder

LIKELY = 0.3
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select(
        "doc_id",
        (id_fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= LIKELY).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of 75 % shared five-word shingles."""
    return similar_texts(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of one document in four are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(id_fold(F.col("doc_id"), 4) != 2)
    model = fit_toxicity_model(docs.join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id"))
    return _scored(score_toxicity(docs, model), 4, 2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all the others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return exact_top_k(vectors, vectors.filter("id % 20 = 0"), 20)


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1,024 tokens."""
    tokenizer = load_byte_tokenizer(tokenizer_file(BYTE_TOKENIZER))
    return pack(cut_pieces(read_table(spark, folder, "documents"), tokenizer))


def fitted_quality(spark: SparkSession, folder: str, stats: DataFrame) -> QualityModel:
    """A model of the quality labels of four documents in five, given the statistics of documents."""
    labels = read_table(spark, folder, "labels").filter(id_fold(F.col("doc_id"), 5) != 0)
    return fit_quality_model(stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of one document in five are held out."""
    stats = stored(document_statistics(read_table(spark, folder, "documents")), "statistics")
    return _scored(score_quality(stats, fitted_quality(spark, folder, stats)), 5, 0)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode(read_table(spark, folder, "documents"), load_pieces(tokenizer_file(PIECE_TOKENIZER)))


def fitted_languages(spark: SparkSession, folder: str) -> LanguageModel:
    """A model of the languages that three documents in four are marked with."""
    return fit_language_model(read_table(spark, folder, "documents").filter(id_fold(F.col("doc_id"), 4) != 2))


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the marks of one document in four are held out."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    found = identify_language(docs, fitted_languages(spark, folder))
    return found.select("doc_id", (id_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def chat_messages(conversations: DataFrame) -> DataFrame:
    """Conversations as messages: every turn answers the one before it."""
    turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.withColumn("place", F.row_number().over(turn))
    own = F.struct("conv_id", "place")
    before = F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place")))
    return rows.select(own.alias("message_id"), before.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """Length and digests of the transcript of every conversation, read back from its text."""
    read = chat.transcript_digests(chat.format_conversations(stored(chat_messages(conversations), "messages")))
    return read.select(F.col("root.conv_id").alias("conv_id"), "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that much of its site repeats."""
    pages = read_table(spark, folder, "pages").select("page_id", host().alias("host"), page_lines().alias("text"))
    return drop_boilerplate(pages)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading principal components, each with variance 1."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark each source."""
    return source_divergence(read_table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the written shards."""
    tokenizer = Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8")
    return document_digests(write_shards(read_table(spark, folder, "documents"), tokenizer, END_ID, new_folder(spark, "tokens")))
