"""Stages of the corpus pipeline on documents that repeat an id or have none, made up for the tests."""

import random

import pytest

import corpus_pipeline
from courtside.llm.tables import stored

DOCS = "doc_id long, text string, lang string"
WORDS = [f"word{i}" for i in range(200)]


def sentence(seed, size=40):
    return " ".join(random.Random(seed).choices(WORDS, k=size)) + "."


def kept(stage, spark, rows, folder=""):
    docs = stored(spark.createDataFrame(rows, DOCS).repartition(3), "documents")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_equal, corpus_pipeline.one_of_similar])
def test_one_row_stays_of_each_group(spark, stage):
    a, b, c, d = map(sentence, range(4))
    rows = [(1, a, "en")] * 3 + [(1, b, "en"), (2, b, "en"), (None, b, "en"), (None, c, "en"), (None, c, "en"), (None, d, "en"), (4, None, None)]
    assert kept(stage, spark, rows) == sorted([(1, a, "en"), (1, b, "en"), (None, c, "en"), (None, d, "en"), (4, None, None)], key=str)


def test_near_copies_without_ids_leave_one(spark):
    text = sentence(1, 90)
    rows = [(None, text, "en"), (None, text + " end", "en"), (7, sentence(2), "en"), (7, sentence(2) + " end", "en")]
    assert [r[0] for r in kept(corpus_pipeline.one_of_similar, spark, rows)] == [7, None]


def test_quality_judges_each_row_by_its_own_text(spark, tmp_path):
    good = [sentence(i, 12) for i in range(80)]
    bad = [sentence(100 + i, 12).upper().replace(" ", "!! ") for i in range(80)]
    rows = [(i, t, "en") for i, t in enumerate(good + bad)]
    labels = [(i, int(i < 80)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, sentence(300, 12), "en"), (None, bad[0], "en"), (500, bad[1], "en"), (500, good[3], "en")]
    assert kept(corpus_pipeline.good_quality, spark, rows + odd, str(tmp_path)) == sorted(rows[:80] + [odd[0], odd[3]], key=str)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    extra = ("row", "file", "index", "first", "score", "document", "lang_pred", "own_1")
    rows = [(i, sentence(i, 12), "en", *[f"{c}{i}" for c in extra]) for i in range(40)]
    schema = DOCS + "".join(f", {c} string" for c in extra)
    docs = stored(spark.createDataFrame(rows, schema), "documents")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert sorted(map(tuple, docs.collect())) == rows, name
