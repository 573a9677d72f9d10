"""How the word use of each source differs from the other sources of its language.

Equal texts of one language are collapsed first: each distinct text is split into terms once and counts
as often as its documents occur in every source.  A language keeps the terms of at least
``least_documents`` of its documents.  A term's share in a source, or in the whole language, is

    p = 1 + floor(10^9 (count + 5) / (N + 5 V))

with N the sum of ``count`` over the V kept terms.  Two sources differ by the sum of |p - q| over all
kept terms.  Most counts are 0, so the sum starts as if every count were, corrects it for the terms of each
source, grouped by their count, and then for the terms that both have.

A term is a run of letters A to Z, upper case read as lower case, and characters beyond ASCII.  Null
text, language and source count as empty.  Sources without terms take part; without kept terms all
differences are 0.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
HELD_TERMS = 1_000_000  # in a task before it passes them on
_COUNTS = {"lang": "string", "term": "string", "source": "string", "count": "long", "documents": "long"}
# UTF-8 bytes: lower-case letters and bytes beyond ASCII stay, upper-case letters change, the rest ends a term.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``uses``, the number of documents by source, of every distinct text of a language."""
    clean = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    keyed = clean.withColumn("key", F.sha2("text", 256))
    by_source = keyed.groupBy("lang", "key", "source").agg(F.count("key").alias("n"))
    uses = by_source.groupBy("lang", "key").agg(F.collect_list(F.struct("source", "n")).alias("uses"))
    return keyed.groupBy("lang", "key").agg(F.max("text").alias("text")).join(uses, ["lang", "key"]).drop("key")


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``source``, ``count`` and the number of ``documents`` of the term there.

    Tasks add up before they pass on their counts.  All rows of a term in a language are then in one
    partition; there are at most as many as the language has sources.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(dict)  # (lang, source) -> term -> count and, in the low 48 bits, documents

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in held.items():
                if not own:
                    continue
                count = [v >> 48 for v in own.values()], [v & (1 << 48) - 1 for v in own.values()]
                names = [pa.array([n]).take(pa.array(np.zeros(len(own), np.int64))) for n in (lang, source)]
                term = pa.array(own, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([names[0], term, names[1], *map(pa.array, count)], list(_COUNTS))
            held.clear()

        for batch in batches:
            langs, uses = batch.column("lang").to_pylist(), batch.column("uses").to_pylist()
            for lang, text, by_source in zip(langs, batch.column("text"), uses):
                found = Counter(text.as_py().encode().translate(_LETTERS).split())
                for use in by_source:
                    own, n = held[lang, use["source"]], use["n"]
                    for term, count in found.items():
                        own[term] = own.get(term, 0) + n * (count << 48 | 1)
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    schema = ", ".join(f"{name} {kind}" for name, kind in _COUNTS.items())
    each = texts.select("lang", "text", "uses").mapInArrow(split, schema).repartition("lang", "term")
    return each.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, kept: Column) -> Column:
    """p of a term; decimals keep the product exact for counts of any size."""
    scaled = (count + F.lit(5)).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, (total + F.lit(5) * kept).cast("decimal(19,0)"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first).

    Part ``pair`` has the difference from every other source of the language.  Part ``term`` has up to
    ``top_terms`` terms that the source uses more than the language does, and by how much.
    """
    everywhere = Window.partitionBy("lang", "term")
    counts = term_counts(distinct_texts(docs))
    for total, column in (("in_lang", "count"), ("in_documents", "documents")):
        counts = counts.withColumn(total, F.sum(column).over(everywhere))
    used = stored(counts.filter(F.col("in_documents") >= least_documents).drop("documents", "in_documents"), "kept-terms")
    terms = used.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang"))
    langs = terms.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sources = sources.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    none = F.when(F.col("kept") > 0, share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))).otherwise(F.lit(0).cast("long"))
    sources = stored(sources.withColumn("p0", none), "sources")

    shares = used.join(sources, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("kept")))
    own, other = shares.select("lang", "term", "source", "p", "p0"), sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))

    # If the other source had none of the kept terms, and this one only those grouped here by count.
    steps = own.groupBy("lang", "source", "p", "p0").agg(F.count("p").alias("times"))
    pairs = steps.join(other, "lang").filter("source != item")
    one_sided = pairs.groupBy("lang", "source", "item").agg(F.sum(F.expr("times * (abs(p - q0) - abs(p0 - q0))")).alias("value"))
    swapped = one_sided.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    flat = sources.join(other, "lang").filter("source != item").select("lang", "source", "item", F.expr("kept * abs(p0 - q0)").alias("value"))
    theirs = own.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    both = own.join(theirs, ["lang", "term"]).filter("source < item").groupBy("lang", "source", "item").agg(
        F.sum(F.expr("abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0)")).alias("value")
    )
    turned = both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    found = flat.unionByName(one_sided).unionByName(swapped).unionByName(both).unionByName(turned)
    differences = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = share(F.col("in_lang"), F.col("lang_total"), F.col("kept"))
    marked = shares.select("lang", "source", F.col("term").alias("item"), (F.col("p") - q).alias("value")).filter("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(differences, "pair").unionByName(ranked(marked, "term").filter(F.col("rank") <= top_terms))
