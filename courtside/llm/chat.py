"""Chat transcripts from reply trees.

Messages point to the message they answer.  Self-joins follow these links, doubling the distance
each time, until every leaf knows the whole path to its root; a tree of depth d takes log2(d) joins.
Branches of one root are ranked by the summed score of their messages, and each chosen path is
written as one text.

The template opens each turn with ``<|role|>``, a line break, the text, and ``<|end|>``.  Inside texts and
roles a backslash goes before every backslash and every bar, so no text can imitate a mark, and :func:`parse` gets back exactly what went in.

Null texts and roles count as empty.  A message whose parent is missing, or null, is a root.
Messages on a circle of links have no root and are left out.  Repeated ids are different messages
with the same children.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import stored

LEARNED_ROLE = "assistant"
_TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n((?:[^\\<]|\\.|<(?!\|))*)<\|end\|>\n", re.S)


def _escape(text: str | None) -> str:
    return (text or "").replace("\\", "\\\\").replace("|", "\\|")


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def write(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of (role, text) turns, and the spans of it that a model learns to write."""
    out, learned, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{_escape(role)}|>\n", _escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}<|end|>\n")
        at += len(out[-1])
    return "".join(out), learned


def parse(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a transcript."""
    return [(_unescape(m[1]), _unescape(m[2])) for m in _TURN.finditer(transcript)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``path`` (id of its leaf), ``message``, ``place`` from the leaf, ``root``.

    ``messages`` has ``message_id`` and ``parent_id``.
    """
    links = messages.select("message_id", "parent_id").filter("message_id is not null").distinct()
    known = links.select(F.col("message_id").alias("parent_id")).distinct().withColumn("found", F.lit(True))
    links = links.join(known, "parent_id", "left").select("message_id", F.when(F.col("found"), F.col("parent_id")).alias("parent_id"))
    leaves = links.join(links.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti").select("message_id").distinct()
    hops = stored(links.filter("parent_id is not null").select(F.col("message_id").alias("low"), F.col("parent_id").alias("high")), "replies")
    paths = stored(leaves.select(F.col("message_id").alias("path"), F.col("message_id").alias("message"), F.lit(0).cast("long").alias("place")), "paths")
    most, step = links.count(), 1
    while step <= most and not hops.isEmpty():
        above = paths.join(hops, paths["message"] == hops["low"]).select("path", F.col("high").alias("message"), (F.col("place") + step).alias("place"))
        longer = hops.alias("a").join(hops.alias("b"), F.col("a.high") == F.col("b.low")).select("a.low", "b.high")
        paths, hops, step = stored(paths.union(above), "paths"), stored(longer, "replies"), 2 * step
    top = Window.partitionBy("path")
    return paths.withColumn("root", F.max_by("message", "place").over(top))


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One transcript per chosen path.

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.  The ``branches`` best
    paths of each root are written, all by default; equal scores go to the smaller leaf id.  Returns
    ``root``, ``path``, ``branch`` (rank from 1), ``transcript`` and ``learned``, the spans under the loss mask.
    """
    turns = messages.select(F.col("message_id").alias("message"), "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    whole = reply_paths(messages).join(turns, "message").groupBy("root", "path").agg(
        F.sum("score").alias("total"),
        F.sort_array(F.collect_list(F.struct((-F.col("place")).alias("at"), "role", "text"))).alias("turns"),
    )
    ranked = whole.withColumn("branch", F.row_number().over(Window.partitionBy("root").orderBy(F.desc("total"), "path")))
    if branches is not None:
        ranked = ranked.filter(F.col("branch") <= branches)
    template = write

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [template([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("root", "path", "branch")), pa.array([t[0] for t in texts], pa.string()),
                 pa.array([[{"start": a, "stop": b} for a, b in t[1]] for t in texts], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                ["root", "path", "branch", "transcript", "learned"],
            )

    kind = ranked.schema["path"].dataType.simpleString()
    return ranked.select("root", "path", "branch", "turns").mapInArrow(
        render, f"root {kind}, path {kind}, branch int, transcript string, learned array<struct<start: long, stop: long>>"
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What each transcript says, read back from its text: turns, learned text and length."""
    read, plain = parse, _unescape

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("transcript").to_pylist(), batch.column("learned").to_pylist()):
                turns = read(text)
                said = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode("utf-8", "surrogatepass"))
                learned = "".join(plain(text[s["start"] : s["stop"]]) for s in spans)
                rows.append((len(turns), said.hexdigest(), len(learned), hashlib.sha256(learned.encode("utf-8", "surrogatepass")).hexdigest(), len(text)))
            columns = [*map(list, zip(*rows))] or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("root", "path", "branch")), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["root", "path", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = transcripts.schema["path"].dataType.simpleString()
    return transcripts.mapInArrow(
        digest,
        f"root {kind}, path {kind}, branch int, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
