"""Whitening, source divergence and token shards against plain versions, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from courtside.llm.divergence import source_divergence
from courtside.llm.wavelet import WaveletMatrix, document_digests, occurrences, token_counts, write_shards
from courtside.llm.whitening import leading_components, whiten
from courtside.sources.storage import new_folder

DOCS = "doc_id long, text string, lang string, source string, term string, key string"


@pytest.mark.parametrize("spread", [[9, 5, 3, 2, 1.5, 1, 0.5, 0.2, 0.1], [4, 4, 4, 2, 2, 1, 1, 1, 0], [1, 1 - 1e-12, 1e-9, 0, 0, 0, 0, 0, 0]])
def test_leading_components_of_any_spectrum(spread):
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(9, 9)))
    matrix = q @ np.diag(spread) @ q.T
    values, vectors = leading_components((matrix + matrix.T) / 2, 8)
    want = [v for v in spread if v > 0][:8]
    assert np.allclose(values, want, atol=1e-14 * 9, rtol=1e-6 if min(want) < 1e-6 else 1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [None] * 12, None), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, x string").repartition(5)
    found = whiten(frame, "vec_id", "v").collect()
    x = np.floor(np.vstack([data, data[:1]]) * 1024).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    got = defaultdict(dict)
    for r in found:
        got[r["component"]].setdefault(r["vec_id"], r["whitened"])
        assert r["n"] == 301 and r["identity_error"] < 1e-9
        assert abs(r["explained"] / (values[r["component"] - 1] / np.trace(np.cov(x.T, bias=True))) - 1) < 1e-9
    assert len(found) == 301 * 8 and 900 not in got[1]
    for c in range(8):
        mine = np.array([got[c + 1][i] for i in range(300)])
        assert np.allclose(mine * np.sign(mine @ want[:300, c]), want[:300, c], atol=1e-7)
    exact = {r["vec_id"]: r["deviation"] for r in found}
    sums = x.sum(axis=0)
    assert all(exact[i] == sum((301 * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in range(300))


def test_whitening_without_variance(spark):
    schema = "vec_id long, v array<double>"
    assert whiten(spark.createDataFrame([], schema), "vec_id", "v").count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema), "vec_id", "v").count() == 0


def plain_divergence(rows, least, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        spread = Counter(t for d in own for t in set(d[2]))
        kept = [t for t, n in spread.items() if n >= least]
        counts = {s: Counter(t for d in own if d[1] == s for t in d[2] if spread[t] >= least) for s in {d[1] for d in own}}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in counts if o != s]
            term = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(items)}
    return out


def test_divergence_is_that_of_every_document(spark):
    rng = random.Random(4)
    words = ["The", "cat", "Öl", "öl", "über", "sat", "x-ray", "漢字", "zz9top", "É", "rare"]
    rows = [(i, " ".join(rng.choices(words[: rng.randrange(3, 11)], k=rng.randrange(1, 30))), rng.choice(["en", "de", None]), rng.choice("abcd")) for i in range(150)]
    rows += [(500 + i, rows[0][1], "en", rng.choice("ab")) for i in range(40)]
    rows += [(600, None, "en", "e"), (601, "", "fr", None), (602, "lone", "fr", "b"), (603, "rare " * 5000, None, None)]
    rows = [(*r, "clash", "clash") for r in rows]
    found = source_divergence(spark.createDataFrame(rows, DOCS).repartition(4), 8, 3)
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows, 8, 3)
    assert found.count() == len(plain_divergence(rows, 8, 3))
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("size, largest", [(0, 0), (1, 0), (7, 1), (511, 5), (512, 40_000), (5000, 300)])
def test_wavelet_matrix_answers_like_the_plain_sequence(size, largest):
    ids = np.random.default_rng(size).integers(0, largest + 1, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert matrix.tokens().tolist() == ids.tolist()
    assert matrix.access(np.arange(size)).tolist() == ids.tolist()
    for token in {*ids[:20].tolist(), 0, largest + 1, 70_000}:
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == (ids == token).sum()


def test_token_shards_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    content = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    # Made-up texts, some with control characters, odd white space and the string of a special token.
    odd = [None, "", " \t\n", "It's  ONE\x1cword's end\x85", "Á é ̈x ΑΣ ΟΔΟΣ Σ", "漢字" * 900, "x" * 3000, "a<|endoftext|>b", "b a " * 3000, " " * 200_000 + "end"]
    texts = odd * 3
    rows = [(1000 - i, t, "en", "s", None, None) for i, t in enumerate(texts)] + [(None, "first", None, None, None, None)]
    shards = write_shards(spark.createDataFrame(rows, DOCS).repartition(3), content, 2, new_folder(spark, "tokens"), 5000)
    assert shards.count() > 3
    tokenizer, start, want = Tokenizer.from_str(content), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    found = [tuple(r) for r in document_digests(shards).collect()]
    assert sorted(found, key=lambda r: r[1]) == [w[:4] for w in want]
    assert {r["token"]: r["n"] for r in token_counts(shards, [2, 320]).collect()} == {t: sum(w[4].count(t) for w in want) for t in (2, 320)}
    assert sorted(tuple(r) for r in occurrences(shards, 320).collect()) == sorted((w[0], i) for w in want for i, t in enumerate(w[4]) if t == 320)
    assert document_digests(write_shards(spark.createDataFrame([], DOCS), content, 2, new_folder(spark, "tokens"))).count() == 0
