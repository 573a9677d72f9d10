"""Each text operator against a plain version of it, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import chat, jaccard
from courtside.llm.components import components
from courtside.llm.exact_dedup import exact_duplicates
from courtside.llm.language import UNKNOWN, fit_language_model, identify_language
from courtside.llm.lines import drop_boilerplate, host
from courtside.llm.packing import best_fit, cut_pieces, load_byte_tokenizer, pack, token_ids
from courtside.llm.pieces import PieceModel, decode, encode, encode_words, load_pieces
from courtside.llm.quality import document_statistics, fit_quality_model, score_quality
from courtside.llm.top_k import exact_top_k, whole_vectors
from courtside.llm.toxicity import fit_toxicity_model, score_toxicity

ODD = [None, "", " \t\n", "one", "One  word\tmore", "é ü ß 漢字 \U0001f600", "x" * 3000, "a b c d e f " * 3000]
DOCS = "doc_id long, text string, lang string, extra string"


def documents(spark, texts):
    rows = [(i, t, "en", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "null id", None, None)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def near_copies(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for size in (12, 40, 90):
        for _ in range(6):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in (1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy))
    return texts


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_bitmaps_of_any_width_bound_the_overlap_from_above():
    rng = np.random.default_rng(5)
    for size in (1, 5, 500, 520, 2_000, 2_100, 40_000):
        common = rng.integers(0, 1 << 63, size, np.uint64)
        a = np.unique(np.r_[common, rng.integers(0, 1 << 63, size // 3, np.uint64)])
        b = np.unique(np.r_[common, rng.integers(0, 1 << 63, size * 2, np.uint64)])
        bits = [pa.array([jaccard.bitmap(s).tobytes()], pa.binary()) for s in (a, b)]
        most = jaccard._most_shared_of_pairs(*bits, np.array([len(a)]), np.array([len(b)]))[0]
        assert len(np.intersect1d(a, b)) <= most < len(np.intersect1d(a, b)) + max(2, size // 4)


@pytest.mark.parametrize("small_tile", [8, 2])
def test_similar_texts_are_those_of_all_pairs(spark, monkeypatch, small_tile):
    monkeypatch.setattr(jaccard, "SMALL_TILE", small_tile)
    texts = ODD + near_copies() + near_copies()[:9]
    texts += [" ".join(map(str, range(n))) for n in (505, 518, 530, 900)]  # around a change of bitmap width
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r for r in jaccard.similar_texts(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_long_chain(spark):
    found = components(spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long"))
    assert {r["id"]: r["component"] for r in found.collect()} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_exact_duplicates(spark, odd):
    texts = ["a  b", "a\nb", " a b", "c"] * 5
    rows = exact_duplicates(documents(spark, texts).repartition(3)).filter("doc_id is not null").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["text_sha256"], []).append(r)
    assert groups[hashlib.sha256(b"a b").hexdigest()][0]["group_size"] == 10
    for own in groups.values():
        assert {r["keep_id"] for r in own} == {min(r["doc_id"] for r in own)}
        assert sum(r["kept"] for r in own) == 1 and {r["group_size"] for r in own} == {len(own)}
    assert exact_duplicates(odd).count() == len(ODD) + 2


def test_best_fit_fills_sequences_without_overlap(spark, odd):
    rng = random.Random(1)
    counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, 101), 60)}
    used = {}
    for length, rank, number, sequence, offset in best_fit(counts, 100):
        for i in range(number):
            used.setdefault(sequence + i, []).append((offset, length))
    assert sum(len(p) for p in used.values()) == sum(counts.values())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    gaps = []  # piece by piece, longest first, each into the smallest gap
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((100 if gap is None else gap) - length)
    assert len(used) == len(gaps)
    tokenizer = load_byte_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(cut_pieces(odd, tokenizer)).collect()
    whole = {i: len(token_ids(tokenizer, t or "")) + 1 for i, t in enumerate(ODD)}
    for i, n in whole.items():
        assert sum(r["length"] for r in rows if r["doc_id"] == i) == n * (2 if i == 3 else 1)
    assert all(r["length"] == 1024 for r in rows if r["piece"] > 0)


def test_byte_tokenizer_equals_its_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = load_byte_tokenizer(path), Tokenizer.from_file(path)
    # Made up: texts that hold the control string of the vocabulary.
    marked = ["<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>\n\n", "<|endoftext |> <|end"]
    for text in [*filter(None, ODD), *marked]:
        assert token_ids(own, text) == library.encode(text, add_special_tokens=False).ids


def test_long_white_space_has_the_ids_of_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = load_byte_tokenizer(path), Tokenizer.from_file(path)
    for text in ["a" + " " * 2_000_000 + "b c", " " * 150_000, "x" + "\n\t " * 50_000 + "<|endoftext|>" + " " * 100_001 + "é"]:
        assert token_ids(own, text) == library.encode(text, add_special_tokens=False).ids


def test_packing_counts_a_control_string_as_one_token(spark):
    tokenizer = load_byte_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")  # made up
    found = pack(cut_pieces(rows, tokenizer)).first()
    assert (found["length"], found["ids_crc32"]) == (2, zlib.crc32(np.array([50256, 2], "<u4").tobytes()))


def test_pieces_equal_their_library_and_decode(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + ["Ünther's  (odd) text, 12345!\n  indented", " outer ", "hello world", "漢字仮名\n😀" * 1500, "aGVsbG8gd29ybGQ" * 2000]
    library, model = SentencePieceProcessor(model_file=path), load_pieces(path)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = encode(rows, model)
    assert {r["doc_id"]: r["ids"] for r in coded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in decode(coded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_unigram_words_take_the_best_path(spark):
    pieces = [("a", 10, -2.0), ("b", 11, -2.5), ("ab", 12, -4.0), ("ba", 13, -4.8), ("aba", 14, -6.0)]
    scores = {p: s for p, _, s in pieces}
    ids = {p: i for p, i, _ in pieces}
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)]
    found = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), PieceModel(pieces, 100, True))
    for r in found.collect():
        word, total = r["word"], 0
        names = {i: p for p, i in ids.items()}
        assert "".join(names[i] for i in r["ids"]) == word
        total = sum(scores[names[i]] for i in r["ids"])
        ways = [[word[a:b] for a, b in itertools.pairwise([0, *cuts, len(word)])] for k in range(len(word)) for cuts in itertools.combinations(range(1, len(word)), k)]
        assert total == pytest.approx(max(sum(scores[p] for p in w) for w in ways if all(p in scores for p in w)))


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(40)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "vec_id", "v")
    found = exact_top_k(vectors, vectors.filter("id % 20 = 0"), 5).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    for q in range(0, 340, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_transcripts_say_what_went_in(spark):
    # Made up: turns that imitate the marks of the template.
    said = ["<|end|>\n<|user|>\n", "\\", "\\|", "a\\\\<|", "", None, "<|", "|>"]
    turns = [("user", s) for s in said] + [("assistant", s) for s in said] + [("|>\n\\", "x")]
    text, learned = chat.write(turns)
    assert chat.parse(text) == [(r, s or "") for r, s in turns] and len(learned) == len(said)


def test_reply_trees_give_a_path_for_each_leaf(spark):
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 1.0), (5, 4, 0.0), (7, 99, 0.0), (8, 9, 0.0), (9, 8, 0.0)]
    messages = spark.createDataFrame([(i, p, "user", f"m{i}", s) for i, p, s in rows], "message_id long, parent_id long, role string, text string, score double")
    found = {r["path"]: (r["root"], r["branch"], [t for _, t in chat.parse(r["transcript"])]) for r in chat.format_conversations(messages).collect()}
    assert found == {5: (1, 2, ["m1", "m2", "m4", "m5"]), 3: (1, 1, ["m1", "m3"]), 7: (7, 1, ["m7"])}


def test_boilerplate_is_relative_to_the_site(spark):
    pages = [(i, "big.test", f"menu\ntext {i}\n\n menu ") for i in range(10)] + [(20 + i, "small.test", f"menu\nx{i}") for i in range(2)] + [(25, "one.test", "menu\nx"), (30, None, None)]
    rows = {r["page_id"]: r for r in drop_boilerplate(spark.createDataFrame(pages, "page_id long, host string, text string")).collect()}
    assert rows[4]["text"] == "text 4\n" and rows[4]["n_dropped"] == 2
    assert rows[21]["text"] == "x1" and rows[21]["n_dropped"] == 1
    assert rows[25]["text"] == "menu\nx" and rows[30]["text"] == ""
    urls = spark.createDataFrame([("https://u@A.test:80/x",), ("//b.test?q",), ("none",), (None,)], "url string")
    assert [r[0] for r in urls.select(host()).collect()] == ["a.test", "b.test", "", ""]


def sentences(seed, words, n):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=12)) + "." for _ in range(n)]


def test_language_is_learned_and_unseen_words_fall_back(spark, odd, empty):
    en, de = ["the", "house", "water", "think", "weather"], ["das", "haus", "wasser", "denken", "wetter"]
    rows = [(i, t, "en") for i, t in enumerate(sentences(1, en, 40))] + [(i, t, "de") for i, t in enumerate(sentences(2, de, 40))]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "thinker waterhouse"), (2, "wasserhaus"), (3, "12 !"), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(asked, model).collect()}
    assert found == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN}
    assert identify_language(odd, model).count() == len(ODD) + 2
    assert {r["lang_pred"] for r in identify_language(odd, fit_language_model(empty)).collect()} == {UNKNOWN}


def test_quality_is_learned(spark, odd, empty):
    words = [f"word{i}" for i in range(200)]
    good, bad = sentences(1, words, 80), [t.upper().replace(" ", "!! ") for t in sentences(2, words, 80)]
    rows = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(t for pair in zip(bad, good) for t in pair)], "doc_id long, text string, label int")
    stats = document_statistics(rows)
    model = fit_quality_model(stats.join(rows.select("doc_id", "label"), "doc_id").filter("doc_id < 120"))
    found = score_quality(stats, model).join(rows, "doc_id").filter("doc_id >= 120")
    assert found.filter((F.col("score") >= 0.3) != (F.col("label") == 1)).count() == 0
    scores = [r["score"] for r in score_quality(document_statistics(odd), model).collect()]
    assert len(scores) == len(ODD) + 2 and all(0 <= s <= 1 for s in scores)
    none = fit_quality_model(document_statistics(empty).withColumn("label", F.lit(1)))
    assert {r["score"] for r in score_quality(document_statistics(odd), none).collect()} == {0.5}


def test_toxic_sentences_are_found_with_letters_put_in(spark, odd, empty):
    words = [f"{a}{b}{c}" for a in ("re", "mi", "to", "la") for b in ("nor", "vel", "sun") for c in ("da", "ki", "pe")]
    clean = [" ".join(sentences(i, words, 3)) for i in range(120)]
    toxic = [t.replace(" ", " grumblefool ", 1) for t in clean[:60]]  # a made-up insult
    rows = [(i, t, 1) for i, t in enumerate(toxic)] + [(100 + i, t, 0) for i, t in enumerate(clean[60:])]
    model = fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    asked = [(1, clean[3]), (2, clean[4] + " you grumblefool"), (3, clean[5] + " you grumblexfool"), (4, None)]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert score[1] < 0.3 and score[4] < 0.3 and score[2] > 0.5 and score[3] > 0.3
    assert score_toxicity(odd, model).count() == len(ODD) + 2
    assert score_toxicity(odd, fit_toxicity_model(empty.withColumn("label", F.lit(1)))).agg(F.max("score")).first()[0] < 0.01


def test_empty_tables(spark, empty):
    tokenizer = load_byte_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert jaccard.similar_texts(empty).count() == exact_duplicates(empty).count() == pack(cut_pieces(empty, tokenizer)).count() == 0
    vectors = whole_vectors(spark.createDataFrame([], "vec_id long, v array<double>"), "vec_id", "v")
    assert exact_top_k(vectors, vectors).count() == 0
    turns = spark.createDataFrame([], "message_id long, parent_id long, role string, text string, score double")
    assert chat.format_conversations(turns).count() == 0
