"""Token files, ranked search and hard negatives against round trips and brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import tempfile

import numpy as np
import pytest

from tremora.llm import negatives, ranked_search, token_files

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", encoding="utf-8") as f:
        return f.read()


def invented_documents(seed: int = 4, n: int = 400) -> list[tuple[int | None, str | None, str]]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Éa", "x-y", "q_r", "中文", "it's", "  a\t", "b \n c"]
    common = " ".join(rng.choices(words, k=40))
    rows = [(i, " ".join(rng.choices(words[: rng.randint(2, len(words))], k=rng.randint(1, 90)))) for i in range(n)]
    rows += [(n + i, common) for i in range(n // 4)]
    rows += [(5000, None), (5001, ""), (5002, " \n.. "), (5003, "<|endoftext|> w1"), (5004, "w1 w2 " * 4000), (None, "w1 no id"), (7, common)]
    return [(*r, "x") for r in rows]


@pytest.mark.parametrize("block,remembered", [(65_536, 64_000_000), (300, 0)])
def test_token_files_round_trip(spark, tokenizer, monkeypatch, block, remembered):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK", block)
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    known = Tokenizer.from_str(tokenizer)
    known.encode_special_tokens = True
    rows = invented_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").repartition(5)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    token_files.write_token_files(token_files.encode_documents(docs, tokenizer, end_id=2), path)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in got]
    want = [(i, [*known.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows]
    assert sorted(zip([r.doc_id for r in got], ids, strict=True), key=repr) == sorted(want, key=repr)
    assert [r.doc_id or -1 for r in got] == sorted(i or -1 for i, _, _ in rows)
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_new_words_reach_the_tokenizer_in_small_texts(tokenizer, monkeypatch):
    """The library's memory grows with the text that it encodes at once. Words are invented for the test."""
    encoder, sizes = token_files.WordEncoder(tokenizer), []
    plain = encoder._ids
    text = " ".join(f"w{n * 7919:x}" for n in range(20_000))
    want = plain([text])[0]
    monkeypatch.setattr(encoder, "_ids", lambda texts: sizes.extend(map(len, texts)) or plain(texts))
    assert encoder.encode([text])[0].tobytes() == want
    assert max(sizes) < len(text) / 5


def test_words_with_other_marks_are_not_encoded_again(tokenizer):
    """The tokenizer takes most of the time, so it gets a word once, whatever marks follow. Words are invented for the test."""

    class Counting:
        def __init__(self, inner):
            self.inner, self.model = inner, self

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

        def tokenize(self, text):
            given.append(text)
            return self.inner.model.tokenize(text)

    encoder, given = token_files.WordEncoder(tokenizer), []
    words = ["".join(random.Random(n).choices("aeiourstné", k=9)) for n in range(300)]
    text = " ".join(w + mark for mark in ("", ",", ".", "!!", ";", ").", ".\nThen", ":") for w in words)
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = Counting(encoder.tokenizer)
    assert encoder.encode([text])[0].tolist() == want
    assert sum(map(len, given)) < len(text) / 4


@pytest.mark.parametrize("pattern", [None, r"[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s+(?!\S)|\s+"])
def test_any_text_is_encoded_as_the_tokenizer_does(tokenizer, pattern):
    """Texts are strung together at random for the test; ``pattern`` cuts them in another way."""
    from tokenizers import Regex, Tokenizer, pre_tokenizers

    known = Tokenizer.from_str(tokenizer)
    if pattern:
        known.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    encoder = token_files.WordEncoder(known.to_str())
    known.encode_special_tokens = True
    parts = ["a", "The", "Éa", "×", "'", "'s", "'ll", ",", ".", "!!", "<|endoftext|>", "\n", "\n\n", "\t", "\r\n", "  ", "\u00a0",
             "\x85", "\x00", "1", "23", "²", "中文", "ʰ", "e\u0301", "_", "~", "\\", "\u200b", "😀", "Ġ", "Ā", *[" "] * 12]
    rng = random.Random(3)
    for _ in range(3):  # later texts find words that are known already
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1000)]
        assert [ids.tolist() for ids in encoder.encode(texts)] == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


def test_token_files_of_no_documents(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    token_files.write_token_files(token_files.encode_documents(docs, tokenizer), path)
    assert token_files.read_token_files(spark, path).count() == 0
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"  # a document without ids
    token_files.write_token_files(token_files.encode_documents(spark.createDataFrame([(1, None)], docs.schema), tokenizer), path)
    assert [tuple(r) for r in token_files.read_token_files(spark, path).collect()] == [(1, 0, b"")]


def test_code_lengths_are_the_best_within_the_limit():
    def optimum(counts: list[int], longest: int) -> int:
        """Least total bits, by trying every code that fills the tree, longest words first."""
        counts = sorted(counts)

        def least(i: int, bits: int, room: int) -> float:
            if i == len(counts):
                return 0
            return min((counts[i] * b + least(i + 1, b, room - 2 ** (longest - b))
                        for b in range(bits, 0, -1) if room >= 2 ** (longest - b) * 1), default=math.inf)

        return least(0, longest, 2**longest)

    rng = random.Random(1)
    for n in (2, 3, 5, 7):
        for longest in (3, 4, 6):
            counts = [rng.choice([1, 2, 5, 100, 1000]) for _ in range(n)]
            lengths = token_files.code_lengths(np.array(counts), longest)
            assert lengths.max() <= longest and (0.5**lengths).sum() == 1
            assert int((lengths * counts).sum()) == optimum(counts, longest)


@pytest.mark.parametrize("leaf,terms", [(64, 8192), (2, 5)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, leaf, terms):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms)
    rows = invented_documents()
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(["W1", "w2", "w30", "éa", "Éa", "中文", "w59", "none", "it's", "y"], k=rng.randint(1, 9)))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "absent"), items[3]]
    fold = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(t or "")]
    held = [(i, fold(t)) for i, t, _ in rows]
    n_docs, n_terms = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    want = []
    for item, text in set(items):
        scores = []
        for i, own in held:
            if i is None or not own:
                continue
            m, score = 100 - 75 + 75 * len(own) * n_docs // n_terms, 0
            for term in fold(text):
                tf, df = own.count(term), sum(term in w for _, w in held) if term in own else 0
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i))
        want += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:10], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = ranked_search.ranked_search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_ranked_search_in_several_passes_and_on_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame(invented_documents(n=50), "doc_id long, text string, score string")
    items = spark.createDataFrame([(i, f"w{i} w1") for i in range(12)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.ranked_search(docs, items).collect()))
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 30)
    assert sorted(map(tuple, ranked_search.ranked_search(docs, items).collect())) == whole
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0 == ranked_search.ranked_search(docs, items.limit(0)).count()


def test_search_leaves_out_subtrees_that_cannot_matter():
    rng = np.random.default_rng(5)
    offsets = np.arange(4097) * 2
    first = np.sort(rng.integers(0, 64, 4096))
    terms = np.column_stack((first, np.full(4096, 64))).reshape(-1)
    trie = ranked_search.Trie(offsets, terms, np.ones(8192, np.int64), np.full(4096, 100))
    weights, best = np.zeros(65, np.int64), []
    weights[7] = 5
    scored = ranked_search.search_trie(trie, np.arange(4096), weights, trie.limits(np.arange(65)) @ weights, best, 10)
    assert sorted(-i for _, i in best) == np.flatnonzero(first == 7)[:10].tolist() and scored <= 4


@pytest.mark.parametrize("anchors,candidates", [(1024, 16_384), (3, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchors, candidates):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", anchors)
    monkeypatch.setattr(negatives, "CANDIDATES_AT_ONCE", candidates)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.1, 20).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(20)]  # copies tie
    rows += [(900, None, 1), (901, [0.5, None], 1), (902, [float("nan")], 1), (903, [0.1] * 20, None), (904, [0.25], 7), (800, [0.3], 9)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, `a.b` string")
    vectors = negatives.labelled_vectors(table)
    got = negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"))
    known = {i: (np.pad(np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), (0, 20 - len(v))), label)
             for i, v, label in rows if i not in (900, 901, 902, 903)}
    want = []
    for a in (i for i in known if i % 10 == 0):
        scores = sorted((-int(known[a][0] @ v), i, label) for i, (v, label) in known.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == known[a][1]][:5]:
            inside = [(s, i) for s, i, label in scores if label != known[a][1] and 30 * -p <= 100 * -s <= 90 * -p]
            want += [(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(inside[:10], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_scan_drops_candidates_before_reading_them_in_full():
    rng = np.random.default_rng(1)
    columns = rng.integers(-100, 100, (64, 2000)) // np.arange(1, 65)[:, None]
    anchor = columns[:, 0]
    found, scores, read = negatives.scan_columns(
        anchor, columns, columns.min(axis=1), columns.max(axis=1), np.arange(2000), [(negatives.LOWEST, negatives.HIGHEST)], 5)
    exact = anchor @ columns
    assert read < columns.size / 2 and set(np.argsort(-exact)[:5]) <= set(found.tolist()) and (scores == exact[found]).all()
