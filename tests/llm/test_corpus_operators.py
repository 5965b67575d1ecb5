"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tremora.llm import byte_bpe, chat, languages, mixing, near_duplicates, passages, quality, secrets, topk, warc
from tremora.workspace import stored

WORD = re.compile("[^\x20\x09-\x0D]+")
RANKS = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])


def invented_texts(n: int = 120, seed: int = 3) -> list[str | None]:
    """Texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=30))
    out: list[str | None] = [None, "", " \n\t", "one", "One", "a b c", "x " * 3000]
    for i in range(n):
        text = rng.choices(words, k=rng.randint(1, 120))
        if i % 5 == 0:
            text += [shared]
        out.append(" ".join(text))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = "changed"
            out += ["  ".join(text), out[-1]]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond those needed have names that operators use inside or return."""
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], "x", "y") for i, t in enumerate(invented_texts())]
    rows += [rows[20], (None, "no id here at all", None, None, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, size string")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


@pytest.mark.parametrize("length", [1, 13, 29])
def test_repeated_passages(docs, length):
    rows = [(r.doc_id, words_of(r.text)) for r in docs.collect()]
    first: dict[tuple, int] = {}
    for i, w in sorted((r for r in rows if r[0] is not None)):
        for p in range(len(w) - length + 1):
            first.setdefault(tuple(w[p : p + length]), i)
    want = []
    for i, w in rows:
        gone = [False] * len(w)
        for p in range(len(w) - length + 1):
            if i is not None and first[tuple(w[p : p + length])] < i:
                gone[p : p + length] = [True] * length
        want.append((i, len(w), sum(gone), " ".join(a for a, g in zip(w, gone, strict=True) if not g)))
    assert sorted(map(tuple, passages.remove_repeats(docs, length).collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("small,block", [(512, 1000), (2, 3)])
def test_near_duplicates(docs, monkeypatch, small, block):
    monkeypatch.setattr(near_duplicates, "SMALL", small)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", block)
    sets, parent = {}, {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = words_of((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
        parent[r.doc_id] = r.doc_id

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    want = {(i, len(s), root(i), root(i) == i) for i, s in sets.items()} | {(None, 2, None, True)}
    assert set(map(tuple, near_duplicates.near_duplicates(docs, size=4).collect())) == want


def test_near_duplicates_in_a_large_group(spark, monkeypatch):
    """Hundreds of copies with one to three changed words, some texts that share only half, and strangers."""
    monkeypatch.setattr(near_duplicates, "SMALL", 40)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 60)
    rng = random.Random(12)
    base, texts = [f"w{i}" for i in range(100)], []
    for i in range(420):
        text = list(base)
        for at in rng.sample(range(100), rng.randint(1, 3)):
            text[at] = f"x{rng.random()}"
        texts.append(text[: 50 if i % 20 == 0 else 100] + [f"y{i}.{j}" for j in range(50 if i % 20 == 0 else 0)])
    texts += [[f"z{i // 2}.{j}" for j in range(30 + i % 2)] for i in range(40)]
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, size=4).collect()}
    assert [got[i] for i in range(len(texts))] == label


def test_trees_keep_links_together_down_to_the_last_level(spark):
    """Pairs whose sketches agree in each position with a probability of 0.8, in nodes that never get small."""
    rng, pairs = np.random.default_rng(9), 20_000
    left = rng.integers(0, 2**30, (pairs, near_duplicates.POSITIONS), np.int32)
    right = np.where(rng.random(left.shape) < 0.8, left, left + 1)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"id": np.arange(2 * pairs), "sketch": [*left, *right]}), f"{folder}/sets.parquet")
    sets = spark.read.parquet(f"{folder}/sets.parquet").repartition(8).withColumn("home", F.lit(None).cast("long"))
    nodes = near_duplicates._roots(sets)
    for _ in range(near_duplicates.LEVELS):
        met = near_duplicates._branch(nodes).groupBy("node", (F.col("id") % pairs).alias("pair")).agg(F.count("*").alias("n")).where("n = 2")
        met = stored(met.select("node", F.explode(F.array("pair", F.col("pair") + pairs)).alias("member")), "met")
        nodes = met.join(sets, F.col("member") == F.col("id")).select("node", "id", "home", "sketch")
    assert pairs - met.where(F.col("member") < pairs).select("member").distinct().count() < pairs / 1000


def test_bpe_equals_the_reference_encoder():
    import tiktoken

    pattern = byte_bpe.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    reference = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=byte_bpe.parse_ranks(RANKS), special_tokens={})
    rng = random.Random(1)
    texts = invented_texts(30) + ["a" * 999, " " * 99 + "x", "it's 're \x1c\x85　b", "<|endoftext|>", "aaaab" * 50]
    texts += ["".join(rng.choices("abcdeht'ing  \né中1", k=80)) for _ in range(500)]
    codec = byte_bpe.ByteBpe(byte_bpe.parse_ranks(RANKS))
    known = {}
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, codec.encode(texts, known), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text or "")
            assert codec.decode(ids) == (text or "").encode()


def test_token_ids_keep_all_rows_and_columns(docs):
    got = byte_bpe.encode_texts(docs, RANKS)
    assert got.columns == [*docs.columns, "token_ids"]
    assert got.count() == docs.count()


def test_chat_windows_round_trip(spark):
    awkward = ["<|turn|>user\nhi<|end|>\n", "\\", "\\n<|", None, "", "plain \\### text", "long words " * 300]
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant", None, "odd\nrole\\"]) if t else "system", rng.choice(awkward), "x")
             for c in range(12) for t in range(rng.randint(1, 20))]
    turns += [turns[3], (None, None, "user", "no conversation", "x")]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, window string"), budget=200)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learnt = "".join(t[2] for t in own if t[1] == "assistant")
        said = "".join(f"{t[1]}\n{t[2]}\n" for t in own)
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_later_windows_repeat_the_system_turn_wherever_it_stands(spark):
    turns = [(1, None, "user", "before all"), (1, 0, "system", "be kind")] + [(1, t, "user", f"turn {t} " + "word " * 30) for t in range(1, 9)]
    turns += [(2, 0, "user", "no system " * 40), (2, 1, "user", "turn " * 60)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=100)
    got = {c: [r.text for r in windows.where(F.col("conv_id") == c).orderBy("window").collect()] for c in (1, 2)}
    assert len(got[1]) > 2 and all(text.count("be kind") == 1 for text in got[1])
    assert all(text.startswith("<|turn|>system\nbe kind") for text in got[1][1:]) and "system\n" not in "".join(got[2])


def test_mix_meets_its_targets(spark, docs):
    mix = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, mix), key=repr) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=repr)
    size, rows = {}, docs.collect()
    for r in rows:
        size[r.source] = size.get(r.source, 0) + len(words_of(r.text))
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [1, 2, 3, 1], strict=True))
    target, open_ = {}, set(size)
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in size if s not in open_)
        target = {s: left * weight[s] / sum(weight[o] for o in open_) if s in open_ else 3 * size[s] for s in size}
        over = {s for s in open_ if target[s] > 3 * size[s]}
        if not over:
            break
        open_ -= over
    largest = max(r.size for r in mix)
    for source in size:
        own = [r for r in mix if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in own) - target[source]) <= largest / 2 + 1
    assert len(mix) == len(rows) and all(r.taken <= 3 * r.size for r in mix)


@pytest.mark.parametrize("scale", [1, 2**28])
def test_top_k_equals_brute_force(spark, scale):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 4, 5) * scale).tolist()) for i in range(700)]
    rows += [(900, None), (None, [1] * 5), (901, [10**9] * 5), (902, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(table.where("vec_id % 50 = 0"), table, 5).collect()
    known = {i: v + [0] * (5 - len(v)) for i, v in rows if i is not None and v is not None}
    want = []
    for q in (i for i in known if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v, strict=True)), i) for i, v in known.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk.top_k(table.limit(0), table).count() == 0


def test_archives_round_trip(spark):
    between = "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u\n", between * 3), (2, None, "WARC/1.1\r\n" + "x" * 200), (3, "a", "\r\n" * 180 + between), (4, "a", "é" * 5000),
             (5, "b", "é" * 5000), (5, "b", "é" * 5000), (6, "", None), (7, "", ""), (None, "c", "WARC/1.1\r\n" * 40)]
    for size in (65, 1_000_000):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, size)
        got = sorted(map(tuple, warc.read_pages(spark, path).collect()), key=repr)
        want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                 "revisit" if i == 5 else "response", 4 if i == 5 else None) for i, _, h in pages]
        assert got == sorted(want, key=repr)


def test_secrets_of_one_text():
    encoding = secrets._encoding(RANKS)
    key = "".join(random.Random(4).choices("ABCDEFabcdefGHIJKLmnopqrXYZ0123456789", k=40))
    digest, access = hashlib.sha1(b"x").hexdigest(), "AKIA" + "Q7" * 8
    text = f'é API_KEY = "{key}" {access} {digest} see {key[::-1]} and 123e4567-e89b-12d3-a456-426614174000 token: short'
    got = [(text[a:b], kind) for a, b, kind in secrets.find_secrets(text, encoding)]
    assert got == [(f'API_KEY = "{key}', "assign"), (access, "access"), (digest, "hex"), (key[::-1], "random")]
    assert secrets.find_secrets("", encoding) == [] == secrets.find_secrets("ordinary words, internationalisation2go", encoding)


def test_redaction_keeps_rows_and_columns(spark, docs):
    secret = spark.createDataFrame([(1, "my password=hunter2hunter2 ok"), (2, None)], "doc_id long, text string")
    assert [r.text for r in secrets.redact_secrets(secret, RANKS).orderBy("doc_id").collect()] == ["my [secret] ok", None]
    clean = secrets.redact_secrets(docs, RANKS)
    assert clean.columns == docs.columns
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, docs.collect()))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrst"}
    make = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, make(lang, 40), lang) for i, lang in enumerate([*letters] * 40)]
    model = languages.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, make(lang, 30), lang) for i, lang in enumerate([*letters] * 20)]
    new += [(100, None, "und"), (101, "12 !?", "und"), (102, "", "und")]
    got = languages.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    both = languages.identify(make("aa", 200) + " " + make("cc", 100), *model)
    assert both[0] == "aa" and set(both[2]) == {"aa", "cc"} and both[2]["cc"] == pytest.approx(1 / 3, abs=0.05)


def test_quality_counts_and_verdict(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    good = [(i, " ".join(word() for _ in range(60)), 1) for i in range(200)]
    bad = [(1000 + i, " ".join(word() + "$$%" for _ in range(60)), 0) for i in range(30)]
    block = " ".join(word() for _ in range(8))
    odd = [(2000, None, None), (2001, "", None), (2002, f"{block} x {block}\n{block} x {block}\n\n#é", None)]
    table = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(table.drop("quality"), table.select("doc_id", "quality")).collect()}
    assert all(got[i].kept for i, _, _ in good) and not any(got[i].kept for i, _, _ in bad)
    assert (got[2000].n_words, got[2000].base_failed, got[2001].kept) == (0, True, False)
    r = got[2002]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (35, 4 * 48 + 4, 1, 1, 34)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = languages.train_languages(none)
    for result in (passages.remove_repeats(none), near_duplicates.near_duplicates(none), mixing.mix_sources(none),
                   quality.judge_quality(none, labels), byte_bpe.encode_texts(none, RANKS), secrets.scan_secrets(none, RANKS),
                   languages.identify_languages(none, model)):
        assert result.count() == 0
    assert [r.lang_pred for r in languages.identify_languages(docs.limit(3), model).select(F.col("lang_pred")).collect()] == ["und"] * 3
