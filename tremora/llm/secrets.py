"""Secret scans: known forms of credentials, and random strings found by how badly they tokenize.

A byte-level BPE vocabulary spells ordinary words with few tokens. A random string needs
nearly one token for every two characters, whatever its form, so a low ratio of characters
to tokens exposes keys that no pattern describes. Digests and identifiers are random too;
their known forms are set aside first.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.arrow_text import add_text_columns
from tremora.llm.byte_bpe import SPLIT_PATTERN, parse_ranks, read_ranks
from tremora.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Every access key, long hex run and random candidate holds such a run.
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Random strings of digests and identifiers that are published on purpose.
_PUBLIC = re.compile(
    r"(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"  # UUID
    r"|(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"  # MD5 to SHA-512
    r"|(?:md5|sha1|sha224|sha256|sha384|sha512)[-=:][0-9a-z+/=_-]+"  # integrity attribute
    r"|[0-9+/_=-]+)")  # numbers and rules

_CODECS: dict[bytes, object] = {}


def _encoding(ranks: str):
    import tiktoken

    key = hashlib.sha256(ranks.encode()).digest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = tiktoken.Encoding(
            "scan", pat_str=SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
            mergeable_ranks=parse_ranks(ranks), special_tokens={})
    return _CODECS[key]


def find_secrets(text: str, encoding, min_length: int = 20, max_ratio: float = 2.0) -> list[tuple[int, int, str]]:
    """The secrets of one text as (start, end, kind) in code points, end exclusive.

    ``assign``: a value of 8 or more characters given to a password, secret, token or key;
    ``access``: a cloud access key id; ``hex``: 32 or more hexadecimal digits; ``random``:
    a run of ``min_length`` or more key characters, mixing digits with letters, that takes
    more than one token per ``max_ratio`` characters, is of no public form and lies
    outside the other spans.
    """
    spans = []
    folded = text.lower()
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    runs = list(_LONG_RUN.finditer(text))
    if runs:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
        starts, ends = [], []  # of stretches that the spans cover
        for start, end, _ in sorted(spans):
            if ends and start <= ends[-1]:
                ends[-1] = max(end, ends[-1])
            else:
                starts.append(start)
                ends.append(end)
        for run in runs:
            start, end = run.span()
            value, following = run[0], bisect_right(ends, start)
            if (
                end - start >= min_length
                and any(c.isdigit() for c in value)
                and any(c.isalpha() for c in value)
                and not (following < len(starts) and starts[following] < end)
                and not _PUBLIC.fullmatch(value)
                and end - start < max_ratio * len(encoding.encode_ordinary(value))
            ):
                spans.append((start, end, "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, ranks: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start``, ``end`` (exclusive) and ``kind``.

    Offsets count code points of the whole text. Null and empty texts have none. ``ranks``
    is the content of a rank file for byte-level BPE.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: list) -> list:
        encoding = _encoding(shared.value)
        return [[[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t or "", encoding)]
                 for t in texts]]

    return add_text_columns(docs, "secrets array<struct<start: int, end: int, kind: string>>", compute, text, keep_text)


def redact_secrets(docs: DataFrame, ranks: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one mask.

    Rows and columns stay as they are, null texts too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def clean(value: str | None, encoding) -> str | None:
        if not value:
            return value
        parts, at = [], 0
        for start, end, _ in find_secrets(value, encoding):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def compute(texts: list) -> list:
        encoding = _encoding(shared.value)
        return [[clean(t, encoding) for t in texts]]

    order = docs.columns
    return add_text_columns(docs, f"`{text}` string", compute, text).select(*[F.col(f"`{c}`") for c in order])


def secret_digests(found: DataFrame) -> DataFrame:
    """Per document: spans of each pattern kind counted, those of all three digested, and all spans listed."""
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The secrets of every document. ``tokenizers`` is the folder of rank files, by default
    the one that the environment variable ``TOKENIZER_DIR`` names."""
    import os

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ranks = read_ranks(tokenizers or os.environ["TOKENIZER_DIR"])
    return secret_digests(scan_secrets(docs, ranks, keep_text=False))
