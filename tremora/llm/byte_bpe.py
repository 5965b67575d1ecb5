"""Byte-level BPE encoding and decoding of whole texts.

Each Arrow batch of texts is treated as a small corpus: its distinct new pieces are laid
out in one array, an index leads from each mergeable token pair to the places where it
occurs, and merges are replayed over all pieces together in rank order, each touching
only the neighbours of the places it joins. Encoded pieces are remembered, so a frequent
word is merged once per task.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.arrow_text import add_text_columns
from tremora.sources.tables import read_table

#: The split pattern that belongs to the vocabulary; white space as Unicode defines it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def parse_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file (``base64 rank``)."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


#: A space before a visible character always starts a piece, so texts can be cut there.
_CUT = re.compile(r" (?=\S)")


def _concat(parts: list[np.ndarray]) -> np.ndarray:
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


class ByteBpe:
    """Encoder and decoder for one vocabulary. ``remember`` bounds the stretches of text that are kept
    in the memory given to ``encode``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remember: int = 300_000):
        self.gap = max(ranks.values()) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.gap + 1) + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.pair_rank = pairs
        tokens = [b""] * self.gap
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.pieces = regex.compile(pattern).findall
        self.remember = remember

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each adjacent pair joins into, or -1."""
        pair = left * (self.gap + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)

    def encode_word(self, word: bytes) -> list[int]:
        """One word alone: join its lowest-ranked pair, leftmost first, until none is left."""
        ids = self.single[np.frombuffer(word, np.uint8)].tolist()
        while True:
            best = min(((self.pair_rank.get(a * (self.gap + 1) + b, self.gap), i)
                        for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False))), default=(self.gap, 0))
            if best[0] == self.gap:
                return ids
            ids[best[1] : best[1] + 2] = [best[0]]

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word (little-endian, four bytes each), by replaying merges.

        ``places`` is the inverted index: it leads from a mergeable pair, named by its rank,
        to the positions where it stands in the words. Ranks are taken in rising order; each
        joins all its places at once and looks up anew only the pairs beside them. Where a
        join opens a pair of lower rank, the order within that word matters: such words,
        which are rare, are encoded alone.
        """
        gap = self.gap
        flat = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        ids = self.single[flat]
        sizes = np.array([len(w) for w in words], np.int64)
        edges = np.concatenate(([0], np.cumsum(sizes + 1)))
        ids[edges] = gap
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        here = np.full(len(ids), -1, np.int64)
        here[:-1] = self.joined(ids[:-1], ids[1:])
        places: dict[int, list[np.ndarray]] = {}
        order: list[int] = []
        alone: set[int] = set()

        def index(spots: np.ndarray, ranks: np.ndarray) -> None:
            by_rank = np.argsort(ranks, kind="stable")
            spots, ranks = spots[by_rank], ranks[by_rank]
            cuts = [*np.flatnonzero(np.diff(ranks, prepend=-1)).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                rank = int(ranks[a])
                if rank in places:
                    places[rank].append(spots[a:b])
                else:
                    places[rank] = [spots[a:b]]
                    heapq.heappush(order, rank)

        found = np.flatnonzero(here >= 0)
        index(found, here[found])
        while order:
            rank = heapq.heappop(order)
            spots = np.sort(_concat(places.pop(rank)))
            spots = spots[(here[spots] == rank) & (np.diff(spots, prepend=-1) > 0)]
            if len(spots) > 1 and (after[spots[:-1]] == spots[1:]).any():  # as in "aaa": every second one of a run
                chosen, last = [], -1
                for i, follower in zip(spots.tolist(), after[spots].tolist(), strict=True):
                    if i != last:
                        chosen.append(i)
                        last = follower
                spots = np.array(chosen, np.int64)
            if not len(spots):
                continue
            gone = after[spots]
            right = after[gone]
            ids[spots], ids[gone], here[gone] = rank, -1, -1
            after[spots], before[right] = right, spots
            left = before[spots]
            touched = np.concatenate((left, spots))
            new = self.joined(ids[touched], ids[after[touched]])
            here[touched] = new
            if ((new >= 0) & (new < rank)).any():
                odd = touched[(new >= 0) & (new < rank)]
                alone.update((np.searchsorted(edges, odd, side="right") - 1).tolist())
            keep = new > rank
            index(touched[keep], new[keep])
        kept = ids[ids >= 0]
        ends = (4 * np.flatnonzero(kept == gap)).tolist()
        packed = kept.astype("<u4").tobytes()
        out = [packed[a + 4 : b] for a, b in zip(ends, ends[1:], strict=False)]
        for i in alone:
            out[i] = np.array(self.encode_word(words[i]), "<u4").tobytes()
        return out

    def encode_stretches(self, stretches: list[str]) -> dict[str, bytes]:
        """Token ids of stretches of text that begin and end where pieces do."""
        split = [self.pieces(s) for s in stretches]
        distinct = list(set().union(*split)) if split else []
        ids = dict(zip(distinct, self.replay([p.encode() for p in distinct]), strict=True))
        return {s: b"".join([ids[p] for p in pieces]) for s, pieces in zip(stretches, split, strict=True)}

    def encode(self, texts: list[str | None], known: dict[str, bytes] | None = None) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty.

        ``known`` remembers stretches of text between calls.
        """
        cut = [_CUT.split(t) if t else [] for t in texts]
        known = {} if known is None else known
        found = [list(map(known.get, parts[1:])) for parts in cut]
        new = {p for parts, ids in zip(cut, found, strict=True) if None in ids
               for p, i in zip(parts[1:], ids, strict=False) if i is None}
        fresh = self.encode_stretches([*{" " + p for p in new}, *{parts[0] for parts in cut if parts}])
        inner = {p: fresh[" " + p] for p in new}
        out = []
        for parts, ids in zip(cut, found, strict=True):
            if None in ids:
                ids = [inner[p] if i is None else i for p, i in zip(parts[1:], ids, strict=False)]
            out.append(fresh[parts[0]] + b"".join(ids) if parts else b"")
        if len(known) < self.remember:
            known.update(inner)
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        sizes = self.token_sizes[tokens]
        ends = np.cumsum(sizes)
        source = np.repeat(self.token_starts[tokens] - ends + sizes, sizes)
        return self.token_bytes[source + np.arange(len(source))].tobytes()


_CODECS: dict[tuple, ByteBpe] = {}


def codec(content: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The codec of a rank file's content; a Python worker keeps the last one between tasks."""
    key = (hashlib.sha256(content.encode()).digest(), pattern)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = ByteBpe(parse_ranks(content), pattern)
    return _CODECS[key]


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int), the encoding of each whole text.

    ``ranks`` is the content of a rank file; it is a vocabulary of fixed size and travels
    with the tasks. No special tokens are recognised: their strings are ordinary text.
    A null or empty text gives an empty array. Every row is kept, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    known: dict[str, bytes] = {}  # every task gets a copy of its own

    def compute(texts: list) -> list:
        return [[np.frombuffer(ids, "<u4").astype(np.int32) for ids in codec(shared.value).encode(texts, known)]]

    return add_text_columns(docs, "token_ids array<int>", compute, text)


def token_digests(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the bytes that the ids decode to).

    A null or empty text has no tokens and the digests of nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    known: dict[str, bytes] = {}  # every task gets a copy of its own

    def compute(texts: list) -> list:
        bpe = codec(shared.value)
        encoded = bpe.encode(texts, known)
        return [
            [len(ids) // 4 for ids in encoded],
            [hashlib.sha256(ids).hexdigest() for ids in encoded],
            [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded],
        ]

    return add_text_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute, text, False)


def read_ranks(folder: str, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The content of a rank file in a local folder of tokenizers, read where the job starts."""
    with open(f"{folder.rstrip('/')}/{name}", encoding="ascii") as f:
        return f.read()


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's encoding and of its decoding.

    ``tokenizers`` is the folder of rank files, by default the one that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    import os

    docs = read_table(spark, root, "documents").select(F.col("doc_id"), F.col("text"))
    return token_digests(docs, read_ranks(tokenizers or os.environ["TOKENIZER_DIR"]))
