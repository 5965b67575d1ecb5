"""Token ids of a corpus in compact files, by Huffman codes made from their counts.

A folder of token files holds two Parquet tables:

* ``code``: each ``id`` that occurs and the number of ``bits`` of its code word. Code words are
  canonical: they follow from these lengths alone.
* ``blocks``: whole documents in rising order of ``doc_id``, about ``BLOCK`` ids a row. ``shard`` and
  ``start`` (the ids before a block in its shard) give the order of blocks, ``documents`` and ``sizes``
  what a block holds, ``bits`` the code words of its ids, and ``checkpoints`` the bit offset of every
  ``STRIDE``-th id.

Each block is decoded by itself, from all its checkpoints at once: a table leads from the next bits
to an id and the length of its code word.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.llm.arrow_text import add_text_columns
from tremora.sources.tables import read_table
from tremora.workspace import run_folder, stored

#: Ids of a block, about, and ids between two checkpoints.
BLOCK, STRIDE = 65_536, 128
#: The longest code word, unless the vocabulary needs longer ones; the decoding table has 2 to this power entries.
LONGEST = 18
#: Bytes that a task spends on remembered words, about.
REMEMBERED = 64_000_000
#: Words that are encoded as one text. The library keeps some hundred bytes a character until it is done.
PACKED = 2_000

#: White space on both sides of a space: elsewhere a space always starts a piece, so texts can be cut there.
_SPACE = r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\pZ]"
_RUN = f"{_SPACE} {_SPACE}"

#: A word with a space before it, if it is letters, marks, a line feed, letters and marks, most of which may be
#: missing. Each part is a piece: the tokenizer cuts texts where letters, marks and white space meet. Letters and
#: marks are common ones, about which all versions of Unicode agree; an apostrophe can belong to letters.
_LETTERS, _MARKS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}", r"!-&(-/:-@\[-`{-~"
_PARTS = f"^(?P<a> [{_LETTERS}]+)(?P<b>[{_MARKS}]*)(?P<c>\n?)(?P<d>[{_LETTERS}]*)(?P<e>[{_MARKS}]*)$"


def _joined(ids: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of entries ``at`` one after another, and where each ends. ``ids`` holds ``sizes`` of them by entry."""
    ends = np.cumsum(sizes[at])
    source = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + sizes[at], sizes[at])
    return ids[source + np.arange(len(source))], ends


class WordEncoder:
    """Encodes texts with a byte-level tokenizer of the tokenizers library, each frequent piece once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.tokenizer.get_vocab_size())])
        # Whether texts are cut where ``_PARTS`` cuts them, and nothing else changes them before the merges.
        cut, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        self.regular = (isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not self.tokenizer.normalizer
                        and all(token.special for token in added))
        # The merges know bytes as characters: visible ones as themselves, the others from U+0100 on.
        alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        self.spelling = np.arange(256, dtype="<u4")
        self.spelling[~np.isin(self.spelling, alphabet)] = [c for c in alphabet if c > 255]
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)  # of what is known

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, pieces: pa.Array) -> tuple[array, list[int]]:
        """All ids of texts that the tokenizer leaves whole before it merges their bytes, and their numbers."""
        merge, ids, sizes = self.tokenizer.model.tokenize, array("I"), []
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(pieces)], pieces), pa.scalar("\0", pieces.type))[0].as_buffer()
        spelled = self.spelling[np.frombuffer(joined, np.uint8)].tobytes().decode("utf-32-le")
        for piece in spelled.split(chr(self.spelling[0])) if len(pieces) else []:
            found = [token.id for token in merge(piece)]
            ids.extend(found)
            sizes.append(len(found))
        return ids, sizes

    def _packed(self, words: list[str]) -> list[bytes]:
        """The ids of words that begin with a space.

        Those that go on visibly are encoded many at once: only the first id of each begins with a space.
        """
        plain = [w for w in words if w[1:] and not w[1].isspace()]
        odd = [w for w in words if not w[1:] or w[1].isspace()]
        found = dict(zip(odd, self._ids(odd), strict=True))
        for first in range(0, len(plain), PACKED):
            some = plain[first : first + PACKED]
            packed = self._ids(["".join(some)])[0]
            starts = (4 * np.flatnonzero(self.opens[np.frombuffer(packed, "<u4")])).tolist()
            found.update(zip(some, [packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)], strict=False)], strict=True))
        return [found[w] for w in words]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct words without spaces, each with a space before it, and their numbers."""
        spaced = pc.binary_replace_slice(words, 0, 0, " ")
        parts = pc.extract_regex(spaced, _PARTS if self.regular else "(?P<none>x)^")
        cut = parts.is_valid()
        columns = parts.filter(cut).flatten()
        pieces = pa.concat_arrays(columns).dictionary_encode()
        texts = pa.concat_arrays([pieces.dictionary, spaced.filter(pc.invert(cut))])

        entry = pc.index_in(texts, self.known).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(entry < 0)
        entry[new] = len(self.known) + np.arange(len(new))
        first = int(np.searchsorted(new, len(pieces.dictionary)))  # of the new texts that are whole words
        merged, numbers = self._merged(texts.take(pa.array(new[:first])))
        packed = self._packed(texts.take(pa.array(new[first:])).to_pylist())
        ids = np.concatenate((self.ids, np.frombuffer(merged, "<u4"), np.frombuffer(b"".join(packed), "<u4")))
        sizes = np.concatenate((self.sizes, numbers, [len(p) // 4 for p in packed])).astype(np.int64)
        if self.known.nbytes + self.ids.nbytes + self.sizes.nbytes < REMEMBERED:  # frequent ones come early
            self.known, self.ids, self.sizes = pa.concat_arrays([self.known, texts.take(pa.array(new))]), ids, sizes

        at = np.full((len(words), max(len(columns), 1)), len(sizes))  # an entry without ids, for what a word lacks
        whole = ~cut.to_numpy(zero_copy_only=False)
        at[~whole] = entry[pieces.indices.to_numpy()].reshape(len(columns), -1).T
        at[whole, 0] = entry[len(pieces.dictionary) :]
        sizes = np.append(sizes, 0)
        return _joined(ids, sizes, at.reshape(-1))[0], sizes[at].sum(axis=1)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        column = pa.array([t or "" for t in texts], pa.large_string())
        whole = pc.match_substring_regex(column, _RUN).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(column.filter(pa.array(~whole)), " ")
        firsts = words.offsets.to_numpy()[:-1]
        coded = words.flatten().dictionary_encode()
        at = coded.indices.to_numpy().copy()
        at[firsts] = len(coded.dictionary) + np.arange(len(firsts))  # no space comes before these
        ids, sizes = self._words(coded.dictionary)
        begun = self._ids(pc.list_element(words, 0).to_pylist())
        ids, ends = _joined(np.concatenate((ids, np.frombuffer(b"".join(begun), "<u4"))),
                            np.concatenate((sizes, [len(b) // 4 for b in begun])).astype(np.int64), at)
        cut = iter(np.split(ids, ends[firsts[1:] - 1]) if len(firsts) else [])
        runs = iter(self._ids([t for t, w in zip(texts, whole, strict=True) if w]))
        return [np.frombuffer(next(runs), "<u4") if w else next(cut) for w in whole]


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits of each code word of the best prefix code without words of more than ``longest`` bits.

    Package-merge: ``longest`` times, pairs of the cheapest coins become packages of the next
    denomination. A symbol's length is the number of its coins among those chosen.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    coins, packages, levels = counts[order], np.empty(0, np.int64), []
    for _ in range(longest):
        values = np.concatenate((coins, packages))
        by_value = np.argsort(values, kind="stable")
        levels.append(by_value < len(coins))
        paired = values[by_value[: len(values) // 2 * 2]]
        packages = paired[::2] + paired[1::2]
    lengths, chosen = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for is_coin in reversed(levels):
        taken = int(is_coin[:chosen].sum())
        lengths[order[:taken]] += 1
        chosen = 2 * (chosen - taken)
    return lengths


class HuffmanCode:
    """The canonical code of ``ids`` whose code words have ``bits`` bits."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        self.longest = int(bits.max(initial=1))
        spans = np.left_shift(1, self.longest - bits)  # table entries that begin with a code word
        self.length, self.word = np.zeros((2, int(ids.max(initial=0)) + 1), np.int64)
        self.length[ids] = bits
        self.word[ids] = (np.cumsum(spans) - spans) >> (self.longest - bits)
        self.table_id = np.zeros(1 << self.longest, np.uint32)
        self.table_bits = np.ones(1 << self.longest, np.uint8)
        self.table_id[: spans.sum()] = np.repeat(ids, spans)
        self.table_bits[: spans.sum()] = np.repeat(bits, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code words of ``ids`` one after another, and the bit offset of every ``STRIDE``-th."""
        bits = self.length[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        at, inside = starts >> 5, starts & 31
        words = self.word[ids].astype(np.uint64) << (64 - bits - inside).astype(np.uint64)
        # Code words share no bit, so sums join them; a sum stays below 2 to the power 32, exact as a double.
        size = int(ends[-1] >> 5) + 2
        packed = np.bincount(at, (words >> np.uint64(32)).astype(float), size)
        packed += np.bincount(at + 1, (words & np.uint64(0xFFFFFFFF)).astype(float), size)
        return packed.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::STRIDE]

    def decode(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block, read from all checkpoints side by side."""
        words = np.frombuffer(packed + bytes(16 - len(packed) % 4), ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        last = 32 * (len(pairs) - 1)
        at, out = checkpoints.astype(np.int64), np.empty((STRIDE, len(checkpoints)), np.uint32)
        for step in range(min(STRIDE, n)):
            left = (64 - self.longest - (at & 31)).astype(np.uint64)
            following = (pairs[at >> 5] >> left) & np.uint64((1 << self.longest) - 1)
            out[step] = self.table_id[following]
            at = np.minimum(at + self.table_bits[following], last)  # the last run of a block may be short
        return out.T.reshape(-1)[:n]


def _unpacked(value: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value[1:]), "<u2" if value[:1] == b"2" else "<u4")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int | None = None, text: str = "text") -> DataFrame:
    """``doc_id`` and ``packed``, the compressed ids of each whole text, followed by ``end_id``.

    ``tokenizer`` is the content of a tokenizer's JSON file; it travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    task: dict[str, WordEncoder] = {}  # every task gets its own copy, so remembered words end with it

    def compute(texts: list) -> list:
        encoder = task.get("encoder") or task.setdefault("encoder", WordEncoder(shared.value))
        narrow = max(len(encoder.opens), end_id or 0) <= 1 << 16
        end = [] if end_id is None else [end_id]
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return [[(b"2" if narrow else b"4") + squeeze(np.append(ids, end).astype("<u2" if narrow else "<u4").tobytes())
                 for ids in encoder.encode(texts)]]

    return add_text_columns(docs.select("doc_id", F.col(text).alias("text")), "packed binary", compute, keep_text=False)


def _counts(encoded: DataFrame) -> DataFrame:
    """``id`` and ``n`` over the whole corpus, added up within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):  # a count takes as long as the vocabulary is large
                values = batch.column(0).slice(first, 500).to_pylist()
                found = np.bincount(np.concatenate([_unpacked(v) for v in values]), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return encoded.select("packed").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


_BLOCKS = ("shard int, start long, n_ids long, documents array<long>, sizes array<int>, "
           "checkpoints array<long>, bits binary")


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write the documents of ``encode_documents`` as token files into the new folder ``path``.

    Null ids come first. Rows with the same id are written one by one, in an order that only
    their tokens decide. Every document is part of a single block, however long it is.
    """
    spark = encoded.sparkSession
    counts = _counts(encoded).toPandas()  # one row per id of the vocabulary
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n, max(LONGEST, len(ids).bit_length()))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((ids, lengths))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, start, code = TaskContext.get().partitionId(), 0, HuffmanCode(*shared.value)
        documents, parts = [], []

        def block() -> pa.RecordBatch:
            sizes = [len(p) for p in parts]
            bits, checkpoints = code.encode(np.concatenate(parts)) if sum(sizes) else (b"", [])
            row = [shard, start, sum(sizes), documents, sizes, checkpoints, bits]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, types, strict=True)],
                names=["shard", "start", "n_ids", "documents", "sizes", "checkpoints", "bits"])

        held = 0
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                documents.append(doc_id)
                parts.append(_unpacked(packed.as_py()))
                held += len(parts[-1])
                if held >= BLOCK or len(parts) >= BLOCK:
                    yield block()
                    documents, parts, held, start = [], [], 0, start + held
        if parts:
            yield block()

    order = ["doc_id", F.xxhash64("packed")]
    (encoded.select("doc_id", "packed").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, _BLOCKS).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and
    ``token_ids`` (little-endian unsigned 32-bit integers)."""
    code = spark.read.parquet(f"{path}/code").toPandas()  # one row per id of the vocabulary
    shared = spark.sparkContext.broadcast((code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per file
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    placed = blocks.join(before, "shard").withColumn("start", F.col("start") + F.col("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(*shared.value)
        for batch in batches:
            for start, n_ids, documents, sizes, checkpoints, bits in zip(*batch.columns, strict=True):
                ids = code.decode(bits.as_py(), checkpoints.values.to_numpy(), n_ids.as_py()).astype("<u4").tobytes()
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                found = [ids[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [documents.values, pa.array(start.as_py() + ends - sizes), pa.array(found, pa.binary())],
                    names=["doc_id", "start", "token_ids"])

    return placed.select("start", "n_ids", "documents", "sizes", "checkpoints", "bits").mapInArrow(
        read, "doc_id long, start long, token_ids binary")


def tokenized_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the tokens of all documents, each with an end id, into token files under the shared
    working folder; read them back and return position, number and checksum of each document's ids.

    ``tokenizers`` is the folder of tokenizers, by default the one that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_folder(spark, "token-files")
    write_token_files(stored(encode_documents(read_table(spark, root, "documents"), tokenizer, end_id=2), "tokens"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
