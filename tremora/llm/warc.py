"""Web pages as WARC archives, written and read by Spark itself.

Archives are lines of Spark's text format whose separator is the blank line that ends a
record, so writing is atomic, survives lost executors and reaches any file system. A long
payload is a table of chunks, each a WARC segment of its own; its digest is carried along
from chunk to chunk and no task holds a whole long record when archives are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tremora.sources.tables import read_table
from tremora.workspace import run_folder

#: What separates two records of an archive.
_BETWEEN = b"\r\n\r\nWARC/1.1\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def cut_block(block: bytes, size: int) -> list[bytes]:
    """Segments of at most ``size`` bytes, cut so that no record separator arises inside one or
    where one meets the blank line before it."""
    cuts, at = [0], block.find(_BETWEEN)
    while at >= 0:
        cuts.append(at + 8)  # after "WARC"
        at = block.find(_BETWEEN, at + 8)
    cuts.append(len(block))
    parts = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        while end - start > size:
            step = size - block.startswith((_BETWEEN[2:], _BETWEEN[4:]), start + size)
            parts.append(block[start : start + step])
            start += step
        parts.append(block[start:end])
    return parts


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_types(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` with ``payload`` (UTF-8 bytes of ``html``, empty for null), ``digest`` and ``refers_to``.

    Of pages with equal payloads of ``least_bytes`` or more, all but those with the smallest
    ``page_id`` refer to that one. Repeated rows of the smallest id refer to nothing.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page"), F.count("*").alias("n"))
        .where("n > 1 AND first_page < last_page").select(F.col("digest").alias("same"), "first_page")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    return rows.join(repeated, F.col("digest") == F.col("same"), "left").withColumn("refers_to", refers_to)


def write_archives(
    pages: DataFrame, path: str, segment_bytes: int = 1_000_000, date: str | None = None, compression: str = "gzip"
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the new folder ``path``.

    Every row becomes a ``response`` record, or a ``revisit`` record without payload if an
    equal page is stored elsewhere. Payloads beyond ``segment_bytes`` continue in further
    segments. ``Page-Id``, ``Refers-To-Page-Id`` and ``Payload-Length`` are extension headers.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = hashlib.md5(path.encode()).hexdigest()[:12]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for page_id, url, digest, refers_to, payload in zip(
                    *[batch.column(i).to_pylist() for i in range(4)], batch.column(4), strict=True):
                number += 1
                name = f"<urn:page:{folder}:{part}:{number}>"
                body = b"" if refers_to is not None else payload.as_py()
                segments = cut_block(_HTTP + body, segment_bytes)
                for n, segment in enumerate(segments, 1):
                    headers = {
                        "WARC-Type": "continuation" if n > 1 else "response" if refers_to is None else "revisit",
                        "WARC-Record-ID": name if n == 1 else f"{name[:-1]}:{n}>", "WARC-Date": date,
                        "WARC-Segment-Number": n if len(segments) > 1 else None,
                        "WARC-Segment-Origin-ID": name if n > 1 else None,
                        "WARC-Segment-Total-Length": len(_HTTP) + len(body) if 1 < n == len(segments) else None,
                    }
                    if n == 1:
                        headers |= {
                            "Content-Type": "application/http;msgtype=response",
                            "WARC-Target-URI": None if url is None else _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url),
                            "WARC-Payload-Digest": f"sha256:{digest}",
                            "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                            "Page-Id": page_id, "Refers-To-Page-Id": refers_to, "Payload-Length": len(payload.as_py()),
                        }
                    yield pa.RecordBatch.from_arrays([pa.array([_record(headers, segment)], pa.binary())], names=["value"])

    columns = page_types(pages).select("page_id", "url", "digest", "refers_to", "payload")
    (columns.mapInArrow(write, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path))


_RECORDS = ("record string, segment int, last boolean, page_id long, record_type string, refers_to long, "
            "length long, digest string, chunk binary")


def read_segments(spark: SparkSession, path: str, digest_whole: bool = False) -> DataFrame:
    """The records of archives as a table of chunks: one row per segment, with the name of
    the record it belongs to, its number, and what the headers say (nulls in continuations).

    With ``digest_whole``, payloads stored in one piece are digested where they are read: such rows
    hold no chunk, but its own ``length`` and ``digest`` (for revisits, those of the headers).

    Records must not hold a record separator inside, as ``write_archives`` ensures; a record
    that is cut short raises an error.
    """
    schema = to_arrow_schema(T._parse_datatype_string(_RECORDS))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                head, _, rest = value.as_py().partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
                size = int(headers["Content-Length"])
                if len(rest) < size:
                    raise ValueError(f"record {headers['WARC-Record-ID']} holds {len(rest)} of {size} bytes")
                number = int(headers.get("WARC-Segment-Number", 1))
                first = number == 1
                chunk = rest[:size].partition(b"\r\n\r\n")[2] if first else rest[:size]
                whole = "WARC-Segment-Number" not in headers or "WARC-Segment-Total-Length" in headers
                number_of = lambda key: int(headers[key]) if key in headers else None
                length = number_of("Payload-Length")
                digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
                if digest_whole and first and whole:
                    if headers["WARC-Type"] != "revisit":
                        length, digest = len(chunk), hashlib.sha256(chunk).hexdigest()
                    chunk = None
                row = [headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"]), number, whole,
                       number_of("Page-Id"), headers["WARC-Type"] if first else None, number_of("Refers-To-Page-Id"),
                       length, digest, chunk]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types, strict=True)], schema=schema)

    lines = spark.read.option("lineSep", _BETWEEN.decode()).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, _RECORDS)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``record_type`` and ``refers_to``.

    Length and digest are computed from the payload, chunk after chunk; for revisits, which
    have none, they are those that the record states.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, total, first = None, 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["chunk"] is None:
                    rows.append((row["page_id"], row["length"], row["digest"], row["record_type"], row["refers_to"]))
                    continue
                if row["segment"] == 1:
                    state, total, first = hashlib.sha256(), 0, row
                state.update(row["chunk"])
                total += len(row["chunk"])
                if row["last"]:
                    rows.append((first["page_id"], total, state.hexdigest(), first["record_type"], first["refers_to"]))
            if rows:
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    chunks = read_segments(spark, path, digest_whole=True).repartition("record").sortWithinPartitions("record", "segment")
    return chunks.mapInArrow(digest, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives under the shared working folder and read them back."""
    path = run_folder(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_pages(spark, path)
