"""Reading multi-line CSV in parallel splits.

Spark's CSV reader accepts quoted line breaks only with ``multiLine``, which reads
each file in a single task. This reader keeps the file splittable:

1. A first scan counts, per split, the lines with an odd number of quotes: only those
   open or close a record of several lines. Their sum over the earlier splits of a
   file tells whether a split starts inside a record. That table has one row per
   split, so it is small enough to broadcast at any size of input.
2. A second scan puts records together from the lines of each split, in the order in
   which the task reads them. Lines are neither shuffled nor sorted.
3. Records that cross the end of a split come from a third scan, in which only splits
   with such records do more than read; their pieces alone are grouped.
4. ``from_csv`` parses each record with the declared schema.

The dialect is RFC 4180 style, with quotes doubled inside quoted fields, so the
quote count alone decides where records end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora.sources.csv import SOURCE_ENCODING, csv_scan_strings, enable_legacy_charsets

QUOTE = '"'
SPLIT = ["_file", "_block"]

#: A record, or the piece of one that a split holds. Pieces name the split where their record begins.
_PIECES = "_record string, _file long, _block long, _begins long, _header boolean"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _splits(raw: DataFrame) -> DataFrame:
    """One row per split: ``_inside`` (it starts within a record), ``_begun`` (the split where
    that record begins) and ``_crosses`` (it starts or ends within a record)."""
    quotes = F.octet_length("value") - F.octet_length(F.replace(F.col("value"), F.lit(QUOTE), F.lit("")))
    odd = raw.groupBy(*SPLIT).agg(F.sum(quotes % 2).alias("_odd"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_odd").over(earlier), F.lit(0))
    return odd.select(
        *SPLIT, (before % 2 == 1).alias("_inside"),
        F.last(F.when(F.col("_odd") > 0, F.col("_block")), ignorenulls=True).over(earlier).alias("_begun"),
        ((before % 2 == 1) | ((before + F.col("_odd")) % 2 == 1)).alias("_crosses"),
    )


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and pieces from lines (``_line``, ``_file``, ``_block``, ``_inside``, ``_begun``) in file order."""
    schema = pa.schema([("_record", pa.string()), ("_file", pa.int64()), ("_block", pa.int64()),
                        ("_begins", pa.int64()), ("_header", pa.bool_())])
    split, at_top = None, False
    lines: list[str] | None = None  # of the record that is open
    begins, header = None, False  # the split where it begins, and whether it is its file's first

    def piece(whole: bool) -> dict:
        return {"_record": "\n".join(lines), "_file": split[0], "_block": split[1],
                "_begins": None if whole else begins, "_header": header}

    for batch in batches:
        if not batch.num_rows:
            continue
        text, files, blocks = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        odd = pc.count_substring(text, QUOTE).to_numpy() % 2
        cuts = (np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(files)], strict=True):
            made = []
            if split != (int(files[a]), int(blocks[a])):
                if lines is not None:
                    made.append(piece(whole=False))
                split = int(files[a]), int(blocks[a])
                lines = [] if batch.column(3)[a].as_py() else None
                begins, header, at_top = batch.column(4)[a].as_py(), False, split[1] == 0
            toggled = np.cumsum(odd[a:b]) + (lines is not None)
            ends_inside, starts_inside = toggled % 2 == 1, (toggled - odd[a:b]) % 2 == 1
            single = ~(starts_inside | ends_inside)
            for i in np.flatnonzero(~single).tolist():
                if not starts_inside[i]:
                    lines, begins, header = [], split[1], at_top and i == 0
                lines.append(text[a + i].as_py())
                if not ends_inside[i]:
                    made.append(piece(whole=begins == split[1]))
                    lines = None
            records = text.slice(a, b - a).filter(pa.array(single)).cast(pa.string())
            n = len(records)
            top = np.zeros(n, bool)
            top[:1] = at_top and single[0]
            at_top = False
            if n:
                yield pa.RecordBatch.from_arrays(
                    [records, pa.array(np.full(n, split[0])), pa.array(np.full(n, split[1])), pa.nulls(n, pa.int64()), pa.array(top)],
                    schema=schema)
            if made:
                yield pa.RecordBatch.from_pylist(made, schema=schema)
    if lines is not None:
        yield pa.RecordBatch.from_pylist([piece(whole=False)], schema=schema)


def _records(spark: SparkSession, path: str, encoding: str, header: bool) -> DataFrame:
    """The text of each record (``_record``), header lines left out if there are any."""
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        enable_legacy_charsets(spark)
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), "value")
    placed = raw.join(F.broadcast(_splits(raw)), SPLIT)
    line = F.decode(F.col("value").cast("binary"), encoding).alias("_line")

    def assembled(lines: DataFrame) -> DataFrame:
        return lines.select(line, *SPLIT, "_inside", "_begun").mapInArrow(_assembled, _PIECES)

    whole = assembled(placed).where("_begins IS NULL").select("_record", "_header")
    crossing = assembled(placed.where("_crosses")).where("_begins IS NOT NULL").groupBy("_file", "_begins").agg(
        F.array_sort(F.collect_list(F.struct("_block", "_record"))).alias("_parts"), F.max("_header").alias("_header"),
    ).select(F.array_join("_parts._record", "\n").alias("_record"), "_header")

    records = whole.unionByName(crossing)
    if header:
        records = records.where(~F.col("_header"))
    return records.select(F.regexp_replace("_record", "\r$", "").alias("_record")).where(F.col("_record") != "")


def _parser_options(sep: str) -> dict:
    return {"sep": sep, "quote": QUOTE, "escape": QUOTE, "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_records(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = SOURCE_ENCODING,
    sep: str = ",", header: bool = True,
) -> DataFrame:
    """Rows of the CSV files under ``path`` bound to ``schema`` by position.

    Fields that do not parse as their type become NULL; trailing extra fields are
    ignored; blank lines outside quotes are skipped. ``encoding`` must hold ASCII
    characters as single bytes.
    """
    parsed = _records(spark, path, encoding, header).select(F.from_csv(F.col("_record"), _ddl(schema), _parser_options(sep)).alias("_r"))
    return parsed.select(*[F.col(f"_r.`{f.name}`").alias(f.name) for f in schema.fields])


def infer_csv_schema(spark: SparkSession, path: str, encoding: str = SOURCE_ENCODING, sep: str = ",") -> T.StructType:
    """Column names from the header and types from all values of the CSV files under ``path``.

    Spark's own inference looks at the records of each split, and the splits' types are then
    merged, so the types are those of its multi-line reader, which needs one task for a file.
    """
    names = csv_scan_strings(spark, path, encoding, sep=sep).columns  # reads the top of a file only
    records = getattr(_records(spark, path, encoding, True)._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.options(inferSchema="true", **_parser_options(sep))
    found = DataFrame(reader._jreader.csv(records), spark).schema.fields
    # Without any record there is nothing to infer: text, as Spark's reader has it.
    types = [f.dataType for f in found] + [T.StringType()] * (len(names) - len(found))
    return T.StructType([T.StructField(name, t) for name, t in zip(names, types, strict=False)])


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = SOURCE_ENCODING, sep: str = ",") -> DataFrame:
    """Rows of the CSV files under ``path`` with header names and inferred types, read in parallel splits."""
    return read_csv_records(spark, path, infer_csv_schema(spark, path, encoding, sep), encoding, sep)
