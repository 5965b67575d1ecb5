"""Staged intermediate datasets: folders of part files between the jobs.

Staging is write-once by default: when the target already exists, even as an
empty folder, the write does nothing and the earlier result stays. Data are
written to a folder beside the target, which takes the target's name when it is
complete. A write that fails therefore leaves no target behind and can be repeated,
and a reader never finds half a dataset.

Each dataset carries the schema that it was written with, so CSV folders read back
with their types, too. A dataset may also grow by runs, each with columns of its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora.workspace import create_file, folder_names, path_exists, read_file, remove_folder, rename_folder

SCHEMA_FILE = "_schema.json"


def _csv_options(format: str) -> dict:
    return {"header": "true", "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"} if format == "csv" else {}


def stage_write(df: DataFrame, path: str, format: str = "parquet", mode: str = "ignore") -> None:
    """Write ``df`` to ``path``; with ``mode='ignore'`` an existing target is left unchanged.

    CSV staging writes a header line and UTF-8 text. Other modes are those of Spark's writer.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if mode != "ignore":
        df.write.mode(mode).format(format).options(**_csv_options(format)).save(path)
        create_file(spark, f"{path}/{SCHEMA_FILE}", df.schema.json())
        return
    if path_exists(spark, path):
        return
    parent, _, name = path.rpartition("/")
    aside = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    try:
        df.write.format(format).options(**_csv_options(format)).save(aside)
        create_file(spark, f"{aside}/{SCHEMA_FILE}", df.schema.json())
        rename_folder(spark, aside, path)
    finally:
        remove_folder(spark, aside)  # what a failed write left, or one that came second


def write_all(df: DataFrame, writers: list[Callable[[DataFrame], None]]) -> None:
    """Feed several outputs from one computation of ``df``: it is cached for the
    writers and released afterwards, also when a writer fails. Meant for small
    results (aggregates, fixed panels), not for raw fact data."""
    df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def staged_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that a staged dataset was written with."""
    return T.StructType.fromJson(json.loads(read_file(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")))


def stage_read(
    spark: SparkSession, path: str, schema: T.StructType | None = None, format: str = "parquet",
) -> DataFrame:
    """Read a committed staged folder back, with ``schema`` or the types it was written with.

    Raises ``FileNotFoundError`` when the folder is missing or not yet committed.
    """
    if not is_committed(spark, path):
        raise FileNotFoundError(f"staged dataset not committed: {path}")
    return _read(spark, [path], schema or staged_schema(spark, path), format)


def _read(spark: SparkSession, paths: list[str], schema: T.StructType, format: str) -> DataFrame:
    options = {**_csv_options(format), "multiLine": "true", "enforceSchema": "true"} if format == "csv" else {}
    return spark.read.schema(schema).format(format).options(**options).load(paths)


def stage_run(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Add the rows of one run to the dataset at ``path``, whatever columns earlier runs had."""
    stage_write(df, f"{path.rstrip('/')}/run-{uuid.uuid4().hex[:12]}", format)


_INTEGERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
_FRACTIONS = [T.FloatType(), T.DoubleType()]


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both: the wider of two integers or of two fractions, a
    double for an integer and a fraction, else text."""
    if a == b:
        return a
    for kind in (_INTEGERS, _FRACTIONS):
        if a in kind and b in kind:
            return max(a, b, key=kind.index)
    numbers = _INTEGERS + _FRACTIONS
    return T.DoubleType() if a in numbers and b in numbers else T.StringType()


def read_runs(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """All complete runs of a dataset as one table, without declared columns or types.

    Columns are matched by name, whatever their order. A column that a run lacks is NULL in its rows;
    one that runs wrote with different types gets their common type. Columns come in the order of their names.
    Runs with equal schemas are read together.
    """
    runs: dict[str, list[str]] = {}
    for name in folder_names(spark, path):
        run = f"{path.rstrip('/')}/{name}"
        if name.startswith("run-") and is_committed(spark, run):
            runs.setdefault(read_file(spark, f"{run}/{SCHEMA_FILE}"), []).append(run)
    if not runs:
        raise FileNotFoundError(f"no staged runs: {path}")
    schemas = {text: T.StructType.fromJson(json.loads(text)) for text in runs}
    types: dict[str, T.DataType] = {}
    for field in (f for schema in schemas.values() for f in schema):
        types[field.name] = common_type(types.get(field.name, field.dataType), field.dataType)

    def aligned(text: str) -> DataFrame:
        rows, own = _read(spark, runs[text], schemas[text], format), schemas[text].names
        return rows.select(*[(F.col(f"`{n}`") if n in own else F.lit(None)).cast(t).alias(n) for n, t in sorted(types.items())])

    return reduce(DataFrame.unionByName, map(aligned, runs))
