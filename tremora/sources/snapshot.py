"""Published snapshots: a document collection replaced whole by each write.

Deployed, the target is a MongoDB collection (``format="mongodb"`` with the
connector's options and no path). As files, a collection is a folder of versions:

* ``version-<name>``: the documents of one write, as Spark wrote them;
* ``_published/<name>``: an empty marker, made once that version is complete.

The latest marker tells which version is current, so readers move from one complete
version to the next in one step. A write that fails leaves no marker: the published
version stays, and the write can be repeated. Earlier versions stay as well, for readers
that still use them; a writer may remove those that it published itself.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tremora.workspace import create_file, file_names, remove_folder

MARKERS = "_published"


def _options(format: str, options: dict | None) -> dict:
    opts = dict(options or {})
    if format == "json":
        opts.setdefault("ignoreNullFields", "false")
    return opts


def _versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the published versions, oldest first."""
    return sorted(file_names(spark, f"{target.rstrip('/')}/{MARKERS}"))


def publish_snapshot(
    df: DataFrame, target: str | None, format: str = "json", options: dict | None = None,
) -> str | None:
    """Replace everything the target collection held with the rows of ``df``.

    Returns the folder of the new version, or nothing where the target is not a folder.
    ``df`` may read the version that it replaces.
    """
    writer = df.write.format(format).options(**_options(format, options))
    if target is None:
        writer.mode("overwrite").save()
        return None
    spark, target = df.sparkSession, target.rstrip("/")
    latest = _versions(spark, target)
    # Names sort by number, also when clocks disagree.
    number = max(time.time_ns(), int(latest[-1].split("-")[0]) + 1 if latest else 0)
    name = f"{number:020d}-{uuid.uuid4().hex[:8]}"
    writer.mode("error").save(f"{target}/version-{name}")
    create_file(spark, f"{target}/{MARKERS}/{name}")
    return f"{target}/version-{name}"


def current_version(spark: SparkSession, target: str) -> str:
    """The folder of the version that is published at ``target``."""
    latest = _versions(spark, target)
    if not latest:
        raise FileNotFoundError(f"nothing published: {target}")
    return f"{target.rstrip('/')}/version-{latest[-1]}"


def read_snapshot(
    spark: SparkSession, target: str | None, schema: T.StructType | str, format: str = "json",
    options: dict | None = None,
) -> DataFrame:
    """Read the collection's documents back as rows of ``schema``.

    The rows are those of the version published now, also when a later one replaces it.
    """
    reader = spark.read.format(format).schema(schema).options(**(options or {}))
    return reader.load() if target is None else reader.load(current_version(spark, target))


class SnapshotPublisher:
    """Publishes again and again, as a stream does, and keeps the last ``keep`` of its own versions.

    Versions that others published are left alone.
    """

    def __init__(self, target: str | None, format: str = "json", options: dict | None = None, keep: int = 2):
        self.target, self.format, self.options, self.keep = target, format, options, keep
        self.made: list[str] = []

    def publish(self, df: DataFrame) -> None:
        made = publish_snapshot(df, self.target, self.format, self.options)
        if made:
            self.made.append(made)
        while len(self.made) > self.keep:
            remove_folder(df.sparkSession, self.made.pop(0))
