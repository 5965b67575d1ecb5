"""Shared working folders for staged data, snapshots and stream checkpoints.

Jobs that stage intermediate datasets or run streams need a folder that every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; this
module reads it from the session and hands out a fresh sub-folder per run, so
reruns never collide with, or delete, earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    When a local-mode session names none (as in tests), a private folder is
    created and registered as the checkpoint folder, so ``DataFrame.checkpoint``
    works as well. A cluster session without one is an error: a folder on the
    driver's disk is not reachable from the executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tremora-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared working folder and read back.

    Later steps start from the files: nothing before them is computed again, also when executors are lost.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _at(spark: SparkSession, path: str):
    """The file system of a Hadoop path (any scheme) and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _at(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _at(spark, path)
    return bool(fs.exists(hpath))


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, hpath = _at(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() == folders]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    return _names(spark, path, folders=False)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    return _names(spark, path, folders=True)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """A new small file with ``text`` in UTF-8; an existing one is an error."""
    fs, hpath = _at(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_file(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, hpath = _at(spark, path)
    source = fs.open(hpath)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def rename_folder(spark: SparkSession, path: str, new: str) -> None:
    """Give a folder a new name. Where that name is taken already, nothing of the other folder changes."""
    fs, hpath = _at(spark, path)
    if fs.exists(_at(spark, new)[1]):
        return
    fs.rename(hpath, _at(spark, new)[1])
    inside = _at(spark, f"{new}/{path.rpartition('/')[2]}")[1]
    if fs.exists(inside):  # taken a moment before: then it was moved into that folder
        fs.delete(inside, True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run; nothing happens if it is gone."""
    fs, hpath = _at(spark, path)
    fs.delete(hpath, True)
