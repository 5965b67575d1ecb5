"""Working folders come from the session's checkpoint folder and never repeat."""

from __future__ import annotations

import os

from tremora.workspace import path_exists, run_folder, shared_root


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_shared_root_is_the_checkpoint_folder(spark):
    assert shared_root(spark) == spark.sparkContext._jsc.sc().getCheckpointDir().get()


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(shared_root(spark).rstrip("/") + "/job-")
    assert not path_exists(spark, a)
    os.makedirs(_local(a))
    assert path_exists(spark, a)
