"""Session settings for running the jobs at scale.

The jobs never set session options themselves, apart from the legacy charset
flag the Windows-1250 readers need. ``settings_for`` derives sizes from the
input volume and the cluster's cores; ``apply_settings`` sets them on a session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
TARGET_PARTITION_BYTES = 128 * MB


def settings_for(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` on ``cores`` task slots.

    * Shuffle partitions: enough for about 128 MB each at the largest shuffle
      (no shuffle here is larger than its input), never fewer than twice the
      cores; adaptive execution coalesces them when a stage is smaller.
    * File splits of 128 MB, so scans spread over the cluster and fit in memory.
    * Skewed shuffle partitions are split by adaptive execution.
    * Broadcasts stay under 64 MB; the dimension joins check row counts first.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.legacy.javaCharsets": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
