"""Stream sinks.

* ``snapshot_stream``: complete mode; after every micro-batch the whole running
  result replaces the target collection, after an optional echo of the batch.
  Replaying a batch after a failure rewrites the same snapshot, so the sink is
  idempotent.
* ``append_stream``: append mode into files; with a watermark each finished
  window is written exactly once.
* ``publish_stream``: appends messages to a topic (Kafka deployed, files in
  replays), exactly once per checkpoint.

Every query checkpoints, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremora.sources.snapshot import SnapshotPublisher

AVAILABLE_NOW = {"availableNow": True}


def snapshot_writer(
    target: str | None, format: str = "json", options: dict | None = None, echo: bool = True,
    echo_rows: int = 20,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback that echoes and publishes each batch result."""
    publisher = SnapshotPublisher(target, format, options)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if echo:
                print(f"batch {batch_id}")
                batch.show(echo_rows, truncate=False)
            publisher.publish(batch)
        finally:
            batch.unpersist()

    return write


def snapshot_stream(
    result: DataFrame, target: str | None, checkpoint: str, format: str = "json",
    options: dict | None = None, trigger: dict | None = None, echo: bool = True,
    query_name: str | None = None, derive: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a complete-mode query republishing the whole result on each trigger.

    With ``derive``, what it makes of the whole result is published instead.
    """
    write = snapshot_writer(target, format, options, echo)

    def write_derived(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(derive(batch), batch_id)
        finally:
            batch.unpersist()

    w = (result.writeStream.outputMode("complete")
         .foreachBatch(write_derived if derive else write)
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or AVAILABLE_NOW)))
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def append_stream(
    result: DataFrame, target: str, checkpoint: str, format: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start an append-mode query writing finished rows to files once."""
    return (result.writeStream.outputMode("append").format(format)
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def publish_stream(
    messages: DataFrame, checkpoint: str, target: str | None = None, format: str = "parquet",
    options: dict | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Append messages to a topic with no message key.

    For Kafka only ``key`` and ``value`` are sent (the topic comes from the
    options); a file topic keeps every column.
    """
    if format == "kafka":
        messages = messages.select("key", "value")
    w = (messages.writeStream.outputMode("append").format(format)
         .options(**(options or {})).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or AVAILABLE_NOW)))
    if target is not None:
        w = w.option("path", target)
    return w.start()
