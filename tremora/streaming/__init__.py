"""Structured Streaming pieces: the message source, tumbling-window counts and the
sinks that republish running results or append finished ones."""

from tremora.streaming.source import message_stream, table_stream
from tremora.streaming.windows import tumbling_counts
from tremora.streaming.merged import merged_stream, read_windows
from tremora.streaming.sinks import append_stream, publish_stream, snapshot_stream, snapshot_writer

__all__ = [
    "append_stream", "merged_stream", "message_stream", "publish_stream", "read_windows", "snapshot_stream", "snapshot_writer",
    "table_stream", "tumbling_counts",
]
