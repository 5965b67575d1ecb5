"""Readers and writers at the edges of the jobs: input tables, CSV files in the
source dialect, write-once staged datasets and published snapshots."""

from tremora.sources.tables import read_table
from tremora.sources.csv import (
    csv_scan_declared,
    csv_scan_inferred,
    csv_scan_strings,
    enable_legacy_charsets,
)
from tremora.sources.splittable import read_csv_inferred, read_csv_records
from tremora.sources.staging import read_runs, stage_read, stage_run, stage_write, write_all
from tremora.sources.snapshot import SnapshotPublisher, publish_snapshot, read_snapshot

__all__ = [
    "SnapshotPublisher", "read_runs", "stage_run",
    "csv_scan_declared", "csv_scan_inferred", "csv_scan_strings", "enable_legacy_charsets",
    "publish_snapshot", "read_csv_inferred", "read_csv_records", "read_snapshot", "read_table",
    "stage_read", "stage_write", "write_all",
]
