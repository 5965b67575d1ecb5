"""Streams against batch: several micro-batches, a late record and a restart from
the checkpoint give the same windows as a batch count over all records."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root
from tremora.operators import posts as ops
from tremora.plans import inputs, streams
from tremora.schemas import ENVELOPE, POST_ALERT, STATUS, TOPIC_MESSAGE
from tremora.sources.snapshot import current_version, read_snapshot
from tremora.streaming.log import append_batch, log_ends, subscribe
from tremora.streaming.merged import WindowMerger, read_windows
from tremora.streaming.sinks import append_stream
from tremora.streaming.source import message_stream
from tremora.workspace import run_folder


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files by offset range, in offset order."""
    bounds = df.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
        piece.coalesce(1).write.parquet(f"{folder}/part{i}")


def _batch_keyword_counts(messages):
    kw = ops.keyword_posts(ops.decoded(messages, keep=("timestamp",)))
    w = F.window("timestamp", "30 seconds")
    return kw.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n")).select("w.start", "w.end", "n")


def _run(spark, source_folder, work, schema_counts):
    stream = message_stream(spark, source_folder, "parquet", file_glob="*.parquet", max_files_per_trigger=1,
                            options={"recursiveFileLookup": "true"})
    with contextlib.redirect_stdout(io.StringIO()):
        target = streams.run_snapshot_monitor(streams.keyword_window_counts(stream), work)
    return read_snapshot(spark, target, schema_counts)


SCHEMA = streams.window_counts_schema("num_tweets_mag_and_quake_words")


def test_keyword_stream_equals_batch_with_restart_and_late_row(spark):
    messages = inputs.messages(spark, data_root("sf0.001"))
    src = run_folder(spark, "test-stream-src")
    _write_parts(messages, src, 3)
    work = run_folder(spark, "test-stream-work")
    first = _run(spark, src, work, SCHEMA).collect()
    assert_same_rows(first, _batch_keyword_counts(messages).collect())

    # A record made up for the test, two hours older than its neighbours, in a later file.
    earliest = messages.agg(F.min("timestamp")).first()[0]
    late_ts = earliest - dt.timedelta(hours=2)
    late = spark.createDataFrame(
        [(None, b'{"text": "earthquake of magnitude 4", "user": "x"}', "quake_feed", 0, 10**9, late_ts, 0)], ENVELOPE
    )
    late.coalesce(1).write.parquet(f"{src}/part9")
    restarted = _run(spark, src, work, SCHEMA).collect()
    assert_same_rows(restarted, _batch_keyword_counts(messages.unionByName(late)).collect())
    assert len(restarted) == len(first) + 1


def test_account_monitor_equals_batch(spark):
    root = data_root("sf0.001")
    with contextlib.redirect_stdout(io.StringIO()):
        got = streams.account_monitor(spark, root).collect()
    allow = ops.account_allowlist(inputs.accounts(spark, root))
    kept = ops.allowlisted(ops.decoded(inputs.messages(spark, root), keep=("timestamp",)), allow)
    want = kept.groupBy(F.window("timestamp", "30 seconds").alias("w"), "user").agg(F.count(F.lit(1))).select(
        "w.start", "w.end", "user", "count(1)")
    assert_same_rows(got, want.collect())


def test_user_window_count_equals_batch(spark):
    root = data_root("sf0.001")
    with contextlib.redirect_stdout(io.StringIO()):
        got = streams.user_window_count(spark, root).collect()
    d = ops.decoded(inputs.messages(spark, root), keep=("timestamp",)).where(F.col("user").isNotNull())
    want = d.groupBy(F.window("timestamp", "30 seconds").alias("w"), "user").agg(F.count(F.lit(1))).select(
        "w.start", "w.end", "user", "count(1)")
    assert_same_rows(got, want.collect())


def test_watermarked_monitor_emits_only_finished_windows_once(spark):
    root = data_root("sf0.001")
    with contextlib.redirect_stdout(io.StringIO()):
        bounded = streams.keyword_monitor_watermarked(spark, root).collect()
        complete = {r.window_start: r for r in streams.keyword_monitor(spark, root).collect()}
    starts = [r.window_start for r in bounded]
    assert len(starts) == len(set(starts))
    assert bounded and len(bounded) <= len(complete)
    # Records are at most three hours late, inside the watermark: every finished
    # window holds its full count.
    for r in bounded:
        assert r.num_tweets_mag_and_quake_words == complete[r.window_start].num_tweets_mag_and_quake_words
    latest = max(complete)
    assert all(w < latest - dt.timedelta(hours=4) for w in starts)


def test_post_ingest_stream_equals_batch(spark):
    root = data_root("sf0.001")
    got = streams.post_ingest(spark, root).collect()
    want = ops.with_payload(ops.status_messages(ops.tracked(inputs.statuses(spark, root)))).collect()
    assert_same_rows([(r.status_id, r.text, r.user, bytes(r.value)) for r in got],
                     [(r.status_id, r.text, r.user, bytes(r.value)) for r in want])


def test_ingest_then_monitor_counts_published_keyword_posts(spark):
    root = data_root("sf0.001")
    with contextlib.redirect_stdout(io.StringIO()):
        got = streams.ingest_then_monitor(spark, root).collect()
    msgs = streams.ingest_messages(inputs.statuses(spark, root))
    assert_same_rows(got, _batch_keyword_counts(msgs).collect())


def test_ingest_restart_sends_each_status_once(spark):
    statuses = inputs.statuses(spark, data_root("sf0.001"))
    src = run_folder(spark, "test-ingest-src")
    ids = sorted(r.status_id for r in statuses.select("status_id").distinct().collect())
    cut = ids[len(ids) // 2]
    statuses.where(F.col("status_id") < cut).coalesce(1).write.parquet(f"{src}/part0")
    work = run_folder(spark, "test-ingest-work")

    def run():
        stream = message_stream(spark, src, "parquet", schema=STATUS, file_glob="*.parquet",
                                options={"recursiveFileLookup": "true"})
        topic = streams.run_ingest(stream, work)
        return spark.read.schema(TOPIC_MESSAGE).parquet(topic)

    first = run().count()
    statuses.where(F.col("status_id") >= cut).coalesce(1).write.parquet(f"{src}/part1")
    published = run()
    want = streams.ingest_messages(statuses)
    assert first < published.count() == want.count()
    assert sorted(r.status_id for r in published.collect()) == sorted(r.status_id for r in want.collect())


def test_alert_monitor_goes_on_after_a_restart(spark):
    root, src, work = data_root("sf0.01"), run_folder(spark, "test-alert-src"), run_folder(spark, "test-alerts")
    messages, countries = inputs.messages(spark, root), inputs.countries(spark, root)
    middle = messages.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for piece in (messages.where(F.col("offset") > middle), messages.where(F.col("offset") <= middle)):
        piece.write.mode("append").parquet(src)
        target = streams.run_alert_monitor(message_stream(spark, src), countries, work, echo=False)
    got = read_snapshot(spark, target, POST_ALERT).collect()
    assert got
    assert_same_rows(got, streams.quake_post_alerts(spark, root).collect())


def test_merged_monitor_rewrites_only_hours_with_changed_windows(spark):
    """Posts made up for the test: three hours, then a late post for the first of them."""
    src, work = run_folder(spark, "test-merged-src"), run_folder(spark, "test-merged")
    start = dt.datetime(2022, 2, 14, 8)

    def deliver(times):
        rows = [(None, b'{"text": "t", "user": "u"}', "quake_feed", 0, int(t.timestamp()), t, 0) for t in times]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(src)
        target = streams.run_merged_monitor(streams.user_window_counts(message_stream(spark, src)), work, ("user",))
        files = {f for r in spark.read.json(f"{current_version(spark, target + '/ranges')}").collect() for f in [r.folder]}
        return read_windows(spark, target, streams.window_counts_schema("num_posts", ("user",))).collect(), files

    first, before = deliver([start, start + dt.timedelta(hours=1), start + dt.timedelta(hours=2), start + dt.timedelta(hours=2, seconds=40)])
    assert [r.num_posts for r in first] == [1] * 4 and len(before) == 3
    second, after = deliver([start + dt.timedelta(seconds=5)])
    assert sorted((r.window_start, r.num_posts) for r in second)[0] == (start, 2)
    assert len(second) == 4 and len(before & after) == 2


def test_merging_windows_again_changes_nothing(spark):
    target, schema = run_folder(spark, "test-merge"), streams.window_counts_schema("n", ("user",))
    at = dt.datetime(2022, 2, 14, 8)
    merger = WindowMerger(target, ("user",))
    assert read_windows(spark, target, schema).count() == 0
    for rows in ([("a", 1), (None, 2)], [("a", 3)], [("a", 3)], []):
        merger.merge(spark.createDataFrame([(at, at, user, n) for user, n in rows], schema))
    assert sorted(((r.user, r.n) for r in read_windows(spark, target, schema).collect()), key=repr) == [("a", 3), (None, 2)]


def test_log_adds_each_batch_once_and_numbers_records_without_gaps(spark):
    """Messages made up for the test."""
    log, at = run_folder(spark, "test-log"), dt.datetime(2022, 2, 14)
    make = lambda words: spark.createDataFrame([(w.encode(), at) for w in words], "value binary, timestamp timestamp")
    append_batch(make("abcdefg"), log, "p", 0, "t", partitions=3)
    broken = make("xy").select(F.when(F.col("value").isNotNull(), F.raise_error(F.lit("broken off"))).cast("binary").alias("value"), "timestamp")
    with pytest.raises(Exception, match="broken off"):
        append_batch(broken, log, "p", 1, "t", partitions=3)
    for _ in range(2):
        append_batch(make("hijkl"), log, "p", 1, "t", partitions=3)
    append_batch(make(""), log, "p", 2, "t", partitions=3)
    append_batch(make("m"), log, "other", 1, "t", partitions=3)
    rows = spark.read.parquet(f"{log}/segment-*").collect()
    assert sorted(bytes(r.value) for r in rows) == [c.encode() for c in "abcdefghijklm"] and {r.key for r in rows} == {None}
    ends = log_ends(spark, log)
    assert sorted((r.partition, r.offset) for r in rows) == [(p, i) for p in sorted(ends) for i in range(ends[p])]


def test_subscriber_starts_at_the_end_and_reads_on_after_a_restart(spark):
    work, at = run_folder(spark, "test-subscriber"), dt.datetime(2022, 2, 14)
    send = lambda n, word: append_batch(spark.createDataFrame([(word, at)] * 3, "value binary, timestamp timestamp"), f"{work}/log", "p", n, "t")

    def receive():
        records = subscribe(spark, f"{work}/log", f"{work}/position.json")
        append_stream(records, f"{work}/received", f"{work}/checkpoint").awaitTermination()
        return sorted(bytes(r.value) for r in spark.read.schema(ENVELOPE).parquet(f"{work}/received").collect())

    send(0, b"early")
    assert receive() == []
    send(1, b"one")
    assert receive() == [b"one"] * 3
    send(2, b"two")
    assert receive() == [b"one"] * 3 + [b"two"] * 3
