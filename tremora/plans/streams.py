"""Streaming jobs: window counts of bus messages and the status-to-message ingest.

Each monitor is a Structured Streaming query with a checkpoint. The complete-mode
monitors republish every window seen so far after each micro-batch, so late
records always count and a restart resumes from the checkpoint without losing or
double-counting records. The watermarked variants keep bounded state and append
each finished window once.

The jobs below replay the message table as a file stream with an
``availableNow`` trigger and return the published result once the stream has
caught up; deployed, the same functions take a Kafka stream and a processing-time
trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora import schemas
from tremora.operators import alerts, posts
from tremora.plans import inputs
from tremora.plans import posts as posts_jobs
from tremora.sources.snapshot import read_snapshot
from tremora.streaming.merged import merged_stream, read_windows
from tremora.streaming.sinks import append_stream, publish_stream, snapshot_stream
from tremora.streaming.source import message_stream, table_stream
from tremora.streaming.windows import tumbling_counts
from tremora.workspace import run_folder

# Watermark delay of the bounded-state monitors: records up to this late still count.
WATERMARK = "4 hours"
TOPIC = "quake_feed"


def window_counts_schema(count_name: str, keys: tuple[str, ...] = ()) -> T.StructType:
    """Schema of published window counts: bounds, ``keys`` and the count."""
    fields = list(schemas.WINDOW_COUNT.fields) + [T.StructField(k, T.StringType()) for k in keys]
    return T.StructType(fields + [T.StructField(count_name, T.LongType())])


def message_stream_of(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message table of ``root`` replayed as a stream."""
    return table_stream(spark, root, "post_messages", schemas.ENVELOPE, max_files_per_trigger)


def keyword_window_counts(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    kw = posts.keyword_posts(posts.decoded(messages, keep=("timestamp",)))
    return tumbling_counts(kw, "num_tweets_mag_and_quake_words", watermark=watermark)


def account_window_counts(messages: DataFrame, allowlist: DataFrame, watermark: str | None = None) -> DataFrame:
    kept = posts.allowlisted(posts.decoded(messages, keep=("timestamp",)), allowlist)
    return tumbling_counts(kept, "num_tweets_by_user", keys=["user"], watermark=watermark)


def message_window_counts(messages: DataFrame) -> DataFrame:
    return tumbling_counts(messages.select("timestamp"), "num_records")


def user_window_counts(messages: DataFrame) -> DataFrame:
    d = posts.decoded(messages, keep=("timestamp",)).where(F.col("user").isNotNull())
    return tumbling_counts(d, "num_posts", keys=["user"])


def run_snapshot_monitor(
    result: DataFrame, work: str, trigger: dict | None = None, format: str = "json",
    options: dict | None = None, echo: bool = True, derive: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Run a complete-mode monitor into ``work`` until the source is drained (or
    forever with a processing-time trigger). Returns the snapshot target. ``derive``
    turns the running result into what is published."""
    target = f"{work}/snapshot"
    q = snapshot_stream(result, target, f"{work}/checkpoint", format, options, trigger, echo, derive=derive)
    q.awaitTermination()
    return target


def _monitor(spark: SparkSession, label: str, result: DataFrame, schema: T.StructType) -> DataFrame:
    target = run_snapshot_monitor(result, run_folder(spark, label))
    return read_snapshot(spark, target, schema)


def keyword_monitor(spark: SparkSession, root: str) -> DataFrame:
    result = keyword_window_counts(message_stream_of(spark, root))
    return _monitor(spark, "keyword-monitor", result, window_counts_schema("num_tweets_mag_and_quake_words"))


def run_alert_monitor(messages: DataFrame, countries: DataFrame, work: str, trigger: dict | None = None, echo: bool = True) -> str:
    """Publish post alerts after each micro-batch. Returns the snapshot target."""
    kept = posts.keyword_posts(posts.decoded(messages, keep=("timestamp",)))
    return run_snapshot_monitor(alerts.mention_counts(kept, countries), work, trigger, echo=echo, derive=alerts.post_alerts)


def quake_post_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Times when posts about an earthquake surged, with the country they mention most."""
    target = run_alert_monitor(message_stream_of(spark, root), inputs.countries(spark, root), run_folder(spark, "post-alerts"))
    return read_snapshot(spark, target, schemas.POST_ALERT)


def account_monitor(spark: SparkSession, root: str) -> DataFrame:
    allow = posts.account_allowlist(inputs.accounts(spark, root))
    result = account_window_counts(message_stream_of(spark, root), allow)
    return _monitor(spark, "account-monitor", result, window_counts_schema("num_tweets_by_user", ("user",)))


def message_window_count(spark: SparkSession, root: str) -> DataFrame:
    result = message_window_counts(message_stream_of(spark, root))
    return _monitor(spark, "message-window-count", result, window_counts_schema("num_records"))


def run_merged_monitor(counts: DataFrame, work: str, keys: tuple[str, ...] = (), trigger: dict | None = None) -> str:
    """Run a monitor that rewrites only hours with changed windows. Returns the folder to read with ``read_windows``."""
    merged_stream(counts, f"{work}/windows", f"{work}/checkpoint", keys, trigger).awaitTermination()
    return f"{work}/windows"


def user_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Posts per window and author. There are many authors, so only hours with news are published anew."""
    target = run_merged_monitor(user_window_counts(message_stream_of(spark, root)), run_folder(spark, "user-window-count"), ("user",))
    return read_windows(spark, target, window_counts_schema("num_posts", ("user",)))


def run_append_monitor(result: DataFrame, work: str, trigger: dict | None = None) -> str:
    target = f"{work}/windows"
    q = append_stream(result, target, f"{work}/checkpoint", trigger=trigger)
    q.awaitTermination()
    return target


def keyword_monitor_watermarked(spark: SparkSession, root: str, watermark: str = WATERMARK) -> DataFrame:
    """Finished keyword windows, each appended once when the watermark passes it."""
    result = keyword_window_counts(message_stream_of(spark, root), watermark)
    target = run_append_monitor(result, run_folder(spark, "keyword-monitor-wm"))
    return spark.read.schema(window_counts_schema("num_tweets_mag_and_quake_words")).parquet(target)


def account_monitor_watermarked(spark: SparkSession, root: str, watermark: str = WATERMARK) -> DataFrame:
    """Finished (window, account) counts, each appended once."""
    allow = posts.account_allowlist(inputs.accounts(spark, root))
    result = account_window_counts(message_stream_of(spark, root), allow, watermark)
    target = run_append_monitor(result, run_folder(spark, "account-monitor-wm"))
    return spark.read.schema(window_counts_schema("num_tweets_by_user", ("user",))).parquet(target)


def ingest_messages(statuses: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Tracked English statuses as bus messages (no key, the payload as value).

    The record time of a replayed message is the status creation time.
    """
    kept = posts.tracked(statuses)
    msgs = posts.with_payload(posts.status_messages(kept, keep=("status_id", "created_at")))
    return msgs.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        F.col("created_at").alias("timestamp"), "status_id", "text", "user",
    )


def run_ingest(statuses: DataFrame, work: str, format: str = "parquet", options: dict | None = None,
               trigger: dict | None = None) -> str:
    """Publish ingested messages to a topic; returns the file topic folder."""
    topic = f"{work}/topic"
    q = publish_stream(ingest_messages(statuses), f"{work}/checkpoint", topic, format, options, trigger)
    q.awaitTermination()
    return topic


def post_ingest(spark: SparkSession, root: str) -> DataFrame:
    statuses = table_stream(spark, root, "raw_statuses", schemas.STATUS)
    topic = run_ingest(statuses, run_folder(spark, "post-ingest"))
    return spark.read.schema(schemas.TOPIC_MESSAGE).parquet(topic).select("status_id", "text", "user", "value")


def ingest_then_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Statuses published as messages, then counted by the keyword monitor downstream."""
    work = run_folder(spark, "ingest-then-monitor")
    statuses = table_stream(spark, root, "raw_statuses", schemas.STATUS)
    topic = run_ingest(statuses, f"{work}/ingest")
    downstream = message_stream(spark, topic, "parquet", schema=schemas.TOPIC_MESSAGE)
    target = run_snapshot_monitor(keyword_window_counts(downstream), f"{work}/monitor")
    return read_snapshot(spark, target, window_counts_schema("num_tweets_mag_and_quake_words"))


# --- The same results in DuckDB SQL -------------------------------------------------

MESSAGE_WINDOW_COUNT_SQL = """
SELECT time_bucket(INTERVAL 30 SECOND, "timestamp") AS window_start,
       time_bucket(INTERVAL 30 SECOND, "timestamp") + INTERVAL 30 SECOND AS window_end,
       count(*) AS num_records
FROM post_messages GROUP BY 1, 2
"""

KEYWORD_MONITOR_SQL = f"""
SELECT {posts_jobs.WINDOW_BOUNDS_SQL}, count(*) AS num_tweets_mag_and_quake_words
FROM ({posts_jobs.DECODED_MESSAGES_SQL}) WHERE {posts_jobs.IS_KEYWORD_POST_SQL} GROUP BY 1, 2
"""

ACCOUNT_MONITOR_SQL = f"""
SELECT {posts_jobs.WINDOW_BOUNDS_SQL}, m."user", count(*) AS num_tweets_by_user
FROM ({posts_jobs.DECODED_MESSAGES_SQL}) m
WHERE m."user" IN (SELECT "user" FROM watch_accounts WHERE "user" IS NOT NULL) GROUP BY 1, 2, 3
"""

USER_WINDOW_COUNT_SQL = f"""
SELECT {posts_jobs.WINDOW_BOUNDS_SQL}, "user", count(*) AS num_posts
FROM ({posts_jobs.DECODED_MESSAGES_SQL}) WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""

QUAKE_POST_ALERTS_SQL = f"""
WITH posts AS (SELECT floor(epoch("timestamp") / 30)::BIGINT AS slot, text
               FROM ({posts_jobs.DECODED_MESSAGES_SQL}) WHERE {posts_jobs.IS_KEYWORD_POST_SQL}),
n AS (SELECT slot, count(*) AS posts FROM posts GROUP BY slot),
level AS (SELECT slot, posts, coalesce(sum(posts) OVER (ORDER BY slot RANGE BETWEEN 120 PRECEDING AND 1 PRECEDING), 0) AS before FROM n),
run AS (SELECT slot, posts, slot - row_number() OVER (ORDER BY slot) AS run FROM level WHERE posts >= 5 AND 40 * posts > before),
named AS (SELECT run, country_name, count(*) AS posts FROM posts JOIN run USING (slot)
          JOIN (SELECT DISTINCT country_name FROM country_areas WHERE country_name <> '') c ON contains(text, c.country_name) GROUP BY ALL),
best AS (SELECT DISTINCT ON (run) run, country_name FROM named ORDER BY run, posts DESC, length(country_name) DESC, country_name)
SELECT make_timestamp(min(slot) * 30000000) AS alert_start, make_timestamp((max(slot) + 1) * 30000000) AS alert_end,
       sum(posts)::BIGINT AS num_posts, max(posts) AS peak_posts, any_value(best.country_name) AS country_name
FROM run LEFT JOIN best USING (run) GROUP BY run
"""
