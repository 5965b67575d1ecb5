"""Alerts when posts surge above their recent level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.operators.dimension import occurrence_join
from tremora.streaming.windows import WINDOW, tumbling_counts

WINDOW_SECONDS = 30
# A surge exceeds ``FACTOR`` times the mean of the ``HISTORY`` windows before it and has ``MIN_POSTS``.
HISTORY, FACTOR, MIN_POSTS = 120, 3, 5
# Stands for all posts of a window among the counts per name.
ALL_POSTS = ""


def mention_counts(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Per window, the posts whose text holds each name of ``country_name``, and under the empty name all posts.

    Each post counts once per name. The list of names is joined to posts as they come in, by a plan
    that its size decides.
    """
    listed = names.select("country_name").where(F.col("country_name") != ALL_POSTS).distinct()
    total = names.sparkSession.range(1).select(F.lit(ALL_POSTS).alias("country_name"))
    mentions = occurrence_join(
        posts, "text", listed.unionByName(total), ["country_name"], F.col("text").contains(F.col("country_name")))
    return tumbling_counts(mentions, "num_posts", keys=["country_name"], duration=WINDOW)


def _surging(windows: DataFrame) -> DataFrame:
    """The windows of ``slot`` (window number) and ``num_posts`` that surge; windows without posts may be absent.

    Slots are spread by blocks of ``HISTORY``. Each also goes to the next block as history.
    """
    block = F.floor(F.col("slot") / HISTORY)
    blocks = windows.withColumn("own", block).withColumn("block", F.explode(F.array(block, block + 1)))
    before = Window.partitionBy("block").orderBy("slot").rangeBetween(-HISTORY, -1)
    level = blocks.withColumn("before", F.coalesce(F.sum("num_posts").over(before), F.lit(0)))
    surge = (F.col("num_posts") >= MIN_POSTS) & (F.col("num_posts") * HISTORY > F.col("before") * FACTOR)
    return level.where((F.col("block") == F.col("own")) & surge).select("slot", "num_posts")


def post_alerts(counts: DataFrame) -> DataFrame:
    """One row per run of adjacent surging windows, from the result of ``mention_counts``.

    ``country_name`` is the name that most posts of the run mention; ties go to the longest name,
    then to the first in code-point order. Only surging windows are put in one order, a few
    numbers for each; their count depends on the time covered, not on the number of posts.
    """
    slots = counts.select(F.floor(F.unix_seconds("window_start") / WINDOW_SECONDS).alias("slot"), "country_name", "num_posts")
    surging = _surging(slots.where(F.col("country_name") == ALL_POSTS).select("slot", "num_posts"))
    in_order = F.row_number().over(Window.orderBy("slot"))
    runs = surging.select("slot", (F.col("slot") - in_order).alias("run"))
    per_name = slots.join(runs, "slot").groupBy("run", "country_name").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.sum("num_posts").alias("posts"), F.max("num_posts").alias("peak"))
    total, name = F.col("country_name") == ALL_POSTS, F.col("country_name")
    of_all = lambda c: F.max(F.when(total, F.col(c)))
    start_of = lambda slot: F.timestamp_seconds(slot * WINDOW_SECONDS)
    most: Column = F.min_by(F.when(~total, name), F.when(~total, F.struct(-F.col("posts"), -F.length(name), name)))
    return per_name.groupBy("run").agg(
        start_of(of_all("first")).alias("alert_start"), start_of(of_all("last") + 1).alias("alert_end"),
        of_all("posts").alias("num_posts"), of_all("peak").alias("peak_posts"), most.alias("country_name"),
    ).drop("run")
