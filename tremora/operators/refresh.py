"""Yearly statistics kept up to date by what each catalog download changes.

Beside the published statistics a folder keeps the events that they count and the sums behind
them. A new download is compared with those events by id. Only events that are new, revised or
gone are attributed: the old revision's part is taken off the sums, the new one's is added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators.catalog import latest_versions
from tremora.operators.seismic import MAGNITUDE_SUMS, attributed_events, counted_events, yearly_figures, yearly_sums
from tremora.schemas import SEISMIC_BY_COUNTRY
from tremora.sources.snapshot import publish_snapshot, read_snapshot

KEYS = ["country_name", "year"]
FIGURES = ["num_quakes", "avg_mag", "num_quakes_high_mag"]
# Means closer than this are equal.
TOLERANCE = 1e-9


def statistics_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups that are new, gone or have other figures: ``old_`` and ``new_`` columns side by side."""
    o, n = old.withColumn("_there", F.lit(True)).alias("o"), new.withColumn("_there", F.lit(True)).alias("n")
    same_group = (F.col("o.country_name") == F.col("n.country_name")) & F.col("o.year").eqNullSafe(F.col("n.year"))

    def same(figure: str):
        a, b = F.col(f"o.{figure}"), F.col(f"n.{figure}")
        return F.coalesce(F.abs(a - b) < TOLERANCE, a.isNull() & b.isNull())

    unchanged = F.col("o._there").eqNullSafe(F.col("n._there"))
    for figure in FIGURES:
        unchanged = unchanged & same(figure)
    sides = [F.col(f"{side[0]}.{figure}").alias(f"{side}_{figure}") for figure in FIGURES for side in ("old", "new")]
    return o.join(n, same_group, "full").where(~unchanged).select(
        F.coalesce("o.country_name", "n.country_name").alias("country_name"), F.coalesce("o.year", "n.year").alias("year"), *sides)


def statistics_events(catalog: DataFrame) -> DataFrame:
    """The latest revision of each event that the statistics count: ``id, id_num, time, mag, place``."""
    latest = latest_versions(catalog.select("id", "id_num", "updated", "time", "mag", "place"))
    return counted_events(latest, keep=["id", "id_num", "time", "mag", "place"])


def changed_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both revisions of every event that was added, revised or removed, with ``sign``: -1 for the
    old one, 1 for the new one. Revisions that differ in nothing that the statistics use are equal."""
    counted = F.struct("time", "mag", "place")
    a = old.select(F.col("id").alias("_old_id"), F.col("id_num").alias("_old_num"), counted.alias("_old"))
    b = new.select(F.col("id").alias("_new_id"), F.col("id_num").alias("_new_num"), counted.alias("_new"))
    revision = lambda sign, which: F.when(F.col(f"_{which}_id").isNotNull(), F.struct(
        F.lit(sign).alias("sign"), F.col(f"_{which}_num").alias("id_num"), F.col(f"_{which}").alias("event")))
    both = a.join(b, F.col("_old_id") == F.col("_new_id"), "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select(F.explode(F.array_compact(F.array(revision(-1, "old"), revision(1, "new")))).alias("_r")).select(
        "_r.sign", "_r.id_num", "_r.event.*")


def _added(totals: DataFrame, gone: DataFrame, new: DataFrame) -> DataFrame:
    """``totals`` without the sums ``gone`` and with the sums ``new``; groups without a quake are left out."""
    taken = gone.select(*KEYS, *[(-F.col(c)).alias(c) for c in MAGNITUDE_SUMS])
    parts = totals.unionByName(taken).unionByName(new)
    kept = parts.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in MAGNITUDE_SUMS]).where("num_quakes > 0")
    kept = kept.withColumn("_sum_rest", F.when(F.col("_n_rest") > 0, F.col("_sum_rest")))  # doubles may leave a remainder
    return kept.select(*[F.col(c).cast(t).alias(c) for c, t in totals.dtypes])


def _sums(events: DataFrame, countries: DataFrame, states: DataFrame) -> DataFrame:
    return yearly_sums(attributed_events(events, countries, states, with_parts=True), KEYS)


def _publish(events: DataFrame, totals: DataFrame, folder: str) -> None:
    """Store events and sums, publish the statistics and last say which events and sums they belong to.

    A run that breaks before that leaves the former ones in force, so it can be repeated.
    """
    spark, name = events.sparkSession, uuid.uuid4().hex[:12]
    events.write.parquet(f"{folder}/events-{name}")
    totals.write.parquet(f"{folder}/totals-{name}")
    figures = yearly_figures(spark.read.parquet(f"{folder}/totals-{name}"), KEYS)
    # As in the published table, groups without a strong quake have no strong count.
    figures = figures.withColumn("num_quakes_high_mag", F.nullif("num_quakes_high_mag", F.lit(0).cast("bigint")))
    publish_snapshot(figures, f"{folder}/statistics", "parquet")
    publish_snapshot(spark.createDataFrame([(name,)], "state string"), f"{folder}/state")


def publish_statistics(catalog: DataFrame, countries: DataFrame, states: DataFrame, folder: str) -> None:
    """Compute the statistics of a catalog download in full and publish them in ``folder``.

    Each event counts once, with its latest revision. Publish anew after a change of the
    countries or states, which ``refresh_statistics`` takes to be the same as before.
    """
    events = statistics_events(catalog)
    _publish(events, _sums(events, countries, states), folder)


def read_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshot(spark, f"{folder}/statistics", SEISMIC_BY_COUNTRY, "parquet")


def refresh_statistics(catalog: DataFrame, countries: DataFrame, states: DataFrame, folder: str) -> DataFrame:
    """Bring the statistics in ``folder`` up to date with a new download and return the figures that changed.

    Only events that changed since are attributed. Without any, nothing is written but their list.
    A refresh that fails can be repeated.
    """
    spark = catalog.sparkSession
    name = read_snapshot(spark, f"{folder}/state", "state string").first()[0]
    old, totals = spark.read.parquet(f"{folder}/events-{name}"), spark.read.parquet(f"{folder}/totals-{name}")
    new, changes = statistics_events(catalog), f"{folder}/changed-{uuid.uuid4().hex[:12]}"
    changed_events(old, new).write.parquet(changes)
    changed = spark.read.parquet(changes)
    before = read_statistics(spark, folder)
    if not changed.isEmpty():
        gone, added = (_sums(changed.where(F.col("sign") == sign), countries, states) for sign in (-1, 1))
        _publish(new, _added(totals, gone, added), folder)
    return statistics_changes(before, read_statistics(spark, folder))
