"""Clusters of foreshocks, main shocks and aftershocks.

Every earthquake has a window in space and time that grows with its magnitude (Gardner and Knopoff,
1974). Two earthquakes are linked when they lie within the window of the stronger one, and chains of
links make a cluster.

Space and time are cut into regions of about equally many earthquakes. Each earthquake is sent to its
own region, and a copy to every other that its window reaches into, so a link is found where the weaker
one is. Regions are clustered by themselves; earthquakes that were copied then tell which clusters of
different regions are one. Links never leave their region: a swarm of thousands has millions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions.sphere import EARTH_RADIUS_KM
from tremora.operators.aftershocks import DAY, located_events
from tremora.operators.components import components
from tremora.workspace import stored

#: The magnitude from which windows last longer at a slower rate.
LONG_WINDOWS = 6.5
#: A window of this magnitude holds the whole Earth and all valid dates.
EVERYTHING = 130.0
#: Earthquakes of a region, about, and of the sample that places the cuts between regions.
REGION, SAMPLED = 40_000, 100_000
#: Pairs that are compared at once.
PAIRS = 1_000_000

_EVENT = "id string, mag double, at long, lat double, lon double"


def windows(mag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kilometres and days that the windows of magnitudes reach."""
    mag = np.minimum(mag, EVERYTHING)
    return 10 ** (0.1238 * mag + 0.983), 10 ** np.where(mag >= LONG_WINDOWS, 0.032 * mag + 2.7389, 0.5409 * mag - 0.547)


def _points(lat: np.ndarray, lon: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of x, y and z in km from the Earth's centre, and the time in days."""
    return np.stack([EARTH_RADIUS_KM * np.cos(lat) * np.cos(lon), EARTH_RADIUS_KM * np.cos(lat) * np.sin(lon),
                     EARTH_RADIUS_KM * np.sin(lat), at / DAY], axis=1)


def _reach(mag: np.ndarray) -> np.ndarray:
    """How far windows extend along each axis of ``_points``, with a margin for rounding."""
    km, days = windows(mag)
    return np.stack([km, km, km, days], axis=-1) * 1.0001 + 1e-6


def _cuts(points: np.ndarray, mag: np.ndarray, most: float, numbers: Iterator[int]) -> tuple | int:
    """Regions with at most ``most`` of the points: the number of one, or an axis, a place on it and what is on both sides.

    The axis is the one along which the points spread over most windows. Where these are few, cuts
    would only make copies.
    """
    if len(points) > most:
        low, high = points.min(axis=0), points.max(axis=0)
        spread = (high - low) / _reach(np.median(mag))
        axis = int(spread.argmax())
        if spread[axis] > 4:
            place = (low[axis] + high[axis]) / 2
            below = points[:, axis] < place
            return axis, place, _cuts(points[below], mag[below], most, numbers), _cuts(points[~below], mag[~below], most, numbers)
    return next(numbers)


def _regions(cuts: tuple | int, low: np.ndarray, high: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each region with those of the ``rows`` whose box from ``low`` to ``high`` touches it."""
    if isinstance(cuts, int):
        yield cuts, rows
        return
    axis, place, below, above = cuts
    yield from _regions(below, low, high, rows[low[rows, axis] < place])
    yield from _regions(above, low, high, rows[high[rows, axis] >= place])


def _in_regions(events: DataFrame) -> DataFrame:
    """``events`` once for each ``region`` that their windows touch: ``home`` is their own, ``shared`` if there are others."""
    every = max(1, events.count() // SAMPLED)
    sample = events.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("mag", "at", "lat", "lon").toPandas()  # about SAMPLED rows
    mag, at, lat, lon = (sample[c].to_numpy() for c in sample)
    cuts = _cuts(_points(lat, lon, at), mag, REGION / every, itertools.count())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mag, at, lat, lon = (c.to_numpy() for c in batch.columns[1:])
            points, reach, everyone = _points(lat, lon, at), _reach(mag), np.arange(len(mag))
            own = np.empty(len(mag), np.int64)
            for region, rows in _regions(cuts, points, points, everyone):
                own[rows] = region
            touched = list(_regions(cuts, points - reach, points + reach, everyone))
            rows = np.concatenate([r for _, r in touched])
            region = np.repeat([n for n, _ in touched], [len(r) for _, r in touched])
            shared = np.bincount(rows, minlength=len(mag)) > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(region), pa.array(own[rows] == region), pa.array(shared[rows]), *[c.take(pa.array(rows)) for c in batch.columns]],
                names=["region", "home", "shared", *batch.schema.names])

    return events.mapInArrow(send, f"region long, home boolean, shared boolean, {_EVENT}")


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after rows ``a`` are linked to rows ``b``. A label is the first row of its cluster."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]


def _candidates(points: np.ndarray, q: np.ndarray, f: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
    """``f`` in an order by place and time, and ranges ``start`` to ``end`` of it that the windows of rows ``who`` of ``q`` touch."""
    side = max(float(reach[:, 0].max()), 1.0)
    cell = lambda rows: (np.floor(points[rows, :3] / side).astype(np.int64) + 8192) @ np.array([1 << 28, 1 << 14, 1])
    second = lambda days: np.floor((np.clip(days, first, last) - first) * 86400).astype(np.int64)
    first, last = points[f, 3].min(), points[f, 3].max()
    span = int(second(last)) + 1
    cells, rank = np.unique(cell(f), return_inverse=True)
    keys = rank * span + second(points[f, 3])
    order = np.argsort(keys)
    keys, searched, days = keys[order], cell(q), points[q, 3]
    low, high = second(days - reach[:, 3]), second(days + reach[:, 3])
    found = []
    for x, y, z in itertools.product((-1, 0, 1), repeat=3):
        wanted = searched + (x << 28) + (y << 14) + z
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        who = np.flatnonzero(cells[at] == wanted)
        base = at[who] * span
        found.append((who, np.searchsorted(keys, base + low[who]), np.searchsorted(keys, base + high[who], "right")))
    return f[order], *map(np.concatenate, zip(*found, strict=True))


def _clustered(region: pa.Table) -> pa.Table:
    """The earthquakes of a region with the ``label`` of their cluster in it; copies only if they are linked there."""
    number, home, mag, at, lat, lon = (region[c].to_numpy() for c in ("region", "home", "mag", "at", "lat", "lon"))
    points, reach, label = _points(lat, lon, at), _reach(mag), np.arange(len(mag))
    km, days = windows(mag)
    chord = np.where(km < math.pi * EARTH_RADIUS_KM, 2 * EARTH_RADIUS_KM * np.sin(np.minimum(km / (2 * EARTH_RADIUS_KM), math.pi / 2)), np.inf)
    level = np.floor(np.clip(mag, 0, EVERYTHING))
    for own in np.unique(level)[::-1]:
        q, f = np.flatnonzero(level == own), np.flatnonzero(home & (level <= own))
        if not len(f):
            continue
        f, who, start, end = _candidates(points, q, f, reach[q])
        who = q[who]
        while True:
            # Those that are in the same cluster already are passed over, however many follow one another.
            labels = label[f]
            runs = np.flatnonzero(np.append(labels[1:] != labels[:-1], True)) + 1
            after = np.append(np.repeat(runs, np.diff(runs, prepend=0)), 0)
            known = np.append(labels, -1)[start] == label[who]
            start = np.where(known, after[start], start)
            left = start < end
            who, start, end = who[left], start[left], end[left]
            if not len(who):
                break
            n = np.minimum(end - start, max(1, PAIRS // len(who)))
            a = np.repeat(who, n)
            b = f[np.repeat(start - np.cumsum(n) + n, n) + np.arange(len(a))]
            near = (mag[b] <= mag[a]) & (np.abs(at[b] - at[a]) <= days[a] * DAY)
            a, b = a[near], b[near]
            near = ((points[a, :3] - points[b, :3]) ** 2).sum(axis=1) <= chord[a] ** 2
            label = _join(label, a[near], b[near])
            start = start + n
    kept = home | (np.bincount(label, minlength=len(label))[label] > 1)
    return region.select(["id", "mag", "at", "home", "shared"]).append_column("label", pa.array((number << 32) + label)).filter(pa.array(kept))


def quake_clusters(catalog: DataFrame) -> DataFrame:
    """One row per located event: its ``id``, the ``main_id`` of its cluster and the cluster's size.

    The main shock is the strongest of its cluster; ties go to the earliest, then to the first id. An
    event without any link is a cluster of its own.
    """
    events = stored(located_events(catalog).select("id", "mag", F.unix_micros("instant").alias("at"), "lat", "lon"), "located")
    labelled = stored(_in_regions(events).groupBy("region").applyInArrow(
        _clustered, "id string, mag double, at long, home boolean, shared boolean, label long"), "labelled")
    met = labelled.where("shared").groupBy("id").agg(F.collect_set("label").alias("labels"))
    joined = components(met.select(F.array_min("labels").alias("a"), F.explode("labels").alias("b"))).withColumnRenamed("id", "label")
    own = labelled.where("home")
    parts = own.groupBy("label").agg(F.min(F.struct((-F.col("mag")).alias("weakness"), "at", "id")).alias("main"), F.count("*").alias("n"))
    parts = parts.join(joined, "label", "left").withColumn("cluster", F.coalesce("component", "label"))
    clusters = parts.groupBy("cluster").agg(F.min("main").alias("main"), F.sum("n").alias("num_quakes"))
    mains = parts.select("label", "cluster").join(clusters, "cluster").select("label", F.col("main.id").alias("main_id"), "num_quakes")
    return own.select("id", "label").join(mains, "label").select("id", "main_id", "num_quakes")
