"""Catalog validation, de-duplication and the approximate median against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

from tests.conftest import data_root
from tremora.functions.numbers import DECIMAL_PATTERN
from tremora.functions.timeparse import ISO_INSTANT_PATTERN
from tremora.plans import catalog, inputs, seismic


def _instant(text):
    if text is None or not re.match(ISO_INSTANT_PATTERN, text):
        return None
    try:
        return dt.datetime.fromisoformat(text.rstrip("Z").replace(" ", "T"))
    except ValueError:
        return None


def _number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if re.match(DECIMAL_PATTERN, t) else None


def test_quarantine_matches_python(spark):
    root = data_root("sf0.001")
    got = sorted((r.id_num, r.reason, r.value) for r in catalog.catalog_quarantine(spark, root).collect())
    want = []
    for r in inputs.catalog(spark, root).collect():
        if _instant(r.time) is None:
            want.append((r.id_num, "time", r.time))
        if _number(r.mag) is None:
            want.append((r.id_num, "mag", r.mag))
        if r.place is None or r.place.strip() == "":
            want.append((r.id_num, "place", r.place))
    assert got == sorted(want)


def test_approx_median_rank_bound(spark):
    root = data_root("sf0.01")
    got = {(r.country_name, r.year): (r.n, r.median_mag)
           for r in seismic.approx_median_mag_by_country_year(spark, root).collect()}
    values = defaultdict(list)
    for r in seismic.event_attribution(spark, root).collect():
        v = _number(r.mag)
        if v is not None:
            values[(r.country_name, r.year)].append(v)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n, median = got[key]
        assert n == len(vals)
        target = math.ceil(n / 2)
        tol = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == median]
        assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def _bucket_files(path: str) -> dict[str, set[str]]:
    local = path[len("file:"):] if path.startswith("file:") else path
    out = {}
    for d in sorted(os.listdir(local)):
        if d.startswith("id_bucket="):
            out[d] = set(os.listdir(os.path.join(local, d)))
    return out
