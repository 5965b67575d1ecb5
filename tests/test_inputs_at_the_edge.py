"""Inputs that are stored or written in less usual ways."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root
from tremora.functions.payload import decode_payload, payload_checks, payload_fields
from tremora.functions.text import strip_spaces
from tremora.functions.timeparse import event_year
from tremora.plans import indicators, streams

STREAMS = [streams.keyword_monitor, streams.account_monitor, streams.message_window_count, streams.user_window_count,
           streams.keyword_monitor_watermarked, streams.account_monitor_watermarked, streams.post_ingest,
           streams.ingest_then_monitor]


@pytest.fixture(scope="module")
def folder_tables(spark):
    """The smallest tables, those that streams read as folders of part files."""
    source, target = data_root("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        if name in ("post_messages.parquet", "raw_statuses.parquet"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{target}/{name}")
        else:
            shutil.copy(f"{source}/{name}", f"{target}/{name}")
    return target


@pytest.mark.parametrize("job", STREAMS, ids=[j.__name__ for j in STREAMS])
def test_streams_read_tables_stored_as_folders(spark, folder_tables, job):
    expected = job(spark, data_root("sf0.001")).collect()
    assert_same_rows(job(spark, folder_tables).collect(), expected)


#: Payloads made up for the test: (text, decoded text and user, failed checks).
PAYLOADS = [
    ('{"text": "a", "user": "b"}', ("a", "b"), (False, False, False)),
    (' {"user": "b"}\n', (None, "b"), (False, True, False)),
    ('{"text": "a", "text": "c", "user": null}', ("c", None), (False, False, True)),
    ('{"text": [1, 2], "user": "b"}', ("[1,2]", "b"), (False, True, False)),
    ("{'text': 'a', 'user': 'b'}", (None, None), (True, False, False)),
    ('{"text": "a"}{"x":1}', (None, None), (True, False, False)),
    ('{"text": "a"},{"x":1}', (None, None), (True, False, False)),
    ('{"text": "a"} junk}', (None, None), (True, False, False)),
    ("NaN", (None, None), (True, False, False)),
    ("", (None, None), (True, False, False)),
    ("[1]", (None, None), (True, False, False)),
]


def test_only_complete_json_objects_decode(spark):
    rows = spark.createDataFrame([(i, p[0].encode()) for i, p in enumerate(PAYLOADS)], "i int, value binary")
    value = F.col("value")
    fields, checks = decode_payload(value), payload_checks(payload_fields(value))
    got = rows.select("i", fields["text"], fields["user"], *checks).orderBy("i").collect()
    assert [(tuple(r[1:3]), tuple(r[3:])) for r in got] == [(p[1], p[2]) for p in PAYLOADS]


def test_values_that_end_in_a_line_break(spark):
    row = spark.createDataFrame([("  Ohio  \n", "2020-01-01T00:00:00Z\n", "2020-01-01T00:00:00Z")], "s string, a string, b string")
    got = row.select(strip_spaces(F.col("s")), event_year(F.col("a")), event_year(F.col("b"))).first()
    assert tuple(got) == ("Ohio  \n", None, 2020)


def test_tourism_file_with_published_headers(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tourism.csv"
    with open(path, "w") as f:
        f.write('"Country Name","Code","1995","1996"\n"Somewhere","SMW","12","3.5"\n')
    got = indicators.read_tourism_csv(spark, path, 1995, 1996, name_column="Country Name", year_prefix="")
    assert json.loads(got.toJSON().first()) == {"country_name": "Somewhere", "y1995": 12.0, "y1996": 3.5}
