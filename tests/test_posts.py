"""Payload decoding, encoding, quarantine and post filters against plain-Python
statements of the same rules, over the smallest tables and hand-made rows."""

from __future__ import annotations

import json
import re

from tests.conftest import data_root
from tremora.operators import posts as ops
from tremora.plans import inputs


def _py_decode(value: bytes | None) -> tuple[str | None, str | None]:
    if value is None:
        return None, None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, None
    if not isinstance(doc, dict):
        return None, None

    def field(name):
        v = doc.get(name)
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    return field("text"), field("user")


def test_decode_edge_cases(spark):
    # Payloads made up for the test: valid, escaped, malformed and mixed-type.
    rows = [
        (1, b'{"text": "caf\\u00e9 \\ud83d\\ude00", "user": "EMSC"}', "café \U0001F600", "EMSC"),
        (2, b"{oops", None, None),
        (3, b'{"text": 5, "user": null}', "5", None),
        (4, b'{"text": "a\xff", "user": "x"}', None, None),
        (5, b'{"user": "x", "lang": "en"}', None, "x"),
        (6, None, None, None),
        (7, b'{"text": "a", "user": "b"} junk', None, None),
        (8, b' {"text": "a", "user": "b"}\n', "a", "b"),
        (9, b'{"text":"a","user":"b"},{"text":"end"}] junk', None, None),
        (10, b'{"text": 1.50, "user": -1e3, "n": [2.50, "3.50"]}', "1.50", "-1e3"),
        (11, b'{"n": 1, "text": "say \\"4.50\\" -7", "user": 12345678901234567890123}', 'say "4.50" -7', "12345678901234567890123"),
        (12, b'{"text": {"a": "1.50"}, "user": 7} 8', None, None),
    ]
    df = spark.createDataFrame([(i, v) for i, v, _, _ in rows], "offset bigint, value binary")
    got = {r.offset: (r.text, r.user) for r in ops.decoded(df, keep=("offset",)).collect()}
    assert got == {i: (t, u) for i, _, t, u in rows}


def test_quarantine_reads_payloads_once(spark):
    plan = ops.checked_messages(inputs.messages(spark, data_root("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_encode_escapes(spark):
    # Texts made up for the test: control characters, non-ASCII and astral characters.
    df = spark.createDataFrame([("a\"b\\c\n\t\x01é\U0001F600/", None)], "text string, user string")
    value = bytes(ops.with_payload(df).select("value").first()[0])
    assert value == b'{"text": "a\\"b\\\\c\\n\\t\\u0001\\u00e9\\ud83d\\ude00/", "user": null}'


def _py_reasons(value: bytes | None) -> list[str]:
    if value is None:
        return ["malformed"]
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return ["malformed"]
    if not isinstance(doc, dict):
        return ["malformed"]
    return [f"no_{f}" for f in ("text", "user") if not isinstance(doc.get(f), str)]


def test_keyword_filter_cases(spark):
    # Posts made up for the test.
    texts = ["EARTHQUAKE Mag 4", "earthquake damage", "quake magnitude 5", "earthquake!", None, "EARTHQUAKE MAGNİTUDE"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.text for r in ops.keyword_posts(df).collect()]
    assert got == ["EARTHQUAKE Mag 4", "earthquake damage", "EARTHQUAKE MAGNİTUDE"]


def test_allowlist_is_exact(spark):
    posts_df = spark.createDataFrame([(1, "EMSC"), (2, "emsc"), (3, None), (4, " EMSC")], "offset bigint, user string")
    allow = spark.createDataFrame([("EMSC",), ("LastQuake",)], "user string")
    assert [r.offset for r in ops.allowlisted(posts_df, allow).collect()] == [1]


def test_full_text_prefers_extended(spark):
    df = spark.createDataFrame(
        [(1, "short…", {"full_text": "the long text"}, {"screen_name": "a"}), (2, "plain", None, {"screen_name": "b"})],
        "status_id bigint, text string, extended_tweet struct<full_text:string>, user struct<screen_name:string>",
    )
    got = {r.status_id: (r.text, r.user) for r in ops.status_messages(df).collect()}
    assert got == {1: ("the long text", "a"), 2: ("plain", "b")}


def _window_start(ts):
    epoch = ts.timestamp()
    return int(epoch // 30) * 30
