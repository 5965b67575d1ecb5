"""Social posts: decoding bus messages, keyword and account filters, and turning
delivered statuses into bus messages. Every function works on batch and streaming
DataFrames alike."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions.payload import decode_payload, encode_payload, full_text, payload_checks, payload_fields
from tremora.functions.text import contains_all_any

# Keyword monitor: a post must mention all of the first terms and one of the second.
QUAKE_WORDS = ["earthquake"]
MAGNITUDE_WORDS = ["magnitude", "mag"]

# Terms the ingest tracks, matched as whole ASCII words ignoring ASCII case.
TRACK_TERMS = ["earthquake", "earthquakes", "quake", "magnitude", "mag"]
TRACK_LANGUAGES = ["en"]


def decoded(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Envelope columns ``keep`` plus the payload's ``text`` and ``user``."""
    return messages.select(*keep, decode_payload(F.col("value")).alias("_post")).select(*keep, "_post.text", "_post.user")


def is_keyword_post(text: Column, all_of: Sequence[str] = QUAKE_WORDS, any_of: Sequence[str] = MAGNITUDE_WORDS) -> Column:
    return F.coalesce(contains_all_any(text, all_of, any_of), F.lit(False))


def keyword_posts(posts: DataFrame, all_of: Sequence[str] = QUAKE_WORDS, any_of: Sequence[str] = MAGNITUDE_WORDS) -> DataFrame:
    return posts.where(is_keyword_post(F.col("text"), all_of, any_of))


def account_allowlist(accounts: DataFrame) -> DataFrame:
    """Distinct non-NULL account names, exact case."""
    return accounts.select("user").where(F.col("user").isNotNull()).distinct()


def allowlisted(posts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Posts whose ``user`` equals an allow-listed name exactly (a semi-join)."""
    return posts.join(allowlist, "user", "left_semi")


def status_messages(statuses: DataFrame, keep: Sequence[str] = ("status_id",)) -> DataFrame:
    """Each status as its full text and author screen name."""
    return statuses.select(
        *keep,
        full_text(F.col("text"), F.col("extended_tweet.full_text")).alias("text"),
        F.col("user.screen_name").alias("user"),
    )


def mentions_terms(text: Column, terms: Sequence[str] = TRACK_TERMS) -> Column:
    """``text`` holds one of ``terms`` as a whole word (maximal run of ASCII letters,
    digits and underscore), ignoring ASCII case."""
    alternatives = "|".join(re.escape(t) for t in terms)
    return F.coalesce(text.rlike(f"(?i)(?<![A-Za-z0-9_])(?:{alternatives})(?![A-Za-z0-9_])"), F.lit(False))


def tracked(statuses: DataFrame, terms: Sequence[str] = TRACK_TERMS, languages: Sequence[str] = TRACK_LANGUAGES) -> DataFrame:
    """Statuses in ``languages`` whose full text mentions a tracked term."""
    text = full_text(F.col("text"), F.col("extended_tweet.full_text"))
    return statuses.where(F.coalesce(F.col("lang").isin(*languages), F.lit(False)) & mentions_terms(text, terms))


def with_payload(messages: DataFrame) -> DataFrame:
    """Adds ``value``, the encoded payload of ``text`` and ``user``."""
    return messages.withColumn("value", encode_payload(F.col("text"), F.col("user")))


def checked_messages(messages: DataFrame) -> DataFrame:
    """Records with ``reasons``, the checks they fail (``malformed``, ``no_text``, ``no_user``),
    and their ``text`` and ``user`` where these are strings. Each payload is read once."""
    read = messages.select("partition", "offset", "timestamp", "value", payload_fields(F.col("value")).alias("_fields"))
    malformed, no_text, no_user = payload_checks(F.col("_fields"))
    reasons = F.array_compact(F.array(
        F.when(malformed, F.lit("malformed")), F.when(no_text, F.lit("no_text")), F.when(no_user, F.lit("no_user"))))
    return read.select(
        "partition", "offset", "timestamp", "value", reasons.alias("reasons"),
        *[F.when(~missing, F.col("_fields")[name].cast("string")).alias(name) for name, missing in (("text", no_text), ("user", no_user))])


def message_failures(checked: DataFrame) -> DataFrame:
    """One row per (record, failed check) of ``checked_messages``."""
    return checked.select(
        "partition", "offset", F.explode("reasons").alias("reason"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def valid_messages(checked: DataFrame) -> DataFrame:
    """The records of ``checked_messages`` that decode to a post with text and author."""
    return checked.where(F.size("reasons") == 0).select("partition", "offset", "timestamp", "text", "user")
