"""Coding of the message-bus payload ``{"text": ..., "user": ...}``.

Decoding is Spark's JSON reader. Encoding must produce the exact bytes of a
Python JSON encoder in its default form (ASCII only, ``", "`` and ``": "``
separators), which Spark's ``to_json`` does not: it leaves non-ASCII text
unescaped and writes compactly. The encoder is therefore an Arrow-batched
pandas UDF around ``json.dumps``, one small call per row.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: A text or author given as a number.
_NUMBER_FIELD = r'"(?:text|user)"\s*:\s*-?[0-9]'
#: From where the last match ended: all up to the next number outside of strings, and that number.
_NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _one_object(value: Column, field_type: str) -> Column:
    """``text`` and ``user`` of a payload that is one complete JSON object, else NULL.

    Spark's JSON reader ignores what follows the first complete value. The payload is
    therefore read as the first of two array elements, of which the second must be a mark:
    the payload's own digest, which no payload can hold. The payload is read once.
    """
    mark = F.sha2(value, 256)
    parsed = F.from_json(
        F.concat(F.lit("["), value.cast("string"), F.lit(',{"text":"'), mark, F.lit('"}]')),
        f"array<struct<text: {field_type}, user: {field_type}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def first(elements: Column) -> Column:
        whole = F.is_valid_utf8(value) & (F.size(elements) == 2) & (F.get(elements, F.lit(1))["text"].cast("string") == mark)
        return F.when(whole, F.get(elements, F.lit(0)))

    return F.get(F.transform(F.array(parsed), first), F.lit(0))


def decode_payload(value: Column) -> Column:
    """Payload bytes as ``struct<text, user>``.

    Bytes that are not valid UTF-8 or not one complete JSON object (trailing text
    included) give NULL fields; a missing or null field gives NULL; a field holding
    another JSON value gives its JSON text, a number as it is spelled.
    """
    # Spark reads numbers before it turns them into text. With quotes around them they keep their spelling.
    quoted = F.regexp_replace(value.cast("string"), _NEXT_NUMBER, '$1"$2"').cast("binary")

    def spelled(both: Column) -> Column:
        own = lambda name: F.when(both["read"][name].try_cast("double").isNotNull(), both["quoted"][name]).otherwise(both["read"][name])
        return F.when(both["read"].isNotNull(), F.struct(own("text").alias("text"), own("user").alias("user")))

    both = F.struct(_one_object(value, "string").alias("read"), _one_object(quoted, "string").alias("quoted"))
    return F.when(value.cast("string").rlike(_NUMBER_FIELD), F.get(F.transform(F.array(both), spelled), F.lit(0))).otherwise(
        _one_object(value, "string"))


def payload_fields(value: Column) -> Column:
    """``text`` and ``user`` as variants, which tell a string from other JSON values; NULL if malformed:
    NULL, not valid UTF-8, or not one complete JSON object."""
    return _one_object(value, "variant")


def payload_checks(fields: Column) -> tuple[Column, Column, Column]:
    """``(malformed, no_text, no_user)`` flags from the ``payload_fields`` of a payload.

    ``no_text`` and ``no_user``: the object lacks the field, or holds null or a non-string in it.
    """
    malformed = fields.isNull()

    def not_string(field: str) -> Column:
        return ~malformed & F.coalesce(F.schema_of_variant(fields[field]) != F.lit("STRING"), F.lit(True))

    return malformed, not_string("text"), not_string("user")


@F.pandas_udf(T.BinaryType())
def _encode_text_user(text: pd.Series, user: pd.Series) -> pd.Series:
    out = [
        json.dumps({"text": t, "user": u}).encode("utf-8")
        for t, u in zip(text.tolist(), user.tolist())
    ]
    return pd.Series(out, dtype=object)


def encode_payload(text: Column, user: Column) -> Column:
    """UTF-8 bytes of ``{"text": T, "user": U}`` as the Python encoder writes them.

    Non-ASCII characters become lower-case ``\\uxxxx`` escapes (astral ones as
    surrogate pairs), control characters are escaped, NULL becomes ``null``.
    """
    return _encode_text_user(text, user)


def full_text(short_text: Column, extended_full_text: Column) -> Column:
    """The extended text of a status when present, else its short text."""
    return F.coalesce(extended_full_text, short_text)
