"""Column expressions: parsing, matching and payload coding, all built-in Spark functions
except the payload encoder, which matches a Python JSON encoder byte for byte."""

from tremora.functions.numbers import decimal_text, parse_double, parse_float, above_float
from tremora.functions.text import (
    contains_all_any,
    occurs_as_word,
    strip_spaces,
    trim_whitespace,
)
from tremora.functions.timeparse import event_year, iso_instant
from tremora.functions.payload import decode_payload, encode_payload, full_text

__all__ = [
    "above_float", "contains_all_any", "decimal_text", "decode_payload", "encode_payload",
    "event_year", "full_text", "iso_instant", "occurs_as_word", "parse_double",
    "parse_float", "strip_spaces", "trim_whitespace",
]
