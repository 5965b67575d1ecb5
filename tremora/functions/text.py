"""String matching used by attribution and post filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def contains_all_any(text: Column, all_of: Sequence[str], any_of: Sequence[str]) -> Column:
    """Unicode-lower-cased ``text`` holds every term of ``all_of`` and one of ``any_of``.

    Plain substring tests: ``mag`` also matches ``damage`` and ``image``. NULL text
    gives NULL, which a filter treats as false.
    """
    low = F.lower(text)
    need = [low.contains(t) for t in all_of]
    some = [low.contains(t) for t in any_of]
    conds = need + ([reduce(lambda a, b: a | b, some)] if some else [])
    return reduce(lambda a, b: a & b, conds)


def regex_literal(c: Column) -> Column:
    """A Java regex matching the column's text literally (``\\Q...\\E`` quoting)."""
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


WORD_CHAR = r"[\p{L}\p{N}]"


def word_pattern(term: Column) -> Column:
    """A Java regex for ``term`` with no letter or digit (any script) on either side."""
    return F.concat(F.lit(f"(?<!{WORD_CHAR})"), regex_literal(term), F.lit(f"(?!{WORD_CHAR})"))


def mask_words(text: Column, terms: Column, mask: str = "\u0001") -> Column:
    """``text`` with every whole-word occurrence of each string in the array ``terms``
    replaced by ``mask``, a character that is neither letter nor digit."""
    return F.aggregate(terms, text, lambda acc, t: F.regexp_replace(acc, word_pattern(t), F.lit(mask)))


def occurs_as_word(text: Column, term: Column, not_after: str | None = None) -> Column:
    """``term`` occurs in ``text`` with no letter or digit (any script) on either side.

    With ``not_after``, an occurrence directly preceded by that literal and followed
    by a space does not count (a compass bearing such as the ``NE`` of ``km NE ``).
    A cheap substring test runs first so the per-row regex is compiled only for
    rows that contain the term at all.
    """
    lit_term = regex_literal(term)
    plain = F.concat(F.lit(f"(?<!{WORD_CHAR})"), lit_term, F.lit(f"(?!{WORD_CHAR})"))
    if not_after is None:
        pattern = plain
    else:
        guard = "(?<!" + not_after.replace("\\", "\\\\") + ")"
        pattern = F.concat(
            F.lit(f"(?<!{WORD_CHAR}){guard}"), lit_term, F.lit(f"(?!{WORD_CHAR})|"),
            plain, F.lit("(?! )"),
        )
    return text.contains(term) & F.regexp(text, pattern)
