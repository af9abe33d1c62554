"""Text column expressions shared by the operators.

"Strip" everywhere means removing leading and trailing Unicode whitespace, including tabs,
line breaks and no-break spaces, which Spark's ``trim`` leaves in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = r"(?U)\s+"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def collapse_spaces(c: Column) -> Column:
    """Turn every run of Unicode whitespace into one space."""
    return F.regexp_replace(c, _SPACE_RUN, " ")


def is_blank(c: Column) -> Column:
    """True for NULL or text made only of Unicode whitespace."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def blank_to_na(c: Column) -> Column:
    """'NA' for NULL or whitespace-only text, anything else unchanged."""
    return F.when(is_blank(c), F.lit("NA")).otherwise(c)


def null_to(c: Column, value: str) -> Column:
    return F.coalesce(c, F.lit(value))


def lit_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _matches_any(c: Column, parts: Iterable[str], before: str = "", after: str = "") -> Column:
    """One pattern for all ``parts``, so that ``c`` is worked out once; NULL input gives false."""
    parts = list(parts)
    if not parts:
        return F.lit(False)
    return F.coalesce(c.rlike(before + "(?:" + "|".join(f"\\Q{p}\\E" for p in parts) + ")" + after), F.lit(False))


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    """True when ``c`` starts with one of ``prefixes`` (NULL input gives false)."""
    return _matches_any(c, prefixes, before="^")


def ends_with_any(c: Column, suffixes: Iterable[str]) -> Column:
    return _matches_any(c, suffixes, after=r"\z")


def contains_any(c: Column, parts: Iterable[str]) -> Column:
    return _matches_any(c, parts)


def begins_with_na(c: Column) -> Column:
    """True for text that, stripped and upper-cased, begins with NA (the last letter also becomes an A)."""
    return c.rlike("(?U)^\\s*[nN][aA\u1e9a]")


def split_tokens(c: Column) -> Column:
    """Whitespace-separated tokens of ``c`` with no empty tokens."""
    return F.filter(F.split(c, _SPACE_RUN), lambda t: t != "")


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Tokens whose upper case is not one of ``words``."""
    banned = lit_array(w.upper() for w in words)
    return F.filter(tokens, lambda t: ~F.array_contains(banned, F.upper(t)))
