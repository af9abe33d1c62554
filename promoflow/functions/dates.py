"""Date repair as column expressions.

Hand-typed promotion dates come in many shapes: compact ``yyyyMMdd``, day-first and month-first
numerals, month names, ordinal days, two-digit years. Each text goes through the same stages:

1. status: ``missing`` (blank or starting with NA), ``named`` (day, month name, 4-digit year, which
   is final), or ``other``;
2. candidates: every valid reading under the fixed patterns;
3. ambiguous: which of the day-first and month-first readings of ``a/b/yyyy`` stay in play;
4. fallback: free-form readings, only when stages 2 and 3 found nothing;
5. resolution: a start is the earliest candidate after the processing date (``as_of``), else
   ``as_of``; an end is the earliest candidate on or after the resolved start, else the latest.

Everything stays in the JVM: regular expressions, ``try_to_date`` and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promoflow.functions.text import lit_array, strip

# English month names, January to December.
MONTH_NAMES: tuple[str, ...] = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS: tuple[str, ...] = tuple(m[:3] for m in MONTH_NAMES)

MIN_YEAR = 1900
MAX_YEAR = 2100

# What is left of a text of three numbers without its digits: day first with equal separators, either
# order with slashes and dashes, and year first.
SAME_SEPARATORS = ("//", "--", "..")
SLASHES_AND_DASHES = ("//", "--", "/-", "-/")
NUMBER_SEPARATORS = ("//", "--", "..", "/-", "-/")

DAY_WORD_YEAR = r"(?iU)^[0-9]{1,2}[/\-\s]+[a-z]{3,}[/\-\s]+[0-9]{4}$"
WORD_DAY_YEAR = r"(?iU)^[a-z]{3,}\s+[0-9]{1,2},?\s+[0-9]{4}$"

_ORDINAL = r"(?i)([0-9])(st|nd|rd|th)\b"
_TRAILING_TIME = r"(?U)\s*[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"
_SEPARATORS = r"(?U)[/\-.,\s]+"


def month_number(word: Column) -> Column:
    """1-12 for a word whose first three letters name a month (any case), else NULL."""
    pos = F.array_position(lit_array(MONTH_ABBREVIATIONS), F.lower(F.substring(word, 1, 3)))
    return F.when((pos > 0) & word.rlike(r"^[A-Za-z]{3,}$"), pos.cast("int"))


def _as_int(c: Column) -> Column:
    """Integer value of digit text; '' (no match) and anything else give NULL."""
    return c.try_cast("int")


def make_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or NULL when the parts do not form a valid date.

    Built arithmetically (first of the month plus ``day - 1``, kept only if still in that month)
    rather than by parsing formatted text, so an invalid date costs no failed parse.
    """
    valid = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    d = F.date_add(F.make_date(year, month, F.lit(1)), day - F.lit(1))
    return F.when(valid, F.when(F.month(d) == month, d))


def make_date_in_range(year: Column, month: Column, day: Column) -> Column:
    """The calendar date when it is valid and its year is in the accepted range, else NULL."""
    return F.when(year.between(MIN_YEAR, MAX_YEAR), make_date(year, month, day))


def sorted_dates(*dates: Column) -> Column:
    """Sorted distinct dates without NULLs."""
    return F.sort_array(F.array_except(F.array(*dates), F.array(F.lit(None).cast("date"))))


def all_readings(*arrays: Column) -> Column:
    """Sorted distinct dates of all arrays, of which any may be NULL."""
    none = F.array().cast("array<date>")
    return F.sort_array(F.array_distinct(F.concat(*[F.coalesce(a, none) for a in arrays])))


def two_or_four_digit_year(c: Column) -> Column:
    """A 4-digit year as is, a 2-digit year as 20yy, anything else NULL."""
    return (
        F.when(c.rlike(r"^[0-9]{4}$"), c.cast("int"))
        .when(c.rlike(r"^[0-9]{2}$"), c.cast("int") + F.lit(2000))
    )


def clean(text: Column) -> Column:
    """The text the date rules see: stripped of outer whitespace."""
    return strip(text)


def status(t: Column, named: Column) -> Column:
    """'missing', 'named' or 'other' for stripped text ``t`` and its named-month reading."""
    missing = t.isNull() | (t == "") | F.upper(t).startswith("NA")
    return F.when(missing, F.lit("missing")).when(named.isNotNull(), F.lit("named")).otherwise(F.lit("other"))


def shape(t: Column) -> dict[str, Column]:
    """Which kind of date text ``t`` is: ``seps`` (the text without digits), ``digits`` (only when there
    are eight) and ``parts`` (the pieces between separators)."""
    seps = F.translate(t, "0123456789", "")
    eight = F.length(t) - F.length(seps) == 8
    return {"seps": seps, "digits": F.when(eight, F.regexp_replace(t, r"[^0-9]", "")), "parts": F.split(t, _SEPARATORS)}


def word_order(t: Column, seps: Column) -> Column:
    """'day' or 'word' for a text with a month word, by what comes first; NULL for any other text."""
    lettered = F.length(seps) >= 4
    return F.when(lettered & t.rlike(DAY_WORD_YEAR), F.lit("day")).when(lettered & t.rlike(WORD_DAY_YEAR), F.lit("word"))


def numbers(parts: Column, seps: Column, order: Column) -> dict[str, Column]:
    """Day, month and year as read from left to right (``a``, ``b``, ``c``), the month word, and whether
    the numbers are as long as in a date that begins with the day or with the year."""
    a, b, c = (F.get(parts, i) for i in range(3))
    three = seps.isin(*NUMBER_SEPARATORS) & F.length(b).between(1, 2)
    return {
        "a": F.when(three | (order == "day"), _as_int(a)),
        "b": F.when(three | (order == "word"), _as_int(b)),
        "c": F.when(three | order.isNotNull(), _as_int(c)),
        "word": F.when(order == "day", F.lower(b)).when(order == "word", F.lower(a)),
        "day_led": three & F.length(a).between(1, 2) & (F.length(c) == 4),
        "year_led": three & (F.length(a) == 4) & F.length(c).between(1, 2),
    }


def month_of_word(word: Column) -> Column:
    """1-12 for a lower-case word whose first three letters name a month, else NULL."""
    pos = F.array_position(lit_array(MONTH_ABBREVIATIONS), F.substring(word, 1, 3))
    return F.when(pos > 0, pos.cast("int"))


def named_date(order: Column, word: Column, worded: Column) -> Column:
    """The date of a text of day, month name or abbreviation, and 4-digit year; else NULL."""
    return F.when((order == "day") & word.isin(*MONTH_NAMES, *MONTH_ABBREVIATIONS), worded)


def worded_date(order: Column, a: Column, b: Column, c: Column, month: Column) -> Column:
    """The date of a text with a month word, if valid and in range."""
    return F.when(order.isNotNull(), make_date_in_range(c, month, F.coalesce(a, b)))


def digits_date(digits: Column) -> Column:
    """Eight digits read as yyyyMMdd, if valid and in range."""
    year, month, day = (_as_int(F.substring(digits, i, n)) for i, n in ((1, 4), (5, 2), (7, 2)))
    return make_date_in_range(year, month, day)


def candidates(t: Column, seps: Column, order: Column, digits: Column, day_first: Column, year_first: Column, worded: Column) -> Column:
    """Sorted distinct readings under the digits rule and the fixed patterns.

    A month word after the day counts here only when blanks alone separate the parts.
    """
    numbered = F.when(seps.isin(*SAME_SEPARATORS) & F.year(day_first).between(MIN_YEAR, MAX_YEAR), day_first)
    blanks_only = (order == "word") | ~(t.contains("/") | t.contains("-"))
    return sorted_dates(digits, numbered, year_first, F.when(blanks_only, worded))


def all_or_none(pool: Column) -> Column:
    """``pool``, or no date at all for NULL."""
    return F.coalesce(pool, F.array().cast("array<date>"))


def ambiguous_kept(day_first: Column, month_first: Column, both: Column, as_of: Column) -> Column:
    """Of an end's two readings only the one nearer to ``as_of`` by 30+ days, if there is one, else ``both``."""

    def dist(x: Column) -> Column:
        return F.abs(F.datediff(x, as_of) - F.lit(1))

    pick = (
        F.when(dist(day_first) + 30 < dist(month_first), F.array(day_first))
        .when(dist(month_first) + 30 < dist(day_first), F.array(month_first))
        .otherwise(both)
    )
    return F.when(day_first.isNotNull() & month_first.isNotNull(), pick).otherwise(both)


def fallback_tokens(t: Column) -> Column:
    """Tokens of the text with ordinals and a trailing time removed and separators unified."""
    s = F.regexp_replace(F.regexp_replace(t, _ORDINAL, "$1"), _TRAILING_TIME, "")
    return F.array_remove(F.split(s, _SEPARATORS), "")


def fallback_numbers(tokens: Column) -> dict[str, Column]:
    """What each of exactly three tokens can stand for: a day or month number, a month word, a year."""
    a, b, c = (F.when(F.size(tokens) == 3, F.get(tokens, i)) for i in range(3))

    def small(x: Column) -> Column:
        return _as_int(F.when(x.rlike(r"^[0-9]{1,2}$"), x))

    return {
        "small_a": small(a),
        "small_b": small(b),
        "small_c": small(c),
        "month_a": month_number(a),
        "month_b": month_number(b),
        "year_a": _as_int(F.when(a.rlike(r"^[0-9]{4}$"), a)),
        "year_c": two_or_four_digit_year(c),
    }


def fallback_readings(n: dict[str, Column]) -> Column:
    """Free-form readings of the ``fallback_numbers`` of a text, sorted."""
    return sorted_dates(
        make_date_in_range(n["year_c"], n["month_b"], n["small_a"]),  # day, month word, year
        make_date_in_range(n["year_c"], n["month_a"], n["small_b"]),  # month word, day, year
        make_date_in_range(n["year_c"], n["small_b"], n["small_a"]),  # numbers, day first
        make_date_in_range(n["year_c"], n["small_a"], n["small_b"]),  # numbers, month first
        make_date_in_range(n["year_a"], n["small_c"], n["small_b"]),  # year, day, month
    )


def resolve_start(st: Column, named: Column, pool: Column, as_of: Column) -> Column:
    """Earliest candidate strictly after ``as_of``, else ``as_of``; named dates are final."""
    chosen = F.coalesce(F.array_min(F.filter(pool, lambda d: d > as_of)), as_of)
    return (
        F.when(st == "missing", F.lit(None).cast("date"))
        .when(st == "named", named)
        .when(F.size(pool) > 0, chosen)
    )


def resolve_end(st: Column, named: Column, pool: Column, start: Column) -> Column:
    """Earliest candidate on or after ``start``, else the latest; never clamped."""
    chosen = F.coalesce(F.array_min(F.filter(pool, lambda d: d >= start)), F.array_max(pool))
    return (
        F.when(st == "missing", F.lit(None).cast("date"))
        .when(st == "named", named)
        .when(F.size(pool) > 0, chosen)
    )


def yyyymmdd_or_na(d: Column) -> Column:
    return F.coalesce(F.date_format(d, "yyyyMMdd"), F.lit("NA"))
