"""Header similarity score, 0-100, built from Spark's ``levenshtein``.

Let ``sim(a, b) = 200 * (max(len a, len b) - levenshtein(a, b)) / (len a + len b)`` and ``r`` the
longer length over the shorter. The score is 0 when either side is empty, else the greatest term
that applies:

* ``sim(a, b)``, always;
* ``0.95 * sim`` of the whitespace tokens sorted and re-joined, when ``r < 1.5``;
* 95 when ``r < 1.5`` and one token set contains the other;
* 90 when ``1.5 <= r <= 8`` and one string contains the other;
* 85.5 when ``1.5 <= r <= 8`` and they share a token.

The score is symmetric and equals 100 only for equal strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sim(a: Column, b: Column) -> Column:
    la, lb = F.length(a), F.length(b)
    return F.lit(200.0) * (F.greatest(la, lb) - F.levenshtein(a, b)) / (la + lb)


def similarity(a: Column, b: Column, ta: Column, tb: Column) -> Column:
    """Score of ``a`` and ``b``, whose whitespace-separated tokens are ``ta`` and ``tb``."""
    la, lb = F.length(a), F.length(b)
    ratio = F.greatest(la, lb) / F.least(la, lb)
    sa, sb = F.array_join(F.sort_array(ta), " "), F.array_join(F.sort_array(tb), " ")
    set_a, set_b = F.array_distinct(ta), F.array_distinct(tb)
    contains_set = (F.size(F.array_except(set_a, set_b)) == 0) | (F.size(F.array_except(set_b, set_a)) == 0)
    near = ratio < F.lit(1.5)
    mid = (ratio >= F.lit(1.5)) & (ratio <= F.lit(8.0))
    token_sorted = F.when(near & (F.length(sa) + F.length(sb) > 0), F.lit(0.95) * _sim(sa, sb))
    token_set = F.when(near & contains_set & (F.size(set_a) > 0) & (F.size(set_b) > 0), F.lit(95.0))
    partial = F.when(mid & (a.contains(b) | b.contains(a)), F.lit(90.0))
    shared = F.when(mid & F.arrays_overlap(set_a, set_b), F.lit(85.5))
    best = F.greatest(_sim(a, b), token_sorted, token_set, partial, shared)
    return F.when(a.isNull() | b.isNull() | (la == 0) | (lb == 0), F.lit(0.0)).otherwise(best)
