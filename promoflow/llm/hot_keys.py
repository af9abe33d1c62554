"""Joins to a table with one row per key, safe when a few keys hold much of the other side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if more than one row in so many has it; there are never more hot keys than this.
MOST_HOT_KEYS = 500


def join_by_key(rows: DataFrame, unique: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``unique``, whose column ``copies`` counts the rows per key.

    ``total`` is the number of rows, or more. Rows with a hot key stay where they are and meet a
    broadcast of at most ``MOST_HOT_KEYS`` rows; all others are shuffled by key.
    """
    hot = F.col(copies) * MOST_HOT_KEYS > total
    frequent = F.broadcast(unique.where(hot))
    rest = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(unique.where(~hot), key))
