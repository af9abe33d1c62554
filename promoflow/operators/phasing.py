"""Monthly phasing: merge repeated lines, split date ranges into months, allocate quantities.

Grouping keys always include the file, so lines of different forms never merge and the
aggregation reuses the partitioning by file (no shuffle). Each grouped line's months and
allocation are computed inside its own row with array functions, then exploded: a line's
months never leave its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoflow.functions.numbers import round_half_even, to_cents
from promoflow.rules import EXPAND_ERROR, Rules

# The largest double below the end of the bigint range.
LARGEST_UNITS = 9.223372036854774784e18

FIRST_VALUE_COLUMNS = ("support_type", "expected_cost", "wbw_model", "model_is_text")


def _first_non_null(c: str) -> Column:
    """Value of the smallest-line_idx line where ``c`` is not NULL."""
    return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("line_idx"), F.col(c).alias("v"))))["v"]


def group_similar_lines(repaired: DataFrame, rules: Rules) -> DataFrame:
    """One row per (file, group keys): quantities summed, first non-NULL values kept."""
    keys = ["file_id", "submitter", "source_file", *rules.group_keys]
    return repaired.groupBy(*keys).agg(
        F.min("line_idx").alias("line_idx"),
        *[_first_non_null(c).alias(c) for c in FIRST_VALUE_COLUMNS],
        F.sum("qty").cast("long").alias("qty"),
        F.count(F.lit(1)).alias("merged_lines"),
        F.first("as_of").alias("as_of"),
    )


def month_parts(start: Column, end: Column) -> Column:
    """Array of (apply_month, position, days) over the inclusive range; NULL for a missing or reversed range."""
    first = F.trunc(start, "month")
    months = F.sequence(first, F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    parts = F.transform(
        months,
        lambda m, i: F.struct(
            F.date_format(m, "yyyyMM").alias("apply_month"),
            (i + 1).cast("int").alias("position"),
            (F.datediff(F.least(end, F.last_day(m)), F.greatest(start, m)) + 1).cast("int").alias("days"),
        ),
    )
    return F.when(start.isNotNull() & end.isNotNull() & (start <= end), parts)


def allocation_branch(q: Column) -> Column:
    return (
        F.when(q.between(1, 3), F.lit("small"))
        .when(q.between(4, 5), F.lit("round_robin"))
        .otherwise(F.lit("proportional"))
    )


def allocate(parts: Column, q: Column, total_days: Column) -> Column:
    """Units per month, aligned with ``parts``.

    * 1 unit: one in every month;
    * 2-5 units with at least as many months: one in each of the first months;
    * 2-3 units over fewer months: ``q div n`` each, one more for the first ``q mod n`` months;
    * 4-5 units over fewer months: as above, the extra units going to the longest months first;
    * anything else: pro rata by days, half to even, the last month taking the remainder (never
      below 0).
    """
    n = F.size(parts)
    # The product of any bigint and a number of days fits a decimal, not a bigint.
    units = q.cast("decimal(20,0)")
    share = lambda p: F.rint((units * p["days"].cast("decimal(10,0)")).cast("double") / total_days)
    prop = F.transform(parts, lambda p: F.least(share(p), F.lit(LARGEST_UNITS)).cast("long"))
    head = F.aggregate(F.slice(prop, 1, n - 1), F.lit(0).cast("long"), lambda acc, x: acc + x)
    last = F.greatest(F.lit(0).cast("long"), q - head)

    def rank(p: Column) -> Column:
        ahead = F.filter(
            parts,
            lambda x: (x["days"] > p["days"]) | ((x["days"] == p["days"]) & (x["position"] < p["position"])),
        )
        return F.size(ahead) + 1

    def unit(p: Column) -> Column:
        i = p["position"]
        base = F.floor(q / n).cast("long")
        extra = q % n
        return (
            F.when(q == 1, F.lit(1))
            .when(q.between(2, 5) & (n >= q), F.when(i <= q, F.lit(1)).otherwise(F.lit(0)))
            .when(q.between(2, 3), base + F.when(i <= extra, F.lit(1)).otherwise(F.lit(0)))
            .otherwise(base + F.when(rank(p) <= extra, F.lit(1)).otherwise(F.lit(0)))
            .cast("long")
        )

    return F.when(q.between(1, 5), F.transform(parts, unit)).otherwise(F.concat(F.slice(prop, 1, n - 1), F.array(last)))


def monthly_lines(grouped: DataFrame) -> DataFrame:
    """One row per (grouped line, apply month), or one 'NA' row for a line without months."""
    parts = month_parts(F.col("start_date"), F.col("end_date"))
    lines = grouped.withColumn("_parts", parts).withColumn(
        "_alloc", F.when(F.col("_parts").isNotNull(), allocate(F.col("_parts"), F.col("qty"), F.datediff("end_date", "start_date") + 1))
    )
    zipped = F.arrays_zip(F.col("_parts").alias("p"), F.col("_alloc").alias("a"))
    exploded = lines.select(
        "*",
        F.size("_parts").alias("_n"),
        F.explode_outer(zipped).alias("_m"),
    )
    has = F.col("_m").isNotNull()
    return exploded.select(
        *[c for c in grouped.columns if c != "qty"],
        F.col("qty").alias("grouped_qty"),
        allocation_branch(F.col("qty")).alias("branch"),
        F.when(has, F.col("_m.p.apply_month")).otherwise(F.lit("NA")).alias("apply_month"),
        F.col("_m.p.position").alias("position"),
        F.col("_m.p.days").alias("days"),
        F.when(has, F.col("_n")).cast("int").alias("n_months"),
        F.when(has, F.col("_m.a")).otherwise(F.col("qty")).cast("long").alias("qty"),
        F.when(has, F.lit("")).otherwise(F.lit(EXPAND_ERROR)).alias("expand_error"),
    )


def expected_cost(unit_support: Column, qty: Column) -> Column:
    """Unit support times the month's units, to pennies (half to even)."""
    return round_half_even(unit_support * qty, 2)


def cost_cents(cost: Column) -> Column:
    return to_cents(cost)
