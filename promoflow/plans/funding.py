"""Checks on who funds what: stacked promotions of one model, and codes that contradict names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoflow.functions.numbers import to_cents
from promoflow.functions.text import strip
from promoflow.operators.joins import broadcast_if_small
from promoflow.storage import written_table

PRODUCT = ["customer_code", "model"]


def compared(text: Column) -> Column:
    """Text without outer white space in upper case; NULL if it is missing, empty or 'NA'."""
    plain = F.upper(strip(text))
    return F.when(~plain.isin("", "NA"), plain)


def double_funded_periods(grouped: DataFrame) -> DataFrame:
    """Longest runs of days on which two or more grouped lines fund one model at one customer.

    Each line is a start event and an end event. Events are summed per day before anything is
    ordered, so even the busiest customer and model has at most one row per calendar day to run
    through. Amounts whose pennies fit no bigint count as nothing in ``peak_support``.
    """
    lines = grouped.where("start_date <= end_date").select(
        compared(F.col("customer_code")).alias("customer_code"),
        compared(F.col("model_code")).alias("model"),
        "file_id",
        "start_date",
        F.date_add("end_date", 1).alias("after"),
        F.coalesce(to_cents(F.col("unit_support")), F.lit(0)).cast("decimal(19,0)").alias("cents"),
    )
    lines = written_table(lines.where("customer_code is not null and model is not null"), "funding-lines")

    start = F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("starts"), F.col("cents"))
    end = F.struct(F.col("after").alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("starts"), (-F.col("cents")).alias("cents"))
    events = lines.select(*PRODUCT, F.inline(F.array(start, end)))
    by_day = events.groupBy(*PRODUCT, "day").agg(*[F.sum(c).alias(c) for c in ("change", "starts", "cents")])

    in_order = Window.partitionBy(*PRODUCT).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = by_day.select(
        *PRODUCT,
        "day",
        "starts",
        F.sum("change").over(so_far).alias("active"),
        F.sum("cents").over(so_far).alias("support"),
        F.lead("day").over(in_order).alias("next_day"),
    ).withColumn("double", F.col("active") >= 2)
    days = days.withColumn("opens", F.col("double") & ~F.coalesce(F.lag("double").over(in_order), F.lit(False)))
    days = written_table(days.withColumn("period", F.sum(F.col("opens").cast("int")).over(so_far)), "funding-days")

    periods = days.where("double").groupBy(*PRODUCT, "period").agg(
        F.min("day").alias("from_date"),
        F.date_sub(F.max("next_day"), 1).alias("to_date"),
        # Active on the first day, or started on a later one.
        (F.min_by(F.col("active") - F.col("starts"), "day") + F.sum("starts")).alias("lines"),
        F.max("active").alias("max_lines"),
        (F.max("support").cast("double") / 100).alias("peak_support"),
    )
    # A line touches every period from the first that is open at its start to the last opened by its end.
    first = days.select(*PRODUCT, F.col("day").alias("start_date"), F.when(F.col("double"), F.col("period")).otherwise(F.col("period") + 1).alias("first"))
    last = days.select(*PRODUCT, F.col("day").alias("after"), (F.col("period") - F.col("opens").cast("int")).alias("last"))
    spans = lines.select(*PRODUCT, "file_id", "start_date", "after").distinct()
    touched = spans.join(first, [*PRODUCT, "start_date"]).join(last, [*PRODUCT, "after"]).where("first <= last")
    touched = touched.select(*PRODUCT, "file_id", F.explode(F.sequence("first", "last")).alias("period"))
    forms = touched.groupBy(*PRODUCT, "period").agg(F.countDistinct("file_id").alias("forms"))
    return periods.join(forms, [*PRODUCT, "period"]).select(*PRODUCT, "from_date", "to_date", "lines", "forms", "max_lines", "peak_support")


def miscoded_customers(repaired: DataFrame) -> DataFrame:
    """Lines whose customer name usually goes with another code than theirs, or that have no code.

    A name's usual code stands on more than half of its coded lines; a name without one is left out.
    """
    lines = repaired.withColumn("_name", compared(F.col("customer_name"))).withColumn("_code", compared(F.col("customer_code")))
    pairs = lines.where("_name is not null and _code is not null").groupBy("_name", "_code").agg(F.count(F.lit(1)).alias("n"))
    names = pairs.groupBy("_name").agg(F.max_by("_code", "n").alias("usual_code"), F.sum("n").alias("name_lines"), F.max("n").alias("usual_lines"))
    usual = written_table(names.where("2 * usual_lines > name_lines"), "usual-codes")
    found = lines.join(broadcast_if_small(usual), "_name").where(~F.col("_code").eqNullSafe(F.col("usual_code")))
    return found.select("file_id", "line_idx", "submitter", "source_file", "customer_name", "customer_code", "usual_code", "name_lines", "usual_lines")
