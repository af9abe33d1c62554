"""How the plan changed while forms were delivered and resent, and what became of each form line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoflow.functions.numbers import to_cents, whole_units
from promoflow.sources.forms import FORM_KEY, delivery_ranks

PLAN = ["budget", "apply_month"]
COMPARED_TEXTS = ("customer_code", "customer_name", "model_code", "support_type", "promo_text")


def plan_history(combined: DataFrame, form_files: DataFrame) -> DataFrame:
    """Units, cents and forms planned per budget and month, as known at each month's end.

    ``combined`` has the rows of every delivery, each worked out as if it were in force. A delivery
    counts from the month it came in until the month a newer one of the same form does. These
    changes are summed per month first; running totals then give each month's plan, and months in
    which a plan did not change repeat it.
    """
    month = F.trunc(F.to_date("received_at"), "month")
    following = F.lead(month).over(Window.partitionBy(*FORM_KEY).orderBy("received_at", "file_id"))
    valid = form_files.select("file_id", month.alias("since"), following.alias("until"))
    valid = valid.where("until is null or until > since")

    totals = combined.groupBy("file_id", *PLAN).agg(
        F.sum("qty").cast("long").alias("units"), F.coalesce(F.sum(to_cents(F.col("expected_cost"))), F.lit(0)).cast("long").alias("cost_cents")
    )
    measures = {"units": F.col("units"), "cost_cents": F.col("cost_cents"), "forms": F.lit(1).cast("long")}
    comes = F.struct(F.col("since").alias("month"), *[v.alias(n) for n, v in measures.items()])
    goes = F.struct(F.col("until").alias("month"), *[(-v).alias(n) for n, v in measures.items()])
    changes = totals.join(valid, "file_id").select(*PLAN, F.inline(F.array(comes, goes))).where("month is not null")
    changes = changes.groupBy(*PLAN, "month").agg(*[F.sum(n).alias(n) for n in measures])

    in_order = Window.partitionBy(*PLAN).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = form_files.agg(F.max(month)).first()[0]
    next_change = F.add_months(F.lead("month").over(in_order), -1)
    plans = changes.select(
        *PLAN, "month", F.coalesce(next_change, F.lit(latest).cast("date")).alias("through"), *[F.sum(n).over(so_far).alias(n) for n in measures]
    )
    known = F.explode(F.sequence("month", "through", F.expr("interval 1 month")))
    plans = plans.where("forms > 0").select(known.alias("known"), *PLAN, *measures)
    return plans.select(F.date_format("known", "yyyyMM").alias("known_month"), *PLAN, *measures)


def last_two_deliveries(form_files: DataFrame) -> DataFrame:
    """The delivery in force and the one before it of every resent form, with ``sign`` 1 and -1."""
    ranked = delivery_ranks(form_files).withColumn("latest", F.max("revision").over(Window.partitionBy(*FORM_KEY)))
    return ranked.where("latest > 1 and revision >= latest - 1").withColumn("sign", F.when(F.col("is_current"), 1).otherwise(-1))


def upload_corrections(combined: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What a resent form changes in the upload, per customer, model and month.

    ``deliveries`` comes from ``last_two_deliveries`` and ``combined`` has the rows of each of them.
    Both sides are summed in one pass, so a group that only one side has needs no outer join.
    """
    current = F.max(F.when(F.col("is_current"), F.col("file_id"))).over(Window.partitionBy(*FORM_KEY))
    sides = deliveries.select("file_id", *FORM_KEY, current.alias("current_id"), "sign")
    rows = combined.drop(*FORM_KEY).join(sides, "file_id")
    cents = to_cents(F.col("expected_cost"))

    def side(value, sign: int):
        return F.coalesce(F.sum(F.when(F.col("sign") == sign, value)), F.lit(0)).cast("long")

    keys = [*FORM_KEY, "current_id", "customer_code", "model_code", "apply_month"]
    both = rows.groupBy(*keys).agg(
        side(F.col("qty"), -1).alias("units_before"),
        side(F.col("qty"), 1).alias("units_after"),
        side(cents, -1).alias("cost_cents_before"),
        side(cents, 1).alias("cost_cents_after"),
    )
    return both.where("units_before != units_after or cost_cents_before != cost_cents_after").select(
        *FORM_KEY,
        F.col("current_id").alias("file_id"),
        *keys[3:],
        "units_before",
        "units_after",
        (F.col("units_after") - F.col("units_before")).alias("delta_units"),
        "cost_cents_before",
        "cost_cents_after",
        (F.col("cost_cents_after") - F.col("cost_cents_before")).alias("delta_cents"),
    )


def line_audit(canonical: DataFrame, lines: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Every form line with the grouped line it went into, or why it went into none.

    ``changed`` names the typed values that the repair altered: texts that read differently now, a
    quantity that could not be read, and a start date moved to the processing date.
    """
    typed = canonical.select("file_id", "line_idx", *[F.col(c).alias(f"typed_{c}") for c in (*COMPARED_TEXTS, "qty")])
    # Lines merge within their form, so this window holds one form's equal lines.
    target = F.min("line_idx").over(Window.partitionBy("file_id", "kept", *group_keys))
    rows = lines.withColumn("into_line", F.when(F.col("kept"), target)).join(typed, ["file_id", "line_idx"])
    outcome = (
        F.when(~F.col("kept") & F.col("blank_line"), F.lit("blank"))
        .when(~F.col("kept"), F.lit("rejected"))
        .when(F.col("into_line") == F.col("line_idx"), F.lit("kept"))
        .otherwise(F.lit("merged"))
    )
    unread = F.col("typed_qty").isNotNull() & whole_units(F.col("typed_qty")).isNull()
    changes = [F.when(~F.col(c).eqNullSafe(F.col(f"typed_{c}")), F.lit(c)) for c in COMPARED_TEXTS]
    changes += [F.when(unread, F.lit("qty")), F.when(F.col("clamped"), F.lit("start_date"))]
    changed = F.when(F.col("kept"), F.array_compact(F.array(*changes))).otherwise(F.array().cast("array<string>"))
    return rows.select(
        "file_id",
        "line_idx",
        "submitter",
        "source_file",
        "sheet_row",
        outcome.alias("outcome"),
        "into_line",
        F.when(F.col("kept"), F.col("qty")).alias("units"),
        changed.alias("changed"),
    )
