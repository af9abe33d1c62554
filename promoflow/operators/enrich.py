"""Enrichment of monthly lines: cost, customer attributes, classification, names, checks.

The customer master does not grow with the number of forms; it is joined by broadcast when its
estimated size is small, otherwise by a shuffle join that adaptive execution can split for the
hot customer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoflow.functions.classify import budget_allocation, model_segment, product_type, reason_code
from promoflow.functions.dates import yyyymmdd_or_na
from promoflow.functions.naming import promotion_name
from promoflow.functions.text import begins_with_na, strip
from promoflow.operators.joins import broadcast_if_small
from promoflow.operators.phasing import expected_cost
from promoflow.rules import VALIDATION_MESSAGES, Rules

COMBINED_COLUMNS = (
    "submitter",
    "source_file",
    "file_id",
    "line_idx",
    "customer_name",
    "customer_code",
    "model_code",
    "start_date",
    "end_date",
    "unit_support",
    "promo_text",
    "is_wbw",
    "support_type",
    "qty",
    "expected_cost",
    "wbw_model",
    "apply_month",
    "expand_error",
    "customer_type",
    "requestor",
    "currency",
    "budget",
    "product_type",
    "reason_code",
    "program_type",
    "segment",
    "promotion_name",
    "validation_errors",
    "needs_review",
)

# Columns whose rendered text is checked by the review flag (all but lineage and the checks).
REVIEW_COLUMNS = tuple(c for c in COMBINED_COLUMNS if c not in ("submitter", "file_id", "validation_errors", "needs_review"))

# Those that are known only once a line is split into months and matched with the customer master.
MONTH_COLUMNS = ("qty", "expected_cost", "apply_month", "expand_error", "customer_type", "requestor", "currency")

UPLOAD_COLUMNS = tuple("abcdefghijklmnopqrstu")


def customer_enrich(monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join on the (unstripped) customer code; no match or NULL attributes become 'NA'."""
    d = dim.select(
        "customer_code",
        F.col("customer_type").alias("_ct"),
        F.col("requestor").alias("_rq"),
        F.col("currency").alias("_cu"),
        F.lit(True).alias("_matched"),
    )
    j = monthly.join(broadcast_if_small(d), "customer_code", "left")
    return j.withColumns(
        {
            "customer_type": F.coalesce("_ct", F.lit("NA")),
            "requestor": F.coalesce("_rq", F.lit("NA")),
            "currency": F.coalesce("_cu", F.lit("NA")),
            "matched": F.coalesce("_matched", F.lit(False)),
        }
    ).drop("_ct", "_rq", "_cu", "_matched")


def classify(lines: DataFrame, rules: Rules) -> DataFrame:
    reason, program = reason_code(F.col("support_type"), rules)
    return lines.withColumns(
        {
            "budget": budget_allocation(F.col("model_code"), rules),
            "product_type": product_type(F.col("model_code"), rules),
            "reason_code": reason,
            "program_type": program,
            "segment": model_segment(F.col("model_code"), F.col("model_is_text"), rules),
        }
    )


def validation_errors() -> Column:
    """Data problems of a combined row, in reporting order, joined with ', '."""
    model = F.col("model_code")
    checks = (
        F.col("customer_type") == "NA",
        F.col("requestor") == "NA",
        F.col("currency") == "NA",
        F.col("start_date").isNull(),
        F.col("end_date").isNull(),
        model.isNull() | strip(model).isin("NA", ""),
        F.col("unit_support").isNull(),
        F.col("qty").isNull(),
    )
    return F.concat_ws(", ", *[F.when(c, F.lit(m)) for c, m in zip(checks, VALIDATION_MESSAGES)])


def render(c: Column, kind: str) -> Column:
    """Text as shown on the output sheets: dates yyyyMMdd or 'NA', flags YES/NO, NULL empty."""
    if kind == "date":
        return yyyymmdd_or_na(c)
    if kind == "boolean":
        return F.when(c, F.lit("YES")).when(~c, F.lit("NO")).otherwise(F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def starts_with_na(values: list[Column]) -> Column:
    """True when any value, stripped and upper-cased, begins with 'NA'."""
    return F.exists(F.array(*values), begins_with_na)


def shows_na(rows: DataFrame, columns: Iterable[str]) -> Column:
    """True when any of ``columns``, as shown on the output sheets, begins with 'NA'."""
    kinds = dict(rows.dtypes)
    return starts_with_na([render(F.col(c), kinds[c]) for c in columns])


def named_lines(grouped: DataFrame, rules: Rules) -> DataFrame:
    """Grouped lines with classification, promotion name and ``line_shows_na``.

    All this is the same in every month of a line, so it is worked out before the months are split.
    """
    lines = classify(grouped, rules)
    lines = lines.withColumn(
        "promotion_name",
        promotion_name(
            F.col("customer_name"),
            F.col("support_type"),
            F.col("promo_text"),
            F.col("budget"),
            F.col("segment"),
            F.col("start_date"),
            F.col("end_date"),
            rules,
        ),
    )
    return lines.withColumn("line_shows_na", shows_na(lines, [c for c in REVIEW_COLUMNS if c not in MONTH_COLUMNS]))


def combined_table(monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly rows of named lines with cost, customer attributes, checks and review flag."""
    rows = monthly.withColumn("expected_cost", expected_cost(F.col("unit_support"), F.col("qty")))
    rows = customer_enrich(rows, dim).withColumn("validation_errors", validation_errors())
    return rows.withColumn("needs_review", F.col("line_shows_na") | shows_na(rows, MONTH_COLUMNS))


def upload_columns(rows: DataFrame) -> dict[str, Column]:
    """The 21 columns of the finance mass-upload sheet, as text."""
    name = F.col("promotion_name")
    settle = F.date_format(F.add_months(F.col("end_date"), 3), "yyyyMM")
    return {
        "a": name,
        "b": F.col("requestor"),
        "c": yyyymmdd_or_na(F.col("start_date")),
        "d": yyyymmdd_or_na(F.col("end_date")),
        "e": F.coalesce(settle, F.lit("")),
        "f": F.col("currency"),
        "g": F.lit("SAL"),
        "h": name,
        "i": F.col("reason_code"),
        "j": F.lit("LUMPSUM"),
        "k": F.col("customer_type"),
        "l": F.col("customer_code"),
        "m": F.col("product_type"),
        "n": F.col("model_code"),
        "o": F.lit(""),
        "p": F.lit("AMT"),
        "q": F.col("unit_support").cast("string"),
        "r": F.col("qty").cast("string"),
        "s": F.col("expected_cost").cast("string"),
        "t": F.col("apply_month"),
        "u": name,
    }


def settle_month(end_date: Column) -> Column:
    """Three calendar months after the end month, as yyyyMM; NULL without an end date."""
    return F.date_format(F.add_months(end_date, 3), "yyyyMM")


def upload_rows(combined: DataFrame) -> DataFrame:
    cols = upload_columns(combined)
    out = combined.select(
        "file_id", "line_idx", "apply_month", "submitter", "source_file", "needs_review", *[v.alias(k) for k, v in cols.items()]
    )
    return out.withColumn("upload_needs_review", starts_with_na([F.col(c) for c in UPLOAD_COLUMNS]))
