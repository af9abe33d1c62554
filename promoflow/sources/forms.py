"""Deliveries: which workbook of each form is in force, scoping, late arrivals.

A form is identified by its folder owner and file name. A resent workbook replaces earlier
deliveries of the same form; the one with the latest ``received_at`` (then the larger
``file_id``) is in force, and its receipt date is the reference date of every date rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORM_KEY = ("submitter", "source_file")

SECONDS_PER_DAY = 86_400


def scope_submitters(rows: DataFrame, submitters: Sequence[str] | None) -> DataFrame:
    """Keep only the listed submitters (exact names). The filter reaches the Parquet scan."""
    if submitters is None:
        return rows
    return rows.where(F.col("submitter").isin(list(submitters)))


def latest_revisions(form_files: DataFrame) -> DataFrame:
    """One row per form: the delivery in force, its receipt time and date, and superseded ids."""
    latest = F.max(F.struct("received_at", "file_id"))
    g = form_files.groupBy(*FORM_KEY).agg(
        latest.alias("_cur"),
        F.count(F.lit(1)).alias("revisions"),
        F.array_sort(F.collect_list("file_id")).alias("_ids"),
    )
    cur_id = F.col("_cur.file_id")
    return g.select(
        *FORM_KEY,
        cur_id.alias("current_file_id"),
        F.col("_cur.received_at").alias("current_received_at"),
        F.to_date(F.col("_cur.received_at")).alias("as_of"),
        F.col("revisions"),
        F.filter("_ids", lambda x: x != cur_id).alias("superseded_file_ids"),
    )


def current_files(form_files: DataFrame) -> DataFrame:
    """Deliveries in force, shaped as the pipeline's file list.

    Columns: file_id, submitter, source_file (base name of the path), as_of, received_at.
    """
    latest = F.max(F.struct("received_at", "file_id", "path"))
    g = form_files.groupBy(*FORM_KEY).agg(latest.alias("_cur"))
    return g.select(
        F.col("_cur.file_id").alias("file_id"),
        F.col("submitter"),
        F.substring_index(F.col("_cur.path"), "/", -1).alias("source_file"),
        F.to_date(F.col("_cur.received_at")).alias("as_of"),
        F.col("_cur.received_at").alias("received_at"),
    )


def all_deliveries(form_files: DataFrame) -> DataFrame:
    """Every delivery as if it were in force, with its own receipt date as reference date."""
    return form_files.select(
        "file_id",
        "submitter",
        F.substring_index(F.col("path"), "/", -1).alias("source_file"),
        F.to_date("received_at").alias("as_of"),
        "received_at",
    )


def delivery_ranks(form_files: DataFrame) -> DataFrame:
    """Per delivery: its 1-based revision number within the form and whether it is in force.

    The window is partitioned by form, so its size is the number of resends of one form.
    """
    w = Window.partitionBy(*FORM_KEY).orderBy("received_at", "file_id")
    last = Window.partitionBy(*FORM_KEY)
    ranked = form_files.withColumn("revision", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_current", F.col("revision") == F.max("revision").over(last))


def late_arrivals(form_files: DataFrame, max_lag_seconds: int = 7 * SECONDS_PER_DAY) -> DataFrame:
    """Deliveries received more than ``max_lag_seconds`` after their last save."""
    lag = F.expr("timestampdiff(SECOND, modified_at, received_at)")
    ranked = delivery_ranks(form_files)
    return ranked.where(F.expr(f"received_at > modified_at + INTERVAL {max_lag_seconds} SECOND")).select(
        "file_id",
        "submitter",
        "source_file",
        "received_at",
        "modified_at",
        F.floor(lag / F.lit(SECONDS_PER_DAY)).cast("long").alias("lag_days"),
        "is_current",
    )
