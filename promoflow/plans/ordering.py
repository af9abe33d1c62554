"""Total, repeatable row order that stays balanced when one submitter is huge.

A window over all rows of a submitter would put the largest one into a single task. Rows are
numbered within their file instead, which one form's length bounds, and each file's offset is the
running total of the row counts of the submitter's files before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def source_order(monthly: DataFrame) -> DataFrame:
    """Per monthly row: position within its file and within its submitter, in form order.

    Order: source file (code points), file id, line, month text.
    """
    in_file = Window.partitionBy("file_id").orderBy("line_idx", "apply_month")
    rows = monthly.select("submitter", "source_file", "file_id", "line_idx", "apply_month").withColumn(
        "row_in_file", F.row_number().over(in_file).cast("long")
    )
    files = monthly.groupBy("submitter", "source_file", "file_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("submitter").orderBy("source_file", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(offsets, "file_id").select(
        "submitter",
        "source_file",
        "file_id",
        "line_idx",
        "apply_month",
        "row_in_file",
        (F.col("_before") + F.col("row_in_file")).cast("long").alias("row_in_submitter"),
    )
