"""Raw grid checks: repeated deliveries of a row, bad cells, ragged sheets, error rows.

Files that break a shape rule are quarantined before any layout work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoflow.operators.joins import spread

CELL_KINDS = ("text", "number", "date", "bool", "blank")
ROW_KEY = ("file_id", "sheet_idx", "row_idx")


def _bad_cell(c) -> F.Column:
    kind_ok = c["kind"].isin(*CELL_KINDS)
    text_ok = c["text"].isNull() == (c["kind"] == "blank")
    return ~F.coalesce(kind_ok & text_ok, F.lit(False))


def row_figures(sheet_rows: DataFrame) -> DataFrame:
    """Per delivered grid row: its key, width, bad cells and error flag.

    Taken before any join or shuffle, so that the cells never leave the task that reads them.
    """
    return sheet_rows.select(
        *ROW_KEY,
        F.size("cells").alias("width"),
        F.size(F.filter(F.coalesce("cells", F.array()), _bad_cell)).alias("bad"),
        F.col("read_error").isNotNull().alias("err"),
    )


def row_stats(figures: DataFrame) -> DataFrame:
    """Per grid row key: delivered copies, width, bad cells and error flag.

    The figures are dealt by file, which also serves the sums per sheet and file.
    """
    return spread(figures, "file_id").groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("width").alias("width"),
        F.max("bad").alias("bad"),
        F.max("err").alias("err"),
    )


def grid_checks(stats: DataFrame) -> DataFrame:
    """Per file: copies beyond the first, bad cells, ragged sheets and whether an error row exists."""
    per_sheet = stats.groupBy("file_id", "sheet_idx").agg(
        F.sum(F.col("copies") - 1).alias("dups"),
        F.sum("bad").alias("bad"),
        F.coalesce(F.min("width") < F.max("width"), F.lit(False)).alias("ragged"),
        F.max("err").alias("err"),
    )
    ragged = F.when(F.col("ragged") & F.col("sheet_idx").isNotNull(), 1).otherwise(0)
    return per_sheet.groupBy("file_id").agg(
        F.sum("dups").cast("long").alias("duplicate_copies"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad_cells"),
        F.sum(ragged).cast("long").alias("ragged_sheets"),
        F.max("err").alias("error_row"),
    )


def grid_validation(sheet_rows: DataFrame, form_files: DataFrame) -> DataFrame:
    """Shape-rule report over every delivery of ``sheet_rows``; quarantined files must not be used."""
    checks = grid_checks(row_stats(row_figures(sheet_rows)))
    listed = form_files.select("file_id", F.lit(True).alias("listed"))
    out = checks.join(listed, "file_id", "left").select(
        "file_id",
        "duplicate_copies",
        "bad_cells",
        "ragged_sheets",
        F.col("listed").isNull().alias("orphan"),
        "error_row",
    )
    out = out.withColumn(
        "quarantined", (F.col("bad_cells") > 0) | (F.col("ragged_sheets") > 0) | F.col("orphan")
    )
    return out.where(
        (F.col("duplicate_copies") > 0)
        | (F.col("bad_cells") > 0)
        | (F.col("ragged_sheets") > 0)
        | F.col("orphan")
        | F.col("error_row")
    )


def quarantined(checks: DataFrame) -> DataFrame:
    """File ids whose grid breaks a shape rule (bad cells or ragged sheets)."""
    return checks.where((F.col("bad_cells") > 0) | (F.col("ragged_sheets") > 0)).select("file_id")
