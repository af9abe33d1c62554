"""Results that must hold however large one group is: order, clusters, allocation, reruns."""

from __future__ import annotations

import time
from dataclasses import replace

from form_tables import HEADER, line, write_tables
from pyspark.sql import Window
from pyspark.sql import functions as F

from promoflow.operators import grid, layout, phasing
from promoflow.operators.components import connected_components
from promoflow.operators.joins import spread
from promoflow.plans.ordering import source_order
from promoflow.plans.pipeline import FormPipeline
from promoflow.rules import Rules


def test_positions_equal_a_plain_window(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 10 < 8, "large").otherwise("small").alias("submitter"),
        F.concat(F.lit("f"), F.col("id") % 97).alias("source_file"),
        ((F.col("id") % 97) * 10 + (F.col("id") % 10 < 8).cast("int")).alias("file_id"),
        F.col("id").cast("int").alias("line_idx"),
        F.lit("202501").alias("apply_month"),
    )
    plain = Window.partitionBy("submitter").orderBy("source_file", "file_id", "line_idx", "apply_month")
    want = rows.withColumn("want", F.row_number().over(plain)).select("line_idx", "want")
    got = source_order(rows.repartition(13)).join(want, "line_idx")
    assert got.count() == 30_000
    assert got.where("row_in_submitter != want").count() == 0


def test_components_of_an_empty_graph(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")).count() == 0


def _allocated(spark, qty: int, start: str, end: str) -> list[int]:
    parts = phasing.month_parts(F.col("s"), F.col("e"))
    df = spark.sql(f"select {qty}L q, date'{start}' s, date'{end}' e")
    days = F.datediff("e", "s") + 1
    return df.select(phasing.allocate(parts, F.col("q"), days).alias("a")).first()["a"]


def test_huge_quantities_and_ranges_are_allocated(spark):
    shares = _allocated(spark, 10**18, "2025-01-01", "2025-12-31")
    assert sum(shares) == 10**18 and len(shares) == 12
    assert _allocated(spark, 2**63 - 1, "2025-01-01", "2025-01-31") == [2**63 - 1]
    started = time.monotonic()
    assert sum(_allocated(spark, 100_000, "2025-01-01", "2099-12-31")) == 100_000
    assert time.monotonic() - started < 20


def test_sheet_is_chosen_by_name_wherever_its_rows_begin(spark):
    rows = [(1, 0, "Notes", 0), (1, 1, "SOA form", 20), (1, 2, "SOA form (2)", 0)]
    keyword = Rules().sheet_keywords[0]
    named = [(f, s, n.replace("SOA form", keyword), r) for f, s, n, r in rows]
    got = layout.sheet_select(spark.createDataFrame(named, "file_id long, sheet_idx int, sheet_name string, row_idx int"), Rules())
    assert got.first()["sheet_idx"] == 1


def test_few_costly_rows_are_spread_over_tasks(spark):
    labels = spark.createDataFrame([(f"label {i}",) for i in range(400)], "label string")
    tasks = spread(labels.distinct(), F.xxhash64("label")).select(F.spark_partition_id().alias("task"))
    assert tasks.distinct().count() > 1


def test_only_the_fields_of_a_line_are_shuffled_and_copies_count_once(spark, tmp_path):
    rows = [HEADER, line(qty=1), line(qty=2)]
    tables = write_tables(spark, tmp_path, [(1, "ann", "a.xlsx", 0, rows)])
    job = FormPipeline(spark, replace(tables, sheet_rows=tables.sheet_rows.union(tables.sheet_rows)))
    assert sorted((r.line_idx, r.qty) for r in job.canonical.collect()) == [(0, "1"), (1, "2")]
    after_shuffle = job.canonical._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[0]
    assert "cells" not in after_shuffle


def test_written_lines_hold_no_readings_of_dates(spark, tmp_path):
    tables = write_tables(spark, tmp_path, [(1, "ann", "a.xlsx", 0, [HEADER, line()])])
    job = FormPipeline(spark, tables)
    assert job.lines.where("size(start_pool) > 0 and start_date is not null").count() == 1
    scans = job.repaired.select("qty", "start_date")._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert "start_pool" not in scans


def test_a_label_lists_only_fields_that_it_may_name(spark):
    labels = spark.createDataFrame([("model code",), ("zzzz",), ("",)], "label string")
    got = {r.label: [f.field for f in r.field_best] for r in layout.label_scores(labels, Rules()).collect()}
    assert "model_code" in got["model code"] and "promo_text" not in got["model code"]
    assert got["zzzz"] == got[""] == []


def test_grid_checks_take_figures_and_no_cells(spark):
    cells = "array<struct<text: string, kind: string>>"
    schema = f"file_id long, sheet_idx int, row_idx int, cells {cells}, read_error string"
    wide, narrow = [("a", "text"), (None, "blank")], [("a", "text")]
    rows = [(1, 0, 0, wide, None), (1, 0, 1, narrow, None), (2, 0, 0, wide, None), (2, 0, 0, wide, None), (3, None, None, None, "cut off")]
    figures = grid.row_figures(spark.createDataFrame(rows, schema))
    assert "cells" not in figures.columns
    got = {r["file_id"]: tuple(r)[1:] for r in grid.grid_checks(grid.row_stats(figures)).collect()}
    assert got == {1: (0, 0, 1, False), 2: (1, 0, 0, False), 3: (0, 0, 0, True)}
