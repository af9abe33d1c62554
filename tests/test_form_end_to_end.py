"""One hand-built workbook through the whole job: layout, repair, merge, months, enrichment."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from promoflow.plans.pipeline import FormPipeline
from promoflow.sources.tables import CUSTOMER_DIM_SCHEMA, FORM_FILES_SCHEMA, SHEET_ROWS_SCHEMA, FormTables

HEADER = ["Customer Code", "Account", "Model.Suffix", "Type of Support", "SOA/Unit", "QTY", "Start Date", "End Date", "Expected Cost", "Details"]
BODY = [
    ["gb1001", "ACME RETAIL", "TV55X.AEK", "-", 12.5, 60, 20250502, "03/06/2025", 1, "Summer cih deal"],
    ["Acme Retail", "gb1001", "TV55X.AEK", "co-op", 12.5, 40, "2 May 2025", 20250603, 1, "Summer cih deal"],
    ["IE2002", "Birch Ltd", "F4X100", "NTSI", 5, 7, 20250610, 20250601, 1, "Wash week"],
    ["IE2002", "Birch Ltd", "F4X100", "NTSI", "tbc", 9, 20250610, 20250620, 1, "Wash week"],
]


def _cell(v):
    if v is None:
        return (None, "blank")
    if isinstance(v, (int, float)):
        return (f"{v:g}" if isinstance(v, float) else str(v), "number")
    return (v, "text")


def _grid(rows, width):
    return [[_cell(v) for v in r] + [(None, "blank")] * (width - len(r)) for r in rows]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    width = len(HEADER)
    form = _grid([["Promotion request"], HEADER, *BODY], width)
    notes = _grid([["Fill one line per promotion"], []], 2)
    sheet_rows = [(1, "am_test", "Form A.xlsx", 0, "Notes", i, cells, None) for i, cells in enumerate(notes)]
    sheet_rows += [(1, "am_test", "Form A.xlsx", 1, "PET Form", i, cells, None) for i, cells in enumerate(form)]
    sheet_rows.append(sheet_rows[-1])  # a grid row delivered twice
    received = dt.datetime(2025, 5, 1, 9, 30)
    files = [(1, "am_test", "Form A.xlsx", "inbox/am_test/Form A.xlsx", received, received, 1000, ["Notes", "PET Form"])]
    dim = [(1, "GB1001", "Retail", "user01", "GBP"), (2, "gb1001 ", "Other", "user02", "EUR")]
    folder = str(tmp_path_factory.mktemp("form"))
    spark.createDataFrame(sheet_rows, SHEET_ROWS_SCHEMA).write.parquet(os.path.join(folder, "sheet_rows.parquet"))
    spark.createDataFrame(files, FORM_FILES_SCHEMA).write.parquet(os.path.join(folder, "form_files.parquet"))
    spark.createDataFrame(dim, CUSTOMER_DIM_SCHEMA).write.parquet(os.path.join(folder, "customer_dim.parquet"))
    return FormTables.read(spark, folder)


def test_combined_rows(spark, tables):
    p = FormPipeline(spark, tables)
    cols = ["line_idx", "customer_code", "apply_month", "qty", "expected_cost", "reason_code", "budget", "currency", "needs_review"]
    got = sorted(tuple(r) for r in p.combined.select(*cols).collect())
    assert got == [
        (0, "GB1001", "202505", 91, 1137.5, "TM_Z02", "GLT", "GBP", False),
        (0, "GB1001", "202506", 9, 112.5, "TM_Z02", "GLT", "GBP", False),
        (2, "IE2002", "NA", 7, 35.0, "TM_R12", "DFT", "NA", True),
    ]


def test_layout_found_below_title(spark, tables):
    lay = FormPipeline(spark, tables).layouts.collect()
    assert len(lay) == 1 and lay[0]["header_row"] == 1


def test_rejected_line_and_no_rejected_file(spark, tables):
    p = FormPipeline(spark, tables)
    assert [(r["line_idx"], r["missing"]) for r in p.rejected_lines.collect()] == [(3, "unit_support")]
    assert p.rejected_files.count() == 0


def test_upload_settlement_month(spark, tables):
    up = FormPipeline(spark, tables).upload.collect()
    assert len(up) == 3 and {r["e"] for r in up} == {"202509"}
