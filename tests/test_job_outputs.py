"""The written tables: reruns, vanished submitters, row order, rejects, the audit log and replays."""

from __future__ import annotations

import os

import pytest
from form_tables import HEADER, cell, line, write_tables

from promoflow.operators.enrich import UPLOAD_COLUMNS
from promoflow.plans import jobs

TABLES = ("combined", "upload", "quarantined_files", "rejected_files", "rejected_lines", "reconciliation")
QUOTED = "o'brien #2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    body = [line(), line(qty=40), line(model="F4X100", qty="tbc", promo="Wash", start="02/01/2025"), line(support="tbc"), [None] * 9, line(code="gb1001", kind="-", promo="Other", qty=3)]
    many = [line(model=f"TV{i}", qty=i) for i in range(300)]
    deliveries = [
        (1, "am_a", "Form A.xlsx", 0, [["Request"], HEADER, *body]),
        (2, "am_b", "B.xlsx", 0, [HEADER, *many]),
        (3, QUOTED, "C.xlsx", 0, [HEADER, line()]),
        (4, "am_a", "broken.xlsx", 0, None),
        (5, "am_a", "no header.xlsx", 0, [["a", "b"], ["c", "d"]]),
        (6, "am_a", "no lines.xlsx", 0, [HEADER, line(support="tbc")]),
    ]
    path = tmp_path_factory.mktemp("forms")
    write_tables(spark, path, deliveries)
    return str(path)


def test_every_reason_for_a_rejected_file(spark, folder):
    got = {r["file_id"]: r["reason"] for r in jobs.rejected_files(spark, folder).collect()}
    assert got == {4: "unreadable", 5: "no header", 6: "no lines"}


def test_a_ragged_sheet_is_quarantined(spark, tmp_path):
    tables = write_tables(spark, tmp_path, [(1, "am", "A.xlsx", 0, [HEADER, line()]), (2, "am", "B.xlsx", 0, [HEADER, line()])])
    ragged = tables.sheet_rows.where("file_id = 2 and row_idx = 1").collect()[0].asDict() | {"row_idx": 2, "cells": [cell("x")]}
    rows = tables.sheet_rows.unionByName(spark.createDataFrame([ragged], tables.sheet_rows.schema))
    (tmp_path / "more").mkdir()
    for name, table in (("sheet_rows", rows), ("form_files", tables.form_files), ("customer_dim", tables.customer_dim)):
        table.write.parquet(str(tmp_path / "more" / f"{name}.parquet"))
    assert [(r["file_id"], r["reason"]) for r in jobs.rejected_files(spark, str(tmp_path / "more")).collect()] == [(2, "no form sheet")]
    assert [(r["file_id"], r["quarantined"]) for r in jobs.grid_validation(spark, str(tmp_path / "more")).collect()] == [(2, True)]


def test_audit_of_every_line(spark, folder):
    rows = jobs.line_audit_trail(spark, folder).where("file_id = 1").collect()
    got = {r["line_idx"]: (r["sheet_row"], r["outcome"], r["into_line"], r["units"], r["changed"]) for r in rows}
    assert got == {
        0: (2, "kept", 0, 60, []),
        1: (3, "merged", 0, 40, []),
        2: (4, "kept", 2, 0, ["qty", "start_date"]),
        3: (5, "rejected", None, None, []),
        4: (6, "blank", None, None, []),
        5: (7, "kept", 5, 3, ["customer_code", "support_type"]),
    }
