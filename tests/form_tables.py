"""Writes small form tables made up for tests: one sheet per delivered workbook."""

from __future__ import annotations

import datetime as dt
import os

from promoflow.sources.tables import CUSTOMER_DIM_SCHEMA, FORM_FILES_SCHEMA, SHEET_ROWS_SCHEMA, FormTables

HEADER = ["Customer Code", "Account", "Model.Suffix", "Type of Support", "SOA/Unit", "QTY", "Start Date", "End Date", "Details"]
RECEIVED = dt.datetime(2025, 5, 1, 9, 30)


def line(model="TV55X.AEK", qty=60, support=12.5, promo="Summer deal", start="02/06/2025", end="03/07/2025", code="GB1001", name="Acme", kind="co-op"):
    return [code, name, model, kind, support, qty, start, end, promo]


def cell(value):
    if value is None:
        return None, "blank"
    return str(value), "text" if isinstance(value, str) else "number"


def write_tables(spark, folder, deliveries) -> FormTables:
    """``deliveries``: (file_id, submitter, source_file, days after the first one, rows or None if unreadable)."""
    grid, files = [], []
    for file_id, submitter, name, days, rows in deliveries:
        at = RECEIVED + dt.timedelta(days)
        files.append((file_id, submitter, name, f"inbox/{submitter}/{name}", at, at, 1000, ["PET Form"]))
        if rows is None:
            grid.append((file_id, submitter, name, None, None, None, None, "cut off"))
            continue
        width = max(map(len, rows), default=0)
        for i, row in enumerate(rows):
            grid.append((file_id, submitter, name, 0, "PET Form", i, [cell(v) for v in row + [None] * (width - len(row))], None))
    dim = [(1, "GB1001", "Retail", "user01", "GBP")]
    for table, made, schema in (("sheet_rows", grid, SHEET_ROWS_SCHEMA), ("form_files", files, FORM_FILES_SCHEMA), ("customer_dim", dim, CUSTOMER_DIM_SCHEMA)):
        spark.createDataFrame(made, schema).write.parquet(os.path.join(str(folder), f"{table}.parquet"))
    return FormTables.read(spark, str(folder))
