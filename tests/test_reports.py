"""Reconciliation, validation, upload rows and reports of one small form, worked out by hand."""

from __future__ import annotations

import pytest
from form_tables import HEADER, line, write_tables

from promoflow.plans import jobs
from promoflow.plans.pipeline import FormPipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    body = [line(qty=60), line(qty=40), line(support="tbc", qty=9), line(code="GB9", name=None, qty=2, start="02/06/2025", end="01/05/2025", kind=None)]
    path = tmp_path_factory.mktemp("reports")
    write_tables(spark, path, [(1, "am_a", "A.xlsx", 0, [HEADER, *body]), (2, "am_b", "B.xlsx", 0, [HEADER, line(qty=4)]), (3, "am_keyaccounts", "K.xlsx", 0, [HEADER, line(qty=1)])])
    return str(path)


@pytest.fixture(scope="module")
def pipeline(spark, folder):
    return FormPipeline.from_dir(spark, folder)


def test_reconciliation_follows_units_through_the_job(pipeline):
    got = {r["file_id"]: r.asDict() for r in jobs.reconciliation(pipeline).collect()}
    one = got[1]
    assert (one["body_lines"], one["kept"], one["rejected"], one["grouped"]) == (4, 3, 1, 2)
    assert one["units_kept"] == one["units_grouped"] == one["units_allocated"] == 102
    assert (one["support_defaulted"], one["unexpandable"]) == (1, 1)
    assert got[2]["units_allocated"] == 4


def test_only_listed_submitters_are_in_scope(spark, folder):
    assert [tuple(r) for r in jobs.submitter_scope(spark, folder, ["am_b"]).collect()] == [("am_b", "B.xlsx", 2)]
    assert [r["file_id"] for r in jobs.submitter_scope(spark, folder).collect()] == [3]


def test_forms_are_united_without_losing_equal_lines(pipeline):
    rows = pipeline.monthly.where("file_id in (2, 3)").groupBy("submitter").sum("qty").collect()
    # A single unit counts in each of its two months.
    assert {r[0]: r[1] for r in rows} == {"am_b": 4, "am_keyaccounts": 2}


def test_a_line_without_months_and_master_data_is_reported(pipeline):
    rows = {(r["line_idx"], r["apply_month"]): r for r in pipeline.combined.where("file_id = 1").collect()}
    assert sorted(rows) == [(0, "202506"), (0, "202507"), (3, "NA")]
    assert rows[0, "202506"]["validation_errors"] == "" and not rows[0, "202506"]["needs_review"]
    assert rows[3, "NA"]["validation_errors"] != "" and rows[3, "NA"]["needs_review"]
    assert rows[3, "NA"]["customer_name"] == "NA" and rows[3, "NA"]["currency"] == "NA"


def test_upload_rows_repeat_the_combined_rows(pipeline):
    upload = pipeline.upload.where("file_id = 1").collect()
    combined = {(r["line_idx"], r["apply_month"]): r for r in pipeline.combined.where("file_id = 1").collect()}
    assert len(upload) == len(combined)
    for row in upload:
        source = combined[row["line_idx"], row["apply_month"]]
        shown = {str(v) for v in row.asDict().values()}
        assert {source["model_code"], source["promotion_name"], source["customer_code"]} <= shown
