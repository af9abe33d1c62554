"""Layout discovery on small grids made up for these tests: where the header is, which column is which field."""

from __future__ import annotations

import datetime as dt

import pytest

from promoflow.plans.pipeline import FormPipeline
from promoflow.sources.tables import CUSTOMER_DIM_SCHEMA, FORM_FILES_SCHEMA, SHEET_ROWS_SCHEMA, FormTables

HEADER = ["Customer Code", "Account", "Model.Suffix", "Type of Support", "SOA/Unit", "QTY", "StartDate", "End Date", "Expected Cost", "Details"]
LINE = ["GB1001", "Acme", "TV55X", "NTSI", "5", "7", "20250610", "20250620", "35", "Wash week"]


def swapped_in(header: list, **labels: str) -> list:
    """The header with single labels replaced, named by their position (``c5``)."""
    return [labels.get(f"c{i}", label) for i, label in enumerate(header)]


# file name -> rows of its only sheet
FORMS = {
    "plain": [HEADER, LINE],
    "two rows": [swapped_in(HEADER, c5="Period A", c9="Period B"), [None] * 5 + ["QTY"] + [None] * 3 + ["Details"], LINE],
    "misspelt": [swapped_in(HEADER, c0="Custmer Code", c7="End Dat"), LINE],
    "decoy": [["Expected Sell-In", *HEADER], ["999", *LINE]],
    "one column, two fields": [swapped_in(HEADER, c1="Customer Cod"), LINE],
    "wbw": [[*HEADER, "WBW TV Model"], [*LINE, "OLED65"]],
    "row 12": [*[["Title"]] * 12, HEADER, LINE],
    "row 13": [*[["Title"]] * 13, HEADER, LINE],
    "empty column": [HEADER, LINE[:3] + [None] + LINE[4:], LINE[:3] + [None] + LINE[4:]],
}


@pytest.fixture(scope="module")
def job(spark):
    received = dt.datetime(2025, 5, 1, 9, 30)
    rows, files = [], []
    for file_id, (name, grid) in enumerate(FORMS.items()):
        width = max(map(len, grid))
        for i, row in enumerate(grid):
            cells = [(v, "text" if v is not None else "blank") for v in [*row, *[None] * (width - len(row))]]
            rows.append((file_id, "am_test", name, 0, "PET Form", i, cells, None))
        files.append((file_id, "am_test", name, f"inbox/am_test/{name}", received, received, 1000, ["PET Form"]))
    tables = FormTables(
        sheet_rows=spark.createDataFrame(rows, SHEET_ROWS_SCHEMA),
        form_files=spark.createDataFrame(files, FORM_FILES_SCHEMA),
        customer_dim=spark.createDataFrame([(1, "GB1001", "Retail", "user01", "GBP")], CUSTOMER_DIM_SCHEMA),
    )
    return FormPipeline(spark, tables)


@pytest.fixture(scope="module")
def layouts(job):
    return {r["source_file"]: r for r in job.layouts.collect()}


def test_every_field_of_a_plain_header(layouts):
    plain = layouts["plain"]
    fields = ["customer_code", "customer_name", "model_code", "support_type", "unit_support", "qty", "start_date", "end_date", "expected_cost", "promo_text"]
    assert [plain[f"{f}_col"] for f in fields] == list(range(10))
    assert (plain["header_row"], plain["body_start"], plain["two_row"], plain["wbw_col"]) == (0, 1, False, None)


def test_labels_in_the_row_below_the_header(layouts):
    found = layouts["two rows"]
    assert (found["two_row"], found["body_start"], found["qty_col"], found["promo_text_col"]) == (True, 2, 5, 9)


def test_similar_labels_are_recognised(layouts):
    assert (layouts["misspelt"]["customer_code_col"], layouts["misspelt"]["end_date_col"]) == (0, 7)


def test_sell_in_is_not_the_quantity(layouts):
    assert layouts["decoy"]["qty_col"] == 6


def test_a_column_serves_one_field_only(layouts):
    found = layouts["one column, two fields"]
    columns = [found[c] for c in found.asDict() if c.endswith("_col") and found[c] is not None]
    assert len(columns) == len(set(columns))
    assert found["customer_code_col"] == 0


def test_wbw_model_column(layouts):
    assert layouts["wbw"]["wbw_col"] == 10


def test_header_is_sought_in_the_first_13_rows(layouts, job):
    assert layouts["row 12"]["header_row"] == 12
    assert "row 13" not in layouts
    assert [(r["source_file"], r["reason"]) for r in job.rejected_files.collect()] == [("row 13", "no header")]


def test_a_column_empty_on_the_whole_form_gets_its_default(job):
    lines = job.repaired.where("source_file = 'empty column'").select("support_type").collect()
    assert [r["support_type"] for r in lines] == ["A SOA", "A SOA"]
