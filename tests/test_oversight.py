"""Funding checks, plan history, corrections and header proposals on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from promoflow.plans.funding import double_funded_periods, miscoded_customers
from promoflow.plans.header_fields import propose_fields
from promoflow.plans.history import last_two_deliveries, plan_history, upload_corrections

GROUPED = "file_id long, customer_code string, model_code string, start_date date, end_date date, unit_support double"
FILES = "file_id long, submitter string, source_file string, received_at timestamp_ntz"
COMBINED = "file_id long, submitter string, source_file string, customer_code string, model_code string, budget string, apply_month string, qty long, expected_cost double"


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def test_double_funding_equals_a_count_day_by_day(spark):
    draw = random.Random(4)
    rows = [(1, " gb1 ", "tv", day(0), day(4), 1.1), (1, "GB1", "TV ", day(5), day(9), 2.2), (2, "NA", "TV", day(0), day(9), 1.0), (2, "NA", "TV", day(0), day(9), 1.0)]
    rows += [(3, "X", "M", day(5), day(1), 1.0), (3, "X", "M", None, day(9), 1.0), (3, "X", "M", day(0), day(9), 1.0), (3, None, "M", day(0), day(9), 1.0)]
    for _ in range(120):
        start = draw.randrange(200)
        rows.append((draw.randrange(10), draw.choice("AB"), draw.choice("mn"), day(start), day(start + draw.randrange(12)), draw.randrange(-100, 900) / 100))
    active = defaultdict(lambda: defaultdict(list))
    for i, (file, customer, model, start, end, support) in enumerate(rows):
        if customer and customer.strip() != "NA" and start and start <= end:
            for n in range((end - start).days + 1):
                active[customer.strip().upper(), model.strip().upper()][start + dt.timedelta(n)].append((i, file, support))
    wanted = []
    for product, days in active.items():
        stacked = sorted(d for d, lines in days.items() if len(lines) > 1)
        runs = []
        for d in stacked:
            if runs and runs[-1][-1] + dt.timedelta(1) == d:
                runs[-1].append(d)
            else:
                runs.append([d])
        for run in runs:
            lines = {x for d in run for x in days[d]}
            most = max(len(days[d]) for d in run)
            peak = max(round(sum(s for _, _, s in days[d]), 2) for d in run)
            wanted.append((*product, run[0], run[-1], len(lines), len({f for _, f, _ in lines}), most, peak))
    assert len(wanted) > 10
    assert sorted(map(tuple, double_funded_periods(spark.createDataFrame(rows, GROUPED)).collect())) == sorted(wanted)


def test_codes_that_contradict_the_name(spark):
    lines = [("Acme", "GB1"), (" acme ", "gb1 "), ("ACME", "GB2"), ("Acme", "NA"), ("Birch", "X"), ("Birch", "Y"), ("NA", "GB1"), (None, "GB9")]
    rows = [(1, i, "am", "f", name, code) for i, (name, code) in enumerate(lines)]
    schema = "file_id long, line_idx int, submitter string, source_file string, customer_name string, customer_code string"
    got = miscoded_customers(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["line_idx"], r["customer_code"], r["usual_code"], r["name_lines"], r["usual_lines"]) for r in got) == [(2, "GB2", "GB1", 3, 2), (3, "NA", "GB1", 3, 2)]


@pytest.fixture(scope="module")
def deliveries(spark):
    """Form A comes in January, twice in March and in May; form B in March only."""
    times = [(1, "A", 1, 5), (2, "A", 3, 2), (3, "A", 3, 9), (4, "A", 5, 1), (5, "B", 3, 1)]
    return spark.createDataFrame([(i, "am", form, dt.datetime(2025, month, d)) for i, form, month, d in times], FILES)


@pytest.fixture(scope="module")
def combined(spark):
    """The last delivery of form A has no usable line."""
    rows = [(1, "A", "202506", 5, 10.0), (1, "A", "NA", 1, 2.0), (2, "A", "202506", 99, 99.0), (3, "A", "202506", 7, 14.25), (3, "A", "202506", 1, 0.5), (5, "B", "202506", 2, 1.0)]
    return spark.createDataFrame([(i, "am", form, "GB1", "TV", "GLT", month, qty, cost) for i, form, month, qty, cost in rows], COMBINED)


def test_plan_as_known_each_month(combined, deliveries):
    got = sorted(tuple(r) for r in plan_history(combined, deliveries).collect())
    early = [(m, "GLT", *rest) for m in ("202501", "202502") for rest in (("202506", 5, 1000, 1), ("NA", 1, 200, 1))]
    later = [(m, "GLT", "202506", 10, 1575, 2) for m in ("202503", "202504")]
    assert got == [*early, *later, ("202505", "GLT", "202506", 2, 100, 1)]


def test_corrections_after_a_resent_form(combined, deliveries):
    sides = last_two_deliveries(deliveries)
    assert sorted((r["file_id"], r["sign"]) for r in sides.collect()) == [(3, -1), (4, 1)]
    got = [tuple(r) for r in upload_corrections(combined, sides).collect()]
    assert got == [("am", "A", 4, "GB1", "TV", "202506", 8, 0, -8, 1475, 0, -1475)]
    earlier = last_two_deliveries(deliveries.where("file_id < 3"))
    got = {(r["apply_month"], r["delta_units"], r["delta_cents"]) for r in upload_corrections(combined, earlier).collect()}
    assert got == {("202506", 94, 8900), ("NA", -1, -200)}


def test_an_unchanged_resend_needs_no_correction(spark, combined, deliveries):
    same = combined.where("file_id = 3").selectExpr("2L file_id", *combined.columns[1:]).union(combined.where("file_id = 3"))
    assert upload_corrections(same, last_two_deliveries(deliveries.where("file_id < 4"))).count() == 0


def test_fields_proposed_for_unmapped_headers(spark):
    known = {"qty": ["quantity", "expected quantity", "total quantity", "quantity units"], "start_date": ["start date", "promo start date", "date start", "starting date"]}
    rows = [(i, label, field, True) for field, labels in known.items() for label in labels for i in range(3)]
    rows += [(1, "quantitty requested", None, False), (2, "start datum", None, False), (2, "tv model", None, True), (3, "", None, False)]
    headers = spark.createDataFrame(rows, "file_id long, label string, field string, mapped boolean")
    got = {r["label"]: r for r in propose_fields(headers).collect()}
    assert {k: r["proposed_field"] for k, r in got.items()} == {"quantitty requested": "qty", "start datum": "start_date"}
    assert all(r["held_out_accuracy"] > 0.9 and 0.5 < r["probability"] <= 1 for r in got.values())
    none = propose_fields(headers.where("field is null")).collect()
    assert len(none) == 2 and all(r["proposed_field"] is None and r["held_out_accuracy"] is None for r in none)
