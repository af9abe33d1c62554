"""Date repair: typed texts resolved against the processing date, start and end rules."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from promoflow.operators.repair import resolve_dates

AS_OF = dt.date(2025, 5, 1)


def _resolve(spark, pairs):
    """Resolve (start text, end text) pairs with as_of 2025-05-01; returns rows in input order."""
    rows = [(i, s, e, AS_OF) for i, (s, e) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, start_date_raw string, end_date_raw string, as_of date")
    out = resolve_dates(df).select("i", "start_date", "end_date", "clamped").orderBy("i").collect()
    return [(r["start_date"], r["end_date"], r["clamped"]) for r in out]


def d(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y%m%d").date()


START_CASES = [
    ("20250502", d("20250502")),  # compact form
    ("20250401", d("20250501")),  # in the past: moved to the processing date
    ("19000101", d("20250501")),  # the empty-column default, moved as well
    ("1 April 2025", d("20250401")),  # a spelled-out month is final, never moved
    ("April 1, 2025", d("20250501")),  # month first with a comma is a pattern, so it is moved
    ("5 Sept 2025", d("20250905")),  # month prefix
    ("25/06/2025", d("20250625")),  # only day-first is a date
    ("06/25/2025", d("20250625")),  # only month-first is a date
    ("06/07/2025", d("20250607")),  # both future: the nearer one
    ("06/04/2025", d("20250604")),  # day-first reading is in the past
    ("06.07.2025", d("20250706")),  # dots are day-first
    ("5th June 2025", d("20250605")),  # fallback reading of an ordinal day
    ("31/02/2025", None),  # no valid reading
    ("TBC", None),  # not a date
    ("2025-06-05", d("20250605")),  # a date cell as delivered
    ("  20250502 ", d("20250502")),  # outer Unicode whitespace is stripped
    (None, None),  # missing
    ("NA", None),  # typed placeholder
    ("", None),
]


def test_start_dates(spark):
    got = _resolve(spark, [(text, None) for text, _ in START_CASES])
    assert [start for start, _, _ in got] == [expected for _, expected in START_CASES]


END_CASES = [
    ("20250502", "03/06/2025", d("20250603")),  # the only reading after the start
    ("20250502", "06/07/2025", d("20250607")),  # the earliest after the start
    ("20250620", "06/07/2025", d("20250706")),  # the only reading after the start
    ("20250801", "06/07/2025", d("20250706")),  # none after the start: the latest
    (None, "06/07/2025", d("20250706")),  # no start: the latest
    ("20250601", "12/05/2025", d("20250512")),  # the 30-day rule removes 5 December
    ("20250501", "19000101", d("19000101")),  # ends are never moved
    ("20250502", "TBC", None),
]


def test_end_dates(spark):
    got = _resolve(spark, [(start, end) for start, end, _ in END_CASES])
    assert [end for _, end, _ in got] == [expected for _, _, expected in END_CASES]


def test_clamped_flag(spark):
    got = _resolve(spark, [("20250401", None), ("20250502", None), ("1 April 2025", None)])
    assert [c for _, _, c in got] == [True, False, False]


def test_many_rows_match_one_by_one(spark):
    """Resolving a batch gives the same answer as resolving each pair alone."""
    pairs = [(s, e) for s, _ in START_CASES[:8] for _, e, _ in END_CASES[:3]]
    batch = _resolve(spark, pairs)
    singles = [_resolve(spark, [pair])[0] for pair in pairs[:3]]
    assert singles == batch[:3]


def test_dates_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("20250502", "03/06/2025", AS_OF)], "start_date_raw string, end_date_raw string, as_of date")
    plan = resolve_dates(df).select(F.col("end_date"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_text_is_matched_a_few_times_only(spark):
    df = spark.createDataFrame([("20250502", "03/06/2025", AS_OF)], "start_date_raw string, end_date_raw string, as_of date")
    plan = resolve_dates(df)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?i)rlike|regexp_|split\(", plan)) < 60


def test_a_text_is_read_once_however_many_lines_have_it(spark):
    """The plan over the lines only joins the readings of the texts; it matches no pattern itself."""
    df = spark.createDataFrame([("20250502", "03/06/2025", AS_OF)] * 3, "start_date_raw string, end_date_raw string, as_of date")
    plan = resolve_dates(df)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"(?i)rlike|regexp_|split\(", plan)
