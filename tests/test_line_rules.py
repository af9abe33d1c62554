"""Value repair, monthly allocation, classification and naming on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promoflow.functions import text
from promoflow.functions.classify import budget_allocation, model_segment, product_type
from promoflow.functions.naming import promotion_name, title_case
from promoflow.functions.numbers import coerce_amount, coerce_quantity
from promoflow.operators.phasing import monthly_lines
from promoflow.operators.repair import code_like, standardize_code, support_type_default, wbw_value, with_promo_suffix
from promoflow.rules import Rules

RULES = Rules()


def _column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_support_type_default(spark):
    got = _column(spark, ["-", "none", "12.5", None, "co-op", "-5"], lambda v: support_type_default(v, RULES))
    assert got == ["A SOA", "A SOA", "A SOA", "A SOA", "co-op", "-5"]


def test_customer_code_standardize(spark):
    got = _column(spark, ["He-Key-Indy", "gb1001", None], lambda v: standardize_code(v, RULES))
    assert got == ["HEKEYINDY", "GB1001", "NA"]


def test_code_like_prefixes(spark):
    got = _column(spark, ["gb1001", "Acme Retail", "Seaside Stores", None], lambda v: code_like(v, RULES))
    assert got == [True, False, True, False]


def test_amount_coerce(spark):
    got = _column(spark, ["1.015", "0.545", "0.125", "£5", "5d", "1,250.00", "inf", "tbc", None, " 7 "], coerce_amount)
    assert got == [1.01, 0.55, 0.12, None, None, None, None, None, None, 7.0]


def test_quantity_coerce(spark):
    got = _column(spark, ["2.5", "3.5", "1e2", "1,000", None, "NaN", "-10", "1e30"], coerce_quantity)
    assert got == [2, 4, 100, 0, 0, 0, -10, 0]


def test_wbw_value(spark):
    df = spark.createDataFrame([(0, "tv65z"), (1, "NA2"), (2, "abc"), (3, None)], "i int, v string")
    model, flag = wbw_value(F.col("v"), F.lit(True), RULES)
    got = [tuple(r) for r in df.orderBy("i").select(model, flag).collect()]
    assert got == [("TV65Z", True), ("NO TV MODEL", False), ("ABC", False), ("NO TV MODEL", False)]


def test_wbw_promo_suffix(spark):
    df = spark.createDataFrame([("Bundle", "SB1.DGBRLLK", True), ("Bundle", "SB1.DGBRLLK", False)], "p string, m string, w boolean")
    got = [r[0] for r in df.select(with_promo_suffix(F.col("p"), F.col("m"), F.col("w"))).collect()]
    assert sorted(got) == ["Bundle", "Bundle SB1.DGBRLLK"]


# (start, end, quantity, expected units per month)
ALLOCATION_CASES = [
    ("20250502", "20250603", 100, [91, 9]),
    ("20250502", "20250603", 1, [1, 1]),
    ("20250502", "20250603", 5, [3, 2]),
    ("20250502", "20250603", 6, [5, 1]),
    ("20250502", "20250603", 0, [0, 0]),
    ("20250502", "20250603", -10, [-9, 0]),
    ("20250529", "20250630", 3, [2, 1]),
    ("20250529", "20250630", 5, [2, 3]),
    ("20240131", "20240301", 2, [1, 1, 0]),
    ("20240131", "20240301", 4, [1, 2, 1]),
    ("20240131", "20240301", 5, [2, 2, 1]),
    ("20250416", "20250515", 7, [4, 3]),
    ("20250416", "20250515", 9, [4, 5]),
    ("20251215", "20260410", 4, [1, 1, 1, 1, 0]),
    ("20250510", "20250510", 3, [3]),
    ("20250101", "20251001", 6, [1, 1, 1, 1, 1, 1, 1, 1, 1, 0]),
]


def _d(text):
    return dt.datetime.strptime(text, "%Y%m%d").date() if text else None


def test_monthly_allocation(spark):
    rows = [(i, _d(s), _d(e), q) for i, (s, e, q, _) in enumerate(ALLOCATION_CASES)]
    df = spark.createDataFrame(rows, "line_idx int, start_date date, end_date date, qty bigint")
    out = monthly_lines(df).groupBy("line_idx").agg(F.array_sort(F.collect_list(F.struct("position", "qty"))).alias("m"))
    got = {r["line_idx"]: [m["qty"] for m in r["m"]] for r in out.collect()}
    assert [got[i] for i in range(len(ALLOCATION_CASES))] == [units for *_, units in ALLOCATION_CASES]


def test_monthly_allocation_never_goes_below_zero(spark):
    """Pro rata rounding can overshoot (6 units over 10 months gives nine), but no month is negative."""
    rows = [(i, _d(s), _d(e), q) for i, (s, e, q, _) in enumerate(ALLOCATION_CASES) if q >= 0]
    df = spark.createDataFrame(rows, "line_idx int, start_date date, end_date date, qty bigint")
    assert monthly_lines(df).where(F.col("qty") < 0).count() == 0


def test_reversed_or_missing_range_gives_one_na_month(spark):
    rows = [(0, _d("20250603"), _d("20250502"), 7), (1, None, _d("20250502"), 4)]
    df = spark.createDataFrame(rows, "line_idx int, start_date date, end_date date, qty bigint")
    got = sorted((r["line_idx"], r["apply_month"], r["qty"], r["expand_error"] != "") for r in monthly_lines(df).collect())
    assert got == [(0, "NA", 7, True), (1, "NA", 4, True)]


# (model, model_is_text, budget, product type, segment)
CLASS_CASES = [
    ("TV55X.AEK", True, "GLT", "Model", "TV"),
    ("tv55x.aek", True, "GLT", "Model", "NA"),
    ("S30A.DGBRLLK", True, "PNT", "Model", "AV"),
    ("PNT", True, "PNT", "Division", "AV"),
    ("GNT", True, "GNT", "Division", "NA"),
    ("F4X100", True, "DFT", "Model", "NA"),
    ("XCNT1", True, "NA", "Division", "NA"),
    ("12345", False, "NA", "Model", "UNKNOWN"),
]


def test_classification(spark):
    rows = [(i, m, t) for i, (m, t, *_) in enumerate(CLASS_CASES)]
    df = spark.createDataFrame(rows, "i int, m string, t boolean")
    m, t = F.col("m"), F.col("t")
    out = df.orderBy("i").select(budget_allocation(m, RULES), product_type(m, RULES), model_segment(m, t, RULES)).collect()
    assert [tuple(r) for r in out] == [tuple(c[2:]) for c in CLASS_CASES]


def test_promotion_names(spark):
    cases = [
        ("GLT", "TV", "Summer cih deal", "ACME RETAIL (TV) SUMMER DEAL PET A SOA 20250502 TO 20250603"),
        ("DFT", "NA", "Wash week", "HS - PET - DFT - WASH WEEK - A SOA - ACME RETAIL - 20250502 TO 20250603"),
        ("DFT", "NA", "prm wash", "HS - PRM - DFT - PRM WASH - A SOA - ACME RETAIL - 20250502 TO 20250603"),
    ]
    rows = [(i, b, s, t, "Acme Retail", "A SOA", _d("20250502"), _d("20250603")) for i, (b, s, t, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, b string, s string, t string, c string, st string, d0 date, d1 date")
    name = promotion_name(F.col("c"), F.col("st"), F.col("t"), F.col("b"), F.col("s"), F.col("d0"), F.col("d1"), RULES)
    assert [r[0] for r in df.orderBy("i").select(name).collect()] == [c[3] for c in cases]


def test_title_case(spark):
    got = _column(spark, ["oled tv CIH summer CO-OP"], lambda v: title_case(v, RULES))
    assert got == ["OLED TV Summer Co-op"]


def test_text_rules_for_every_kind_of_space_and_special_letters(spark):
    characters = spark.range(1, 0xD800).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    padded = F.concat("c", F.lit("x"), "c")
    assert characters.where(text.strip(padded) != F.regexp_replace(padded, r"(?U)^\s+|\s+$", "")).count() == 0
    assert characters.where(text.begins_with_na(F.concat(F.lit(" n"), "c")) != F.upper(F.concat(F.lit("n"), "c")).startswith("NA")).count() == 0
    a = F.lit("a.b\n")
    rules = [text.starts_with_any(a, ["x", "a."]), text.starts_with_any(a, ["ab", ".."]), text.ends_with_any(a, ["b"]), text.ends_with_any(a, ["b\n"])]
    rules += [text.contains_any(a, ["."]), text.contains_any(a, []), text.contains_any(F.lit(None).cast("string"), ["a"])]
    assert list(spark.range(1).select(*rules).first()) == [True, False, False, True, True, False, False]
