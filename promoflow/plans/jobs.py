"""Named jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``sheet_rows``, ``form_files`` and ``customer_dim`` as Parquet. Every job
builds the same lazily planned ``FormPipeline`` and returns one view of it, so a job reads only
what its view needs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promoflow.functions.classify import budget_allocation as budget_of
from promoflow.functions.classify import model_segment as segment_of
from promoflow.functions.classify import product_type as product_type_of
from promoflow.functions.classify import reason_code as reason_of
from promoflow.functions.naming import promotion_name as name_of
from promoflow.functions.naming import remove_stop_words, title_case as title_of
from promoflow.functions.numbers import to_cents
from promoflow.functions.text import blank_to_na as na_if_blank
from promoflow.functions.text import strip
from promoflow.operators import enrich, grid, repair
from promoflow.operators.phasing import cost_cents
from promoflow.plans import analytics, funding, header_fields, history, outputs
from promoflow.plans.ordering import source_order as order_rows
from promoflow.plans.pipeline import FormPipeline
from promoflow.rules import FIELDS, Rules
from promoflow.sources import customers, forms
from promoflow.sources.tables import FormTables
from promoflow.storage import new_folder, written_table
from promoflow.streaming.store import FormStore

DEFAULT_SCOPE = ("am_keyaccounts", "am_north_01")
FORM_ORDER = ("source_file", "file_id", "line_idx", "apply_month")


def _pipeline(spark: SparkSession, tables_dir: str, **kwargs) -> FormPipeline:
    return FormPipeline.from_dir(spark, tables_dir, **kwargs)


# ---- deliveries and inputs --------------------------------------------------------------
def form_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery in force per form, its reference date and the superseded deliveries."""
    return forms.latest_revisions(FormTables.read(spark, tables_dir).form_files)


def submitter_scope(spark: SparkSession, tables_dir: str, submitters: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """Current files of the listed submitters only; the filter reaches the scan."""
    p = _pipeline(spark, tables_dir, submitters=submitters)
    return p.files.select("submitter", "source_file", "file_id")


def customer_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer master keyed by normalised code, first row per code."""
    return customers.load_customer_dim(spark, FormTables.read(spark, tables_dir).customer_dim)


def late_form_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries received more than a week after their last save."""
    return forms.late_arrivals(FormTables.read(spark, tables_dir).form_files)


def grid_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape-rule report over all deliveries, as written; the job leaves out quarantined files."""
    t = FormTables.read(spark, tables_dir)
    return written_table(grid.grid_validation(t.sheet_rows, t.form_files), "grid-validation")


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forms that yield no usable line, with the first reason."""
    return _pipeline(spark, tables_dir).rejected_files


# ---- layout discovery -------------------------------------------------------------------
def sheet_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).sheets


def header_row_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).headers.select("file_id", "header_row", "score")


def header_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).header_cells


def header_recognize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).label_scores.select("label", "recognised", "best_score")


def header_two_row_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).merged_headers.select("file_id", "col_idx", "merged", "used_lower")


def body_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, tables_dir)
    counts = p.canonical.groupBy("file_id").agg(F.count(F.lit(1)).alias("body_rows"))
    return p.layouts.join(counts, "file_id", "left").select(
        "file_id", "header_row", "two_row", "body_start", F.coalesce("body_rows", F.lit(0)).cast("long").alias("body_rows")
    )


def column_map_exclude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).exclusions


def column_map_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).exact_map


def column_map_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).fuzzy_map


def column_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["file_id", "body_start", "two_row", *[f"{f}_col" for f in FIELDS], "wbw_col"]
    return _pipeline(spark, tables_dir).layouts.select(*cols)


def wbw_column_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).wbw_columns


def canonical_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["file_id", "submitter", "source_file", "line_idx", *FIELDS[:3], "model_is_text", *FIELDS[3:], "wbw_model"]
    return _pipeline(spark, tables_dir).canonical.select(*cols)


def row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).canonical.select("file_id", "line_idx", "submitter", "source_file", "sheet_row")


def header_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header labels seen on forms and the field (or 'wbw' / 'unmapped') each was mapped to."""
    p = _pipeline(spark, tables_dir)
    kept = p.kept_claims.select("file_id", "col_idx", F.col("field").alias("_field"))
    wbw = p.wbw_columns.select("file_id", "col_idx", F.lit("wbw").alias("_wbw"))
    cols = p.merged_headers.join(p.layouts.select("file_id"), "file_id", "left_semi")
    cols = cols.join(kept, ["file_id", "col_idx"], "left").join(wbw, ["file_id", "col_idx"], "left")
    target = F.coalesce("_field", "_wbw", F.lit("unmapped"))
    return cols.groupBy(F.col("display").alias("label"), target.alias("target")).agg(
        F.countDistinct("file_id").alias("files"), F.count(F.lit(1)).alias("columns")
    )


def missing_fields_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, tables_dir)
    missing = F.filter(
        F.array(*[F.when(F.col(f"{f}_col").isNull(), F.lit(f)) for f in FIELDS]), lambda x: x.isNotNull()
    )
    out = p.layouts.select("file_id", "submitter", "source_file", missing.alias("missing_fields"))
    return out.withColumn("n_missing", F.size("missing_fields")).where(F.col("n_missing") > 0)


# ---- value repair -----------------------------------------------------------------------
def empty_column_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["file_id", "line_idx", *FIELDS[:3], "model_is_text", *FIELDS[3:]]
    return _pipeline(spark, tables_dir).defaulted.select(*cols)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).lines


def _undated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).undated_lines


def support_type_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _undated_lines(spark, tables_dir).select("file_id", "line_idx", "support_type")


def customer_code_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, tables_dir)
    return p.defaulted.select("file_id", "line_idx", repair.standardize_code(F.col("customer_code"), p.rules).alias("customer_code"))


def customer_code_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, tables_dir)
    texts = p.canonical.select(F.explode(F.array("customer_code", "customer_name")).alias("text"))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    like = repair.code_like(F.col("text"), p.rules)
    return texts.select("text", like.alias("code_like"), (~like).alias("name_like"))


def customer_swap_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _undated_lines(spark, tables_dir).select("file_id", "line_idx", "customer_code", "customer_name", "swapped")


def amount_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _undated_lines(spark, tables_dir).select("file_id", "line_idx", "unit_support")


def quantity_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _undated_lines(spark, tables_dir).select("file_id", "line_idx", "qty")


def wbw_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _undated_lines(spark, tables_dir).select("file_id", "line_idx", "wbw_model", "is_wbw")


def wbw_promo_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _undated_lines(spark, tables_dir).select("file_id", "line_idx", "promo_text")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).rejected_lines


def repaired_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).repaired.select(*repair.REPAIRED_COLUMNS)


# ---- dates --------------------------------------------------------------------------------
def _by_role(lines: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per line and role, taking ``<role>_<suffix>`` columns as ``name``."""
    roles = [
        F.struct(F.lit(r).alias("role"), *[F.col(f"{r}_{suffix}").alias(name) for name, suffix in fields.items()])
        for r in repair.DATE_ROLES
    ]
    return lines.select("file_id", "line_idx", F.inline(F.array(*roles)))


def date_named_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _by_role(_lines(spark, tables_dir), {"status": "status", "named_date": "named"})
    return rows.withColumn("named_date", F.when(F.col("status") == "named", F.col("named_date")))


def date_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _by_role(_lines(spark, tables_dir), {"status": "status", "candidates": "cands"})
    return rows.where(F.col("status") == "other").select("file_id", "line_idx", "role", "candidates")


def date_ambiguous(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _by_role(
        _lines(spark, tables_dir),
        {"amb": "amb", "day_first": "day_first", "month_first": "month_first", "kept": "kept"},
    )
    return rows.where(F.col("amb")).drop("amb")


def date_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _by_role(_lines(spark, tables_dir), {"readings": "fb"})
    return rows.where(F.col("readings").isNotNull())


def start_date_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("file_id", "line_idx", "start_date", F.coalesce("clamped", F.lit(False)).alias("clamped"))


def end_date_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("file_id", "line_idx", "end_date")


def date_repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each date of the kept lines was settled, counted per submitter and role."""
    lines = _pipeline(spark, tables_dir).repaired
    outcomes = F.array(
        F.struct(F.lit("start").alias("role"), repair.date_outcome("start").alias("outcome")),
        F.struct(F.lit("end").alias("role"), repair.date_outcome("end").alias("outcome")),
    )
    rows = lines.select("submitter", F.inline(outcomes))
    return rows.groupBy("submitter", "role", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def upload_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _pipeline(spark, tables_dir).combined
    return c.select("file_id", "line_idx", "apply_month", enrich.settle_month(F.col("end_date")).alias("settle_month"))


# ---- grouping and phasing -----------------------------------------------------------------
GROUPED_COLUMNS = (
    "file_id", "submitter", "source_file", "line_idx", "customer_name", "customer_code", "model_code",
    "model_is_text", "start_date", "end_date", "unit_support", "promo_text", "is_wbw", "support_type",
    "qty", "expected_cost", "wbw_model", "merged_lines",
)


def group_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).grouped.select(*GROUPED_COLUMNS)


def _months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).monthly


def month_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _months(spark, tables_dir).where(F.col("expand_error") == "")
    return m.select("file_id", "line_idx", "apply_month", "position", "days", "n_months")


def _branch(spark: SparkSession, tables_dir: str, branch: str) -> DataFrame:
    m = _months(spark, tables_dir).where((F.col("expand_error") == "") & (F.col("branch") == branch))
    return m.select("file_id", "line_idx", "apply_month", "qty")


def allocate_small(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _branch(spark, tables_dir, "small")


def allocate_round_robin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _branch(spark, tables_dir, "round_robin")


def allocate_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _branch(spark, tables_dir, "proportional")


def unexpandable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _months(spark, tables_dir).where(F.col("expand_error") != "")
    return m.select("file_id", "line_idx", "apply_month", "qty", "expand_error")


def monthly_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _months(spark, tables_dir).select("file_id", "line_idx", "apply_month", "days", "qty", "expand_error")


def allocation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _months(spark, tables_dir)
    per_line = m.groupBy("file_id", "line_idx").agg(
        F.first("grouped_qty").alias("qty"),
        F.sum("qty").cast("long").alias("allocated"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max(F.col("expand_error") != "").alias("_na"),
    )
    out = per_line.where(~F.col("_na") & (F.col("allocated") != F.col("qty")))
    return out.select("file_id", "line_idx", "qty", "allocated", (F.col("allocated") - F.col("qty")).alias("drift"), "months")


def source_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = order_rows(_months(spark, tables_dir))
    return o.select("submitter", "file_id", "line_idx", "apply_month", "row_in_file", "row_in_submitter")


def form_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _months(spark, tables_dir)
    return m.groupBy("submitter", "file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty").cast("long").alias("units")
    )


def merged_line_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped lines whose merged lines disagree on support type or typed cost."""
    p = _pipeline(spark, tables_dir)
    keys = ["file_id", *p.rules.group_keys]
    first_support = F.min(F.when(F.col("support_type").isNotNull(), F.struct("line_idx", "support_type")))
    g = p.repaired.groupBy(*keys).agg(
        F.min("line_idx").alias("line_idx"),
        F.count(F.lit(1)).alias("merged_lines"),
        F.array_sort(F.collect_set("support_type")).alias("support_types"),
        F.countDistinct("expected_cost").alias("_costs"),
        first_support["support_type"].alias("kept_support"),
    )
    conflict = (F.col("merged_lines") > 1) & ((F.size("support_types") > 1) | (F.col("_costs") > 1))
    return g.where(conflict).select("file_id", "line_idx", "support_types", "kept_support", "merged_lines")


# ---- enrichment and classification --------------------------------------------------------
def _grouped(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Rules]:
    p = _pipeline(spark, tables_dir)
    return p.grouped, p.rules


def budget_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    models = g.select("model_code").distinct()
    return models.select("model_code", budget_of(F.col("model_code"), rules).alias("budget"))


def product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    models = g.select("model_code").distinct()
    return models.select("model_code", product_type_of(F.col("model_code"), rules).alias("product_type"))


def reason_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    code, program = reason_of(F.col("support_type"), rules)
    return g.select("support_type").distinct().select("support_type", code.alias("reason_code"), program.alias("program_type"))


def model_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    pairs = g.select("model_code", "model_is_text").distinct()
    return pairs.select("model_code", "model_is_text", segment_of(F.col("model_code"), F.col("model_is_text"), rules).alias("segment"))


def blank_to_na(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, _ = _grouped(spark, tables_dir)
    return g.select(
        "file_id",
        "line_idx",
        *[na_if_blank(F.col(c)).alias(c) for c in ("customer_name", "support_type", "promo_text")],
    )


def promo_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    return g.select("file_id", "line_idx", remove_stop_words(na_if_blank(F.col("promo_text")), rules).alias("promo_clean"))


def promotion_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    budget = budget_of(F.col("model_code"), rules)
    segment = segment_of(F.col("model_code"), F.col("model_is_text"), rules)
    name = name_of(
        F.col("customer_name"), F.col("support_type"), F.col("promo_text"), budget, segment,
        F.col("start_date"), F.col("end_date"), rules,
    )
    return g.select("file_id", "line_idx", name.alias("promotion_name"))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    texts = g.where(F.col("promo_text").isNotNull()).select("promo_text").distinct()
    return texts.select("promo_text", title_of(F.col("promo_text"), rules).alias("title"))


def customer_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _pipeline(spark, tables_dir).combined_full
    return c.select("file_id", "line_idx", "apply_month", "customer_type", "requestor", "currency", "matched")


def expected_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _pipeline(spark, tables_dir).combined_full
    return c.select("file_id", "line_idx", "apply_month", "expected_cost", cost_cents(F.col("expected_cost")).alias("cost_cents"))


def row_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).combined.select("file_id", "line_idx", "apply_month", "validation_errors")


def review_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).upload.select(
        "file_id", "line_idx", "apply_month", "needs_review", "upload_needs_review"
    )


def upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).upload.select(
        "file_id", "line_idx", "apply_month", "submitter", *enrich.UPLOAD_COLUMNS
    )


def customer_dim_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form customer codes missing from the master, with the master code they nearly match."""
    p = _pipeline(spark, tables_dir)
    dim = p.customer_dim.select("customer_code")
    misses = p.grouped.join(dim, "customer_code", "left_anti")
    per_code = misses.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_id").alias("forms"),
        F.sum("qty").cast("long").alias("units"),
    )
    near = dim.select(F.col("customer_code").alias("near_code"))
    return per_code.join(near, F.upper(strip(F.col("customer_code"))) == F.col("near_code"), "left").select(
        "customer_code", "lines", "forms", "units", "near_code"
    )


# ---- the whole job and its reports --------------------------------------------------------
def promotion_month_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole job into the shared work folder and returns the combined table as written."""
    out = new_folder(spark, "promotion_month_tables")
    run_job(spark, tables_dir, out)
    return read_combined(spark, os.path.join(out, "combined"))


def combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).combined


def run_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    submitters: Sequence[str] | None = None,
    rules: Rules | None = None,
) -> None:
    """The whole job: writes combined, upload, quarantined files, rejected files, rejected lines and
    reconciliation tables under ``out_dir``, each partitioned by submitter, replacing only submitters in scope."""
    p = _pipeline(spark, tables_dir, submitters=submitters, rules=rules)
    combined_path = os.path.join(out_dir, "combined")
    outputs.write_by_submitter(p.combined, combined_path, submitters)
    written = read_combined(spark, combined_path)
    if submitters is not None:
        written = written.where(F.col("submitter").isin(list(submitters)))
    export_upload(enrich.upload_rows(written), os.path.join(out_dir, "upload"), submitters)
    outputs.write_by_submitter(p.quarantined_files, os.path.join(out_dir, "quarantined_files"), submitters)
    outputs.write_by_submitter(p.rejected_files, os.path.join(out_dir, "rejected_files"), submitters)
    outputs.write_by_submitter(p.rejected_lines, os.path.join(out_dir, "rejected_lines"), submitters)
    outputs.write_by_submitter(reconciliation(p), os.path.join(out_dir, "reconciliation"), submitters)


def export_upload(rows: DataFrame, path: str, scope: Sequence[str] | None) -> None:
    """Delimited upload files with one header row, one folder per submitter, in form order."""
    data = rows.select("submitter", *FORM_ORDER, *enrich.UPLOAD_COLUMNS)
    outputs.write_by_submitter(data, path, scope, fmt="csv", order=FORM_ORDER, options=outputs.CSV_OPTIONS)


def read_combined(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*enrich.COMBINED_COLUMNS)


def combined_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the combined table (twice, to show the rerun leaves the same rows) and reports it."""
    out = new_folder(spark, "combined_table_write")
    rows = written_table(_pipeline(spark, tables_dir).combined, "combined-rows")
    for _ in range(2):
        outputs.write_by_submitter(rows, out, None)
    back = read_combined(spark, out)
    return back.groupBy("submitter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("qty").cast("long").alias("units"),
        F.sum(to_cents(F.col("expected_cost"))).cast("long").alias("cost_cents"),
    )


def upload_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the upload rows as CSV by submitter and reads them back with their positions."""
    out = new_folder(spark, "upload_export")
    p = _pipeline(spark, tables_dir)
    export_upload(p.upload, out, None)
    return outputs.read_csv_in_order(spark, out, enrich.UPLOAD_COLUMNS)


def reconciliation(p: FormPipeline) -> DataFrame:
    """Per file with a layout: lines, rejects, groups and units through each stage, and repairs."""
    body = p.undated_lines.where(~F.col("blank_line"))
    per_line = body.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("body_lines"),
        F.sum(F.col("kept").cast("int")).alias("kept"),
        F.sum((~F.col("kept")).cast("int")).alias("rejected"),
        F.sum(F.when(F.col("kept"), F.col("qty"))).alias("units_kept"),
        F.sum((F.col("kept") & F.col("swapped")).cast("int")).alias("swaps"),
        F.sum((F.col("kept") & F.col("is_wbw")).cast("int")).alias("wbw_lines"),
        F.sum(
            (F.col("kept") & (F.col("support_type") == "A SOA") & ~F.coalesce(F.col("support_type_in") == "A SOA", F.lit(False))).cast("int")
        ).alias("support_defaulted"),
    )
    grouped = p.grouped.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("grouped"), F.sum("qty").alias("units_grouped")
    )
    monthly = p.monthly.groupBy("file_id").agg(
        F.sum("qty").alias("units_allocated"),
        F.countDistinct(F.when(F.col("expand_error") != "", F.col("line_idx"))).alias("unexpandable"),
    )
    out = p.layouts.select("file_id", "submitter", "source_file")
    out = out.join(per_line, "file_id", "left").join(grouped, "file_id", "left").join(monthly, "file_id", "left")
    counts = ["body_lines", "kept", "rejected", "grouped", "units_kept", "units_grouped", "units_allocated", "swaps", "wbw_lines", "support_defaulted", "unexpandable"]
    return out.select("file_id", "submitter", "source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(_pipeline(spark, tables_dir))


def _combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pipeline(spark, tables_dir).combined


def spend_by_budget_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, spend in cents and lines per budget division and month (the headline figure)."""
    return analytics.spend_by(_combined(spark, tables_dir), ["budget", "apply_month"]).select(
        "budget", "apply_month", "units", "cost_cents", "lines"
    )


def spend_by_customer_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _combined(spark, tables_dir)
    return c.groupBy("customer_code", "currency", "apply_month").agg(
        F.sum("qty").cast("long").alias("units"),
        F.sum(to_cents(F.col("expected_cost"))).cast("long").alias("cost_cents"),
        F.countDistinct("file_id").alias("forms"),
    )


def spend_by_submitter_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.submitter_month_spend(_combined(spark, tables_dir))


def validation_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _combined(spark, tables_dir).where(F.col("validation_errors") != "")
    msgs = c.select("submitter", "file_id", "line_idx", F.explode(F.split("validation_errors", ", ")).alias("message"))
    return msgs.groupBy("submitter", "message").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_id", "line_idx").alias("lines")
    )


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped lines needing attention, with their problems, months and first output position."""
    p = _pipeline(spark, tables_dir)
    c = p.combined
    pos = order_rows(p.monthly).select("file_id", "line_idx", "apply_month", "row_in_submitter")
    rows = c.join(pos, ["file_id", "line_idx", "apply_month"])
    issue = F.col("needs_review") | (F.col("validation_errors") != "")
    per_line = rows.groupBy("submitter", "source_file", "file_id", "line_idx").agg(
        F.max(issue).alias("_issue"),
        F.first("customer_code").alias("customer_code"),
        F.first("promotion_name").alias("promotion_name"),
        F.first("validation_errors").alias("errors"),
        F.array_sort(F.collect_list("apply_month")).alias("months"),
        F.sum("qty").cast("long").alias("units"),
        F.min("row_in_submitter").alias("row_in_submitter"),
    )
    return per_line.where(F.col("_issue")).drop("_issue").orderBy("submitter", "row_in_submitter")


def top_models_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_models(_combined(spark, tables_dir), 10)


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_customers(_combined(spark, tables_dir))


def unit_support_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, rules = _grouped(spark, tables_dir)
    return analytics.unit_support_quantiles(g.withColumn("budget", budget_of(F.col("model_code"), rules)))


def customer_code_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.code_clusters(_pipeline(spark, tables_dir).repaired)


def form_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery processed as if in force (its own receipt date), with units and change."""
    t = FormTables.read(spark, tables_dir)
    p = FormPipeline(spark, t, files=forms.all_deliveries(t.form_files))
    units = p.repaired.groupBy("file_id").agg(F.sum("qty").cast("long").alias("units"))
    ranked = forms.delivery_ranks(t.form_files).join(units, "file_id", "left")
    ranked = ranked.withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
    w = Window.partitionBy("submitter", "source_file").orderBy("revision")
    return ranked.select(
        "file_id", "submitter", "source_file", "revision", "is_current", "units",
        (F.col("units") - F.lag("units").over(w)).alias("delta_units"),
    )


# ---- oversight ------------------------------------------------------------------------------
def _deliveries(spark: SparkSession, tables_dir: str) -> FormPipeline:
    """Every delivery worked out as if it were in force."""
    t = FormTables.read(spark, tables_dir)
    return FormPipeline(spark, t, files=forms.all_deliveries(t.form_files))


def double_funded_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which several lines fund the same model at the same customer."""
    return funding.double_funded_periods(_pipeline(spark, tables_dir).grouped)


def miscoded_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose customer code is missing or is not the one that usually goes with the name."""
    return funding.miscoded_customers(_pipeline(spark, tables_dir).repaired)


def plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spend plan per budget and month as it stood at each month's end."""
    p = _deliveries(spark, tables_dir)
    return history.plan_history(p.combined, p.tables.form_files)


def upload_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and cents to correct in the upload after forms were resent, as written."""
    t = FormTables.read(spark, tables_dir)
    sides = written_table(history.last_two_deliveries(t.form_files), "last-two-deliveries")
    p = FormPipeline(spark, t, files=forms.all_deliveries(sides))
    return outputs.written_by_submitter(history.upload_corrections(p.combined, sides), "upload-corrections")


def line_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every form line, as written to the audit log."""
    p = _pipeline(spark, tables_dir)
    return outputs.written_by_submitter(history.line_audit(p.canonical, p.lines, p.rules.group_keys), "line-audit")


def header_field_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields proposed for header labels that the synonym lists leave unmapped."""
    p = _pipeline(spark, tables_dir)
    column = ["file_id", "col_idx"]
    used = p.kept_claims.select(*column).union(p.wbw_columns.select(*column)).distinct().withColumn("mapped", F.lit(True))
    headers = p.merged_headers.join(p.exact_map, column, "left").join(used, column, "left")
    return header_fields.propose_fields(headers.select("file_id", F.col("merged").alias("label"), "field", F.coalesce("mapped", F.lit(False)).alias("mapped")))


# ---- persistent table under resends ---------------------------------------------------------
def apply_by_receipt_month(store: FormStore, form_files: DataFrame) -> None:
    """Apply deliveries to ``store`` one calendar month of ``received_at`` at a time, in order.

    The form job runs once over all deliveries, each as of its own receipt date; the months then
    take their finished rows. Only the list of months reaches the driver.
    """
    finished = store.prepare(form_files)
    month = F.date_format("received_at", "yyyyMM")
    months = sorted(r[0] for r in form_files.select(month.alias("m")).distinct().collect() if r[0] is not None)
    latest = store.latest()
    start = 0 if latest is None else latest + 1
    for n, m in enumerate(months):
        store.apply(form_files.where(month == F.lit(m)), start + n, finished)


def resubmission_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent forms applied month by month to a persistent table; summary of the final state."""
    t = FormTables.read(spark, tables_dir)
    store = FormStore(spark, new_folder(spark, "resubmission_upsert"), t)
    apply_by_receipt_month(store, t.form_files)
    return store.summary()
