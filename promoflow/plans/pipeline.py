"""The whole form job as one lazily planned chain of DataFrames.

``FormPipeline`` names every stage of the job as a property. Reading a stage up to the layouts, or
the repaired lines, runs Spark jobs that write it once; later stages are lazy. Each is built once per pipeline object, so a query that needs the
combined table and the rejects shares the same plan fragments (and Spark reuses the shuffles).

Stages, in data order::

    files ─ head rows ─ sheets ─ headers ─ header cells ─ label scores ─ merged headers
          ─ field claims ─ settled claims ─ layouts
    files ─ body rows (+ layouts) ─ canonical lines ─ defaults ─ repaired lines
          ─ grouped lines ─ monthly lines ─ combined table ─ upload rows

Header discovery reads only each sheet's first rows (the filter reaches the Parquet scan). The
per-file tables it produces are small and are written once, which keeps every later plan a
short chain. The body rows are shuffled once by ``file_id``; defaults and grouping key on the
file and reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoflow.operators import enrich, grid, layout, phasing, repair
from promoflow.operators.joins import broadcast_if_small
from promoflow.rules import Rules
from promoflow.sources import customers, forms
from promoflow.sources.tables import FormTables
from promoflow.storage import written_table


class FormPipeline:
    """Stages of one run over ``tables``.

    ``files`` overrides which deliveries are processed (default: the delivery in force of every
    form); it needs ``file_id, submitter, source_file, as_of``. ``submitters`` limits the run to
    the listed folder owners.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: FormTables,
        rules: Rules | None = None,
        submitters: Sequence[str] | None = None,
        files: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        # Spark 4.1 reports a union of hash-partitioned inputs as hash-partitioned although the
        # same key can sit in two of its partitions; aggregations above such a union would then
        # skip their shuffle and return one row per partition. Keep the planner conservative.
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")
        self.tables = tables
        self.rules = rules or Rules()
        self.submitters = list(submitters) if submitters is not None else None
        self._files = files

    @staticmethod
    def from_dir(spark: SparkSession, tables_dir: str, **kwargs) -> FormPipeline:
        return FormPipeline(spark, FormTables.read(spark, tables_dir), **kwargs)

    # ---- inputs -------------------------------------------------------------------------
    @cached_property
    def form_files(self) -> DataFrame:
        return forms.scope_submitters(self.tables.form_files, self.submitters)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """The grid, pruned at the scan to the submitters of this run."""
        return forms.scope_submitters(self.tables.sheet_rows, self.submitters)

    @cached_property
    def files(self) -> DataFrame:
        """Deliveries processed by this run (file_id, submitter, source_file, as_of, received_at)."""
        if self._files is not None:
            return forms.scope_submitters(self._files, self.submitters)
        return forms.current_files(self.form_files)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return customers.load_customer_dim(self.spark, self.tables.customer_dim)

    # ---- grid checks ---------------------------------------------------------------------
    def _cut(self, df: DataFrame) -> DataFrame:
        """Write a stage that many later ones read, in the shared work folder.

        Each later plan then stays a short chain, reads only the columns it needs and knows the
        stage's real size when it chooses its joins.
        """
        return written_table(df, "form-stage")

    def _processed(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` that belong to the processed deliveries (copies included)."""
        return rows.join(broadcast_if_small(self.files.select("file_id")), "file_id", "left_semi")

    @cached_property
    def grid_checks(self) -> DataFrame:
        return grid.grid_checks(grid.row_stats(self._processed(grid.row_figures(self.sheet_rows))))

    @cached_property
    def quarantined(self) -> DataFrame:
        return grid.quarantined(self.grid_checks)

    @cached_property
    def quarantined_files(self) -> DataFrame:
        """Processed files that a broken shape rule keeps out of all later stages."""
        return self.files.select("file_id", "submitter", "source_file").join(self.quarantined, "file_id", "left_semi")

    # ---- layout -------------------------------------------------------------------------
    @cached_property
    def head(self) -> DataFrame:
        return layout.head_rows(self.sheet_rows, self.files, self.rules)

    @cached_property
    def sheets(self) -> DataFrame:
        chosen = layout.sheet_select(self._processed(self.sheet_rows), self.rules)
        return self._cut(chosen.join(self.quarantined, "file_id", "left_anti"))

    @cached_property
    def headers(self) -> DataFrame:
        """Per file: header row, score, and the cells of the header row and the row below."""
        return self._cut(layout.header_rows(self.head, self.sheets, self.rules))

    @cached_property
    def header_cells(self) -> DataFrame:
        return layout.header_cells(self.headers)

    @cached_property
    def label_scores(self) -> DataFrame:
        return layout.label_scores(self.header_cells, self.rules)

    @cached_property
    def merged_headers(self) -> DataFrame:
        return self._cut(layout.merge_header_rows(self.header_cells, self.label_scores, self.rules))

    @cached_property
    def exclusions(self) -> DataFrame:
        return layout.column_exclusions(self.merged_headers)

    @cached_property
    def claims(self) -> DataFrame:
        return layout.field_claims(self.merged_headers, self.rules)

    @cached_property
    def exact_map(self) -> DataFrame:
        return layout.column_map_exact(self.claims)

    @cached_property
    def fuzzy_map(self) -> DataFrame:
        return layout.column_map_fuzzy(self.claims)

    @cached_property
    def kept_claims(self) -> DataFrame:
        return layout.settle_claims(self.claims)

    @cached_property
    def wbw_columns(self) -> DataFrame:
        return layout.wbw_columns(self.merged_headers, self.kept_claims)

    @cached_property
    def layouts(self) -> DataFrame:
        lay = layout.layouts(self.headers, self.merged_headers, self.kept_claims, self.wbw_columns, self.files)
        return self._cut(lay)

    # ---- lines --------------------------------------------------------------------------
    @cached_property
    def body(self) -> DataFrame:
        return layout.body_rows(self.sheet_rows, self.layouts)

    @cached_property
    def canonical(self) -> DataFrame:
        return layout.canonical_lines(self.body)

    @cached_property
    def defaulted(self) -> DataFrame:
        return repair.empty_column_defaults(self.canonical)

    @cached_property
    def undated_lines(self) -> DataFrame:
        """Every canonical line with the ``kept`` flag and all repairs but those of its dates."""
        return self._cut(repair.repair_values(self.defaulted, self.rules))

    @cached_property
    def lines(self) -> DataFrame:
        """Every canonical line with all repairs and the ``kept`` flag.

        Dates are joined to the lines whenever they are read, so a reader pays only for what it takes.
        """
        return repair.resolve_dates(self.undated_lines)

    @cached_property
    def repaired(self) -> DataFrame:
        return self.lines.where(F.col("kept"))

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return self.undated_lines.where(~F.col("kept") & ~F.col("blank_line")).select(
            "file_id", "line_idx", "submitter", "source_file", "missing"
        )

    # ---- phasing and outputs ------------------------------------------------------------
    @cached_property
    def grouped(self) -> DataFrame:
        return phasing.group_similar_lines(self.repaired, self.rules)

    @cached_property
    def monthly(self) -> DataFrame:
        return phasing.monthly_lines(enrich.named_lines(self.grouped, self.rules))

    @cached_property
    def combined_full(self) -> DataFrame:
        """Combined rows with helper columns (matched, model_is_text, ...)."""
        return enrich.combined_table(self.monthly, self.customer_dim)

    @cached_property
    def combined(self) -> DataFrame:
        return self.combined_full.select(*enrich.COMBINED_COLUMNS)

    @cached_property
    def upload(self) -> DataFrame:
        return enrich.upload_rows(self.combined_full)

    @cached_property
    def rejected_files(self) -> DataFrame:
        """Every processed file without a kept line, with the first reason that applies.

        Quarantined files have no form sheet, as none is looked for in them.
        """
        f = self.files.select("file_id", "submitter", "source_file")
        checks = self.grid_checks.select("file_id", F.col("error_row").alias("_err"), F.lit(True).alias("_rows"))
        flags = [
            (self.sheets.select("file_id"), "_sheet"),
            (self.headers.select("file_id"), "_head"),
            (self.undated_lines.where(F.col("kept")).select("file_id").distinct(), "_kept"),
        ]
        out = f.join(checks, "file_id", "left")
        for df, name in flags:
            out = out.join(df.withColumn(name, F.lit(True)), "file_id", "left")
        reason = (
            F.when(F.col("_rows").isNull() | F.coalesce("_err", F.lit(False)), F.lit("unreadable"))
            .when(F.col("_sheet").isNull(), F.lit("no form sheet"))
            .when(F.col("_head").isNull(), F.lit("no header"))
            .when(F.col("_kept").isNull(), F.lit("no lines"))
        )
        return out.select("file_id", "submitter", "source_file", reason.alias("reason")).where(F.col("reason").isNotNull())
