"""The job's input tables and how to read them.

``sheet_rows`` holds every worksheet row of every delivered workbook (one row per grid row),
``form_files`` lists the deliveries and ``customer_dim`` is the hand-kept customer master. The
reader only names columns; Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL = T.StructType([T.StructField("text", T.StringType()), T.StructField("kind", T.StringType())])

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_idx", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL)),
        T.StructField("read_error", T.StringType()),
    ]
)

FORM_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
    ]
)

CUSTOMER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("row_idx", T.LongType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("requestor", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FormTables:
    """The three inputs of one run. ``customer_dim`` may be absent (None)."""

    sheet_rows: DataFrame
    form_files: DataFrame
    customer_dim: DataFrame | None

    @staticmethod
    def read(spark: SparkSession, tables_dir: str) -> FormTables:
        """Read ``<tables_dir>/{sheet_rows,form_files,customer_dim}.parquet``."""
        dim_path = os.path.join(tables_dir, "customer_dim.parquet")
        dim = spark.read.parquet(dim_path) if path_exists(spark, dim_path) else None
        return FormTables(
            sheet_rows=spark.read.parquet(os.path.join(tables_dir, "sheet_rows.parquet")),
            form_files=spark.read.parquet(os.path.join(tables_dir, "form_files.parquet")),
            customer_dim=dim,
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
