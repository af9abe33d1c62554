"""Intermediate tables in the shared work folder, written once and read many times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from promoflow.session import work_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder path of its own below the shared work folder; nothing is created yet."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    Cuts the lineage (a lost executor replays from these files, not from the sources) and gives
    Catalyst the real size of the table for its join choices.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
