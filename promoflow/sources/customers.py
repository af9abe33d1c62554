"""The customer master: normalised key, first row per code wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoflow.functions.text import strip
from promoflow.sources.tables import CUSTOMER_DIM_SCHEMA


def load_customer_dim(spark: SparkSession, dim: DataFrame | None) -> DataFrame:
    """Unique-key lookup: code stripped and upper-cased, the smallest ``row_idx`` per code kept.

    Later spellings of a code lose even if their attributes differ. A missing master gives an
    empty table with the same schema, so enrichment still runs.
    """
    if dim is None:
        dim = spark.createDataFrame([], CUSTOMER_DIM_SCHEMA)
    code = F.upper(strip(F.col("customer_code")))
    first = F.min(F.struct("row_idx", "customer_type", "requestor", "currency"))
    return (
        dim.select(code.alias("customer_code"), "row_idx", "customer_type", "requestor", "currency")
        .where(F.col("customer_code").isNotNull() & (F.col("customer_code") != ""))
        .groupBy("customer_code")
        .agg(first.alias("r"))
        .select(
            "customer_code",
            F.col("r.row_idx").alias("row_idx"),
            F.col("r.customer_type").alias("customer_type"),
            F.col("r.requestor").alias("requestor"),
            F.col("r.currency").alias("currency"),
        )
    )
