"""Incremental form ingest: deliveries stream in, each micro-batch updates the form store.

The inbox listing (``form_files`` rows, as Parquet files dropped into a folder) is read with
Structured Streaming's file source. Every micro-batch is handed to ``FormStore.apply`` under its
own batch id, so:

* progress is checkpointed: the stream's checkpoint records which listing files were read;
* a stop and restart resumes from the checkpoint; a batch that was running when the stream
  stopped is replayed with the same id and rewrites the same folders (exactly-once sink);
* deliveries may arrive in any order: a delivery older by ``received_at`` than the one in force
  never replaces it.

The grids (``sheet_rows``) and the customer master are read as static tables by each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from promoflow.rules import Rules
from promoflow.sources.tables import FORM_FILES_SCHEMA, FormTables
from promoflow.streaming.store import FormStore


def start_form_ingest(
    spark: SparkSession,
    inbox_listing: str,
    tables: FormTables,
    store_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    rules: Rules | None = None,
) -> StreamingQuery:
    """Start streaming ``inbox_listing`` into the form store at ``store_path``.

    ``available_now`` processes what is in the listing folder, in batches of
    ``files_per_batch`` listing files, then stops; otherwise the stream keeps polling.
    """
    store = FormStore(spark, store_path, tables, rules)
    listing = (
        spark.readStream.schema(FORM_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox_listing)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, int(batch_id))

    writer = listing.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName("form_ingest").start()


def form_store(spark: SparkSession, store_path: str, tables: FormTables, rules: Rules | None = None) -> FormStore:
    return FormStore(spark, store_path, tables, rules)
