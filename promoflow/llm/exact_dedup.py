"""Exact deduplication of documents with keyed streaming state.

Every document's digest runs through a Structured Streaming aggregation whose state lives on disk
(RocksDB) and never expires. Per digest the state retains the stable identifier of the document
that stays, a locator of its content (file and row) and the number of copies. Digests that were
hit more than once are then checked on their full bytes. Only built-in DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoflow.operators.joins import broadcast_if_small
from promoflow.storage import new_folder, written_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own, which would otherwise reserve megabytes for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Stores stay open for a while after a run; all of an executor's share this much memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
}


def sha256_hex(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)


def file_locator() -> Column:
    """Where a row of a file-based table lies: its file and its row number in that file."""
    return F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))


class DigestState:
    """Disk-backed keyed state: digest -> (identifier, locator) of the row that stays, and copies.

    ``absorb`` can be called again with further documents: the state carries on from where it was.
    """

    def __init__(self, spark, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "digest-state")

    def absorb(self, keys: DataFrame) -> None:
        """Add rows of (doc_id, digest, locator) to the state."""
        keys.write.mode("append").parquet(f"{self.folder}/keys")
        before = {name: self.spark.conf.get(name, None) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            self.spark.conf.set(name, value)
        try:
            arriving = self.spark.readStream.schema(keys.schema).parquet(f"{self.folder}/keys")
            self._keepers(arriving).writeStream.format("noop").outputMode("update").option(
                "checkpointLocation", f"{self.folder}/state"
            ).trigger(availableNow=True).start().awaitTermination()
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)

    @staticmethod
    def _keepers(keys: DataFrame) -> DataFrame:
        return keys.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")), F.count(F.lit(1)))

    def keys(self) -> DataFrame:
        """All rows absorbed so far."""
        return self.spark.read.schema("doc_id long, digest string, locator string").parquet(f"{self.folder}/keys")

    def current(self) -> DataFrame:
        """One row per digest: digest, keep_id, keep_locator, group_size."""
        state = self.spark.read.format("statestore").load(f"{self.folder}/state")
        return state.select(
            "key.digest",
            F.col("value.max.doc_id").alias("keep_id"),
            F.col("value.max.locator").alias("keep_locator"),
            F.col("value.count").alias("group_size"),
        )


def exact_duplicates(docs: DataFrame, locator: Column | None = None, digest=sha256_hex) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns doc_id, keep_id,
    group_size, kept, digest, locator, keep_locator.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts the row with
    the largest doc_id stays, and of repeated rows with one doc_id exactly one, the last by
    locator. A null doc_id is smaller than any other. An empty table gives an empty result.
    ``locator`` must tell rows apart; by default it is the row's place in its source file.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    located = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(text).alias("digest"),
        (file_locator() if locator is None else locator).alias("locator"),
        text.alias("text"),
    )
    state = DigestState(docs.sparkSession)
    state.absorb(located.drop("text"))
    keepers = written_table(state.current(), "digest-keepers")
    groups = state.keys().join(keepers, "digest")

    clashes = digests_of_different_texts(located, keepers)
    if not clashes.isEmpty():
        groups = groups.join(clashes, "digest", "left_anti").unionByName(
            _grouped_by_text(located.join(broadcast_if_small(clashes), "digest", "left_semi"))
        )
    kept = F.col("locator").eqNullSafe(F.col("keep_locator")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return groups.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", "locator", "keep_locator")


def digests_of_different_texts(located: DataFrame, keepers: DataFrame) -> DataFrame:
    """Full-byte check of all hits: the digests under which more than one text was found.

    Copies collapse map-side, so a text with very many copies moves once per task.
    """
    hits = written_table(keepers.where("group_size > 1").select("digest"), "digest-hits")
    texts = located.join(broadcast_if_small(hits), "digest", "left_semi").groupBy("digest", "text").count()
    return written_table(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"), "digest-clashes")


def _grouped_by_text(located: DataFrame) -> DataFrame:
    keepers = located.groupBy("text").agg(F.max(F.struct("doc_id", "locator")).alias("k"), F.count(F.lit(1)).alias("group_size"))
    keepers = keepers.select("text", F.col("k.doc_id").alias("keep_id"), F.col("k.locator").alias("keep_locator"), "group_size")
    return located.join(keepers, "text").drop("text")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of a file-based ``docs`` table that stay, with all their columns."""
    decided = exact_duplicates(docs)
    dropped = written_table(decided.where("not kept").select(F.col("locator").alias("_dropped_at")), "dropped-copies")
    return docs.withColumn("_located_at", file_locator()).join(
        broadcast_if_small(dropped), F.col("_located_at") == F.col("_dropped_at"), "left_anti"
    ).drop("_located_at")
