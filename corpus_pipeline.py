"""From raw documents to packed training sequences, as a chain of stages.

Every stage takes the session, the documents that the stage before kept, and the folder of the
source tables. Its result is written as Parquet and read again as the next stage's documents, so a
lost executor repeats work of its own stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoflow.llm import exact_dedup, language_id, near_dedup, packing, quality, queries
from promoflow.llm.encoding import tokenizer_json
from promoflow.operators.joins import broadcast_if_small
from promoflow.storage import written_table

# Under this score, the scorers of all languages take the text for something else.
LEAST_LANGUAGE_SCORE = 0.4


def _without(docs: DataFrame, decided: DataFrame, rejected: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among the rejected ones; null ids stay."""
    out = written_table(decided.where(rejected).select(F.col("doc_id").alias("_rejected")).distinct(), "rejected")
    return docs.join(broadcast_if_small(out), F.col("doc_id") == F.col("_rejected"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and texts that no language's scorer accepts."""
    decided = language_id.identify(docs, language_id.train(docs))
    return _without(docs, decided, f"lang_pred = '{language_id.UNDETERMINED}' or score < {LEAST_LANGUAGE_SCORE}")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents drawn in proportion to their likeness to good examples."""
    return _without(docs, quality.resample(docs, queries.good_examples(spark, folder)), "not kept")


def no_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies (five-word shingles, 80 per cent)."""
    return _without(docs, near_dedup.near_duplicates(docs), "not kept")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the remaining documents' tokens in training sequences."""
    return packing.pack(packing.pieces(docs, tokenizer_json()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
