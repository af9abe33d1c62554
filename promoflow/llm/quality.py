"""Quality selection by importance resampling.

Two generative models of hashed byte n-grams are counted: one over target texts (good examples),
one over all texts. A document's weight is the ratio of its probabilities under both, tempered to the same
amount of evidence for every length. Documents are then drawn without replacement in proportion to
their weights by the Gumbel top-k method. Weights of good and bad texts lie so far apart that the
default share is in effect cut off at a fixed weight; chance decides more in smaller shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoflow.llm.text_bytes import text_bytes
from promoflow.operators.joins import broadcast_if_small
from promoflow.storage import written_table

NGRAM = 4
BUCKET_BITS = 16
# Every text weighs as if it had so many n-grams, so that small differences in style do not add up
# over a long text; short texts are drawn towards weight 1 by so many neutral n-grams.
EVIDENCE, NEUTRAL = 100, 64
# By default as many documents are drawn as have at least this log-ratio per n-gram.
LEAST_RATIO = -0.2
SEED = 20
# Values of one histogram step, and values few enough to be sorted on the driver.
STEPS, FEW = 1024, 5000


def ngram_buckets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and whether it ends within its text."""
    hashed = np.zeros(max(0, len(data) - NGRAM + 1), np.uint32)
    for i in range(NGRAM):
        hashed *= np.uint32(0x01000193)
        hashed += data[i : i + len(hashed)]
    hashed *= np.uint32(0x9E3779B1)
    hashed >>= np.uint32(32 - BUCKET_BITS)
    whole = np.ones(len(hashed), bool)
    for i in range(1, NGRAM):
        crossing = starts[1:-1] - i
        whole[crossing[(crossing >= 0) & (crossing < len(hashed))]] = False
    return hashed, whole


def log_ratios(marked: DataFrame) -> np.ndarray:
    """Per bucket, the log of its probability in target texts over that in all texts.

    ``marked`` has ``text`` and ``is_target``. Counts cover every text. Target counts are smoothed
    with the shares of all texts, so a rarely seen n-gram speaks neither for nor against a text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part, data, starts in text_bytes(batch, 0):
                buckets, whole = ngram_buckets(data, starts)
                target = np.repeat(part.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(starts))[: len(buckets)]
                counts[0] += np.bincount(buckets[whole], minlength=counts.shape[1])
                counts[1] += np.bincount(buckets[whole & target], minlength=counts.shape[1])
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen]) for c in counts)], ["bucket", "n_all", "n_target"])

    rows = marked.select(F.col("text").cast("string"), F.coalesce("is_target", F.lit(False)))
    counted = rows.mapInArrow(count, "bucket long, n_all long, n_target long")
    # At most one row per bucket reaches the driver.
    totals = counted.groupBy("bucket").agg(F.sum("n_all"), F.sum("n_target")).toPandas().to_numpy(np.int64)
    counts = np.zeros((1 << BUCKET_BITS, 2))
    counts[totals[:, 0]] = totals[:, 1:]
    share = (counts[:, 0] + 1) / (counts[:, 0] + 1).sum()
    target = (counts[:, 1] + len(share) * share) / (counts[:, 1].sum() + len(share))
    return np.log(target / share)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and log_weight of every document, over its whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, starts in text_bytes(batch, 1):
                buckets, whole = ngram_buckets(data, starts)
                sums = np.zeros(len(data) + 1)
                np.cumsum(np.where(whole, ratios[buckets], 0.0), out=sums[1 : len(buckets) + 1])
                sums[len(buckets) + 1 :] = sums[len(buckets)]
                ngrams = np.maximum(np.diff(starts) - (NGRAM - 1), 0)
                weights = pa.array(EVIDENCE * (sums[starts[1:]] - sums[starts[:-1]]) / (ngrams + NEUTRAL))
                yield pa.RecordBatch.from_arrays([part.column(0), weights], ["doc_id", "log_weight"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(score, "doc_id long, log_weight double")


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest number of a one-column table, found by ever finer histograms.

    Only bin counts, and at the end a few thousand values, reach the driver.
    """
    x = F.col(values.columns[0])
    low, high = values.agg(F.min(x), F.max(x)).first()
    while True:
        inside = values.where((x >= low) & (x <= high))
        width = (high - low) / STEPS
        if width <= 0 or low + width == low:
            return low
        step = F.least(F.floor((x - low) / width), F.lit(STEPS - 1))
        bins = inside.groupBy(step.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("low"), F.max(x).alias("high"))
        for b in sorted(bins.collect(), key=lambda b: -b["b"]):
            if k <= b["n"]:
                break
            k -= b["n"]
        low, high = b["low"], b["high"]
        if b["n"] <= FEW:
            few = values.where((x >= low) & (x <= high)).toPandas().iloc[:, 0]
            return float(few.sort_values(ascending=False).iloc[k - 1])


def resample(docs: DataFrame, targets: DataFrame, share: float | None = None, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, log_weight, gumbel_score, kept.

    ``docs`` has ``doc_id`` and ``text``, ``targets`` the ``doc_id`` of good examples among them;
    other columns are not read. ``share`` is the share of documents to draw; by default it is the
    share whose weight is at least that of LEAST_RATIO per n-gram. Null and empty texts and texts shorter
    than an n-gram weigh 1. Repeated rows get equal scores, and rows with the score of the last
    one drawn are all kept. Without targets every document weighs 1 and is kept.
    """
    good = targets.where("doc_id is not null").select("doc_id", F.lit(True).alias("is_target")).distinct()
    marked = docs.select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    noise = -F.log(-F.log(uniform))
    scores = written_table(
        log_weights(docs, log_ratios(marked)).withColumn("gumbel_score", F.col("log_weight") + noise), "importance"
    )
    total, accepted = scores.agg(F.count(F.lit(1)), F.sum((F.col("log_weight") >= EVIDENCE * LEAST_RATIO).cast("long"))).first()
    k = round(total * share if share is not None else accepted or 0)
    if k == 0:
        return scores.withColumn("kept", F.lit(False))
    return scores.withColumn("kept", F.col("gumbel_score") >= F.lit(kth_largest(scores.select("gumbel_score"), k)))
