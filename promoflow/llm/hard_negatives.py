"""Hard negatives for contrastive training, found through summaries of vector segments.

For each segment of a vector its mean and its deviation from that mean are kept. The product of two
vectors' means, plus or minus the product of their deviations, bounds the segment's part of their
inner product. Pairs whose bounds cannot reach what is searched are dropped, the others are bounded
again on finer segments, and the rest get their exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoflow.llm.whole_vectors import matrix, whole_vectors
from promoflow.storage import written_table

SCALE = 256
SEGMENTS = (16, 4)  # components per segment, coarse to fine
# Numbers in a block of vectors, and pairs that a task looks at together.
BLOCK_NUMBERS, PAIRS = 1 << 21, 1 << 20
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per segment, the mean and the deviation, both scaled so that their products bound scores."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).astype(np.float64)
    segments = filled.reshape(len(vectors), -1, length)
    means = segments.mean(axis=2)
    apart = np.sqrt(((segments - means[:, :, None]) ** 2).sum(axis=2))
    room = 1e-6 * np.sqrt((filled**2).sum(axis=1, keepdims=True))  # for rounding
    return means * np.sqrt(length), apart + room


def products(one: np.ndarray, other: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of the listed pairs, as one matrix product if they are many."""
    if 20 * len(rows) > len(one) * len(other):
        return (one @ other.T)[rows, columns]
    return np.einsum("ij,ij->i", one[rows], other[columns])


def best_in_ranges(anchors: np.ndarray, others: np.ndarray, allowed, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """For each anchor and range of scores, the k highest-scoring others inside that range.

    ``low`` and ``high`` hold a column per range; ``allowed(part)`` is the matrix of pairs that may
    meet. Returns the anchors' places, the ranges' places, the others' places and the scores.
    """
    low = low.copy()
    levels = [summaries(anchors, n) for n in SEGMENTS]
    held, places, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, anchors.dtype)
    step = max(1, PAIRS // max(len(anchors), 1))
    for at in range(0, len(others), step):
        part = slice(at, at + step)
        rows, columns = allowed(part).nonzero()
        for length, (means, apart) in zip(SEGMENTS, levels, strict=True):
            part_means, part_apart = summaries(others[part], length)
            middle, spread = products(means, part_means, rows, columns), products(apart, part_apart, rows, columns)
            useful = np.zeros(len(rows), bool)
            for i in range(low.shape[1]):
                useful |= (middle + spread >= low[rows, i]) & (middle - spread <= high[rows, i])
            rows, columns = rows[useful], columns[useful]
        exact = products(anchors, others[part], rows, columns)
        inside = [(exact >= low[rows, i]) & (exact <= high[rows, i]) for i in range(low.shape[1])]
        held = np.concatenate([held, *[rows[ok] * low.shape[1] + i for i, ok in enumerate(inside)]])
        places = np.concatenate([places, *[columns[ok] + at for ok in inside]])
        scores = np.concatenate([scores, *[exact[ok] for ok in inside]])

        order = np.lexsort((ids[places], -scores, held))
        rank = np.arange(len(order)) - np.searchsorted(held[order], held[order])
        order, last = order[rank < k], order[rank == k - 1]
        low.flat[held[last]] = np.maximum(low.flat[held[last]], scores[last])  # the next ones must reach this
        held, places, scores = held[order], places[order], scores[order]
    return *np.divmod(held, low.shape[1]), places, scores


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, dims: int, largest: int) -> DataFrame:
    """anchor_id, range (place in the anchor's ``low`` and ``high``), vec_id, score: the k best of each block.

    Every block of anchors meets every block of rows; a block's size is bounded.
    """
    if dims * largest**2 > HIGHEST:
        raise OverflowError("inner products of these embeddings, scaled by 256 each, may fit no long")
    kind = np.float64 if dims * largest**2 < 1 << 53 else np.int64  # both are exact
    per_block = max(1, BLOCK_NUMBERS // max(dims, 1))

    def blocks(df: DataFrame) -> int:
        return df.count() // per_block + 1

    def dealt(df: DataFrame, key: str, own: str, own_blocks: int, met: str, met_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(own_blocks)).cast("int")
        return df.withColumn(own, block).withColumn(met, F.explode(F.sequence(F.lit(0), F.lit(met_blocks - 1))))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor_ids, ids = left["anchor_id"].to_numpy(), right["vec_id"].to_numpy()
        labels, own = right["label"].to_numpy(), left["anchor_label"].to_numpy()[:, None]

        def allowed(part: slice) -> np.ndarray:
            return ((own == labels[part]) == same_label) & (anchor_ids[:, None] != ids[part])

        found = anchor, place, other, score = [np.empty(0, np.int64)] * 4
        if len(left) and len(right):
            ranges = len(left["low"][0])
            low, high = (matrix(left[c], ranges).astype(kind) for c in ("low", "high"))
            vectors, others = (matrix(x, dims).astype(kind) for x in (left["anchor"], right["x"]))
            found = best_in_ranges(vectors, others, allowed, ids, low, high, k)
        anchor, place, other, score = found
        return pa.table({"anchor_id": anchor_ids[anchor], "range": place.astype(np.int32), "vec_id": ids[other], "score": score.astype(np.int64)})

    anchor_blocks, row_blocks = blocks(anchors), blocks(rows)
    left = dealt(anchors, "anchor_id", "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "vec_id", "row_block", row_blocks, "anchor_block", anchor_blocks)
    keys = ["anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "anchor_id long, range int, vec_id long, score long")


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label`` (a whole number);
    ``is_anchor`` tells the anchors. Scores are exact inner products of vectors whose components c
    count as floor(256 * c); higher ones come first, and equal ones by smaller vec_id. An anchor's
    positives are its best rows of the same label. The negatives of each positive are the best rows
    of other labels that score at most as high as it and at least ``least_percent`` per cent of it.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors are filled up with zeros. Of several rows with one vec_id, the one with the
    smallest label and vector counts. An anchor without positives, or a positive without negatives,
    gives no rows, and so does an empty table. Components too large for whole scores are an error.
    """
    rows, dims = whole_vectors(vectors.where("vec_id is not null and label is not null"), SCALE)
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), "x", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    rows = written_table(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one.alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    size = F.greatest(F.abs(F.array_max("x")), F.abs(F.array_min("x")))
    largest = rows.agg(F.max(size)).first()[0] or 0

    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("x").alias("anchor"))
    everything = anchors.withColumn("low", F.array(F.lit(LOWEST))).withColumn("high", F.array(F.lit(HIGHEST)))
    rows = rows.select("vec_id", "label", "x")
    best = _ranked(_search(everything, rows, True, positives, dims, largest), ["anchor_id"], positives)
    # One range of scores per positive; unused places hold empty ranges.
    ranges = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    ranges = written_table(ranges, "positives")

    def bounds(value, unused: int) -> Column:
        spare = F.array_repeat(F.lit(unused), F.lit(positives) - F.size("positives"))
        return F.concat(F.transform("positives", value), spare)

    least = F.lit(least_percent).cast("decimal(3,0)")
    low = bounds(lambda p: F.ceil(p["score"].cast("decimal(19,0)") * least / 100).cast("long"), HIGHEST)
    high = bounds(lambda p: p["score"], LOWEST)
    searched = anchors.join(ranges, "anchor_id").select("anchor_id", "anchor_label", "anchor", low.alias("low"), high.alias("high"))
    found = _ranked(_search(searched, rows, False, negatives, dims, largest), ["anchor_id", "range"], negatives)
    positive = F.col("positives")[F.col("range")]
    return found.join(ranges, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
