"""Exact top-k search by inner product, with bounds from distances to pivots.

Vectors lie in blocks, ordered by their nearest pivot and cut into groups. Of each group the least and
greatest distance to every pivot are known beforehand. By the triangle inequality these bound a query's
distance to any vector of the group from below, and so their inner product from above. A group whose
bound is under the k-th best score so far is skipped for that query; the products with all others are
worked out for many queries at once. A query starts with the k-th best score in a sample of the vectors.
Each block of queries meets each block of candidates once, and the best of each meeting are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoflow.operators.joins import spread
from promoflow.storage import written_table

SCALE = 1024
LONGEST = 1 << 63
PIVOTS = 48
PIVOT_SAMPLE = 2000
BLOCK_NUMBERS = 1 << 22  # components in a block of candidates
GROUP, QUERY_BLOCK = 4096, 2048
MOST_SLOTS = 4096

def whole_numbers(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """floor(1024 * x) of every component as a double; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), dims))
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(vectors)), lengths), at] = flat
    return out


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other, farthest first."""
    if not len(sample):
        return sample
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(n, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def group_reach(table: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Per group of rows: the least and the greatest distance to each pivot, and the largest square of a length."""
    starts = np.arange(0, len(table), GROUP)
    return np.hstack([np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts), np.maximum.reduceat(norms, starts)[:, None]])


def highest_products(to_pivots: np.ndarray, norms: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """An upper bound of each query's inner products with the vectors of each group."""
    n = to_pivots.shape[1]
    least, greatest, longest = reach[:, :n], reach[:, n : 2 * n], reach[:, -1]
    apart = np.maximum(least - to_pivots[:, None], to_pivots[:, None] - greatest).max(axis=2, initial=0)
    both = norms[:, None] + longest
    # Room for rounding in the distances, which grows with the vectors' lengths.
    highest = (both - apart**2) / 2 + 1e-6 * both + 1
    return np.where(np.isnan(highest), np.inf, highest)  # squares beyond a double say nothing


def _blocks(rows: DataFrame, pivots: np.ndarray, dims: int, size: int, kind: type) -> DataFrame:
    def block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        table = distances(vectors, pivots)
        order = np.argsort(table.argmin(axis=1), kind="stable")
        ids, vectors, table = ids[order], vectors[order], table[order]
        columns = ids, vectors.astype(kind), group_reach(table, (vectors**2).sum(axis=1))
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "vectors", "reach"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                if held + part.num_rows > size and held:
                    yield block(np.concatenate(ids), np.concatenate(parts))
                    ids, parts, held = [], [], 0
                ids.append(part.column(0).to_numpy())
                parts.append(whole_numbers(part.column(1), dims))
                held += part.num_rows
        if held:
            yield block(np.concatenate(ids), np.concatenate(parts))

    return rows.mapInArrow(run, "ids binary, vectors binary, reach binary")


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers: as longs where they surely fit, else as Python's integers."""
    if len(query) * np.abs(vectors).max(initial=1) * np.abs(query).max(initial=1) >= LONGEST / 2:
        whole = [int(x) for x in query]
        return np.array([sum(int(x) * y for x, y in zip(v, whole, strict=True)) for v in vectors.tolist()], object)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all vectors, as floating-point numbers; -inf for a query's own id."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = queries @ vectors.T
    shared = np.flatnonzero(np.isin(ids, query_ids))
    scores[:, shared] = np.where(query_ids[:, None] == ids[shared], -np.inf, scores[:, shared])
    return scores


def first_scores(queries: np.ndarray, query_ids: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int, error: float) -> np.ndarray:
    """A score that each query's k-th best candidate reaches, as so many of the sample do."""
    if len(sample) < k:
        return np.full(len(queries), -np.inf)
    with np.errstate(invalid="ignore"):
        return np.partition(products(queries, query_ids, sample, sample_ids), -k, axis=1)[:, -k].astype(np.float64) - error


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, highest: np.ndarray, lowest: np.ndarray, k: int, error: float):
    """Places of query and candidate, and score, of each query's k best of one block that reach its ``lowest``.

    Equal scores go to the smaller id. ``highest`` bounds the scores of each query and group. ``error`` is
    the most by which a floating-point product may be wrong; at 0 the products are the scores.
    """
    lowest = lowest.copy()
    held, places, scores = (np.empty(0, np.int64) for _ in range(3))
    for group in np.argsort(-highest.max(axis=0), kind="stable"):
        asked = np.flatnonzero(~(highest[:, group] < lowest))
        if not len(asked):
            continue
        start = group * GROUP
        near = products(queries[asked], query_ids[asked], vectors[start : start + GROUP], ids[start : start + GROUP])
        row, column = np.nonzero(~(near < lowest[asked, None].astype(near.dtype)))
        other = query_ids[asked[row]] != ids[start + column]
        row, column = row[other], column[other]
        if error:
            exact = [inner_products(vectors[start + column[row == i]], queries[asked[i]]) for i in np.unique(row)]
            found = np.concatenate(exact) if exact else scores[:0]
        else:
            found = near[row, column].astype(np.int64)
        held, places, scores = np.concatenate([held, asked[row]]), np.concatenate([places, start + column]), np.concatenate([scores, found])
        ranks = np.unique(scores, return_inverse=True)[1] if scores.dtype == object else scores
        order = np.lexsort((ids[places], -ranks, held))
        rank = np.arange(len(order)) - np.searchsorted(held[order], held[order])
        last, order = order[rank == k - 1], order[rank < k]
        if error < np.inf:
            lowest[held[last]] = np.maximum(lowest[held[last]], scores[last].astype(np.float64) - error)
        held, places, scores = held[order], places[order], scores[order]
    return held, places, scores


def _longs(scores: np.ndarray) -> pa.Array:
    """Scores as longs. One below all longs is null, as better candidates may yet push it out."""
    if scores.dtype != object:
        return pa.array(scores.astype(np.int64))
    if max(scores, default=0) >= LONGEST:
        raise OverflowError("the inner product of two embeddings, scaled by 1024 each, does not fit a long")
    return pa.array([int(s) if s >= -LONGEST else None for s in scores], pa.int64())


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The k highest inner products of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); ``is_query`` tells its query
    rows. Each component x counts as floor(1024 * x). Candidates are all rows but those with the
    query's own vec_id; equal scores go to the smaller vec_id. Rows with a null vec_id or vector,
    or with a null or non-finite component, take no part; shorter vectors are filled with zeros.
    Of repeated rows each is a candidate, and a repeated query is answered once. With fewer than k
    candidates all are returned. Scores are exact; one that is returned but fits no long is an error.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    square = F.aggregate("x", F.lit(0.0), lambda total, v: total + F.pow(F.abs(v) * SCALE + 1, F.lit(2.0)))
    dims, longest = (n or 0 for n in rows.agg(F.max(F.size("x")), F.max(square)).first())
    # No sum of some of two vectors' products exceeds the larger square of their lengths. Whole numbers up
    # to 2^24 and 2^53 are exact in the two kinds; beyond, close candidates are worked out again exactly.
    kind = np.float32 if longest < 1 << 24 else np.float64
    error = 0.0 if longest < 1 << 53 else 1e-9 * longest
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vec_id", "x").toArrow().combine_chunks()
    sample_ids = drawn["vec_id"].to_numpy()
    sample = whole_numbers(drawn["x"].combine_chunks(), dims)
    chosen, sample = choose_pivots(sample, pivots), sample.astype(kind)

    candidates = _blocks(rows.select("vec_id", "x"), chosen, dims, max(1, BLOCK_NUMBERS // max(dims, 1)), kind)
    candidates = written_table(candidates.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    asked = rows.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "x")
    queries = _blocks(asked, chosen, dims, QUERY_BLOCK, kind).select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # Every query block goes to every candidate block, by an equal join on slots that hold a few each.
    slots = max(1, min(candidates.count(), MOST_SLOTS))
    dealt = spread(candidates.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots))), "slot")
    meetings = spread(queries.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)).cast("array<long>"))), "slot").join(dealt, "slot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, q_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                block, asked = (np.frombuffer(row[c], kind).reshape(-1, dims) for c in ("vectors", "q_vectors"))
                reach = np.frombuffer(row["reach"]).reshape(-1, 2 * len(chosen) + 1)
                wide = asked.astype(np.float64)
                highest = highest_products(distances(wide, chosen), (wide**2).sum(axis=1), reach)
                lowest = first_scores(asked, q_ids, sample, sample_ids, k, error)
                held, places, scores = best_of_block(asked, q_ids, block, ids, highest, lowest, k, error)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[held]), pa.array(ids[places]), _longs(scores)], ["query_id", "vec_id", "score"])

    best = meetings.drop("block", "slot").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    top = best.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    score = F.coalesce("score", F.raise_error(F.lit("an inner product is too low for a long")).cast("long"))
    return top.select("query_id", "rank", "vec_id", score.alias("score"))
