"""Whitening of embeddings with a weighted covariance over distinct vectors.

Equal vectors are grouped first. The covariance is fitted on the distinct ones, each weighted by one
or by its number of copies, and each distinct vector is whitened once. The results are then joined
back to all rows. Only sums over dimensions and one matrix of dimensions squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoflow.llm.hot_keys import join_by_key
from promoflow.llm.whole_vectors import matrix, whole_vectors
from promoflow.storage import written_table

SCALE = 256
LONGEST = 1 << 63
# Directions with less than this share of the variance hold nothing but rounding.
LEAST_SHARE = 1e-12


def covariance(distinct: DataFrame, mean: np.ndarray, total: int) -> np.ndarray:
    """Weighted covariance of the vectors ``x``, centred before they are multiplied."""
    dims = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dims, dims))
        for batch in batches:
            centred = matrix(batch.column(0), dims) - mean
            gram += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(dims), pa.int32()), "products": pa.array(list(gram), pa.list_(pa.float64()))})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for dimension, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[dimension] = sums.get(dimension, 0) + row.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(list(sums), pa.int32()), "products": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    schema = "dimension int, products array<double>"
    rows = distinct.select("x", "weight").mapInArrow(products, schema).repartition("dimension").mapInArrow(added, schema).collect()
    out = np.zeros((dims, dims))
    for dimension, row in rows:
        out[dimension] = row
    return out / max(total, 1)


def squared_deviations(vectors: np.ndarray, total: int, sums: list[int]) -> list[int | None]:
    """Exact sums of (total * x - sum)^2 over each vector; null where one fits no long."""
    most = total * int(np.abs(vectors).max(initial=0)) + max(map(abs, sums), default=0)
    kind = np.int64 if len(sums) * most**2 < LONGEST else object
    apart = vectors.astype(kind) * total - np.array(sums, kind)
    return [d if d < LONGEST else None for d in (apart * apart).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, components: int = 4, count_copies: bool = False) -> DataFrame:
    """The first principal components of each vector, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers), of which each component c
    counts as floor(256 * c). The fit takes each distinct vector once, or as often as it occurs if
    ``count_copies``. One row per input row and component, numbered from 1 by falling variance:

    - ``n``: total weight of the fit; ``deviation``: sum over dimensions of (n * x - sum)^2,
      null if it fits no long
    - ``whitened``: the centred vector along the component, over its standard deviation
    - ``explained``: the component's share of the variance
    - ``identity_error``: largest difference between the whitened vectors' covariance and identity

    Rows with a null vector, or with a null or non-finite component, are left out; a null vec_id is
    kept. Shorter vectors are filled up with zeros, and repeated rows come out as often as they
    came in. Directions without variance are no components, so an empty table, or one with a single
    distinct vector, gives no rows.
    """
    rows, dims = whole_vectors(vectors, SCALE)
    rows = rows.select("vec_id", "x")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight)
    distinct = written_table(distinct, "distinct-vectors")

    total, all_rows = (int(n or 0) for n in distinct.agg(F.sum("weight"), F.sum("copies")).first())
    terms = distinct.select("weight", F.posexplode("x").alias("dimension", "value"))
    by_dimension = terms.groupBy("dimension").agg(F.sum(F.col("weight").cast("decimal(19,0)") * F.col("value").cast("decimal(19,0)")).alias("s"))
    found = {r["dimension"]: int(r["s"]) for r in by_dimension.collect()}
    sums = [found.get(i, 0) for i in range(dims)]
    mean = np.array([s / total for s in sums] if total else sums, np.float64)

    values, directions = np.linalg.eigh(covariance(distinct, mean, total))
    largest = np.argsort(-values, kind="stable")[:components]
    largest = largest[values[largest] > LEAST_SHARE * values.sum()]
    explained = [float(values[i] / values.sum()) for i in largest]
    to_components = directions[:, largest] / np.sqrt(values[largest])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(0), dims)
            deviation = pa.array(squared_deviations(own, total, sums), pa.int64())
            whitened = pa.array(list((own - mean) @ to_components), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, deviation, whitened], ["x", "copies", "weight", "deviation", "whitened"])

    once = distinct.select("x", "copies", "weight").mapInArrow(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>")
    once = written_table(once, "whitened-vectors")

    def mean_of(value):
        return F.sum(F.col("weight") * value) / F.lit(total)

    axes = [F.col("whitened")[i] for i in range(len(largest))]
    pairs = [(i, j) for i in range(len(axes)) for j in range(i, len(axes))]
    moments = once.agg(F.lit(0), *[mean_of(a) for a in axes], *[mean_of(axes[i] * axes[j]) for i, j in pairs]).first()[1:]
    means, products = moments[: len(axes)], moments[len(axes) :]
    error = max((abs(p - means[i] * means[j] - (i == j)) for (i, j), p in zip(pairs, products, strict=True)), default=0.0)

    back = join_by_key(rows, once, "x", "copies", all_rows)
    flat = back.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return flat.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(total).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
