"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents with equal shingle sets form one class. Classes that share a band of their MinHash
signatures are candidates. A candidate pair's signatures are compared batch by batch; a pair is
dropped as soon as the posterior probability that its similarity reaches the threshold falls under
the chosen miss probability. What is left is checked on the full shingle sets.

No bucket is expanded into all its pairs: first each class meets only the centre of its buckets,
so a large group of near copies costs about one comparison per member. Then the classes outside a
bucket's largest component are compared with the bucket's members in blocks, within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoflow.operators.components import connected_components
from promoflow.operators.joins import broadcast_if_small
from promoflow.storage import written_table

SIMILARITY = 80  # per cent
# A pair at the threshold shares none of the bands with a chance of 3 in a million.
BANDS, ROWS = 42, 6
HASHES = BANDS * ROWS
BATCH = 28
MISS_PROBABILITY = 1e-4
# Rounds with one centre per bucket go on while there are more pairs apart per member than this.
LINEAR_PAIRS = 2
# Rows sent to Python at once; a row may hold two whole texts.
BATCH_ROWS = 500
# Shingles of the sets that one task compares with others at once.
BLOCK_SHINGLES = 1 << 20

MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX, FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Keeps what Python workers hold of the texts small for the jobs that run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; fewer words make one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * FINISH)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature: the low 16 bits of the smallest product for each multiplier."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(high), 1024):
        np.minimum(smallest, np.multiply.outer(MULTIPLIERS, high[i : i + 1024]).min(axis=1), out=smallest)
    return smallest.astype(np.uint16)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_id (hash of the whole set) and signature; null if empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, signatures = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                shingles = shingle_hashes(words_of(text.as_py() or b""), size)
                counts.append(len(shingles))
                ids.append(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "signature"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_id long, signature binary")


def _bands(classes: DataFrame) -> DataFrame:
    """One row per class and band: set_id, n_shingles, bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
            buckets = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2]) * FINISH
            for i in range(ROWS):
                buckets = (buckets ^ values[:, :, i]) * MIX
                buckets ^= buckets >> np.uint64(31)
            ids, sizes = (np.repeat(batch.column(i).to_numpy(), BANDS) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes), pa.array(buckets.ravel().view(np.int64))], ["set_id", "n_shingles", "bucket"])

    return classes.select("set_id", "n_shingles", "signature").mapInArrow(run, "set_id long, n_shingles long, bucket long")


@lru_cache
def fewest_matches(threshold: float, miss_probability: float) -> list[int]:
    """After each batch, the fewest matching hashes with which a pair stays in play.

    With a uniform prior, the similarity's posterior after m matches in n hashes is a beta
    distribution, whose upper tail at the threshold is a binomial sum.
    """
    fewest = []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss_probability:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def _likely(pairs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) that sequential verification leaves, with their number of matches."""
    fewest = fewest_matches(similarity / 100, MISS_PROBABILITY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES) for c in (2, 3))
            alive, matches = np.arange(len(one)), np.zeros(len(one), np.int32)
            for i, least in enumerate(fewest):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[alive] += (one[alive, part] == other[alive, part]).sum(axis=1, dtype=np.int32)
                alive = alive[matches[alive] >= least]
            kept = pa.array(alive)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), batch.column(1).take(kept), pa.array(matches[alive])], ["a", "b", "matches"])

    signed = pairs
    for end in ("a", "b"):
        signed = signed.join(classes.select(F.col("set_id").alias(end), F.col("signature").alias(f"{end}_signature")), end)
    return signed.select("a", "b", "a_signature", "b_signature").mapInArrow(run, "a long, b long, matches int")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = written_table(classes.join(broadcast_if_small(ends), "set_id").select("set_id", "doc_id"), "wanted-texts")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = written_table(texts.join(broadcast_if_small(wanted), "doc_id").select("set_id", "text"), "candidate-texts")

    def shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = words_of(text)
        return set(zip(*(words[i:] for i in range(min(size, len(words)))), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = None, set()
        for batch in batches:
            similar = []
            for a, b, other in zip(batch.column(2).cast(pa.large_binary()), batch.column(3).cast(pa.large_binary()), batch.column(1), strict=True):
                if other != known:  # neighbouring rows often share this end
                    known, held = other, shingles(b.as_py())
                one = shingles(a.as_py())
                common = len(one & held)
                similar.append(100 * common >= similarity * (len(one) + len(held) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.select("a", "b")
    for end in ("a", "b"):
        both = both.join(texts.select(F.col("set_id").alias(end), F.col("text").alias(f"{end}_text")), end)
    return both.select("a", "b", "a_text", "b_text").mapInArrow(run, "src long, dst long")


def _same_size(one: str, other: str, similarity: int):
    """Sets whose sizes differ too much cannot be similar enough."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * similarity


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, with their components."""
    components = written_table(connected_components(links), "components")
    labelled = members.drop("component").join(components, members["set_id"] == components["node"], "left")
    labelled = labelled.select("bucket", "set_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return written_table(labelled.join(broadcast_if_small(mixed.select("bucket")), "bucket", "left_semi"), "open-members")


def _pairs_apart(members: DataFrame) -> float:
    """How many pairs of members share a bucket but no component."""
    counts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    apart = counts.groupBy("bucket").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return apart.agg(F.sum("pairs")).first()[0] or 0


def _with_centres(members: DataFrame, turn: int, similarity: int) -> DataFrame:
    """Each member with the centre of each of its buckets: a member drawn anew each turn."""
    drawn = F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "n_shingles", "component")
    centres = members.groupBy("bucket").agg(F.min(drawn).alias("centre"))
    met = members.join(centres, "bucket").where((F.col("component") != F.col("centre.component")) & _same_size("n_shingles", "centre.n_shingles", similarity))
    return met.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).distinct()


def _wanted_sets(set_ids: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """set_id, signature and shingles (sorted hashes) of the given classes, read once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [shingle_hashes(words_of(t.as_py()), size).tobytes() for t in batch.column(2).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shingles, pa.binary())], ["set_id", "signature", "shingles"])

    wanted = classes.join(broadcast_if_small(set_ids), "set_id", "left_semi").select("doc_id", "set_id", "signature")
    wanted = written_table(wanted, "wanted-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    both = texts.join(broadcast_if_small(wanted), "doc_id").select("set_id", "signature", "text")
    found = both.mapInArrow(run, "set_id long, signature binary, shingles binary")
    return written_table(found.dropDuplicates(["set_id"]), "candidate-sets")


def links_between(left: pa.Table, right: pa.Table, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of similar enough pairs, one for each left set and right component it belongs with.

    Signatures are compared batch by batch. If any pair is left, the left set is marked in the right
    sets' common vocabulary, which gives the sizes of all its intersections at once.
    """
    fewest = fewest_matches(similarity / 100, MISS_PROBABILITY)
    one, other = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, HASHES) for c in (left["a_signature"], right["signature"]))
    ids, components, sizes, apart = (right[c].to_numpy() for c in ("set_id", "component", "n_shingles", "outlier"))
    known, codes = np.unique(np.frombuffer(b"".join(right["shingles"].to_pylist()), np.uint64), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    sources, targets = [], []
    for i, (set_id, component, size, shingles) in enumerate(zip(*(left[f"a_{c}"].to_pylist() for c in ("set_id", "component", "n_shingles", "shingles")), strict=True)):
        alike = 100 * np.minimum(sizes, size) >= similarity * np.maximum(sizes, size)
        # Two outliers meet twice; one meeting is enough.
        alive = np.flatnonzero(alike & (components != component) & (~apart | (ids > set_id)))
        matches = np.zeros(len(alive), np.int32)
        for batch, least in enumerate(fewest):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (other[alive, part] == one[i, part]).sum(axis=1, dtype=np.int32)
            alive, matches = alive[matches >= least], matches[matches >= least]
        if len(alive):
            present = np.zeros(len(known), bool)
            present[np.flatnonzero(np.isin(known, np.frombuffer(shingles, np.uint64), assume_unique=True))] = True
            common = np.add.reduceat(present[codes], starts, dtype=np.int64)[alive]
            alive = alive[100 * common >= similarity * (size + sizes[alive] - common)]
            alive = alive[np.unique(components[alive], return_index=True)[1]]
            sources.append(np.full(len(alive), i))
            targets.append(alive)
    nothing = [np.empty(0, np.int64)]
    return np.concatenate(sources or nothing), np.concatenate(targets or nothing)


def _links_apart(members: DataFrame, classes: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links (a, b) between members that share a bucket but no component.

    Outliers, the members outside their bucket's largest component, meet all members in blocks of
    bounded size. Pairs exist only inside a task; it returns one link per outlier and component.
    """
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.floor(F.sum("shingles") / BLOCK_SHINGLES).alias("last_block"),
        F.floor((F.sum("shingles") - F.max_by("shingles", F.struct("n", "component"))) / BLOCK_SHINGLES).alias("last_outliers"),
    )
    sets = _wanted_sets(members.select("set_id").distinct(), classes, docs, size)
    placed = members.join(broadcast_if_small(written_table(largest, "main-components")), "bucket").join(sets, "set_id")
    placed = placed.withColumn("outlier", F.col("component") != F.col("main"))

    def block(last: str):
        return F.pmod(F.xxhash64("set_id"), F.col(last) + 1)

    def every(last: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(last)))

    columns = ["bucket", "set_id", "component", "n_shingles", "signature", "shingles"]
    asking = placed.where("outlier").withColumn("block", block("last_outliers")).select(*columns, "block", every("last_block").alias("met"))
    asking = asking.select(*[F.col(c).alias(f"a_{c}") for c in asking.columns])
    asked = placed.withColumn("met", block("last_block")).select(*columns, "outlier", "met", every("last_outliers").alias("block"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = links_between(left, right, similarity)
        return pa.table({"a": left["a_set_id"].to_numpy()[a], "b": right["set_id"].to_numpy()[b]})

    return asking.groupBy("a_bucket", "a_block", "a_met").cogroup(asked.groupBy("bucket", "block", "met")).applyInArrow(run, "a long, b long").distinct()


def _set_components(docs: DataFrame, shingle_words: int, similarity: int) -> tuple[DataFrame, DataFrame]:
    """The rows' shingle sets, and the component_id of each set that a row with an id has."""
    sets = written_table(shingle_sets(docs, shingle_words), "shingle-sets")
    classes = sets.where("set_id is not null and doc_id is not null").groupBy("set_id")
    classes = written_table(classes.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "set-classes")

    buckets = _bands(classes).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = _bands(classes).join(broadcast_if_small(written_table(buckets, "shared-bands")), "bucket", "left_semi")
    members = written_table(members.withColumn("component", F.col("set_id")), "band-members")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return written_table(_confirmed(pairs, classes, docs, shingle_words, similarity), "links")

    # Each class meets the centres of its buckets, and is checked against the most similar one.
    links, apart, before, turn = None, _pairs_apart(members), float("inf"), 0
    while links is None or LINEAR_PAIRS * members.count() < apart < 0.8 * before:
        likely = written_table(_likely(_with_centres(members, turn, similarity), classes, similarity), "likely-pairs")
        found = confirmed(written_table(likely.groupBy("a").agg(F.max_by("b", "matches").alias("b")), "nearest-centres"))
        links = found if links is None else links.unionByName(found)
        members = _still_apart(members, links)
        before, apart, turn = apart, _pairs_apart(members), turn + 1

    # What is still apart in a shared bucket is compared in blocks.
    found = written_table(_links_apart(members, classes, docs, shingle_words, similarity), "links-apart")
    links = links.unionByName(confirmed(found))
    components = connected_components(links)

    reach = classes.select("set_id", "doc_id").join(components, classes["set_id"] == components["node"], "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = reach.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = written_table(reach.join(smallest, "component").select("set_id", "component_id"), "set-components")
    return sets, by_set


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Two documents are linked if
    their sets of ``shingle_words``-word runs (A-Z lower-cased, ASCII white space between words)
    have at least ``similarity`` per cent in common. ``component_id`` is the smallest doc_id
    reachable over links, and that document is ``kept``. A text with fewer words is one run; a
    text that is null or has no word has an empty set and is linked with nothing. Repeated rows
    are alike: both are kept or none. A row with a null doc_id has a null component_id unless a
    document with an id is linked with it, and is kept only then if it stands alone.
    """
    with small_batches(docs.sparkSession):
        sets, by_set = _set_components(docs, shingle_words, similarity)
    result = sets.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
