"""Removal of long word sequences that repeat anywhere in a corpus.

The runs of ``window`` words are the edges of a de Bruijn graph. Neighbouring edges that share their
minimiser (the smallest hash among their shorter runs) form a path, so equal edges always lie on
paths with equal minimisers:

1. Paths whose minimiser occurs once hold no repeated edge. They are dropped.
2. Equal paths are repeated as a whole. Where they follow each other without a branch, in every
   place they occur, joins compact them into one long span.
3. A minimiser with several different paths is a branching. There, each path is opened once into
   its single edges.
4. Spans and single edges are read at their coordinates in the source texts. Only those whose words
   occur twice count as repeated, and the words they cover are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoflow.llm.hot_keys import join_by_key
from promoflow.operators.joins import broadcast_if_small
from promoflow.storage import written_table

WINDOW = 35
STEP_BYTES = 2_000_000  # text hashed at once; a longer single text is handled alone
MIX = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = np.uint64(28)


def joined_hashes(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    mixed = (one ^ (other * MIX + np.uint64(1))) * MIX
    return mixed ^ (mixed >> np.uint64(31))


def overlapped(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over each ``width`` neighbours, from runs of doubling length that may overlap."""
    length = 1
    while 2 * length <= width:
        values, length = combine(values[:-length], values[length:]), 2 * length
    return combine(values[: len(values) - (width - length)], values[width - length :]) if width > length else values


def paths_of(words: list[bytes], document: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Paths of the word list of several documents: place of the first word, edges, minimiser, path id.

    ``document`` tells each word's document, in rising order; no edge spans two documents.
    """
    seed = max(1, window // 2)
    edges = len(words) - window + 1
    if edges < 1:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    edge = overlapped(hashes, window, joined_hashes)
    seeds = overlapped(hashes, seed, joined_hashes)
    # The place in the low bits makes the leftmost of equal seeds the smallest.
    placed = seeds >> PLACE_BITS << PLACE_BITS | np.arange(len(seeds), dtype=np.uint64)
    smallest = (overlapped(placed, window - seed + 1, np.minimum) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    whole = document[:edges] == document[window - 1 :]
    starts = whole & np.concatenate([[True], (smallest[1:] != smallest[:-1]) | ~whole[:-1]])
    ends = whole & np.concatenate([starts[1:] | ~whole[1:], [True]])
    first, last = starts.nonzero()[0], ends.nonzero()[0]
    # The first and the last edge overlap, so together they tell all words of the path.
    path = joined_hashes(joined_hashes(edge[first], edge[last]), (last - first).astype(np.uint64))
    return first, last - first + 1, seeds[smallest[first]].view(np.int64), path.view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text, so that null and repeated ids do no harm."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("doc"), text.alias("text"))


def _paths(docs: DataFrame, window: int) -> DataFrame:
    """doc, start, edges, minimiser, path: every path of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.RecordBatch, texts: list[list[bytes]]) -> pa.RecordBatch:
            lengths = np.array([len(t) for t in texts])
            document = np.repeat(np.arange(len(texts)), lengths)
            first, edges, minimiser, path = paths_of([w for t in texts for w in t], document, window)
            start = first - (np.cumsum(lengths) - lengths)[document[first]]
            columns = [rows.column(0).take(pa.array(document[first])), pa.array(start, pa.int32()), pa.array(edges, pa.int32()), pa.array(minimiser), pa.array(path)]
            return pa.RecordBatch.from_arrays(columns, ["doc", "start", "edges", "minimiser", "path"])

        for batch in batches:
            texts, held, at = [], 0, 0
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                texts.append(text.as_py().split())
                held += len(text.as_buffer())
                if held > STEP_BYTES or i + 1 == batch.num_rows:
                    yield found(batch.slice(at, len(texts)), texts)
                    texts, held, at = [], 0, i + 1

    return docs.mapInArrow(run, "doc struct<doc_id long, text_hash long>, start int, edges int, minimiser long, path long")


def _compacted(paths: DataFrame, repeated: DataFrame) -> DataFrame:
    """Repeated paths as long spans: doc, start, edges.

    Two neighbouring paths are compacted if the first is always followed by the second and the
    second always follows the first, so every place that holds one of them holds the whole span.
    """
    in_doc = Window.partitionBy("doc").orderBy("start")
    whole = join_by_key(paths, repeated.select("path", "copies"), "path", "copies", paths.count()).select("doc", "start", "edges", "path")
    follows = F.lag(F.col("start") + F.col("edges")).over(in_doc) == F.col("start")
    whole = written_table(whole.withColumn("before", F.when(follows, F.lag("path").over(in_doc))), "repeated-paths")
    # A path that starts a stretch somewhere has a branch before it.
    links = whole.groupBy("path").agg(F.min("before").alias("before"), F.max("before").alias("other"), F.count("before").alias("linked"), F.count(F.lit(1)).alias("copies"))
    links = links.where("linked = copies and before = other").select(F.col("path").alias("next"), F.col("before").alias("path"), F.col("copies").alias("next_copies"))
    sizes = whole.groupBy("path").agg(F.count(F.lit(1)).alias("copies"))
    # Equally many copies on both sides: the first has no other successor, nor does it end a stretch.
    joined = written_table(links.join(sizes, "path").where("copies = next_copies").select(F.col("next").alias("path"), "copies", F.lit(True).alias("joins")), "compacted-links")
    single = written_table(sizes.join(joined.select("path"), "path", "left_anti").withColumn("joins", F.lit(False)), "span-heads")
    marked = join_by_key(whole, joined.unionByName(single), "path", "copies", whole.count())
    span = F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(in_doc.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("span", span).groupBy("doc", "span").agg(F.min("start").alias("start"), F.sum("edges").cast("int").alias("edges")).drop("span")


def _read_pieces(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """doc, start, edges, weight and the digest of the words at those coordinates.

    ``wanted`` has doc, start, edges, weight and ``opened``: whether each edge is a piece of its own.
    """
    lists = wanted.groupBy("doc").agg(F.collect_set(F.struct("start", "edges", "weight", "opened")).alias("wanted"))
    both = docs.join(broadcast_if_small(written_table(lists, "wanted-pieces")), "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 64) for b in batches for i in range(0, b.num_rows, 64)):
            rows, out = [], []
            for i, (text, pieces) in enumerate(zip(batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist(), strict=True)):
                words = text.as_py().split()
                for piece in pieces:
                    start, edges, weight = piece["start"], piece["edges"], piece["weight"]
                    each = [(s, 1) for s in range(start, start + edges)] if piece["opened"] else [(start, edges)]
                    rows.extend([i] * len(each))
                    out.extend((s, n, weight, xxhash.xxh3_128_digest(b" ".join(words[s : s + n + window - 1]))) for s, n in each)
            start, edges, weight, digest = zip(*out, strict=True) if out else ((),) * 4
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(start, pa.int32()), pa.array(edges, pa.int32()), pa.array(weight, pa.int64()), pa.array(digest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "edges", "weight", "digest"])

    return both.select("doc", "text", "wanted").mapInArrow(run, "doc struct<doc_id long, text_hash long>, start int, edges int, weight long, digest binary")


def _repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc, start, edges: stretches whose every run of ``window`` words occurs elsewhere too."""
    paths = written_table(_paths(docs, window), "paths")
    seeds = paths.groupBy("minimiser").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    paths = written_table(join_by_key(paths, written_table(seeds, "shared-minimisers"), "minimiser", "copies", paths.count()).drop("copies"), "shared-paths")

    source = F.min(F.struct("doc", "start", "edges")).alias("source")
    distinct = written_table(paths.groupBy("minimiser", "path").agg(F.count(F.lit(1)).alias("copies"), source), "distinct-paths")
    spans = _compacted(paths, distinct.where("copies > 1"))
    branching = distinct.groupBy("minimiser").agg(F.count(F.lit(1)).alias("ways")).where("ways > 1")
    opened = join_by_key(distinct, written_table(branching, "branchings"), "minimiser", "ways", distinct.count())
    wanted = spans.select("doc", "start", "edges", F.lit(1).cast("long").alias("weight"), F.lit(False).alias("opened")).unionByName(
        opened.select("source.*", F.col("copies").alias("weight"), F.lit(True).alias("opened"))
    )
    pieces = written_table(_read_pieces(docs, written_table(wanted, "coordinates"), window), "pieces")
    # An opened path that is repeated itself stands for all its copies.
    twice = pieces.groupBy("digest").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("copies")).where("weight > 1")
    return join_by_key(pieces.drop("weight"), written_table(twice.drop("weight"), "confirmed"), "digest", "copies", pieces.count()).select("doc", "start", "edges")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text, kept_sha256.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Words lie between ASCII white
    space. A word is removed if it is covered by a run of ``window`` words that also starts anywhere
    else, in the same document or another one, as the texts came in. ``kept_text`` holds the other
    words, joined by one space. A null or empty text has no words. Repeated rows repeat each other,
    so they lose every such run. A null doc_id is kept; an empty table gives no rows.
    """
    docs = _keyed(docs)
    spans = written_table(_repeated_spans(docs, window), "repeated-spans")
    lists = written_table(spans.groupBy("doc").agg(F.collect_set(F.struct("start", "edges")).alias("spans")), "spans-by-document")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            out = []
            for text, spans in zip(batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist(), strict=True):
                words = text.as_py().split()
                kept = np.ones(len(words), bool)
                for span in spans or ():
                    kept[span["start"] : span["start"] + span["edges"] + window - 1] = False
                rest = b" ".join(words[i] for i in kept.nonzero()[0])
                out.append((len(words), len(words) - int(kept.sum()), rest.decode("utf-8", "replace"), hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    both = docs.join(broadcast_if_small(lists), "doc", "left").select("doc.doc_id", "text", "spans")
    return both.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
