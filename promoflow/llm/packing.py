"""Packs tokenized documents into training sequences of a fixed length, wasting little room.

Documents are placed best fit first, then a local search works on the sequences that are not
full: it moves a piece, or swaps one or two pieces of a fuller sequence for one slightly larger
piece of the emptiest, whenever that increases the sum of squared fills, until sequences run
empty. Groups of a bounded size are packed in parallel; what is left in the emptiest sequences of
all groups is packed again together.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoflow.llm.encoding import ENCODED_BYTES, word_encoder
from promoflow.llm.text_bytes import text_bytes
from promoflow.storage import written_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Sequences per group packed in one task: enough for a tight packing, few enough for one task.
GROUP_SEQUENCES = 1000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token counts and checksums of each document, cut into pieces of ``size`` only if longer.

    A document's ids end in END_OF_DOCUMENT; a null text has only that one. Other columns than
    ``doc_id`` and ``text`` are not read.
    """
    names = [column.split()[0] for column in PIECES.split(", ")]
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in (part for batch in batches for part, _, _ in text_bytes(batch, 1, ENCODED_BYTES)):
            rows = []
            tokens, places = encoder.encode_all(part.column(1))
            for doc_id, first, last in zip(part.column(0).to_pylist(), places, places[1:], strict=False):
                ids = tokens[first:last].tobytes() + end
                for i, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at : at + 4 * size]
                    rows.append((doc_id, i, at // 4, len(piece) // 4, zlib.crc32(piece)))
            if rows:
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin that still holds it."""
    bins = np.empty(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b, opened = size, opened, opened + 1
        bins[i] = b
        if free > n:
            insort(room, (free - n, b))
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Local search that empties underfull bins.

    The emptiest bin gives up its pieces: a piece moves to another bin that has room, or trades
    places with one shorter piece or with two pieces that are together shorter. Every step makes a
    fuller bin fuller, so the sum of squared fills grows and the search ends.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths, minlength=bins.max(initial=-1) + 1).astype(np.int64)
    least = -(-int(lengths.sum()) // size)
    settled = np.zeros(len(fill), bool)
    while (fill > 0).sum() > least and not settled[fill > 0].all():
        source = int(np.argmin(np.where((fill > 0) & ~settled, fill, size + 1)))
        if not _give_up_one(lengths, bins, fill, source, size):
            settled[source] = True
    return bins


def _give_up_one(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, size: int) -> bool:
    own = np.flatnonzero(bins == source)
    room = np.where((fill >= fill[source]) & (fill < size), size - fill, 0)
    room[source] = 0
    near = np.flatnonzero(room[bins] > 0)
    for i in own[np.argsort(-lengths[own], kind="stable")]:
        n = int(lengths[i])
        holds = np.flatnonzero(room >= n)
        if len(holds):  # move
            out, target = [], int(holds[np.argmin(room[holds])])
        else:
            gain = n - lengths[near]
            fits = np.flatnonzero((gain > 0) & (gain <= room[bins[near]]))
            if len(fits):  # one for one
                out = [near[fits[np.argmax(gain[fits])]]]
            else:
                out = _two_for_one(lengths, bins, room, near, n)
                if not out:
                    continue
            target = int(bins[out[0]])
        gained = n - int(lengths[out].sum())
        bins[i], bins[out] = target, source
        fill[target] += gained
        fill[source] -= gained
        return True
    return False


def _two_for_one(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, near: np.ndarray, n: int) -> list[int]:
    """Two pieces of one bin that are together shorter than ``n``, by no more than the bin's room."""
    order = near[np.lexsort((lengths[near], bins[near]))]
    order = order[lengths[order] < n]
    # One sorted key per (bin, length), so that a single search finds each piece's partner.
    step = int(lengths.max()) + n + 1
    keys = bins[order] * step + lengths[order]
    wanted = np.maximum(n - room[bins[order]] - lengths[order], 0)
    at = np.searchsorted(keys, bins[order] * step + wanted)
    at += at == np.arange(len(order))  # not the piece itself
    here = np.flatnonzero(at < len(order))
    other = at[here]
    both = lengths[order[here]] + lengths[order[other]]
    good = (bins[order[here]] == bins[order[other]]) & (both < n) & (n - both <= room[bins[order[here]]])
    found = np.flatnonzero(good)
    return [int(order[here[found[0]]]), int(order[other[found[0]]])] if len(found) else []


def pack(rows: DataFrame, size: int = SEQUENCE_TOKENS, group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """Place every piece: adds sequence_id and offset (gapless from 0) to the rows of ``pieces``.

    The ids of sequences are unique but not consecutive. Pieces must be no longer than ``size``.
    Null doc_ids are kept, repeated rows are placed one by one, and an empty table gives no rows.
    """
    placed, level = [], 0
    rows = written_table(rows, "pieces")
    while True:
        total = rows.agg(F.sum("length")).first()[0] or 0
        groups = max(1, round(total / size / group_sequences))
        done = written_table(_pack_groups(rows, size, groups, level), f"packed-{level}")
        if groups == 1:
            placed.append(done)
            break
        # The emptiest sequence of each group goes on to the next level.
        placed.append(done.where(f"fill = {size} or not last"))
        rows = done.where(f"fill < {size} and last").drop("sequence_id", "offset", "fill", "last")
        level += 1
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result.drop("fill", "last")


def _pack_groups(rows: DataFrame, size: int, groups: int, level: int) -> DataFrame:
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = group["length"].to_numpy(np.int64)
        bins = improve(lengths, best_fit(lengths, size), size)
        group["sequence_id"] = bins + ((level << 56) + (int(key[0]) << 24))
        within = group.groupby("sequence_id")["length"]
        group["offset"] = within.cumsum() - group["length"]
        group["fill"] = within.transform("sum")
        emptiest = group["sequence_id"].iloc[int(group["fill"].argmin())]
        group["last"] = group["sequence_id"] == emptiest
        return group.drop(columns="_group")

    salted = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups)))
    # Beside a null, pandas would round large ids.
    salted = salted.withColumn("no_id", F.col("doc_id").isNull()).withColumn("doc_id", F.coalesce("doc_id", F.lit(0).cast("long")))
    packed = salted.groupBy("_group").applyInPandas(run, PLACED + ", last boolean, no_id boolean")
    return packed.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("no_id")
