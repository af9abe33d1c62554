"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree over runs of its words: the leaves hold the length and token
count of each run, the inner nodes the sums. An edit re-encodes only the leaves it touches, and
the next one if it removed the white space between them, and then updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoflow.llm.encoding import word_encoder

LEAF_CHARS = 512
GAP = re.compile(r"(?<=[ \t\n\r])(?=[^\s\x1c-\x1f])")

# Ids travel through pandas as text, which keeps them exact beside a null.
TREES = "doc_id string, text string, leaf_chars array<int>, sums array<long>"
EDITED = "doc_id string, text string, leaf_chars array<int>, sums array<long>, tokens_before long, n_tokens long, reencoded_chars long"


@dataclass
class SegmentTree:
    """Token counts of one text. ``sums`` is a binary heap: node i holds nodes 2i+1 and 2i+2."""

    text: str
    leaf_chars: list[int]
    sums: list[int]

    @staticmethod
    def build(text: str, count) -> SegmentTree:
        """Leaves of about LEAF_CHARS characters that begin with a word; a long word is not cut."""
        starts = [0]
        while gap := GAP.search(text, starts[-1] + LEAF_CHARS):
            starts.append(gap.start())
        ends = [*starts[1:], len(text)]
        leaves = [count(text[a:b]) for a, b in zip(starts, ends, strict=True)]
        return SegmentTree(text, [b - a for a, b in zip(starts, ends, strict=True)], SegmentTree.added_up(leaves))

    @staticmethod
    def added_up(leaves: list[int]) -> list[int]:
        sums = [0] * (len(leaves) - 1) + leaves
        for i in range(len(leaves) - 2, -1, -1):
            sums[i] = sums[2 * i + 1] + sums[2 * i + 2]
        return sums

    @property
    def tokens(self) -> int:
        return self.sums[0]

    def replace(self, start: int, removed: int, inserted: str, count) -> int:
        """Replace ``removed`` characters from ``start``; returns how many were encoded again.

        Places outside the text mean its nearest end.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        first, at = 0, 0
        while first < len(self.leaf_chars) - 1 and at + self.leaf_chars[first] <= start:
            at += self.leaf_chars[first]
            first += 1
        # At the text's end, the leaf before may stop within a word.
        while first and at and self.text[at - 1] not in " \t\n\r":
            first -= 1
            at -= self.leaf_chars[first]
        last, stop = first, at + self.leaf_chars[first]
        while last < len(self.leaf_chars) - 1 and stop < end:
            last += 1
            stop += self.leaf_chars[last]
        region = self.text[at:start] + inserted + self.text[end:stop]
        # The leaf after the region must still begin with a word of its own.
        while last < len(self.leaf_chars) - 1 and region and region[-1] not in " \t\n\r":
            last += 1
            region += self.text[stop : stop + self.leaf_chars[last]]
            stop += self.leaf_chars[last]
        self.text = self.text[:at] + region + self.text[stop:]
        if len(region) > 2 * LEAF_CHARS:  # grown too long for one leaf
            part, leaves = SegmentTree.build(region, count), self.sums[len(self.leaf_chars) - 1 :]
            leaves[first : last + 1] = part.sums[len(part.leaf_chars) - 1 :]
            self.leaf_chars[first : last + 1] = part.leaf_chars
            self.sums = SegmentTree.added_up(leaves)
            return len(region)
        # The first leaf takes the region; further touched leaves stay, empty.
        self._set(first, len(region), count(region))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        return len(region)

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.leaf_chars[leaf] = chars
        node = len(self.leaf_chars) - 1 + leaf
        change = tokens - self.sums[node]
        while True:
            self.sums[node] += change
            if node == 0:
                return
            node = (node - 1) // 2


def _counter(tokenizer: str):
    encoder = word_encoder(tokenizer)
    return lambda text: len(encoder.encode(text)) // 4


def _in_slices(frames: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    return (frame.iloc[i : i + rows] for frame in frames for i in range(0, len(frame), rows))


def build_trees(docs: DataFrame, tokenizer: str, keep: Sequence[str] = ()) -> DataFrame:
    """The segment tree of every text: doc_id, text, leaf_chars, sums, and the columns in ``keep``.

    ``sums[0]`` is the document's token count. A null text counts as empty and has one empty leaf.
    Null doc_ids and repeated rows are kept as they are; an empty table gives no rows.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(tokenizer)
        for frame in _in_slices(frames):
            trees = [SegmentTree.build(text, count) for text in frame["text"]]
            yield frame.assign(leaf_chars=[t.leaf_chars for t in trees], sums=[t.sums for t in trees])

    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *keep)
    kept = "".join(f", {name} {rows.schema[name].dataType.simpleString()}" for name in keep)
    order = ["doc_id", "text", "leaf_chars", "sums", *keep]
    trees = rows.mapInPandas(lambda frames: (f[order] for f in run(frames)), TREES + kept)
    return trees.withColumn("doc_id", F.col("doc_id").cast("long"))


def apply_edits(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` to its tree, in order, and report the new counts.

    ``trees`` comes from ``build_trees`` with a column ``edits``: an array of structs (start,
    removed, inserted), whose places refer to the text as the edits before have left it. Null
    edits, or nulls in one, change nothing there. Returns the new text and tree, tokens_before,
    n_tokens and reencoded_chars.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(tokenizer)
        for frame in _in_slices(frames):
            out = []
            for row in frame.itertuples(index=False):
                tree = SegmentTree(row.text, list(row.leaf_chars), list(row.sums))
                before, encoded = tree.tokens, 0
                for edit in row.edits if row.edits is not None else ():
                    if edit is not None:
                        encoded += tree.replace(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "", count)
                out.append((row.doc_id, tree.text, tree.leaf_chars, tree.sums, before, tree.tokens, encoded))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in EDITED.split(", ")])

    rows = trees.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "leaf_chars", "sums", "edits")
    return rows.mapInPandas(run, EDITED).withColumn("doc_id", F.col("doc_id").cast("long"))
