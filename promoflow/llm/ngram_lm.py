"""Scores texts with an interpolated bigram language model (deleted interpolation).

The model mixes maximum-likelihood estimates of the pair, of the word and of the empty context.
The mixture depends on how often the context occurs and is learned by expectation-maximisation on
held-out counts: each training token is predicted from the counts without itself.

Every word is a context of its own, and counts cover all training texts. The counts of frequent
words (at least one token in a million) are known everywhere, a table bounded at any corpus size.
Those of rarer words are counted in the part of the tokens that the word's hash names. Tokens travel
there in sorted, delta-coded blocks. A token whose word and context are both rare asks in two parts,
and the answers meet where its text is summed up. Pairs so common that they would crowd one task are
few, and are scored where the text is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoflow.storage import written_table

# A word is frequent from one token in so many, a pair from one in so many: bounds of both tables.
FREQUENT_WORD, FREQUENT_PAIR = 1_000_000, 50_000
TEXT_STEP, TOKENS_PER_PART = 4_000_000, 1_000_000
END = xxhash.xxh3_64_intdigest(b"")
SPREAD = np.uint64(0x9E3779B97F4A7C15)
EM_ROUNDS = 60
LEVELS = 40

BLOCK = (
    "part int, batch long, pairs binary, pair_refs binary, words binary, word_contexts binary, word_refs binary, "
    "contexts binary, context_words binary, context_refs binary, doc_ids binary, sums binary"
)
NAMES = [c.split()[0] for c in BLOCK.split(", ")]


def packed(values: np.ndarray) -> bytes:
    """Numbers with equal bytes side by side, which shuffle compression takes out."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def differences(ordered: np.ndarray) -> np.ndarray:
    return np.diff(ordered, prepend=np.zeros(1, ordered.dtype))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text followed by END, and the tokens per text."""
    words = [[*text.lower().split(), b""] for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, lengths.sum()), lengths


def _text_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum([0, *(len(t.as_buffer()) for t in texts)])
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + TEXT_STEP)) - 1)
            yield batch.slice(at, end - at), texts.slice(at, end - at).to_pylist()
            at = end


def word_counts(texts: DataFrame) -> DataFrame:
    """word (hash) and n over all texts of a one-column table, end tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _text_steps(batches):
            words, n = np.unique(token_hashes(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Training totals and the frequent words: hashes in order, with counts.

    A frequent word's number is its place, any other word's is its hash; a hash as low as a place is
    as unlikely as two equal hashes. As a context, the text's start has the number after the places.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    texts: int

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        ends = F.sum(F.when(F.col("word") == int(np.uint64(END).astype(np.int64)), F.col("n")))
        tokens, distinct, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(ends, F.lit(0))).first()
        frequent = counts.where(F.col("n") >= max(1, tokens / FREQUENT_WORD)).toPandas()
        words, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
        order = np.argsort(words)
        return Vocabulary(words[order], n[order], tokens, distinct, texts)

    @property
    def contexts(self) -> int:
        return len(self.words) + 1

    def context_counts(self) -> np.ndarray:
        return np.append(self.counts, self.texts)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return hashes
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at.astype(np.uint64), hashes)

    def tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: number of the word and of its context; and the tokens per text."""
        hashes, lengths = token_hashes(texts)
        words = self.numbers(hashes)
        contexts = np.roll(words, 1)
        contexts[np.cumsum(lengths) - lengths] = len(self.words)
        return words, contexts, lengths


@dataclass
class Mixture:
    """Weights of pair, word and empty context for each level of context frequency."""

    weights: np.ndarray
    tokens: int
    distinct: int

    def log_probability(self, in_pair: np.ndarray, of_word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """From the counts of the pair, the word and the context."""
        weight = self.weights[level(before)]
        of_pair = in_pair / np.maximum(before, 1)
        return np.log10(weight[:, 0] * of_pair + weight[:, 1] * of_word / max(self.tokens, 1) + weight[:, 2] / (self.distinct + 1))

    def sums(self, docs: np.ndarray, size: int, in_pair: np.ndarray, of_word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Per document: known tokens, base score and score."""
        base = np.log10((of_word + 1) / (self.tokens + self.distinct + 1))
        columns = (of_word > 0, base, self.log_probability(in_pair, of_word, before))
        return np.stack([np.bincount(docs, c, minlength=size) for c in columns], dtype=np.float64)


@dataclass
class FrequentPairs:
    """Pairs of frequent words (word times contexts plus context) in order, with counts."""

    pairs: np.ndarray
    counts: np.ndarray

    def find(self, words: np.ndarray, contexts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens form a frequent pair, and the counts of those pairs."""
        if not len(self.pairs):
            return np.zeros(len(words), bool), np.zeros(len(words))
        near = (words < vocabulary.contexts) & (contexts < vocabulary.contexts)
        pairs = np.where(near, words * np.uint64(vocabulary.contexts) + contexts, 0).astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return near & (self.pairs[at] == pairs), self.counts[at]


def level(counts: np.ndarray) -> np.ndarray:
    """Context frequencies by powers of two."""
    return np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), LEVELS - 1)


def _blocks(batch: int, parts: int, vocabulary: Vocabulary, words, contexts, refs, ask_contexts: bool) -> Iterator[dict]:
    """One row per part with its tokens.

    Pairs of frequent words are spread as pairs, tokens with a rare word by the word, others by their
    rare context. With ``ask_contexts``, tokens where both are rare go to the context's part as well.
    """
    rare, after_rare = words >= vocabulary.contexts, contexts >= vocabulary.contexts
    near, by_context = ~(rare | after_rare), after_rare if ask_contexts else after_rare & ~rare
    followers = np.where(rare, len(vocabulary.words), words)[by_context].astype(np.uint32)
    rows: dict[int, dict] = {}
    for keys, columns in (
        (words[near] * np.uint64(vocabulary.contexts) + contexts[near], {"pairs": None, "pair_refs": refs[near]}),
        (words[rare], {"words": None, "word_contexts": contexts[rare], "word_refs": refs[rare]}),
        (contexts[by_context], {"contexts": None, "context_words": followers, "context_refs": refs[by_context]}),
    ):
        order = np.argsort(keys)
        to = (((keys[order] * SPREAD) >> np.uint64(33)) % np.uint64(parts)).astype(np.uint16 if parts < 65536 else np.uint32)
        by_part = np.argsort(to, kind="stable")
        order, to = order[by_part], to[by_part]
        edges = np.flatnonzero(np.diff(to.astype(np.int64), prepend=-1, append=-1)) if len(to) else []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            own = order[start:end]
            row = rows.setdefault(int(to[start]), {"part": int(to[start]), "batch": batch})
            for name, values in columns.items():
                row[name] = packed(differences(keys[own]) if values is None else values[own])
    yield from rows.values()


def _table(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64()] + [pa.binary()] * (len(NAMES) - 2)
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(NAMES, kinds, strict=True)], NAMES)


def _gather(table: pa.Table, keys: str, *others: tuple[str, type]) -> list[np.ndarray]:
    """The tokens of all blocks of a part, with the row that each came from."""
    found = [[np.empty(0, kind)] for kind in (np.uint64, *(k for _, k in others), np.int64)]
    for i, row in enumerate(table.select([keys, *(n for n, _ in others)]).to_pylist()):
        if row[keys]:
            found[0].append(np.cumsum(unpacked(row[keys], np.uint64), dtype=np.uint64))
            for column, (name, kind) in zip(found[1:-1], others, strict=True):
                column.append(unpacked(row[name], kind))
            found[-1].append(np.full(len(found[0][-1]), i))
    return [np.concatenate(c) for c in found]


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, at, np.bincount(at, n, minlength=len(distinct)).astype(np.int64)


@dataclass
class Counted:
    """Tokens of a part with the row each came from and the counts of pair, word and context."""

    refs: np.ndarray
    rows: np.ndarray
    in_pair: np.ndarray
    of_word: np.ndarray
    before: np.ndarray

    def where(self, chosen: np.ndarray) -> Counted:
        return Counted(*(getattr(self, f)[chosen] for f in self.__dataclass_fields__))


def _count(table: pa.Table, vocabulary: Vocabulary, weigh: Callable[[np.ndarray], np.ndarray]) -> tuple[Counted, Counted, np.ndarray, Counted, np.ndarray]:
    """All counts that a part can tell; ``weigh`` gives the training tokens that a ref stands for.

    Returns the tokens with all three counts; those whose context is counted elsewhere, and their
    contexts; those whose word is counted elsewhere; and the pairs of frequent words, which are the
    first of the tokens with all counts.
    """
    pairs, refs, rows = _gather(table, "pairs", ("pair_refs", np.uint32))
    _, at, n = _totals(pairs, weigh(refs))
    places, contexts = np.divmod(pairs.astype(np.int64), vocabulary.contexts)
    before = vocabulary.context_counts()
    near = Counted(refs, rows, n[at], vocabulary.counts[places], before[contexts])

    words, contexts, refs, rows = _gather(table, "words", ("word_contexts", np.uint64), ("word_refs", np.uint32))
    known, at, of_known = _totals(words, weigh(refs))
    far = contexts >= vocabulary.contexts
    context_count = before[np.where(far, 0, contexts).astype(np.int64)]
    rare = Counted(refs, rows, _in_pairs(at, contexts, weigh(refs)), of_known[at], context_count)
    far_contexts = contexts[far]

    # Every rare context is also a word of its text, so it is among the known ones.
    contexts, followers, refs, rows = _gather(table, "contexts", ("context_words", np.uint32), ("context_refs", np.uint32))
    at, unknown = np.searchsorted(known, contexts), followers == len(vocabulary.words)
    of_follower = np.append(vocabulary.counts, 0)[followers]
    after_rare = Counted(refs, rows, _in_pairs(at, followers, weigh(refs)), of_follower, of_known[at])

    whole = [near, rare.where(~far), after_rare.where(~unknown)]
    joined = Counted(*(np.concatenate([getattr(c, f) for c in whole]) for f in Counted.__dataclass_fields__))
    return joined, rare.where(far), far_contexts, after_rare.where(unknown), pairs


def _in_pairs(words: np.ndarray, others: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each token's count of its pair of numbered word and other word."""
    distinct, at = np.unique(others, return_inverse=True)
    _, at, totals = _totals(words * len(distinct) + at, n)
    return totals[at]


CELLS = "cell long, n double, of_pair double, of_word double"


def _cells(tokens: int, n: np.ndarray, in_pair: np.ndarray, of_word: np.ndarray, before: np.ndarray) -> list[np.ndarray]:
    """Histogram of the held-out estimates of pair and word, by level of the context."""
    of_pair, of_word = (in_pair - 1) / np.maximum(before - 1, 1), (of_word - 1) / max(tokens - 1, 1)
    step = [np.floor(2 * np.log2(np.maximum(x, 2.0**-60))).astype(np.int64) + 120 for x in (of_pair, of_word)]
    cells, at = np.unique((level(before) * 128 + step[0]) * 128 + step[1], return_inverse=True)
    return [cells, *(np.bincount(at, n * x, minlength=len(cells)) for x in (1, of_pair, of_word))]


def _pair_statistics(texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, parts: int) -> DataFrame:
    """Of all training pairs: histograms of their held-out estimates, and the most frequent pairs."""
    tokens = vocabulary.tokens

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, step in _text_steps(batches):
            words, contexts, _ = vocabulary.tokenize(step)
            _, first, n = np.unique(words * SPREAD + contexts, return_index=True, return_counts=True)
            rows = list(_blocks(0, parts, vocabulary, words[first], contexts[first], n.astype(np.uint32), ask_contexts=False))
            if rows:
                yield _table(rows)

    def summarise(table: pa.Table) -> pa.Table:
        whole, far, contexts, _, pairs = _count(table, vocabulary, lambda n: n)
        cells = _cells(tokens, whole.refs, whole.in_pair, whole.of_word, whole.before)
        pairs, first = np.unique(pairs, return_index=True)
        in_pair = whole.in_pair[first]
        often = in_pair >= max(2, tokens / FREQUENT_PAIR)
        none = np.zeros(often.sum())
        frequent = [-1 - pairs[often].astype(np.int64), in_pair[often], none, none]
        # Pairs of two rare words leave with their counts, to meet the count of the context.
        rare = [np.zeros(len(contexts), np.int64), far.refs, far.in_pair, far.of_word]
        columns = [np.concatenate(c) for c in zip(cells, frequent, rare, strict=True)]
        context = np.concatenate([np.zeros(len(columns[0]) - len(contexts), np.int64), contexts.view(np.int64)])
        is_cell = np.arange(len(context)) < len(context) - len(contexts)
        arrays = [pa.array(columns[0]), *(pa.array(c, pa.float64()) for c in columns[1:]), pa.array(context, mask=is_cell)]
        return pa.table(arrays, ["cell", "n", "of_pair", "of_word", "context"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(tokens, *(c.to_numpy() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["cell", "n", "of_pair", "of_word"])

    blocks = texts.mapInArrow(count, BLOCK).groupBy("part")
    found = written_table(blocks.applyInArrow(summarise, f"{CELLS}, context long"), "pair-counts")
    before = counts.select(F.col("word").alias("context"), F.col("n").alias("before"))
    rare = found.where("context is not null").join(before, "context").select("n", "of_pair", "of_word", "before")
    rows = found.where("context is null").drop("context").unionByName(rare.mapInArrow(place, CELLS))
    return rows.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "of_pair", "of_word")])


def train(texts: DataFrame) -> tuple[Vocabulary, Mixture, FrequentPairs]:
    """Learn from a table whose only column is the text."""
    counts = written_table(word_counts(texts), "word-counts")
    vocabulary = Vocabulary.of(counts)
    parts = 1 + vocabulary.tokens // TOKENS_PER_PART
    # Both tables are bounded: cells by their grid, frequent pairs by FREQUENT_PAIR.
    found = _pair_statistics(texts, counts, vocabulary, parts).toPandas().sort_values("cell", ignore_index=True)
    pairs = found[found["cell"] < 0][::-1]
    cells = found[found["cell"] >= 0]
    n, levels = cells["n"].to_numpy(), cells["cell"].to_numpy(np.int64) >> 14
    estimates = np.stack([cells["of_pair"] / n, cells["of_word"] / n, np.full(len(cells), 1 / (vocabulary.distinct + 1))], axis=1)
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        shares = weights[levels] * estimates
        shares *= (n / shares.sum(axis=1))[:, None]
        # One token of each kind is added, so that no part of the mixture vanishes.
        weights = np.stack([np.bincount(levels, s, minlength=LEVELS) for s in shares.T], axis=1) + 1.0
        weights /= weights.sum(axis=1, keepdims=True)
    if not vocabulary.tokens:
        weights[:] = (0, 0, 1)
    mixture = Mixture(weights, vocabulary.tokens, vocabulary.distinct)
    return vocabulary, mixture, FrequentPairs(-1 - pairs["cell"].to_numpy(np.int64), pairs["n"].to_numpy())


def score(docs: DataFrame, is_training: Column) -> DataFrame:
    """Train on the texts for which ``is_training`` holds and score all.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns one row per document:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score. Words stand between ASCII
    white space with A-Z lower-cased, and every text ends in one end token; a null text counts as
    empty. ``base_score`` is the log10 probability under add-one word frequencies, ``score`` that
    under the mixture. Without training texts all words are unknown and all scores 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(is_training, F.lit(True)).alias("trains"), F.col("text").cast("string").alias("text"))
    vocabulary, mixture, frequent_pairs = train(rows.where("trains").select("text"))
    parts = 1 + vocabulary.tokens // TOKENS_PER_PART

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before = TaskContext.get().partitionId() << 32, vocabulary.context_counts()
        for step, texts in _text_steps(batches):
            words, contexts, lengths = vocabulary.tokenize(texts)
            docs = np.repeat(np.arange(len(texts)), lengths)
            trains = step.column(1).to_numpy(zero_copy_only=False).astype(bool)
            here, in_pair = frequent_pairs.find(words, contexts, vocabulary)
            counts = vocabulary.counts[words[here].astype(np.int64)], before[contexts[here].astype(np.int64)]
            sums = mixture.sums(docs[here], len(texts), in_pair[here], *counts)
            # Answers are summed by document, but those from two parts have to meet by token.
            both = (words >= vocabulary.contexts) & (contexts >= vocabulary.contexts)
            refs, there = (2 * np.where(both, np.arange(len(docs)), docs) + trains[docs]).astype(np.uint32), ~here
            ids = np.stack([step.column(0).fill_null(0).to_numpy(), step.column(0).is_null().to_numpy(zero_copy_only=False).astype(np.int64), trains.astype(np.int64), lengths])
            first = {"part": number % parts, "batch": number, "doc_ids": packed(ids.ravel()), "sums": packed(sums.ravel())}
            yield _table([first, *_blocks(number, parts, vocabulary, words[there], contexts[there], refs[there], ask_contexts=True)])
            number += 1

    def answer(table: pa.Table) -> pa.Table:
        whole, far, _, after_rare, _ = _count(table, vocabulary, lambda refs: refs & 1)
        # Answers go back by batch: the numbers of its documents met here and their sums.
        slots, at = np.unique(whole.rows << 32 | whole.refs >> 1, return_inverse=True)
        sums, row_of = mixture.sums(at, len(slots), whole.in_pair, whole.of_word, whole.before), slots >> 32
        words = np.stack([far.refs >> 1, far.in_pair, far.of_word]).astype(np.uint32)
        contexts = np.stack([after_rare.refs >> 1, after_rare.before]).astype(np.uint32)
        out = {"batch": [], "docs": [], "sums": [], "doc_ids": [], "words": [], "contexts": []}
        for i, (batch, ids, own) in enumerate(zip(*(table.column(c).to_pylist() for c in ("batch", "doc_ids", "sums")), strict=True)):
            (a, b), (c, d), (e, f) = (np.searchsorted(r, [i, i + 1]) for r in (row_of, far.rows, after_rare.rows))
            values = (batch, packed((slots[a:b] & 0xFFFFFFFF).astype(np.uint32)), own or packed(sums[:, a:b].ravel()), ids)
            for name, value in zip(out, (*values, packed(words[:, c:d].ravel()), packed(contexts[:, e:f].ravel())), strict=True):
                out[name].append(value)
        return pa.table([pa.array(out["batch"], pa.int64()), *(pa.array(out[c], pa.binary()) for c in list(out)[1:])], list(out))

    def collect(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ids = next(unpacked(r["doc_ids"], np.int64).reshape(4, -1) for r in rows if r["doc_ids"])
        n = ids.shape[1]
        # Tokens of a rare word after a rare context: both answers in the order of the text.
        words, contexts = (np.concatenate([unpacked(r[c], np.uint32).reshape(k, -1) for r in rows], axis=1) for c, k in (("words", 3), ("contexts", 2)))
        words, before = words[:, np.argsort(words[0])].astype(np.int64), contexts[1, np.argsort(contexts[0])].astype(np.int64)
        sums = mixture.sums(np.repeat(np.arange(n), ids[3])[words[0]], n, words[1], words[2], before)
        for row in rows:
            own = unpacked(row["sums"], np.float64).reshape(3, -1)
            if row["doc_ids"]:
                sums += own
            else:
                sums[:, unpacked(row["docs"], np.uint32)] += own
        columns = [pa.array(ids[0], mask=ids[1] > 0), pa.array(ids[2] == 0), pa.array(ids[3]), pa.array(sums[0].round().astype(np.int64)), pa.array(np.full(n, mixture.tokens)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = rows.mapInArrow(ask, BLOCK).groupBy("part").applyInArrow(answer, "batch long, docs binary, sums binary, doc_ids binary, words binary, contexts binary")
    return answers.groupBy("batch").applyInArrow(
        collect, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
