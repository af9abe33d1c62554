"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

An Aho-Corasick automaton finds every vocabulary entry in a word in one pass. The encoder takes
the longest entry at each place and keeps it only if merging by rank would leave exactly that
boundary between it and the entry before (the pair-compatibility table); otherwise it tries the
next shorter entry, or steps back. The result equals merging by rank, in time linear in the word.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from promoflow.llm.encoding import ENCODED_BYTES, KEPT_WORDS, WordEncoder, alphabet
from promoflow.llm.text_bytes import text_bytes

# Stands for the end-of-word suffix inside the automaton, where characters up to 255 stand for bytes.
WORD_END = "\u0100"
KEPT_PAIRS = 1 << 19


class BacktrackingEncoder:
    """Encodes and decodes with the vocabulary and merges of a word-level tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if spec["decoder"] is not None or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-level vocabularies with an end-of-word suffix and no decoder are supported")
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        self._build_tables(model["vocab"], [tuple(m) for m in model["merges"]], suffix)
        self._build_offsets({**{i: t for t, i in model["vocab"].items()}, **special})

    def _build_tables(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str) -> None:
        """Entries are numbered by age: first the letters, then the merges in order of rank."""
        merged = [a + b for a, b in merges]
        letters = sorted(vocab.keys() - set(merged), key=vocab.__getitem__)
        entries = letters + merged
        if len(set(entries)) != len(vocab):
            raise ValueError("each merge must make an entry of its own")
        age = {t: i for i, t in enumerate(entries)}
        self._id = [vocab[t].to_bytes(4, "little") for t in entries]
        self._halves = [(i, i) for i in range(len(letters))] + [(age[a], age[b]) for a, b in merges]
        self._merge = {halves: len(letters) + i for i, halves in enumerate(self._halves[len(letters) :])}
        # Inside the automaton, each character stands for one byte.
        byte = str.maketrans({c: chr(b) for c, b in alphabet().items()})
        plain = [t.removesuffix(suffix).translate(byte) + WORD_END * t.endswith(suffix) for t in entries]
        by_text = {t: i for i, t in enumerate(plain)}
        self._length = [len(t) for t in plain]
        self._shorter = [next((by_text[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_text), -1) for t in plain]
        self._automaton = ahocorasick.Automaton()
        for t, i in by_text.items():
            self._automaton.add_word(t, i)
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}

    def _build_offsets(self, texts: dict[int, str]) -> None:
        """All entries' texts in one byte array, each followed by a space, with the offset of each."""
        parts = [texts.get(i, "").encode() + b" " for i in range(max(texts) + 1)]
        self._lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._texts = np.frombuffer(b"".join(parts), np.uint8)
        self._decimals = [str(i) for i in range(len(parts))]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves a boundary between two neighbouring entries.

        Undoes the youngest merge on either side of the boundary step by step. If at some step the
        two parts that touch there could have merged with each other earlier than the merge just
        undone, the boundary would not have survived.
        """
        undone = len(self._halves)
        while True:
            if self._merge.get((left, right), undone) < undone:
                return False
            left_half, right_half = self._halves[left][1], self._halves[right][0]
            if left_half == left and right_half == right:
                return True
            if left > right and left_half != left or right_half == right:
                undone, left = left, left_half
            else:
                # Of equal merges the left one comes first, so an equal one across still counts.
                undone, right = right + 1, right_half

    def _fits(self, left: int, right: int) -> bool:
        """Looks a new pair up and adds it to the table."""
        if len(self._compatible) >= KEPT_PAIRS:
            self._compatible.clear()
        known = self._compatible[left, right] = self._stays_apart(left, right)
        return known

    def _entries(self, word: str) -> list[int]:
        """The entries of one pre-token, which ends in WORD_END."""
        length, shorter, compatible = self._length, self._shorter, self._compatible
        longest = [-1] * len(word)
        for end, entry in self._automaton.iter(word):
            longest[end + 1 - length[entry]] = entry  # later matches end later, so are longer
        entry = longest[0]
        if length[entry] == len(word):
            return [entry]
        found: list[int] = []
        dead = bytearray(len(word) + 1)
        at, last = 0, -1
        while True:
            while entry >= 0:
                if not dead[at + length[entry]]:
                    fits = last < 0 or compatible.get((last, entry))
                    if fits is None:
                        fits = self._fits(last, entry)
                    if fits:
                        break
                entry = shorter[entry]
            if entry >= 0:
                found.append(entry)
                at += length[entry]
                if at == len(word):
                    return found
                last, entry = entry, longest[at]
            else:
                dead[at] = 1
                undone = found.pop()
                at -= length[undone]
                last, entry = found[-1] if found else -1, shorter[undone]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one pre-token, as little-endian unsigned 32-bit numbers."""
        return b"".join([self._id[i] for i in self._entries(piece.encode().decode("latin-1") + WORD_END)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The entries' texts in UTF-8, joined by spaces."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        at = np.repeat(self._offsets[ids] - (ends - lengths), lengths)
        at += np.arange(ends[-1])
        return self._texts[at][:-1].tobytes()

    def decimal(self, ids: np.ndarray) -> str:
        """The ids in decimal, joined by spaces."""
        return " ".join(map(self._decimals.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def backtracking_encoder(tokenizer: str) -> tuple[BacktrackingEncoder, WordEncoder]:
    """This worker's encoder for a tokenizer file's content, and its cache of words."""
    encoder = BacktrackingEncoder(tokenizer)
    encode_piece = lru_cache(maxsize=KEPT_WORDS // 4)(encoder.encode_piece)
    return encoder, WordEncoder(tokenizer, lambda pieces: list(map(encode_piece, pieces)))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids (binary), decoded (binary, UTF-8).

    ``docs`` has ``doc_id`` and ``text``; other columns are not read, and every row gives one row.
    A null or empty text has no ids and decodes to the empty text. ``ids`` holds little-endian
    unsigned 32-bit numbers.
    """
    return _per_text(docs, tokenizer, "doc_id long, n_tokens long, ids binary, decoded binary", lambda encoder, ids: (ids.tobytes(), encoder.decode(ids)))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Like ``encode_and_decode``, with SHA-256 digests in place of ids and text.

    ``ids_sha256`` is the digest of the decimal ids joined by single spaces.
    """

    def digests(encoder: BacktrackingEncoder, ids: np.ndarray) -> tuple[str, str]:
        return hashlib.sha256(encoder.decimal(ids).encode()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return _per_text(docs, tokenizer, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _per_text(docs: DataFrame, tokenizer: str, schema: str, result) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words = backtracking_encoder(tokenizer)
        for part in (part for batch in batches for part, _, _ in text_bytes(batch, 1, ENCODED_BYTES)):
            tokens, places = words.encode_all(part.column(1))
            texts = (tokens[first:last] for first, last in zip(places, places[1:], strict=False))
            columns = zip(*((len(ids), *result(encoder, ids)) for ids in texts), strict=True)
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, schema)
