"""Token ids of whole texts under a word-level tokenizer, worked out once per distinct word.

The tokenizer lower-cases, drops white space and never lets a token span it, so the ids of a text
are the ids of its white-space-delimited words, one after the other. Each Python worker keeps the
ids of the words it has seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
# Words kept per worker before it starts afresh, at about 200 bytes each.
KEPT_WORDS = 600_000
# Text whose words are looked up together, as most of them repeat.
ENCODED_BYTES = 8_000_000
# Characters that Arrow takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile("[^\t-\r \x85\xa0  -     　]+")

# Latin words need no Unicode normalisation and lower-case letter by letter. These patterns split
# them as the tokenizer's own pattern does; all other words go through the library's own steps.
LATIN = re.compile("[\x00-įı-ɏ]+")
LATIN_PIECE = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ɏ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ɏ0-9²³¹¼½¾]+"
)

# Marks the end of a piece; pieces never hold a line feed, as white space is dropped.
PIECE_END = "\n"


def tokenizer_json(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer file's content, read on the driver so that executors need no copy of the file.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def words_of(texts: pa.LargeStringArray) -> pa.ListArray:
    """Each text's words as the tokenizer separates them; empty words may stand at either end."""
    if pc.any(pc.match_substring_regex(texts, f"[{SEPARATORS}]")).as_py():
        return pa.array(map(WORD.findall, texts.to_pylist()), pa.list_(pa.large_string()))
    return pc.utf8_split_whitespace(texts)


def gathered(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts the ids of a list of words together.

    ``ids`` holds the ids of the distinct words, each ``lengths`` long; ``words`` numbers the words
    of all texts, and ``texts`` says at which word each text starts and ends.
    """
    starts = np.cumsum(lengths) - lengths
    ends = np.concatenate([[0], np.cumsum(lengths[words])])
    at = np.repeat(starts[words] - ends[:-1], lengths[words])
    at += np.arange(ends[-1])
    return ids[at], ends[texts]


def alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for code points from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers. Words met before are looked up.

    ``encode_pieces`` gives the ids of each lower-case piece (letters, one digit, or signs).
    """

    def __init__(self, tokenizer: str, encode_pieces: Callable[[list[str]], list[bytes]]):
        self._known: dict[str, bytes] = {}
        self._encode_pieces = encode_pieces
        self._library = Tokenizer.from_str(tokenizer)
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in json.loads(tokenizer)["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._byte = alphabet()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; none for a null text."""
        return b"".join(self._ids(WORD.findall(text or "")))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the places where each text starts and ends.

        A null text has no ids. The second array has one entry more than there are texts.
        """
        split = words_of(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        parts = self._ids(distinct)
        ids = np.frombuffer(b"".join(parts), "<u4")
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        return gathered(ids, lengths, words.indices.to_numpy(), split.offsets.to_numpy())

    def _ids(self, words: list[str]) -> list[bytes]:
        new = set(words).difference(self._known)
        if len(self._known) + len(new) > KEPT_WORDS:
            self._known.clear()
            new = set(words)
        if new:
            self._learn(list(new))
        return list(map(self._known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, all at once."""
        joined = "\n".join(words)
        if self._special_pattern and self._special_pattern.search(joined):
            for word in filter(self._special_pattern.search, words):
                parts = self._special_pattern.split(word)
                self._known[word] = b"".join(self._special.get(p) or b"".join(self._encode_pieces(self._pieces(p, p.lower()))) for p in parts if p)
            words = [word for word in words if word not in self._known]
            joined = "\n".join(words)
        pieces, ends = [], []
        for word, lower in zip(words, joined.lower().split("\n"), strict=False):
            pieces += self._pieces(word, lower)
            ends.append(len(pieces))
        ids, start = self._encode_pieces(pieces), 0
        for word, end in zip(words, ends, strict=True):
            self._known[word] = ids[start] if end == start + 1 else b"".join(ids[start:end])
            start = end

    def _pieces(self, word: str, lower: str) -> list[str]:
        if LATIN.fullmatch(word):
            return [lower] if lower.isalpha() else LATIN_PIECE.findall(lower)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(word))
        return [bytes(map(self._byte.__getitem__, piece)).decode() for piece, _ in pieces]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file's content, merging by rank.

    An end mark after each piece stands for the vocabulary's end-of-word suffix. Entries for a
    letter with its end mark come before all merges, so the mark joins its letter first.
    """
    model, byte = json.loads(tokenizer)["model"], alphabet()
    suffix = model["end_of_word_suffix"]
    ranks = {}
    for entry, i in model["vocab"].items():
        ending = PIECE_END.encode() if entry.endswith(suffix) else b""
        ranks[bytes(map(byte.__getitem__, entry.removesuffix(suffix))) + ending] = i
    missing = [bytes([b]) for b in range(256) if bytes([b]) not in ranks]
    ranks |= {b: len(model["vocab"]) + i for i, b in enumerate(missing)}
    merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
    last = np.zeros(len(model["vocab"]) + len(missing), bool)
    last[[i for entry, i in ranks.items() if entry.endswith(PIECE_END.encode())]] = True

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        ids = merges.encode_to_numpy(PIECE_END.join(pieces) + PIECE_END, disallowed_special=())
        ends = (4 * np.flatnonzero(last[ids]) + 4).tolist()
        data = ids.astype("<u4").tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    return WordEncoder(tokenizer, encode_pieces)
