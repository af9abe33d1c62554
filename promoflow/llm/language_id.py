"""Language identification with string kernels.

The kernel of two texts counts the byte n-grams of one to three bytes that occur in both (blended
spectrum, presence only), normalised. A Nystroem map on landmark texts turns it into features,
and kernel ridge regression learns one scorer per language against the rest. As kernel, map and
scorers are all linear in the n-grams present, a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
CODES = 1 << 25
DRAWS = 1 << 62  # steps of a chance, fine enough for any number of texts
# Labelled texts per language that a model is fitted on, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 0.01


def ngram_codes(text: str) -> np.ndarray:
    """A number for each n-gram of the lower-case text in UTF-8; orders have ranges of their own."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.int32)
    pairs = data[:-1] << 8 | data[1:]
    return np.concatenate([data, pairs + (1 << 16), (pairs[:-1] << 8 | data[2:]) + (1 << 24)]) if len(data) else data


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each known n-gram for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(grams: list[np.ndarray], labels: list[str]) -> LanguageModel:
        """Learn from the n-gram codes and languages of labelled texts."""
        languages = sorted(set(labels))
        if not languages:
            return LanguageModel([], np.empty(0, np.int32), np.empty((0, 0), np.float32))
        label = np.array([languages.index(x) for x in labels])
        landmarks = np.concatenate([np.flatnonzero(label == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(languages))])
        codes = np.unique(np.concatenate([grams[i] for i in landmarks]))
        present = np.zeros((len(grams), len(codes)), np.float32)
        for row, own in zip(present, grams, strict=True):
            row[np.searchsorted(codes, np.intersect1d(own, codes))] = 1
        present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        marks = present[landmarks]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        used = values > 1e-6 * values.max()
        to_features = marks.T @ (vectors[:, used] / np.sqrt(values[used]))
        features = present @ to_features
        versus_rest = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
        ridge = features.T @ features + RIDGE * np.eye(features.shape[1])
        return LanguageModel(languages, codes, (to_features @ np.linalg.solve(ridge, features.T @ versus_rest)).astype(np.float32))

    def predictor(self):
        """A function from texts to (languages, scores from 0 to 1)."""
        # Zero stands for unknown n-grams, so most of the table never takes up memory.
        place = np.zeros(CODES, np.int32)
        place[self.codes] = np.arange(1, len(self.codes) + 1)

        def predict(texts: list[str | None]) -> tuple[list[str], list[float]]:
            present = np.zeros((len(texts), len(self.codes) + 1), np.float32)
            lettered = np.array([has_letter(t) for t in texts], bool)
            for i in np.flatnonzero(lettered):
                present[i, place[ngram_codes(texts[i])]] = 1
            present = present[:, 1:]
            if not self.languages:
                return [UNDETERMINED] * len(texts), [0.0] * len(texts)
            scores = present @ self.weights / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            best = scores.argmax(axis=1)
            certainty = np.clip((scores.max(axis=1) + 1) / 2, 0, 1) * lettered
            return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)], certainty.tolist()

        return predict


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang): so many texts per language.

    Rows with a null lang, or a text that is null or has no letter, teach nothing. The sample is
    drawn by a hash of doc_id, so it does not depend on the order of rows.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(DRAWS))
    chance = F.lit(0)
    for lang, n in sizes.items():
        chance = F.when(F.col("lang") == lang, F.lit(int(DRAWS * min(1.0, 1.3 * (texts_per_language + 20) / n)))).otherwise(chance)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngram_codes(t)).tobytes() if has_letter(t) else None for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["draw", "lang", "grams"])

    drawn = labelled.select(draw.alias("draw"), "lang", "text").where(F.col("draw") < chance)
    rows = sorted(drawn.mapInArrow(grams, "draw long, lang string, grams binary").where("grams is not null").collect())
    taken: dict[str, list[np.ndarray]] = {}
    for _, lang, codes in rows:
        if len(taken.setdefault(lang, [])) < texts_per_language:
            taken[lang].append(np.frombuffer(codes, np.int32))
    return LanguageModel.fit([g for own in taken.values() for g in own], [lang for lang, own in taken.items() for _ in own])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1).

    Reads ``doc_id`` and the whole ``text`` only. A text that is null or has no letter is ``und``
    with score 0, and so is every text if the model has learned no language. A score under 0.5
    means that every language's scorer took the text for another language's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = model.predictor()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                languages, scores = predict(part.column(1).to_pylist())
                columns = [part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, lang_pred string, score double")
