"""Hard negatives, whitening and repeated spans on small rows made up here, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from promoflow.llm import hard_negatives, repeated_spans, whitening

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int, x string, weight string, score string"
TEXT_SCHEMA = "doc_id long, text string, start string, path string"


def whole(vector, dims):
    return [math.floor(256 * x) for x in vector] + [0] * (dims - len(vector))


def usable(row):
    return row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])


@pytest.fixture(scope="module")
def rows():
    """Vectors with ties, copies, odd components and other lengths."""
    draw = np.random.default_rng(3)
    made = []
    for i in range(240):
        centre = np.eye(12)[i % 4]
        made.append((i, np.float32(centre + draw.normal(0, 0.4, 12)).tolist(), int(i % 5)))
    made += [(i, made[10][1], i % 3) for i in range(300, 340)]
    made += [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")] * 12, 1), (403, [float("inf")], 1), (404, [0.5, -0.25], 2), (405, [], 2), (406, made[3][1], None)]
    return [(i, v, label, "x", "w", "s") for i, v, label in made]


@pytest.mark.parametrize("block", [1 << 21, 12 * 50])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", block)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTOR_SCHEMA), F.col("vec_id") % 20 == 0)
    vectors = {r[0]: (np.array(whole(r[1], 12)), r[2]) for r in rows if usable(r) and r[2] is not None}
    wanted = set()
    for anchor in (i for i in vectors if i % 20 == 0):
        own, label = vectors[anchor]
        scores = {i: int(v @ own) for i, (v, _) in vectors.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if vectors[i][1] == label][:5]:
            fit = [i for i in order if vectors[i][1] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            wanted |= {(anchor, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(fit)}
    found = [tuple(r) for r in got.collect()]
    assert len(wanted) > 50 and len(found) == len(wanted) and set(found) == wanted


def test_segment_bounds_hold():
    draw = np.random.default_rng(0)
    one, other = draw.integers(-300, 300, (40, 21)), draw.integers(-300, 300, (50, 21))
    for length in (21, *hard_negatives.SEGMENTS):
        (means, apart), (other_means, other_apart) = (hard_negatives.summaries(v, length) for v in (one, other))
        assert (np.abs(one @ other.T - means @ other_means.T) <= apart @ other_apart.T).all()


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_numpy(spark, rows, count_copies):
    got = whitening.whiten(spark.createDataFrame(rows, VECTOR_SCHEMA), count_copies=count_copies).collect()
    own = {r[0]: whole(r[1], 12) for r in rows if usable(r)}
    fit = np.array(list(own.values()))
    fit = fit if count_copies else np.unique(fit, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(own)
    signs = {}
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == int(((n * np.array(own[r["vec_id"]]) - sums) ** 2).sum())
        value = (own[r["vec_id"]] - sums / n) @ directions[:, -r["component"]] / math.sqrt(values[-r["component"]])
        assert abs(value) == pytest.approx(abs(r["whitened"]), abs=1e-9)
        if abs(value) > 1e-6:
            signs.setdefault(r["component"], set()).add(value * r["whitened"] > 0)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
    assert all(len(s) == 1 for s in signs.values())


def test_vectors_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5], 1), (1, [0.5, 0.5], 1)], "vec_id long, embedding array<double>, label int")
    for df in (one, one.where("false")):
        assert whitening.whiten(df).count() == 0
        assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0


def test_large_deviations_are_exact_or_null():
    assert whitening.squared_deviations(np.array([[3, -4]]), 10**6, [5, 7]) == [(3 * 10**6 - 5) ** 2 + (4 * 10**6 + 7) ** 2]
    assert whitening.squared_deviations(np.array([[3], [0]]), 10**12, [1]) == [None, 1]


def texts():
    """Texts with shared passages at many places, loops, repeats within a text, and odd ones."""
    draw = random.Random(3)
    base = [draw.choice("abcdefgh") + str(draw.randint(0, 50)) for _ in range(300)]
    made = ["a " * 50, "a " * 36, "a " * 35, "x " + "b c " * 40, None, "", " \t ", "é\x1cü " * 40, "  " * 34]
    for _ in range(50):
        at = draw.randint(0, 200)
        own = [str(draw.random()) for _ in range(draw.randint(0, 30))]
        made.append("\n".join(base[at : at + draw.randint(20, 99)] + own + base[draw.randint(0, 100) : draw.randint(100, 299)]))
    return made


def test_repeated_runs_are_removed_as_by_brute_force(spark):
    rows = [(i if i % 9 else None, t, "s", "p") for i, t in enumerate(texts())]
    rows += [rows[12], rows[12], rows[20]]
    got = repeated_spans.without_repeats(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    words = [(r[1] or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    wanted = Counter()
    for row, own in zip(rows, words, strict=True):
        kept = [True] * len(own)
        for i in range(len(own) - 34):
            if seen[tuple(own[i : i + 35])] > 1:
                kept[i : i + 35] = [False] * 35
        text = b" ".join(w for w, keep in zip(own, kept, strict=True) if keep)
        wanted[row[0], len(own), len(own) - sum(kept), text.decode(), hashlib.sha256(text).hexdigest()] += 1
    assert Counter(map(tuple, got)) == wanted
    assert sum(r["n_removed"] for r in got) > 1000


def test_no_documents_no_repeats(spark):
    empty = spark.createDataFrame([], TEXT_SCHEMA)
    assert repeated_spans.without_repeats(empty).count() == 0
