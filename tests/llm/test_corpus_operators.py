"""Corpus operators on small rows made up here, against brute force, round trips or the library."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promoflow.llm import bpe, exact_dedup, language_id, near_dedup, ngram_lm, packing, quality, token_counts, url_filter, vector_search
from promoflow.llm.encoding import tokenizer_json, word_encoder

ODD = [None, "", "   ", "one", "ONE", "a b", "Ünï çödé ﬁ 中文 😀 x", "tab\tand\x1cunit", "<|endoftext|> inside", "w " * 30_000, "one"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_json()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Odd texts and random ones with near copies, in a file-based table with clashing column names."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    texts = list(ODD)
    for _ in range(40):
        base = [draw.choice(words) for _ in range(60)]
        for changes in (0, 1, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(60)] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "en", "x") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, digest string, component string").write.parquet(path)
    return spark.read.parquet(path)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def weak_digest(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, weak_digest])
def test_exact_duplicates_compare_whole_texts(docs, digest):
    got = by_id(exact_dedup.exact_duplicates(docs, digest=digest))
    groups: dict[str, list[int]] = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    for ids in groups.values():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))


def test_digest_state_carries_on(spark):
    state = exact_dedup.DigestState(spark)
    for rows in ([(1, "d", "a"), (2, "e", "b")], [(3, "d", "c")]):
        state.absorb(spark.createDataFrame(rows, "doc_id long, digest string, locator string"))
    assert sorted(tuple(r) for r in state.current().collect()) == [("d", 3, "c", 2), ("e", 2, "b", 1)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, size):
    sets = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        n = min(size, len(words))
        sets[r["doc_id"]] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    got = by_id(near_dedup.near_duplicates(docs, size))
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (component[i] == i) for i, r in got.items())


def test_encoders_equal_the_library(docs, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    got = by_id(bpe.encode_and_decode(docs, tokenizer))
    for r in docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        own = got[r["doc_id"]]
        assert np.frombuffer(own["ids"], "<u4").tolist() == ids
        assert own["decoded"].decode() == library.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(word_encoder(tokenizer).encode(r["text"]), "<u4").tolist() == ids


def test_words_of_all_letters_and_spaces_encode_as_in_the_library(tokenizer):
    # Made-up words around every character up to the common CJK signs.
    texts = [f"A{chr(c)}b {chr(c)}" for c in range(1, 0x3100)] + ["IT'S 12¾", "", None]
    library = Tokenizer.from_str(tokenizer)
    ids, places = word_encoder(tokenizer).encode_all(pa.array(texts))
    for text, start, end in zip(texts, places, places[1:], strict=False):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[start:end].tolist() == expected == np.frombuffer(word_encoder(tokenizer).encode(text), "<u4").tolist()


def test_edited_counts_equal_fresh_counts(docs, tokenizer):
    made = [(3, 0, " new "), (700, 900, ""), (99_999_999, 5, "end"), (0, 2, None)]
    edits = F.array(*[F.struct(*(F.lit(v).cast(k).alias(n) for v, k, n in zip(e, ("int", "int", "string"), ("start", "removed", "inserted")))) for e in made])
    edited = token_counts.apply_edits(token_counts.build_trees(docs.withColumn("edits", edits), tokenizer, ["edits"]), tokenizer)
    encoder = word_encoder(tokenizer)
    for r in edited.collect():
        assert r["n_tokens"] == r["sums"][0] == len(encoder.encode(r["text"])) // 4
        assert sum(r["leaf_chars"]) == len(r["text"])


def test_repeated_insertions_stay_cheap():
    tree = token_counts.SegmentTree.build("some words " * 200, lambda t: len(t.split()))
    encoded = [tree.replace(600, 0, "and five more words here " * 20, lambda t: len(t.split())) for _ in range(100)]
    assert tree.tokens == len(tree.text.split()) and sum(tree.leaf_chars) == len(tree.text)
    assert max(encoded[50:]) < 5 * token_counts.LEAF_CHARS


def test_ids_beside_a_null_stay_exact(spark, tokenizer):
    ids = [None, 2**53 + 1, 2**62 + 3]
    docs = spark.createDataFrame([(i, "a few words") for i in ids], "doc_id long, text string").coalesce(1)
    packed = packing.pack(packing.pieces(docs, tokenizer))
    trees = token_counts.build_trees(docs.withColumn("edits", F.lit(None).cast("array<struct<start:int,removed:int,inserted:string>>")), tokenizer, ["edits"])
    for found in (packed, token_counts.apply_edits(trees, tokenizer)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)


def test_links_between_blocks_equal_brute_force():
    """Near copies of one made-up text, compared as members of one bucket."""
    draw = random.Random(8)
    base = [str(draw.randrange(500)) for _ in range(120)]
    texts = [[w if draw.random() > share else str(draw.random()) for w in base] for share in (0.0, 0.02, 0.04, 0.06, 0.08, 0.1) for _ in range(12)]
    sets = [near_dedup.shingle_hashes([w.encode() for w in t], 2) for t in texts]
    rows = {"set_id": range(len(sets)), "component": [i // 3 for i in range(len(sets))], "n_shingles": [len(s) for s in sets]}
    rows |= {"signature": [near_dedup.signature(s).tobytes() for s in sets], "shingles": [s.tobytes() for s in sets], "outlier": [True] * len(sets)}
    right = pa.table({k: pa.array(list(v)) for k, v in rows.items()})
    left = right.rename_columns([f"a_{c}" for c in right.column_names])
    found = {(int(a), int(b) // 3) for a, b in zip(*near_dedup.links_between(left, right, 80), strict=True)}
    wanted = set()
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[a + 1 :], a + 1):
            common = len(np.intersect1d(one, other))
            if a // 3 != b // 3 and 100 * common >= 80 * (len(one) + len(other) - common):
                wanted.add((a, b // 3))
    assert found == wanted and 50 < len(wanted)


def test_packing_places_every_token_once(docs, tokenizer):
    size = 128
    rows = packing.pack(packing.pieces(docs, tokenizer, size), size, group_sequences=20).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size
    tokens = sum(r["length"] for r in rows)
    encoder = word_encoder(tokenizer)
    assert tokens == sum(len(encoder.encode(r["text"])) // 4 + 1 for r in docs.collect())
    assert len(sequences) <= 1.02 * tokens / size + 1


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 5, 5, 4, 4])  # best fit from these bins needs a swap to close one
    bins = packing.improve(lengths, np.array([0, 1, 0, 1, 2, 3]), 15)
    assert len(set(bins.tolist())) == 2
    assert np.bincount(bins, lengths).max() <= 15


def test_language_model_counts(docs):
    got = ngram_lm.score(docs, F.col("doc_id") % 7 != 2).collect()
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), b""] for r in docs.collect()}
    counts: dict[bytes, int] = {}
    for i, words in tokens.items():
        for w in words if i % 7 != 2 else ():
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for r in got:
        words = tokens[r["doc_id"]]
        base = sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["train_tokens"], r["held_out"]) == (len(words), n, r["doc_id"] % 7 == 2)
        assert r["n_known"] == sum(w in counts for w in words)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


@pytest.mark.parametrize("frequent_word", [1_000_000, 300, 2])
def test_every_word_is_a_context_of_its_own(docs, monkeypatch, frequent_word):
    """However few words count as frequent, scores equal those from plain counts of all pairs."""
    monkeypatch.setattr(ngram_lm, "FREQUENT_WORD", frequent_word)
    monkeypatch.setattr(ngram_lm, "TOKENS_PER_PART", 5_000)
    trains = F.col("doc_id") % 7 != 2
    mixture = ngram_lm.train(docs.where(trains).select("text"))[1]
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), b""] for r in docs.collect()}
    words, contexts, pairs = Counter(), Counter(), Counter()
    for i, text in tokens.items():
        if i % 7 != 2:
            words.update(text)
            contexts.update([None, *text[:-1]])
            pairs.update(zip([None, *text[:-1]], text, strict=True))
    for r in ngram_lm.score(docs, trains).collect():
        text = tokens[r["doc_id"]]
        before = [None, *text[:-1]]
        counts = ([pairs[p] for p in zip(before, text, strict=True)], [words[w] for w in text], [contexts[c] for c in before])
        assert r["score"] == pytest.approx(mixture.log_probability(*map(np.array, counts)).sum())
        assert r["n_known"] == sum(w in words for w in text)


def test_language_and_quality_on_labelled_texts(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(docs.where(held_out), language_id.train(docs.where(~held_out)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    kept = quality.resample(docs, labels.where("quality = 1 and toxic = 0")).join(labels, "doc_id")
    shares = {r["quality"]: r["kept"] for r in kept.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.3


def test_odd_texts_have_a_defined_language_and_weight(docs):
    model = language_id.train(docs.withColumn("lang", F.lit("xx")))
    got = by_id(language_id.identify(docs, model))
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 3)] == ["und", "und", "und", "xx"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert by_id(quality.resample(docs, docs.limit(0)))[0]["kept"]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (None, [1.0] * 8)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 10, pivots=6)
    whole = np.floor(1024 * vectors).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_search_over_many_blocks_skips_groups_that_lie_too_far(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = 3 * np.eye(8)
    vectors = (centres[np.arange(800) // 100] + draw.normal(size=(800, 8)) / 20).round(3)
    whole = np.floor(1024 * vectors)
    ids = np.arange(800)
    monkeypatch.setattr(vector_search, "GROUP", 100)
    pivots = vector_search.choose_pivots(whole, 8)
    norms = (whole**2).sum(axis=1)
    reach = vector_search.group_reach(vector_search.distances(whole, pivots), norms)
    highest = vector_search.highest_products(vector_search.distances(whole[:5], pivots), norms[:5], reach)
    met = []
    products = vector_search.products
    monkeypatch.setattr(vector_search, "products", lambda q, q_ids, v, v_ids: met.append(v_ids[0]) or products(q, q_ids, v, v_ids))
    vector_search.best_of_block(whole[:5], ids[:5], whole, ids, highest, np.full(5, -np.inf), 10, 0.0)
    assert met == [0]

    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 8 * 150)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_k(rows, F.col("vec_id") % 50 == 0, 10, pivots=8).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 800, 50):
        scores = whole @ whole[q]
        assert got[q] == [(i, scores[i]) for i in np.lexsort((ids, -scores)) if i != q][:10]


def test_search_is_exact_for_large_components(spark):
    """Products of large components that cancel out or meet small ones fit a long, and count in full."""
    vectors = [[3e5, 1.0], [4e5, 0.0], [5e5, 0.0], [1e13, -3e18 / 1024], [2.0, 7.0], [0.0, 1e3]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(np.floor(1024 * x)) for x in v] for v in vectors]
    for query, among in ((0, (0, 1, 2, 4, 5)), (4, (0, 1, 2, 4, 5)), (5, (1, 2, 3, 5))):
        scores = {i: sum(a * b for a, b in zip(whole[i], whole[query], strict=True)) for i in among if i != query}
        want = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:2]
        got = vector_search.top_k(rows.where(F.col("vec_id").isin(*among)), F.col("vec_id") == query, 2, pivots=3)
        assert [(r["vec_id"], r["score"]) for r in got.orderBy("rank").collect()] == want


def test_url_rules_and_model(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://net/x#y": ("net", "/x", "net/", "block"),
        "https://www.casino-win.example.org/en/": ("www.casino-win.example.org", "/en/", None, "block"),
        "https://city-library.example.org/en/9": ("city-library.example.org", "/en/9", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.UrlFilter.train(url_filter.seed_urls(spark)).judge(pages, ["net/"], ["example.net/en/"])
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_url_model_judges_sites_it_was_not_trained_on(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    judged = url_filter.UrlFilter.train(url_filter.seed_urls(spark)).judge(pages, [], [])
    verdicts = {re.sub(r"^(www|m|blog)\.|\.example\.\w+$", "", r["host"]): r["verdict"] for r in judged.collect()}
    assert not verdicts.keys() & {*url_filter.BLOCKED_SITES, *url_filter.ALLOWED_SITES}
    blocked = {"casino-win", "free-bets", "cheap-pills", "adult-x", "ads-track", "spam-farm"}
    assert {site for site, verdict in verdicts.items() if verdict == "block"} == blocked


def test_empty_tables(spark, tmp_path, tokenizer):
    path = str(tmp_path / "none")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    none = spark.read.parquet(path)
    results = [
        exact_dedup.exact_duplicates(none),
        near_dedup.near_duplicates(none),
        ngram_lm.score(none, F.lit(True)),
        packing.pack(packing.pieces(none, tokenizer)),
        language_id.identify(none, language_id.train(none.withColumn("lang", F.lit("en")))),
        quality.resample(none, none),
        bpe.encoding_digests(none, tokenizer),
        vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
