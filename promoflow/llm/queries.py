"""Ready-made jobs over the corpus tables in one folder: ``documents``, ``embeddings``, ``pages``, ``labels``.

Each takes the session and the folder and returns a DataFrame. Paths are only handed to Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoflow.llm import bpe, exact_dedup, hard_negatives, language_id, near_dedup, ngram_lm, packing, quality, repeated_spans, url_filter, vector_search, whitening
from promoflow.llm.encoding import tokenizer_json

BLOCK_RULES = ("net/", "example.com/de/")
ALLOW_RULES = ("example.net/en/", "org/fr/")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The document's fold: a checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text, the number of copies and the digest."""
    found = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_locator")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies by two-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text; one fold in seven is held out of the counts."""
    return ngram_lm.score(table(spark, folder, "documents"), fold(7) != 2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(table(spark, folder, "documents"), tokenizer_json()))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every text; one fold in four is held out of training."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all vectors."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the longest rule or else by the model."""
    urls = url_filter.UrlFilter.train(url_filter.seed_urls(spark))
    return urls.judge(table(spark, folder, "pages"), BLOCK_RULES, ALLOW_RULES)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text, with digests of its ids and of what they decode to."""
    return bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_json())


def good_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 and toxic = 0")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its importance weight towards good text, and whether it is drawn."""
    return quality.resample(table(spark, folder, "documents"), good_examples(spark, folder))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector for each of its positives.

    Every seventh vector takes the next of the ten labels, so that some labels contradict the vectors.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every vector; equal vectors count once in the fit."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the runs of 35 words that occur twice."""
    kept = repeated_spans.without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
