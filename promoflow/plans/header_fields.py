"""Proposes a field for header labels that the synonym lists leave unmapped.

The classifier learns from the headers that equal a synonym. Its features are the character n-grams
of a label, so it can place new spellings and new combinations of known words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoflow.functions.text import collapse_spaces
from promoflow.storage import written_table

GRAM_SIZES = (2, 3, 4)
FEATURES = 1 << 14
FOLDS = 5


def character_grams(label: Column) -> Column:
    """The distinct n-grams of the label, whose ends and gaps count as single spaces."""
    text = F.concat(F.lit(" "), collapse_spaces(label), F.lit(" "))

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return F.array_distinct(F.concat(*map(grams, GRAM_SIZES)))


def trained(examples: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learns ``field`` from ``features``; the result adds ``proposed_field`` and ``probability``."""
    fields = StringIndexer(inputCol="field", outputCol="field_index", stringOrderType="alphabetAsc").fit(examples)
    model = NaiveBayes(labelCol="field_index", smoothing=0.1).fit(fields.transform(examples))
    names = IndexToString(inputCol="prediction", outputCol="proposed_field", labels=fields.labels)

    def propose(labels: DataFrame) -> DataFrame:
        told = names.transform(model.transform(labels))
        return told.withColumn("probability", F.array_max(vector_to_array("probability"))).drop("rawPrediction", "prediction")

    return propose


def propose_fields(headers: DataFrame) -> DataFrame:
    """One row per unmapped label: label, columns, files, proposed_field, probability, held_out_accuracy.

    ``headers`` has one row per header column: ``file_id``, ``label``, ``field`` (the field whose
    synonym the label equals, else NULL) and ``mapped`` (whether the column is in use at all).
    ``held_out_accuracy`` is the share of exactly matched columns whose field is found by a model that
    never saw their label. Without exact matches nothing is proposed: the last three are NULL.
    """
    columns = [F.count(F.lit(1)).alias("columns"), F.countDistinct("file_id").alias("files")]
    labels = headers.where("label != ''").groupBy("label").agg(F.max("field").alias("field"), F.max("mapped").alias("mapped"), *columns)
    labels = written_table(labels.withColumn("fold", F.pmod(F.xxhash64("label"), F.lit(FOLDS))), "header-labels")
    features = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    labels = features.transform(labels.withColumn("grams", character_grams(F.col("label")))).drop("grams")
    examples, unmapped = labels.where("field is not null"), labels.where("field is null and not mapped").drop("field")

    right = total = 0
    for fold in sorted(r[0] for r in examples.select("fold").distinct().collect()):
        known = examples.where(F.col("fold") != fold)
        if known.isEmpty():
            continue
        judged = trained(known)(examples.where(F.col("fold") == fold))
        hits, tried = judged.agg(F.sum(F.when(F.col("proposed_field") == F.col("field"), F.col("columns")).otherwise(0)), F.sum("columns")).first()
        right, total = right + hits, total + tried
    if examples.isEmpty():
        proposed = unmapped.withColumns({"proposed_field": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    else:
        proposed = trained(examples)(unmapped)
    accuracy = F.lit(right / total if total else None).cast("double")
    return proposed.select("label", "columns", "files", "proposed_field", "probability", accuracy.alias("held_out_accuracy"))
