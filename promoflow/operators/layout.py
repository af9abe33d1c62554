"""Layout discovery: from a raw grid to one row per form line with the ten promotion fields.

Every form may be laid out differently, so the layout is data: one row per file naming the form
sheet, the header row, where the body starts and which column holds each field. One static plan
then serves every layout.

Header texts are scored against the synonym lists once per *distinct* label, not once per cell:
the label vocabulary is small and repeats across millions of forms. The scores come back to the
header cells with a single join on the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoflow.functions.similarity import similarity
from promoflow.functions.text import collapse_spaces, contains_any, lit_array, split_tokens, strip
from promoflow.operators.joins import broadcast_if_small, spread
from promoflow.rules import FIELDS, MISSING_TOKENS, Rules

_NON_TEXT_KINDS = ("number", "date", "bool")


def head_rows(sheet_rows: DataFrame, files: DataFrame, rules: Rules) -> DataFrame:
    """Rows that can hold a header or the row below it, of the listed files, each once.

    The row filter reaches the Parquet scan, and only these rows are shuffled by file.
    """
    ids = files.select("file_id")
    rows = sheet_rows.where(F.col("row_idx") <= F.lit(rules.header_search_rows)).select(
        "file_id", "sheet_idx", "sheet_name", "row_idx", "cells"
    )
    rows = rows.join(broadcast_if_small(ids), "file_id", "left_semi").repartition("file_id")
    return rows.groupBy("file_id", "sheet_idx", "row_idx").agg(
        F.first("sheet_name").alias("sheet_name"), F.first("cells").alias("cells")
    )


def sheet_select(rows: DataFrame, rules: Rules) -> DataFrame:
    """Per file, the first sheet whose lower-cased name contains a sheet keyword.

    ``rows`` are all grid rows, of which only the sheet names are read.
    """
    match = contains_any(F.lower(F.col("sheet_name")), rules.sheet_keywords)
    first = F.min(F.struct("sheet_idx", "sheet_name"))
    return (
        rows.where(F.col("sheet_idx").isNotNull() & match)
        .groupBy("file_id")
        .agg(first.alias("s"))
        .select("file_id", F.col("s.sheet_idx").alias("sheet_idx"), F.col("s.sheet_name").alias("sheet_name"))
    )


def header_keyword_score(cells: Column, keywords: tuple[str, ...]) -> Column:
    """How many keywords occur in at least one lower-cased cell text.

    The texts are searched as one, with a character between them that no keyword has.
    """
    text = F.lower(F.concat_ws("\x00", cells["text"]))
    hits = [text.contains(k).cast("int") for k in keywords]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def header_rows(head: DataFrame, sheets: DataFrame, rules: Rules) -> DataFrame:
    """Per file: the best-scoring candidate row (earliest on ties), its cells and the cells of the
    row just below it. Files whose candidates all score 0 are absent.

    The window runs over one sheet's first rows only, so it is bounded by the search depth.
    """
    s = sheets.select("file_id", F.col("sheet_idx").alias("form_sheet"))
    rows = head.join(s, "file_id").where(F.col("sheet_idx") == F.col("form_sheet"))
    w = Window.partitionBy("file_id", "sheet_idx").orderBy("row_idx")
    below = F.when(F.lead("row_idx").over(w) == F.col("row_idx") + 1, F.lead("cells").over(w))
    rows = rows.select(
        "file_id",
        "sheet_idx",
        "row_idx",
        "cells",
        below.alias("below_cells"),
        header_keyword_score(F.col("cells"), rules.header_keywords).alias("score"),
    )
    best = F.max(F.struct("score", (-F.col("row_idx")).alias("neg_row"), "cells", "below_cells"))
    return (
        rows.where((F.col("row_idx") < F.lit(rules.header_search_rows)) & (F.col("score") > 0))
        .groupBy("file_id", "sheet_idx")
        .agg(best.alias("b"))
        .select(
            "file_id",
            "sheet_idx",
            (-F.col("b.neg_row")).cast("int").alias("header_row"),
            F.col("b.score").cast("int").alias("score"),
            F.col("b.cells").alias("header_cells"),
            F.col("b.below_cells").alias("below_cells"),
        )
    )


def normalize_label(text: Column, kind: Column) -> Column:
    """Matching label: line breaks and no-break spaces to spaces, stripped, lower-cased; '' for non-text."""
    cleaned = F.lower(strip(F.translate(text, "\n\r\u00a0", "   ")))
    return F.when((kind == "text") & text.isNotNull(), cleaned).otherwise(F.lit(""))


def header_cells(headers: DataFrame) -> DataFrame:
    """Cells of the header row ('header') and the row below it ('below'), with their labels."""
    both = headers.select(
        "file_id",
        F.inline(
            F.array(
                F.struct(F.lit("header").alias("which"), F.col("header_cells").alias("cells")),
                F.struct(F.lit("below").alias("which"), F.col("below_cells").alias("cells")),
            )
        ),
    ).where(F.col("cells").isNotNull())
    exploded = both.select("file_id", "which", F.posexplode("cells").alias("col_idx", "cell"))
    label = normalize_label(F.col("cell.text"), F.col("cell.kind"))
    return exploded.select(
        "file_id",
        "which",
        F.col("col_idx").cast("int").alias("col_idx"),
        F.col("cell.text").alias("raw"),
        label.alias("label"),
        collapse_spaces(label).alias("display_label"),
    )


def _synonym_table(rules: Rules) -> Column:
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.lit(fi).alias("fi"),
            F.lit(s).alias("synonym"),
            F.lit(si).alias("si"),
            lit_array(s.split()).cast("array<string>").alias("synonym_tokens"),
        )
        for f, fi, s, si in rules.synonym_rows()
    ]
    return F.array(*rows)


def label_scores(labels: DataFrame, rules: Rules) -> DataFrame:
    """Per distinct label: recognised, best score and, per field that it may name, the best synonym and its score.

    The synonym list is a fixed rule table, so each distinct label fans out to a constant number
    of (label, synonym) pairs.
    """
    distinct = spread(labels.select("label").distinct(), F.xxhash64("label"))
    tokens = distinct.withColumn("tokens", split_tokens(F.col("label")))
    pairs = tokens.select("label", "tokens", F.inline(_synonym_table(rules)))
    scored = pairs.select(
        "label",
        "field",
        "fi",
        "synonym",
        "si",
        F.when(F.col("label") == F.col("synonym"), F.lit(100.0))
        .otherwise(similarity(F.col("label"), F.col("synonym"), F.col("tokens"), F.col("synonym_tokens")))
        .alias("score"),
        (F.col("label") == F.col("synonym")).alias("exact"),
    )
    per_field = scored.groupBy("label", "field", "fi").agg(
        F.max(F.struct("score", (-F.col("si")).alias("neg_si"), "synonym")).alias("b"),
        F.max(F.col("exact").cast("int")).alias("exact"),
    )
    field_best = F.struct(
        F.col("fi"),
        F.col("field"),
        F.col("b.score").alias("score"),
        (-F.col("b.neg_si")).alias("si"),
        F.col("b.synonym").alias("synonym"),
    )
    threshold = F.lit(rules.similarity_threshold)
    may_name = (F.col("exact") == 1) | (F.col("b.score") >= threshold)
    agg = per_field.groupBy("label").agg(
        F.max("b.score").alias("best_score"),
        F.max("exact").alias("any_exact"),
        F.collect_list(F.when(may_name, field_best)).alias("field_best"),
    )
    recognised = (F.col("label") != "") & ((F.col("any_exact") == 1) | (F.col("best_score") >= threshold))
    return agg.select(
        "label",
        recognised.alias("recognised"),
        F.when(F.col("label") == "", F.lit(0.0)).otherwise(F.col("best_score")).alias("best_score"),
        "field_best",
    )


def _exclusion_hits(merged: Column, rules: Rules) -> Column:
    hits = []
    for f in FIELDS:
        phrases = [p.lower() for p in rules.exclusions.get(f, ())]
        if not phrases:
            continue
        first = F.get(F.filter(lit_array(phrases), lambda p: merged.contains(p)), 0)
        hits.append(F.when(first.isNotNull(), F.struct(F.lit(f).alias("field"), first.alias("phrase"))))
    if not hits:
        return F.array().cast("array<struct<field:string,phrase:string>>")
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def merge_header_rows(cells: DataFrame, scores: DataFrame, rules: Rules) -> DataFrame:
    """Per (file, header column): merged label, whether the lower row was used, its field scores
    and the fields it is barred from."""
    info = scores.select("label", "recognised", "field_best")
    j = cells.join(info, "label", "left")
    entry = F.struct("label", "display_label", F.coalesce("recognised", F.lit(False)).alias("rec"), "field_best")
    per_col = j.groupBy("file_id", "col_idx").agg(
        F.first(F.when(F.col("which") == "header", entry), ignorenulls=True).alias("h"),
        F.first(F.when(F.col("which") == "below", entry), ignorenulls=True).alias("b"),
    )
    h_rec = F.col("h.rec")
    b_rec = F.coalesce(F.col("b.rec"), F.lit(False))
    use_b = ~h_rec & b_rec
    merged = F.when(use_b, F.col("b.label")).otherwise(F.col("h.label"))
    out = per_col.where(F.col("h").isNotNull()).select(
        "file_id",
        "col_idx",
        merged.alias("merged"),
        use_b.alias("used_lower"),
        F.when(use_b, F.col("b.field_best")).otherwise(F.col("h.field_best")).alias("field_best"),
    )
    return out.withColumn("display", collapse_spaces(F.col("merged"))).withColumn(
        "barred", _exclusion_hits(F.col("merged"), rules)
    )


def column_exclusions(merged: DataFrame) -> DataFrame:
    """(file, column, field, first matching phrase) for every barred pair."""
    return merged.select("file_id", "col_idx", F.explode("barred").alias("x")).select(
        "file_id", "col_idx", F.col("x.field").alias("field"), F.col("x.phrase").alias("phrase")
    )


def _not_barred(field: str) -> Column:
    return ~F.exists(F.col("barred"), lambda x: x["field"] == F.lit(field))


def field_claims(merged: DataFrame, rules: Rules) -> DataFrame:
    """Per (file, field), the column the field claims: the leftmost exact match when there is one,
    else the best similar header scoring at least the threshold (earlier synonym, then leftmost
    column, on ties). Barred columns never qualify. ``exact`` tells which rule gave the claim.
    """
    cand = merged.select("file_id", "col_idx", "merged", "barred", F.explode("field_best").alias("fb"))
    field = F.col("fb.field")
    barred = F.exists(F.col("barred"), lambda x: x["field"] == field)
    synonyms = F.create_map(*[x for f in FIELDS for x in (F.lit(f), lit_array(rules.synonyms.get(f, ())))])
    exact = F.array_contains(F.try_element_at(synonyms, field), F.col("merged"))
    similar = (F.col("merged") != "") & (F.col("fb.score") >= F.lit(rules.similarity_threshold))
    cand = cand.where(~barred & (exact | similar)).select(
        "file_id",
        "col_idx",
        field.alias("field"),
        exact.cast("int").alias("exact"),
        F.col("fb.score").alias("score"),
        F.col("fb.si").alias("si"),
        F.col("fb.synonym").alias("synonym"),
    )
    is_exact = F.col("exact") == 1
    rank = F.struct(
        F.col("exact"),
        F.when(is_exact, F.lit(0.0)).otherwise(F.col("score")).alias("s"),
        F.when(is_exact, F.lit(0)).otherwise(-F.col("si")).alias("neg_si"),
        (-F.col("col_idx")).alias("neg_col"),
        F.col("score"),
        F.col("synonym"),
    )
    return (
        cand.groupBy("file_id", "field")
        .agg(F.max(rank).alias("b"))
        .select(
            "file_id",
            "field",
            (-F.col("b.neg_col")).cast("int").alias("col_idx"),
            (F.col("b.exact") == 1).alias("exact"),
            F.when(F.col("b.exact") == 1, F.lit(100.0)).otherwise(F.col("b.score")).alias("score"),
            F.col("b.synonym").alias("synonym"),
        )
    )


def column_map_exact(claims: DataFrame) -> DataFrame:
    """Per (file, field), the leftmost unbarred column whose merged label equals a synonym."""
    return claims.where(F.col("exact")).select("file_id", "field", "col_idx")


def column_map_fuzzy(claims: DataFrame) -> DataFrame:
    """Per (file, field) without an exact match, the most similar unbarred header scoring enough."""
    return claims.where(~F.col("exact")).select("file_id", "field", "col_idx", "score", "synonym")


def _field_order() -> Column:
    return F.array_position(lit_array(FIELDS), F.col("field")).cast("int")


def settle_claims(claims: DataFrame) -> DataFrame:
    """Kept (file, column, field) after settling columns claimed by several fields.

    Exact beats fuzzy, then the higher score, then the field listed first; losers stay unmapped.
    """
    rank = F.struct(F.col("exact").cast("int"), "score", (-_field_order()).alias("neg_fo"), "field")
    winners = claims.groupBy("file_id", "col_idx").agg(F.max(rank).alias("w"))
    return winners.select("file_id", "col_idx", F.col("w.field").alias("field"))


def wbw_columns(merged: DataFrame, kept: DataFrame) -> DataFrame:
    """Per file, the leftmost column not kept by a field whose label mentions both WBW and MODEL."""
    upper = F.upper(F.col("merged"))
    cand = merged.where(upper.contains("WBW") & upper.contains("MODEL")).select("file_id", "col_idx", "display")
    cand = cand.join(kept.select("file_id", "col_idx"), ["file_id", "col_idx"], "left_anti")
    return (
        cand.groupBy("file_id")
        .agg(F.min(F.struct("col_idx", "display")).alias("w"))
        .select("file_id", F.col("w.col_idx").alias("col_idx"), F.col("w.display").alias("label"))
    )


def layouts(headers: DataFrame, merged: DataFrame, kept: DataFrame, wbw: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file with a header: form sheet, body start, the column of every field and the
    file's submitter, base name and reference date."""
    two_row = merged.groupBy("file_id").agg(F.max(F.col("used_lower").cast("int")).alias("two"))
    cols = kept.groupBy("file_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("col_idx"))).cast("int").alias(f"{f}_col") for f in FIELDS]
    )
    base = headers.join(two_row, "file_id", "left").select(
        "file_id",
        "sheet_idx",
        "header_row",
        (F.coalesce(F.col("two"), F.lit(0)) == 1).alias("two_row"),
    )
    base = base.withColumn("body_start", (F.col("header_row") + 1 + F.col("two_row").cast("int")).cast("int"))
    out = base.join(cols, "file_id", "left").join(
        wbw.select("file_id", F.col("col_idx").cast("int").alias("wbw_col")), "file_id", "left"
    )
    return out.join(files.select("file_id", "submitter", "source_file", "as_of"), "file_id")


def _cell_text(col_idx: Column) -> Column:
    cell = F.get(F.col("cells"), col_idx)
    text = cell["text"]
    return F.when(col_idx.isNotNull() & ~text.isin(*MISSING_TOKENS), text)


def body_rows(sheet_rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Form-sheet rows at or after the body start, copies included, with their file's layout.

    The layout (one row per file) joins by broadcast when it is small.
    """
    lay = broadcast_if_small(layout.withColumnRenamed("sheet_idx", "form_sheet"))
    rows = sheet_rows.where(F.col("row_idx").isNotNull()).select("file_id", "sheet_idx", "row_idx", "cells")
    in_body = (F.col("sheet_idx") == F.col("form_sheet")) & (F.col("row_idx") >= F.col("body_start"))
    return rows.join(lay, "file_id").where(in_body)


def canonical_lines(body: DataFrame) -> DataFrame:
    """Every body row of every form, each once, projected onto the ten fields (blank rows kept).

    A field is NULL when unmapped, beyond the row, blank or a missing-value token. Only the fields are
    shuffled by file, not the cells and layouts that they come from.
    """
    model_kind = F.get(F.col("cells"), F.col("model_code_col"))["kind"]
    lines = body.select(
        "file_id",
        "submitter",
        "source_file",
        (F.col("row_idx") - F.col("body_start")).cast("int").alias("line_idx"),
        F.col("row_idx").alias("sheet_row"),
        *[_cell_text(F.col(f"{f}_col")).alias(f) for f in FIELDS],
        (~F.coalesce(model_kind.isin(*_NON_TEXT_KINDS), F.lit(False))).alias("model_is_text"),
        _cell_text(F.col("wbw_col")).alias("wbw_model"),
        F.col("wbw_col").isNotNull().alias("has_wbw_col"),
        "as_of",
    )
    key = ("file_id", "line_idx")
    rest = F.struct(*[c for c in lines.columns if c not in key])
    once = spread(lines, "file_id").groupBy(*key).agg(F.first(rest).alias("line"))
    return once.select(*key, "line.*").select(*lines.columns)
