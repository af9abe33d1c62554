"""Classification of model codes and support types by the finance rule tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promoflow.functions.text import contains_any, ends_with_any, starts_with_any, strip
from promoflow.rules import PROGRAM_TYPE, Rules


def budget_allocation(model: Column, rules: Rules) -> Column:
    """Budget division: AV suffix, TV suffix, division code, division prefix, else 'NA'."""
    m = F.upper(strip(model))
    out = F.when(ends_with_any(m, rules.av_suffixes), F.lit("PNT")).when(
        ends_with_any(m, rules.tv_suffixes), F.lit("GLT")
    )
    out = out.when(m.isin(*rules.division_codes), m)
    for division, prefixes in rules.division_prefixes.items():
        out = out.when(starts_with_any(m, prefixes), F.lit(division))
    return out.otherwise(F.lit("NA"))


def product_type(model: Column, rules: Rules) -> Column:
    """'Division' when the code contains a division code, else 'Model'."""
    m = F.upper(strip(model))
    return F.when(contains_any(m, rules.division_codes), F.lit("Division")).otherwise(F.lit("Model"))


def reason_code(support: Column, rules: Rules) -> tuple[Column, Column]:
    """(reason code, programme type) by exact lookup of the stripped, upper-cased support type."""
    pairs = []
    for variant, code in rules.reason_lookup().items():
        pairs += [F.lit(variant), F.lit(code)]
    found = F.try_element_at(F.create_map(*pairs), F.upper(strip(support)))
    return F.coalesce(found, F.lit("NA")), F.when(found.isNotNull(), F.lit(PROGRAM_TYPE)).otherwise(F.lit("NA"))


def model_segment(model: Column, model_is_text: Column, rules: Rules) -> Column:
    """'AV' or 'TV' by exact (case- and space-sensitive) suffix; 'UNKNOWN' for non-text cells."""
    return (
        F.when(ends_with_any(model, rules.av_suffixes), F.lit("AV"))
        .when(ends_with_any(model, rules.tv_suffixes), F.lit("TV"))
        .when(~F.coalesce(model_is_text, F.lit(True)), F.lit("UNKNOWN"))
        .otherwise(F.lit("NA"))
    )
