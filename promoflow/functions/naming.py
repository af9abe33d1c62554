"""Promotion names and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promoflow.functions.dates import yyyymmdd_or_na
from promoflow.functions.text import blank_to_na, collapse_spaces, drop_words, lit_array, split_tokens, strip
from promoflow.rules import Rules


def remove_stop_words(text: Column, rules: Rules) -> Column:
    """Drop whole tokens that are stop words (any case); rejoin with single spaces."""
    return F.array_join(drop_words(split_tokens(text), rules.stop_words), " ")


def promotion_name(
    customer_name: Column,
    support_type: Column,
    promo_text: Column,
    budget: Column,
    segment: Column,
    start: Column,
    end: Column,
    rules: Rules,
) -> Column:
    """The finance name of a promotion line, upper-cased with single spaces."""
    customer = blank_to_na(customer_name)
    support = blank_to_na(support_type)
    promo = remove_stop_words(blank_to_na(promo_text), rules)
    period = F.concat(yyyymmdd_or_na(start), F.lit(" TO "), yyyymmdd_or_na(end))
    kind = F.when(F.upper(promo).contains("PRM"), F.lit("PRM")).otherwise(F.lit("PET"))
    hs = F.concat_ws(" - ", F.lit("HS"), kind, budget, promo, support, customer, period)
    plain = F.concat(customer, F.lit(" ("), segment, F.lit(") "), promo, F.lit(" PET "), support, F.lit(" "), period)
    name = F.when(budget.isin(*rules.hs_codes), hs).otherwise(plain)
    return F.upper(strip(collapse_spaces(name)))


def title_case(text: Column, rules: Rules) -> Column:
    """Stop words dropped, abbreviations in capitals, other tokens capitalised."""
    abbreviations = lit_array(a.upper() for a in rules.abbreviations)
    tokens = drop_words(split_tokens(text), rules.stop_words)
    shaped = F.transform(
        tokens,
        lambda t: F.when(F.array_contains(abbreviations, F.upper(t)), F.upper(t)).otherwise(
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
        ),
    )
    return F.array_join(shaped, " ")
