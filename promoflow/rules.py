"""Rule data of the promotion-form job.

Every list here is business data kept by the finance team: which header texts name which field,
which words mark a header row, which support types map to which reason code, and so on. The
defaults below are the values the forms are written against; pass a modified ``Rules`` to any
operator to change them without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten promotion fields, in the order that settles competing header claims.
FIELDS: tuple[str, ...] = (
    "customer_code",
    "customer_name",
    "model_code",
    "support_type",
    "unit_support",
    "qty",
    "start_date",
    "end_date",
    "expected_cost",
    "promo_text",
)

# Header synonyms per field, in matching order (lower-case, as labels are normalised).
DEFAULT_SYNONYMS: dict[str, tuple[str, ...]] = {
    "customer_code": ("customer code", "customercode"),
    "customer_name": ("customer name", "account", "customername"),
    "model_code": ("model code", "model.suffix", "model", "product code", "sku", "product"),
    "support_type": ("type of support",),
    "unit_support": ("soa/unit", "soa / unit", "additional soa", "dc/unit", "dc"),
    "qty": (
        "expected sell-out",
        "sell-out estimated qty",
        "sell-out expected",
        "sell out",
        "projected sell",
        "qty",
        "quantity",
        "expected",
    ),
    "start_date": ("startdate",),
    "end_date": ("end date",),
    "expected_cost": ("expected cost", "total additional support amt"),
    "promo_text": ("name of promotion", "details", "comments"),
}

# Phrases that bar a header from a field when the label contains them (lower-case).
DEFAULT_EXCLUSIONS: dict[str, tuple[str, ...]] = {
    "support_type": ("soa", "invoice before soa", "① soa"),
    "unit_support": ("invoice before soa", "current soa", "total soa", "① soa"),
    "qty": ("expected sell-in", "sell-in quantity"),
    "start_date": ("request date",),
    "end_date": ("request date",),
    "expected_cost": ("total soa",),
}

# Sheet-name fragments that mark the sheet holding the form (matched lower-case).
DEFAULT_SHEET_KEYWORDS: tuple[str, ...] = ("pet form", "spgm request", "av spgm")

# Words whose presence in a row's cells marks it as the header row.
DEFAULT_HEADER_KEYWORDS: tuple[str, ...] = ("customer", "account", "model", "sell", "soa", "code", "date")

# Cell texts that a spreadsheet reader treats as blank.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Upper-cased support types that mean "no support type given".
DEFAULT_SUPPORT_PLACEHOLDERS: tuple[str, ...] = ("NA", "N/A", "NONE", "-", "NULL")
DEFAULT_SUPPORT_TYPE = "A SOA"

# Upper-cased WBW TV model values that mean "not a weekly bonus window line".
DEFAULT_WBW_PLACEHOLDERS: tuple[str, ...] = ("NA", "NA1", "NA2", "NA3", "NO TV MODEL", "", "NONE", "N/A", "NO", "NULL")
NO_TV_MODEL = "NO TV MODEL"

# Customer code aliases (lower-cased form -> code).
DEFAULT_CODE_ALIASES: dict[str, str] = {"he key indy": "HEKEYINDY", "he-key-indy": "HEKEYINDY"}

# Upper-cased prefixes of text that looks like a customer code.
DEFAULT_CODE_PREFIXES: tuple[str, ...] = (
    "IE", "GB", "OB", "JE", "GG", "SE", "HE", "RA", "10", "11", "13", "18", "50", "55", "74",
)

# Support type (stripped, upper-cased) -> finance reason code; programme type is 'Lumpsum'.
DEFAULT_REASON_CODES: dict[str, tuple[str, ...]] = {
    "TM_R03": ("TM_R03", "DISPLAY SUPPORT REBATE"),
    "TM_R12": ("TM_R12", "NTSI", "ADDITIONAL SELL IN REBATE"),
    "TM_C01": ("TM_C01", "CO-OP", "COOP", "CO-OP AD", "CO-OP AD.", "CO-OP ADVERTISING", "COP"),
    "TM_P01": ("TM_P01", "PRICE PROTECTION"),
    "TM_Z02": ("TM_Z02", "SOA", "SELL OUT SUPPORT REBATE", "A SOA", "A-SOA"),
}
PROGRAM_TYPE = "Lumpsum"

# Model-code prefixes of each budget division.
DEFAULT_DIVISION_PREFIXES: dict[str, tuple[str, ...]] = {
    "CDT": ("DB", "DF"),
    "CNT": ("GB", "GM", "GS"),
    "DFT": ("F4", "FW", "FD", "F2", "FH", "LS", "WT", "S3", "W4"),
}

# Budget division codes.
DEFAULT_DIVISION_CODES: tuple[str, ...] = ("GNT", "GJT", "GLT", "DFT", "CNT", "GTT", "PNT", "CDT", "PCT", "GKT")

# Model-code suffixes of audio-visual products (dots are literal).
DEFAULT_AV_SUFFIXES: tuple[str, ...] = (
    "PNT", "DGBRLLK", "CEUSCL2", ".ABEUBK", "AGBRLLK",
    ".ABEUWH", ".ABSWBK", ".ABSWWH", "AGBRLLX", "BGBRLLK",
    "EGBRLLK", "BGBRJJK", "ABEUWHF", "CGBRLLK", "AGBRLLZ",
    "CGBRLBI", "CGBRLBK", "CEUSLLK", "AEUSLLA", "AEUSLLB",
)

# Model-code suffixes of televisions.
DEFAULT_TV_SUFFIXES: tuple[str, ...] = ("GLT", ".AEK", "AEKQ", "AEKW", "AEKM", "AEKD")

# Budgets named with the "HS" template.
DEFAULT_HS_CODES: tuple[str, ...] = ("CDT", "CNT", "DFT")

# Tokens kept in capitals by title casing.
DEFAULT_ABBREVIATIONS: tuple[str, ...] = (
    "AV", "TV", "SOA", "UK", "EE", "QNED", "OLED", "HDR", "UHD", "AI", "LG", "FOC", "WBW",
)

# Internal words removed from promotion text.
DEFAULT_STOP_WORDS: tuple[str, ...] = ("CIH", "EXRTIS")

# Validation messages, in reporting order.
VALIDATION_MESSAGES: tuple[str, ...] = (
    "Missing Customer Type",
    "Missing Requestor",
    "Missing Currency",
    "Invalid Start Date",
    "Invalid End Date",
    "Missing Model Code",
    "Missing Additional SOA",
    "Missing Expected Sell-Out",
)

EXPAND_ERROR = "Could not calculate apply months"

# Defaults for fields that are empty on every line of a form.
EMPTY_FIELD_DEFAULTS: dict[str, str] = {
    "customer_code": "NA",
    "customer_name": "NA",
    "model_code": "NA",
    "support_type": "NA",
    "unit_support": "0",
    "qty": "0",
    "start_date": "19000101",
    "end_date": "19000101",
    "expected_cost": "NA",
    "promo_text": "NA",
}

# Keys that merge repeated lines of one form.
DEFAULT_GROUP_KEYS: tuple[str, ...] = (
    "customer_name",
    "customer_code",
    "model_code",
    "start_date",
    "end_date",
    "unit_support",
    "promo_text",
    "is_wbw",
)


@dataclass(frozen=True)
class Rules:
    """Overridable rule set; the defaults are the current form template's rules."""

    synonyms: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_SYNONYMS))
    exclusions: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_EXCLUSIONS))
    sheet_keywords: tuple[str, ...] = DEFAULT_SHEET_KEYWORDS
    header_keywords: tuple[str, ...] = DEFAULT_HEADER_KEYWORDS
    header_search_rows: int = 13
    similarity_threshold: float = 85.0
    support_placeholders: tuple[str, ...] = DEFAULT_SUPPORT_PLACEHOLDERS
    wbw_placeholders: tuple[str, ...] = DEFAULT_WBW_PLACEHOLDERS
    code_aliases: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_CODE_ALIASES))
    code_prefixes: tuple[str, ...] = DEFAULT_CODE_PREFIXES
    reason_codes: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_REASON_CODES))
    division_prefixes: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_DIVISION_PREFIXES))
    division_codes: tuple[str, ...] = DEFAULT_DIVISION_CODES
    av_suffixes: tuple[str, ...] = DEFAULT_AV_SUFFIXES
    tv_suffixes: tuple[str, ...] = DEFAULT_TV_SUFFIXES
    hs_codes: tuple[str, ...] = DEFAULT_HS_CODES
    abbreviations: tuple[str, ...] = DEFAULT_ABBREVIATIONS
    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS
    group_keys: tuple[str, ...] = DEFAULT_GROUP_KEYS

    def synonym_rows(self) -> list[tuple[str, int, str, int]]:
        """(field, field order, synonym, synonym order) for every synonym."""
        return [
            (f, fi, s, si)
            for fi, f in enumerate(FIELDS)
            for si, s in enumerate(self.synonyms.get(f, ()))
        ]

    def exclusion_rows(self) -> list[tuple[str, str, int]]:
        """(field, phrase, phrase order) for every exclusion phrase, lower-cased."""
        return [
            (f, p.lower(), pi)
            for f in FIELDS
            for pi, p in enumerate(self.exclusions.get(f, ()))
        ]

    def reason_lookup(self) -> dict[str, str]:
        return {v: code for code, variants in self.reason_codes.items() for v in variants}
