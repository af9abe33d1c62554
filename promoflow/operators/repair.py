"""Value repair: canonical text fields to typed, repaired promotion lines.

All repairs are column expressions over one wide frame of lines; only the count that tells whether a
field is empty on every line of a file looks at other lines, and it reuses the partitioning by file.
Typed dates are read once per distinct text and joined to the lines.
Contract views (support defaults, swaps, coerced amounts, date stages, rejects) are projections
of the same frame, so Catalyst prunes whatever a query does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoflow.functions import dates as D
from promoflow.functions.numbers import coerce_amount, coerce_quantity
from promoflow.functions.text import starts_with_any, strip
from promoflow.operators.joins import broadcast_if_small, spread
from promoflow.rules import DEFAULT_SUPPORT_TYPE, EMPTY_FIELD_DEFAULTS, FIELDS, NO_TV_MODEL, Rules
from promoflow.storage import written_table

DATE_ROLES = ("start", "end")
TEXT_STAGES = ("text", "named", "status", "cands", "amb", "day_first", "month_first", "fb")
DATE_STAGES = (*TEXT_STAGES, "kept", "pool")


def empty_column_defaults(canonical: DataFrame) -> DataFrame:
    """Default a field on every line of a file only when it is NULL on every line of that file.

    Adds ``blank_line`` (every field NULL before defaults) for the reject report.
    """
    form = Window.partitionBy("file_id")  # holds the lines of one form
    blank = F.coalesce(*[F.col(f) for f in FIELDS], F.col("wbw_model")).isNull()
    counts = {f"_n_{f}": F.count(f).over(form) for f in FIELDS}
    lines = canonical.withColumns({"blank_line": blank, **counts})
    filled = {f: F.when(F.col(f"_n_{f}") == 0, F.lit(EMPTY_FIELD_DEFAULTS[f])).otherwise(F.col(f)) for f in FIELDS}
    filled["model_is_text"] = F.when(F.col("_n_model_code") == 0, F.lit(True)).otherwise(F.col("model_is_text"))
    return lines.withColumns(filled).drop(*[f"_n_{f}" for f in FIELDS])


def support_type_default(v: Column, rules: Rules) -> Column:
    """'A SOA' for NULL, placeholders (upper-cased, not stripped) and numerals once dots are removed."""
    placeholder = F.upper(v).isin(*rules.support_placeholders)
    numeral = F.regexp_replace(v, r"\.", "").rlike(r"^\p{Nd}+$")
    return F.when(v.isNull() | placeholder | numeral, F.lit(DEFAULT_SUPPORT_TYPE)).otherwise(v)


def standardize_code(v: Column, rules: Rules) -> Column:
    """Known aliases mapped case-insensitively, anything else upper-cased; NULL becomes 'NA'."""
    c = F.coalesce(v, F.lit("NA"))
    pairs = []
    for k, code in rules.code_aliases.items():
        pairs += [F.lit(k.lower()), F.lit(code)]
    alias = F.try_element_at(F.create_map(*pairs), F.lower(c)) if pairs else F.lit(None).cast("string")
    return F.coalesce(alias, F.upper(c))


def code_like(v: Column, rules: Rules) -> Column:
    """Text that, upper-cased and unstripped, starts with a customer-code prefix."""
    return starts_with_any(F.upper(v), rules.code_prefixes)


def wbw_value(v: Column, has_column: Column, rules: Rules) -> tuple[Column, Column]:
    """(standardised WBW model, is_wbw)."""
    u = F.upper(strip(v))
    none = ~has_column | u.isNull() | u.isin(*rules.wbw_placeholders)
    model = F.when(none, F.lit(NO_TV_MODEL)).otherwise(u)
    flag = F.when(none, F.lit(False)).otherwise(F.length(u) > 3)
    return model, flag


def with_promo_suffix(promo: Column, model: Column, is_wbw: Column) -> Column:
    """On WBW lines the model code is appended to the promotion text."""
    joined = strip(F.concat(strip(F.coalesce(promo, F.lit(""))), F.lit(" "), strip(F.coalesce(model, F.lit("")))))
    return F.when(is_wbw, joined).otherwise(promo)


def date_readings(typed: DataFrame) -> DataFrame:
    """Every reading of each text ``raw`` that does not depend on the line it stands on.

    ``both`` has the day-first and month-first readings, ``pool`` all readings. Each stage is its own
    projection that takes the earlier ones by name, so a part of a text is matched only once.
    """
    texts, c = typed.select("raw"), F.col

    def add(stage: dict[str, Column]) -> None:
        nonlocal texts
        texts = texts.withColumns(stage)

    add({"text": D.clean(c("raw"))})
    add(D.shape(c("text")))
    add({"order": D.word_order(c("text"), c("seps"))})
    add(D.numbers(c("parts"), c("seps"), c("order")))
    either_order = c("day_led") & c("seps").isin(*D.SLASHES_AND_DASHES)
    add(
        {
            "month": D.month_of_word(c("word")),
            "dmy": F.when(c("day_led"), D.make_date(c("c"), c("b"), c("a"))),
            "mdy": F.when(either_order, D.make_date(c("c"), c("a"), c("b"))),
            "ymd": F.when(c("year_led"), D.make_date_in_range(c("a"), c("b"), c("c"))),
            "digits_date": D.digits_date(c("digits")),
        }
    )
    add({"worded": D.worded_date(c("order"), c("a"), c("b"), c("c"), c("month"))})
    add({"named": D.named_date(c("order"), c("word"), c("worded"))})
    add({"status": D.status(c("text"), c("named"))})
    other = c("status") == "other"
    cands = D.candidates(c("text"), c("seps"), c("order"), c("digits_date"), c("dmy"), c("ymd"), c("worded"))
    add({"cands": F.when(other, cands), "amb": F.coalesce(other & either_order, F.lit(False))})
    add({"day_first": F.when(c("amb"), c("dmy")), "month_first": F.when(c("amb"), c("mdy"))})
    add({"both": F.when(c("amb"), D.sorted_dates(c("day_first"), c("month_first")))})
    unread = other & (F.size(c("cands")) == 0) & (~c("amb") | (F.size(c("both")) == 0))
    add({"tokens": F.when(unread, D.fallback_tokens(c("text"))), "unread": unread})
    free = D.fallback_numbers(c("tokens"))
    add(free)
    add({"fb": F.when(c("unread"), D.fallback_readings({name: c(name) for name in free}))})
    add({"pool": D.all_readings(c("cands"), c("both"), c("fb"))})
    return texts.select("raw", *TEXT_STAGES, "both", "pool")


def add_date_stages(lines: DataFrame, role: str, readings: DataFrame) -> DataFrame:
    """Adds the text, status, candidates, ambiguous readings, fallback readings and the pool of one role.

    ``readings`` comes from ``date_readings``. Only which of two ambiguous readings stay depends on the
    line, by its role and processing date.
    """
    p, given = role, lines.columns

    def c(name: str) -> Column:
        return F.col(f"{p}_{name}")

    found = readings.select(*[F.col(name).alias(f"{p}_{name}") for name in readings.columns])
    lines = lines.join(broadcast_if_small(found), c("date_raw") == c("raw"), "left")
    kept = c("both") if role == "start" else D.ambiguous_kept(c("day_first"), c("month_first"), c("both"), F.col("as_of"))
    stages = {
        f"{p}_status": F.coalesce(c("status"), F.lit("missing")),
        f"{p}_amb": F.coalesce(c("amb"), F.lit(False)),
        f"{p}_kept": F.when(c("amb"), kept),
    }
    lines = lines.withColumns(stages)
    dropped = F.size(c("kept")) < F.size(c("both"))
    pool = F.when(dropped, D.all_readings(c("cands"), c("kept"))).otherwise(D.all_or_none(c("pool")))
    return lines.withColumn(f"{p}_pool", pool).select(*given, *[c(name) for name in DATE_STAGES])


def repair_values(lines: DataFrame, rules: Rules) -> DataFrame:
    """All repairs but those of dates on defaulted canonical lines; adds ``kept`` (not rejected) and ``missing``."""
    raw_code = F.col("customer_code")
    c = standardize_code(raw_code, rules)
    n = F.coalesce(F.col("customer_name"), F.lit("NA"))
    lines = lines.withColumns(
        {
            "_c": c,
            "_n": n,
            "support_type_in": F.col("support_type"),
            "unit_support_text": F.col("unit_support"),
            "qty_text": F.col("qty"),
            "start_date_raw": F.col("start_date"),
            "end_date_raw": F.col("end_date"),
            "promo_text_in": F.col("promo_text"),
            "wbw_model_in": F.col("wbw_model"),
        }
    )
    swapped = code_like(F.col("_n"), rules) & ~code_like(F.col("_c"), rules)
    wbw_model, is_wbw = wbw_value(F.col("wbw_model_in"), F.col("has_wbw_col"), rules)
    lines = lines.withColumns(
        {
            "swapped": swapped,
            "customer_code": F.when(swapped, standardize_code(F.col("_n"), rules)).otherwise(F.col("_c")),
            "customer_name": F.when(swapped, F.col("_c")).otherwise(F.col("_n")),
            "support_type": support_type_default(F.col("support_type_in"), rules),
            "unit_support": coerce_amount(F.col("unit_support_text")),
            "qty": coerce_quantity(F.col("qty_text")),
            "wbw_model": wbw_model,
            "is_wbw": is_wbw,
        }
    ).drop("_c", "_n")
    lines = lines.withColumn(
        "promo_text", with_promo_suffix(F.col("promo_text_in"), F.col("model_code"), F.col("is_wbw"))
    )
    missing = F.concat_ws(
        ", ",
        F.when(F.col("model_code").isNull(), F.lit("model_code")),
        F.when(F.col("unit_support").isNull(), F.lit("unit_support")),
        F.when(F.col("promo_text").isNull(), F.lit("promo_text")),
    )
    return lines.withColumn("missing", missing).withColumn("kept", F.col("missing") == "").drop("start_date", "end_date")


def resolve_dates(lines: DataFrame) -> DataFrame:
    """Adds every date stage of both roles, ``start_date``, ``end_date`` and ``clamped``.

    Needs ``start_date_raw``, ``end_date_raw`` (text) and ``as_of`` (the processing date). ``lines`` are
    read twice: each text is worked out once, however many lines and roles have it, and joined back.
    """
    typed = lines.select(F.explode(F.array(*[f"{role}_date_raw" for role in DATE_ROLES])).alias("raw"))
    typed = spread(typed.where(F.col("raw").isNotNull()).distinct(), F.xxhash64("raw"))
    readings = written_table(date_readings(typed), "date-readings")
    for role in DATE_ROLES:
        lines = add_date_stages(lines, role, readings)
    start = D.resolve_start(F.col("start_status"), F.col("start_named"), F.col("start_pool"), F.col("as_of"))
    lines = lines.withColumn("start_date", start)
    clamped = (
        (F.col("start_status") == "other")
        & (F.size(F.col("start_pool")) > 0)
        & (F.coalesce(F.size(F.filter("start_pool", lambda d: d > F.col("as_of"))), F.lit(0)) == 0)
    )
    end = D.resolve_end(F.col("end_status"), F.col("end_named"), F.col("end_pool"), F.col("start_date"))
    return lines.withColumns({"clamped": clamped, "end_date": end})


REPAIRED_COLUMNS = (
    "file_id",
    "submitter",
    "source_file",
    "line_idx",
    "customer_code",
    "customer_name",
    "model_code",
    "model_is_text",
    "support_type",
    "unit_support",
    "qty",
    "start_date",
    "end_date",
    "expected_cost",
    "promo_text",
    "wbw_model",
    "is_wbw",
)


def date_outcome(role: str) -> Column:
    """How a line's date of ``role`` was settled, first match wins."""
    p = role
    resolved = F.col("start_date" if role == "start" else "end_date")
    cands = F.size(F.coalesce(F.col(f"{p}_cands"), F.array())) + F.size(F.coalesce(F.col(f"{p}_kept"), F.array()))
    out = (
        F.when(F.col(f"{p}_status") == "missing", F.lit("missing"))
        .when(F.col(f"{p}_status") == "named", F.lit("named"))
        .when(resolved.isNull(), F.lit("unreadable"))
        .when(F.col(f"{p}_text") == "19000101", F.lit("default"))
        .when(cands == 0, F.lit("fallback"))
    )
    if role == "start":
        out = out.when(F.col("clamped"), F.lit("clamped"))
    return out.when(F.size(F.col(f"{p}_pool")) > 1, F.lit("ambiguous")).otherwise(F.lit("single"))
