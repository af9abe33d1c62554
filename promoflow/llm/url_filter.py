"""Decides for each URL whether its page may enter a corpus: list rules first, then a learned model.

The model is a logistic regression on hashed character n-grams of host and path, fitted on a
small table of labelled URLs. Everything runs as built-in DataFrame and Spark ML expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Labelled hosts and paths for the model. Blocked ones carry the vocabulary of gambling, drug,
# adult, tracking and spam sites; allowed ones are ordinary sites, among them words that share
# letters with blocked ones. They are more, so that a name without any known part is allowed. All
# hosts are under reserved example names.
BLOCKED_SITES = (
    "casino casinos-online grand-casino mobilecasino casino-games roulette-live blackjack-table pokerroom texas-poker video-poker "
    "slotmachine mega-slots jackpots bingo-cash lottery-tickets bookmaker sportsbook betting betting-odds football-bets bets-today "
    "viagra generic-viagra cialis-discount pills weightloss-pills sleeping-pills painkillers-cheap cheap-steroids xanax-noprescription "
    "onlinepharmacy rx-meds meds-discount "
    "porn free-porn pornotube xxx xxxmovies hot-xxx sexshop live-sex sexchat adult adult-movies adultfriends webcam-girls nude-pics "
    "erotic-stories escorts hentai "
    "ads adserver ads-delivery mobile-ads tracker tracking-pixel user-tracking clicktracker banners popunder ad-exchange adclicks "
    "spam spammer bulk-spam linkfarm backlinks buy-backlinks seo-traffic buy-followers free-giftcards free-iphone get-rich-quick "
    "earn-money-fast win-prizes cheap-watches replica-bags"
).split()
ALLOWED_SITES = (
    "news weather library museum university science history cooking garden travel music gallery research archive "
    "school hospital council theatre physics biology recipes football cycling hiking photography painting "
    "astronomy geology economics parliament railway harbour castle village mountain river forest bakery carpentry "
    "chemistry mathematics philosophy linguistics literature poetry grammar dictionary encyclopedia newspaper magazine "
    "radio television cinema orchestra choir opera ballet sculpture pottery knitting sewing woodwork architecture "
    "engineering aviation shipping farming fishing forestry beekeeping veterinary dentist optician insurance banking "
    "courthouse police firebrigade embassy consulate airport station ferry island valley lighthouse aquarium zoo "
    "local-news city-museum open-science book-club town-hall folk-music bird-watch star-maps old-maps art-school "
    "free-software free-speech open-data community-farm organic-farm dairy-farm wind-power windows-repair winter-sports "
    "race-track track-and-field railway-tracks soundtracks adulthood-studies adult-education pillow-maker caterpillars "
    "better-homes alphabets slotted-spoon roads heads-up address uploads pharmacology essex-county middlesex sextant "
    "online-courses mobile-phones video-lessons live-concerts user-manuals family-games train-tickets discount-furniture "
    "nachrichten wetter bibliothek schule wissenschaft kueche garten reise verein rathaus buchhandlung "
    "journal meteo bibliotheque ecole cuisine jardin mairie librairie musique "
    "noticias tiempo biblioteca escuela ciencia cocina jardines viaje ayuntamiento libreria"
).split()
SUBDOMAINS = ("", "www.", "m.", "blog.")
PATHS = ("/en/1204", "/de/77.html", "/fr/5310/", "/es/862", "/", "")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path. Of equally
    long ones, the first in code-point order is taken.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def seed_urls(spark: SparkSession) -> DataFrame:
    """The labelled URL table the filter is trained on by default: url, blocked (0 or 1).

    Every site has each subdomain, ending and path equally often, so that only its name is evidence.
    """
    rows = [
        (f"http://{SUBDOMAINS[i % 4]}{site}.example.{('com', 'org', 'net')[i % 3]}{PATHS[i // 2]}", blocked)
        for blocked, sites in ((1.0, BLOCKED_SITES), (0.0, ALLOWED_SITES))
        for site in sites
        for i in range(12)
    ]
    return spark.createDataFrame(rows, "url string, blocked double")


def _char_ngrams(text: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
    return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substr(text, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))


def with_features(urls: DataFrame, host: Column, path: Column, buckets: int) -> DataFrame:
    """Adds ``_features``: hashed character 3- to 5-grams of host and path, kept apart by a prefix.

    Digits all read as 0, so that page numbers do not count as evidence.
    """
    site, page = F.concat(F.lit("^"), host, F.lit("$")), F.regexp_replace(path, "[0-9]+", "0")
    grams = F.concat(*[_char_ngrams(site, n) for n in (3, 4, 5)], F.transform(_char_ngrams(page, 3), lambda g: F.concat(F.lit("/ "), g)))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True)
    return hashing.transform(urls.withColumn("_grams", grams)).drop("_grams")


class UrlFilter:
    """Logistic regression on hashed character n-grams of host and path."""

    def __init__(self, model: LogisticRegressionModel, buckets: int):
        self.model, self.buckets = model, buckets

    @staticmethod
    def train(labelled: DataFrame, buckets: int = 1 << 16, regularisation: float = 0.01) -> UrlFilter:
        """Fit on a small table of ``url`` and ``blocked``; rows with a null in either are left out."""
        rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("blocked"))
        rows = with_features(rows, host_of(F.col("url")), path_of(F.col("url")), buckets)
        fit = LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=regularisation, maxIter=60)
        return UrlFilter(fit.fit(rows), buckets)

    def judge(self, pages: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
        """One row per page: page_id, host, path, rule, verdict, block_score.

        The longest fitting rule decides; without one, the model does (score of 0.5 or more:
        block). A url that is null or has no ``://`` has an empty host and path, which no rule
        fits and which the model has nothing against: it is allowed. Repeated pages are judged
        alike; other columns of ``pages`` are not read.
        """
        url = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        scored = self.model.transform(with_features(url, F.col("host"), F.col("path"), self.buckets))
        score = F.when(F.col("host") == "", F.lit(0.0)).otherwise(vector_to_array("probability")[1])
        rule = rule_for(F.col("host"), F.col("path"), [*block, *allow])
        verdict = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
        return scored.select("page_id", "host", "path", rule.alias("rule"), score.alias("block_score")).select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce(verdict, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
            "block_score",
        )
