"""Block or allow URLs: rules for hosts and paths first, then a classifier on character n-grams.

Everything runs as DataFrame expressions and Spark ML stages, without Python on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 14

# A small labelled table: words for what corpora leave out, and for ordinary sites, alone or with common parts of names.
UNWANTED = ("casino", "casinos", "slots", "poker", "roulette", "jackpot", "betting", "bet", "bets", "gambling", "lottery", "pills", "viagra", "diet-pills",
            "adult", "adults-only", "porn", "xxx", "escorts", "spam", "spammer", "link-farm", "ad", "ads", "adserver", "banner-ads", "tracker", "clicks",
            "warez", "cracks", "torrents", "payday-loans")
ORDINARY = ("city-library", "museum", "university", "daily-news", "weather", "cooking", "gardening", "history", "science-notes",
            "open-data", "travel", "the-other-one", "thinking", "nation", "station", "northern", "health-care", "schools", "music", "books",
            "railway", "thread", "theatre", "translation", "anthology", "rivers", "mountains", "chess-club", "astronomy", "handmade")
PARTS = ("best", "my", "new", "online", "shop", "world", "zone", "24")
HOSTS = tuple(f"{front}{{}}.{end}" for front in ("", "www.", "blog.", "m.") for end in ("com", "org", "net", "example.com"))
PATHS = ("/{}/{}", "/{}/{}.html", "/{}/{}/", "/")
INVENTED = 500  # ordinary sites whose names mean nothing, so that an unknown name alone is no reason to block


@dataclass(frozen=True)
class HostRule:
    """Holds for the host, its subdomains, and paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (HostRule("net", "/", "block"), HostRule("example.net", "/en/", "allow"),
         HostRule("example.com", "/de/", "block"), HostRule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(kind: str, value: Column) -> Column:
    marked = F.concat(F.lit("^"), F.replace(value, F.lit("."), F.lit("$.^")), F.lit("$"))
    sizes = [F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - n + 1)),
                         lambda i, n=n: F.concat(F.lit(kind), F.substring(marked, i, F.lit(n)))) for n in (3, 4, 5)]
    # The dots of a host cut it into names that mean something on their own.
    return F.filter(F.array_distinct(F.concat(*sizes)), lambda g: ~g.contains(".")) if kind == "h" else F.array_distinct(F.concat(*sizes))


def _features(df: DataFrame) -> DataFrame:
    path = F.regexp_replace("path", "[0-9]+", "0")  # which number a page has says nothing
    grams = df.withColumn("grams", F.concat(_grams("h", F.col("host")), _grams("p", path)))
    return HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="features", binary=True).transform(grams)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``label`` (1: block) of the built-in table."""
    rng = Random(1)
    invented = ["".join(rng.choice("eeetttaaoonnihsrdlu") for _ in range(rng.randint(4, 10))) for _ in range(INVENTED)]
    rows = []
    for label, words in ((1.0, UNWANTED), (0.0, ORDINARY)):
        names = [name for w in words for name in (w, *(f"{p}-{w}" for p in PARTS), *(f"{w}-{p}" for p in PARTS))]
        # Every name stands under every kind of host, so that these say nothing about the label.
        for host in (h.format(name) for name in (names if label else names + invented) for h in HOSTS):
            path = rng.choice(PATHS).format(rng.choice(("en", "de", "fr", "es", "news", "item")), rng.randint(1, 9999))
            rows.append((f"https://{host}{path}", label))
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def train_urls(labelled: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on hashed n-grams of host and path, from ``url`` and ``label``."""
    parts = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")
    return LogisticRegression(regParam=0.0001, standardization=False, maxIter=100).fit(_features(parts))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, key: str = "page_id", url: str = "url",
               rules: tuple[HostRule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``score`` (0 to 1, higher: block).

    The longest rule that fits decides, else the score (block from 0.5 on). A url
    that is null or lacks ``://`` has an empty host and path, which the classifier
    judges like any other. Repeated rows stay. Other columns are ignored.
    """
    parts = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = model.transform(_features(parts)).withColumn("score", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (scored.withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce(F.col("found.verdict"), F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score"))
