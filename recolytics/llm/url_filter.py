"""Allow or block URLs: written rules first, boosted trees on lexical features for the rest.

The URLs that a rule decides are the labelled examples the trees learn from.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.operators.common import join_dimension, materialize


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and every path that starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "ending_blocked")
# Most labelled URLs the trees are fitted on, chosen by the hash of the URL.
MAX_LABELLED = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty when the URL is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def _count(text: Column, what: str) -> Column:
    """Number of characters of `text` that are in the character class `what`."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{what}]", ""))


def lexical_features(url: Column, path: Column) -> dict[str, Column]:
    """Length, path depth, digit share, character entropy in bits and number of query parameters."""
    text = F.coalesce(url, F.lit(""))
    length = F.length(text)
    of_character = lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length
    entropy = F.aggregate(
        F.array_distinct(F.split(text, "")),
        F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(-of_character(c) * F.log2(of_character(c))),
    )
    return {
        "length": length.cast("double"),
        "depth": _count(path, "/").cast("double"),
        "digit_ratio": F.when(length > 0, _count(text, "0-9") / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": _count(F.regexp_extract(text, r"(?s)\?([^#]*)", 1), "=").cast("double"),
    }


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Host, path, deciding rule and verdict of every row's URL.

    Reads page_id and url only. The longest fitting rule decides. Where none
    fits, the verdict comes from trees fitted on at most `max_labelled` of the
    distinct URLs that a rule decides; how often a host or path ending is
    blocked is counted over all of them. If the rules give a single verdict, it
    is that verdict, and without any it is `allow`. Null and malformed URLs have
    empty host and path and are judged like any other URL without a rule.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = parsed.withColumns({"rule": rule, "rule_verdict": verdict})
    featured = ruled.withColumns(
        lexical_features(F.col("url"), F.col("path"))
        | {
            "suffix": F.regexp_extract("host", r"[^.]*$", 0),
            "ending": F.regexp_extract("path", r"(\.[A-Za-z0-9]{1,5}|/)$", 1),
        }
    )

    decided = featured.where("rule IS NOT NULL").withColumns({
        "label": (F.col("rule_verdict") == "block").cast("double"), "h": F.xxhash64("url")
    })
    total, blocked, urls = decided.agg(
        F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0)), F.approx_count_distinct("h")
    ).first()
    if blocked in (0, total):
        rest = F.lit("block" if blocked else "allow")
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", rest).alias("verdict"))

    prior = blocked / total
    statistics = {
        name: materialize(
            decided.groupBy(name).agg(((F.sum("label") + prior) / (F.count("label") + 1)).alias(f"{name}_blocked")), name
        )
        for name in ("suffix", "ending")
    }
    # the smallest hashes: a range that surely holds enough of them, so that few rows meet to be sorted
    below = int(-(2**63) + min(1.0, 2 * max_labelled / urls) * (2**64 - 1))
    sample = materialize(
        decided.where(F.col("h") <= F.lit(min(below, 2**63 - 1))).dropDuplicates(["url"]).orderBy("h", "url").limit(max_labelled),
        "labelled-urls",
    )

    def vectors(rows: DataFrame) -> DataFrame:
        for name, blocked_share in statistics.items():
            rows = join_dimension(rows, blocked_share, name).fillna(prior, [f"{name}_blocked"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(vectors(sample))
    predicted = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(vectors(featured)).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", predicted).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the pages table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
