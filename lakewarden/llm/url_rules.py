"""Judge URLs by a list of rules, and the unlisted ones by association rules.

The URLs that the list judges are labelled examples. FP-growth mines which
combinations of URL tokens go with a verdict; combinations with enough support
and confidence become rules. Each mined rule is filed under one of its tokens, so
a URL is compared only with rules that it shares a token with.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "verdict:"
DEFAULT_VERDICT = "allow"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def listed_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null."""
    fits = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct host labels, path segments and query names of a URL. Numbers are left out."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    parts = (("host:", F.split(host, r"\.")), ("path:", F.split(path, "/")), ("query:", names))

    def tokens(kind: str, words: Column) -> Column:
        return F.transform(F.filter(words, lambda word: ~word.rlike("^[0-9]*$")), lambda word: F.concat(F.lit(kind), word))

    return F.array_sort(F.array_distinct(F.concat(*(tokens(kind, words) for kind, words in parts))))


def mine_rules(examples: DataFrame, least_support: float = 0.005, least_confidence: float = 0.8) -> DataFrame:
    """(tokens, verdict, confidence, support): the token combinations that go with a verdict.

    ``examples`` has an array ``tokens`` and a ``verdict`` per row.
    """
    items = examples.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    outcome = F.col("consequent")[0]
    return model.associationRules.where(outcome.startswith(VERDICT)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(outcome, ":", -1).alias("verdict"), "confidence", "support"
    )


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url: str = "url", least_support: float = 0.005, least_confidence: float = 0.8
) -> DataFrame:
    """(page_id, host, path, rule, verdict, mined_rule, confidence) for every row of ``pages``.

    A listed rule decides where one fits. Elsewhere the fitting mined rule with the
    highest confidence does, then the one with more tokens, more support, and
    ``block`` before ``allow``. A URL that no rule fits is allowed, and so are null
    and malformed ones. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(url).alias("url"))
    judged = parsed.select(
        "page_id", "host", "path", listed_rule(F.col("host"), F.col("path"), rules).alias("listed"), url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")
    )
    mined = mine_rules(judged.where("listed is not null").select("tokens", "listed.verdict"), least_support, least_confidence)

    # URLs differ mostly in numbers: each combination of tokens is judged once.
    kinds = judged.where("listed is null").select("tokens").distinct()
    index = mined.select(F.array_max("tokens").alias("token"), F.struct("confidence", F.size("tokens").alias("length"), "support", "verdict", F.col("tokens").alias("rule")).alias("mined"))
    fitting = (
        kinds.withColumn("token", F.explode("tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("mined.rule", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max("mined").alias("mined"))
    )
    return judged.join(fitting, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", F.when(F.col("listed").isNull(), F.col("mined.verdict")), F.lit(DEFAULT_VERDICT)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.array_join("mined.rule", " ")).alias("mined_rule"),
        F.when(F.col("listed").isNull(), F.col("mined.confidence")).alias("confidence"),
    )
