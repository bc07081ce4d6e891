"""Allow or block web addresses by a rule list, and by what its verdicts have in common.

A rule names a host and the beginning of a path. Addresses that no rule fits are judged
by association rules: frequent-pattern mining over all addresses finds combinations of
host parts, path parts and query keys that the list nearly always blocks. Addresses it
doesn't judge count against a rule. Rules with too little support or confidence are dropped.
Parts that always occur together are mined as one, as no rule can tell them apart.

Matching works from an inverted index. Each mined rule is listed under one of its parts,
every distinct set of address parts looks up its own parts there, and a rule applies if
the set holds the rest of it as well. Numbers count as one part, so sets repeat a lot.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiplens.llm.storage import stored


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str


RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.9
RESULTS = ["host", "path", "rule", "verdict"]
_BLOCKED = "verdict:block"


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://``; both are empty without one."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """The text and verdict of the longest rule that fits; null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.host + rule.path).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def url_parts(url: str, host: str, path: str) -> Column:
    """The distinct parts of an address: domains, path parts by place, query keys."""
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(names, i, F.size(names)), ".")))
    folders = F.transform(F.split(F.regexp_replace(path, r"\d+", "0"), "/"), lambda x, i: F.concat(F.lit("path:"), i.cast("string"), F.lit("/"), x))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_sort(F.array_distinct(F.concat(domains, folders, F.coalesce(keys, F.array().cast("array<string>")))))


def frequent_items(rows: DataFrame, support: float) -> DataFrame:
    """Every distinct set of ``__parts`` that has frequent ones, with these as ``items``.

    Parts that occur in exactly the same sets are one item, named after the first of them.
    """
    sets = stored(rows.groupBy("__parts").agg(F.count("*").alias("n")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = sets.select("__parts", "n", F.explode("__parts").alias("part"))
    where = F.struct(F.bit_xor(F.xxhash64("__parts")), F.bit_xor(F.xxhash64(F.lit("again"), "__parts")))
    frequent = parts.groupBy("part").agg(F.sum("n").alias("n"), where.alias("where")).filter(F.col("n") >= support * total)
    named = frequent.select("part", F.min("part").over(Window.partitionBy("where")).alias("item"))
    # At most as many rows as an address has parts on average, divided by the support.
    return parts.join(F.broadcast(named), "part").groupBy("__parts").agg(F.collect_set("item").alias("items"))


def mine_rules(rows: DataFrame, support: float, confidence: float) -> DataFrame:
    """Combinations of ``items`` that lead to a block: ``needs``, ``confidence``, ``support``."""
    none = F.array().cast("array<string>")
    listed = F.when(F.col("verdict") == "block", F.array(F.lit(_BLOCKED))).otherwise(none)
    baskets = rows.select(F.concat(F.coalesce("items", none), listed).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    return model.associationRules.filter(F.col("consequent")[0] == _BLOCKED).select(F.col("antecedent").alias("needs"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: list[UrlRule] = RULES, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting rule of the list decides; ``rule`` is null where none fits. Then
    a mined rule blocks, or else the address is allowed. Columns of these names are
    replaced. A null address, or one without ``://``, has an empty host and path and is
    judged by its lack of parts. Repeated rows are judged alike. An empty table gives an
    empty result, and a list that judges no address mines nothing.
    """
    host, path = host_and_path(url_col)
    rows = pages.drop(*RESULTS).withColumn("host", host).withColumn("path", path)
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    rows = rows.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("__parts", url_parts(url_col, "host", "path"))
    sets = stored(frequent_items(rows, support))
    mined = stored(mine_rules(rows.select("verdict", "__parts").join(sets, "__parts", "left"), support, confidence))
    index = mined.select("needs", F.element_at("needs", 1).alias("item"))
    blocked = stored(
        sets.withColumn("item", F.explode("items")).join(index, "item")
        .filter(F.size(F.array_except("needs", "items")) == 0).select("__parts").distinct().withColumn("__mined", F.lit("block"))
    )
    return rows.join(blocked, "__parts", "left").withColumn("verdict", F.coalesce("verdict", "__mined", F.lit("allow"))).drop("__parts", "__mined")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path with the verdict on its address."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")).select("page_id", *RESULTS)
