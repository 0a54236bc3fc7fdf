"""URL filter: explicit host and path rules, then token combinations mined from judged URLs.

Spark's FP-growth finds which tokens of a URL occur together with a label;
combinations that are frequent and certain enough become rules. A URL is
matched through an index from each rule's rarest token to the rule.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.native import fold_ascii

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts like its own.
HOST_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
_LABEL, _SOURCE = "label=", "source="
#: Labelled URLs that must hold a combination; fewer agree by chance too often.
LEAST_URLS = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path of a URL; both empty for null or without ``://``."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return fold_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    out = None
    for verdict, own, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        value = F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: each host part, each path part without digits, each parameter name."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    marked = lambda mark, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))
    return F.array_distinct(
        F.concat(
            marked("host:", F.split(host, "[.]")),
            marked("path:", F.split(F.regexp_replace(path, "[0-9]+", ""), "/")),
            marked("key:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))),
        )
    )


def _without_companions(items: DataFrame, least: float) -> DataFrame:
    """``items`` without tokens that occur in just the same rows as another one.

    Each would double the number of combinations. Only tokens of ``least`` rows or
    more are looked at, which are few, as others are not mined.
    """
    marks = lambda t: t.startswith(_LABEL) | t.startswith(_SOURCE)
    tokens = items.select(F.xxhash64("items").cast("decimal(38,0)").alias("row"), F.explode("items").alias("token")).where(~marks(F.col("token")))
    rows = tokens.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least)
    together = rows.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    companions = [t for r in together.collect() for t in r.tokens[1:]]
    return items.withColumn("items", F.array_except("items", F.array(*map(F.lit, companions)))) if companions else items


def mine_rules(judged: DataFrame, support: float = 0.01, confidence: float = 0.9) -> list[tuple[frozenset[str], str, float]]:
    """(tokens, label, confidence) mined from the labelled URLs of ``judged`` (url, label, source); the surest and shortest first.

    ``source`` names what gave the label. A combination whose URLs nearly all
    have one source only repeats it, and where that source ends nothing is known
    about the combination; so it becomes a rule only if several sources agree,
    on LEAST_URLS at least. A combination is left out if part of it already says
    the same as surely. Of tokens that always occur together one stands for all.
    """
    marks = F.array(F.concat(F.lit(_LABEL), "label"), F.concat(F.lit(_SOURCE), "source"))
    items = judged.where("url is not null and label is not null and source is not null").select(F.concat(url_tokens(F.col("url")), marks).alias("items"))
    count = items.count()
    if count < LEAST_URLS:
        return []
    least = max(support, LEAST_URLS / count)
    mined = FPGrowth(minSupport=least, minConfidence=confidence).fit(_without_companions(items, least * count)).associationRules
    plain = ~F.exists("antecedent", lambda t: t.startswith(_LABEL) | t.startswith(_SOURCE))
    mined = mined.where(plain & (F.col("consequent")[0].startswith(_LABEL) | F.col("consequent")[0].startswith(_SOURCE)))
    mined = mined.select("antecedent", "consequent", "confidence").collect()
    repeated = {frozenset(r.antecedent) for r in mined if r.consequent[0].startswith(_SOURCE)}
    rules = [r for r in mined if r.consequent[0].startswith(_LABEL) and frozenset(r.antecedent) not in repeated]
    found = sorted((-r.confidence, len(r.antecedent), sorted(r.antecedent), r.consequent[0][len(_LABEL) :]) for r in rules)
    kept: list[tuple[frozenset[str], str, float]] = []
    for sure, _, tokens, label in found:
        tokens = frozenset(tokens)
        if not any(other <= tokens and label == said for other, said, _ in kept):
            kept.append((tokens, label, -sure))
    return kept


def judge_by_tokens(tokens: Column, rules: list[tuple[frozenset[str], str, float]], default: str = "allow") -> Column:
    """The label of the first rule whose tokens are all there, else ``default``."""
    uses = Counter(t for wanted, _, _ in rules for t in wanted)
    index: dict[str, list[int]] = {}
    for k, (wanted, _, _) in enumerate(rules):
        index.setdefault(min(wanted, key=lambda t: (uses[t], t)), []).append(k)

    def judge(tokens: Iterable[str]) -> str:
        there = set(tokens)
        hits = [k for t in there for k in index.get(t, ()) if rules[k][0] <= there]
        return rules[min(hits)][1] if hits else default

    return F.pandas_udf(lambda rows: pd.Series([judge(t) for t in rows], dtype=object), "string")(tokens)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, any others).

    Explicit rules decide first. Their decisions are the labels from which token
    rules are mined, and those decide the rest; a URL that no rule knows is
    allowed. Null and malformed URLs have no tokens. Rows that repeat a page_id are
    judged each for itself, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fits", longest_rule(F.col("host"), F.col("path"), tuple(rules)))
    mined = mine_rules(rows.select("url", F.col("fits.verdict").alias("label"), F.col("fits.rule").alias("source")))
    said = judge_by_tokens(url_tokens(F.col("url")), mined)
    return rows.select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", said).alias("verdict"))
