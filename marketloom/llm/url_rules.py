"""URL filtering by a site list and by association rules mined from labelled URLs.

Mining uses all labelled rows and keeps its candidates in DataFrames. Both kinds of rules are looked
up through inverted indexes. An index with a small row count is inlined into the query plan, making
classification a shuffle-free projection; a larger one is joined on its terms, with salting to
handle skew from a dominant host. No Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketloom.functions.draws import random_bucket
from marketloom.llm.expressions import array_literal
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed

ALLOW, BLOCK = VERDICTS = ("allow", "block")
MAX_LITERAL_ENTRIES = 2000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_RULE_METRIC_EXPRS = (
    "count_if(label = verdict) correct",
    "count_if(label = verdict) / count(*) confidence",
)


class SiteRule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class RuleMiningSettings:
    """Thresholds that determine which token itemsets become rules.

    A rule has at most `max_tokens` tokens. It must correctly classify at least `min_urls` URLs,
    a `min_support` fraction of all labelled URLs, and a `min_confidence` fraction of its matches.

    FP-growth enumerates every subset of a frequent itemset, so each URL's basket is truncated to
    its `mined_tokens` most discriminative tokens. This bounds the output by ``2 ** mined_tokens /
    min_support`` at any data size. Itemsets containing a token truncated from any basket are mined
    separately, so `mined_tokens` never changes the resulting rules.
    """

    min_support: float = 0.01
    min_confidence: float = 0.9
    min_urls: int = 5
    max_tokens: int = 3
    mined_tokens: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.min_support <= 1 and 0 < self.min_confidence <= 1):
            raise ValueError("support and confidence must be above 0 and at most 1")
        if self.max_tokens < 1:
            raise ValueError("max_tokens must be positive")


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame | None = None,
    default: str | None = ALLOW,
) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise the
    matching rule from `mine_url_rules` with the highest confidence, then support, applies and is
    reported in ``mined_rule``. Ties resolve to blocking. If no rule matches, the verdict is `default`.

    A null URL, or one without ``://``, has an empty host and path and no tokens. Long URLs are not
    truncated. Ids are passed through and may be null, and duplicate rows are preserved. Extra
    columns are ignored, and empty input produces empty output.
    """
    parsed = pages.select(
        "page_id", "url", _extract_host().alias("host"), _part(2).alias("path")
    )
    matched = parsed.withColumn(
        "listed", _match_longest_site_rule(pages.sparkSession, site_rules)
    )
    best_mined_rule = F.lit(None).cast("struct<verdict string, tokens array<string>>")
    if mined_rules is not None:
        rule_index = mined_rules.select(
            "confidence", "support", "verdict", "tokens", "term"
        )
        tokenized = matched.withColumn(
            "terms", F.when(F.isnull("listed"), url_tokens())
        )
        matched = _with_matching_postings(tokenized, rule_index)
        best_mined_rule = F.array_max("postings")
    return matched.withColumn("mined", best_mined_rule).select(
        *parsed.columns,
        "listed.rule",
        F.coalesce("listed.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
    )


def mine_url_rules(
    labelled: DataFrame, settings: RuleMiningSettings = RuleMiningSettings()
) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict`` rows, ignoring unknown verdicts.

    Returns each rule's ``tokens``, ``verdict``, ``support`` and ``confidence``, plus its rarest
    token as the index key ``term``. A rule whose tokens are a superset of another rule's with the
    same verdict is pruned. Duplicate rows each count, and empty input produces no rules.
    """
    valid = labelled.filter(F.col("verdict").isin(*VERDICTS))
    urls = checkpointed(
        valid.select(url_tokens().alias("terms"), F.col("verdict").alias("label"))
    )
    num_urls = max(urls.count(), 1)
    min_count = max(settings.min_support * num_urls, settings.min_urls)
    tokens = checkpointed(_find_frequent_tokens(urls, min_count))
    ranked_terms = F.array_sort("postings")["term"]
    urls = checkpointed(
        _with_matching_postings(urls, tokens).select(
            ranked_terms.alias("terms"), "label"
        )
    )

    basket = F.array_append(F.slice("terms", 1, settings.mined_tokens), F.col("label"))
    fp_growth = FPGrowth(
        minSupport=min(min_count / num_urls, 1.0), minConfidence=settings.min_confidence
    )
    candidates = fp_growth.fit(
        urls.select(basket.alias("items"))
    ).associationRules.selectExpr(
        "array_sort(antecedent) AS tokens", "consequent[0] AS verdict"
    )
    is_rule = F.col("verdict").isin(*VERDICTS) & (
        F.size("tokens") <= settings.max_tokens
    )
    rules = _prune_rule_extensions(checkpointed(candidates.filter(is_rule)))
    rules = reduce(
        DataFrame.union, _mine_overflow_rules(urls, min_count, settings), rules
    )
    distinct_rules = rules.distinct().withColumn("terms", F.col("tokens"))
    with_token_counts = _with_matching_postings(
        distinct_rules, tokens.select("urls", "term")
    )
    rules = checkpointed(
        with_token_counts.selectExpr(
            "tokens", "verdict", "array_min(postings).term AS term"
        )
    )

    rule_metrics = (
        _join_on_terms(urls, rules)
        .groupBy(*rules.columns)
        .agg(*map(F.expr, _RULE_METRIC_EXPRS))
    )
    confident_rules = rule_metrics.filter(
        F.col("confidence") >= settings.min_confidence
    )
    support = (F.col("correct") / num_urls).alias("support")
    return _keep_most_general_rules(
        checkpointed(confident_rules.select(*rules.columns, support, "confidence"))
    )


def url_tokens() -> Column:
    """Return the distinct lower-case tokens of ``url``, prefixed ``host:``, ``path:`` or ``query:``."""

    def tokenize(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_part(group_index)), F.lit(_TOKEN_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _extract_host() -> Column:
    return F.translate(_part(1), ascii_uppercase, ascii_lowercase)


def _match_longest_site_rule(spark: SparkSession, rules: Sequence[SiteRule]) -> Column:
    """Look up ``host`` and its parent domains, and return the longest rule matching ``path``."""
    if any(rule.verdict not in VERDICTS or not rule.host for rule in rules):
        raise ValueError(f"a site rule needs a host and one of the verdicts {VERDICTS}")
    schema = "array<struct<verdict string, host string, path string>>"
    rules_df = spark.range(0, 1, 1, 1).select(
        F.inline(array_literal([r._asdict() for r in rules], schema))
    )
    entries = rules_df.selectExpr(
        "length(host || path) AS length",
        "verdict",
        "host || path AS rule",
        "path",
        "host AS term",
    )
    max_depth = max((rule.host.count(".") + 1 for rule in rules), default=1)
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    host_rules = _lookup_postings(entries, domains)
    return F.array_max(
        F.filter(host_rules, lambda rule: F.col("path").startswith(rule["path"]))
    )


def _find_frequent_tokens(urls: DataFrame, min_count: float) -> DataFrame:
    """Return tokens in at least `min_count` URLs, with their minority-class share as sort key `doubt`."""
    counts = (
        urls.select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(
            F.count("*").alias("urls"),
            F.count_if(F.col("label") == BLOCK).alias("blocked"),
        )
    )
    frequent = counts.filter(F.col("urls") >= min_count)
    return frequent.selectExpr(
        "least(blocked, urls - blocked) / urls AS doubt", "urls", "term"
    )


def _mine_overflow_rules(
    urls: DataFrame, min_count: float, settings: RuleMiningSettings
) -> Iterator[DataFrame]:
    """Yield the rules containing a token truncated from any basket, one DataFrame per rule length.

    Candidate itemsets are seeded with these tokens and extended by one token per pass. A candidate
    is not extended if it is already a rule, falls below minimum support, or matches the same URLs
    as a subset with one token fewer. No superset of it could be a most general rule, so tokens
    that always co-occur do not cause a combinatorial explosion.
    """
    term_positions = urls.select(F.posexplode("terms").alias("at", "term"))
    seeds = (
        term_positions.filter(F.col("at") >= settings.mined_tokens)
        .select("term")
        .distinct()
    )
    verdict = F.explode(F.lit(list(VERDICTS)))
    next_token = F.col("term")
    candidates = checkpointed(seeds).withColumns(
        {"tokens": F.array("term"), "verdict": verdict, "before": F.lit(math.inf)}
    )
    for _ in range(settings.max_tokens):
        if candidates.isEmpty():
            return
        extensions = _join_on_terms(urls, candidates).withColumn("added", next_token)
        extensions = extensions.groupBy(*candidates.columns, "added")
        extensions = extensions.agg(
            F.count("*").alias("matched"), *map(F.expr, _RULE_METRIC_EXPRS)
        )
        # Apriori pruning: every immediate subset must be in `candidates`, except the one without the seed.
        itemsets = checkpointed(
            extensions.filter(F.col("correct") >= min_count)
            .withColumn(
                "tokens", F.expr("array_sort(array_union(tokens, array(added)))")
            )
            .groupBy("tokens", "verdict", "matched", "confidence")
            .agg(
                *map(
                    F.expr, ["min(term) term", "min(before) before", "count(*) parents"]
                )
            )
            .filter("matched < before AND parents >= size(tokens) - 1")
        )
        is_confident = F.col("confidence") >= settings.min_confidence
        yield itemsets.filter(is_confident).select("tokens", "verdict")
        candidates = itemsets.filter(~is_confident).selectExpr(
            "term", "tokens", "verdict", "matched before"
        )
        next_token = F.explode(F.array_except("terms", "tokens"))


def _prune_rule_extensions(rules: DataFrame) -> DataFrame:
    """Drop rules that extend another rule by one token, so the rest are few enough to index."""
    subsets_expr = "explode(transform(tokens, token -> array_remove(tokens, token)))"
    subsets = rules.selectExpr(
        "tokens AS longer", "verdict", f"{subsets_expr} AS tokens"
    )
    redundant = subsets.join(rules, rules.columns, "left_semi").selectExpr(
        "longer tokens", "verdict"
    )
    return rules.join(redundant, rules.columns, "left_anti")


def _keep_most_general_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a strict superset of another rule's with the same verdict."""
    subset_pairs = _join_on_terms(
        rules.selectExpr("tokens AS terms", "verdict AS label"), rules
    )
    redundant = subset_pairs.filter("verdict = label AND size(tokens) < size(terms)")
    join_keys = ["tokens", "verdict"]
    return checkpointed(
        rules.join(
            redundant.select("terms", "label").toDF(*join_keys), join_keys, "left_anti"
        )
    )


def _join_on_terms(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Inner-join each row to every entry indexed under one of its ``terms``.

    An entry with ``tokens`` is a rule, and matches only if all its tokens are among the terms.
    """
    exploded = rows.withColumns(
        {"lane": F.spark_partition_id(), "term": F.explode("terms")}
    )
    joined = lookup(
        exploded, entries, entries.count(), ["term"], ["lane"], "inner"
    ).drop("lane")
    return (
        joined.filter(_all_tokens_in_terms(F.col("tokens")))
        if "tokens" in entries.columns
        else joined
    )


def _with_matching_postings(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``postings`` array of the entries each row matches, as defined by `_join_on_terms`."""
    if entries.count() <= MAX_LITERAL_ENTRIES:
        postings = _lookup_postings(entries, F.col("terms"))
        if "tokens" in entries.columns:
            postings = F.filter(
                postings, lambda rule: _all_tokens_in_terms(rule["tokens"])
            )
        return rows.withColumn("postings", postings)
    rows_with_id = checkpointed(
        rows.withColumn("row_no", F.monotonically_increasing_id())
    )
    grouped_matches = _join_on_terms(
        rows_with_id.select("row_no", "terms"), entries
    ).groupBy("row_no")
    postings_by_row = grouped_matches.agg(
        F.collect_list(F.struct(*entries.columns)).alias("postings")
    )
    joined = (
        rows_with_id.hint("merge")
        .join(postings_by_row, "row_no", "left")
        .drop("row_no")
    )
    return joined.withColumn("postings", F.coalesce("postings", F.array()))


def _all_tokens_in_terms(tokens: Column) -> Column:
    return F.size(F.array_except(tokens, "terms")) == 0


def _lookup_postings(entries: DataFrame, terms: Column) -> Column:
    """Return an array of the rows of `entries` whose ``term`` is in `terms`.

    `entries` must be small: it is collected and inlined as a literal array of hash buckets, so
    each lookup reads one bucket instead of scanning the table.
    """
    rows = entries.select(F.xxhash64("term"), F.to_json(F.struct("*"))).collect()
    buckets = [[] for _ in range(len(rows) + 1)]
    for term_hash, entry in sorted(rows):
        buckets[term_hash % len(buckets)].append(json.loads(entry))
    index = array_literal(buckets, ArrayType(ArrayType(entries.schema)))

    def lookup_term(term: Column) -> Column:
        return F.filter(
            F.get(index, random_bucket(len(buckets), term)),
            lambda row: row["term"] == term,
        )

    return F.flatten(F.transform(terms, lookup_term))
