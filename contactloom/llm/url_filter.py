"""Filter URLs with a curated site list, extended to unlisted URLs by association rules.

FP-growth mines frequent token itemsets from blocked URLs. An inverted index matches them against all
URLs, first to compute exact support and confidence, and then to apply the resulting rules.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from contactloom.functions.aggregates import first_by, sorted_set
from contactloom.llm.columns import lower_ascii
from contactloom.plans.copies import expand_copies
from contactloom.plans.joins import broadcast_if_small, join_null_safe, union_by_name
from contactloom.plans.staging import stage, stage_and_count, stage_and_measure
from contactloom.sources.literals import create_literal_df

ALLOW, BLOCK = "allow", "block"
COUNT_COLUMNS = ("urls", "labelled", "blocked")
RULES_SCHEMA = "tokens array<string>, verdict string, support double, confidence double, rarest string"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased. Host and path are empty if the URL is null
    or lacks ``://``. Ties go to the first rule listed. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", lower_ascii(host).alias("host"), path.alias("path")
    )
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def mine_rules(
    urls: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 5,
    min_confidence: float = 0.95,
    min_coverage: float = 0.6,
    max_rule_tokens: int = 3,
    tree_tokens: int = 10,
) -> DataFrame:
    """Mine all blocking rules of up to ``max_rule_tokens`` tokens from distinct ``host``, ``path``, ``verdict`` rows.

    The blocked URLs containing a rule's ``tokens`` must reach both ``min_support`` of all URLs and ``min_urls``.
    Confidence is the fraction of labelled matches that are blocked. At least ``min_coverage`` of all matches must be
    labelled, or one blocked section could block an entire top-level domain. A rule is pruned if dropping one token
    gives a rule with equal or higher confidence. Null verdicts count as unlabelled. Empty input produces no rules.

    All tokens of every URL are considered. ``tree_tokens`` is the maximum basket size for the FP-tree; it
    affects only the execution plan, not the results.
    """
    distinct_urls = urls.select(
        "host", "path", (col("verdict") == BLOCK).alias("is_blocked")
    ).distinct()
    tokenized = distinct_urls.select(
        monotonically_increasing_id().alias("url"),
        "is_blocked",
        _url_tokens().alias("own"),
    )
    tokenized, total_urls = stage_and_count(tokenized, "distinct-urls")
    min_count = max(min_support * total_urls, min_urls)
    if min_count > total_urls:
        return create_literal_df(urls.sparkSession, [], RULES_SCHEMA)

    occurrences = tokenized.select("url", "is_blocked", explode("own").alias("token"))
    # The number of frequent tokens is at most ``1 / min_support`` times the average token count per URL.
    frequent_tokens = (
        _count_urls_by_key(occurrences, "token")
        .filter(col("blocked") >= min_count)
        .select("token", "urls")
    )
    frequent_tokens = broadcast_if_small(stage(frequent_tokens, "url-tokens"))
    url_baskets = (
        occurrences.join(frequent_tokens, "token")
        .groupBy("url", "is_blocked")
        .agg(sorted_set("token").alias("own"))
    )
    baskets = stage(_count_urls_by_key(url_baskets, "own"), "url-baskets")

    candidates = _find_candidate_itemsets(
        baskets.filter("blocked > 0").select("own", "blocked"),
        min_count,
        max_rule_tokens,
        tree_tokens,
    )
    candidate_tokens = candidates.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    inverted_index = candidate_tokens.groupBy("tokens").agg(
        first_by("token", "urls").alias("rarest")
    )
    matched = _match_rules(baskets, stage(inverted_index, "candidate-rules")).groupBy(
        "tokens", "rarest"
    )
    counts = matched.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    rules = counts.filter(
        (col("blocked") >= min_count) & (col("labelled") >= min_coverage * col("urls"))
    ).select(
        "tokens",
        lit(BLOCK).alias("verdict"),
        (col("blocked") / total_urls).alias("support"),
        try_divide("blocked", "labelled").alias("confidence"),
        "rarest",
    )
    confident_rules = stage(
        rules.filter(col("confidence") >= min_confidence), "confident-rules"
    )
    return stage(_prune_redundant_rules(confident_rules), "url-rules")


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, site ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    Site rules take precedence. Otherwise the highest-confidence mined rule applies, with ties broken by
    higher support. Unmatched URLs, including nulls, are allowed. Null ids and duplicate rows are
    preserved, and empty input gives empty output.
    """
    site_verdicts = apply_site_rules(pages, site_rules).drop("url")
    page_keys = ["page_id", "host", "path"]
    matched = _match_rules(
        site_verdicts.filter(isnull("rule")).select(
            *page_keys, _url_tokens().alias("own")
        ),
        mined_rules,
    )
    best_matches = matched.groupBy(*page_keys).agg(
        F.max(struct("confidence", "support", "tokens", "verdict")).alias("best")
    )
    return join_null_safe(site_verdicts, best_matches, page_keys, "left").select(
        *page_keys,
        "rule",
        coalesce("verdict", "best.verdict", lit(ALLOW)).alias("verdict"),
        array_join("best.tokens", " & ").alias("mined_rule"),
        "best.confidence",
    )


def _url_tokens() -> Column:
    """Return the distinct ``host`` and ``path`` tokens, prefixed by component name. Numbers are normalised to 0."""

    def tokenize(component: str) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(component), r"\b\d+\b", "0"), lit(r"[\p{L}\d]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_union(tokenize("host"), tokenize("path"))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``own`` column.

    Each rule's ``rarest`` token is the join key, which limits fan-out and avoids duplicate matches.
    """
    candidates = urls.withColumn("rarest", explode("own")).join(
        broadcast_if_small(rules), "rarest"
    )
    return candidates.filter(size(array_except("tokens", "own")) == 0)


def _count_urls_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the total (``urls``), ``labelled`` and ``blocked`` URLs per key."""
    return (
        df.groupBy(key)
        .agg(count("*"), count("is_blocked"), count_if("is_blocked"))
        .toDF(key, *COUNT_COLUMNS)
    )


def _find_candidate_itemsets(
    baskets: DataFrame, min_count: float, max_rule_tokens: int, tree_tokens: int
) -> DataFrame:
    """Return a superset of the short itemsets found in at least ``min_count`` blocked URLs, as sorted ``tokens``.

    FP-growth enumerates itemsets of all lengths, which is exponential in basket size, so wide baskets are
    mined separately, level by level. A globally frequent itemset must reach half of ``min_count`` in the
    wide baskets or the remainder in the narrow ones (Savasere, Omiecinski and Navathe, 1995).
    """
    is_wide = size("own") > tree_tokens
    wide, metrics = stage_and_measure(
        baskets.filter(is_wide), "wide-baskets", urls=F.sum("blocked")
    )
    narrow, narrow_count = stage_and_count(
        expand_copies(baskets.filter(~is_wide), "blocked"), "narrow-baskets"
    )
    wide_count = metrics["urls"] or 0
    candidates = [create_literal_df(baskets.sparkSession, [], "tokens array<string>")]
    narrow_threshold = min_count - min(wide_count, min_count / 2)
    if narrow_count >= narrow_threshold:
        itemsets = (
            FPGrowth(
                itemsCol="own", minSupport=(narrow_threshold - 1e-6) / narrow_count
            )
            .fit(narrow)
            .freqItemsets
        )
        candidates.append(
            itemsets.filter(size("items") <= max_rule_tokens).select(
                sort_array("items").alias("tokens")
            )
        )
    if wide_count > min_count / 2:
        candidates += _frequent_itemsets_by_length(wide, min_count / 2, max_rule_tokens)
    return union_by_name(*candidates)


def _frequent_itemsets_by_length(
    baskets: DataFrame, min_count: float, max_rule_tokens: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each length, extending only frequent prefixes with a basket's later tokens."""
    prefixes = baskets.withColumn("tokens", array().cast("array<string>"))
    for _ in range(max_rule_tokens):
        candidates = prefixes.select(
            "*", posexplode("own").alias("place", "token")
        ).selectExpr(
            "array_append(tokens, token) AS tokens",
            "slice(own, place + 2, size(own)) AS own",
            "blocked",
        )
        counts = candidates.groupBy("tokens").agg(F.sum("blocked").alias("blocked"))
        frequent_itemsets = stage(
            counts.filter(col("blocked") >= min_count).select("tokens"), "wide-itemsets"
        )
        yield frequent_itemsets
        prefixes = candidates.join(
            broadcast_if_small(frequent_itemsets), "tokens", "left_semi"
        )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep a rule only if it has higher confidence than every rule formed by removing one of its tokens."""
    parent_rules = rules.select(
        col("tokens").alias("rest"), col("confidence").alias("rival")
    )
    subsets = rules.withColumn("token", explode("tokens")).withColumn(
        "rest", array_remove("tokens", col("token"))
    )
    with_parent_confidence = (
        subsets.join(parent_rules, "rest", "left")
        .groupBy(*rules.columns)
        .agg(F.max("rival").alias("rival"))
    )
    return with_parent_confidence.filter(
        col("confidence") > coalesce("rival", lit(0.0))
    ).drop("rival")
