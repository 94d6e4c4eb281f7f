import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from contactloom.llm import queries
from contactloom.llm.queries import SITE_RULES
from contactloom.llm.url_filter import apply_site_rules, classify_urls, mine_rules
from tests.llm.support import assert_columns_match_sql
from tests.support import make_dataframe, values

PAGES_SCHEMA = "page_id long, url string, verdict string"
LABELLED_SCHEMA = "host string, path string, verdict string"

# All URLs here are synthetic.
CASES = [
    (None, "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "HTTP://É.Example.NET/en/A?x=/de/#y",
        "É.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?next=http://a.org/fr/", "example.net", "", None, "allow"),
    ("://net/\nx", "net", "/\nx", "net/", "block"),
    (
        "http://example.com/de/" + "x" * 100_000,
        "example.com",
        "/de/" + "x" * 100_000,
        "example.com/de/",
        "block",
    ),
    ("http://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
]


def test_longest_matching_site_rule_takes_precedence(spark):
    indexed_cases = [*enumerate(CASES), (2, CASES[2]), (None, CASES[3])]
    pages_df = make_dataframe(
        spark,
        [(page_id, case[0], "extra") for page_id, case in indexed_cases],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, SITE_RULES, mine_rules(apply_site_rules(pages_df, SITE_RULES))
    )
    expected = [(page_id, *case[1:]) for page_id, case in indexed_cases]
    assert sorted(
        values(classified_df, "page_id", "host", "path", "rule", "verdict"), key=str
    ) == sorted(expected, key=str)


def test_blocks_token_combination_but_not_individual_tokens(spark):
    long_path = "/".join(f"t{n}" for n in range(60))
    subdomain_verdicts = [
        ("free-bets", "block"),
        ("free-books", "allow"),
        ("bets-history", "allow"),
    ]
    labelled_rows = [
        (f"{subdomain}.s{n}.test", f"/{n}/{long_path}", verdict)
        for subdomain, verdict in subdomain_verdicts
        for n in range(20)
    ]
    labelled_rows += [(f"rare.s{n}.test", "/", "block") for n in range(4)]
    labelled_rows += [
        (f"shop.s{n}.test", "/", "block" if n < 10 else None) for n in range(40)
    ]
    rules_df = mine_rules(make_dataframe(spark, labelled_rows, LABELLED_SCHEMA))
    assert values(rules_df, "tokens", "confidence") == [
        (["host:bets", "host:free"], 1.0)
    ]

    urls = [
        "http://bets.FREE.info/",
        "http://free.info/bets",
        "http://free-bets.org/fr/",
        "http://rare.test/",
    ]
    classified_df = classify_urls(
        make_dataframe(
            spark, [(n, url, None) for n, url in enumerate(urls)], PAGES_SCHEMA
        ),
        SITE_RULES,
        rules_df,
    )
    assert values(classified_df, "page_id", "verdict", "mined_rule") == [
        (0, "block", "host:bets & host:free"),
        *((n, "allow", None) for n in (1, 2, 3)),
    ]


def reference_association_rules(labelled_rows: list[tuple]) -> dict[tuple, tuple]:
    """Compute each rule's support and confidence by counting all itemsets of up to three tokens."""
    verdict_counts = defaultdict(Counter)
    for host, _, verdict in labelled_rows:
        tokens = sorted(f"host:{word}" for word in host.split("."))
        for size in (1, 2, 3):
            for itemset in combinations(tokens, size):
                verdict_counts[itemset][verdict] += 1
    confidences = {
        tokens: counts["block"] / labelled_count
        for tokens, counts in verdict_counts.items()
        for labelled_count in [counts["block"] + counts["allow"]]
        if counts["block"] >= 5
        and labelled_count >= 0.6 * counts.total()
        and counts["block"] / labelled_count >= 0.95
    }
    return {
        tokens: (verdict_counts[tokens]["block"] / len(labelled_rows), confidence)
        for tokens, confidence in confidences.items()
        if all(
            confidence > confidences.get(subset, 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


@pytest.mark.parametrize("tree_tokens", [0, 6, 14])
def test_rules_match_brute_force_reference_for_short_and_long_urls(spark, tree_tokens):
    rng, labelled_rows = random.Random(0), []
    for n in range(150):
        words = rng.sample("abcdefghijklmn", rng.choice([2, 3, 4, 5, 6, 9, 12]))
        verdict = (
            "block"
            if {*"ab"} <= {*words} or {*"cde"} <= {*words}
            else rng.choice(["allow", "allow", None])
        )
        labelled_rows.append((".".join([*words, f"s{n}"]), "/", verdict))
    rules_df = mine_rules(
        make_dataframe(spark, labelled_rows + labelled_rows[:9], LABELLED_SCHEMA),
        tree_tokens=tree_tokens,
    )
    actual = {
        tuple(tokens): tuple(metrics)
        for tokens, *metrics in values(rules_df, "tokens", "support", "confidence")
    }
    assert actual == reference_association_rules(labelled_rows)
    assert {("host:a", "host:b"), ("host:c", "host:d", "host:e")} <= actual.keys()


def test_mines_no_rules_without_blocked_urls(spark):
    labelled_rows = [(f"s{n}.test", "/", "allow") for n in range(9)] + [
        (None, None, None)
    ]
    assert (
        mine_rules(make_dataframe(spark, labelled_rows, LABELLED_SCHEMA)).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = make_dataframe(spark, [], PAGES_SCHEMA)
    assert (
        classify_urls(
            pages_df, (), mine_rules(apply_site_rules(pages_df, ()))
        ).collect()
        == []
    )


def test_query_matches_sql(spark, small_dir):
    assert_columns_match_sql(
        queries.url_verdicts(spark, small_dir), queries.SQL["url_site_rules"], small_dir
    )
