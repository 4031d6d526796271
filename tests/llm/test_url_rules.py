"""Test that the longest explicit rule wins and that mined rules match brute force and generalise to unseen URLs."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from panelwise.llm import queries
from panelwise.llm.url_rules import classify_urls, mine_rules
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    create_pages_df,
    read_rows,
)

pytestmark = pytest.mark.side_by_side

URL_RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def match_longest_rule(url):
    """Return the URL's host, path, longest matching rule and verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.SITE_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def generate_shop_urls(seed, n):
    """Generate synthetic labelled URLs, blocked if they contain "casino" or both "cheap" and "pills"."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        price = rng.choice(["cheap", "fine"])
        site = rng.choice(["shop", "store", "news", "casino"])
        category = rng.choice(["pills", "shoes", "books"])
        rows.append(
            (
                f"http://{price}-{site}.test/{category}/{i}",
                site == "casino" or price + category == "cheappills",
            )
        )
    return rows


def brute_force_rules(rows, min_count, min_confidence, max_tokens):
    labelled_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in rows:
        parts = zip(["host", "path"], match_longest_rule(url))
        tokens = sorted(
            {
                f"{name}:{token}"
                for name, text in parts
                for token in re.findall(r"[^\W_]+", text)
            }
        )
        for subset in (
            subset
            for size in range(max_tokens)
            for subset in combinations(tokens, size + 1)
        ):
            labelled_counts[subset] += 1
            blocked_counts[subset] += is_blocked
    strong_rules = {
        rule
        for rule in labelled_counts
        if blocked_counts[rule]
        >= max(min_count, min_confidence * labelled_counts[rule])
    }
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    return [
        (rule, blocked_counts[rule], labelled_counts[rule]) for rule in minimal_rules
    ]


def test_sample_pages_use_matching_explicit_rules(spark, medium_dir):
    verdicts = {
        row.page_id: row for row in queries.url_verdicts(spark, medium_dir).collect()
    }
    for page_id, url in read_rows(medium_dir, "pages", "page_id", "url"):
        row, expected = verdicts.pop(page_id), match_longest_rule(url)
        assert (row.host, row.path, row.rule) == expected[:3]
        assert row.verdict == (
            "block" if row.mined_rule and not row.rule else expected[3]
        )
    assert not verdicts


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "x://WWW.Example.COM/en/a?b#c",
    ]
    urls += [
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
        "http://badexample.com/en/",
    ]
    urls += [
        "http://example.com/EN/",
        "http://É.net/es/",
        "http://a.net?/es/",
        "http://a.net:80/fr/",
        "h://a.net/fr",
    ]
    urls += ["http://a.org/?u=http://b.net/es/", "http://a\n.net/es/\nx"]
    urls += [f"http://{'a.' * 20_000}net/fr/{'b/' * 20_000}"]
    rows = [
        *enumerate(urls),
        (6, urls[6]),
        (6, urls[7]),
        (None, urls[6]),
        *[(99, urls[8])] * 5000,
    ]
    explicit_rules_df = create_df(
        spark,
        URL_RULES_SCHEMA,
        [*queries.SITE_RULES, queries.SITE_RULES[0], ("org", None, "block")],
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(*row, None) for row in rows]), explicit_rules_df
    )
    assert_same_rows(
        classified_df,
        [(page_id, url, *match_longest_rule(url), None) for page_id, url in rows],
    )


def test_mined_rules_classify_held_out_urls_and_explicit_rules_take_precedence(spark):
    mined_rules_df = mine_rules(
        create_df_with_conflicting_columns(
            spark,
            LABELLED_URLS_SCHEMA,
            [*generate_shop_urls("training", 600), (None, True), ("http://x/", None)],
        )
    )
    assert_same_rows(
        mined_rules_df.selectExpr("array_sort(tokens)"),
        [(["host:casino"],), (["host:cheap", "path:pills"],)],
    )
    held_out = generate_shop_urls("held out", 300)
    explicit_rules_df = create_df(
        spark, URL_RULES_SCHEMA, [("fine-casino.test", "/", "allow")]
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(0, url, None) for url, _ in held_out]),
        explicit_rules_df,
        mined_rules_df,
    )
    expected = [
        (url, "block" if is_blocked and "fine-casino" not in url else "allow")
        for url, is_blocked in held_out
    ]
    assert_same_rows(classified_df.select("url", "verdict"), expected)


def test_mining_matches_brute_force_for_urls_with_many_frequent_tokens(spark):
    long_path = "/".join(f"step{i}" for i in range(30))
    rows = generate_shop_urls("wide", 200)
    rows += [
        (f"http://deep.test/{long_path}/{n % 2 * 'ad'}/x{n}", n % 2 == 1)
        for n in range(40)
    ]
    mined_rules_df = mine_rules(
        create_df_with_conflicting_columns(spark, LABELLED_URLS_SCHEMA, rows * 2),
        min_confidence=0.9,
        min_count=8,
        max_tokens=2,
    )
    actual_df = mined_rules_df.selectExpr(
        "array_sort(tokens)", "n_blocked", "n_labelled"
    )
    assert_same_rows(actual_df, brute_force_rules(rows, 8, 0.9, 2))


@pytest.mark.parametrize("n_wide", [0, 6, 12])
def test_mines_rule_requiring_five_tokens(spark, n_wide):
    # Synthetic URLs: only one five-token combination is blocked, and some paths have 30 extra segments.
    long_path = "/".join(f"step{i}" for i in range(30))
    token_combinations = product(
        ["m", "www"],
        ["shop", "news"],
        ["en", "fr"],
        ["pills", "books"],
        ["buy", "read"],
    )
    base_urls = [
        "http://{}.{}.test/{}/{}/{}".format(*tokens) for tokens in token_combinations
    ]
    rows = [
        (f"{url}/{long_path * (n < n_wide)}/{n}", url == base_urls[0])
        for url in base_urls
        for n in range(12)
    ]
    mined_rules_df = mine_rules(
        create_df_with_conflicting_columns(spark, LABELLED_URLS_SCHEMA, rows)
    )
    expected = [(["host:m", "host:shop", "path:buy", "path:en", "path:pills"], 12, 12)]
    assert_same_rows(
        mined_rules_df.selectExpr("array_sort(tokens)", "n_blocked", "n_labelled"),
        expected,
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(0, url, None) for url in base_urls]),
        create_df(spark, URL_RULES_SCHEMA, []),
        mined_rules_df,
    )
    assert_same_rows(
        classified_df.filter("verdict = 'block'").select("url"), [(base_urls[0],)]
    )


def test_handles_empty_tables_and_labels_without_frequent_patterns(spark):
    unrelated_urls_df = create_df_with_conflicting_columns(
        spark, LABELLED_URLS_SCHEMA, [(f"http://site{i}", True) for i in range(12)]
    )
    empty_mined_df = mine_rules(
        create_df_with_conflicting_columns(spark, LABELLED_URLS_SCHEMA, [])
    )
    empty_explicit_df = create_df(spark, URL_RULES_SCHEMA, [])
    assert empty_mined_df.collect() == mine_rules(unrelated_urls_df).collect() == []
    assert (
        classify_urls(
            create_pages_df(spark, []), empty_explicit_df, empty_mined_df
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_pages_df(spark, [(1, "http://a.b/", None)]),
            empty_explicit_df,
            empty_mined_df,
        )
        .first()
        .verdict
        == "allow"
    )
