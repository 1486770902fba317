import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.llm import queries
from tallyworks.llm.urls import apply_url_rules, build_rule_table
from tests.llm.corpus import (
    assert_matches_statement,
    row_multiset,
    with_colliding_columns,
)
from tests.support import frame

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/a?b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.network/": ("example.network", "/", None, "allow"),
    "http://net.example/": ("net.example", "/", None, "allow"),
    "http://É.org/fr/é\n": ("É.org", "/fr/é\n", "org/fr/", "allow"),
    "a?b://example.com/de/://c": (
        "example.com",
        "/de/://c",
        "example.com/de/",
        "block",
    ),
    "http://example.com?/de/": ("example.com", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "block"),
    "http://me@example.com.:80/de/": ("me@example.com.:80", "/de/", None, "block"),
    "://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
}


def pages(spark, rows):
    return with_colliding_columns(frame(spark, "page_id bigint, url string", rows))


def test_url_filter_query_matches_reference_sql(spark, warehouse, tmp_path):
    edge_case_table = pa.table({"page_id": range(len(CASES)), "url": list(CASES)})
    pq.write_table(edge_case_table, tmp_path / "pages.parquet")
    for data_dir in (warehouse, str(tmp_path)):
        assert_matches_statement(
            queries.url_filter(spark, data_dir), data_dir, "pages", "url_filter"
        )


def test_handles_edge_case_urls_null_ids_and_duplicate_rows(spark):
    rows = [(page_id, url) for url in CASES for page_id in (None, 1, 1)]
    result_df = apply_url_rules(
        pages(spark, rows), build_rule_table(spark, queries.URL_RULES)
    )
    assert row_multiset(result_df.drop("deciding_rule")) == Counter(
        (n, *CASES[url]) for n, url in rows
    )


def test_nested_rules_across_partitions_match_brute_force(spark, at_scale):
    rng = random.Random(0)

    def generate_host_and_path(max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(
            rng.choices("a/\uffff🙂", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path(5) for _ in range(1000)] + [
        (rules[0][0], rules[0][1] + "hot")
    ] * 500

    def reference_match(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    result_df = apply_url_rules(
        pages(
            spark, ((n, f"http://{host}{path}") for n, (host, path) in enumerate(urls))
        ),
        frame(spark, "host string, path string, action string", rules),
        default="block",
    )
    expected = Counter((n, *reference_match(*url)) for n, url in enumerate(urls))
    assert row_multiset(result_df, "page_id", "rule", "verdict") == expected


def test_handles_rules_with_nulls(spark):
    rules = [(None, "/", "block"), ("", "", "block"), ("COM", None, None)]
    rules = frame(spark, "host string, path string, action string", rules)
    result_df = apply_url_rules(pages(spark, [(1, None), (2, "http://a.com")]), rules)
    assert row_multiset(result_df, "rule", "verdict") == Counter(
        [(None, "allow"), ("com", "block")]
    )


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(
            pages(spark, []), build_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        pages(spark, [(1, "http://a.net/")]), build_rule_table(spark, [])
    )
    assert row_multiset(result_df, "rule", "verdict") == Counter([(None, "allow")])
