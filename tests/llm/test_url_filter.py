"""Test URL filtering against a brute-force match of every rule on every URL. All URLs are synthetic."""

import random
import re

import pyarrow.parquet as pq

from episift.llm import queries, sql
from episift.llm.url_filter import apply_url_rules
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, create_df, run_sql, tuples

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def test_longest_matching_rule_takes_precedence_across_partitions(crowded_spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", ""], k=rng.randint(1, 4))
        )
        path = "/" + "".join(rng.choices("a/.\U0010ffff", k=rng.randrange(5)))
        return host, path if rng.random() < 0.9 else ""

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    urls = [
        "https://{}{}?q=/a#b".format(*generate_host_and_path()) for _ in range(2000)
    ] + ["https://a.b/a"] * 1000
    expected = []
    for page_id, url in enumerate(urls):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for verdict, host_suffix, path_prefix in rules
            if host_suffix
            and f".{host}".endswith(f".{host_suffix}")
            and path.startswith(path_prefix)
        ]
        expected.append(
            (
                page_id,
                url,
                host,
                path,
                *max(matching_rules, default=(None, "unlisted"))[-2:],
            )
        )
    pages_df = create_df(crowded_spark, PAGES, list(enumerate(urls)))
    assert (
        tuples(
            apply_url_rules(
                pages_df, create_df(crowded_spark, RULES, rules), "unlisted"
            )
        )
        == expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://EXAMPLE.com/en/x#y?z": (
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://É.Test?to=http://b.net/fr/": ("É.test", "", "test", "block"),
        "http://net/fr/\n"
        + "x" * 50_000: ("net", "/fr/\n" + "x" * 50_000, "net/fr/", "block"),
    }
    edge_case_rules = [
        ("allow", "TEST", None),
        ("block", "test", ""),
        ("block", None, "/"),
        (None, "example.com", "/"),
    ]
    rules_df = create_df(spark, RULES, [*queries.URL_RULES, *edge_case_rules])
    pages_df = create_df(spark, PAGES, [(None, url) for url in cases] * 2)
    pages_df = with_extra_columns(pages_df, "HOST", "verdict", "row", "id", "_salt")
    result_df = apply_url_rules(pages_df, with_extra_columns(rules_df, "prefix"))
    assert result_df.columns == [
        "page_id",
        "url",
        "row",
        "id",
        "_salt",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    actual = tuples(result_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(actual) == 2 * len(cases) and {row[0]: row[1:] for row in actual} == cases
    )
    assert set(
        tuples(apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict")
    ) == {(None, "allow")}
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0


def test_url_verdicts_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    expected = run_sql(
        data_dir, sql.URL_VERDICTS, pages=pq.read_table(data_dir / "pages.parquet")
    )
    assert_same_rows(queries.url_verdicts(spark, str(data_dir)), expected)
