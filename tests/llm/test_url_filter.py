"""Compare URL rule matching with a linear scan of the rules. The hosts are synthetic."""

import random

import pyarrow as pa
import pytest

from tallyworks.llm import duckdb_sql, queries
from tallyworks.llm.digest_array import DigestArray, compute_digests, write_segments
from tallyworks.llm.tables import PAGE_SCHEMA
from tallyworks.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.llm.corpus import assert_matches_sql_on_pages, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    executed_plan,
    create_df,
    sample_data_dir,
    write_parquet,
)

LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/b" * 50_000
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/A#b",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net:80/x", "example.net:80", "/x", None, "allow"),
    ("x://Ä.net/de/\n?u=http://a.org/", "Ä.net", "/de/\n", "net/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("://.org/fr/", ".org", "/fr/", "org/fr/", "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
]
PARAMETRIZE_LOOKUP_STRATEGY = pytest.mark.parametrize(
    "max_index_bytes", [2**20, 0], ids=["probed", "joined"]
)


@PARAMETRIZE_LOOKUP_STRATEGY
def test_handles_edge_case_urls_ids_and_conflicting_columns(spark, max_index_bytes):
    cases_with_ids = [*enumerate(CASES), (None, CASES[5]), (5, CASES[5])]
    pages_df = create_df(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGE_SCHEMA
    )
    pages_df = with_conflicting_columns(
        pages_df, ["host", "path", "rule", "verdict", "match"]
    )
    verdicts_df = classify_urls(
        pages_df,
        create_df(spark, queries.URL_RULES, RULE_SCHEMA),
        False,
        max_index_bytes,
    )
    assert_rows_equal(
        verdicts_df, [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    )


@PARAMETRIZE_LOOKUP_STRATEGY
def test_random_rules_match_linear_scan(spark, max_index_bytes):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(120)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("maybe", "a", "/"),
        ("block", "a", "b"),
    ]
    pages_df = create_df(
        spark,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
        PAGE_SCHEMA,
    )
    verdicts_df = classify_urls(
        pages_df,
        create_df(spark, rules + invalid_rules, RULE_SCHEMA),
        True,
        max_index_bytes,
    )
    assert_rows_equal(verdicts_df, expected)


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_df(spark, [(1, "http://a/")], PAGE_SCHEMA)
    assert_rows_equal(
        classify_urls(pages_df, create_df(spark, [], RULE_SCHEMA)),
        [(1, "a", "/", None, "allow")],
    )
    assert_rows_equal(
        classify_urls(
            pages_df.limit(0), create_df(spark, queries.URL_RULES, RULE_SCHEMA)
        ),
        [],
    )


def test_digest_collision_is_not_a_match():
    digests = compute_digests(["wanted"]).tolist() * 3
    segment = pa.record_batch(
        {"digest": digests, "key": ["x", "wanted", "y"], "value": [1, 2, 3]}
    )
    assert DigestArray([segment]).find(["other", "wanted"]) == [(1, 2)]


def test_every_key_is_found_in_its_segment(spark):
    entries_df = spark.range(20).selectExpr(
        "string(id div 2) AS key", "int(id) AS value"
    )
    files = write_segments(entries_df, segments=16)
    matches = DigestArray.open(files).find([str(i) for i in range(30)])
    assert None in files and sorted(matches) == [
        (value // 2, value) for value in range(20)
    ]


def test_query_matches_sql_without_shuffle(spark, tmp_path):
    write_parquet(
        tmp_path / "pages.parquet", enumerate(case[0] for case in CASES), PAGE_SCHEMA
    )
    for data_dir in (str(tmp_path), sample_data_dir("sf0.01")):
        verdicts_df = queries.url_verdicts(spark, data_dir)
        assert_matches_sql_on_pages(verdicts_df, duckdb_sql.URL_VERDICTS, data_dir)
        assert "Exchange" not in executed_plan(verdicts_df)
