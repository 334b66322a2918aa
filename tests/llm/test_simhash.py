"""Test SimHash fingerprints, near-duplicate pairs and clusters against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyworks.llm import queries
from tallyworks.llm.simhash import (
    cluster_near_duplicates,
    find_near_pairs,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, sample_data_dir


def _reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def _expected_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: _reference_simhash(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [(doc_id, fingerprints[doc_id], min(clusters[doc_id])) for doc_id, _ in rows]


@pytest.mark.parametrize(
    "distance, cell_rows", [(0, 2048), (2, 10_000), (2, 2048), (2, 6), (3, 40), (7, 40)]
)
def test_find_near_pairs_matches_brute_force(spark, distance, cell_rows):
    rng, fingerprints = random.Random(distance), set()
    for center in (
        300 * [0] + 30 * [2**64 - 1] + 5 * [rng.getrandbits(64) for _ in range(40)]
    ):
        fingerprints.add(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    df = create_df(
        spark,
        [(_to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        {"fingerprint": "bigint"},
    )
    near_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    expected = [sorted(map(_to_signed_int64, pair)) for pair in near_pairs]
    assert_rows_equal(find_near_pairs(df, distance, cell_rows), expected)


def test_clustering_is_transitive_and_handles_edge_case_texts(spark, join_strategy):
    words = generate_text(1, 900).split()
    shifted_texts = [" ".join(words[shift : shift + 800]) for shift in range(0, 100, 2)]
    rows = list(
        enumerate(
            [*shifted_texts, *EDGE_CASE_TEXTS, "ONE\x0btwo", generate_text(2, 30_000)],
            -5,
        )
    )
    expected = _expected_clusters(rows)
    assert any(
        (a[1] ^ b[1]).bit_count() > 2 and a[2] == b[2]
        for a, b in combinations(expected, 2)
    )
    df = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), ["fingerprint", "component_id", "key"]
    )
    expected_signed = [
        (doc_id, _to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_rows_equal(cluster_near_duplicates(df), expected_signed)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (4, a),
        (4, a),
        (9, a),
        (None, a),
        (4, b),
        (None, c),
        (None, c),
        (7, None),
        (8, ""),
    ]
    df = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), ["key", "document"]
    )
    expected = [(4, a), (4, b), (None, c), (7, None)]
    assert_rows_equal(
        remove_near_duplicates(df), [(*row, "clash", "clash") for row in expected]
    )
    clusters_df = cluster_near_duplicates(df).select("doc_id", "component_id")
    assert_rows_equal(
        clusters_df, zip((row[0] for row in rows), [4, 4, 4, 4, 4, None, None, 7, 7])
    )


def test_remove_near_duplicates_handles_empty_input(spark):
    assert_rows_equal(remove_near_duplicates(create_df(spark, [], TEXT_SCHEMA)), [])


def test_near_duplicates_matches_reference_on_sample_data(spark):
    expected = _expected_clusters(sample_rows("documents", "doc_id", "text"))
    actual_df = queries.near_duplicates(spark, sample_data_dir("sf0.01"))
    assert_rows_equal(
        actual_df,
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
