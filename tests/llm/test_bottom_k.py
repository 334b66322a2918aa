"""Test bottom-k sketches against exact shingle sets."""

import pytest
import xxhash
from pyspark.sql.functions import col

from tallyworks.llm import bottom_k
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, executed_plan, create_df, collect_tuples

PAIR_SCHEMA = {"left": "string", "right": "string"}


def _shingles(text: str | None) -> set[bytes]:
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[i : i + 5])
        for i in range(max(len(words) - 4, 1) if words else 0)
    }


def _sketch(shingles: set[bytes]) -> list[int]:
    return sorted(xxhash.xxh64_intdigest(shingle, 42) >> 1 for shingle in shingles)[
        : bottom_k.K
    ]


def _estimate_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    sketches_df = create_df(spark, pairs, PAIR_SCHEMA).withColumns(
        {side: bottom_k.sketch(side) for side in PAIR_SCHEMA}
    )
    left, right = col("left"), col("right")
    similarity_cols = bottom_k.estimate_jaccard(
        left, right
    ), bottom_k.estimate_containment(left, right)
    extra_cols = bottom_k.estimate_distinct_count(left), bottom_k.merge(left, right)
    return collect_tuples(sketches_df.select(*similarity_cols, *extra_cols))


def test_sketch_handles_edge_case_and_long_texts(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 300_000)]),
        (None, "a"),
        (3, "a"),
    ]
    df = with_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA), ["sketch"])
    sketches_df = df.select("doc_id", bottom_k.sketch("text"))
    assert_rows_equal(
        sketches_df, [(doc_id, _sketch(_shingles(text))) for doc_id, text in rows]
    )
    assert_rows_equal(df.limit(0).select(bottom_k.sketch("text")), [])


@pytest.mark.parametrize("size, error", [(100, 1e-12), (5000, 0.15)])
def test_estimates_are_exact_for_small_sets_and_within_tolerance_for_large_sets(
    spark, size, error
):
    words = generate_text(1, 2 * size).split()
    shifted_texts = [
        " ".join(words[start : start + size])
        for start in range(0, size + 1, size // 10)
    ]
    pairs = [(shifted_texts[0], text) for text in shifted_texts]
    pairs.append((" ".join(words[: size // 3]), shifted_texts[0]))
    for pair, (jaccard, containment, distinct_count, merged) in zip(
        pairs, _estimate_similarities(spark, pairs)
    ):
        left, right = map(_shingles, pair)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=error
        )
        assert containment == pytest.approx(len(left & right) / len(left), abs=error)
        assert distinct_count == pytest.approx(len(left), rel=2 * error)
        assert merged == _sketch(left | right)


def test_estimates_with_empty_or_incomparable_sets(spark):
    pairs = [(None, ""), (None, "a"), ("a", " "), ("a", generate_text(1, 50_000))]
    estimates = [row[:3] for row in _estimate_similarities(spark, pairs)]
    assert estimates == [
        (1.0, 1.0, 0.0),
        (0.0, 1.0, 0.0),
        (0.0, 0.0, 1.0),
        (0.0, None, 1.0),
    ]


def test_merge_sketches_matches_sketch_of_union_per_group(spark):
    rows = [(1, generate_text(seed % 40, 60)) for seed in range(120)]
    rows += [(None, "a b"), (None, None), (2, "")]
    sketches_df = create_df(spark, rows, TEXT_SCHEMA).withColumn(
        "sketch", bottom_k.sketch("text")
    )
    merged_df = bottom_k.merge_sketches(
        with_conflicting_columns(sketches_df, ["key", "hash"]), ["doc_id"]
    )
    unions = {1: set(), 2: set(), None: set()}
    for key, text in rows:
        unions[key] |= _shingles(text)
    assert_rows_equal(
        merged_df, [(key, _sketch(union)) for key, union in unions.items()]
    )
    assert "Partial" in executed_plan(merged_df)
