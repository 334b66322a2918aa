"""Test bucket boundaries against exhaustive search, and batches with invariants and round trips."""

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from pyspark.sql.functions import col

from tallyworks.llm import queries
from tallyworks.llm.packing import (
    batch_by_length,
    find_optimal_boundaries,
    split_sequences,
)
from tallyworks.llm.tokens import SPLIT_PATTERN, read_ranks, token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, sample_data_dir

SEQUENCE_SCHEMA = {"doc_id": "bigint", "token_start": "int", "n_tokens": "int"}
needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabulary"
)


@pytest.fixture(scope="module")
def encoding():
    ranks = read_ranks()
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _total_padded_length(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        boundaries[bisect_left(boundaries, length)] * count
        for length, count in histogram.items()
    )


def _assert_valid_batches(rows: list, num_buckets: int, token_budget: int) -> None:
    rows = [row for row in rows if row.n_tokens]
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in rows), num_buckets
    )
    batches = defaultdict(list)
    for row in rows:
        assert row.bucket == bisect_left(boundaries, row.n_tokens)
        assert row.padded_length == boundaries[row.bucket]
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (padded_length,) = {row.padded_length for row in batch}
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != padded_length
        )
        assert sorted(row.batch_row for row in batch) == list(range(len(batch)))
        assert len(batch) == token_budget // padded_length or (
            is_last and len(batch) < token_budget // padded_length
        )


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_optimal_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(40):
        lengths = rng.sample(range(1, 40), 11)
        histogram = {length: rng.choice([1, 2, 10**10]) for length in lengths}
        *shorter, longest = sorted(histogram)
        candidates = combinations(shorter, min(buckets - 1, len(shorter)))
        boundaries = find_optimal_boundaries(histogram, buckets)
        assert len(boundaries) <= buckets
        assert _total_padded_length(histogram, boundaries) == min(
            _total_padded_length(histogram, [*c, longest]) for c in candidates
        )


def test_batching_handles_skewed_lengths_and_edge_case_rows(spark, join_strategy):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 == 0 else rng.randint(1, 64))
        for doc_id in range(900)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, 0, 5),
        (None, None, 5),
        (1000, 0, 0),
        (1001, 0, None),
    ]
    df = with_conflicting_columns(
        create_df(spark, rows, SEQUENCE_SCHEMA), ["bucket", "turn", "sequence", "_bin"]
    )
    batched_df = batch_by_length(df, 4, 200)
    assert_rows_equal(
        batched_df.select(*SEQUENCE_SCHEMA, "turn"), [(*row, "clash") for row in rows]
    )
    assert_rows_equal(
        batched_df.filter("doc_id >= 1000").select("bucket", "batch_id"),
        [(None, None)] * 2,
    )
    _assert_valid_batches(batched_df.collect(), 4, 200)


def test_batching_accepts_empty_input_and_rejects_rows_over_budget(spark):
    assert_rows_equal(batch_by_length(create_df(spark, [], SEQUENCE_SCHEMA)), [])
    with pytest.raises(ValueError, match="budget"):
        batch_by_length(
            create_df(spark, [(1, 0, 11)], SEQUENCE_SCHEMA), token_budget=10
        )


def test_long_documents_are_split_and_not_truncated(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, []), (None, None)]
    df = create_df(spark, rows, {"doc_id": "bigint", "token_start": "array<int>"})
    expected = [(1, 0, 2, [1, 2]), (1, 2, 2, [3, 4]), (1, 4, 1, [5]), (2, 0, 2, [6, 7])]
    expected += [(3, 0, 0, []), (None, 0, 0, [])]
    assert_rows_equal(split_sequences(df, col("token_start"), 2), expected)


@needs_vocabulary
def test_per_word_encoding_matches_full_text_encoding(spark, encoding):
    rng = random.Random(1)
    symbols = [*"  \n\xa0\x1f\x7faé1.", "'s"]
    random_texts = ["".join(rng.choices(symbols, k=30)) for _ in range(500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|endoftext|>",
        generate_text(1, 200_000),
    ]
    encoded_df = make_documents(spark, texts).select("doc_id", token_ids(spark, "text"))
    assert_rows_equal(
        encoded_df, enumerate(encoding.encode_ordinary(text or "") for text in texts)
    )


@needs_vocabulary
def test_length_batches_includes_every_token_exactly_once(spark, encoding):
    rows = queries.length_batches(spark, sample_data_dir("sf0.01")).collect()
    token_counts = Counter()
    for row in sorted(rows):
        assert row.token_start == token_counts[row.doc_id]
        token_counts[row.doc_id] += row.n_tokens
    documents = sample_rows("documents", "doc_id", "text")
    assert token_counts == {
        doc_id: len(encoding.encode_ordinary(text)) for doc_id, text in documents
    }
    _assert_valid_batches(rows, 16, 65_536)
