"""Test suffix sorting and repeated-passage detection against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import prefix_free, queries, repeats
from tallyworks.llm.arrays import flatten_bytes
from tallyworks.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, sample_data_dir


def _brute_force(rows: list[tuple], width: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + width] for i in range(len(text) - width + 1)] for text in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), content, doc_windows in zip(rows, contents, windows):
        repeat_mask = bytearray(len(content))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[i : i + width] = b"x" * width
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        results.append((doc_id, len(content), spans, retained_bytes))
    return results


def _overlapping_texts(seed: int, num_texts: int, width: int) -> list[str]:
    """Generate texts from segments about ``width`` long: random words, runs or shared excerpts."""
    rng = random.Random(seed)
    source = generate_text(seed, 2 * width)

    def generate_segment() -> str:
        start = rng.randrange(len(source))
        size = rng.randint(width // 2, 2 * width)
        run = (generate_text(rng.randrange(50), 1) * size)[:size]
        return rng.choice(
            [source[start : start + size], generate_text(rng.random(), size // 6), run]
        )

    return [
        "".join(generate_segment() for _ in range(rng.randrange(5)))
        for _ in range(num_texts)
    ]


@pytest.mark.parametrize("spacing", [1, 2, 7, 40, 10**9])
def test_prefix_free_suffix_sort_matches_naive_sort(spacing):
    texts = [text.encode() for text in _overlapping_texts(spacing, 30, 40)]
    texts += [b"\0" * 30, b"\0" * 9, b"\xff" * 20]
    data, offsets = flatten_bytes(pa.array(texts))
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    parsed = prefix_free.parse(data, offsets, spacing)
    suffix_array = prefix_free.argsort_suffixes(parsed, np.arange(len(data)))
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)


def test_dictionary_stays_small_for_repetitive_text():
    data, offsets = flatten_bytes(
        pa.array([f"{i} {generate_text(1, 500)}" for i in range(200)])
    )
    assert len(prefix_free.parse(data, offsets, 32).dictionary) < len(data) / 15


@pytest.mark.parametrize("fineness", [0, 1, 2])
@pytest.mark.parametrize("width", [3, 20, 100, 400])
def test_identical_windows_share_anchor_regardless_of_position(
    monkeypatch, width, fineness
):
    monkeypatch.setattr(repeats, "_WINDOWS_PER_SECTION", 3 * width + 1)
    texts = [text.encode() for text in _overlapping_texts(width, 150, width)]
    batch = pa.record_batch({"key": range(150), "offset": 150 * [0], "bytes": texts})
    anchors = {}
    counts = Counter()
    occurrences = Counter()
    for run in pa.Table.from_batches(
        repeats._find_runs([batch], width, fineness)
    ).to_pylist():
        occurrences[run["anchor"]] += run["occurrences"]
        for i in range(run["start"], run["start"] + run["size"] - width + 1):
            window = texts[run["key"]][i : i + width]
            counts[window] += 1
            assert anchors.setdefault(window, run["anchor"]) == run["anchor"]
    assert counts.total() == sum(max(len(text) - width + 1, 0) for text in texts)
    assert all(
        occurrences[anchors[window]] > 1 for window in counts if counts[window] > 1
    )


@pytest.mark.parametrize(
    "width, group_bytes",
    [(5, 2**20), (40, 2**20), (40, 600), (400, 2**20), (400, 4000)],
)
def test_spans_are_exact_regardless_of_group_size(spark, width, group_bytes):
    rows = list(enumerate(_overlapping_texts(width, 80, width)))
    actual_df = find_repeats(create_df(spark, rows, TEXT_SCHEMA), width, group_bytes)
    assert_rows_equal(actual_df, _brute_force(rows, width))


def test_length_threshold_is_exact_at_every_phrase_offset(spark, join_strategy):
    sources = [
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in range(60)
    ]
    excerpts = [
        f"<{text[seed : seed + 399 + seed % 2]}>" for seed, text in enumerate(sources)
    ]
    rows = list(enumerate(sources + excerpts))
    expected = _brute_force(rows, 400)
    assert sum(bool(row[2]) for row in expected) == 60
    assert_rows_equal(find_repeats(create_df(spark, rows, TEXT_SCHEMA)), expected)


def test_handles_frequent_passages_above_and_below_length_threshold(spark):
    shared_passages = [generate_text(-1, 120), generate_text(-2, 50), ""]
    rows = [
        (
            n,
            generate_text(n + 9, 70)
            + shared_passages[n % 3]
            + generate_text(n + 900, 70),
        )
        for n in range(150)
    ]
    assert_rows_equal(
        find_repeats(create_df(spark, rows, TEXT_SCHEMA), 400, 5000),
        _brute_force(rows, 400),
    )


def test_handles_edge_case_texts_ids_and_conflicting_columns(spark):
    long_text = generate_text(1, 100_000)
    duplicate_text = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[230_000:260_000],
        "=" * 9000,
        "\0" * 9000,
        "-" * 50,
    ]
    rows = [*enumerate(texts), (None, duplicate_text), (None, None)]
    rows += [(50, duplicate_text), (50, duplicate_text), (50, generate_text(3, 30))]
    df = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), ["key", "spans", "bytes", "document"]
    )
    assert_rows_equal(find_repeats(df, 50), _brute_force(rows, 50))
    assert_rows_equal(find_repeats(df.limit(0)), [])


def test_remove_repeats_respects_utf8_boundaries_and_preserves_other_columns(spark):
    passage = generate_text(1, 100)
    texts = [
        f"a\U0001f600{passage}éb",
        f"c\U0001f640{passage}èd",
        passage,
        None,
        "",
        "clean",
    ]
    extra_cols = ["key", "spans", "cut"]
    expected = [(0, "ab"), (1, "cd"), (3, None), (4, ""), (5, "clean")]
    actual_df = remove_repeats(
        with_conflicting_columns(make_documents(spark, texts), extra_cols)
    )
    assert actual_df.columns == ["doc_id", "text", *extra_cols]
    assert_rows_equal(
        actual_df, [(*row, "clash", "clash", "clash") for row in expected]
    )


def test_repeated_passages_matches_reference_on_sample_data(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            spans,
        )
        for doc_id, size, spans, retained_bytes in _brute_force(
            sample_rows("documents", "doc_id", "text", scale="sf0.001"), 400
        )
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, sample_data_dir("sf0.001")), expected
    )
