"""Query results are unchanged when tasks fail after finishing all work, including file I/O."""

import os

import pytest
from pyspark import TaskContext

from tallyworks.llm import queries
from tests.support import assert_rows_equal, sample_data_dir, collect_tuples

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabulary"
)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.repeated_passages,
        pytest.param(queries.sentence_pieces, marks=needs_vocabulary),
    ],
)
def test_results_unchanged_after_task_retries(spark, monkeypatch, query):
    baseline_df = query(spark, sample_data_dir("sf0.001"))
    expected = collect_tuples(baseline_df)
    original_map_in_arrow = type(baseline_df).mapInArrow
    retries = spark.sparkContext.accumulator(0)

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            retries.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", flaky_map_in_arrow)
    assert_rows_equal(query(spark, sample_data_dir("sf0.001")), expected)
    assert retries.value > 0
