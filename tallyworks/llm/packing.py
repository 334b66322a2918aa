"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding.

Only the sequence length histogram is collected to the driver, with at most one row per length.
"""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.columns import count_below, bigint_array
from tallyworks.llm.numbering import add_shuffled_row_number
from tallyworks.llm.storage import stored

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def split_sequences(
    documents: DataFrame, tokens: Column, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Split each document into sequences of at most ``max_length`` tokens, without truncation.

    The output columns are ``doc_id``, ``token_start``, ``n_tokens`` and ``token_ids``. A document
    whose tokens are null or empty produces one empty sequence.
    """
    tokens_df = documents.select("doc_id", coalesce(tokens, array()).alias("tokens"))
    starts = sequence(lit(0), greatest(F.size("tokens") - 1, lit(0)), lit(max_length))
    start = col("token_start")
    return tokens_df.withColumn("token_start", explode(starts)).select(
        "doc_id",
        "token_start",
        least(F.size("tokens") - start, lit(max_length)).alias("n_tokens"),
        F.slice("tokens", start + 1, max_length).alias("token_ids"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket upper bounds that minimise total padding.

    Uses dynamic programming: with j lengths in b buckets, the last bucket starts after the i that
    minimises the cost of i lengths in b - 1 buckets plus its own cost. The optimal i is
    non-decreasing in j, which allows a divide-and-conquer search.
    """
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    cum_counts = sizes_to_offsets(np.array([histogram[length] for length in lengths]))
    cost = cum_counts * np.r_[0, lengths]
    backpointers = []
    for _ in range(n_buckets - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                splits = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    cost[splits]
                    + (cum_counts[end] - cum_counts[splits]) * lengths[end - 1]
                )
                next_cost[end], starts[end] = totals.min(), min_start + totals.argmin()
                stack.append((low, end - 1, min_start, starts[end]))
                stack.append((end + 1, high, starts[end], max_start))
        cost = next_cost
        backpointers.append(starts)

    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def batch_by_length(
    sequences: DataFrame, n_buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Assign each row of ``doc_id``, ``token_start`` and ``n_tokens`` to a position in a batch.

    Adds or replaces ``bucket``, ``padded_length``, ``batch_id`` and ``batch_row``; all indices are
    consecutive from 0. A batch holds as many padded rows from one bucket as fit the token budget,
    in a deterministic pseudo-random order, and only a bucket's last batch may be partial.
    Duplicate rows and null ids are assigned like any other row. Rows without tokens are kept, with
    nulls in the four columns. Raises ``ValueError`` if a sequence exceeds the budget.
    """
    if n_buckets < 1:
        raise ValueError("there must be at least one bucket")
    sequences = stored(sequences, "sequences")
    length = col("n_tokens")
    capped_length = least(length, lit(token_budget + 1))
    histogram = dict(
        sequences.filter(length > 0).groupBy(capped_length).count().collect()
    )
    if max(histogram, default=0) > token_budget:
        raise ValueError(
            f"a sequence is longer than the budget of {token_budget} tokens"
        )

    boundaries = find_optimal_boundaries(histogram, n_buckets)
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    row_counts = [0] * len(boundaries)
    for seq_length, count in histogram.items():
        row_counts[np.searchsorted(boundaries, seq_length)] += count
    batch_offsets = [
        0,
        *accumulate(-(-count // size) for count, size in zip(row_counts, batch_sizes)),
    ]

    def get_for_bucket(values: list[int]) -> Column:
        return get(bigint_array(values), col("bucket"))

    bucket = (
        when(length > 0, count_below(boundaries, length)).otherwise(-1).alias("bucket")
    )
    keyed_df = sequences.select(
        "doc_id", "token_start", bucket, struct("*").alias("sequence")
    )
    row_number = col("turn")
    batch_cols = {
        "bucket": nullif(col("bucket"), lit(-1)),
        "padded_length": get_for_bucket(boundaries).cast("int"),
        "batch_id": get_for_bucket(batch_offsets)
        + call_function("div", row_number, get_for_bucket(batch_sizes)),
        "batch_row": (row_number % get_for_bucket(batch_sizes)).cast("int"),
    }
    output_struct = col("sequence")
    for name, value in batch_cols.items():
        output_struct = output_struct.withField(name, value)
    numbered_df = add_shuffled_row_number(
        keyed_df, ["bucket"], ["doc_id", "token_start"], "turn"
    )
    return numbered_df.select(output_struct.alias("placed")).select("placed.*")
