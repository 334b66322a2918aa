"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is an ascending array of the k smallest distinct 63-bit shingle hashes. Sketches are
mergeable, so each partition can be sketched locally. For sets with fewer than k shingles, the
sketch is complete and estimates are exact; otherwise the relative error is about 1/sqrt(k).
Sketches must use the same k and shingle length to be merged or compared.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyworks.llm.arrays import mark_group_starts
from tallyworks.llm.columns import hex_digits, let
from tallyworks.llm.shingles import shingle_hashes

K = 128
SHINGLE_WORDS = 5
_HASH_RANGE = 2**63


def _compute_sketch(text: bytes | None, k: int, shingle_words: int) -> np.ndarray:
    min_hashes = np.empty(0, np.int64)
    for hashes in shingle_hashes(text, shingle_words):
        merged = np.sort(
            np.concatenate([min_hashes, (hashes >> np.uint64(1)).view(np.int64)])
        )
        min_hashes = merged[np.flatnonzero(mark_group_starts(merged))[:k]]
    return min_hashes


def sketch(
    text: Column | str, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of an entire text; empty if the text is null or has no words.

    Splits on ASCII whitespace and lowercases A-Z. A text shorter than a shingle counts as one.
    """

    @arrow_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        sketches = [
            _compute_sketch(text.as_py(), k, shingle_words) for text in binary_texts
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return bottom_k(text)


def merge(left: Column, right: Column, k: int = K) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    sketches_df: DataFrame, group_cols: Sequence[str], k: int = K
) -> DataFrame:
    """Merge the ``sketch`` column per group. Null keys form a group; null sketches count as empty.

    For k up to 1000, Spark pushes the rank limit down before the shuffle, so each map task emits
    at most k hashes per group.
    """
    key = struct(*group_cols).alias("key")
    hashes_df = sketches_df.select(
        key, explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    grouped_hashes = (
        hashes_df.withColumn("place", rank).filter(col("place") <= k).groupBy("key")
    )
    merged_df = grouped_hashes.agg(sort_array(collect_list("hash")).alias("sketch"))
    return merged_df.select("key.*", "sketch")


def _hash_threshold(sketch_col: Column, k: int) -> Column:
    """Return the hash value up to which the sketch contains every shingle in its set."""
    return coalesce(get(sketch_col, k - 1), lit(_HASH_RANGE - 1))


def _count_comparable_hashes(sketch_col: Column, other: Column, k: int) -> Column:
    """Count the hashes in a sketch that are at or below the other sketch's threshold."""
    threshold = _hash_threshold(other, k)
    return let(
        threshold,
        lambda max_hash: size(F.filter(sketch_col, lambda value: value <= max_hash)),
    )


def estimate_jaccard(left: Column, right: Column, k: int = K) -> Column:
    """Estimate the Jaccard similarity. Returns 1 for two empty sets."""
    total_count = _count_comparable_hashes(left, right, k) + _count_comparable_hashes(
        right, left, k
    )
    similarity = let(
        size(array_intersect(left, right)),
        lambda overlap: try_divide(overlap, total_count - overlap),
    )
    return when(size(left) + size(right) == 0, 1.0).otherwise(similarity)


def estimate_containment(left: Column, right: Column, k: int = K) -> Column:
    """Estimate the fraction of the left set's shingles contained in the right set.

    Returns 1 if the left set is empty, and null if the right set is so much larger that its
    threshold is below every hash in the left sketch.
    """
    containment = try_divide(
        size(array_intersect(left, right)), _count_comparable_hashes(left, right, k)
    )
    return when(size(left) == 0, 1.0).otherwise(containment)


def estimate_distinct_count(sketch_col: Column, k: int = K) -> Column:
    """Estimate the number of distinct shingles."""
    estimate = (k - 1) * float(_HASH_RANGE) / get(sketch_col, k - 1)
    return coalesce(estimate, size(sketch_col).cast("double"))


def sketch_to_hex(sketch_col: Column) -> Column:
    """Encode the sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(sketch_col, hex_digits), "")
