"""Near-duplicate detection using 64-bit SimHash and an inverted index on (position, byte).

Fingerprints within Hamming distance d share at least 8 - d bytes. Counting shared bytes over the
full index would visit 1/32 of all pairs, so the index is partitioned into cells by prefix
filtering (Wang, Li and Feng, 2012): a matching pair has its first k shared bytes within the first
k + d positions, and each cell holds the fingerprints that agree on one choice of those positions.
Within a cell, the posting lists of the remaining positions complete the count. k grows with corpus
size and is increased further for cells skewed by near duplicates. Fingerprints are deduplicated
before indexing.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    sequence,
    struct,
    when,
)

from tallyworks.llm.arrays import (
    mark_group_starts,
    sizes_to_offsets,
    slice_by_budget,
    concat_ranges,
    rebatch_by_key,
)
from tallyworks.llm.columns import document_key
from tallyworks.llm.shingles import shingle_hashes
from tallyworks.llm.storage import stored
from tallyworks.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_ROWS = 2048

_POSITIONS = 8
_ROWS_PER_INDEX = 2**15
_PAIRS_PER_BATCH = 2**20


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> np.int64:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash fingerprint as a bigint, or 0 if it has no words.

    A bit is set if it is set in more than half of the text's shingle hashes.
    """

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        fingerprints = [
            _compute_fingerprint(text.as_py(), shingle_words) for text in binary_texts
        ]
        return pa.array(fingerprints, pa.int64())

    return fingerprint(text)


def _extend_match_prefix(entries: DataFrame, max_distance: int) -> DataFrame:
    """Explode each entry into one row per possible position of a match's next shared byte."""
    position = explode(sequence("next_position", col("matched") + max_distance))
    return entries.withColumn("position", position).selectExpr(
        "fingerprint",
        "xxhash64(cell, position, shiftright(fingerprint, 8 * position) & 255) AS cell",
        "matched + 1 AS matched",
        "position + 1 AS next_position",
    )


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return rows of ``fingerprint``, ``cell``, ``matched`` byte count and ``next_position``."""
    max_depth = _POSITIONS - max_distance - 1
    depth = min(
        max_depth,
        math.ceil(math.log(max(1, 8 * fingerprints.count() / cell_rows), 256)),
    )
    entries = fingerprints.selectExpr(
        "fingerprint", "0L cell", "0 matched", "0 next_position"
    )
    for _ in range(depth):
        entries = _extend_match_prefix(entries, max_distance)

    finalized_dfs = []
    for _ in range(depth, max_depth):
        cell_sizes = entries.groupBy("cell").count()
        skewed_cells = stored(
            cell_sizes.filter(col("count") > cell_rows).select("cell"), "crowded-cells"
        )
        if skewed_cells.isEmpty():
            break
        finalized_dfs.append(entries.join(skewed_cells, "cell", "left_anti"))
        entries = _extend_match_prefix(
            entries.join(skewed_cells, "cell", "left_semi"), max_distance
        )
        entries = stored(entries, "index-entries")
    return reduce(DataFrame.unionByName, finalized_dfs, entries)


def _count_pair_collisions(
    cells: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that share a posting list within a cell, with the number of lists shared."""
    values = (
        cells["fingerprint"]
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, _POSITIONS)
    )
    suffix_mask = np.arange(_POSITIONS) >= cells["next_position"].to_numpy()[:, None]
    rows, positions = np.nonzero(suffix_mask)
    cell_ids = np.cumsum(mark_group_starts(cells["cell"].to_numpy()))
    terms = (cell_ids[rows] * _POSITIONS + positions) * 256 + values[rows, positions]

    order = np.argsort(terms, kind="stable")
    postings, ranks = rows[order], np.argsort(order)
    pair_counts = np.searchsorted(terms[order], terms, "right") - ranks - 1
    term_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(values)))
    for row_slice in slice_by_budget(
        np.diff(sizes_to_offsets(pair_counts)[term_offsets]), _PAIRS_PER_BATCH
    ):
        probe = slice(term_offsets[row_slice.start], term_offsets[row_slice.stop])
        collisions = (
            np.repeat(rows[probe], pair_counts[probe]) << 32
            | postings[concat_ranges(ranks[probe] + 1, pair_counts[probe])]
        )
        pairs, collision_counts = np.unique(collisions, return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, collision_counts


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_key(batches, "cell", _ROWS_PER_INDEX):
        fingerprints = cells["fingerprint"].to_numpy()
        matched = cells["matched"].to_numpy()
        for left, right, collision_counts in _count_pair_collisions(cells):
            is_candidate = matched[left] + collision_counts >= _POSITIONS - max_distance
            a = fingerprints[left[is_candidate]]
            b = fingerprints[right[is_candidate]]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                {"a": np.minimum(a, b)[is_match], "b": np.maximum(a, b)[is_match]}
            )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Cells with more than ``cell_rows`` rows are split further, which does not affect the result.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "beyond 7 differing bits, two fingerprints need not share a byte"
        )
    cells = _assign_cells(fingerprints, max_distance, cell_rows)
    grouped = cells.repartition("cell").sortWithinPartitions("cell")
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return grouped.mapInArrow(verify, "a bigint, b bigint").distinct()


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its cluster's smallest key (``leader``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = stored(
        documents.select(document_key().alias("key"), fingerprint), "simhashes"
    )
    distinct_fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("key").alias("first")
    )
    distinct_fingerprints = stored(distinct_fingerprints, "fingerprints")

    components = connected_components(
        find_near_pairs(distinct_fingerprints, max_distance)
    )
    components = components.select(col("node").alias("fingerprint"), "component")
    clusters = distinct_fingerprints.join(components, "fingerprint", "left")
    clusters = clusters.withColumn("component", coalesce("component", "fingerprint"))
    clusters = stored(clusters, "classes")
    canonical_keys = stored(
        clusters.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    return hashed_docs.join(clusters, "fingerprint").join(canonical_keys, "component")


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its cluster's minimum id.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``.
    Texts that are null or have no words get fingerprint 0 and are clustered normally. Duplicate
    rows are preserved. Rows with null ids can connect other rows, but ``component_id`` is null only
    if every id in the cluster is null.
    """
    component_id = when(~col("leader.unnamed"), col("leader.doc_id")).alias(
        "component_id"
    )
    doc_id = when(~col("key.unnamed"), col("key.doc_id")).alias("doc_id")
    clusters = _with_canonical_keys(documents, shingle_words, max_distance)
    return clusters.select(doc_id, "fingerprint", component_id)


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns, choosing the smallest id (nulls last)."""
    clusters = _with_canonical_keys(documents, shingle_words, max_distance)
    canonical_keys = clusters.filter(col("key") == col("leader")).groupBy("key").count()
    canonical_keys = stored(canonical_keys, "kept-keys")
    keyed_docs = documents.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    deduplicated = keyed_docs.join(
        canonical_keys.filter(col("count") == 1), "key", "left_semi"
    )
    # Aggregate only canonical keys with duplicate rows, since the aggregation sorts full texts.
    duplicates = keyed_docs.join(
        canonical_keys.filter(col("count") > 1), "key", "left_semi"
    )
    if not canonical_keys.filter(col("count") > 1).isEmpty():
        deduplicated = deduplicated.union(duplicates.dropDuplicates(["key"]))
    return deduplicated.select("document.*")
