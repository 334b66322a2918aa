"""Exact substring deduplication using suffix arrays over a prefix-free parse of the corpus.

A window is the ``min_bytes`` bytes starting at some position in a text. It is repeated if its
suffix shares a prefix of that length with an adjacent suffix in sorted order. The suffix order is
built in independent partitions:

1. Key each window by its anchor, the longest complete phrase it contains. Equal windows have equal
   anchors, and consecutive windows usually share one, so only one small row per run is shuffled.
2. Discard windows whose anchor occurs only once in the corpus. Extract the remaining candidate
   segments from the texts and group them by anchor.
3. Each task parses a few groups, sorts their windows using the suffix arrays of the dictionary and
   the parse, and compares adjacent windows byte by byte. Hashes alone never determine a match.
4. Salt any group too large for one sort. Each salted subgroup forwards one copy of every distinct
   window to the next pass, which uses a finer anchor: first all complete phrases in the window,
   then all of its bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.llm import prefix_free
from tallyworks.llm.arrays import (
    copy_byte_slices,
    mark_group_starts,
    flatten_bytes,
    concat_ranges,
    rebatch_by_key,
)
from tallyworks.llm.columns import document_key, let, text_or_empty
from tallyworks.llm.prefix_free import TRIGGER_BYTES
from tallyworks.llm.storage import stored

MIN_BYTES = 400
GROUP_BYTES = 2**18

_PHRASES_PER_WINDOW = 12
_WINDOWS_PER_SECTION = 2**18
_WINDOWS_PER_RUN = 2**11
_PIECES_PER_SORT = 512
_LOCATION_SCHEMA = (
    "key struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>, offset int"
)


def _trigger_spacing(width: int) -> int:
    return max(2, width // _PHRASES_PER_WINDOW)


def _find_anchors(
    trigger_levels: list[np.ndarray], windows: np.ndarray, width: int, fineness: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor bounds, using the first trigger level with a complete phrase.

    The anchor is empty if no level has one, e.g. in a long run of a single character.
    """
    if fineness > 1:
        return windows, windows + width
    starts, stops = np.zeros((2, len(windows)), np.int64)
    for triggers in trigger_levels:
        unanchored = np.flatnonzero(stops == 0)
        first = np.searchsorted(triggers, windows[unanchored])
        last = (
            np.searchsorted(
                triggers, windows[unanchored] + width - TRIGGER_BYTES, "right"
            )
            - 1
        )
        has_phrase = first < last
        anchored = unanchored[has_phrase]
        first = first[has_phrase]
        last = last[has_phrase]
        if fineness == 0 and len(anchored):
            phrase_scores = np.r_[np.diff(triggers), 0] << 32 | np.arange(len(triggers))
            first = (
                np.maximum.reduceat(phrase_scores, np.c_[first, last].ravel())[::2]
                & 0xFFFFFFFF
            )
            last = first + 1
        starts[anchored], stops[anchored] = (
            triggers[first],
            triggers[last] + TRIGGER_BYTES,
        )
    return starts, stops


def _find_trigger_levels(section: np.ndarray, width: int) -> list[np.ndarray]:
    """Return primary triggers, plus denser fallbacks where a window may lack a complete phrase."""
    spacing = _trigger_spacing(width)
    primary = prefix_free.find_triggers(section, spacing)
    dense = prefix_free.find_triggers(section, spacing // 4 + 1)
    boundaries = np.r_[-1, -1, primary, len(section), len(section)]
    exceeds_window = boundaries[2:] - boundaries[:-2] + 2 * TRIGGER_BYTES > width
    next_primary = np.searchsorted(primary, dense)
    return [
        primary,
        dense[exceeds_window[next_primary] | exceeds_window[next_primary + 1]],
    ]


def _find_section_runs(
    section: np.ndarray, offsets: np.ndarray, width: int, fineness: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the text indices and columns of a section's runs of windows that share an anchor."""
    num_windows = len(section) - width + 1
    trigger_levels = _find_trigger_levels(section, width)
    # An anchor can change only where a trigger or a text boundary enters or leaves the window.
    leaving = np.concatenate(trigger_levels) + 1
    entering = leaving + TRIGGER_BYTES - 1 - width
    split_points = np.arange(0, num_windows, 1 if fineness > 1 else _WINDOWS_PER_RUN)
    windows = np.r_[split_points, leaving, entering, offsets, offsets - width + 1]
    windows = np.sort(windows[(windows >= 0) & (windows < num_windows)])
    windows = windows[mark_group_starts(windows)]
    sizes = np.diff(np.r_[windows, num_windows])
    text_idx = np.searchsorted(offsets, windows, "right") - 1
    in_bounds = windows + width <= offsets[text_idx + 1]
    windows = windows[in_bounds]
    sizes = sizes[in_bounds]
    text_idx = text_idx[in_bounds]

    starts, stops = _find_anchors(trigger_levels, windows, width, fineness)
    is_new_anchor = mark_group_starts(text_idx, starts, stops)
    content = section.tobytes()
    spans = map(slice, starts[is_new_anchor].tolist(), stops[is_new_anchor].tolist())
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(content[span]) for span in spans), np.uint64
    )
    anchors = digests.view(np.int64)[np.cumsum(is_new_anchor) - 1]
    # Unanchored windows may duplicate each other, so count their run twice to keep it a candidate.
    occurrences = np.where(starts == stops, 2, is_new_anchor)

    run_starts = np.flatnonzero(
        mark_group_starts(text_idx, anchors, windows // _WINDOWS_PER_RUN)
    )
    return text_idx[run_starts], {
        "anchor": anchors[run_starts],
        "start": (windows - offsets[text_idx])[run_starts].astype(np.int32),
        "size": (np.add.reduceat(sizes, run_starts) + width - 1).astype(np.int32),
        "occurrences": np.add.reduceat(occurrences, run_starts).astype(np.int32),
    }


def _find_runs(
    batches: Iterator[pa.RecordBatch], width: int, fineness: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        for base in range(0, len(data) - width + 1, _WINDOWS_PER_SECTION):
            section = data[base : base + _WINDOWS_PER_SECTION + width - 1]
            text_idx, runs = _find_section_runs(
                section, offsets - base, width, fineness
            )
            locations = {name: batch[name].take(text_idx) for name in ("key", "offset")}
            yield pa.record_batch(locations | runs)


def _find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of all repeated windows and of each distinct window's first occurrence."""
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    order = prefix_free.argsort_suffixes(
        prefix_free.parse(data, offsets, _trigger_spacing(width)), windows
    )
    matches_previous = prefix_free.shares_prefix(data, windows, order, width)
    is_repeated, is_first = np.zeros((2, len(windows)), bool)
    is_repeated[order] = matches_previous | np.r_[matches_previous[1:], False]
    is_first[np.minimum.reduceat(order, np.flatnonzero(~matches_previous))] = True
    return windows[is_repeated], windows[is_first]


def _windows_to_spans(
    windows: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive windows into spans of (text index, start within the text, size)."""
    first_idx = np.flatnonzero(mark_group_starts(windows - np.arange(len(windows))))
    text_idx = np.searchsorted(offsets, windows[first_idx], "right") - 1
    return (
        text_idx,
        windows[first_idx] - offsets[text_idx],
        np.diff(np.r_[first_idx, len(windows)]) + width - 1,
    )


def _build_span_batch(
    segments: pa.RecordBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": segments["key"],
            "offset": (segments["offset"].to_numpy() + starts).astype(np.int32),
            "size": sizes.astype(np.int32),
            "bytes": (pa.nulls(len(sizes)) if content is None else content).cast(
                pa.binary()
            ),
        }
    )


def _find_group_repeats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans with null ``bytes``, and spans for the next pass with ``bytes`` set."""
    for segments in rebatch_by_key(batches, "group", _PIECES_PER_SORT):
        # Identical segments have identical parses, so deduplicate them before sorting.
        encoded = segments["bytes"].dictionary_encode()
        segments = segments.drop_columns("bytes")
        codes = encoded.indices.to_numpy()
        _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
        data, offsets = flatten_bytes(encoded.dictionary)
        repeated_windows, distinct_windows = _find_repeated_windows(
            data, offsets, width
        )

        duplicates = np.flatnonzero(counts[codes] > 1)
        yield _build_span_batch(
            segments.take(duplicates),
            np.zeros_like(duplicates),
            np.diff(offsets)[codes[duplicates]],
        )

        text_idx, starts, sizes = _windows_to_spans(repeated_windows, offsets, width)
        is_unique = counts[text_idx] == 1
        yield _build_span_batch(
            segments.take(first_rows[text_idx[is_unique]]),
            starts[is_unique],
            sizes[is_unique],
        )

        text_idx, starts, sizes = _windows_to_spans(distinct_windows, offsets, width)
        is_salted = np.asarray(segments["salted"])[first_rows[text_idx]]
        text_idx = text_idx[is_salted]
        starts = starts[is_salted]
        sizes = sizes[is_salted]
        content = copy_byte_slices(data, offsets[text_idx] + starts, sizes)
        yield _build_span_batch(
            segments.take(first_rows[text_idx]), starts, sizes, content
        )


def _find_candidate_runs(
    texts: DataFrame, width: int, fineness: int, group_bytes: int
) -> DataFrame:
    """Return the runs whose anchor occurs more than once, with their bytes and sort ``group``."""
    schema = f"{_LOCATION_SCHEMA}, anchor bigint, start int, size int, occurrences int"
    runs = texts.mapInArrow(partial(_find_runs, width=width, fineness=fineness), schema)
    runs = stored(runs, "anchor-runs")
    num_salts = ceil(F.sum("size") / group_bytes).alias("salts")
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), num_salts
    )
    repeated_anchors = stored(
        anchor_stats.filter(col("occurrences") > 1).select("anchor", "salts"), "anchors"
    )

    salt = pmod(xxhash64("key", col("offset") + col("start"), lit(fineness)), "salts")
    group = xxhash64("anchor", salt).alias("group")
    run = struct("start", "size", group, (col("salts") > 1).alias("salted"))
    candidates = runs.join(repeated_anchors, "anchor").groupBy("key", "offset")
    candidates = stored(candidates.agg(collect_set(run).alias("runs")), "shared-runs")

    def extract_run_bytes(content: Column) -> Column:
        return transform(
            "runs",
            lambda run: run.withField(
                "bytes", content.substr(run.start + 1, run["size"])
            ),
        )

    segments = texts.join(candidates, ["key", "offset"])
    segments = segments.select(
        "key", "offset", inline(let(col("bytes"), extract_run_bytes))
    )
    offset = (col("offset") + col("start")).alias("offset")
    segments = segments.filter(length("bytes") >= width)
    return segments.select("key", offset, "group", "salted", "bytes")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted ``spans`` array per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    max_prev_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > max_prev_stop, lit(True))
    return (
        spans.selectExpr("key", "offset AS start", "offset + size AS stop")
        .withColumn("opens", is_new_span)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _with_spans(documents: DataFrame, min_bytes: int, group_bytes: int) -> DataFrame:
    """Return each row as a ``document`` struct with its text ``bytes`` and repeated ``spans``."""
    if min_bytes < 2 or group_bytes < 4 * min_bytes:
        raise ValueError(
            "min_bytes must be at least 2, and a group must hold four windows"
        )
    key = document_key().alias("key")
    content = text_or_empty().cast("binary").alias("bytes")
    texts = documents.select(key, lit(0).alias("offset"), content)
    span_dfs = []
    for fineness in count():
        segments = _find_candidate_runs(texts, min_bytes, fineness, group_bytes)
        results = (
            segments.repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(
                partial(_find_group_repeats, width=min_bytes),
                f"{_LOCATION_SCHEMA}, size int, bytes binary",
            )
        )
        results = stored(results, "repeats")
        span_dfs.append(results.filter(isnull("bytes")))
        texts = results.filter(isnotnull("bytes")).select("key", "offset", "bytes")
        if texts.isEmpty():
            break

    spans = stored(_merge_spans(reduce(DataFrame.union, span_dfs)), "repeated-spans")
    joined = documents.select(key, struct("*").alias("document")).join(
        spans, "key", "left"
    )
    content = text_or_empty("document.text").cast("binary").alias("bytes")
    return joined.select("document", content, coalesce("spans", array()).alias("spans"))


def _remove_spans(align: Callable[[Column, Column, int], Column]) -> Column:
    """Remove ``spans`` from ``bytes``. ``align`` may shift each boundary in the given direction."""

    def concat_gaps(content: Column) -> Column:
        def extract_gap(prev_span: Column, next_span: Column) -> Column:
            start = align(content, coalesce(prev_span.stop, lit(0)), 1)
            stop = align(content, coalesce(next_span.start, length(content)), -1)
            return content.substr(start + 1, stop - start).cast("string")

        return concat_ws(
            "", zip_with(concat(array(lit(None)), "spans"), "spans", extract_gap)
        )

    return let(col("bytes"), concat_gaps)


def _align_to_char_boundary(
    content: Column, position: Column, direction: int
) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""
    offsets = [position + step * direction for step in range(4)]
    continuation_flags = [
        content.substr(offset + 1, lit(1)).between(b"\x80", b"\xbf")
        for offset in offsets
    ]
    return coalesce(
        *(when(~flag, offset) for offset, flag in zip(offsets, continuation_flags)),
        position,
    )


def find_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    A byte of the UTF-8 ``text`` is repeated if it belongs to a substring of ``min_bytes`` that also
    occurs at another position in any text, including overlapping positions. Every occurrence is
    marked, including the first. Spans are maximal half-open intervals ``[start, stop)``. Null text
    is treated as empty. Each row is a separate text regardless of its id, so duplicate rows count
    as repeats of each other.

    ``group_bytes`` limits the bytes per anchor in a single sort and does not affect the result.
    """
    return _with_spans(
        documents.select("doc_id", "text"), min_bytes, group_bytes
    ).select(
        "document.doc_id",
        length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(lambda content, position, direction: position)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    Characters partially covered by a span are also removed. Rows whose entire text is removed are
    dropped. Rows without repeats, including those with null or empty text, are unchanged.
    """
    has_repeats = size("spans") > 0
    text = when(has_repeats, _remove_spans(_align_to_char_boundary)).otherwise(
        col("document.text")
    )
    annotated = _with_spans(documents, min_bytes, group_bytes)
    cleaned = annotated.select(
        col("document").withField("text", text).alias("cut"), "spans"
    )
    return cleaned.filter(~has_repeats | (col("cut.text") != "")).select("cut.*")
