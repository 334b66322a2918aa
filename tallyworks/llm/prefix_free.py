"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is an eight-byte window with a small rolling hash. A phrase spans from the start of one
trigger to the end of the next, so no phrase suffix longer than a trigger can be a proper prefix of
another. Text suffixes are therefore ordered by their phrase suffixes, with ties broken by the
parse suffixes that follow. Only the dictionary of distinct phrases and the much shorter parse are
suffix-sorted, however repetitive the text is.

Texts are passed as concatenated bytes with offsets. A suffix ends where its text ends.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import copy_byte_slices, mark_group_starts, flatten_bytes

TRIGGER_BYTES = 8
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def find_triggers(data: np.ndarray, spacing: int) -> np.ndarray:
    """Return the trigger start offsets, about one per ``spacing`` bytes.

    Uses a base-256 Rabin-Karp hash, which rolls with a one-byte shift, followed by a mixing step.
    """
    hashes = (
        _sliding_uint64(data, "<")[: max(0, len(data) - TRIGGER_BYTES + 1)]
        * _HASH_MULTIPLIER
    )
    return np.flatnonzero(hashes <= np.uint64((2**64 - 1) // spacing))


@dataclass(frozen=True)
class Parse:
    """A prefix-free parse: each phrase's start offset, dictionary index and end-of-text flag."""

    starts: np.ndarray
    entries: np.ndarray
    is_last: np.ndarray
    dictionary: np.ndarray
    entry_offsets: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray, spacing: int) -> Parse:
    """Split the texts into overlapping phrases and dictionary-encode them."""
    triggers = find_triggers(data, spacing)
    in_bounds = (
        triggers + TRIGGER_BYTES <= offsets[np.searchsorted(offsets, triggers, "right")]
    )
    starts = np.sort(np.r_[offsets[offsets < len(data)], triggers[in_bounds]])
    starts = starts[mark_group_starts(starts)]
    next_starts = np.r_[starts[1:], len(data)]
    is_last = next_starts == offsets[np.searchsorted(offsets, starts, "right")]
    sizes = next_starts - starts + np.where(is_last, 0, TRIGGER_BYTES)
    phrases = copy_byte_slices(data, starts, sizes).dictionary_encode()
    return Parse(
        starts, phrases.indices.to_numpy(), is_last, *flatten_bytes(phrases.dictionary)
    )


def _distances_to_end(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _compute_suffix_ranks(
    keys: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the 1-based inverse suffix array by prefix doubling. Ties share the lowest rank.

    ``keys`` order the suffixes by their first ``depth`` symbols; ``lengths`` are their lengths.
    """
    ranks = np.zeros(len(keys) + 1, np.int64)
    suffixes = np.arange(len(keys))
    positions = np.arange(1, len(keys) + 1)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_first = mark_group_starts(keys[order])
        ranks[suffixes] = np.maximum.accumulate(positions * is_first)
        tied = np.flatnonzero(
            ~(is_first & np.r_[is_first[1:], True]) & (lengths[suffixes] >= depth)
        )
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth] * (
            lengths[suffixes] > depth
        )
        depth *= 2
    return ranks[:-1]


def _compute_dictionary_ranks(parsed: Parse) -> np.ndarray:
    lengths = _distances_to_end(parsed.entry_offsets)
    used_bytes = lengths.clip(max=7).astype(np.uint64)
    unused_bits = np.uint64(64) - np.uint64(8) * used_bytes
    keys = (
        _sliding_uint64(parsed.dictionary, ">") >> unused_bits << unused_bits
        | used_bytes
    )
    return _compute_suffix_ranks(keys, lengths, 7)


def argsort_suffixes(parsed: Parse, positions: np.ndarray) -> np.ndarray:
    """Return the indices that sort the suffixes starting at the given text positions."""
    dictionary_ranks = _compute_dictionary_ranks(parsed)
    entry_starts = parsed.entry_offsets[parsed.entries]
    remaining_phrases = _distances_to_end(np.r_[0, np.flatnonzero(parsed.is_last) + 1])
    parse_ranks = _compute_suffix_ranks(
        dictionary_ranks[entry_starts], remaining_phrases, 1
    )
    next_parse_ranks = np.r_[parse_ranks[1:], 0] * ~parsed.is_last

    phrase_indices = np.searchsorted(parsed.starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        (entry_starts - parsed.starts)[phrase_indices] + positions
    ]
    return np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_indices])


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    words = _sliding_uint64(data, "<")
    lengths = np.full(len(left), limit)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff = words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        is_mismatch = diff != 0
        trailing_zeros = np.bitwise_count(
            ~diff[is_mismatch] & (diff[is_mismatch] - np.uint64(1))
        )
        lengths[active_pairs[is_mismatch]] = (
            offset + trailing_zeros.astype(np.int64) // 8
        )
        active_pairs = active_pairs[~is_mismatch]
    return lengths


def shares_prefix(
    data: np.ndarray, positions: np.ndarray, order: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each sorted suffix shares its first ``width`` bytes with its predecessor.

    ``positions`` must be ascending, each with at least ``width`` bytes left in its text. When a
    suffix and its predecessor both advance by one byte, their common prefix shrinks by one, so
    only the last pair in such a run is compared.
    """
    prev_positions = positions.copy()
    prev_positions[order[1:]] = positions[order[:-1]]
    is_consecutive = np.r_[
        (np.diff(positions) == 1) & (np.diff(prev_positions) == 1), False
    ]
    run_ends = np.flatnonzero(
        ~is_consecutive | (data[positions] != data[prev_positions])
    )
    match_ends = run_ends + _common_prefix_lengths(
        data, positions[run_ends], prev_positions[run_ends], width
    )
    lengths = np.repeat(match_ends, np.diff(np.r_[-1, run_ends])) - np.arange(
        len(positions)
    )
    return np.r_[False, lengths[order[1:]] >= width]
