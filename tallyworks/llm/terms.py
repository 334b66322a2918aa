"""Term hashing for lowercased words and their prefixes.

Prefixes approximate stems, so unseen inflections of a word still match. Words are never extracted
as strings: each polynomial hash is computed from two cumulative sums over the code points.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from tallyworks.llm.arrays import mark_group_starts, sizes_to_offsets, slice_by_budget

STEM_LENGTHS = (4, 5, 6, 7)
SECTION_CHARACTERS = 2**16

_WORD_CHARACTER = re.compile(r"\w")
_UP_TO_LAST_SEPARATOR = re.compile(r".*\W", re.DOTALL)
# The two SplitMix64 multipliers. Both are odd and therefore invertible modulo 2**64.
_BASE = 0xBF58476D1CE4E5B9
_MIXER = 0x94D049BB133111EB


def _split_sections(text: str) -> Iterator[str]:
    """Split text into bounded sections at word boundaries, unless one word fills a section."""
    start = 0
    while len(text) - start > SECTION_CHARACTERS:
        match = _UP_TO_LAST_SEPARATOR.match(text, start, start + SECTION_CHARACTERS)
        stop = match.end() if match else start + SECTION_CHARACTERS
        yield text[start:stop]
        start = stop
    yield text[start:]


def _find_word_boundaries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each run of word characters."""
    is_word_char = np.bincount(code_points).astype(bool)
    alphabet = np.flatnonzero(is_word_char)
    is_word_char[alphabet] = [
        bool(_WORD_CHARACTER.match(chr(code))) for code in alphabet.tolist()
    ]
    boundaries = np.flatnonzero(
        np.diff(is_word_char.take(code_points), prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[mark_group_starts(values)]


class TermHasher:
    """Convert texts to term hashes. Precomputes powers of the hash base, so reuse one per task."""

    def __init__(self):
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(SECTION_CHARACTERS, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 32-bit term hashes, or an empty array for null.

        A word longer than ``SECTION_CHARACTERS`` is treated as several words.
        """
        sections_by_text = [
            list(_split_sections((text or "").lower())) for text in texts
        ]
        sections = [section for parts in sections_by_text for section in parts]
        text_keys = np.arange(len(texts), dtype=np.uint64) << 32
        section_keys = np.repeat(text_keys, [len(parts) for parts in sections_by_text])
        sizes = np.array([len(section) + 1 for section in sections])

        keyed_hashes = [np.uint64([])]
        for chunk in slice_by_budget(sizes, SECTION_CHARACTERS):
            key_by_offset = np.repeat(section_keys[chunk], sizes[chunk])
            terms = self._terms(" ".join(sections[chunk]))
            keyed_hashes.append(
                _distinct(
                    np.concatenate(
                        [key_by_offset[starts] | hashes for starts, hashes in terms]
                    )
                )
            )
        keyed_hashes = _distinct(np.concatenate(keyed_hashes))
        return np.split(
            keyed_hashes.astype(np.uint32), np.searchsorted(keyed_hashes, text_keys)
        )[1:]

    def _terms(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and hashes for whole words, then for prefixes of each stem length."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points.view(np.uint64) * self._powers[: len(code_points)],
            out=prefix_sums[1:],
        )

        def hash_spans(
            starts: np.ndarray, stops: np.ndarray, is_stem: bool
        ) -> np.ndarray:
            raw_hashes = (
                prefix_sums[stops] - prefix_sums[starts]
            ) * self._inverse_powers[starts] + (is_stem << 62)
            return (raw_hashes ^ raw_hashes >> 31) * _MIXER >> 32

        starts, stops = _find_word_boundaries(code_points)
        yield starts, hash_spans(starts, stops, False)
        for length in STEM_LENGTHS:
            longer_words = np.flatnonzero(stops - starts > length)
            starts, stops = starts[longer_words], stops[longer_words]
            yield starts, hash_spans(starts, starts + length, True)
