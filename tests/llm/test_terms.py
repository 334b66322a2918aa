"""Compare hashed terms with words and stems from a pure Python reference implementation."""

import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.terms import SECTION_CHARACTERS, STEM_LENGTHS, TermHasher
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

HASHER = TermHasher()


def _reference_terms(text: str | None) -> set[str]:
    words = set(re.findall(r"\w+", (text or "").lower()))
    stems = {
        word[:size] + "-" for size in STEM_LENGTHS for word in words if len(word) > size
    }
    return words | stems


def _assert_same_overlaps(texts: list[str | None]) -> None:
    pairs = list(zip(HASHER(texts), map(_reference_terms, texts), strict=True))
    for (hashes, terms), (other_hashes, other_terms) in product(pairs, pairs):
        assert np.array_equal(hashes, np.unique(hashes))
        assert len(np.intersect1d(hashes, other_hashes)) == len(terms & other_terms)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("aAbÉİ_1\U00020000 ,\0", max_size=40), max_size=5))
def test_hash_overlap_matches_term_overlap(texts):
    _assert_same_overlaps(texts)


def test_preserves_words_across_section_boundaries():
    _assert_same_overlaps(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 60_000) + " last",
            generate_text(2, 300),
            "Last",
        ]
    )


def test_hashes_are_independent_of_batching():
    long_words = ["x" * (SECTION_CHARACTERS + extra) for extra in (-1, 0, 1, 200_000)]
    texts = [
        generate_text(3, 9_000),
        *long_words,
        *EDGE_CASE_TEXTS,
        generate_text(4, 30_000),
    ]
    for text, batched_hashes in zip(texts, HASHER(texts), strict=True):
        assert np.array_equal(batched_hashes, HASHER([text])[0])
