"""Word shingle (n-gram) hashing."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import xxhash

SEED = 42
_PART_BYTES = 2**20
_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")


def _hash_shingles(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    joined = map(b" ".join, shingles)
    return np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)


def shingle_hashes(text: bytes | None, size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined shingles of ``size`` words, in bounded chunks.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``size`` words produces one shingle; a null text or one without words produces none.
    """
    text, words, start = text or b"", [], 0
    has_full_shingle = False
    while start < len(text):
        separator = _WHITESPACE.search(text, start + _PART_BYTES)
        stop = separator.start() if separator else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= size:
            yield _hash_shingles(zip(*(words[shift:] for shift in range(size))))
            words, has_full_shingle = words[len(words) - size + 1 :], True
        start = stop
    if words and not has_full_shingle:
        yield _hash_shingles([words])
