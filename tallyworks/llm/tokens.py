"""Byte-level BPE tokenization for token counting and sequence packing."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyworks.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    concat_lists,
    sizes_to_offsets,
    slice_by_budget,
)

# Pre-tokenization pattern used to split text before applying byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_BYTES_PER_PASS = 2 * 2**20


def tokenizer_file(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"give a path, or set TOKENIZER_DIR to where {default_name} lies"
        )
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name))


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = map(bytes.split, tokenizer_file(path, _RANK_FILE).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data < 128)


class _WordEncoder:
    """Tokenize a batch of texts, encoding each distinct word only once.

    Splitting into words is safe because no token spans a visible character and a following space.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = (data[1:] == ord(" ")) & _is_visible_ascii(data[:-1])
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary)
        return concat_lists(ids, words.indices, np.searchsorted(boundaries, offsets))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids per word, batching adjacent words when no token can span them."""
        data, offsets = flatten_bytes(words)
        split_points = offsets[1:-1]
        split_points = split_points[
            (data[split_points] != ord(" "))
            | ~_is_visible_ascii(data[split_points - 1])
        ]
        chunks = (chunk.tobytes().decode() for chunk in np.split(data, split_points))
        ids = np.concatenate(list(map(self._encoding.encode_to_numpy, chunks))).view(
            np.int32
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)


def token_ids(
    spark: SparkSession, text: Column | str, ranks_path: str | None = None
) -> Column:
    """Return the token ids of the full text, or an empty array for null.

    Special token strings are encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or _WordEncoder(ranks.value)
            for chunk in slice_by_budget(
                pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_PER_PASS
            ):
                yield encoder(texts[chunk])

    return encode(make_valid_utf8(text))
