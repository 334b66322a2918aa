"""Pre-tokenize texts into words that can be segmented independently with the same result."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.arrays import mark_group_starts
from tallyworks.llm.piece_model import SPACE_MARK, PieceModel

# Aggregating over a word's edges takes quadratic time, so longer words are split.
_WORD_BYTES = 256
_BYTES_PER_STEP = 2**20
# Placeholder that has the same byte length as the space mark and appears in no piece.
_NONCHARACTER = "\ufffe"


class WordSplitter:
    """Splits text between any two characters that are never adjacent within a piece.

    Long runs without such a split point, e.g. one repeated letter, are split at boundaries of the
    model's own segmentation. The SentencePiece library is only called for this fallback.
    """

    def __init__(self, model: PieceModel):
        joined = b"\xff".join(model.pieces["piece"].cast(pa.binary()).to_pylist())
        vocab_bytes = np.frombuffer(joined, np.uint8)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._may_cut[:, 0x80:0xC0] = False
        self._model_file = model.unprefixed
        self._piece_bytes = pc.binary_length(model.surfaces).to_numpy()

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the word start offsets in concatenated UTF-8 texts, plus the final end offset."""
        is_start = np.ones(len(data) + 1, bool)
        for base in range(0, len(data), _BYTES_PER_STEP):
            chunk = data[base : base + _BYTES_PER_STEP + 1].astype(np.uint16)
            is_start[base + 1 : base + len(chunk)] = self._may_cut.take(
                chunk[:-1] << 8 | chunk[1:]
            )
        is_start[text_offsets] = True
        offsets = np.flatnonzero(is_start)
        long_word_indices = np.flatnonzero(np.diff(offsets) > _WORD_BYTES)
        if not len(long_word_indices):
            return offsets

        processor = SentencePieceProcessor(model_proto=self._model_file)
        for start, stop in zip(
            offsets[long_word_indices], offsets[long_word_indices + 1]
        ):
            word = (
                data[start:stop].tobytes().decode().replace(SPACE_MARK, _NONCHARACTER)
            )
            boundaries = start + np.cumsum(self._piece_bytes[processor.encode(word)])
            is_start[boundaries[mark_group_starts(boundaries // _WORD_BYTES)]] = True
        return np.flatnonzero(is_start)
