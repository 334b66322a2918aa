"""Load a SentencePiece model file into the piece lookup table used to build the lattice.

Only lossless models are supported: unigram or BPE, with byte fallback and without normalisation.
"""

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyworks.llm.tokens import tokenizer_file

_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PIECE_TYPE = ModelProto.SentencePiece
_MERGE_COLUMNS = ("state", "right_size", "first_state", "last_state")


@dataclass(frozen=True)
class PieceModel:
    """The lookup tables and settings of a SentencePiece model.

    ``pieces`` holds each ``piece`` (with plain spaces), its ``id`` and its edge-weight columns.
    ``surfaces`` maps each id to its bytes, and ``byte_ids`` maps each of the 256 bytes to its id.
    ``prefix`` is prepended to every non-empty text. ``verbatim_ids`` have a leading space that is
    never treated as that prefix. ``unprefixed`` is the serialized model with the prefix disabled.
    """

    pieces: pa.Table
    is_bpe: bool
    surfaces: pa.Array
    byte_ids: list[int]
    prefix: str
    verbatim_ids: list[int]
    unprefixed: bytes


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> tuple[str, str] | None:
    """Return the pair that BPE merges to form the piece, or None if no merge produces it."""
    parts, last_score = list(piece), np.inf
    while len(parts) > 1:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        if max(merge_scores) == -np.inf:
            return None
        if max(merge_scores) > last_score:
            raise ValueError(
                f"the merges that form {piece!r} are not ranked in their order"
            )
        if len(parts) == 2:
            return parts[0], parts[1]
        last_score = max(merge_scores)
        index = merge_scores.index(last_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return None


def _build_merge_rules(
    scores: Mapping[str, float],
) -> dict[str, tuple[int, int, int, int]]:
    """Return the ``_MERGE_COLUMNS`` values for each piece that BPE can produce.

    BPE merges left + right at the end of a text if and only if the text before ``right`` ends with
    the piece ``left`` when that merge is applied. That is, its last piece is ``left``, or is built
    from it by lower-priority merges. Pieces are numbered by their chain of leftward merges, which
    turns this condition into a range check on states.
    """
    merges = {
        piece: parts for piece in scores if (parts := _find_last_merge(piece, scores))
    }
    chains = {character: ((0.0, character),) for character in set("".join(scores))}
    for piece in sorted(merges, key=len):
        chains[piece] = (*chains[merges[piece][1]], (scores[piece], piece))
    sorted_chains = sorted(chains.values())
    states = {chain[-1][1]: state for state, chain in enumerate(sorted_chains)}

    rules = {piece: (state, 1, 0, 0) for piece, state in states.items()}
    for piece, (left, right) in merges.items():
        range_end = bisect_left(sorted_chains, (*chains[left], (scores[piece], "")))
        rules[piece] = (states[piece], len(right), states[left], range_end - 1)
    return rules


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
        raise ValueError(
            "the model must have byte fallback and put spaces before words"
        )
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError("models that normalise their text are not supported")
    if any(
        piece.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")


def load_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
    model = ModelProto.FromString(tokenizer_file(path, _MODEL_FILE).read_bytes())
    _check_supported(model)
    ids = {}
    scores = {}
    surfaces = []
    byte_ids = [0] * 256
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == _PIECE_TYPE.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == _PIECE_TYPE.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[len("<0x") : -len(">")]))
            byte_ids[surfaces[-1][0]] = piece_id
        else:
            is_unknown = entry.type == _PIECE_TYPE.UNKNOWN
            surfaces.append(
                model.trainer_spec.unk_surface.encode() if is_unknown else b""
            )

    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    if is_bpe:
        rules = _build_merge_rules(scores)
        vocab = list(rules)
        weights = dict(zip(_MERGE_COLUMNS, np.int32(list(rules.values())).T))
    else:
        vocab = list(scores)
        weights = {"score": list(scores.values())}
    pieces = pa.table(
        {"piece": vocab, "id": pa.array(map(ids.get, vocab), pa.int32()), **weights}
    )
    prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
    verbatim_ids = [model.trainer_spec.unk_id, byte_ids[ord(" ")]]
    model.normalizer_spec.add_dummy_prefix = False
    surfaces = pa.array(surfaces)
    unprefixed = model.SerializeToString()
    return PieceModel(
        pieces, is_bpe, surfaces, byte_ids, prefix, verbatim_ids, unprefixed
    )
