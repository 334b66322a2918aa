"""Test the relational lattice tokenizer against SentencePiece and with round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyworks.llm import queries
from tallyworks.llm.piece_lattice import segment_words
from tallyworks.llm.piece_model import load_model
from tallyworks.llm.pieces import decode, encode
from tallyworks.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, executed_plan, create_df, sample_data_dir

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabulary files"
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(str(tokenizer_file(None, "piece_bpe_32k.model")))


def _edge_case_texts(processor: SentencePieceProcessor) -> list[str]:
    """Generate texts with randomly concatenated pieces, overlapping merges and unknown characters."""
    rng = random.Random(1)
    vocabulary = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    concatenated_pieces = ["".join(rng.choices(vocabulary, k=12)) for _ in range(400)]
    alphabets = ["th", "aeinrst", "= -", " \t\r\n", ".*/", "ооа", "\U0002f800é\x00"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
        for alphabet in alphabets * 40
    ]
    char_runs = [
        f"a{char * length}b" for char in " =a" for length in [*range(50), 3001]
    ]
    return [
        *concatenated_pieces,
        *random_texts,
        *char_runs,
        "".join(rng.choices("aeinrsté", k=3000)),
    ]


def test_bpe_ids_match_sentencepiece(spark, model, library):
    texts = _edge_case_texts(library)
    encoded_df = encode(make_documents(spark, texts), model, block_bytes=2000)
    assert_rows_equal(encoded_df, enumerate(library.encode(texts)))


def test_unigram_ids_match_sentencepiece(spark, library, tmp_path):
    # The synthetic scores are multiples of 1/1024 so their floating-point sums are exact.
    proto = ModelProto.FromString(library.serialized_model_proto())
    rng = random.Random(2)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(2048, 12_000) / 1024
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    path = str(tmp_path / "unigram.model")
    texts = _edge_case_texts(library)
    encoded_df = encode(make_documents(spark, texts), load_model(path))
    assert_rows_equal(encoded_df, enumerate(SentencePieceProcessor(path).encode(texts)))


def test_round_trip_preserves_edge_case_and_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, " lead", "a▁b ▁", "éa" * 4000, generate_text(1, 200_000)]
    rows = [*enumerate(texts), (None, "a"), (3, "a")]
    df = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), ["word", "block", "kept", "piece_ids"]
    )
    encoded_df = encode(df, model, ["doc_id", "word"])
    decoded_df = encoded_df.withColumn("piece_ids", decode("piece_ids", model))
    assert_rows_equal(
        decoded_df, [(doc_id, "clash", text or "") for doc_id, text in rows]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_handles_input_without_words(spark, model, texts):
    assert_rows_equal(
        encode(make_documents(spark, texts), model),
        [(doc_id, []) for doc_id in range(len(texts))],
    )


def test_decode_handles_control_unknown_and_invalid_ids(spark, model, library):
    id_lists = [
        [],
        [1, *library.encode("a b"), 2],
        [0],
        [3 + 0xC3],
        library.encode("\n\U0002f800"),
    ]
    df = create_df(
        spark, zip([*id_lists, None, [None, -1, 32_000]]), {"ids": "array<int>"}
    )
    expected = [*map(library.decode, id_lists), None, 3 * "\N{REPLACEMENT CHARACTER}"]
    assert_rows_equal(df.select(decode("ids", model)), [(text,) for text in expected])


def test_load_model_rejects_models_with_normalization(library, tmp_path):
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        load_model(str(tmp_path / "lossy.model"))


def test_segment_words_avoids_python_udfs_and_extra_shuffles(spark, model):
    words_df = spark.range(50).select(F.hex("id").alias("word")).repartition(2, "word")
    plan = executed_plan(segment_words(words_df, model))
    assert plan.count("Exchange hashpartitioning") == 1 and "EvalPython" not in plan


def test_sentence_pieces_matches_reference_on_sample_data(spark, library):
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    actual_df = queries.sentence_pieces(spark, sample_data_dir("sf0.01"))
    assert_rows_equal(
        actual_df, [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    )
