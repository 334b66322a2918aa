"""SentencePiece encoding and decoding of whole texts.

Texts are split into words at boundaries that no piece can span, and each distinct word in the
corpus is segmented once. The texts themselves are never shuffled: each block of texts is
dictionary-encoded, compressed and staged in the shared folder. Only the block vocabularies are
shuffled, and each block's piece ids are then assembled from its segmented vocabulary.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    substr,
    transform,
    when,
)

from tallyworks.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    concat_lists,
    slice_by_budget,
)
from tallyworks.llm.columns import text_or_empty
from tallyworks.llm.piece_lattice import segment_words
from tallyworks.llm.piece_model import PieceModel
from tallyworks.llm.piece_words import WordSplitter
from tallyworks.llm.storage import read_arrow, create_shared_folder, stored, write_arrow
from tallyworks.session import estimate_task_count, temporary_settings

BLOCK_BYTES = 16 * 2**20

_IDS_PER_BATCH = 2**20
# A block id is the task attempt id followed by a counter of this many bits.
_COUNTER_BITS = 20
# Each word's block ids are collected separately for every 2**8 tasks, to bound the list size.
_LIST_BITS = 8
_CHARACTERS_PER_TASK = 150_000
# At this task size the edges fit in memory, so avoid Spark's sort-based fallback at 128 words.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000"
}


def _dictionary_encode(
    texts: pa.RecordBatch, splitter: WordSplitter
) -> tuple[pa.Table, pa.Array]:
    """Return the dictionary-encoded texts as one row of arrays, and their sorted distinct words.

    To improve compression, frequent words get small ids, and the low and high 16 bits are stored
    separately. Each word's approximate ``rarity`` is enough to reconstruct the id assignment.
    """
    data, text_offsets = flatten_bytes(texts["text"])
    offsets = splitter.word_offsets(data, text_offsets)
    words = unflatten_bytes(data, offsets).dictionary_encode()
    lexical_order = pc.sort_indices(words.dictionary)
    dict_indices = words.indices.to_numpy()
    rarity = -np.log2(np.bincount(dict_indices)[lexical_order]).astype(np.int8)
    frequency_order = lexical_order.to_numpy()[np.argsort(rarity, kind="stable")]
    word_ids = np.argsort(frequency_order).astype(np.uint32)[dict_indices]
    arrays = {
        "kept": texts["kept"],
        "first_words": np.searchsorted(offsets, text_offsets),
        "rarity": rarity,
        "low": word_ids.astype(np.uint16),
        "high": (word_ids >> 16).astype(np.uint16),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table(row), words.dictionary.take(lexical_order)


def _assemble_piece_ids(
    row: pa.RecordBatch, segmented: pa.ListArray, surfaces: pa.Array
) -> pa.Table:
    """Assemble the piece ids of each text in a block.

    The segmented words may be in any order; they are decoded and sorted to recover their word ids.
    """
    block = {name: row[name].values for name in row.column_names}
    data, offsets = flatten_bytes(surfaces.take(segmented.values))
    lexical_order = pc.sort_indices(
        unflatten_bytes(data, offsets[segmented.offsets])
    ).to_numpy()
    frequency_order = lexical_order[
        np.argsort(block["rarity"].to_numpy(), kind="stable")
    ]
    word_ids = (
        block["high"].to_numpy().astype(np.uint32) << 16 | block["low"].to_numpy()
    )
    piece_ids = concat_lists(
        segmented.take(frequency_order), word_ids, block["first_words"]
    )
    batch = pa.record_batch({"kept": block["kept"], "piece_ids": piece_ids})
    row_slices = slice_by_budget(piece_ids.value_lengths().to_numpy(), _IDS_PER_BATCH)
    return pa.Table.from_batches([batch[row_slice] for row_slice in row_slices])


def _segment_vocabularies(vocab_df: DataFrame, model: PieceModel) -> DataFrame:
    """Map each (``block``, ``word``) row to ``block`` and the word's piece ``ids``."""
    spark = vocab_df.sparkSession
    task_group = shiftright("block", _COUNTER_BITS + _LIST_BITS).alias("lane")
    postings_df = vocab_df.groupBy("word", task_group).agg(
        collect_list("block").alias("blocks")
    )
    postings_df = stored(postings_df.drop("lane"), "word-uses")

    n_chars = postings_df.agg(F.sum(length("word"))).first()[0] or 0
    postings_df = postings_df.repartition(
        estimate_task_count(spark, n_chars, 20_000, _CHARACTERS_PER_TASK), "word"
    )
    words_df = postings_df.select("word").filter(col("word") != "").distinct()
    segmented_df = postings_df.join(
        segment_words(words_df, model).hint("shuffle_hash"), "word", "left"
    )
    with temporary_settings(spark, _HASH_AGGREGATE_CONF):
        segmented_df = stored(segmented_df.drop("word"), "segmented-words")
    return segmented_df.selectExpr(
        "explode(blocks) AS block", "coalesce(ids, array()) AS ids"
    )


def encode(
    documents: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns and ``piece_ids`` for each input row.

    Null and empty texts produce no pieces. Document ids are not used, so they may be null or
    duplicated. Piece ids match the SentencePiece library, except that a literal U+2581 is encoded
    with byte fallback rather than turned into a space, so every text round-trips.
    """
    text = make_valid_utf8(text_or_empty())
    prefixed = when(text_or_empty() == "", "").otherwise(
        concat(lit(model.prefix), text)
    )
    texts_df = documents.select(struct(*keep).alias("kept"), prefixed.alias("text"))
    staging_dir = create_shared_folder(documents.sparkSession, "word-blocks")
    splitter = WordSplitter(model)
    surfaces = model.surfaces

    def stage_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().taskAttemptId() << _COUNTER_BITS)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice, block_id in zip(
                slice_by_budget(sizes, block_bytes), block_ids
            ):
                block, words = _dictionary_encode(batch[row_slice], splitter)
                write_arrow(block, f"{staging_dir}/{block_id}.arrow", "zstd")
                # Emit a placeholder so that a block without words is still read back.
                words = words.cast(pa.string()) if len(words) else [""]
                yield pa.record_batch(
                    {"block": np.full(len(words), block_id), "word": words}
                )

    def assemble_block(words: pa.Table) -> pa.Table:
        block = read_arrow(f"{staging_dir}/{words['block'][0]}.arrow")
        return _assemble_piece_ids(
            block, pa.concat_arrays(words["ids"].chunks), surfaces
        )

    vocab_df = stored(
        texts_df.mapInArrow(stage_blocks, "block bigint, word string"), "vocabularies"
    )
    schema = texts_df.select(
        "kept", lit(None).cast("array<int>").alias("piece_ids")
    ).schema
    encoded_df = (
        _segment_vocabularies(vocab_df, model)
        .groupBy("block")
        .applyInArrow(assemble_block, schema)
    )
    return encoded_df.select("kept.*", "piece_ids")


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control pieces decode to an empty string. Null ids, out-of-vocabulary ids and invalid UTF-8
    bytes decode to U+FFFD.
    """
    surfaces = model.surfaces.to_pylist()
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in surfaces]
    )
    lookup = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    parts = transform(piece_ids, lambda piece_id: get(lookup, piece_id))
    text = make_valid_utf8(array_join(parts, "", "\N{REPLACEMENT CHARACTER}"))

    control_ids = [piece_id for piece_id, surface in enumerate(surfaces) if not surface]
    first_id = get(piece_ids, 0)
    first_visible_id = get(
        F.filter(piece_ids, lambda piece_id: ~piece_id.isin(control_ids)), 0
    )
    first_id = when(first_id.isin(control_ids), first_visible_id).otherwise(first_id)
    has_prefix = get(lookup, first_id).startswith(model.prefix) & ~first_id.isin(
        model.verbatim_ids
    )
    return substr(text, when(has_prefix, 1 + len(model.prefix)).otherwise(1))
