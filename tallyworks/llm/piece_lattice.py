"""Viterbi segmentation over each word's piece lattice, in pure Spark SQL.

Every substring up to the maximum piece length is joined with the piece table, the edges are
grouped by word, and the Viterbi algorithm runs over them with ``aggregate``. For unigram models, a
path's weight is the sum of its scores. BPE scores are ranks and cannot be summed meaningfully, so
an edge is valid only if the merge order produces its piece after the best preceding path, and the
longest valid edge is chosen. Both cases reproduce the model's own segmentation.
"""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct

from tallyworks.llm.piece_model import PieceModel

# Unigram models score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_UNIGRAM_WEIGHT = (
    "best[edge.stop - edge.size].weight + coalesce(edge.score, {unknown}D)"
)
_BPE_WEIGHT = """IF(
    edge.size = 1 OR (best[edge.stop - edge.right_size].state >= edge.first_state
        AND best[edge.stop - edge.right_size].state <= edge.last_state),
    double(edge.size), 0D)"""

# Edges are sorted by end position, then size. best[i] is the last edge of the best path to i.
_FORWARD_PASS_SQL = """aggregate(
    edges,
    array(named_struct('weight', 0D, 'state', 0, 'size', 0, 'id', 0)),
    (best, edge) -> IF(
        edge.size = 1 OR {weight} >= best[edge.stop].weight,
        concat(
            IF(edge.size = 1, best, slice(best, 1, edge.stop)),
            array(named_struct(
                'weight', {weight}, 'state', {state}, 'size', edge.size, 'id', edge.id))),
        best),
    best -> {backward})"""

# Backtrack from the end of the word, using byte fallback for out-of-vocabulary characters.
_BACKTRACK_SQL = """aggregate(
    sequence(size(best) - 1, 1, -1),
    named_struct('stop', size(best) - 1, 'ids', CAST(array() AS array<int>)),
    (path, stop) -> IF(
        stop = path.stop,
        named_struct(
            'stop', stop - best[stop].size,
            'ids', concat(IF(best[stop].id IS NULL, {spelled}, array(best[stop].id)), path.ids)),
        path),
    path -> path.ids)"""
_BYTE_FALLBACK_SQL = """transform(
    regexp_extract_all(hex(substring(word, stop, 1)), '..', 0),
    digits -> array({byte_ids})[int(conv(digits, 16, 10))])"""


def _build_viterbi_sql(model: PieceModel) -> str:
    if model.is_bpe:
        weight, state = _BPE_WEIGHT, "edge.state"
    else:
        unknown_score = pc.min(model.pieces["score"]).as_py() - _UNKNOWN_PENALTY
        weight = _UNIGRAM_WEIGHT.format(unknown=unknown_score)
        state = "0"
    fallback_sql = _BYTE_FALLBACK_SQL.format(
        byte_ids=", ".join(map(str, model.byte_ids))
    )
    return _FORWARD_PASS_SQL.format(
        weight=weight, state=state, backward=_BACKTRACK_SQL.format(spelled=fallback_sql)
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the piece ``ids`` of each ``word``. Input words must be distinct and non-empty.

    The piece table is bounded by the vocabulary size and is broadcast, so the edges are not
    shuffled if the input is already partitioned by ``word``.
    """
    pieces_df = broadcast(words.sparkSession.createDataFrame(model.pieces))
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    edge = struct("stop", "size", *model.pieces.drop_columns("piece").column_names)
    return (
        words.selectExpr("word", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*", f"explode(sequence(1, least(stop, {max_piece_length}))) AS size"
        )
        .withColumn("piece", expr("substring(word, stop - size + 1, size)"))
        .join(pieces_df, "piece", "left")
        .filter("id IS NOT NULL OR size = 1")
        .groupBy("word")
        .agg(sort_array(collect_list(edge)).alias("edges"))
        .select("word", expr(_build_viterbi_sql(model)).alias("ids"))
    )
