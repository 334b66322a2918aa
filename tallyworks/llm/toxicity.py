"""Toxicity scoring with a factorization machine over hashed terms.

Executors tokenize and score texts without a shuffle. Training collects only the terms of a bounded
sample of labelled texts to the driver, and that bound also limits the model size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from tallyworks.llm.arrays import slice_by_budget
from tallyworks.llm.columns import document_key, text_or_empty
from tallyworks.llm.factorization import FactorizationMachine, fit
from tallyworks.llm.storage import stored
from tallyworks.llm.terms import TermHasher

THRESHOLD = 0.7
_BYTES_PER_PASS = 2**18


def _iter_term_sets(batches: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
    """Yield the hashed terms of each text, in chunks of bounded byte size."""
    hasher = TermHasher()
    for texts in batches:
        for chunk in slice_by_budget(
            pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_PER_PASS
        ):
            contents = texts[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield hasher([content.decode(errors="replace") for content in contents])


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, returning ``key`` and ``toxic`` for each."""
    size = octet_length(text_or_empty()).alias("size")
    labelled = (
        documents.select("doc_id", document_key().alias("key"), size)
        .join(
            labels.select("doc_id", "toxic").filter(col("toxic").isin(0, 1)), "doc_id"
        )
        .filter(col("size") <= max_bytes)
        .groupBy(col("key.text_hash").alias("lot"))
        .agg(
            F.min("key").alias("key"),
            F.max("size").alias("size"),
            F.max("toxic").alias("toxic"),
        )
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("lot"))
    candidates = (
        labelled.orderBy("lot").limit(max_rows).withColumn("so_far", cumulative_bytes)
    )
    return stored(
        candidates.filter(col("so_far") <= max_bytes).select("key", "toxic"), "sample"
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    num_factors: int = 4,
    max_rows: int = 12_000,
    max_bytes: int = 48 * 2**20,
) -> FactorizationMachine:
    """Train a model to predict ``labels.toxic`` from document text, joined on ``doc_id``.

    The training sample contains whole texts, capped at ``max_rows`` rows and ``max_bytes`` in
    total. Duplicate texts count once, and are toxic if any copy is labelled toxic. Null ids and
    labels other than 0 and 1 are ignored. With no labelled text, the model always scores 0.5.
    """

    @arrow_udf("binary")
    def hash_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for term_sets in _iter_term_sets(batches):
            yield pa.array([terms.tobytes() for terms in term_sets], pa.binary())

    sample = broadcast(
        _sample_training_documents(documents, labels, max_rows, max_bytes)
    )
    sampled_docs = documents.select(document_key().alias("key"), "text").join(
        sample, "key"
    )
    examples = sampled_docs.select(
        "key.text_hash", "toxic", hash_terms("text").alias("terms")
    ).distinct()
    examples = examples.toArrow().sort_by("text_hash")
    term_sets = [
        np.frombuffer(terms.as_buffer(), np.uint32) for terms in examples["terms"]
    ]
    return fit(term_sets, examples["toxic"].to_numpy(), num_factors)


def toxicity_score(
    spark: SparkSession, model: FactorizationMachine, text: Column | str
) -> Column:
    """Return the probability that the whole text is toxic. Null and empty texts use only the bias."""
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for term_sets in _iter_term_sets(batches):
            yield pa.array(
                FactorizationMachine(**broadcast_params.value).probabilities(term_sets)
            )

    # Mark the UDF nondeterministic so Spark cannot push a filter on the score below a repartition.
    return score.asNondeterministic()(text)


def remove_toxic(
    documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, preserving all columns and duplicates."""
    return documents.filter(
        toxicity_score(documents.sparkSession, model, "text") < threshold
    )
