"""Build training batches from raw documents: ``python corpus_pipeline.py <data folder> <output>``.

Each stage consumes the full output of the previous one. Results are materialized in shared storage
and read back, so losing an executor only recomputes tasks from a single stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from tallyworks.llm.packing import batch_by_length, split_sequences
from tallyworks.llm.queries import toxicity_model
from tallyworks.llm.repeats import remove_repeats
from tallyworks.llm.simhash import remove_near_duplicates
from tallyworks.llm.storage import stored
from tallyworks.llm.tables import DOCUMENT_SCHEMA, read_corpus, repartition_if_small
from tallyworks.llm.tokens import token_ids
from tallyworks.llm.toxicity import remove_toxic
from tallyworks.session import build_session
from tallyworks.sources.formats import write_files

# Approximate minimum size of a 50-word passage.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the data folder's labels.

    Rows are classified by text only, with null treated as empty. Without labels, all rows are kept.
    """
    return remove_toxic(
        repartition_if_small(docs), toxicity_model(spark, sf_dir)
    ).select(*DOCUMENT_SCHEMA)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per SimHash cluster.

    Null, empty and blank texts all belong to the same cluster.
    """
    return remove_near_duplicates(repartition_if_small(docs).select(*DOCUMENT_SCHEMA))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents with no other content.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    sized_df = repartition_if_small(docs).select(
        *DOCUMENT_SCHEMA, octet_length("text").alias("bytes_before")
    )
    is_modified = octet_length("text") < col("bytes_before")
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    deduplicated_df = remove_repeats(sized_df, PASSAGE_BYTES)
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_SCHEMA)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token ID sequence with its batch. Texts without tokens get no batch."""
    return batch_by_length(
        split_sequences(repartition_if_small(docs), token_ids(spark, "text"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the documents in a data folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its batches as Parquet to a folder that does not exist yet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output")
    args = parser.parse_args()
    batches_df = run(build_session("tallyworks corpus"), args.data_dir)
    write_files(batches_df, args.output, "parquet")


if __name__ == "__main__":
    main()
