"""Schemas and readers for the corpus tables in a data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.files import Folder
from tallyworks.sources.schemas import Columns, to_ddl

DOCUMENT_SCHEMA: Columns = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_SCHEMA: Columns = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
PAGE_SCHEMA: Columns = {"page_id": "bigint", "url": "string", "html": "string"}
EMBEDDING_SCHEMA: Columns = {"vec_id": "bigint", "embedding": "array<double>"}

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": LABEL_SCHEMA,
    "pages": PAGE_SCHEMA,
    "embeddings": EMBEDDING_SCHEMA,
}

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition the documents if their input files are too few and too small to use all cores.

    Each row group is read by one task, which is fine for a scan but limits parallelism for
    expensive per-document processing.
    """
    spark = documents.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = documents.inputFiles()
    if not 0 < len(files) < num_cores:
        return documents
    total_bytes = sum(Folder(spark, unquote(file)).total_bytes() for file in files)
    return (
        documents.repartition(num_cores, "doc_id")
        if total_bytes < num_cores * _ROW_GROUP_BYTES
        else documents
    )
