"""Queries that run each operator on a data directory's full corpus tables with fixed parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    raise_error,
    sha2,
    size,
    unhex,
    xxhash64,
)

from tallyworks.llm import (
    neighbors,
    packing,
    pieces,
    repeats,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from tallyworks.llm.columns import hex_digits, text_or_empty
from tallyworks.llm.factorization import FactorizationMachine
from tallyworks.llm.piece_model import load_model
from tallyworks.llm.sharding import shard_groups
from tallyworks.llm.tables import read_corpus, repartition_if_small
from tallyworks.llm.tokens import token_ids
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import literal_table

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
QUERY_STRIDE = 50
NEIGHBORS = 5
RELAXATION = 1.5
SHARDS = 16


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train the toxicity model on the labelled documents, holding out a deterministic third."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity.toxicity_score(
        spark, toxicity_model(spark, data_dir), "text"
    ).alias("score")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = literal_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_corpus(spark, data_dir, "pages"), rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to scratch WARC archives and read them back, failing on corrupt records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    corruption_error = raise_error(concat_ws(": ", "archive", "problem"))
    record_type = coalesce("record_type", corruption_error).alias("record_type")
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", record_type, "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors in the corpus for each ``vec_id`` divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbors.find_nearest_neighbors(
        neighbors.build_index(vectors), queries, NEIGHBORS, RELAXATION
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated spans, their total size and a hash of the remaining text."""
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span.stop - span.start
    )
    return repeats.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", hex_digits(col("fingerprint")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts."""
    content = text_or_empty().cast("binary")
    metadata_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    return shard_groups(metadata_df, "digest", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_model()
    documents = read_corpus(spark, data_dir, "documents")
    documents = documents.withColumn("text_hash", xxhash64(text_or_empty()))
    decoded_hash = xxhash64(pieces.decode("piece_ids", model))
    return pieces.encode(documents, model, keep=["doc_id", "text_hash"]).select(
        "doc_id",
        size("piece_ids").alias("n_pieces"),
        "piece_ids",
        (decoded_hash == col("text_hash")).alias("round_trip"),
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into token sequences and assign them to length-bucketed batches."""
    sequences = packing.split_sequences(
        _read_documents(spark, data_dir), token_ids(spark, "text")
    )
    return packing.batch_by_length(sequences.drop("token_ids"))
