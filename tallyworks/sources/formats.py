"""Read and write Parquet, JSON Lines, CSV and Avro files with options that round-trip strings."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.session import use_write_settings

_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}

# By default, Spark trims CSV fields, escapes with backslashes and omits null JSON fields.
_CSV = {"escape": '"', "lineSep": "\n", **_TIMESTAMPS}
_WRITE_OPTIONS = {
    "parquet": {},
    "avro": {},
    "json": {"ignoreNullFields": False, **_TIMESTAMPS},
    "csv": {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_CSV,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "avro": {},
    "json": _TIMESTAMPS,
    "csv": {"multiLine": True, **_CSV},
}
FORMATS = tuple(_WRITE_OPTIONS)

# Spark 4 exposes Avro by its full class name. The short name requires the spark-avro package.
_AVRO_SOURCES = ("org.apache.spark.sql.avro.AvroFileFormat", "avro")


class AvroUnavailableError(RuntimeError):
    """Raised when the cluster has no Avro data source."""


def _resolve_source_name(spark: SparkSession, file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    if file_format != "avro":
        return file_format
    for source in _AVRO_SOURCES:
        try:
            spark.read.format(source).schema("probe int").load()
        except (AnalysisException, Py4JJavaError):
            continue
        return source
    raise AvroUnavailableError(
        "This cluster has no Avro support. Start Spark with "
        f"--packages org.apache.spark:spark-avro_2.13:{spark.version}"
    )


def csv_options(header: bool) -> dict[str, object]:
    """Return the reader options for CSV files written by ``write_files``."""
    return {**_READ_OPTIONS["csv"], "header": header}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    overwrite: bool = False,
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Write ``df`` as one file per task, optionally partitioned by the ``partition_by`` column.

    Fails if ``path`` already exists, unless ``overwrite`` is set.
    """
    writer = df.write.format(_resolve_source_name(df.sparkSession, file_format))
    writer = writer.options(
        partitionOverwriteMode="static", **_WRITE_OPTIONS[file_format]
    )
    mode = "overwrite" if overwrite else "errorifexists"
    with use_write_settings(df):
        writer.save(path, mode=mode, partitionBy=partition_by, **options)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a folder of files into a DataFrame.

    Without ``schema``, Parquet and Avro use their embedded schema, JSON infers one in an extra
    pass, and CSV returns string columns named ``_c0``, ``_c1`` and so on.
    """
    reader = spark.read.format(_resolve_source_name(spark, file_format))
    reader = reader.options(**{**_READ_OPTIONS[file_format], **options})
    return (reader if schema is None else reader.schema(schema)).load(path)
