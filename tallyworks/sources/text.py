"""Read UTF-8 text files with LF or CRLF line endings, one row per line.

By default a file is identified by its base name. If a large file is delivered as part files under
a directory such as ``book=Tale``, pass the partition key as ``folder_key``. The part files are then
treated as one logical file named after the partition value, and are ordered by path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
)

_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _line_text() -> Column:
    line = col("value")
    without_cr = left(line, length(line) - 1)
    return when(line.endswith("\r"), without_cr).otherwise(line).alias("line_text")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into a ``line_text`` column."""
    return spark.read.options(**_OPTIONS).text(path).select(_line_text())


def read_lines_with_position(
    spark: SparkSession, path: str, keep_cr: bool = False
) -> DataFrame:
    """Read lines with their ``file_path`` and a ``position`` that increases within each file.

    Each task reads its file split sequentially, so the split offset and the task's row counter
    order the lines without a shuffle. ``keep_cr`` preserves the CR of a CRLF line ending.
    """
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    lines = spark.read.options(**_OPTIONS).text(path)
    text = col("value").alias("line_text") if keep_cr else _line_text()
    return lines.select("_metadata.file_path", position.alias("position"), text)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int, folder_key: str = ""
) -> DataFrame:
    """Stream lines, with their ``file_name``, from files arriving under ``folder``."""
    lines = spark.readStream.options(
        **_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).text(folder)
    file_name = extract_file_name(col("_metadata.file_path"), folder_key)
    return lines.select(file_name.alias("file_name"), _line_text())


def _unescape(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def extract_file_name(file_path: Column, folder_key: str = "") -> Column:
    """Return the file's base name, or ``value`` if it is under a ``<folder_key>=value`` directory."""
    base_name = _unescape(substring_index(file_path, "/", -1))
    if not folder_key:
        return base_name
    suffix = substring_index(file_path, f"/{folder_key}=", -1)
    is_part_file = (suffix != file_path) & suffix.contains("/")
    # The value is escaped twice: once as a directory name and again as part of a URI.
    return when(
        is_part_file, _unescape(_unescape(substring_index(suffix, "/", 1)))
    ).otherwise(base_name)
