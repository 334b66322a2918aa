"""Profile, load and validate fire-call CSV files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from tallyworks.functions.parsing import us_date, us_timestamp
from tallyworks.operators.profiling import infer_narrowest_type, profile_cells
from tallyworks.plans.fire.calls import DISPATCH_KEY, LAYOUT
from tallyworks.sources.delimited import read_cells, read_records, split_lines
from tallyworks.sources.text import read_lines_with_position, read_text
from tallyworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_CALLS_TABLE = "fire_calls_raw"
ACCEPTED_CALLS_TABLE = "fire_calls_accepted"
QUARANTINE_TABLE = "fire_calls_quarantine"

_DATE_PARSERS = {
    "call_date": us_date,
    "watch_date": us_date,
    "available_dt_tm": us_timestamp,
}


@dataclass(frozen=True)
class LoadResult:
    """A saved table and its row count."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and quarantine tables written by validation, with line counts by outcome."""

    accepted: DataFrame
    rejected: DataFrame
    line_counts: dict[str, int]


def text_profile(spark: SparkSession, input_folder: str) -> DataFrame:
    """Read files as text and report each column's non-empty count, max length and inferred type."""
    return profile_cells(read_cells(spark, input_folder, LAYOUT)).select(
        "field_no",
        "column_name",
        "filled",
        "longest",
        infer_narrowest_type().alias("inferred_type"),
    )


def sampled_schema(
    spark: SparkSession,
    input_folder: str,
    fraction: float = 0.001,
    min_fit: float = 0.95,
) -> DataFrame:
    """Infer column types from a sample of the lines; only the sample is parsed.

    A type is chosen when it matches ``min_fit`` of the non-empty values, so a rare malformed value
    does not change the result. Check ``sampled_lines`` to judge reliability; it may be 0.
    """
    # PySpark ignores the seed unless fraction is also passed as a keyword argument.
    sample = read_text(spark, input_folder).sample(fraction=fraction, seed=1)
    return profile_cells(split_lines(sample, LAYOUT)).select(
        "field_no",
        "column_name",
        infer_narrowest_type(min_fit).alias("inferred_type"),
        col("lines").alias("sampled_lines"),
        col("filled").alias("sampled_values"),
    )


def ingest(
    input_folder: str, warehouse: Warehouse, overwrite: bool = False
) -> LoadResult:
    """Load the files into a Parquet folder and a managed table using the fixed schema."""
    records = read_records(warehouse.spark, input_folder, LAYOUT)
    table = warehouse.save_folder_and_table(RAW_CALLS_TABLE, records, overwrite)
    result = LoadResult(table, table.count())
    log.info("loaded %d fire-call rows from %s", result.row_count, input_folder)
    return result


def _error_struct(reason: str, column: str | None) -> Column:
    return struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("bad_column")
    )


def _parse_and_validate(fields: DataFrame) -> DataFrame:
    """Cast each line's fields and add ``fault``: the first failed check and its leftmost column."""
    error = when(
        ~LAYOUT.is_well_formed(col("line_text")), _error_struct("bad_shape", None)
    )
    for name in DISPATCH_KEY:
        error = error.when(
            expr(f"written.{name} IS NULL"), _error_struct("missing_key", name)
        )
    for name, data_type in LAYOUT.columns.items():
        if data_type != "string":
            cast_failed = expr(f"written.{name} IS NOT NULL AND {name} IS NULL")
            error = error.when(cast_failed, _error_struct("bad_type", name))
    for name, parse in _DATE_PARSERS.items():
        parse_failed = col(name).isNotNull() & parse(col(name)).isNull()
        error = error.when(parse_failed, _error_struct("bad_date", name))
    parsed = LAYOUT.typed(fields.withColumn("written", struct(*LAYOUT.columns)))
    return parsed.withColumn("fault", error).drop("written")


def validate_and_load(lines: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Load valid lines as typed rows, and quarantine invalid ones with their text and a reason.

    ``lines`` has ``line_text`` and any columns that identify a line. Both tables are overwritten.
    Lines are parsed and written once. Raises ``RuntimeError`` if the line counts do not reconcile.
    """
    line, error = col("line_text"), col("fault")
    fields = lines.filter(LAYOUT.holds_record(line)).select("*", LAYOUT.cells(line))
    validated = (
        _parse_and_validate(fields)
        .withColumn("line_text", when(error.isNotNull(), line))
        .select(*lines.columns, *LAYOUT.columns, "fault.*")
    )
    target_table = when(col("reason").isNull(), ACCEPTED_CALLS_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    columns_by_table = {
        ACCEPTED_CALLS_TABLE: list(LAYOUT.columns),
        QUARANTINE_TABLE: [*lines.columns, "reason", "bad_column"],
    }
    warehouse.save_split("screened", validated, target_table, columns_by_table)

    accepted = warehouse.table(ACCEPTED_CALLS_TABLE)
    rejected = warehouse.table(QUARANTINE_TABLE)
    total, skipped = lines.agg(count("*"), count_if(~LAYOUT.holds_record(line))).first()
    counts = {
        "accepted": accepted.count(),
        "rejected": rejected.count(),
        "skipped": skipped,
    }
    if sum(counts.values()) != total:
        raise RuntimeError(
            f"{total} lines were read, but they are accounted for as {counts}"
        )
    log.info("screened %d fire-call lines: %s", total, counts)
    return ValidationResult(accepted, rejected, counts)


def validate_and_load_files(
    input_folder: str, warehouse: Warehouse
) -> ValidationResult:
    """Validate and load CSV files. Quarantined lines include their source file and position."""
    return validate_and_load(
        read_lines_with_position(warehouse.spark, input_folder), warehouse
    )
