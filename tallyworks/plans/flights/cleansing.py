"""Normalize airport codes and flight dates, and quarantine flights that still fail validation."""

import logging
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, lpad, translate, trim, when

from tallyworks.functions.departures import scheduled_time
from tallyworks.functions.parsing import is_full_match
from tallyworks.sources.scratch import materialize
from tallyworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEANSED_TABLE = "flights_cleansed"
QUARANTINE_TABLE = "flights_quarantine"
_COLUMNS = ["flight_date", "scheduled_at", "delay", "distance", "origin", "destination"]
_AIRPORT_CODE_COLUMNS = ("origin", "destination")


@dataclass(frozen=True)
class CleansingResult:
    """The cleansed and quarantine tables, with their row counts."""

    usable: DataFrame
    rejected: DataFrame
    counts: dict[str, int]

    def all_flights(self) -> DataFrame:
        """Return the union of both tables, with a null ``reject_reason`` for valid flights."""
        rejected = self.rejected.select(*_COLUMNS, "reject_reason")
        return self.usable.unionByName(rejected, allowMissingColumns=True)


def _normalize_code(column: str) -> Column:
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)


def _normalize_flights(flights: DataFrame, year: int) -> DataFrame:
    date = col("flight_date")
    # Restore the month's leading zero, which is lost when an upstream system parses the date as a number.
    date = when(is_full_match(date, "[0-9]{7}"), lpad(date, 8, "0")).otherwise(date)
    with_raw_codes = flights.withColumns(
        {f"given_{column}": col(column) for column in _AIRPORT_CODE_COLUMNS}
    )
    normalized_codes = {
        column: _normalize_code(column) for column in _AIRPORT_CODE_COLUMNS
    }
    return with_raw_codes.withColumns(
        {"scheduled_at": scheduled_time(date, year), **normalized_codes}
    )


def _with_reject_reason(flights: DataFrame, airports: DataFrame) -> DataFrame:
    codes = airports.select(_normalize_code("iata").alias("code")).filter(
        col("code") != ""
    )
    codes = materialize(codes.distinct(), "airport-codes")
    for join_key in _AIRPORT_CODE_COLUMNS:
        code_lookup = codes.select(
            col("code").alias(join_key), lit(True).alias(f"{join_key}_listed")
        )
        flights = flights.join(code_lookup, join_key, "left")
    reason = (
        when(isnull("scheduled_at"), "bad_date")
        .when(isnull("origin_listed"), "unknown_origin")
        .when(isnull("destination_listed"), "unknown_destination")
        .when(col("origin") == col("destination"), "same_airport")
        .when(isnull("distance") | (col("distance") <= 0), "bad_distance")
    )
    return flights.withColumn("reject_reason", reason)


def cleanse(
    flights: DataFrame, airports: DataFrame, year: int, warehouse: Warehouse
) -> CleansingResult:
    """Publish valid flights with a scheduled timestamp in ``year`` and quarantine the rest.

    Airport codes are trimmed and uppercased in both inputs. Rejected flights also keep their
    original codes and record the first rule they fail; a null delay is allowed. Both tables are
    overwritten in one pass, and the run fails unless their row counts add up to the input count.
    """
    quarantine_columns = [
        *_COLUMNS,
        *(f"given_{column}" for column in _AIRPORT_CODE_COLUMNS),
        "reject_reason",
    ]
    validated = _with_reject_reason(_normalize_flights(flights, year), airports).select(
        *quarantine_columns
    )
    target_table = when(isnull("reject_reason"), CLEANSED_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    warehouse.save_split(
        "cleansed",
        validated,
        target_table,
        {CLEANSED_TABLE: _COLUMNS, QUARANTINE_TABLE: quarantine_columns},
    )

    valid = warehouse.table(CLEANSED_TABLE)
    rejected = warehouse.table(QUARANTINE_TABLE)
    counts = {"usable": valid.count(), "rejected": rejected.count()}
    input_count = flights.count()
    if sum(counts.values()) != input_count:
        raise RuntimeError(
            f"{input_count} flights were read, but they are accounted for as {counts}"
        )
    log.info("cleansed %d flights: %s", input_count, counts)
    return CleansingResult(valid, rejected, counts)
