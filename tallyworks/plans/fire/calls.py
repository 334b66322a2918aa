"""Parsing of raw dispatch rows, plus the filters and projections shared by most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.functions.parsing import us_date, us_timestamp
from tallyworks.sources import schemas
from tallyworks.sources.delimited import Layout

LAYOUT = Layout(schemas.FIRE_CALL)
# Rows with the same values in these columns are duplicates of one dispatch.
DISPATCH_KEY = ("call_number", "unit_id")
RESPONSE_TIME_COLUMN = "response_delayed_in_mins"
SLOW_RESPONSE_MINUTES = 5
# Names and descriptions. Unlike codes and dates, their length varies widely between rows.
_FREE_TEXT_COLUMNS = {
    "call_type",
    "call_final_disposition",
    "address",
    "city",
    "call_type_group",
    "unit_type",
    "neighborhood",
}


def typed(raw_calls: DataFrame) -> DataFrame:
    """Rename the response time column and parse the three date strings as ``timestamp_ntz``.

    Strings that do not strictly match the export format become null; their rows are kept.
    """
    timestamps = {
        "incident_date": us_date(col("call_date")).cast("timestamp_ntz"),
        "on_watch_date": us_date(col("watch_date")).cast("timestamp_ntz"),
        "available_dt_ts": us_timestamp(col("available_dt_tm")),
    }
    renamed = raw_calls.withColumnRenamed("delay", RESPONSE_TIME_COLUMN)
    return renamed.withColumns(timestamps).drop(
        "call_date", "watch_date", "available_dt_tm"
    )


def incident_year() -> Column:
    """Return the year of a typed row's ``incident_date``."""
    return F.year("incident_date").alias("incident_year")


def filter_by_year(calls: DataFrame, year: int) -> DataFrame:
    """Filter typed rows to a calendar year, using a range to allow Parquet predicate pushdown."""
    start, end = (lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    return calls.filter((col("incident_date") >= start) & (col("incident_date") < end))


def parse_calls_for_year(raw_calls: DataFrame, year: int) -> DataFrame:
    """Parse the raw rows of a calendar year. The scan filters out other years before parsing."""
    candidates = raw_calls.filter(col("call_date").endswith(f"/{year:04}"))
    return typed(candidates).filter(col("incident_date").isNotNull())


def select_distinct_dispatches(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the dispatch key and the given columns, and drop duplicates.

    Projecting first reduces the shuffle size, and each task deduplicates locally before shuffling.
    """
    return calls.select(*DISPATCH_KEY, *columns).distinct()


def order_columns_for_shuffle(calls: DataFrame) -> list[str]:
    """Order column names to minimize shuffle size: numbers, then codes and dates, then free text.

    A shuffled row stores the offset of each string. All offsets after a variable-length string
    vary too, so they compress poorly.
    """
    dtypes = dict(calls.dtypes)
    return sorted(
        dtypes, key=lambda name: (dtypes[name] == "string", name in _FREE_TEXT_COLUMNS)
    )


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Unlike ``distinct``, this controls the shuffle's column order."""
    return calls.groupBy(order_columns_for_shuffle(calls)).agg({}).select(calls.columns)
