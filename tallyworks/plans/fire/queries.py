"""Fire-call queries that run against the tables in a data directory with fixed parameters.

Queries that write output use a new directory in the cluster's shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.fire import (
    backfill,
    estimates,
    events,
    forecast,
    history,
    loading,
    planning,
    publishing,
    quality,
    reports,
    trends,
)
from tallyworks.plans.fire.calls import typed, parse_calls_for_year
from tallyworks.plans.fire.corrections import CallStore, refresh_years
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

REPORT_YEAR = 2018
DOWNTOWN_ZIP_CODES = (94102, 94103)


def _read_raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_calls")


def _read_typed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(_read_raw_calls(spark, data_dir))


def _read_report_year_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_calls_for_year(_read_raw_calls(spark, data_dir), REPORT_YEAR)


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_call_updates")


def _load_call_store(spark: SparkSession, data_dir: str) -> CallStore:
    store = CallStore(spark, new_scratch_path(spark, "call-store"))
    store.load(_read_raw_calls(spark, data_dir))
    return store


def fire_non_medical_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatches that were not medical incidents."""
    return reports.exclude_call_type(
        _read_raw_calls(spark, data_dir), "Medical Incident"
    )


def fire_slow_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatches with a response time over five minutes."""
    return reports.slow_responses(_read_typed_calls(spark, data_dir))


def fire_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the distinct call types, flagging those seen in the report year."""
    return reports.call_types(_read_typed_calls(spark, data_dir), REPORT_YEAR)


def fire_years_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years that have calls."""
    return reports.years_covered(_read_typed_calls(spark, data_dir))


def fire_top_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common call types."""
    return reports.calls_by_type(_read_raw_calls(spark, data_dir), limit=10)


def fire_top_type_zip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common (call type, ZIP code) pairs."""
    return reports.calls_by_type_and_zip(_read_raw_calls(spark, data_dir), limit=10)


def fire_zip_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhoods in the two downtown ZIP codes."""
    return reports.neighborhoods_in_zip_codes(
        _read_raw_calls(spark, data_dir), DOWNTOWN_ZIP_CODES
    )


def fire_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total alarms and the mean, minimum and maximum response time."""
    return reports.response_stats(_read_typed_calls(spark, data_dir))


def fire_calls_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per month of the report year, busiest first."""
    return reports.calls_by_month(_read_report_year_calls(spark, data_dir))


def fire_calls_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per week of the report year, busiest first."""
    return reports.calls_by_week(_read_report_year_calls(spark, data_dir))


def fire_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten neighborhoods with the most calls in the report year."""
    return reports.calls_by_neighborhood(
        _read_report_year_calls(spark, data_dir), limit=10
    )


def fire_worst_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's longest response time and its neighborhood."""
    return reports.worst_response(_read_report_year_calls(spark, data_dir))


def fire_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per call, with the first unit to arrive and the latest available time."""
    return trends.call_rollup(_read_typed_calls(spark, data_dir))


def fire_neighborhood_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize response times by year and neighborhood, with exact percentiles and a rank."""
    return trends.neighborhood_scorecard(_read_typed_calls(spark, data_dir))


def fire_top_types_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's three most common call types in the report year."""
    return trends.top_types_by_neighborhood(_read_report_year_calls(spark, data_dir))


def fire_type_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call type's yearly volume, share and year-over-year change."""
    return trends.type_year_trend(_read_typed_calls(spark, data_dir))


def fire_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per calendar day, with a seven-day moving average."""
    return trends.daily_series(_read_typed_calls(spark, data_dir))


def fire_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address and incident counts per neighborhood."""
    return estimates.estimate_distinct_counts(_read_raw_calls(spark, data_dir))


def fire_delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per call type."""
    return estimates.estimate_delay_percentiles(_read_raw_calls(spark, data_dir))


def fire_frequent_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for a large share of dispatches, with approximate counts."""
    return estimates.estimate_frequent_addresses(_read_raw_calls(spark, data_dir))


def fire_linked_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group calls that report the same event."""
    return events.group_linked_calls(_read_raw_calls(spark, data_dir))


def fire_response_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the report year's response times from earlier years."""
    return planning.predict_responses(_read_raw_calls(spark, data_dir), REPORT_YEAR)


def fire_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster call locations into ten demand zones."""
    return planning.cluster_demand_zones(_read_raw_calls(spark, data_dir))


def fire_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily call counts per battalion for the report year."""
    return forecast.forecast_calls(_read_typed_calls(spark, data_dir), REPORT_YEAR)


def fire_dispatch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a history table of every dispatch version with its validity period."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "history"))
    return history.save_history(
        _read_raw_calls(spark, data_dir), _read_updates(spark, data_dir), warehouse
    )


def fire_neighborhood_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatches missing a neighborhood, backfilled from the nearest known location."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "backfill"))
    return backfill.backfill_neighborhoods(
        _read_raw_calls(spark, data_dir), warehouse
    ).gaps()


def fire_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw CSV lines and return the quarantined ones with their reject reason."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "screening"))
    load_result = loading.validate_and_load(
        read_table(spark, data_dir, "fire_call_lines"), warehouse
    )
    return load_result.rejected.select("line_id", "file_name", "reason", "bad_column")


def fire_typed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed calls as a Parquet directory and a table."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "published"))
    return publishing.publish(_read_typed_calls(spark, data_dir), warehouse)


def fire_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed calls to JSON and read them back."""
    return publishing.round_trip(
        _read_typed_calls(spark, data_dir), new_scratch_path(spark, "export"), "json"
    )


def fire_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed calls to headerless CSV and read them back."""
    return publishing.round_trip(
        _read_typed_calls(spark, data_dir), new_scratch_path(spark, "export"), "csv"
    )


def fire_avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed calls to Avro and read them back."""
    return publishing.round_trip(
        _read_typed_calls(spark, data_dir), new_scratch_path(spark, "export"), "avro"
    )


def fire_calls_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections into the call store and return its rows."""
    store = _load_call_store(spark, data_dir)
    store.merge(_read_updates(spark, data_dir))
    return store.rows()


def fire_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections and summarize the changes to each stored year."""
    return refresh_years(
        _load_call_store(spark, data_dir), _read_updates(spark, data_dir)
    )


def fire_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values per column that the corrections would change, clear or fill."""
    return quality.audit_corrections(
        _read_raw_calls(spark, data_dir), _read_updates(spark, data_dir)
    )


def fire_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dispatch rows that violate each data quality rule."""
    return quality.quality_report(_read_typed_calls(spark, data_dir))


def fire_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from a more common label only in case and spacing."""
    return quality.find_spelling_variants(_read_raw_calls(spark, data_dir))
