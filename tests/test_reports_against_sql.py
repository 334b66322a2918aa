"""Check that reports expressible in SQL match DuckDB on column names, types, rows and order."""

import pytest

from tallyworks.plans.books import duckdb_sql as books_sql
from tallyworks.plans.books import queries as books
from tallyworks.plans.candy import duckdb_sql as candy_sql
from tallyworks.plans.candy import queries as candy
from tallyworks.plans.fire import duckdb_sql as fire_sql
from tallyworks.plans.fire import queries as fire
from tallyworks.plans.flights import duckdb_sql as flights_sql
from tallyworks.plans.flights import queries as flights
from tallyworks.plans.temperatures import duckdb_sql as temperatures_sql
from tallyworks.plans.temperatures import queries as temperatures
from tests.support import assert_matches_sql

# Maps each report to its reference SQL, followed by any columns with a guaranteed row order.
CASES = {
    fire.fire_non_medical_calls: [fire_sql.NON_MEDICAL_CALLS],
    fire.fire_slow_responses: [fire_sql.SLOW_RESPONSES],
    fire.fire_call_types: [fire_sql.CALL_TYPES],
    fire.fire_years_covered: [fire_sql.YEARS_COVERED, "incident_year"],
    fire.fire_top_call_types: [fire_sql.TOP_CALL_TYPES, "call_type"],
    fire.fire_top_type_zip_pairs: [
        fire_sql.TOP_TYPE_ZIP_PAIRS,
        "call_type",
        "zip_code",
    ],
    fire.fire_zip_neighborhoods: [fire_sql.ZIP_NEIGHBORHOODS],
    fire.fire_response_stats: [fire_sql.RESPONSE_STATS],
    fire.fire_calls_by_month: [fire_sql.CALLS_BY_MONTH, "call_month"],
    fire.fire_calls_by_week: [fire_sql.CALLS_BY_WEEK, "call_week"],
    fire.fire_top_neighborhoods: [fire_sql.TOP_NEIGHBORHOODS, "neighborhood"],
    fire.fire_worst_response: [fire_sql.WORST_RESPONSE],
    fire.fire_call_rollup: [fire_sql.CALL_ROLLUP],
    fire.fire_neighborhood_scorecard: [fire_sql.NEIGHBORHOOD_SCORECARD],
    fire.fire_top_types_by_neighborhood: [fire_sql.TOP_TYPES_BY_NEIGHBORHOOD],
    fire.fire_type_year_trend: [fire_sql.TYPE_YEAR_TREND],
    fire.fire_daily_series: [fire_sql.DAILY_SERIES, "call_day"],
    fire.fire_linked_calls: [fire_sql.LINKED_CALLS],
    fire.fire_dispatch_history: [fire_sql.DISPATCH_HISTORY],
    fire.fire_neighborhood_backfill: [fire_sql.NEIGHBORHOOD_BACKFILL],
    fire.fire_csv_quarantine: [fire_sql.QUARANTINED_LINES],
    fire.fire_typed_publish: [fire_sql.TYPED_CALLS],
    fire.fire_json_export: [fire_sql.TYPED_CALLS_AS_JSON],
    fire.fire_avro_export: [fire_sql.TYPED_CALLS],
    fire.fire_calls_upsert: [fire_sql.CORRECTED_CALLS],
    fire.fire_year_refresh: [fire_sql.YEAR_REFRESH],
    fire.fire_correction_audit: [fire_sql.CORRECTION_AUDIT],
    fire.fire_quality_report: [fire_sql.QUALITY_REPORT],
    fire.fire_spelling_variants: [fire_sql.SPELLING_VARIANTS],
    flights.flight_long_distances: [flights_sql.LONG_DISTANCES, "distance"],
    flights.flight_sfo_ord_delays: [flights_sql.SFO_ORD_DELAYS, "delay"],
    flights.flight_delay_bands: [flights_sql.DELAY_BANDS, "origin", "delay"],
    flights.flight_bands_by_month: [flights_sql.BANDS_BY_MONTH],
    flights.flight_delays_by_hour: [flights_sql.DELAYS_BY_HOUR, "flight_hour"],
    flights.flight_month_delays: [flights_sql.MONTH_DELAYS],
    flights.flight_month_pivot: [flights_sql.MONTH_PIVOT, "destination"],
    flights.flight_union_subset: [flights_sql.FLIGHTS_WITH_SUBSET],
    flights.flight_origin_views: [flights_sql.ORIGIN_VIEWS],
    flights.flight_sql_script_job: [flights_sql.ORIGIN_COMPARISON],
    flights.flight_cleanse_job: [flights_sql.CLEANSED_FLIGHTS],
    flights.flight_origin_city: [flights_sql.ORIGIN_CITY],
    flights.flight_destination_city: [flights_sql.DESTINATION_CITY],
    flights.flights_unlisted_origin: [flights_sql.UNLISTED_ORIGIN],
    flights.airport_departure_totals: [flights_sql.DEPARTURE_TOTALS],
    flights.airport_code_reconciliation: [flights_sql.CODE_RECONCILIATION],
    flights.airports_with_long_delays: [flights_sql.AIRPORTS_WITH_LONG_DELAYS],
    flights.state_pair_delays: [flights_sql.STATE_PAIR_DELAYS],
    flights.flight_quality_report: [flights_sql.QUALITY_REPORT],
    flights.route_watchlist: [flights_sql.WATCHLIST],
    flights.route_on_time_scorecard: [flights_sql.ON_TIME_SCORECARD],
    flights.route_worst_by_origin: [flights_sql.WORST_BY_ORIGIN],
    flights.route_fewest_legs: [flights_sql.FEWEST_LEGS],
    flights.cubed_id_range: [flights_sql.CUBED_IDS],
    candy.candy_count_stats: [candy_sql.COUNT_STATS],
    candy.candy_state_averages: [candy_sql.STATE_AVERAGES, "forms"],
    candy.candy_favorite_colors: [candy_sql.FAVORITE_COLORS],
    candy.candy_state_color_grid: [candy_sql.STATE_COLOR_GRID],
    books.book_preview: [books_sql.PREVIEW],
    books.book_word_counts: [books_sql.WORD_COUNTS],
    temperatures.temperature_array_job: [temperatures_sql.SERIES_FIGURES],
    temperatures.temperature_histogram: [temperatures_sql.HISTOGRAM],
    temperatures.temperature_hot_runs: [temperatures_sql.HOT_RUNS],
}


@pytest.mark.parametrize("report", CASES)
def test_report_matches_reference_sql(spark, report, data_dir):
    sql, *order_columns = CASES[report]
    assert_matches_sql(report(spark, data_dir), sql, data_dir, order_columns)
