"""Query plan tests: scan pruning, limit pushdown, scan reuse and no Python evaluation."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.operators import sorting
from tallyworks.operators.components import build_star_edges
from tallyworks.operators.nearest import find_nearest_places
from tallyworks.plans.books import queries as books
from tallyworks.plans.candy import queries as candy
from tallyworks.plans.fire import queries as fire
from tallyworks.plans.fire.backfill import backfill_neighborhoods
from tallyworks.plans.fire.calls import deduplicate_calls
from tallyworks.plans.fire.corrections import CallStore
from tallyworks.plans.fire.events import group_linked_calls
from tallyworks.plans.flights import airports
from tallyworks.plans.flights import queries as flights
from tallyworks.plans.temperatures import queries as temperatures
from tallyworks.session import temporary_settings
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse
from tests.support import executed_plan, sample_data_dir, shuffled


@pytest.fixture
def plan_of(spark, monkeypatch):
    """Yield a function that returns a report's full plan, with sort materialization disabled."""
    monkeypatch.setattr(sorting, "materialize", lambda df, _: df)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda report: executed_plan(report(spark, sample_data_dir("sf0.01")))


@pytest.mark.parametrize(
    ("report", "pushed", "columns"),
    [
        (fire.fire_slow_responses, "GreaterThan(delay,5.0)", 3),
        (fire.fire_calls_by_month, "StringEndsWith(call_date,/2018)", 1),
        (fire.fire_zip_neighborhoods, "In(zip_code, [94102,94103])", 2),
        (flights.flight_long_distances, "GreaterThan(distance,1000)", 3),
        (flights.flight_month_pivot, "EqualTo(origin,SEA)", 4),
        (flights.route_watchlist, "In(origin, [HNL,JFK,SEA,SFO])", 3),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, report, pushed, columns
):
    [(filters, schema)] = re.findall(
        r"PushedFilters: (.*), ReadSchema: (\S+)", plan_of(report)
    )
    assert pushed in filters
    assert schema.count(":") == columns


@pytest.mark.parametrize(
    "report",
    [fire.fire_top_call_types, fire.fire_top_neighborhoods, fire.fire_worst_response],
)
def test_top_n_reports_avoid_global_sort(plan_of, report):
    plan = plan_of(report)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "report",
    [
        books.book_preview,
        flights.route_worst_by_origin,
        fire.fire_top_types_by_neighborhood,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, report):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(report))


@pytest.mark.parametrize(
    "report",
    [
        fire.fire_call_types,
        fire.fire_type_year_trend,
        fire.fire_daily_series,
        fire.fire_quality_report,
        flights.flight_quality_report,
    ],
)
def test_fact_table_is_scanned_once(plan_of, report):
    scans = re.findall(r"FileScan .*(?:fire_calls|departure_delays)", plan_of(report))
    assert len(scans) == 1


@pytest.mark.parametrize(
    "report",
    [
        flights.cubed_id_range,
        flights.flight_origin_city,
        flights.flights_unlisted_origin,
        temperatures.temperature_array_job,
        temperatures.temperature_hot_runs,
    ],
)
def test_row_level_reports_avoid_shuffles_and_python_udfs(plan_of, report):
    assert not re.search(r"\bExchange|Python", plan_of(report))


def test_state_color_grid_avoids_cross_join(plan_of):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(candy.candy_state_color_grid)
    )


@pytest.fixture
def small_cluster(spark):
    """Prevent broadcast joins and lower AQE thresholds so a few thousand rows count as skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with temporary_settings(spark, settings):
        yield


def test_origin_lookup_uses_skew_join_when_too_large_to_broadcast(spark, small_cluster):
    airports_df = read_table(spark, sample_data_dir("sf0.01"), "airports")
    origin_expr = "IF(id % 3 = 0, 'ATL', string(id)) AS origin"
    flights_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        origin_expr, "md5(string(id))"
    )
    assert "skew=true" in executed_plan(
        airports.with_origin_city(flights_df, airports_df)
    )


def test_star_edges_use_skew_join_for_large_incident(spark, small_cluster):
    columns = "xxhash64(id) AS node", "IF(id % 3 = 0, -1, id DIV 2) AS hub"
    members_df = spark.range(0, 60_000, numPartitions=8).selectExpr(*columns)
    assert "skew=true" in executed_plan(build_star_edges(members_df).distinct())


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame saved during a test."""
    plans, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return plans


def test_group_linked_calls_scans_source_once(spark, written_plans):
    df = spark.range(9).selectExpr(
        "id call_number", "id % 2 incident_number", "'a' address"
    )
    written_plans.append(
        executed_plan(group_linked_calls(df.selectExpr("*", "'b' call_date")))
    )
    assert sum(plan.count("Range (0, 9") for plan in written_plans) == 1


def test_call_store_load_shuffles_once(spark, tmp_path, data_dirs, written_plans):
    CallStore(spark, str(tmp_path)).load(
        read_table(spark, data_dirs["awkward"], "fire_calls")
    )
    assert [plan.count("Exchange") for plan in written_plans] == [1]


@pytest.fixture
def written_tables(monkeypatch):
    """Capture the DataFrames written during a test."""
    tables = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, table):
        tables.append(table)
        original_init(writer, table)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return tables


def test_nearest_neighbor_search_does_not_shuffle_candidate_pairs(
    spark, written_tables
):
    places_df = spark.range(4000).selectExpr(
        "string(id) place", "rand(1) x", "rand(11) y"
    )
    points_df = spark.range(1000).selectExpr("rand(21) x", "rand(31) y")
    nearest_df = find_nearest_places(points_df, places_df, 1e-10)
    coarsest_grid_pair_count = 1000 * 64
    assert sum(map(shuffled, [*written_tables, nearest_df])) < coarsest_grid_pair_count
    assert nearest_df.count() == 1000


def shuffled_bytes(table):
    return shuffled(table, "shuffleBytesWritten")


def test_backfill_output_shuffles_fewer_bytes_than_distinct(
    spark, tmp_path, written_tables
):
    raw_df = read_table(spark, sample_data_dir("sf0.01"), "fire_calls")
    backfill_neighborhoods(raw_df, Warehouse(spark, str(tmp_path)))
    assert shuffled_bytes(written_tables[-1]) < 0.9 * shuffled_bytes(raw_df.distinct())


def test_calls_are_deduplicated_per_partition_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id % 2 call_number", "'E1' unit_id"
    )
    assert shuffled(deduplicate_calls(df)) == 4 * 2


def test_call_store_load_shuffles_fewer_bytes_than_distinct(
    spark, tmp_path, written_tables
):
    raw_df = read_table(spark, sample_data_dir("sf0.01"), "fire_calls")
    CallStore(spark, str(tmp_path)).load(raw_df)
    assert sum(map(shuffled_bytes, written_tables)) < 0.9 * shuffled_bytes(
        raw_df.distinct()
    )


def test_merge_scans_full_rows_with_free_text_last(
    spark, tmp_path, data_dirs, written_plans
):
    store = CallStore(spark, str(tmp_path))
    store.load(read_table(spark, data_dirs["awkward"], "fire_calls"))
    store.merge(read_table(spark, data_dirs["awkward"], "fire_call_updates"))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", written_plans[-1])
    full_row_scans = [columns for columns in scans if "call_type#" in columns]
    assert len(full_row_scans) == 2
    assert all(
        re.search("call_date#.*call_type#", columns) for columns in full_row_scans
    )


def test_large_batch_without_stale_versions_is_not_reshuffled(
    spark, tmp_path, written_plans
):
    store = CallStore(spark, str(tmp_path))
    store.load(read_table(spark, sample_data_dir("sf0.01"), "fire_calls"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        store.merge(read_table(spark, sample_data_dir("sf0.01"), "fire_call_updates"))
    assert written_plans[-1].count("SortMergeJoin") == 1
