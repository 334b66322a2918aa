"""End-to-end and idempotency tests for the batch jobs. All input data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from tallyworks.plans.books.loading import build_inventory
from tallyworks.plans.candy import analysis as candy
from tallyworks.plans.fire import analysis as fire
from tallyworks.plans.fire import loading, publishing
from tallyworks.plans.fire.backfill import backfill_neighborhoods
from tallyworks.plans.fire.calls import typed, deduplicate_calls
from tallyworks.plans.fire.corrections import CallStore, refresh_years
from tallyworks.plans.fire.duckdb_sql import TYPED_CALLS
from tallyworks.plans.fire.history import as_of, save_history
from tallyworks.plans.fire.queries import fire_csv_export
from tallyworks.plans.flights import analysis as flights
from tallyworks.plans.flights import cleansing, sharing
from tallyworks.plans.flights.loading import (
    AIRPORTS_VIEW,
    FLIGHTS_VIEW,
    register_airports_view,
    register_flights_view,
    read_flights,
)
from tallyworks.plans.temperatures.reports import SERIES_VIEW, series_stats
from tallyworks.session import temporary_settings
from tallyworks.sources import schemas
from tallyworks.sources.files import Folder
from tallyworks.sources.warehouse import Warehouse
from tests.awkward_tables import FIRE_CALLS, make_dispatch, make_fire_line, update
from tests.stopping import SimulatedCrash, stop_at
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    parquet_files,
    collect_tuples,
    write_lines,
)


@pytest.fixture
def fire_files(tmp_path):
    return write_lines(
        tmp_path / "in/calls.csv",
        ",".join(schemas.FIRE_CALL),
        *[make_fire_line(1)] * 2,
        "",
        make_fire_line(
            2, call_type="Rescue", call_date="12/31/2018", neighborhood="", delay=9.5
        ),
        make_fire_line("#3", call_type="Rescue", call_date="07/04/2001", delay=99),
        make_fire_line(4, call_type="", call_date="soon"),
    )


@pytest.fixture
def flight_files(tmp_path):
    return write_lines(
        tmp_path / "in/departures.csv",
        ",".join(schemas.FLIGHT),
        "01010630,5,679,SEA,SFO",
        "01010700, 60,679,SEA,SFO",
        "02011200,130,1846,SFO,ORD",
        "02021200,400,1846,SFO,ORD",
        "03011200,NA,2475,JFK,LAX",
    )


def test_fire_analysis_recovers_from_crash_without_duplicating_rows(
    spark, tmp_path, fire_files
):
    output_dir = str(tmp_path / "out")
    with stop_at(Warehouse, "save_table", call=3, after=True), pytest.raises(
        SimulatedCrash
    ):
        fire.run(spark, fire_files, output_dir, 2018)
    summary_df = fire.run(spark, fire_files, output_dir, 2018)
    assert collect_tuples(summary_df) == [
        (5, 2, "Alarm", 2001, 2018, 3, 10, "Docks", 9.5, None)
    ]
    warehouse = Warehouse(spark, output_dir)
    assert_rows_equal(warehouse.table("calls_by_type"), [("Alarm", 2), ("Rescue", 2)])
    assert_rows_equal(warehouse.table("calls_by_week"), [(10, 2), (1, 1)])
    for name in (loading.RAW_CALLS_TABLE, publishing.TYPED_CALLS_TABLE):
        assert warehouse.table(name).count() == 5
        assert_rows_equal(
            spark.read.parquet(warehouse.path(name)),
            collect_tuples(warehouse.table(name)),
        )


def test_ingest_fails_on_existing_output_unless_overwrite_is_set(
    spark, tmp_path, fire_files
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert loading.ingest(fire_files, warehouse).row_count == 5
    with pytest.raises(FileExistsError):
        loading.ingest(fire_files, warehouse)
    assert loading.ingest(fire_files, warehouse, overwrite=True).row_count == 5


def test_validation_counts_every_line_and_quarantines_invalid_lines(
    spark, tmp_path, fire_files
):
    for _ in range(2):
        result = loading.validate_and_load_files(
            fire_files, Warehouse(spark, str(tmp_path / "out"))
        )
    assert result.line_counts == {"accepted": 3, "rejected": 2, "skipped": 2}
    assert result.accepted.dtypes == list(schemas.FIRE_CALL.items())
    assert_rows_equal(
        result.accepted.select("call_number", "delay"), [(1, 2.5), (1, 2.5), (2, 9.5)]
    )
    assert_rows_equal(
        result.rejected.filter("reason = 'bad_date'").select("bad_column", "line_text"),
        [("call_date", make_fire_line(4, call_type="", call_date="soon"))],
    )


def test_schema_inference_tolerates_rare_malformed_values(spark, tmp_path):
    lines = (
        make_fire_line(2**40 + n, zip_code=94102 if n % 200 else "n/a")
        for n in range(20_000)
    )
    inferred_schema = loading.sampled_schema(
        spark, write_lines(tmp_path / "calls.csv", *lines)
    ).collect()
    types = {row.column_name: row.inferred_type for row in inferred_schema}
    expected = {
        "call_number": "bigint",
        "zip_code": "int",
        "delay": "double",
        "address": "string",
    }
    assert {name: types[name] for name in expected} == expected
    assert 10 <= inferred_schema[0].sampled_lines <= 35
    assert loading.sampled_schema(spark, str(tmp_path)).collect() == inferred_schema


def test_schema_inference_tolerates_one_malformed_value_in_small_sample(
    spark, tmp_path
):
    input_path = write_lines(
        tmp_path / "calls.csv",
        *5 * [make_fire_line(1)],
        make_fire_line(2, zip_code="n/a"),
    )
    schema_df = loading.sampled_schema(spark, input_path, fraction=1.0).filter(
        "column_name = 'zip_code'"
    )
    assert schema_df.first().inferred_type == "int"


def test_schema_inference_lists_all_columns_for_empty_sample(spark, fire_files):
    schema_df = loading.sampled_schema(spark, fire_files).select(
        "column_name", "sampled_lines"
    )
    assert_rows_equal(schema_df, [(name, 0) for name in schemas.FIRE_CALL])


def test_duplicate_rejected_lines_preserve_source_positions(spark, tmp_path):
    input_path = write_lines(
        tmp_path / "in/calls.csv", "bad", make_fire_line(1), "worse", "bad"
    )
    rejected_df = loading.validate_and_load_files(
        input_path, Warehouse(spark, str(tmp_path / "out"))
    ).rejected
    positions_df = rejected_df.select("position.row", "line_text")
    assert_rows_equal(positions_df, [(0, "bad"), (2, "worse"), (3, "bad")])


def test_text_profile_reports_per_column_stats(spark, tmp_path):
    lines = (
        ",".join(schemas.FIRE_CALL),
        '9000000000,E1,7,"a, b",true,1.5',
        "1,,-22,,false,2",
    )
    profile_df = loading.text_profile(
        spark, write_lines(tmp_path / "calls.csv", *lines)
    )
    expected_stats = [
        (2, 10, "bigint"),
        (1, 2, "string"),
        (2, 3, "int"),
        (1, 4, "string"),
    ]
    expected_stats += [(2, 5, "boolean"), (2, 3, "double")] + 22 * [(0, None, "string")]
    columns = enumerate(zip(schemas.FIRE_CALL, expected_stats, strict=True), 1)
    assert_rows_equal(
        profile_df, [(position, name, *stats) for position, (name, stats) in columns]
    )


def test_call_history_supports_point_in_time_queries(spark, tmp_path, join_strategy):
    raw_df = create_df(spark, [make_dispatch(1), make_dispatch(1)], schemas.FIRE_CALL)
    changes = [update(1, 2, 1, delay=3.0), update(2, 2, 1, delay=4.0), update(3, 3, 2)]
    changes += [update(4, 2, 1, delay=5.0, changed_at=datetime(2019, 1, 2, 0, 30))]
    updates_df = create_df(spark, changes, schemas.FIRE_CALL_UPDATE)
    with stop_at(Warehouse, "create_table", after=True), pytest.raises(SimulatedCrash):
        save_history(raw_df, updates_df, Warehouse(spark, str(tmp_path)))
    history_df = save_history(raw_df, updates_df, Warehouse(spark, str(tmp_path)))
    assert_rows_equal(
        history_df.select("version_no", "delay"),
        [(1, 2.5), (2, 4.0), (3, 5.0), (1, 2.5)],
    )
    expected_by_day = {1: [(1, 2.5)], 2: [(1, 4.0)], 3: [(1, 5.0), (2, 2.5)]}
    for day, expected in expected_by_day.items():
        assert_rows_equal(
            as_of(history_df, datetime(2019, 1, day)).select("call_number", "delay"),
            expected,
        )


def test_deduplicate_calls_removes_only_exact_duplicates(spark):
    edge_cases = [
        {},
        make_dispatch(None),
        make_dispatch(1, None),
        make_dispatch(1, city=""),
        make_dispatch(9, delay=-0.0),
    ]
    raw_df = create_df(spark, 2 * [*FIRE_CALLS, *edge_cases], schemas.FIRE_CALL)
    deduplicated_df = deduplicate_calls(raw_df)
    assert deduplicated_df.schema == raw_df.schema
    assert sorted(map(repr, collect_tuples(deduplicated_df))) == sorted(
        map(repr, collect_tuples(raw_df.distinct()))
    )
    assert deduplicate_calls(raw_df.limit(0)).isEmpty()


def test_backfill_flags_filled_rows_and_preserves_other_values(spark, tmp_path):
    known_rows = 3 * [make_dispatch(1, neighborhood="Copies", geo_location="(1, 1)")]
    known_rows += [
        make_dispatch(n, neighborhood="Hills", geo_location="(1, 1)") for n in (2, 3)
    ]
    known_rows += [
        make_dispatch(4, geo_location="(1.0, 1)"),
        make_dispatch(5, geo_location="(+4, 5)"),
    ]
    rows_to_fill = [
        make_dispatch(n, neighborhood=None, geo_location=loc)
        for n, loc in ((6, "(4, 5)"), (7, "?"))
    ]
    raw_df = create_df(spark, known_rows + 2 * rows_to_fill, schemas.FIRE_CALL)
    for _ in range(2):
        result = backfill_neighborhoods(raw_df, Warehouse(spark, str(tmp_path)))
    assert (result.filled, result.still_missing) == (1, 1)
    assert_rows_equal(
        result.gaps(), [(6, "E1", "Hills", "(1, 1)", 5.0), (7, "E1", None, None, None)]
    )
    original_value = when(~col("neighborhood_filled"), col("neighborhood"))
    assert_rows_equal(
        result.rows.withColumn("neighborhood", original_value).select(raw_df.columns),
        set(collect_tuples(raw_df)),
    )


def test_cleanse_normalizes_valid_rows_and_quarantines_rejects_unchanged(
    spark, tmp_path, join_strategy
):
    rejects_by_reason = {
        "bad_date": ("02290800", 1, 0, "sea", None),
        "unknown_origin": ("02280800", 1, 0, " ", "???"),
        "unknown_destination": ("02280800", 1, 0, "SEA", "\tSFO"),
        "same_airport": ("02280800", 1, 0, "SEA", "sea "),
        "bad_distance": ("02280800", 1, None, "SEA", "SFO"),
    }
    raw_df = create_df(
        spark,
        [("3110230", None, 9, " sea", "SFO"), *rejects_by_reason.values()],
        schemas.FLIGHT,
    )
    airports_df = create_df(
        spark, [("SEA",), ("sea",), ("sfo ",), ("",), (None,)], schemas.AIRPORT
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_at(Warehouse, "link_table", call=2), pytest.raises(SimulatedCrash):
        cleansing.cleanse(raw_df, airports_df, 2018, warehouse)
    counts = cleansing.cleanse(raw_df, airports_df, 2018, warehouse).counts
    assert counts == {"usable": 1, "rejected": 5}
    cleansed_row = ("3110230", datetime(2018, 3, 11, 2, 30), None, 9, "SEA", "SFO")
    assert_rows_equal(warehouse.table(cleansing.CLEANSED_TABLE), [cleansed_row])
    quarantine_df = warehouse.table(cleansing.QUARANTINE_TABLE).drop(
        "scheduled_at", "origin", "destination"
    )
    assert_rows_equal(
        quarantine_df, [(*row, reason) for reason, row in rejects_by_reason.items()]
    )
    leap_year_result = cleansing.cleanse(raw_df, airports_df, 2020, warehouse)
    assert leap_year_result.rejected.filter("reject_reason = 'bad_date'").isEmpty()


def test_flights_and_airports_are_registered_as_views(spark, tmp_path, flight_files):
    register_flights_view(read_flights(spark, flight_files))
    expected_flights = [
        ("01010630", 5, 679, "SEA", "SFO", "01/01 06:30"),
        ("01010700", None, 679, "SEA", "SFO", "01/01 07:00"),
        ("02011200", 130, 1846, "SFO", "ORD", "02/01 12:00"),
        ("02021200", 400, 1846, "SFO", "ORD", "02/02 12:00"),
        ("03011200", None, 2475, "JFK", "LAX", "03/01 12:00"),
    ]
    assert_rows_equal(spark.table(FLIGHTS_VIEW), expected_flights)

    header = "\t".join(schemas.AIRPORT)
    lines = header, "007\tBond, N\t\tUK", "", header, "008\tShort"
    register_airports_view(spark, write_lines(tmp_path / "list/airports.tsv", *lines))
    expected_airports = [("007", "Bond, N", None, "UK"), ("008", "Short", None, None)]
    assert_rows_equal(spark.table(AIRPORTS_VIEW), expected_airports)


def test_union_and_series_are_registered_as_views(spark):
    sharing.register_union_view(spark.range(2), spark.range(1))
    assert_rows_equal(spark.table(sharing.COMBINED_VIEW), [(0,), (0,), (1,)])
    series_stats(create_df(spark, [(77, [35, 36])], schemas.TEMPERATURE_SERIES))
    assert_rows_equal(spark.table(SERIES_VIEW), [(77, [35, 36])])


def test_csv_export_round_trips_values_as_strings(spark, data_dir):
    def to_csv_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds")
        if isinstance(value, int):
            return str(value).lower()
        return None if value == "" else value

    with connect_duckdb(data_dir) as conn:
        expected = [
            list(map(to_csv_value, row)) for row in conn.sql(TYPED_CALLS).fetchall()
        ]
    actual_df = fire_csv_export(spark, data_dir)
    assert actual_df.dtypes == [(f"_c{position}", "string") for position in range(28)]
    assert_rows_equal(actual_df.withColumn("_c24", col("_c24").cast("float")), expected)


def test_export_overwrites_only_its_own_directory(spark, tmp_path):
    write_lines(tmp_path / "notes.txt", "not part of the export")
    for call_number in (1, 2):
        calls_df = typed(
            create_df(spark, [make_dispatch(call_number)], schemas.FIRE_CALL)
        )
        actual_df = publishing.round_trip(calls_df, str(tmp_path), "json")
    assert_rows_equal(actual_df.select("call_number"), [(2,)])
    assert (tmp_path / "notes.txt").exists()


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        make_dispatch(year, call_date=f"01/01/{year}")
        for year in (2015, 2016, 2016, 2017)
    ]
    CallStore(spark, str(tmp_path)).load(create_df(spark, rows, schemas.FIRE_CALL))
    return CallStore(spark, str(tmp_path))


def test_year_change_rewrites_only_source_and_target_partitions(
    spark, tmp_path, store, join_strategy
):
    files_before = parquet_files(tmp_path / "data/incident_year=2016")
    updates_df = create_df(
        spark, [update(1, 1, 2015, call_date="05/05/2017")], schemas.FIRE_CALL_UPDATE
    )
    expected = [(2015, 1, 0, True), (2016, 1, 1, False), (2017, 1, 2, True)]
    assert_rows_equal(refresh_years(store, updates_df), expected)
    assert parquet_files(tmp_path / "data/incident_year=2016") == files_before


def test_merge_is_idempotent_after_crash_and_ignores_stale_updates(
    spark, tmp_path, store
):
    latest_df = create_df(
        spark, [update(1, 9, 2015, delay=None)], schemas.FIRE_CALL_UPDATE
    )
    stale_df = create_df(
        spark, [update(2, 1, 2015, delay=7.0)], schemas.FIRE_CALL_UPDATE
    )
    with stop_at(Folder, "move", after=True), pytest.raises(SimulatedCrash):
        store.merge(latest_df)
    store = CallStore(spark, str(tmp_path))
    store.merge(latest_df)
    assert store.merge(stale_df) == set()
    expected = [(2015, None, 1), (2016, 2.5, None), (2017, 2.5, None)]
    assert_rows_equal(
        store.rows().select("call_number", "delay", "update_id"), expected
    )


def test_store_preserves_schema_null_keys_and_distinct_rows(
    spark, tmp_path, join_strategy
):
    rows = [
        make_dispatch(1),
        make_dispatch(1, city=""),
        make_dispatch(2),
        make_dispatch(2, city=""),
        make_dispatch(3, None),
    ]
    changes = [update(1, 1, 2, city="New"), update(2, 1, 3, unit_id=None, city="New")]
    store = CallStore(spark, str(tmp_path))
    store.load(create_df(spark, 2 * [*rows, {}], schemas.FIRE_CALL))
    summary_df = refresh_years(
        store, create_df(spark, 2 * changes, schemas.FIRE_CALL_UPDATE)
    )
    assert_rows_equal(summary_df, [(2018, 5, 5, True), (None, 1, 1, False)])
    expected = [(1, None), (1, ""), (2, "New"), (3, None), (3, "New"), (None, None)]
    assert_rows_equal(store.rows().select("call_number", "city"), expected)
    for file in parquet_files(tmp_path / "data"):
        assert spark.read.parquet(str(file)).dtypes == list(
            schemas.FIRE_CALL_UPDATE.items()
        )


def test_flight_analysis_writes_sorted_reports(spark, tmp_path, flight_files):
    for _ in range(2):
        summary_df = flights.run(spark, flight_files, str(tmp_path / "out"))
    expected = [
        ("long_distance", 3, 400),
        ("sfo_ord", 2, 400),
        ("Very Long Delays", 1, 400),
        ("Long Delays ", 1, 130),
        ("Short Delays", 0, None),
        ("Tolerable Delays", 1, 5),
        ("No Delays", 2, None),
    ]
    assert_rows_equal(summary_df, expected)

    def read_in_file_order(report, column):
        files = sorted(parquet_files(tmp_path / "out" / report))
        return [
            row[column]
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]

    assert read_in_file_order("long_distance", "distance") == [2475, 1846, 1846]
    assert read_in_file_order("sfo_ord", "date_fm") == ["02/02 12:00", "02/01 12:00"]
    assert read_in_file_order("delay_bands", "delay") == [None, 5, None, 400, 130]


def test_routes_are_ranked_from_stored_totals(spark, tmp_path, flight_files):
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        ranked_df = flights.rank_routes(spark, flight_files, output_dir)
    totals = [("SEA", "SFO", 65), ("SFO", "ORD", 530), ("JFK", "LAX", None)]
    assert_rows_equal(ranked_df, [(*total, 1) for total in totals])
    assert_rows_equal(
        Warehouse(spark, output_dir).table(flights.ROUTE_TOTALS_TABLE), totals
    )


def test_morning_status_registers_sql_views(spark, tmp_path, flight_files):
    header = "\t".join(schemas.AIRPORT)
    airports_path = write_lines(
        tmp_path / "list/airports.tsv", header, "SEA\tSeatown, N\tWA\tUSA"
    )
    assert_rows_equal(
        flights.morning_status(spark, flight_files, airports_path).select(
            "city", "flight_status"
        ),
        [("Seatown, N", "On-time"), ("Seatown, N", "Delayed")],
    )
    dates_df = spark.sql(f"SELECT date_fm FROM {FLIGHTS_VIEW} WHERE ORIGIN = 'JFK'")
    assert_rows_equal(dates_df, [("03/01 12:00",)])
    assert spark.table(flights.MORNING_VIEW).count() == 2


def test_drop_table_preserves_external_files_even_after_crash(
    spark, tmp_path, flight_files
):
    flights_df = read_flights(spark, flight_files)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with stop_at(Warehouse, "drop_table"), pytest.raises(SimulatedCrash):
        sharing.check_table_life_cycle(flights_df, warehouse)
    expected = [
        ("declared", "MANAGED", 0, None, False),
        ("loaded", "MANAGED", 5, 535, False),
        ("linked", "EXTERNAL", 5, 535, True),
    ]
    assert_rows_equal(sharing.check_table_life_cycle(flights_df, warehouse), expected)
    assert spark.catalog.currentDatabase() == "default"


def test_malformed_value_changes_inferred_type_but_not_candy_totals(spark, tmp_path):
    lines = ["state,color,candy_count", "CA,Red,5", "CA,Red,many", "TX,Red,1"]
    analysis = candy.run(spark, write_lines(tmp_path / "forms.csv", *lines))
    assert (analysis.inferred_columns["candy_count"], analysis.groups) == ("string", 2)
    scopes = [("all", "CA"), ("all", "TX"), ("ca", "CA"), ("ca_nv_co", "CA")]
    assert collect_tuples(analysis.totals) == [(*scope, "Red", 1) for scope in scopes]
    expected_forms = [("CA", "Red", 5), ("CA", "Red", None), ("TX", "Red", 1)]
    assert_rows_equal(spark.table(candy.FORMS_VIEW), expected_forms)


def test_inventory_finds_first_line_of_book_split_across_partitions(spark, tmp_path):
    write_lines(
        tmp_path / "long tale+.txt", "Zero", *(f"Line {n}" for n in range(2000))
    )
    write_lines(tmp_path / "book=split/part-1", "second part")
    write_lines(tmp_path / "book=split/part-0", "", "after an empty line")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        inventory = build_inventory(spark, str(tmp_path), folder_key="book")
    assert_rows_equal(
        inventory.books, [("long tale+.txt", 2001, "Zero"), ("split", 3, "")]
    )
    assert inventory.total_lines == 2004


@pytest.mark.parametrize(
    ("keep_returns", "opening"), [(False, "Ends"), (True, "Ends\r")]
)
def test_inventory_identifies_books_by_file_name(
    spark, tmp_path, keep_returns, opening
):
    for name in ("part-one.txt", "part-two.txt"):
        write_lines(tmp_path / "book=shelf" / name, "Ends\r")
    books_df = build_inventory(spark, str(tmp_path), keep_returns=keep_returns).books
    assert_rows_equal(
        books_df, [("part-one.txt", 1, opening), ("part-two.txt", 1, opening)]
    )
