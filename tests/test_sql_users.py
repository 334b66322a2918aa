"""Tests for SQL-only access to the registered tables and functions."""

import pytest

from tallyworks.functions.sql import register_sql_functions
from tallyworks.plans.flights.comparison import COMPARISON_TABLE, compare_origins
from tallyworks.plans.flights.queries import flight_month_pivot
from tallyworks.sources.scripts import ScriptError, run_script, split_statements
from tallyworks.sources.tables import register_table_views
from tallyworks.sources.views import Scope, drop_view, read_view
from tallyworks.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(autouse=True)
def offered(spark, data_dirs):
    register_table_views(spark, data_dirs["awkward"])
    register_sql_functions(spark)


def test_identifiers_are_case_insensitive_and_aliases_allow_accents(spark):
    result = spark.sql("SELECT min(DELAY) AS `Mínimo` FROM Departure_Delays LIMIT 5")
    assert (result.columns, collect_tuples(result)) == (["Mínimo"], [(-5,)])


@pytest.mark.parametrize(
    ("scope", "kind", "full_name"),
    [
        (Scope.SESSION, "TEMP", "islands"),
        (Scope.GLOBAL, "GLOBAL TEMP", "global_temp.islands"),
    ],
)
def test_view_helpers_reflect_sql_create_and_drop(spark, scope, kind, full_name):
    spark.sql(
        f"""CREATE OR REPLACE {kind} VIEW islands AS
        SELECT readable_flight_date(flight_date) FROM departure_delays WHERE origin = 'HNL'"""
    )
    assert_rows_equal(read_view(spark, "islands", scope), [("04/01 08:00",)])
    spark.sql(f"DROP VIEW IF EXISTS {full_name}")
    assert not drop_view(spark, "islands", scope)


def test_ctas_creates_table_in_current_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.as_current():
        spark.sql(
            "CREATE TABLE cubes AS SELECT cubed(count(*)) AS listings FROM airports"
        )
    assert_rows_equal(warehouse.table("cubes"), [(729,)])
    assert warehouse.describe("cubes").location.startswith(warehouse.folder.path)


def test_sql_pivot_matches_report(spark, data_dirs):
    pivot_df = spark.sql(
        """
        SELECT * FROM (SELECT destination, left(flight_date, 2) AS month, delay
                       FROM departure_delays WHERE origin = 'SEA')
        PIVOT (try_cast(avg(delay) AS DECIMAL(4, 2)), max(delay) FOR month IN ('01', '02'))"""
    )
    assert_rows_equal(
        pivot_df, collect_tuples(flight_month_pivot(spark, data_dirs["awkward"]))
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments(spark):
    first_sql = r"""SELECT 'a;\'', "b;'", r'c\', 1 AS `d;``` -- it's; over
        /* e; /* f; */ g; */, 2"""
    statements = split_statements(
        f"-- lead;\n;{first_sql};; /* ; */\n SELECT 3 ; -- done"
    )
    assert [(stmt.line, stmt.text) for stmt in statements] == [
        (2, first_sql),
        (4, "SELECT 3"),
    ]
    assert collect_tuples(run_script(spark, first_sql)) == [("a;'", "b;'", "c\\", 1, 2)]


@pytest.mark.parametrize(
    "bad", ["SELEC 1", "SELECT raise_error('no') FROM airports", "/* open"]
)
def test_script_fails_fast_and_reports_failing_statement(spark, bad):
    script = f"SET script.step = 1;\n{bad};\nSET script.step = 3"
    with pytest.raises(ScriptError, match="statement 2 on line 2") as exc_info:
        run_script(spark, script)
    assert bad in str(exc_info.value) and spark.conf.get("script.step") == "1"


def test_parameter_binding_prevents_sql_injection(spark):
    assert collect_tuples(run_script(spark, "SELECT :text;", {"text": "'; --"})) == [
        ("'; --",)
    ]


def test_compare_origins_recreates_dropped_table_and_cleans_up_views(spark, tmp_path):
    flights_df = spark.table("departure_delays")
    warehouse = Warehouse(spark, str(tmp_path))
    first_run_rows = collect_tuples(compare_origins(flights_df, warehouse))
    warehouse.drop_table(COMPARISON_TABLE)
    compare_origins(flights_df, warehouse)
    assert_rows_equal(warehouse.table(COMPARISON_TABLE), first_run_rows)
    assert not drop_view(spark, "sfo_departures", Scope.GLOBAL)
    assert not drop_view(spark, "jfk_departures")
