"""End-to-end tests for every CLI command, using synthetic input files."""

import shlex

import pytest

from tallyworks.cli import main
from tallyworks.commands import COMMANDS, REPORTS
from tallyworks.sources.tables import TABLES
from tests.awkward_tables import ROWS
from tests.support import parquet_files, write_lines, write_parquet

# Each command line maps to an expected stdout substring or an expected Parquet output directory.
STDOUT_CASES = {
    "report candy_count_stats {tables}": "2147483647",
    "sql {tables} 'SELECT cubed(count(*)) FROM airports'": "729",
    "fire-profile {fire_call_lines}": "supervisor_district",
    "fire-profile {fire_call_lines} --sample": "sampled_lines",
    "fire-screen {fire_call_lines} {out}": "missing_key",
    "fire-analysis {fire_call_lines} {out} --year 2003": "Docks",
    "fire-merge {fire_call_updates} {out}": "2020",
    "flight-cleanse {departure_delays} {airports} {out} --year 2020": "unknown_origin",
    "flight-analysis {flight_lines} {out}": "sfo_ord",
    "route-ranking {flight_lines} {out}": "360",
    "flight-morning {flight_lines} {airport_lines}": "Seatown, North",
    "flight-tables {flight_lines} {out}": "EXTERNAL",
    "candy-analysis {candy_lines}": "ca_nv_co",
    "book-stock {candy_lines}": "state,color,candy_count",
    "stream-spells {fire_calls} {out} && stream-table {out}": "Pier 1",
    "fire-store {fire_calls} {out} && fire-store {fire_calls} {out} && obsolete {out}": "/old",
    "fire-history {fire_calls} {fire_call_updates} {out} && fire-as-of {out} 2019-01-04 {out}/then"
    " && report fire_call_types {out}/then": "Older but delivered later",
}
FILE_OUTPUT_CASES = {
    "report candy_count_stats {tables} --output {out}": "candy_count_stats",
    "fire-ingest {fire_call_lines} {out}": "tables/fire_calls_raw",
    "fire-publish {fire_calls} {out}": "fire_calls_typed",
    "fire-export {fire_calls} {out} --file-format parquet": "fire_calls_parquet",
    "fire-store {fire_calls} {out}": "data/incident_year=2016",
    "fire-backfill {fire_calls} {out}": "tables/fire_calls_completed",
    "stream-dispatches {fire_calls} {out}": "data",
    "stream-battalions {fire_calls} {out}": "data",
    "stream-spells {fire_calls} {out}": "data",
    "stream-versions {fire_call_updates} {out}": "data",
    "stream-flights {flight_lines} {out}": "data",
    "stream-states {departure_delays} {airports} {out}": "data",
}


@pytest.fixture(scope="module")
def inputs(data_dirs, tmp_path_factory):
    """Create an input directory per table: text for ``*_lines`` tables, Parquet otherwise."""
    root = tmp_path_factory.mktemp("inputs")
    for name, rows in ROWS.items():
        if name.endswith("_lines"):
            write_lines(root / name / "delivery.txt", *(row[-1] for row in rows))
        else:
            write_parquet(root / name / "delivery.parquet", rows, TABLES[name])
    return {"tables": data_dirs["awkward"], **{name: root / name for name in ROWS}}


def test_all_commands_are_covered():
    commands = " && ".join([*STDOUT_CASES, *FILE_OUTPUT_CASES]).split(" && ")
    assert {command.split()[0] for command in commands} == COMMANDS.keys()


@pytest.mark.parametrize("line", STDOUT_CASES)
def test_command_prints_expected_output(inputs, tmp_path, capsys, line):
    for command in line.split(" && "):
        main([arg.format(out=tmp_path, **inputs) for arg in shlex.split(command)])
    assert STDOUT_CASES[line] in capsys.readouterr().out


@pytest.mark.parametrize("line", FILE_OUTPUT_CASES)
def test_command_writes_parquet_output(spark, inputs, tmp_path, line):
    main([arg.format(out=tmp_path, **inputs) for arg in shlex.split(line)])
    assert (
        spark.read.parquet(
            *map(str, parquet_files(tmp_path / FILE_OUTPUT_CASES[line]))
        ).count()
        > 0
    )


def test_sql_script_creates_reads_and_drops_local_and_global_temp_views(
    spark, inputs, tmp_path, capsys
):
    (tmp_path / "views.sql").write_text("""
        CREATE OR REPLACE GLOBAL TEMP VIEW listed AS SELECT * FROM airports;
        CREATE OR REPLACE TEMP VIEW cubes AS SELECT cubed(count(*)) FROM global_temp.listed;
        DECLARE OR REPLACE answer BIGINT;
        SET VARIABLE answer = (SELECT * FROM cubes);
        DROP VIEW cubes;
        DROP VIEW global_temp.listed;
        SELECT answer;""")
    main(["sql", inputs["tables"], str(tmp_path / "views.sql")])
    assert "729" in capsys.readouterr().out
    assert not any(map(spark.catalog.tableExists, ["cubes", "global_temp.listed"]))


def test_tables_are_registered_in_the_named_database(spark, inputs, tmp_path):
    main(
        [
            "route-ranking",
            str(inputs["flight_lines"]),
            str(tmp_path),
            "--database",
            "routes",
        ]
    )
    assert spark.table("routes.route_delay_totals").count() == 4


def test_existing_output_exits_with_message_instead_of_traceback(inputs, tmp_path):
    (tmp_path / "fire_calls_raw").mkdir()
    with pytest.raises(SystemExit, match="fire-ingest: fire_calls_raw already exists"):
        main(["fire-ingest", str(inputs["fire_call_lines"]), str(tmp_path)])


def test_help_describes_every_command_and_report(capsys):
    for arguments, registry in (
        (["--help"], COMMANDS),
        (["report", "--help"], REPORTS),
    ):
        with pytest.raises(SystemExit, match="0"):
            main(arguments)
        help_text = capsys.readouterr().out
        assert all(name in help_text and registry[name].__doc__ for name in registry)


def test_unknown_report_is_a_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["report", "no_such_report", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
