"""Tests for partition overwrites, retention of superseded files, and crash recovery."""

from pathlib import Path

import pytest

from tallyworks.sources.files import Folder
from tallyworks.sources.partitioned import (
    PartitionedTable,
    UnsafeStoreError,
    list_superseded_folders,
)
from tests.stopping import SimulatedCrash, stop_at
from tests.support import assert_rows_equal, create_df, parquet_files, collect_tuples

COLUMNS = {"key": "string", "value": "int"}
INITIAL_ROWS = [("a", 1, 1), ("b", 2, 2), ("c", 3, 3), (None, 4, None)]
CHANGED_ROWS = [("a", 10, 1), ("d", 5, -5)]
EXPECTED_ROWS = [*CHANGED_ROWS, ("b", 2, 2), ("c", 3, 3)]


@pytest.fixture
def reopen(spark, tmp_path):
    """Populate the table and return a factory that reopens it to simulate a new job run."""

    def open_table():
        return PartitionedTable(spark, str(tmp_path), COLUMNS, "part")

    open_table().replace_all(rows(spark, INITIAL_ROWS))
    return open_table


def rows(spark, values):
    return create_df(spark, values, {**COLUMNS, "part": "int"})


def test_nonexistent_table_reads_as_empty(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "absent"), COLUMNS, "part")
    assert table.read().dtypes == [*COLUMNS.items(), ("part", "int")]
    assert (table.read().count(), table.partitions()) == (0, set())


def test_replace_changes_only_listed_partitions_and_those_with_new_rows(
    spark, tmp_path, reopen
):
    files_before = parquet_files(tmp_path / "data/part=2")
    reopen().replace({1, None}, rows(spark, CHANGED_ROWS))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "data")), EXPECTED_ROWS)
    assert_rows_equal(reopen().read({-5, 9}), [("d", 5, -5)])
    assert parquet_files(tmp_path / "data/part=2") == files_before
    assert reopen().partitions() == {-5, 1, 2, 3}


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_partition_swap_recovers_from_crash_at_any_move(spark, reopen, move):
    with stop_at(Folder, "move", call=move), pytest.raises(SimulatedCrash):
        reopen().replace({1, None}, rows(spark, CHANGED_ROWS))
    assert_rows_equal(reopen().read(), EXPECTED_ROWS)


def test_uncommitted_change_has_no_effect(spark, tmp_path, reopen):
    with stop_at(Folder, "write_note"), pytest.raises(SimulatedCrash):
        reopen().replace({1, None}, rows(spark, CHANGED_ROWS))
    assert_rows_equal(reopen().read(), INITIAL_ROWS)
    (tmp_path / "last_change.json").write_bytes(b"")
    assert_rows_equal(reopen().read(), INITIAL_ROWS)


def test_failed_write_leaves_table_unchanged(spark, reopen):
    with pytest.raises(Exception, match="broken row"):
        reopen().replace_all(
            rows(spark, INITIAL_ROWS).filter("key = 'a' OR raise_error('broken row')")
        )
    assert_rows_equal(reopen().read(), INITIAL_ROWS)


def test_replace_deletes_only_superseded_files_written_by_current_run(
    spark, tmp_path, reopen
):
    table = reopen()
    for value in (10, 11, 12):
        table.replace({1}, rows(spark, [("a", value, 1)]))
    retained_df = spark.read.parquet(*map(str, parquet_files(tmp_path / "changes")))
    assert_rows_equal(retained_df, [("a", 1)])


def test_workspace_can_only_be_discarded_by_its_creator(spark, tmp_path):
    workspace_name = Folder(spark, str(tmp_path)).new_workspace("changes")
    with pytest.raises(ValueError, match="not a workspace"):
        Folder(spark, str(tmp_path)).discard_workspace(workspace_name)
    assert (tmp_path / workspace_name).is_dir()


def list_non_superseded_files(spark, table_dir: Path) -> list[str]:
    """Return the Parquet files that would remain after deleting the superseded folders."""
    superseded_dirs = (
        Path(path.removeprefix("file:"))
        for path in list_superseded_folders(spark, str(table_dir))
    )
    return list(
        map(
            str,
            parquet_files(table_dir).difference(*map(parquet_files, superseded_dirs)),
        )
    )


def test_superseded_folders_cover_everything_except_live_data(spark, tmp_path, reopen):
    for _ in range(3):
        reopen().replace_all(rows(spark, INITIAL_ROWS))
    assert len(list_superseded_folders(spark, str(tmp_path))) == 3
    remaining_files = set(map(Path, list_non_superseded_files(spark, tmp_path)))
    assert remaining_files == parquet_files(tmp_path / "data")


@pytest.mark.parametrize("move", [2, 3, 4])
def test_superseded_folders_exclude_live_data_during_incomplete_swap(
    spark, tmp_path, reopen, move
):
    with stop_at(Folder, "move", call=move), pytest.raises(SimulatedCrash):
        reopen().replace({1, None}, rows(spark, CHANGED_ROWS))
    remaining_df = spark.read.parquet(*list_non_superseded_files(spark, tmp_path))
    assert {row[:2] for row in EXPECTED_ROWS} <= set(collect_tuples(remaining_df))


def test_rejects_storage_without_atomic_rename(spark):
    with pytest.raises(UnsafeStoreError, match="atomic"):
        PartitionedTable(spark, "s3a://example/calls", COLUMNS, "part")
