"""Test ChangeTable's last-write-wins upserts, compaction and crash recovery."""

import random

import pytest

from tallyworks.sources import changes
from tallyworks.sources.changes import DELETED_COLUMN, ChangeTable, list_merged_folders
from tallyworks.sources.files import Folder
from tests.stopping import SimulatedCrash, stop_at
from tests.support import assert_rows_equal, executed_plan, create_df, write_lines

COLUMNS = {"key": "int", "value": "int"}


@pytest.fixture
def reopen(spark, tmp_path, monkeypatch):
    """Return a factory that opens the table as a new run would, compacting folders in pairs."""
    monkeypatch.setattr(changes, "FOLDERS_PER_MERGE", 2)
    return lambda: ChangeTable(spark, str(tmp_path), COLUMNS, ["key"])


def make_change_batch(spark, values_by_key: dict):
    """Build a batch of upserts and deletes. A null value marks its key as deleted."""
    rows = [(key, value, value is None) for key, value in values_by_key.items()]
    return create_df(spark, rows, {**COLUMNS, DELETED_COLUMN: "boolean"})


def test_table_matches_reference_dict_across_compactions(spark, tmp_path, reopen):
    rng, table, expected = random.Random(1), reopen(), {}
    for batch_id in range(11):
        values_by_key = {
            key: rng.choice([batch_id, None])
            for key in rng.sample([None, *range(8)], 4)
        }
        table.apply(make_change_batch(spark, values_by_key), batch_id)
        expected = {
            key: value
            for key, value in (expected | values_by_key).items()
            if value is not None
        }
        assert_rows_equal(
            ChangeTable.open(spark, str(tmp_path)).read(), expected.items()
        )
        assert len(list((tmp_path / "data").iterdir())) == (batch_id + 1).bit_count()
    assert "EqualTo(key,3)" in executed_plan(table.read().filter("key = 3"))


@pytest.mark.parametrize("after", [False, True])
def test_batch_commit_is_atomic_on_crash(spark, reopen, after):
    reopen().apply(make_change_batch(spark, {1: 1, 2: 2}), 0)
    with stop_at(Folder, "write_note", after=after), pytest.raises(SimulatedCrash):
        reopen().apply(make_change_batch(spark, {1: None, 3: 3}), 1)
    assert_rows_equal(reopen().read(), [(2, 2), (3, 3) if after else (1, 1)])
    assert reopen().holds(1) == after
    reopen().apply(make_change_batch(spark, {1: None, 3: 3}), 1)
    assert_rows_equal(reopen().read(), [(2, 2), (3, 3)])


def test_ignores_truncated_metadata_file(spark, tmp_path, reopen):
    reopen().apply(make_change_batch(spark, {1: 1}), 0)
    write_lines(tmp_path / f"data/{1:012}-stopped/_table.json", '{"stream": ')
    assert_rows_equal(reopen().read(), [(1, 1)])


def test_compacted_folders_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path, reopen
):
    reopen().apply(make_change_batch(spark, {1: 1}), 0)
    [first_batch_dir] = (tmp_path / "data").iterdir()
    assert list_merged_folders(spark, str(tmp_path)) == []
    reopen().apply(make_change_batch(spark, {2: 2}), 1)
    assert list_merged_folders(spark, str(tmp_path)) == [f"file:{first_batch_dir}"]
