"""Tests for streaming jobs with late data, duplicates, restarts and replayed batches."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.sources import schemas
from tallyworks.sources.files import Folder
from tallyworks.streaming import fire, flights
from tallyworks.streaming.runner import drop_local_duplicates, read_parquet_stream
from tests.awkward_tables import AIRPORTS, make_dispatch, update
from tests.stopping import stop_at
from tests.support import (
    assert_rows_equal,
    create_df,
    parquet_files,
    write_lines,
    write_parquet,
)


class StreamHarness:
    """Run a streaming job on a landing directory, restarting from the checkpoint each time."""

    def __init__(self, spark, base_dir: Path, columns, job):
        self.spark = spark
        self.columns = columns
        self.job = job
        self.landing = base_dir / "in"
        self.output = base_dir / "out"
        self.numbers = count()

    def run(self, *rows):
        """Write the rows, if any, to one input file and process all available data."""
        if rows:
            write_parquet(
                self.landing / f"{next(self.numbers)}.parquet", rows, self.columns
            )
        stream = read_parquet_stream(self.spark, str(self.landing), self.columns)
        return self.job(stream, str(self.output))


def delete_last_commit(output: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commit = max(
        (output / "checkpoint/commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def test_dispatch_is_published_once_despite_late_duplicates(spark, tmp_path):
    original_conf = spark.conf.getAll
    harness = StreamHarness(spark, tmp_path, schemas.FIRE_CALL, fire.publish_once)
    old_dispatch = make_dispatch(1, call_date="01/01/2000")
    harness.run(old_dispatch, old_dispatch, make_dispatch(2))
    harness.run(old_dispatch, make_dispatch(2, "e1", call_date="never"))
    delete_last_commit(harness.output)
    assert_rows_equal(
        harness.run().select("call_number", "unit_id", "incident_date"),
        [
            (1, "E1", datetime(2000, 1, 1)),
            (2, "E1", datetime(2018, 3, 9)),
            (2, "e1", None),
        ],
    )
    assert spark.conf.getAll == original_conf


def test_drop_local_duplicates_emits_hot_key_once_per_partition(spark):
    df = spark.range(1, 90_001, numPartitions=2).selectExpr("id * sign(id % 3) AS key")
    assert_rows_equal(
        drop_local_duplicates(df, ["key"]).selectExpr("count_if(key = 0)", "count(*)"),
        [(2, 60_002)],
    )


@pytest.mark.parametrize("after", [False, True])
def test_late_rows_are_counted_in_their_four_event_time_windows(spark, tmp_path, after):
    harness = StreamHarness(
        spark, tmp_path, schemas.FIRE_CALL, fire.track_battalion_load
    )
    harness.run(
        make_dispatch(1, available_dt_tm="01/01/2001 06:00:00 AM"),
        make_dispatch(2, battalion="B1"),
    )
    old_files = parquet_files(harness.output)
    late_dispatch = make_dispatch(
        3, available_dt_tm="01/01/2001 05:59:59 AM", delay=5.5
    )
    with stop_at(Folder, "write_note", after=after), pytest.raises(
        StreamingQueryException
    ):
        harness.run(
            late_dispatch, late_dispatch, make_dispatch(4, available_dt_tm=None)
        )
    expected = [
        (datetime(2000, 12, 31, 6), None, 2, 2),
        (datetime(2000, 12, 31, 12), None, 3, 2),
        (datetime(2000, 12, 31, 18), None, 3, 2),
        (datetime(2001, 1, 1, 0), None, 3, 2),
        (datetime(2001, 1, 1, 6), None, 1, 0),
    ]
    assert_rows_equal(
        harness.run(make_dispatch(5, battalion="B1")).filter("battalion IS NULL"),
        expected,
    )
    assert old_files < parquet_files(harness.output)


def test_late_stale_version_is_counted_but_does_not_replace_latest(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, schemas.FIRE_CALL_UPDATE, fire.track_latest_versions
    )
    latest_update = update(1, 9, 1, delay=None)
    harness.run(latest_update, latest_update, update(2, 1, 2))
    harness.run(latest_update, update(3, 8, 1), update(4, 1, 2, delay=7.0))
    delete_last_commit(harness.output)
    assert_rows_equal(
        harness.run().select("call_number", "update_id", "delay", "versions"),
        [(1, 1, None, 2), (2, 4, 7.0, 2)],
    )


def make_pier_dispatches(*timestamps: str) -> list[dict]:
    return [make_dispatch(1, address="Pier", available_dt_tm=ts) for ts in timestamps]


def test_late_row_merges_two_sessions_across_year_boundary(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, schemas.FIRE_CALL, fire.track_address_spells
    )
    timestamps = (
        "12/31/2016 11:00:00 PM",
        "01/01/2017 01:00:00 AM",
        "06/01/2018 01:00:00 AM",
    )
    assert harness.run(*make_pier_dispatches(*timestamps)).count() == 3
    harness.run(*make_pier_dispatches("01/01/2017 12:00:00 AM"))
    delete_last_commit(harness.output)
    sessions_df = harness.run(
        *make_pier_dispatches("12/31/2016 10:00:00 PM", "12/31/2016 08:59:59 PM")
    )
    expected = [
        (
            "Pier",
            datetime(2016, 12, 31, 20, 59, 59),
            datetime(2016, 12, 31, 20, 59, 59),
            1,
        ),
        ("Pier", datetime(2016, 12, 31, 22), datetime(2017, 1, 1, 1), 4),
        ("Pier", datetime(2018, 6, 1, 1), datetime(2018, 6, 1, 1), 1),
    ]
    assert_rows_equal(sessions_df, expected)


@pytest.mark.parametrize("batches", [1, 2])
@pytest.mark.parametrize("job", [fire.track_address_spells, fire.track_battalion_load])
def test_existing_table_rejects_new_checkpoint(spark, tmp_path, job, batches):
    harness = StreamHarness(spark, tmp_path, schemas.FIRE_CALL, job)
    for _ in range(batches):
        harness.run(make_dispatch(1))
    (harness.output / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="counted twice"):
        harness.run(make_dispatch(2))


@pytest.mark.parametrize(
    ("job", "figure", "per_row", "written_per_row"),
    [
        (fire.track_battalion_load, "dispatches", 4, 4),
        (fire.track_latest_versions, "versions", 1, 1),
        (fire.track_address_spells, "dispatches", 1, 2),
    ],
)
def test_small_late_batch_writes_few_rows(
    spark, tmp_path, job, figure, per_row, written_per_row
):
    def make_row(call_number: int, offset_minutes: int) -> dict:
        ts = datetime(2000, 1, 1) + timedelta(
            days=3 * call_number, minutes=offset_minutes
        )
        values = {
            "address": f"{call_number % 7} Elm St",
            "available_dt_tm": f"{ts:%m/%d/%Y %r}",
        }
        return update(10_000 * offset_minutes + call_number, 1, call_number, **values)

    harness = StreamHarness(spark, tmp_path, schemas.FIRE_CALL_UPDATE, job)
    harness.run(*(make_row(call_number, 0) for call_number in range(2000)))
    old_files = parquet_files(harness.output)
    result = harness.run(
        *(make_row(call_number, -30) for call_number in range(0, 2000, 100))
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in parquet_files(harness.output) - old_files
    )
    assert rows_written == 20 * written_per_row
    assert result.groupBy().sum(figure).first()[0] == 2020 * per_row


def test_each_departure_file_is_loaded_once(spark, tmp_path):
    def load():
        loaded_df = flights.ingest_new_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return flights.summarize_loaded_files(loaded_df)

    header = ",".join(schemas.FLIGHT)
    line = "01010630,5,679,SEA,SFO"
    write_lines(
        tmp_path / "in/first day.csv", header, line, line, header, "01010630,NA"
    )
    assert_rows_equal(load(), [("first day.csv", 3, 1, 10)])
    write_lines(tmp_path / "in/second.csv", header, line)
    load()
    delete_last_commit(tmp_path / "out")
    for _ in range(2):
        assert_rows_equal(
            load(), [("first day.csv", 3, 1, 10), ("second.csv", 1, 0, 5)]
        )


def test_part_files_are_summarized_separately(spark, tmp_path):
    for name in ("part-0001.csv", "part-0002.csv"):
        write_lines(tmp_path / "in" / name, "01010630,5,679,SEA,SFO")
    loaded_df = flights.ingest_new_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    expected = [("part-0001.csv", 1, 0, 5), ("part-0002.csv", 1, 0, 5)]
    assert_rows_equal(flights.summarize_loaded_files(loaded_df), expected)


def test_flight_is_counted_once_despite_duplicate_airport_rows(spark, tmp_path):
    def job(stream, output):
        return flights.track_state_status(
            stream, create_df(spark, AIRPORTS, schemas.AIRPORT), output
        )

    harness = StreamHarness(spark, tmp_path, schemas.FLIGHT, job)
    harness.run({"origin": "SEA", "delay": 10}, {"origin": "???"})
    with stop_at(Folder, "move", after=True), pytest.raises(StreamingQueryException):
        harness.run(
            {"origin": "SEA", "delay": -3},
            {"origin": None},
            {"origin": "DEN", "delay": 11},
        )
    expected = [
        ("WA", "On-time", 2, 7),
        (None, "Delayed", 2, None),
        ("CO", "Delayed", 1, 11),
    ]
    assert_rows_equal(harness.run(), expected)
