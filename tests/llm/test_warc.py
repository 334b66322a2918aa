"""Test WARC round trips and record recovery from deliberately corrupted files."""

import gzip
import random

import pyarrow as pa
import pytest

from tallyworks.llm import duckdb_sql, queries
from tallyworks.llm.tables import PAGE_SCHEMA
from tallyworks.llm.warc import (
    get_corrupt_ranges,
    read_archives,
    get_valid_records,
    write_archives,
)
from tallyworks.llm.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from tests.llm.corpus import (
    assert_matches_sql_on_pages,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    sample_data_dir,
    collect_tuples,
    write_parquet,
)

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://example.org/a", "é"),
    (7, "http://example.org/é x\r\nWARC-Type: forged", "é"),
    (2, None, None),
    (-3, "", ""),
    (4, "http://example.org/long", generate_text(1, 400_000)),
    (5, "http://example.org/" + "u" * 30_000, FAKE_RECORD_HEADER),
]
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "level", [1, None], ids=["gzip", "plain"]
)


def _make_records(level: int | None, count: int = 6) -> list[bytes]:
    fields = {"WARC-Type": "resource", "WARC-Date": "2020-01-01T00:00:00Z"}
    return [
        serialize_record(
            {"WARC-Record-ID": str(record_id), **fields},
            generate_text(record_id, 60).encode(),
            level,
        )
        for record_id in range(count)
    ]


def _read_with_recovery(
    content: bytes, max_record_bytes: int = 2**20
) -> list[Record | CorruptRange]:
    entries = list(recover_records(pa.BufferReader(content), max_record_bytes))
    ranges = dict.fromkeys(
        (entry.offset, entry.offset + entry.length) for entry in entries
    )
    assert [0, *(stop for _, stop in ranges)] == [
        *(start for start, _ in ranges),
        len(content),
    ]
    return entries


def _summarize_records(entries: list[Record | CorruptRange]) -> list[str]:
    return [
        (
            entry.problem
            if isinstance(entry, CorruptRange)
            else entry.fields["warc-record-id"]
        )
        for entry in entries
    ]


@PARAMETRIZE_COMPRESSION
def test_edge_case_pages_round_trip(spark, tmp_path, level):
    pages_df = create_df(
        spark,
        [*PAGES, PAGES[0], PAGES[1], (None, "x", "é"), (None, "y", "own")],
        PAGE_SCHEMA,
    )
    archive_dir = str(tmp_path / "web archives")
    write_archives(
        with_conflicting_columns(pages_df, ["payload", "original"]),
        archive_dir,
        level,
        archive_bytes=500,
    )
    entries_df = read_archives(spark, archive_dir)
    columns = "page_id", "url", "record_type", "refers_to", "payload_bytes"
    escaped_url = "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    assert_rows_equal(
        entries_df.selectExpr(*columns, "string(payload)"),
        [
            *2
            * [
                (1, PAGES[0][1], "revisit", 7, 2, None),
                (7, escaped_url, "response", None, 2, "é"),
            ],
            (2, "about:blank", "response", None, 0, ""),
            (-3, "about:blank", "revisit", 2, 0, None),
            *(
                (*page[:2], "response", None, len(page[2].encode()), page[2])
                for page in PAGES[4:]
            ),
            (None, "x", "revisit", 7, 2, None),
            (None, "y", "response", None, 3, "own"),
        ],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_ignores_uncommitted_files_and_rejects_existing_output(spark, tmp_path):
    (tmp_path / "_unfinished-1.warc.gz").write_bytes(b"".join(_make_records(1)))
    pages_df = create_df(spark, PAGES[:1], PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path))
    assert collect_tuples(read_archives(spark, str(tmp_path)).select("page_id")) == [
        (1,)
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


@PARAMETRIZE_COMPRESSION
def test_truncated_record_does_not_affect_adjacent_records(level):
    first, second, third = _make_records(level, 3)
    for truncated_length in range(1, len(second)):
        entries = _read_with_recovery(first + second[:truncated_length] + third)
        assert (entries[1].offset, entries[1].length) == (len(first), truncated_length)
        assert _summarize_records(entries)[::2] == ["0", "2"] and isinstance(
            entries[1], CorruptRange
        )


@PARAMETRIZE_COMPRESSION
def test_random_corruption_preserves_other_records_and_yields_no_corrupt_block(level):
    rng = random.Random(5)
    for _ in range(300):
        records, corrupt_index = _make_records(level), rng.randrange(6)
        start = rng.randrange(len(records[corrupt_index]))
        suffix = records[corrupt_index][start + rng.randrange(30) :]
        records[corrupt_index] = (
            records[corrupt_index][:start] + rng.randbytes(rng.randrange(30)) + suffix
        )
        blocks = [
            entry.block
            for entry in _read_with_recovery(b"".join(records))
            if isinstance(entry, Record)
        ]
        original_blocks = [
            generate_text(record_id, 60).encode() for record_id in range(6)
        ]
        assert blocks in (
            original_blocks,
            original_blocks[:corrupt_index] + original_blocks[corrupt_index + 1 :],
        )


def test_reports_reason_for_each_validation_failure():
    uncompressed = _make_records(None)
    compressed = _make_records(1)
    corrupt_parts = [
        b"noise" * 5000,
        uncompressed[1][:-9] + b"?" + uncompressed[1][-8:],
        uncompressed[1][:-9] + uncompressed[1][-8:],
        uncompressed[1].replace(b"WARC-Date:", b"WARC-Date"),
        compressed[1][:-8] + b"\0\0\0\0" + compressed[1][-4:],
        gzip.compress(b"\0" * 2**21),
        compressed[1][:-3],
    ]
    assert _summarize_records(_read_with_recovery(compressed[0].join(corrupt_parts)))[
        ::2
    ] == [
        "no version line",
        "wrong block digest",
        "wrong length",
        "malformed header",
        "corrupt member",
        "too large",
        "truncated member",
    ]


def test_reads_records_from_other_warc_writers():
    folded_header_record = (
        _make_records(None)[0]
        .replace(b"WARC/1.1", b"WARC/1.0")
        .replace(b": 2020", b":\r\n\t2020")
    )
    entries = _read_with_recovery(
        gzip.compress(folded_header_record + _make_records(None)[1])
    )
    assert _summarize_records(entries) == ["0", "1"] and entries[0].fields[
        "warc-date"
    ].startswith("2020")
    assert _read_with_recovery(b"") == []


def test_corrupt_ranges_are_reported_as_rows(spark, tmp_path):
    records = _make_records(1, 3)
    (tmp_path / "a.warc.gz").write_bytes(records[0] + records[1][:40] + records[2])
    (tmp_path / "notes.txt").write_text("no archive")
    entries_df = read_archives(spark, str(tmp_path))
    assert_rows_equal(
        get_valid_records(entries_df).select("record_id"), [("0",), ("2",)]
    )
    assert_rows_equal(
        get_corrupt_ranges(entries_df).select("offset", "length"),
        [(len(records[0]), 40)],
    )


def test_query_matches_sql(spark, tmp_path, join_strategy):
    write_parquet(tmp_path / "pages.parquet", PAGES, PAGE_SCHEMA)
    for data_dir in (str(tmp_path), sample_data_dir("sf0.01")):
        records_df = queries.archived_pages(spark, data_dir)
        assert_matches_sql_on_pages(records_df, duckdb_sql.ARCHIVED_PAGES, data_dir)
