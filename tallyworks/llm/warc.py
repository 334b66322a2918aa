"""Write WARC archives with payload deduplication, and read them with corruption recovery.

Executors stream the archives, so a task holds only a few records in memory, never a whole file.
"""

import base64
import hashlib
import logging
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    regexp_extract,
    sha2,
    udf,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.columns import text_or_empty
from tallyworks.llm.storage import resolve_filesystem, stored
from tallyworks.llm.warc_records import (
    CorruptRange,
    Record,
    format_sha1,
    serialize_record,
    recover_records,
)
from tallyworks.sources.files import Folder

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_PAGE_ID_PATTERN = r"^<urn:page:(-?\d+)>$"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_TEMP_PREFIX = "_unfinished-"
_BATCH_BYTES = 8 * 2**20
_BYTES_PER_ENTRY = 1024


def _with_originals(pages: DataFrame) -> DataFrame:
    """Return pages with ``payload``, ``sha1`` and, for duplicate payloads, the ``original`` id."""
    payload = text_or_empty("html").cast("binary")
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    aggregates = F.max("page_id").alias("original"), count("*").alias("copies")
    duplicates = (
        pages.groupBy("content")
        .agg(*aggregates)
        .where(col("copies") > 1)
        .drop("copies")
    )
    joined = pages.join(stored(duplicates, "shared-payloads"), "content", "left")
    sha1 = unhex(F.sha1("payload")).alias("sha1")
    return joined.select("page_id", "url", "payload", "original", sha1)


def _serialize_page(page: dict, date: str, gzip_level: int | None) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": format_sha1(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original_id}>",
        }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return serialize_record(fields, block, gzip_level)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    gzip_level: int | None = 3,
    archive_bytes: int = 2**30,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among duplicate payloads, every
    row with the largest id is written as a response; the others become revisit records that refer
    to it and have no payload. A null id gets a random record id, and a null or empty URL becomes
    ``about:blank``.

    Each record is a gzip member, or uncompressed if ``gzip_level`` is None. Archives roll over once
    they reach ``archive_bytes``. They get their final names only after Spark commits the task that
    wrote them, so task retries do not duplicate records.
    """
    target = Folder(pages.sparkSession, output_dir)
    if any(not name.startswith(_TEMP_PREFIX) for name in target.names()):
        raise FileExistsError(f"{output_dir} is not empty")
    target.make("")
    path = target.path
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(path)
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (_serialize_page(row, date, gzip_level) for row in rows)
        for first_record in records:
            name = uuid.uuid4().hex + suffix
            with fs.open_output_stream(
                f"{root}/{_TEMP_PREFIX}{name}", None, 2**20
            ) as sink:
                for record in chain([first_record], records):
                    sink.write(record)
                    if sink.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"name": [name]})

    @udf("boolean", useArrow=True)
    def commit_archive(name: str) -> bool:
        fs, root = resolve_filesystem(path)
        if fs.get_file_info(f"{root}/{_TEMP_PREFIX}{name}").is_file:
            fs.move(f"{root}/{_TEMP_PREFIX}{name}", f"{root}/{name}")
        return fs.get_file_info(f"{root}/{name}").is_file

    staged = stored(
        _with_originals(pages).mapInArrow(write_partition, "name string"),
        "archive-names",
    )
    if num_missing := staged.where(~commit_archive("name")).count():
        raise OSError(
            f"{num_missing} archives are missing from {output_dir}; can all executors reach it?"
        )


def _record_to_entry(record: Record) -> dict:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        payload = None
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest", "").partition(":")[2].upper() or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_entries(archive: str, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(archive)
    entries, buffered_bytes = [], 0
    with fs.open_input_file(path) as file:
        for item in recover_records(file, max_record_bytes):
            entry = {"archive": archive, "offset": item.offset, "length": item.length}
            if isinstance(item, CorruptRange):
                logging.getLogger(__name__).warning(
                    "Quarantined in %s: %s", archive, item
                )
                entries.append(entry | {"problem": item.problem})
            else:
                entries.append(entry | _record_to_entry(item))
                buffered_bytes += len(item.block) + _BYTES_PER_ENTRY
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read valid records and corrupt ranges from a directory's ``.warc`` and ``.warc.gz`` files.

    Each row has an ``archive``, ``offset`` and ``length``. ``problem`` gives the error for a corrupt
    range and is null for a valid record. Validation covers the gzip checksum, header syntax,
    declared length and block digest. Anything that decompresses to more than ``max_record_bytes``
    is also quarantined.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the ``payload``. Revisit
    records have no payload, so their declared values are used. ``page_id`` and ``refers_to`` are
    populated for records written by ``write_archives``. Empty files and directories yield no rows.
    """
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    archives = files.select("path").repartition(max(1, len(files.inputFiles())), "path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from _read_entries(unquote(uri), max_record_bytes)

    page_ids = {
        name: regexp_extract(source, _PAGE_ID_PATTERN, 1).try_cast("bigint")
        for name, source in {
            "page_id": "record_id",
            "refers_to": "refers_to_id",
        }.items()
    }
    return archives.mapInArrow(
        read_partition, from_arrow_schema(_ENTRY_SCHEMA)
    ).withColumns(page_ids)


def get_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``read_archives``."""
    return entries.where(isnull("problem")).drop("problem")


def get_corrupt_ranges(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` quarantined."""
    return entries.where(isnotnull("problem")).select(
        "archive", "offset", "length", "problem"
    )
