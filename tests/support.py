"""Helpers for building small test DataFrames and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources import schemas

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``.

    Skips the test if ``TEST_DATA_DIR`` is not set.
    """
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: schemas.Columns
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: schemas.Columns
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schemas.to_ddl(schema))


def write_parquet(
    path: Path, rows: Iterable[Sequence | Mapping], schema: schemas.Columns
) -> None:
    """Write tuples or dicts to a single Parquet file. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path.parent)


def parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files in a directory. Spark never reuses a file name."""
    return set(folder.rglob("*.parquet"))


def collect_tuples(table: DataFrame) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in table.toArrow().columns)))


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.5e}" if isinstance(value, float) else value for value in row]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicate counts.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, order: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Values in the ``order`` columns must also appear in the same row order.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_rows_equal(actual, expected_rows)
    if order:
        sort_indices = [actual.columns.index(name) for name in order]
        actual_sort_keys = [
            [row[index] for index in sort_indices] for row in collect_tuples(actual)
        ]
        assert actual_sort_keys == [
            [row[index] for index in sort_indices] for row in expected_rows
        ]


def executed_plan(table: DataFrame) -> str:
    """Run the query and return its final physical plan, omitting AQE initial plans."""
    table.collect()
    plan_lines, skip_indent = [], math.inf
    for line in table._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < skip_indent:
            plan_lines.append(line)
            skip_indent = indent if "== Initial Plan ==" in line else math.inf
    return "\n".join(plan_lines)


def shuffled(table: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Run the query and sum a metric across its shuffle exchanges."""
    table.collect()
    total = 0
    nodes = [table._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total
