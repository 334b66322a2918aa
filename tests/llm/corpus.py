"""Helpers for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, create_df, sample_data_dir

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "One two",
    "ÄÖ Über  ß\0x\r\n",
    "\U0001f600" * 3,
    "a b c " * 9,
]
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "é",
    "sha",
    "ü",
    "do",
    "ni",
    "pe",
    "ur",
    "go",
    "vi",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), TEXT_SCHEMA)


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in column_names})


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    table = pq.read_table(
        f"{sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_matches_sql_on_pages(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match a DuckDB query over the pages table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())
