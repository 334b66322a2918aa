"""Job output storage: a directory and a catalog database whose tables are stored inside it."""

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.session import use_write_settings
from tallyworks.sources import formats, schemas
from tallyworks.sources.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table."""

    table_type: str
    location: str
    columns: schemas.Columns


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Parquet datasets at ``<folder>/<name>`` and managed tables at ``<folder>/tables/<name>``.

    ``saveAsTable`` cannot be retried after a crash: it registers the table only after writing the
    files, and rejects a location containing files unknown to the catalog. This class instead
    creates an empty table, sets its location and then overwrites it. Every step is idempotent,
    even in a later application whose catalog no longer contains the table.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str = ""):
        """Create the database if needed. Its default name uses a hash of the folder path."""
        self.spark = spark
        self.folder = Folder(spark, folder)
        digest = hashlib.sha256(self.folder.path.encode()).hexdigest()
        self.database = database or f"tallyworks_{digest[:12]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {schemas.quote_name(self.database)} "
            f"LOCATION {_quote_sql_string(self.path('catalog'))}"
        )

    def path(self, name: str) -> str:
        """Return the full path of a directory in the warehouse."""
        return f"{self.folder.path}/{name}"

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{schemas.quote_name(self.database)}.{schemas.quote_name(name)}"

    def has_table(self, name: str) -> bool:
        """Return whether the table is in the catalog or has files from an earlier application."""
        in_catalog = self.spark.catalog.tableExists(self.full_name(name))
        return in_catalog or self.folder.exists(f"tables/{name}")

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.full_name(name))

    def describe(self, name: str) -> TableMetadata:
        """Return a table's type, location and schema."""
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name(name)}"
        ).collect()
        details = {row.col_name: row.data_type for row in rows}
        return TableMetadata(
            details["Type"], details["Location"], dict(self.table(name).dtypes)
        )

    def create_table(self, name: str, columns: schemas.Columns) -> None:
        """Create a managed Parquet table if it does not exist."""
        table = self.full_name(name)
        location = self.path(f"tables/{name}")
        self.folder.make(f"tables/{name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schemas.to_ddl(columns)}) USING parquet"
        )
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}"
        )

    def save_table(
        self, name: str, df: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        """Save ``df`` as a managed table and return the table as a DataFrame."""
        if not overwrite and self.has_table(name):
            raise FileExistsError(f"table {self.full_name(name)} already exists")
        in_catalog = self.spark.catalog.tableExists(self.full_name(name))
        if in_catalog and self.table(name).dtypes != df.dtypes:
            self.drop_table(name)
        self.create_table(name, dict(df.dtypes))
        with use_write_settings(df):
            df.write.insertInto(self.full_name(name), overwrite=True)
        log.info("saved table %s", self.full_name(name))
        return self.table(name)

    def save_folder_and_table(
        self, name: str, df: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        """Save ``df`` as both a Parquet dataset and a managed table, and return the table.

        The table is loaded from the dataset, so ``df`` is computed once and the two copies match.
        """
        path = self.path(name)
        if not overwrite and (self.folder.exists(name) or self.has_table(name)):
            raise FileExistsError(f"{name} already exists in {self.folder.path}")
        formats.write_files(df, path, "parquet", overwrite)
        saved_df = formats.read_files(self.spark, path, "parquet", df.schema)
        return self.save_table(name, saved_df, overwrite)

    def save_split(
        self,
        name: str,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in a single pass, routing each row by ``table_name``.

        Each entry in ``columns_by_table`` becomes an external table under the ``name`` directory.
        """
        routed_df = df.withColumn("table", table_name)
        formats.write_files(
            routed_df, self.path(name), "parquet", overwrite=True, partition_by="table"
        )
        for table, columns in columns_by_table.items():
            partition_dir = f"{name}/table={table}"
            self.folder.make(partition_dir)
            self.drop_table(table)
            self.link_table(
                table,
                dict(df.select(*columns).dtypes),
                self.path(partition_dir),
                "parquet",
            )

    def link_table(
        self,
        name: str,
        columns: schemas.Columns,
        location: str,
        source: str,
        **options: object,
    ) -> None:
        """Create an external table over the files at ``location``, unless it already exists."""
        table_options = {"path": Folder(self.spark, location).path, **options}
        options_sql = ", ".join(
            f"{key} {_quote_sql_string(str(value))}"
            for key, value in table_options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({schemas.to_ddl(columns)}) "
            f"USING {source} OPTIONS ({options_sql})"
        )
        self.spark.catalog.refreshTable(self.full_name(name))

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists. An external table's files are not deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Make this the current database and restore the previous one on exit, even on error."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(schemas.quote_name(self.database))
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(schemas.quote_name(previous_database))
