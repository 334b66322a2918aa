"""Manage session-scoped and global temporary views."""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.schemas import quote_name


class Scope(Enum):
    """Visibility of a temporary view: one session, or all sessions in the application."""

    SESSION = "session"
    GLOBAL = "global"


def register_view(df: DataFrame, name: str, scope: Scope = Scope.SESSION) -> DataFrame:
    """Create or replace a temporary view and read it back through SQL.

    Raises ``ValueError`` if a session view would shadow a table, which Spark silently allows.
    """
    spark = df.sparkSession
    if scope is Scope.GLOBAL:
        df.createOrReplaceGlobalTempView(name)
    else:
        table = f"{quote_name(spark.catalog.currentDatabase())}.{quote_name(name)}"
        if spark.catalog.tableExists(table):
            raise ValueError(f"a view named {name} would hide the table {table}")
        df.createOrReplaceTempView(name)
    return read_view(spark, name, scope)


def read_view(
    spark: SparkSession, name: str, scope: Scope = Scope.SESSION
) -> DataFrame:
    """Read a view. The DataFrame remains valid after the view is replaced or dropped."""
    view = quote_name(name)
    if scope is Scope.GLOBAL:
        view = f"{quote_name(spark.conf.get('spark.sql.globalTempDatabase'))}.{view}"
    return spark.sql(f"SELECT * FROM {view}")


def drop_view(spark: SparkSession, name: str, scope: Scope = Scope.SESSION) -> bool:
    """Drop a view from the given scope and return whether it existed."""
    if scope is Scope.GLOBAL:
        return spark.catalog.dropGlobalTempView(name)
    return spark.catalog.dropTempView(name)
