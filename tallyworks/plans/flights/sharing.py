"""Share flight data through the catalog as managed tables, external tables and temporary views."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyworks.sources import formats, schemas
from tallyworks.sources.files import Folder
from tallyworks.sources.tables import literal_table
from tallyworks.sources.views import Scope, drop_view, read_view, register_view
from tallyworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES = ("declared", "loaded", "linked")
COMBINED_VIEW = "departures_with_subset_view"
_GLOBAL_VIEW = "shared_origin_view"
_SESSION_VIEW = "private_origin_view"
_REPORT_COLUMNS = {
    "table_name": "string",
    "table_type": "string",
    "row_count": "bigint",
    "delay_sum": "bigint",
    "files_survive_drop": "boolean",
}


def create_tables(flights: DataFrame, warehouse: Warehouse) -> None:
    """Create an empty managed table, a managed flights table and an external flights table.

    The external table is backed by CSV files with headers, written to ``linked_files``.
    """
    warehouse.create_table("declared", schemas.FLIGHT)
    managed_df = warehouse.save_table("loaded", flights, overwrite=True)
    external_path = warehouse.path("linked_files")
    formats.write_files(managed_df, external_path, "csv", overwrite=True, header=True)
    options = formats.csv_options(header=True)
    warehouse.link_table("linked", schemas.FLIGHT, external_path, "csv", **options)


def check_table_life_cycle(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create, query and drop the three tables, reporting their totals and whether files remain.

    Use this as a smoke test for a database before jobs depend on it.
    """
    spark = warehouse.spark
    report = []
    with warehouse.as_current():
        create_tables(flights, warehouse)
        for name in TABLES:
            metadata = warehouse.describe(name)
            log.info(
                "%s table %s: %s",
                metadata.table_type,
                name,
                schemas.to_ddl(metadata.columns),
            )
            row_count, delay_sum = (
                warehouse.table(name).agg(count("*"), F.sum("delay")).first()
            )
            warehouse.drop_table(name)
            files_exist = Folder(spark, metadata.location).exists()
            report.append(
                (name, metadata.table_type, row_count, delay_sum, files_exist)
            )
    return literal_table(spark, report, _REPORT_COLUMNS)


def read_via_origin_views(
    flights: DataFrame, global_origin: str, session_origin: str
) -> DataFrame:
    """Read one origin's flights via a global temp view and another's via a session temp view.

    The global view is read from a second session to simulate another user of the same application.
    Both views are dropped before returning.
    """
    spark = flights.sparkSession
    projected_df = flights.select("flight_date", "delay", "origin", "destination")

    def add_view_scope(df: DataFrame, scope: Scope) -> DataFrame:
        return df.select(lit(scope.value).alias("view_scope"), "*")

    try:
        register_view(
            projected_df.filter(col("origin") == global_origin),
            _GLOBAL_VIEW,
            Scope.GLOBAL,
        )
        session_df = register_view(
            projected_df.filter(col("origin") == session_origin), _SESSION_VIEW
        )
        global_df = read_view(spark.newSession(), _GLOBAL_VIEW, Scope.GLOBAL)
        return add_view_scope(session_df, Scope.SESSION).union(
            add_view_scope(global_df, Scope.GLOBAL)
        )
    finally:
        drop_view(spark, _GLOBAL_VIEW, Scope.GLOBAL)
        drop_view(spark, _SESSION_VIEW)


def register_union_view(flights: DataFrame, subset: DataFrame) -> DataFrame:
    """Union ``flights`` with ``subset``, keeping duplicates, and register the result as a view."""
    return register_view(flights.unionByName(subset), COMBINED_VIEW)
