"""Generate integer ranges and register them as SQL views."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.sql import register_sql_functions
from tallyworks.sources.views import register_view

RANGE_VIEW = "id_range_view"
_IDS_PER_TASK = 10_000_000


def cubed_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Return the integers from ``start`` to ``end`` (exclusive) and their cubes, using Spark SQL.

    The range remains registered as a temporary view, and the SQL function as ``cubed``.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (end - start) // _IDS_PER_TASK
    )
    register_sql_functions(spark, "cubed")
    register_view(spark.range(start, end, numPartitions=num_partitions), RANGE_VIEW)
    return spark.sql(f"SELECT id, cubed(id) AS id_cubed FROM {RANGE_VIEW}")
