"""Functions registered for use in Spark SQL queries.

These are SQL UDFs, which Spark inlines into the calling query. Unlike Python or Scala UDFs, they
stay inside generated code and are transparent to the optimizer.
"""

from pyspark.sql import SparkSession

from tallyworks.functions.numbers import CUBE_RANGE

_FUNCTION_DEFINITIONS = {
    "cubed": f"""(n BIGINT) RETURNS BIGINT
        RETURN CASE WHEN n BETWEEN {CUBE_RANGE[0]} AND {CUBE_RANGE[1]} THEN n * n * n END""",
    "readable_flight_date": """(flight_date STRING) RETURNS STRING
        RETURN CASE WHEN length(flight_date) >= 8 THEN concat(
            substr(flight_date, 1, 2), '/', substr(flight_date, 3, 2), ' ',
            substr(flight_date, 5, 2), ':', substr(flight_date, 7, 2)) END""",
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all by default) as temporary functions in this session."""
    for name in names or _FUNCTION_DEFINITIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{_FUNCTION_DEFINITIONS[name]}"
        )
