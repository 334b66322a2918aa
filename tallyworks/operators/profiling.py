"""Column profiling and type inference for the raw string values of a delimited file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    when,
)

from tallyworks.functions.parsing import matches_type_pattern, strict_cast
from tallyworks.sources.schemas import quote_name
from tallyworks.sources.tables import literal_table

# Ordered from narrowest to widest; a column that matches none of them falls back to string.
CANDIDATE_TYPES = ("int", "bigint", "double", "boolean")


def profile_cells(df: DataFrame) -> DataFrame:
    """Return one row per string column: non-null count, maximum length and match count per type.

    Values are unpivoted and partially aggregated within each task, so every task shuffles one row
    per column. A single wide aggregation would exceed Spark's codegen limits.
    """
    exploded_cells = posexplode(array(*map(quote_name, df.columns))).alias(
        "position", "cell"
    )
    cell = col("cell")
    # Signs, the decimal point and digits sort before the colon, and letters after it. This cheap
    # check skips the patterns that a value cannot match.
    may_be_number = cell < ":"
    typed_df = df.select(exploded_cells).select(
        (col("position") + 1).alias("field_no"),
        cell,
        when(may_be_number, strict_cast(cell, "bigint")).alias("whole"),
    )
    integer_value = col("whole")
    is_number = integer_value.isNotNull() | (
        may_be_number & matches_type_pattern(cell, "double")
    )
    stats_df = typed_df.groupBy("field_no").agg(
        count("*").alias("lines"),
        count(cell).alias("filled"),
        F.max(length(cell)).alias("longest"),
        count_if(integer_value.between(-(2**31), 2**31 - 1)).alias("fit_int"),
        count(integer_value).alias("fit_bigint"),
        count_if(is_number).alias("fit_double"),
        count_if(~may_be_number & matches_type_pattern(cell, "boolean")).alias(
            "fit_boolean"
        ),
    )
    names_schema = {"field_no": "int", "column_name": "string"}
    names_df = literal_table(df.sparkSession, enumerate(df.columns, 1), names_schema)
    count_cols = ["lines", "filled", *(f"fit_{name}" for name in CANDIDATE_TYPES)]
    return names_df.join(stats_df, "field_no", "left").fillna(0, count_cols)


def infer_narrowest_type(min_match_ratio: float = 1.0) -> Column:
    """Return the first type matching ``min_match_ratio`` of a profiled column's non-null values.

    The required count is rounded down, so even a small sample can tolerate a malformed value, but
    is always at least a majority.
    """
    min_matches = greatest(
        floor(col("filled") * min_match_ratio), floor(col("filled") / 2) + 1
    )
    matching_types = [
        when(col(f"fit_{name}") >= min_matches, name) for name in CANDIDATE_TYPES
    ]
    return coalesce(*matching_types, lit("string"))
