"""Data quality rule violation counts over grouped rows, with each group's size in ``copies``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def count_violations(is_valid: Column) -> Column:
    """Return an aggregate that counts the rows where ``is_valid`` is false or null."""
    return F.sum(when(is_valid, 0).otherwise(col("copies")))


def summarize_rule_violations(
    groups_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Evaluate each rule's aggregate and return ``rule_name``, ``bad_rows`` and ``total_rows``."""
    totals_df = groups_df.agg(
        F.sum("copies").alias("total_rows"),
        *(agg_expr.alias(name) for name, agg_expr in rules.items())
    )
    by_rule_df = totals_df.fillna(0).unpivot(
        "total_rows", list(rules), "rule_name", "bad_rows"
    )
    return by_rule_df.select("rule_name", "bad_rows", "total_rows")
