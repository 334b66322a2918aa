"""Candy survey reports. Duplicate forms are valid and all counted; strings are compared exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from tallyworks.operators.aggregates import share_within
from tallyworks.operators.grids import complete_grid
from tallyworks.operators.ranking import order_by_frequency, top_ranks_per_group
from tallyworks.sources.scratch import materialize

STATE_COLOR_KEYS = ["state", "color"]


def count_stats(forms_df: DataFrame) -> DataFrame:
    """Return one row with the sum, maximum, minimum, mean and number of non-null candy counts."""
    return forms_df.agg(
        F.sum("candy_count").alias("total"),
        F.max("candy_count").alias("max_count"),
        F.min("candy_count").alias("min_count"),
        avg("candy_count").alias("avg_count"),
        count("candy_count").alias("counted"),
    )


def state_averages(forms_df: DataFrame) -> DataFrame:
    """Return each state's form count and mean candy count, sorted by form count descending."""
    state_stats_df = forms_df.groupBy("state").agg(
        count("*").alias("forms"), avg("candy_count").alias("avg_count")
    )
    return order_by_frequency(state_stats_df, "forms")


def favorite_colors(forms_df: DataFrame) -> DataFrame:
    """Return each state's top color by candies, ties included, and its share of the state total."""
    complete_df = forms_df.dropna(subset=[*STATE_COLOR_KEYS, "candy_count"])
    totals_df = complete_df.groupBy(*STATE_COLOR_KEYS).agg(
        F.sum("candy_count").alias("candies")
    )
    shares_df = totals_df.withColumn("share", share_within("candies", "state"))
    return top_ranks_per_group(shares_df, ["state"], desc("candies"), 1, "place").drop(
        "place"
    )


def state_color_grid(forms_df: DataFrame) -> DataFrame:
    """Return form and candy totals for every state and color, filling missing pairs with 0."""
    totals_df = forms_df.groupBy(*STATE_COLOR_KEYS).agg(
        count("*").alias("forms"), F.sum("candy_count").alias("candies")
    )
    return complete_grid(materialize(totals_df, "candy-pairs"), *STATE_COLOR_KEYS)


def count_answered_forms(forms_df: DataFrame) -> DataFrame:
    """Count the forms with a non-null candy count per state and color, as ``total``."""
    return forms_df.groupBy(*STATE_COLOR_KEYS).agg(count("candy_count").alias("total"))


def expand_by_scope(
    totals_df: DataFrame, scopes: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Emit each total once per scope containing its state, sorted by scope, then total descending.

    ``scopes`` maps each scope name to its states, or to None for all states.
    """
    memberships = [
        lit(scope) if states is None else when(col("state").isin(*states), scope)
        for scope, states in scopes.items()
    ]
    scope = explode(array_compact(array(*memberships))).alias("scope")
    return totals_df.select(scope, *totals_df.columns).orderBy(
        "scope", desc("total"), *STATE_COLOR_KEYS
    )
