"""Backfill missing dispatch neighborhoods from the nearest location with a known neighborhood."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, isnotnull, isnull

from tallyworks.functions.places import is_plain_location, latitude, longitude
from tallyworks.operators.aggregates import count_by
from tallyworks.operators.nearest import find_nearest_places
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.plans.fire.calls import (
    DISPATCH_KEY,
    select_distinct_dispatches,
    deduplicate_calls,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPLETED_CALLS = "fire_calls_completed"
TIE_TOLERANCE_DEGREES = 1e-10


@dataclass(frozen=True)
class BackfillResult:
    """The saved table, with counts of dispatches backfilled and still missing a neighborhood."""

    rows: DataFrame
    filled: int
    still_missing: int

    def gaps(self) -> DataFrame:
        """Return the backfill outcome for each dispatch that was missing a neighborhood."""
        was_missing = col("neighborhood_filled") | isnull("neighborhood")
        outcome_cols = "neighborhood", "source_location", "distance_degrees"
        return self.rows.filter(was_missing).select(*DISPATCH_KEY, *outcome_cols)


def _find_neighborhood_fills(raw_df: DataFrame) -> DataFrame:
    """Map each valid ``location`` to backfill to the nearest known place and its neighborhood."""
    dispatches_df = select_distinct_dispatches(
        raw_df, col("geo_location").alias("place"), "neighborhood"
    )
    counts_df = materialize(
        count_by(dispatches_df, "rows", "place", "neighborhood"), "place-counts"
    )
    location = col("place")
    locations_df = counts_df.filter(is_plain_location(location))
    locations_df = locations_df.withColumns(
        {"x": longitude(location), "y": latitude(location)}
    )
    known_df = locations_df.filter(isnotnull("neighborhood"))
    missing_df = locations_df.filter(isnull("neighborhood"))

    most_frequent_df = top_n_per_group(
        known_df, ["place"], 1, desc("rows"), col("neighborhood")
    )
    return (
        missing_df.selectExpr("place AS location", "x", "y")
        .join(
            find_nearest_places(missing_df, known_df, TIE_TOLERANCE_DEGREES), ["x", "y"]
        )
        .join(most_frequent_df.selectExpr("place", "neighborhood AS usual"), "place")
        .selectExpr(
            "location",
            "usual",
            "place AS source_location",
            "distance AS distance_degrees",
        )
    )


def backfill_neighborhoods(raw_df: DataFrame, warehouse: Warehouse) -> BackfillResult:
    """Deduplicate dispatches, backfill null neighborhoods and overwrite the output table.

    Backfilled rows are flagged with ``neighborhood_filled`` and record their ``source_location``
    and ``distance_degrees``, so consumers can discount distant matches. Each source location
    supplies the most frequent neighborhood of its dispatches. Ties go to the lexicographically
    smallest value.
    """
    lookup_df = materialize(_find_neighborhood_fills(raw_df), "fills")
    # Join only the rows missing a neighborhood, so the rest are shuffled just for deduplication.
    missing_df = deduplicate_calls(raw_df.filter(isnull("neighborhood")))
    missing_df = missing_df.join(
        lookup_df, col("geo_location") == col("location"), "left"
    )
    missing_df = missing_df.withColumn("neighborhood", col("usual")).drop(
        "location", "usual"
    )
    combined_df = deduplicate_calls(
        raw_df.filter(isnotnull("neighborhood"))
    ).unionByName(missing_df, True)
    flagged_df = combined_df.withColumn(
        "neighborhood_filled", isnotnull("source_location")
    )

    saved_df = warehouse.save_table(COMPLETED_CALLS, flagged_df, overwrite=True)
    count_aggs = count_if("neighborhood_filled"), count_if(isnull("neighborhood"))
    counts = saved_df.agg(*count_aggs).first()
    log.info("filled in %d neighborhoods; %d dispatches stay without one", *counts)
    return BackfillResult(saved_df, *counts)
