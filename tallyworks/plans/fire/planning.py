"""Planning models: response time prediction and demand clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.functions.places import is_location, latitude, longitude
from tallyworks.operators.aggregates import count_by
from tallyworks.operators.clustering import fit_cluster_centres, nearest_centre
from tallyworks.operators.models import fit_log_linear_regression
from tallyworks.plans.fire.calls import (
    DISPATCH_KEY,
    RESPONSE_TIME_COLUMN,
    incident_year,
    select_distinct_dispatches,
    typed,
    parse_calls_for_year,
)
from tallyworks.sources.scratch import materialize

# Longer response times are treated as recording errors.
MAX_RESPONSE_MINUTES = 60
# Use only features known at dispatch time, to avoid leakage.
_FEATURES = (
    "neighborhood",
    "call_type",
    "final_priority",
    "unit_type",
    "unit_sequence_in_call_dispatch",
)


def predict_responses(raw_calls: DataFrame, year: int) -> DataFrame:
    """Train on the raw rows before ``year`` and predict that year's response times."""

    def prepare_dataset(calls: DataFrame) -> DataFrame:
        response_time = col(RESPONSE_TIME_COLUMN)
        valid_calls = calls.filter(
            (response_time > 0) & (response_time <= MAX_RESPONSE_MINUTES)
        )
        return select_distinct_dispatches(
            valid_calls, response_time.alias("delay"), *_FEATURES
        )

    training_data = prepare_dataset(typed(raw_calls).filter(incident_year() < year))
    model = fit_log_linear_regression(training_data, _FEATURES, "delay")
    predictions = model.score(
        prepare_dataset(parse_calls_for_year(raw_calls, year)), "predicted_delay"
    )
    return predictions.select(*DISPATCH_KEY, "delay", "predicted_delay")


def _count_by_location(raw_calls: DataFrame) -> DataFrame:
    """Count rows per valid ``(latitude, longitude)`` string and parse its coordinates.

    The counts are materialized first. Spark would otherwise push the parsing down to every row.
    """
    counts = materialize(count_by(raw_calls, "dispatches", "geo_location"), "locations")
    location = col("geo_location")
    valid_locations = counts.filter(is_location(location))
    return valid_locations.withColumns(
        {"lat": latitude(location), "lon": longitude(location)}
    )


def cluster_demand_zones(raw_calls: DataFrame, num_zones: int = 10) -> DataFrame:
    """Cluster call locations into compact zones, weighting each location by its dispatch count."""
    locations = _count_by_location(raw_calls)
    centres = fit_cluster_centres(locations, ["lat", "lon"], "dispatches", num_zones)
    # With no locations the result is empty, so a placeholder centre is enough to define the schema.
    zone = nearest_centre(["lat", "lon"], centres or [[0.0, 0.0]])
    return locations.withColumn("zone", zone).select(
        "geo_location",
        "dispatches",
        col("zone.number").alias("zone_id"),
        col("zone.centre")[0].alias("centre_lat"),
        col("zone.centre")[1].alias("centre_lon"),
    )
