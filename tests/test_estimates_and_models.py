"""Test error bounds of approximate reports against exact results, and held-out model accuracy."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.operators.models import fit_log_linear_regression
from tallyworks.plans.fire import planning
from tallyworks.plans.fire import queries as fire
from tallyworks.plans.fire.calls import typed
from tallyworks.plans.fire.duckdb_sql import PARSE_DATE
from tallyworks.plans.fire.forecast import forecast_calls
from tallyworks.plans.flights import queries as flights
from tallyworks.plans.flights.duckdb_sql import VALID_DATE
from tallyworks.plans.flights.prediction import predict_delays
from tallyworks.sources import schemas
from tests.awkward_tables import make_dispatch
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    sample_data_dir,
    collect_tuples,
)

HELD_OUT_FLIGHTS = f"""
SELECT flight_date, origin, destination, distance, delay > 10 AS is_delayed FROM departure_delays
WHERE {VALID_DATE} AND delay IS NOT NULL AND flight_date[3:4] >= '25'"""

USABLE_RESPONSES = f"""
SELECT DISTINCT call_number, unit_id, delay FROM fire_calls
WHERE delay > 0 AND delay <= 60 AND year({PARSE_DATE.format('call_date')})"""

DAILY_CALLS = f"""
SELECT battalion, ({PARSE_DATE.format('call_date')})::DATE AS call_day, count(DISTINCT call_number) calls
FROM fire_calls WHERE battalion IS NOT NULL GROUP BY 1, 2"""

FORECAST_DAYS = f"""
WITH daily AS ({DAILY_CALLS})
SELECT battalion, call_day, coalesce(calls, 0) AS calls
FROM (SELECT DISTINCT battalion, DATE '2018-01-01' + range::INT AS call_day
      FROM daily, range(365) WHERE year(daily.call_day) < 2018)
LEFT JOIN daily USING (battalion, call_day)"""

USABLE_LOCATIONS = r"""
SELECT geo_location, count(*) AS dispatches FROM (
    SELECT geo_location, try_cast(string_split(geo_location[2:-2], ', ') AS DOUBLE[]) AS point
    FROM fire_calls WHERE regexp_full_match(geo_location, '\(-?[\d.]+, -?[\d.]+\)'))
WHERE abs(point[1]) <= 90 AND abs(point[2]) <= 180 AND point <> [0, 0] GROUP BY 1"""


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def index_by_first_column(rows: list[tuple]) -> dict:
    rows_by_key = {key: values for key, *values in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts_sql = """SELECT neighborhood, count(*), count(DISTINCT address),
        count(DISTINCT incident_number) FROM fire_calls GROUP BY 1"""
    expected = index_by_first_column(query_duckdb(data_dir, counts_sql))
    actual = index_by_first_column(
        collect_tuples(fire.fire_distinct_counts_approx(spark, data_dir))
    )
    assert actual == {
        key: [row_count, *(pytest.approx(count, rel=0.05) for count in distinct_counts)]
        for key, (row_count, *distinct_counts) in expected.items()
    }


def test_percentiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    delays_sql = """SELECT call_type, list(delay ORDER BY delay) FROM fire_calls
        WHERE isfinite(delay) GROUP BY 1"""
    expected = dict(query_duckdb(data_dir, delays_sql))
    actual = index_by_first_column(
        collect_tuples(fire.fire_delay_percentiles_approx(spark, data_dir))
    )
    assert actual.keys() == expected.keys()
    for call_type, (count, *estimates) in actual.items():
        delays = expected[call_type]
        tolerance = 0.002 * count + 1
        assert count == len(delays) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_frequent_addresses_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    counts_sql = (
        "SELECT address, count(*) FROM fire_calls WHERE address IS NOT NULL GROUP BY 1"
    )
    counts = dict(query_duckdb(data_dir, counts_sql))
    total = sum(counts.values())
    actual = index_by_first_column(
        collect_tuples(fire.fire_frequent_addresses_approx(spark, data_dir))
    )
    assert {
        address for address, count in counts.items() if count > 0.005 * total
    } <= actual.keys()
    for address, [estimate] in actual.items():
        assert counts[address] >= 0.003 * total
        assert abs(estimate - counts[address]) <= 0.001 * total


def test_every_held_out_flight_has_valid_probability(spark, data_dir):
    scored_df = flights.flight_delay_prediction(spark, data_dir)
    valid_df = scored_df.where(col("probability").between(0, 1))
    assert_matches_sql(valid_df.drop("probability"), HELD_OUT_FLIGHTS, data_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_probabilities_meet_auc_threshold_and_match_delay_rate(spark, scale):
    scored_pdf = (
        flights.flight_delay_prediction(spark, sample_data_dir(scale))
        .toArrow()
        .to_pandas()
    )
    num_delayed = scored_pdf.is_delayed.sum()
    num_on_time = (~scored_pdf.is_delayed).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.is_delayed].sum()
    assert (rank_sum - num_delayed * (num_delayed + 1) / 2) / (
        num_delayed * num_on_time
    ) >= 0.70
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.is_delayed.mean(), abs=0.03
    )


@pytest.mark.parametrize("training_delays", [[], [0], [0, 0], [99, 99], [0, 99, 99]])
def test_held_out_delay_does_not_leak_into_probability(spark, training_delays):
    def predict_probability(held_out_delay: int) -> float:
        rows = [
            (f"0101{n:02}00", delay, 1, "A", "B")
            for n, delay in enumerate(training_delays)
        ]
        rows.append(("01250100", held_out_delay, None, None, "unseen"))
        return (
            predict_delays(create_df(spark, rows, schemas.FLIGHT)).first().probability
        )

    baseline_probability = predict_probability(0)
    assert 0 <= baseline_probability <= 1 and predict_probability(500) == pytest.approx(
        baseline_probability
    )


def test_learns_high_volume_origin_effects_despite_high_cardinality(
    spark, join_strategy
):
    rows = [
        (f"0101{n % 24:02}00", delay, 1, f"S{n}")
        for n in range(5500)
        for delay in (0, 99)
    ]
    rows += 3000 * [
        ("01010800", 99, 1, "LATE", "B"),
        ("01010800", 0, 1, "PUNCTUAL", "B"),
    ]
    rows += 6 * [("01010800", 99, 1, "RARE", "B")]
    rows += [
        ("01250800", 0, 1, origin, "B")
        for origin in ("LATE", "PUNCTUAL", "RARE", "NEW")
    ]
    scored_df = predict_delays(create_df(spark, rows, schemas.FLIGHT))
    probabilities = dict(collect_tuples(scored_df.select("origin", "probability")))
    assert probabilities["PUNCTUAL"] < 0.01 and probabilities["LATE"] > 0.99
    assert (
        probabilities["NEW"] == pytest.approx(0.5, abs=0.05)
        and probabilities["RARE"] > 0.7
    )


def test_regression_handles_collinear_features(spark):
    training_df = spark.range(3000).selectExpr(
        "id % 3 AS a", "a AS b", "a AS c", "exp(a) AS size"
    )
    scored_df = fit_log_linear_regression(training_df, ["a", "b", "c"], "size").score(
        training_df, "fit"
    )
    assert scored_df.where("abs(fit / size - 1) > 0.03").isEmpty()


def test_forecast_covers_every_day_for_each_known_battalion(spark, data_dir):
    forecast_df = fire.fire_demand_forecast(spark, data_dir)
    valid_df = forecast_df.where(col("predicted_calls").between(0, 1e12)).drop(
        "predicted_calls"
    )
    assert_matches_sql(valid_df, FORECAST_DAYS, data_dir)


def test_forecast_matches_total_and_beats_prior_year_baseline(spark):
    data_dir = sample_data_dir("sf0.1")
    daily_calls = {
        (battalion, day): calls
        for battalion, day, calls in query_duckdb(data_dir, DAILY_CALLS)
    }
    rows = collect_tuples(fire.fire_demand_forecast(spark, data_dir))
    calls, predicted = np.array([row[2:] for row in rows]).T
    prior_year_calls = np.array(
        [daily_calls.get((row[0], row[1].replace(year=2017)), 0) for row in rows]
    )
    assert predicted.sum() == pytest.approx(calls.sum(), rel=0.05)
    assert (
        np.square(predicted - calls).mean()
        <= 0.75 * np.square(prior_year_calls - calls).mean()
    )


def test_forecast_extrapolates_growth_from_prior_years_only(spark):
    def run_forecast(counts_by_year: dict[int, int]) -> list[tuple]:
        dates = [
            f"03/01/{year}"
            for year, count in counts_by_year.items()
            for _ in range(count)
        ]
        rows = [
            make_dispatch(n, call_date=date, battalion="B1")
            for n, date in enumerate(dates)
        ]
        forecast_df = forecast_calls(
            typed(create_df(spark, rows * 2, schemas.FIRE_CALL)), 2020
        )
        return sorted(collect_tuples(forecast_df.select("call_day", "predicted_calls")))

    historical_counts = {1900: 1, 2017: 40, 2018: 60, 2019: 90}
    baseline = run_forecast(historical_counts)
    assert len(baseline) == 366 and sum(
        calls for _, calls in baseline
    ) == pytest.approx(135)
    assert run_forecast({**historical_counts, 2020: 500, 2021: 9}) == baseline


def test_every_response_in_target_year_has_finite_prediction(spark, data_dir):
    predictions_df = fire.fire_response_prediction(spark, data_dir)
    valid_df = predictions_df.where(col("predicted_delay") < math.inf).drop(
        "predicted_delay"
    )
    assert_matches_sql(valid_df, f"{USABLE_RESPONSES} = 2018", data_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_responses_beat_the_training_median(spark, scale):
    data_dir = sample_data_dir(scale)
    median = np.median(
        [row[2] for row in query_duckdb(data_dir, f"{USABLE_RESPONSES} < 2018")]
    )
    predictions_pdf = (
        fire.fire_response_prediction(spark, data_dir).toArrow().to_pandas()
    )
    mae = (predictions_pdf.predicted_delay - predictions_pdf.delay).abs().mean()
    assert mae <= 0.8 * (predictions_pdf.delay - median).abs().mean()


def test_response_model_trains_on_prior_years_only(spark):
    rows = [
        make_dispatch(1, call_date="05/05/2017", delay=4.0),
        make_dispatch(2, call_date="05/05/2018", delay=50.0),
        make_dispatch(3, call_date="05/05/2019", delay=50.0),
    ]
    predictions_df = planning.predict_responses(
        create_df(spark, rows, schemas.FIRE_CALL), 2018
    )
    assert collect_tuples(predictions_df) == [(2, "E1", 50.0, pytest.approx(4.0))]


def check_convergence_and_get_inertia_ratio(zones_pdf) -> float:
    """Assert convergence and return the weighted within-cluster to total sum-of-squares ratio."""
    points = np.array(
        [text[1:-1].split(", ") for text in zones_pdf.geo_location], dtype=float
    )
    weights = zones_pdf.dispatches.to_numpy()
    assigned_centroids = zones_pdf[["centre_lat", "centre_lon"]].to_numpy()
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    for zone_id in set(zones_pdf.zone_id):
        zone_mask = (zones_pdf.zone_id == zone_id).to_numpy()
        [centroid] = np.unique(assigned_centroids[zone_mask], axis=0)
        assert centroid == pytest.approx(
            np.average(points[zone_mask], 0, weights[zone_mask]), abs=1e-3
        )
        assert (squared_distances <= ((points - centroid) ** 2).sum(axis=1)).all()
    squared_distances_to_mean = ((points - np.average(points, 0, weights)) ** 2).sum(
        axis=1
    )
    return squared_distances @ weights / (squared_distances_to_mean @ weights)


def test_every_valid_location_is_assigned_to_a_converged_zone(spark, data_dir):
    zones_df = fire.fire_demand_zones(spark, data_dir)
    assert_matches_sql(
        zones_df.select("geo_location", "dispatches"), USABLE_LOCATIONS, data_dir
    )
    assert (
        zones_df.isEmpty()
        or check_convergence_and_get_inertia_ratio(zones_df.toArrow().to_pandas()) < 1
    )


def test_clustering_produces_ten_zones_with_low_inertia(spark):
    zones_pdf = (
        fire.fire_demand_zones(spark, sample_data_dir("sf0.1")).toArrow().to_pandas()
    )
    assert set(zones_pdf.zone_id) == set(range(10))
    assert check_convergence_and_get_inertia_ratio(zones_pdf) <= 0.15
