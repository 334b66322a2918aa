"""Test DataFrame operators against brute-force references and on skewed data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tallyworks.operators.clustering import fit_cluster_centres
from tallyworks.operators.grids import complete_grid, daily_with_trailing_mean
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.nearest import find_nearest_places
from tallyworks.operators.profiling import infer_narrowest_type, profile_cells
from tallyworks.operators.quantiles import exact_quantiles
from tallyworks.operators.ranking import order_by_frequency, top_ranks_per_group
from tallyworks.operators.sketches import distinct_estimate, frequent_values
from tallyworks.operators.sorting import sort_repeated_rows, sort_rows
from tallyworks.operators.spells import build_partial_sessions, compute_session_changes
from tallyworks.session import temporary_settings
from tests.support import assert_rows_equal, create_df, collect_tuples

HOUR = timedelta(hours=1)


def test_exact_quantiles_match_nearest_rank_reference(spark, join_strategy):
    rng = random.Random(1)
    groups = {
        None: [5.0],
        "constant": [2.5] * 10,
        "one bin": [1 + rng.random() / 1000 for _ in range(101)],
        "signed": [round(rng.gauss(0, 3)) * 1.0 for _ in range(200)],
        "extreme": [-1e300, -1e-300, 0.0, 5e-324, 1e-300, 1e300],
    }
    quantiles = {"low": Fraction(1, 100), "half": Fraction(1, 2), "all": Fraction(1)}
    counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_df(
        spark, counts, {"key": "string", "value": "double", "count": "bigint"}
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(histogram_df, ["key"], "value", quantiles), expected
    )


def test_sessionization_matches_sequential_reference(spark):
    rng = random.Random(2)
    start = datetime(1969, 12, 30)
    events = [
        (rng.choice("aab"), start + rng.randrange(400) * HOUR / 4) for _ in range(150)
    ]
    expected = []
    for key, time in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= HOUR:
            expected[-1][2:] = [time, expected[-1][3] + 1]
        else:
            expected.append([key, time, time, 1])

    def build_partials(rows):
        events_df = create_df(spark, rows, {"key": "string", "time": "timestamp_ntz"})
        return build_partial_sessions(events_df, "key", "time", HOUR)

    assert_rows_equal(
        compute_session_changes(
            build_partials([]), build_partials(events), "key", HOUR
        ),
        expected,
    )
    initial_df = compute_session_changes(
        build_partials([]), build_partials(events[:100]), "key", HOUR
    )
    before, after = (
        {tuple(row[:3]): row[3] for row in rows}
        for rows in (collect_tuples(initial_df), expected)
    )
    changed_sessions = [
        session
        for session in before | after
        if before.get(session) != after.get(session)
    ]
    changes_df = compute_session_changes(
        initial_df, build_partials(events[100:]), "key", HOUR
    )
    assert_rows_equal(
        changes_df, [(*session, after.get(session)) for session in changed_sessions]
    )


@pytest.mark.parametrize("sort", [sort_rows, sort_repeated_rows])
def test_sort_splits_skewed_key_across_partitions(spark, sort):
    value = when(col("id") % 10 < 9, 500).otherwise(col("id") % 1000).alias("value")
    df = spark.range(0, 480_000, numPartitions=12).select(value)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with temporary_settings(spark, settings):
        sorted_rows = collect_tuples(
            sort(df, desc("value")).withColumn("task", spark_partition_id())
        )
    assert [(value,) for value, _ in sorted_rows] == sorted(
        collect_tuples(df), reverse=True
    )
    assert (
        max(Counter(partition_id for _, partition_id in sorted_rows).values()) < 200_000
    )


def test_sort_repeated_rows_handles_runs_spanning_multiple_arrays(spark, monkeypatch):
    monkeypatch.setattr("tallyworks.operators.sorting._RUNS_PER_ARRAY", 7)
    df = spark.range(5003).select(greatest("id", lit(4000)).alias("value"))
    assert collect_tuples(sort_repeated_rows(df, asc("value"))) == collect_tuples(df)


@pytest.mark.parametrize("places_per_leaf", [1, 20])
def test_nearest_places_match_brute_force_on_clustered_data(spark, places_per_leaf):
    rng = random.Random(4)

    def generate_points(count: int) -> list[tuple[float, float]]:
        stddevs = rng.choices([1e-4, 1e-2, 1, 80], k=count)
        return [(rng.gauss(31, stddev), rng.gauss(-141, stddev)) for stddev in stddevs]

    grid = [(float(x), float(y)) for x in range(3) for y in range(3)]
    places = [
        (f"{rng.random()}", *coords) for coords in generate_points(600) + 2 * grid
    ]
    points = [*generate_points(150), (0.5, 0.5), (1.0, 1.0), (1.5 + 1e-11, 0.0)]
    expected = []
    for point in points:
        distances = {name: math.dist(point, coords) for name, *coords in places}
        tie_threshold = min(distances.values()) + 1e-10
        nearest = min(
            name for name, distance in distances.items() if distance <= tie_threshold
        )
        expected.append((*point, nearest, distances[nearest]))
    point_schema = {"x": "double", "y": "double"}
    dfs = create_df(spark, points * 2, point_schema), create_df(
        spark, places, {"place": "string", **point_schema}
    )
    assert_rows_equal(find_nearest_places(*dfs, 1e-10, places_per_leaf), expected)


def test_nearest_places_handle_cross_level_ties_and_empty_inputs(spark, join_strategy):
    point_schema = {"x": "double", "y": "double"}
    clustered_places = [
        ("a", 1 + 5e-11, 0.0),
        ("a", 1 + 5e-11, 0.0),
        (None, 1.125, 0.0),
    ]
    places_df = create_df(
        spark,
        [("b", -1.0, 0.0), *clustered_places],
        {"place": "string", **point_schema},
    )
    points_df = create_df(
        spark, [(0.0, 0.0), (-0.0, 0.0), (2.0, 0.0), (None, 0.0)], point_schema
    )
    expected = [(0.0, 0.0, "a", 1.0), (2.0, 0.0, None, 0.875)]
    assert_rows_equal(
        find_nearest_places(points_df, places_df, 1e-10, places_per_leaf=1), expected
    )
    assert find_nearest_places(points_df, places_df.limit(0), 1e-10).isEmpty()
    assert find_nearest_places(points_df.limit(0), places_df, 1e-10).isEmpty()


def test_top_ranks_per_group_uses_dense_rank(spark):
    scores = [("a", 9), ("a", 9), ("a", 5), ("a", 5), ("a", 1), (None, None), (None, 3)]
    df = create_df(spark, scores, {"key": "string", "score": "int"})
    assert_rows_equal(
        top_ranks_per_group(df, ["key"], desc("score"), 2, "place"),
        [
            ("a", 9, 1),
            ("a", 9, 1),
            ("a", 5, 2),
            ("a", 5, 2),
            (None, 3, 1),
            (None, None, 2),
        ],
    )


def test_order_by_frequency_breaks_ties_by_ascending_key_with_nulls_last(spark):
    counts_df = create_df(
        spark, [(None, 2), ("a", 2), ("B", 2), ("z", 3)], {"key": "string", "n": "int"}
    )
    assert collect_tuples(order_by_frequency(counts_df, "n", 3)) == [
        ("z", 3),
        ("B", 2),
        ("a", 2),
    ]


def test_null_safe_join_matches_null_only_with_null(spark):
    left_df = create_df(
        spark, [(None, 1), ("", 2), ("a", 3)], {"key": "string", "x": "int"}
    )
    right_df = create_df(spark, [(None, 10), ("a", 30)], {"key": "string", "y": "int"})
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["key"]), [(None, 1, 10), ("a", 3, 30)]
    )


def test_complete_grid_includes_values_paired_only_with_null(spark, join_strategy):
    schema = {"down": "string", "across": "string", "n": "int"}
    counts_df = create_df(
        spark, [("a", "x", 4), ("b", None, 1), (None, "y", 1)], schema
    )
    expected = [("a", "x", 4), ("a", "y", 0), ("b", "x", 0), ("b", "y", 0)]
    assert_rows_equal(complete_grid(counts_df, "down", "across"), expected)


def test_trailing_mean_zero_fills_missing_days_only_after_first_date(spark):
    days = [date(2016, 2, 27) + timedelta(n) for n in range(6)]
    counts_df = create_df(
        spark, [(days[0], 6), (days[1], 3), (days[5], 9)], {"day": "date", "n": "int"}
    )
    assert_rows_equal(
        daily_with_trailing_mean(counts_df, "day", "n", 3, "mean"),
        zip(days, [6, 3, 0, 0, 0, 9], [6.0, 4.5, 3.0, 1.0, 0.0, 3.0]),
    )


def test_profiling_infers_narrowest_type(spark):
    column_values = {
        "int": ["+1", "007", None],
        "bigint": ["1", "2147483648", None],
        "double": ["1", "9" * 30, "-.5e3"],
        "boolean": ["TRUE", "false", None],
        "string": ["1", " 2", "3"],
    }
    df = create_df(
        spark,
        zip(*column_values.values()),
        dict.fromkeys([*column_values, "no.values"], "string"),
    )
    assert_rows_equal(
        profile_cells(df).select(
            "column_name", "filled", "longest", infer_narrowest_type()
        ),
        [
            ("int", 2, 3, "int"),
            ("bigint", 2, 10, "bigint"),
            ("double", 3, 30, "double"),
            ("boolean", 2, 5, "boolean"),
            ("string", 3, 2, "string"),
            ("no.values", 0, None, "string"),
        ],
    )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 = 1 THEN '' ELSE string(id) END AS value"
    df = spark.range(0, 300_000, numPartitions=7).selectExpr(value_expr)
    actual = dict(collect_tuples(frequent_values(df, "value", 0.004, 0.0005, "n")))
    assert actual == pytest.approx({"hot": 100_000, "": 2000}, abs=0.0005 * 300_000)


def test_distinct_estimate_counts_empty_strings_and_ignores_nulls(spark):
    columns = [col("id") % 150_000, lit(""), lit(None).cast("string")]
    estimates = spark.range(300_000).agg(*map(distinct_estimate, columns)).first()
    assert list(estimates) == [pytest.approx(150_000, rel=0.03), 1, 0]


def test_cluster_centres_are_weighted_means(spark):
    points_df = create_df(
        spark, [(0.0, 3), (4.0, 1), (100.0, 1)], {"x": "double", "weight": "bigint"}
    )
    assert fit_cluster_centres(points_df, ["x"], "weight", 2) == [[1.0], [100.0]]
    with pytest.raises(RuntimeError, match="not settled"):
        fit_cluster_centres(points_df, ["x"], "weight", 2, max_steps=1)
