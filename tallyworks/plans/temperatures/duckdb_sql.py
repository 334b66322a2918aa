"""DuckDB SQL for the temperature reports. Expects views named after the data directory's tables."""

SERIES_FIGURES = """
SELECT series_id, list_transform(celsius, lambda t: t::BIGINT * 9 // 5 + 31) AS fahrenheit,
       list_filter(celsius, lambda t: t > 38) AS high,
       CASE WHEN list_contains(celsius, 38) THEN true
            WHEN list_count(celsius) = len(celsius) THEN false END AS has_38,
       CASE WHEN list_count(celsius) = len(celsius)
            THEN coalesce(list_sum(celsius), 0) END::BIGINT AS total,
       total // nullif(len(celsius), 0) AS avg_celsius, avg_celsius * 9 // 5 + 32 AS avg_fahrenheit
FROM temperature_series"""

HISTOGRAM = """
SELECT degrees_c, degrees_c::BIGINT * 9 // 5 + 32 AS degrees_f, count(*) AS readings,
       count(DISTINCT series_id) AS series_count
FROM (SELECT series_id, unnest(celsius) AS degrees_c FROM temperature_series)
WHERE degrees_c IS NOT NULL GROUP BY degrees_c"""

HOT_RUNS = """
WITH hot AS (
    SELECT series_id, t, place - row_number() OVER (PARTITION BY series_id ORDER BY place) AS run
    FROM (SELECT series_id, unnest(celsius) AS t, generate_subscripts(celsius, 1) AS place
          FROM temperature_series)
    WHERE t > 38 AND t <> 2147483647)
SELECT series_id, max(peak) AS peak_celsius, max(readings)::INT AS longest_run
FROM (SELECT series_id, max(t) AS peak, count(*) AS readings FROM hot GROUP BY series_id, run)
GROUP BY 1"""
