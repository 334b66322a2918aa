"""DuckDB SQL versions of the flight reports, run against views named after the input tables."""

READABLE_DATE = """CASE WHEN length(flight_date) >= 8 THEN flight_date[1:2] || '/' ||
    flight_date[3:4] || ' ' || flight_date[5:6] || ':' || flight_date[7:8] END"""
BAND = """CASE WHEN delay > 360 THEN 'Very Long Delays'
    WHEN delay BETWEEN 121 AND 359 THEN 'Long Delays '
    WHEN delay BETWEEN 61 AND 119 THEN 'Short Delays'
    WHEN delay BETWEEN 1 AND 59 THEN 'Tolerable Delays' ELSE 'No Delays' END"""
LATE_MORNING = (
    "origin = 'SEA' AND destination = 'SFO' AND flight_date LIKE '01010%' AND delay > 0"
)
VALID_DATE = r"""regexp_full_match(flight_date,
    '(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])([01]\d|2[0-3])[0-5]\d')"""

LONG_DISTANCES = """
SELECT distance, origin, destination FROM departure_delays WHERE distance > 1000
ORDER BY distance DESC"""

SFO_ORD_DELAYS = f"""
SELECT {READABLE_DATE} AS date_fm, delay, origin, destination FROM departure_delays
WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120 ORDER BY delay DESC"""

DELAY_BANDS = f"""
SELECT delay, origin, destination, {BAND} AS flight_delays FROM departure_delays
ORDER BY origin NULLS FIRST, delay DESC NULLS LAST"""

BANDS_BY_MONTH = f"""
SELECT flight_date[1:2]::INT AS flight_month,
       CASE WHEN delay > 360 THEN 'very_long' WHEN delay > 120 THEN 'long'
            WHEN delay > 60 THEN 'short' WHEN delay > 0 THEN 'tolerable'
            WHEN delay <= 0 THEN 'none' ELSE 'unknown' END AS band,
       count(*) AS flights, flights / sum(flights) OVER (PARTITION BY flight_month) AS month_share
FROM departure_delays WHERE {VALID_DATE} GROUP BY 1, 2"""

DELAYS_BY_HOUR = f"""
SELECT flight_date[5:6]::INT AS flight_hour, count(*) AS flights,
       count(*) FILTER (delay <= 10) / flights AS on_time_share, avg(delay) AS avg_delay,
       count(*) FILTER (delay > 120) AS long_delays
FROM departure_delays WHERE {VALID_DATE} GROUP BY 1 ORDER BY 1"""

MONTH_DELAYS = """
SELECT destination, try_cast(regexp_extract(flight_date, '^[0-9]{2}') AS INT) AS flight_month, delay
FROM departure_delays WHERE origin = 'SEA'"""

# Round the mean to two decimal places (half away from zero) using integer arithmetic.
_MEAN = """try_cast(
    (sign(sum({0})) * ((200 * abs(sum({0})) + count({0})) // (2 * count({0}))))::BIGINT * 0.01
    AS DECIMAL(4, 2))"""

MONTH_PIVOT = f"""
SELECT destination, {_MEAN.format('jan')} AS jan_avg_delay, max(jan) AS jan_max_delay,
       {_MEAN.format('feb')} AS feb_avg_delay, max(feb) AS feb_max_delay
FROM (SELECT destination, CASE WHEN flight_date LIKE '01%' THEN delay END AS jan,
             CASE WHEN flight_date LIKE '02%' THEN delay END AS feb
      FROM departure_delays WHERE origin = 'SEA')
GROUP BY 1 ORDER BY destination NULLS FIRST"""

FLIGHTS_WITH_SUBSET = f"""
SELECT * FROM departure_delays UNION ALL SELECT * FROM departure_delays WHERE {LATE_MORNING}"""

ORIGIN_VIEWS = """
SELECT CASE origin WHEN 'SFO' THEN 'global' ELSE 'session' END AS view_scope,
       flight_date, delay, origin, destination
FROM departure_delays WHERE origin IN ('SFO', 'JFK')"""

ORIGIN_CITY = """
SELECT city, state, flight_date, delay, distance, destination
FROM departure_delays JOIN airports ON iata = origin"""

DESTINATION_CITY = """
SELECT f.*, city, state, iata IS NOT NULL AS listed
FROM departure_delays f LEFT JOIN airports ON iata = destination"""

UNLISTED_ORIGIN = """
SELECT * FROM departure_delays WHERE NOT EXISTS (SELECT 1 FROM airports WHERE iata = origin)"""

DEPARTURE_TOTALS = """
SELECT iata, city, state,
       (SELECT count(*) FROM departure_delays WHERE origin = iata) AS departures,
       (SELECT sum(delay) FROM departure_delays WHERE origin = iata)::BIGINT AS total_delay
FROM airports"""

CODE_RECONCILIATION = """
SELECT code, count(*) FILTER (flown) AS departures, count(*) FILTER (NOT flown) AS listings,
       CASE WHEN listings = 0 THEN 'flights_only' WHEN departures = 0 THEN 'list_only'
            ELSE 'both' END AS found_in
FROM (SELECT origin AS code, true AS flown FROM departure_delays
      UNION ALL SELECT iata, false FROM airports)
WHERE code IS NOT NULL GROUP BY code"""

AIRPORTS_WITH_LONG_DELAYS = """
SELECT * FROM airports WHERE iata IN (SELECT origin FROM departure_delays WHERE delay > 360)"""

STATE_PAIR_DELAYS = """
SELECT (SELECT min(state) FROM airports WHERE iata = origin) AS origin_state,
       (SELECT min(state) FROM airports WHERE iata = destination) AS destination_state,
       count(*) AS flights, sum(distance)::BIGINT AS miles, avg(delay) AS avg_delay
FROM departure_delays GROUP BY 1, 2"""

QUALITY_REPORT = f"""
SELECT rule_name, bad_rows, total_rows FROM (
    SELECT count(*) AS total_rows,
           count(*) FILTER (({VALID_DATE}) IS NOT true) AS bad_date,
           count(*) - count(delay) AS no_delay,
           count(*) FILTER ((distance > 0) IS NOT true) AS bad_distance,
           count(*) FILTER ((origin IN (SELECT iata FROM airports)) IS NOT true) AS unknown_origin,
           count(*) FILTER ((destination IN (SELECT iata FROM airports)) IS NOT true)
               AS unknown_destination,
           count(*) FILTER (origin = destination) AS same_airport,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departure_delays)) AS repeated
    FROM departure_delays)
UNPIVOT (bad_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))"""

WATCHLIST = """
SELECT w.origin, w.destination, count(f.origin) AS flights, avg(delay) AS avg_delay,
       max(delay) AS max_delay
FROM (VALUES ('SEA', 'SFO'), ('SFO', 'ORD'), ('JFK', 'LAX'), ('HNL', 'JFK'), ('JFK', 'AAA'))
    w(origin, destination)
LEFT JOIN departure_delays f ON f.origin = w.origin AND f.destination = w.destination
GROUP BY 1, 2"""

ON_TIME_SCORECARD = """
SELECT origin, destination, count(*) AS flights, count(*) FILTER (delay <= 10) AS on_time,
       on_time / flights AS on_time_share, avg(delay) AS avg_delay, max(delay) AS max_delay
FROM departure_delays WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2"""

WORST_BY_ORIGIN = """
SELECT origin, destination,
       (SELECT min(city) FROM airports WHERE iata = destination) AS destination_city, total_delays,
       dense_rank() OVER (PARTITION BY origin ORDER BY total_delays DESC)::INT AS delay_rank
FROM (SELECT origin, destination, sum(delay)::BIGINT AS total_delays FROM departure_delays
      WHERE origin IS NOT NULL AND destination IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2)
QUALIFY delay_rank <= 3"""

FEWEST_LEGS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT origin, destination FROM departure_delays WHERE destination IS NOT NULL),
trips(start_code, airport, legs, via) USING KEY (start_code, airport) AS (
    SELECT code, code, 0, NULL::VARCHAR FROM unnest(['SEA', 'SFO', 'JFK']) starts(code)
    UNION ALL
    SELECT t.start_code, destination, min(t.legs) + 1, min(origin)
    FROM trips t JOIN links ON origin = t.airport
    WHERE NOT EXISTS (SELECT 1 FROM recurring.trips known
                      WHERE known.start_code = t.start_code AND known.airport = destination)
    GROUP BY 1, 2)
SELECT * FROM trips WHERE legs > 0"""

CUBED_IDS = """
SELECT id, CASE WHEN id <= 2097151 THEN id * id * id END AS id_cubed
FROM (SELECT row_number() OVER () AS id FROM departure_delays)"""

ORIGIN_COMPARISON = """
SELECT destination,
       count(*) FILTER (origin = 'SFO') AS sfo_flights,
       avg(delay) FILTER (origin = 'SFO') AS sfo_avg_delay,
       count(*) FILTER (origin = 'JFK') AS jfk_flights,
       avg(delay) FILTER (origin = 'JFK') AS jfk_avg_delay
FROM departure_delays WHERE origin IN ('SFO', 'JFK') GROUP BY destination"""

_NORMALIZED_CODE = """translate(trim({}, ' '),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

CLEANSED_FLIGHTS = f"""
WITH codes AS (SELECT {_NORMALIZED_CODE.format('iata')} AS code FROM airports WHERE code <> '')
SELECT *, CASE
    WHEN scheduled_at IS NULL THEN 'bad_date'
    WHEN NOT EXISTS (FROM codes WHERE code = origin) THEN 'unknown_origin'
    WHEN NOT EXISTS (FROM codes WHERE code = destination) THEN 'unknown_destination'
    WHEN origin = destination THEN 'same_airport'
    WHEN coalesce(distance, 0) <= 0 THEN 'bad_distance' END AS reject_reason
FROM (
    SELECT flight_date,
           CASE WHEN regexp_full_match(flight_date, '[0-9]{{3,4}}([01][0-9]|2[0-3])[0-5][0-9]')
                THEN try_strptime('2018' || lpad(flight_date, 8, '0'), '%Y%m%d%H%M')
           END AS scheduled_at,
           delay, distance, {_NORMALIZED_CODE.format('origin')} AS origin,
           {_NORMALIZED_CODE.format('destination')} AS destination
    FROM departure_delays)"""
