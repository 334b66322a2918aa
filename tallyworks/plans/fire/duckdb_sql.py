"""The fire-call reports in DuckDB SQL, over views named after the tables of a data folder."""

from tallyworks.sources.schemas import FIRE_CALL

_COLUMNS = ", ".join(FIRE_CALL)
_REPLACED_COLUMNS = ("call_date", "watch_date", "available_dt_tm", "delay")
_PASSTHROUGH_COLUMNS = [name for name in FIRE_CALL if name not in _REPLACED_COLUMNS]

# SQL templates for strict date and timestamp parsing.
PARSE_DATE = r"""CASE WHEN regexp_full_match({0}, '\d\d/\d\d/\d{{4}}') AND {0}[7:10] <> '0000'
    THEN try_strptime({0}, '%m/%d/%Y') END"""
PARSE_TIMESTAMP = r"""CASE
    WHEN regexp_full_match({0}, '\d\d/\d\d/\d{{4}} (0[1-9]|1[0-2])(:[0-5]\d){{2}} (?i:[ap]m)')
    AND {0}[7:10] <> '0000' THEN try_strptime(upper({0}), '%m/%d/%Y %I:%M:%S %p') END"""

_CALLS_WITH_DATE = (
    f"(SELECT *, ({PARSE_DATE.format('call_date')})::DATE AS day FROM fire_calls)"
)
_CALLS_2018 = f"(SELECT * FROM {_CALLS_WITH_DATE} WHERE year(day) = 2018)"

NON_MEDICAL_CALLS = """
SELECT incident_number, available_dt_tm, call_type FROM fire_calls
WHERE call_type <> 'Medical Incident'"""

SLOW_RESPONSES = """
SELECT call_number, unit_id, delay AS response_delayed_in_mins FROM fire_calls
WHERE isfinite(delay) AND delay > 5"""

CALL_TYPES = f"""
SELECT call_type, coalesce(bool_or(year(day) = 2018), false) AS in_2018,
       count(*) OVER () AS type_count
FROM {_CALLS_WITH_DATE} WHERE call_type IS NOT NULL GROUP BY call_type"""

YEARS_COVERED = f"""
SELECT DISTINCT year(day)::INT AS incident_year FROM {_CALLS_WITH_DATE} ORDER BY 1 NULLS FIRST"""

TOP_CALL_TYPES = """
SELECT call_type, count(*) AS calls FROM fire_calls WHERE call_type IS NOT NULL
GROUP BY ALL ORDER BY calls DESC, call_type LIMIT 10"""

TOP_TYPE_ZIP_PAIRS = """
SELECT call_type, zip_code, count(*) AS calls FROM fire_calls WHERE call_type IS NOT NULL
GROUP BY ALL ORDER BY calls DESC, call_type, zip_code NULLS LAST LIMIT 10"""

ZIP_NEIGHBORHOODS = """
SELECT DISTINCT neighborhood, zip_code FROM fire_calls WHERE zip_code IN (94102, 94103)"""

RESPONSE_STATS = """
SELECT sum(num_alarms)::BIGINT AS alarms_sum,
       avg(delay) FILTER (isfinite(delay)) AS avg_delay,
       min(delay) FILTER (isfinite(delay)) AS min_delay,
       max(delay) FILTER (isfinite(delay)) AS max_delay
FROM fire_calls"""

CALLS_BY_MONTH = f"""
SELECT month(day)::INT AS call_month, count(*) AS calls FROM {_CALLS_2018}
GROUP BY ALL ORDER BY calls DESC, call_month"""

CALLS_BY_WEEK = f"""
SELECT week(day)::INT AS call_week, count(*) AS calls FROM {_CALLS_2018}
GROUP BY ALL ORDER BY calls DESC, call_week"""

TOP_NEIGHBORHOODS = f"""
SELECT neighborhood, count(*) AS calls FROM {_CALLS_2018}
GROUP BY ALL ORDER BY calls DESC, neighborhood NULLS LAST LIMIT 10"""

WORST_RESPONSE = f"""
SELECT neighborhood, delay AS response_delayed_in_mins FROM {_CALLS_2018} WHERE isfinite(delay)
ORDER BY delay DESC, neighborhood NULLS LAST LIMIT 1"""

CALL_ROLLUP = f"""
SELECT call_number, count(DISTINCT unit_id) AS units, min(day) AS call_day,
       max(num_alarms) AS alarms,
       first(unit_id ORDER BY delay, unit_id) FILTER (isfinite(delay) AND delay >= 0) AS first_unit,
       min(delay) FILTER (isfinite(delay) AND delay >= 0) AS first_delay,
       max({PARSE_TIMESTAMP.format('available_dt_tm')}) AS last_free
FROM {_CALLS_WITH_DATE} GROUP BY call_number"""

NEIGHBORHOOD_SCORECARD = f"""
WITH groups AS (
    SELECT year(day)::INT AS incident_year, neighborhood, count(*) AS dispatches,
           avg(delay) AS avg_delay, list(delay ORDER BY delay) AS delays,
           avg((delay > 5)::INT) AS slow_share
    FROM (SELECT DISTINCT * FROM {_CALLS_WITH_DATE})
    WHERE day IS NOT NULL AND isfinite(delay) AND delay >= 0 GROUP BY 1, 2)
SELECT incident_year, neighborhood, dispatches, avg_delay,
       delays[(dispatches + 1) // 2] AS median_delay,
       delays[(9 * dispatches + 9) // 10] AS p90_delay, slow_share,
       dense_rank() OVER (PARTITION BY incident_year ORDER BY p90_delay DESC)::INT AS p90_rank
FROM groups"""

TOP_TYPES_BY_NEIGHBORHOOD = f"""
SELECT neighborhood, call_type, count(DISTINCT call_number) AS calls,
       dense_rank() OVER (PARTITION BY neighborhood ORDER BY calls DESC)::INT AS type_rank
FROM {_CALLS_2018} WHERE call_type IS NOT NULL GROUP BY 1, 2 QUALIFY type_rank <= 3"""

TYPE_YEAR_TREND = f"""
WITH counts AS (
    SELECT call_type, year(day)::INT AS incident_year, count(*) AS dispatches
    FROM (SELECT DISTINCT * FROM {_CALLS_WITH_DATE})
    WHERE day IS NOT NULL AND call_type IS NOT NULL GROUP BY 1, 2)
SELECT c.*, c.dispatches / sum(c.dispatches) OVER (PARTITION BY c.incident_year) AS year_share,
       CASE WHEN c.incident_year > min(c.incident_year) OVER ()
            THEN c.dispatches - coalesce(p.dispatches, 0) END AS yearly_change
FROM counts c
LEFT JOIN counts p ON p.call_type = c.call_type AND p.incident_year = c.incident_year - 1"""

DAILY_SERIES = f"""
WITH counts AS (
    SELECT day AS call_day, count(DISTINCT call_number) AS calls FROM {_CALLS_WITH_DATE} GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(call_day), max(call_day), INTERVAL 1 DAY))::DATE AS call_day
    FROM counts)
SELECT call_day, coalesce(calls, 0) AS calls,
       avg(coalesce(calls, 0)) OVER (ORDER BY call_day ROWS 6 PRECEDING) AS avg_7_days
FROM calendar LEFT JOIN counts USING (call_day) ORDER BY call_day"""

LINKED_CALLS = """
WITH RECURSIVE hubs AS (
    SELECT call_number, to_json([incident_number])::VARCHAR AS hub FROM fire_calls
    UNION SELECT call_number, to_json([address, call_date])::VARCHAR FROM fire_calls
    WHERE address <> '' AND call_date <> ''),
reach AS (
    SELECT call_number, call_number AS other FROM hubs
    UNION SELECT reach.call_number, b.call_number
    FROM reach JOIN hubs a ON a.call_number = reach.other JOIN hubs b ON b.hub = a.hub)
SELECT call_number, min(other) AS group_id, count(DISTINCT other) AS group_calls
FROM reach GROUP BY 1"""

TYPED_CALLS = f"""
SELECT {', '.join(_PASSTHROUGH_COLUMNS)}, delay AS response_delayed_in_mins,
       {PARSE_DATE.format('call_date')} AS incident_date, {PARSE_DATE.format('watch_date')} AS on_watch_date,
       {PARSE_TIMESTAMP.format('available_dt_tm')} AS available_dt_ts
FROM fire_calls"""

_TIMESTAMP_COLUMNS = ("incident_date", "on_watch_date", "available_dt_ts")
_FORMATTED_TIMESTAMPS = ", ".join(
    f"strftime({name}, '%Y-%m-%dT%H:%M:%S.000') AS {name}"
    for name in _TIMESTAMP_COLUMNS
)
_BIGINT_CASTS = ", ".join(
    f"{name}::BIGINT AS {name}" for name in FIRE_CALL if FIRE_CALL[name] == "int"
)
_TYPED_COLUMNS = [
    *_PASSTHROUGH_COLUMNS,
    "response_delayed_in_mins",
    *_TIMESTAMP_COLUMNS,
]

TYPED_CALLS_AS_JSON = f"""
SELECT {', '.join(sorted(_TYPED_COLUMNS))} FROM (
    SELECT * REPLACE ({_FORMATTED_TIMESTAMPS}, {_BIGINT_CASTS},
        CASE WHEN isfinite(response_delayed_in_mins)
             THEN response_delayed_in_mins::VARCHAR::DOUBLE END AS response_delayed_in_mins)
    FROM ({TYPED_CALLS}))"""

_LATEST_UPDATES = """(
    SELECT * FROM fire_call_updates QUALIFY row_number() OVER (
        PARTITION BY call_number, unit_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

CORRECTED_CALLS = f"""
SELECT {_COLUMNS}, update_id FROM {_LATEST_UPDATES}
UNION ALL
SELECT DISTINCT {_COLUMNS}, NULL
FROM fire_calls ANTI JOIN {_LATEST_UPDATES} USING (call_number, unit_id)"""

_YEAR = f"year({PARSE_DATE.format('call_date')})::INT"

YEAR_REFRESH = f"""
SELECT incident_year, sum(was)::BIGINT AS rows_before, sum(stays)::BIGINT AS rows_after,
       bool_or(was <> stays) AS rewritten
FROM (
    SELECT {_YEAR} AS incident_year, 1 AS was, (update_id IS NULL)::INT AS stays
    FROM (SELECT DISTINCT * FROM fire_calls)
    LEFT JOIN (SELECT call_number, unit_id, update_id FROM {_LATEST_UPDATES}) USING (call_number, unit_id)
    UNION ALL SELECT {_YEAR}, 0, 1 FROM {_LATEST_UPDATES})
GROUP BY 1"""

_AUDITS = (
    f"""SELECT '{name}' AS column_name, count(*) FILTER (s.{name} <> w.{name}) AS changed,
        count(*) FILTER (s.{name} IS NOT NULL AND w.{name} IS NULL) AS cleared,
        count(*) FILTER (s.{name} IS NULL AND w.{name} IS NOT NULL) AS filled
    FROM stored s JOIN winners w USING (call_number, unit_id)"""
    for name in FIRE_CALL
)

CORRECTION_AUDIT = f"""
WITH stored AS (SELECT DISTINCT * FROM fire_calls), winners AS {_LATEST_UPDATES}
SELECT * FROM ({' UNION ALL '.join(_AUDITS)}) WHERE changed + cleared + filled > 0"""

_NUMBER_PATTERN = r"([+-]?(?:\d+\.?\d*|\.\d+))"
_LOCATION_PATTERN = rf"'^\({_NUMBER_PATTERN}, {_NUMBER_PATTERN}\)$'"

QUALITY_REPORT = f"""
WITH calls AS (
    SELECT *, response_delayed_in_mins AS delay,
           abs(try_cast(regexp_extract(geo_location, {_LOCATION_PATTERN}, 1) AS DOUBLE)) AS lat,
           abs(try_cast(regexp_extract(geo_location, {_LOCATION_PATTERN}, 2) AS DOUBLE)) AS lon
    FROM ({TYPED_CALLS}))
SELECT rule_name, bad_rows, total_rows FROM (
    SELECT count(*) AS total_rows,
           count(*) - count(incident_date) AS bad_call_date,
           count(*) - count(available_dt_ts) AS bad_available_time,
           count(*) FILTER (available_dt_ts < incident_date) AS free_before_call,
           count(*) FILTER ((isfinite(delay) AND delay >= 0) IS NOT true) AS bad_delay,
           count(*) FILTER (coalesce(trim(call_type, ' '), '') = '') AS no_call_type,
           count(*) FILTER ((lat <= 90 AND lon <= 180 AND lat + lon > 0) IS NOT true)
               AS bad_location,
           count(*) - count(DISTINCT (call_number, unit_id)) AS repeated
    FROM calls)
UNPIVOT (bad_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))"""

SPELLING_VARIANTS = """
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' '))
                             ORDER BY count(*) DESC, spelling) AS usual,
       count(*) AS dispatches
FROM fire_calls
UNPIVOT (spelling FOR column_name IN (call_type, city, battalion, unit_type, neighborhood))
GROUP BY 1, 2 QUALIFY spelling <> usual"""

# SQL templates that check whether a field can be parsed as each type.
TYPE_CHECKS = {
    "int": r"regexp_full_match({0}, '[+-]?\d+') AND try_cast({0} AS INT) IS NOT NULL",
    "bigint": r"regexp_full_match({0}, '[+-]?\d+') AND try_cast({0} AS BIGINT) IS NOT NULL",
    "float": r"regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')",
    "boolean": "lower({0}) IN ('true', 'false')",
}
# SQL template that splits line_text on the given delimiter and unquotes the fields.
CELLS = """list_transform(
    regexp_extract_all(line_text || '{0}', '("(?:[^"]|"")*"|[^{0}]*){0}', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""

_CELL = {name: f"cells[{position}]" for position, name in enumerate(FIRE_CALL, 1)}
_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_VALIDATION_RULES = [
    *(
        (f"{_CELL[name]} IS NULL", "missing_key", name)
        for name in ("call_number", "unit_id")
    ),
    *(
        (
            f"{_CELL[name]} <> '' AND NOT ({TYPE_CHECKS[data_type].format(_CELL[name])})",
            "bad_type",
            name,
        )
        for name, data_type in FIRE_CALL.items()
        if data_type != "string"
    ),
    *(
        (
            f"{_CELL[name]} IS NOT NULL AND {template.format(_CELL[name])} IS NULL",
            "bad_date",
            name,
        )
        for name, template in (
            ("call_date", PARSE_DATE),
            ("watch_date", PARSE_DATE),
            ("available_dt_tm", PARSE_TIMESTAMP),
        )
    ),
]

QUARANTINED_LINES = f"""
SELECT line_id, file_name, fault[1] AS reason, fault[2] AS bad_column FROM (
    SELECT line_id, file_name, {CELLS.format(',')} AS cells, CASE
        WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{27}}') THEN ['bad_shape', NULL]
        {' '.join(f"WHEN {condition} THEN ['{reason}', '{name}']" for condition, reason, name in _VALIDATION_RULES)}
        END AS fault
    FROM fire_call_lines
    WHERE trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'call_number,'))
WHERE fault IS NOT NULL"""

DISPATCH_HISTORY = f"""
SELECT {_COLUMNS}, (row_number() OVER in_time)::INT AS version_no, update_id,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM (
    SELECT * FROM fire_call_updates QUALIFY 1 = row_number() OVER (
        PARTITION BY call_number, unit_id, changed_at ORDER BY update_id DESC)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM fire_calls)
WINDOW in_time AS (PARTITION BY call_number, unit_id ORDER BY changed_at NULLS FIRST)"""

NEIGHBORHOOD_BACKFILL = r"""
WITH dispatches AS (
    SELECT DISTINCT call_number, unit_id, neighborhood, geo_location FROM fire_calls
), located AS (
    SELECT *, try_cast(string_split(geo_location[2:-2], ', ') AS DOUBLE[]) AS point FROM dispatches
    WHERE regexp_full_match(geo_location, '\(-?\d+(\.\d+)?, -?\d+(\.\d+)?\)')
      AND abs(point[1]) <= 90 AND abs(point[2]) <= 180 AND point <> [0, 0]
), known AS (
    SELECT geo_location AS place, point[1] AS north, point[2] AS east, neighborhood AS usual
    FROM located WHERE neighborhood IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, usual) = 1
), pairs AS (
    SELECT geo_location, place, usual,
           sqrt((point[1] - north) ** 2 + (point[2] - east) ** 2) AS distance
    FROM (SELECT DISTINCT geo_location, point FROM located WHERE neighborhood IS NULL), known
), nearest AS (
    FROM pairs JOIN (SELECT geo_location, min(distance) AS least FROM pairs GROUP BY 1)
    USING (geo_location) WHERE distance <= least + 1e-10
    QUALIFY row_number() OVER (PARTITION BY geo_location ORDER BY place) = 1
)
SELECT call_number, unit_id, usual AS neighborhood, place AS source_location,
       distance AS distance_degrees
FROM dispatches LEFT JOIN nearest USING (geo_location) WHERE dispatches.neighborhood IS NULL"""
