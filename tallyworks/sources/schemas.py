"""Input dataset schemas, mapping column names to Spark SQL types in file order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# One row per unit dispatched to an emergency call.
FIRE_CALL: Columns = {
    "call_number": "bigint",
    "unit_id": "string",
    "incident_number": "bigint",
    "call_type": "string",
    "call_date": "string",
    "watch_date": "string",
    "call_final_disposition": "string",
    "available_dt_tm": "string",
    "address": "string",
    "city": "string",
    "zip_code": "int",
    "battalion": "string",
    "station_area": "string",
    "box": "string",
    "original_priority": "string",
    "priority": "string",
    "final_priority": "int",
    "als_unit": "boolean",
    "call_type_group": "string",
    "num_alarms": "int",
    "unit_type": "string",
    "unit_sequence_in_call_dispatch": "int",
    "fire_prevention_district": "string",
    "supervisor_district": "string",
    "neighborhood": "string",
    "geo_location": "string",
    "row_id": "string",
    "delay": "float",
}
FIRE_CALL_UPDATE: Columns = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    **FIRE_CALL,
}

FLIGHT: Columns = {
    "flight_date": "string",
    "delay": "int",
    "distance": "int",
    "origin": "string",
    "destination": "string",
}
AIRPORT: Columns = {
    "iata": "string",
    "city": "string",
    "state": "string",
    "country": "string",
}
CANDY_FORM: Columns = {"state": "string", "color": "string", "candy_count": "int"}
BOOK_LINE: Columns = {"book_id": "bigint", "line_no": "int", "line_text": "string"}
TEMPERATURE_SERIES: Columns = {"series_id": "bigint", "celsius": "array<int>"}

# Unparsed lines from delimited files.
RAW_LINE: Columns = {"line_id": "bigint", "file_name": "string", "line_text": "string"}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a Spark DDL schema string."""
    return ", ".join(
        f"{quote_name(name)} {data_type}" for name, data_type in columns.items()
    )


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
