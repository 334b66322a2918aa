"""Small edge-case tables with nulls, ties, duplicates, boundary values and malformed text.

All rows are synthetic, and the malformed lines are intentional.
"""

from collections.abc import Mapping
from datetime import datetime
from itertools import product
from pathlib import Path

from tallyworks.sources import schemas
from tallyworks.sources.tables import TABLES
from tests.support import write_parquet

NAN, INF = float("nan"), float("inf")
INT_MAX = 2**31 - 1


def make_dispatch(call_number: int, unit_id: str = "E1", **overrides: object) -> dict:
    """Build a valid fire-call row and apply the given overrides."""
    return {
        "call_number": call_number,
        "unit_id": unit_id,
        "incident_number": call_number,
        "call_type": "Alarm",
        "call_date": "03/09/2018",
        "watch_date": "03/09/2018",
        "available_dt_tm": "03/09/2018 02:05:07 PM",
        "address": f"{call_number} Elm St",
        "zip_code": 94102,
        "num_alarms": 1,
        "neighborhood": "Docks",
        "geo_location": "(31.5, -141.25)",
        "row_id": f"{call_number}-{unit_id}",
        "delay": 2.5,
        **overrides,
    }


def update(update_id: int, day: int, call_number: int, **overrides: object) -> dict:
    """Build a dispatch update record dated the given day of January 2019."""
    metadata = {"update_id": update_id, "changed_at": datetime(2019, 1, day)}
    return {**metadata, **make_dispatch(call_number, **overrides)}


def make_fire_line(call_number: object = 1, **overrides: object) -> str:
    """Build a fire-call CSV line. Overrides are written verbatim, without quoting or escaping."""
    row = make_dispatch(
        call_number, **{"incident_number": 1, "geo_location": '"(1.5, 2)"', **overrides}
    )
    return ",".join(str(row.get(name, "")) for name in schemas.FIRE_CALL)


def _lines(file_name: str, *lines: str, first_id: int = 1) -> list[tuple]:
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, first_id)]


_BAD_DATES = [
    None,
    "",
    "2018-03-09",
    "3/9/2018",
    "02/29/2018",
    "13/01/2018",
    " 03/09/2018",
]
_TIMES = [
    "12/31/2017 11:30:00 PM",
    "01/01/2018 12:30:00 AM",
    "01/01/2018 01:30:01 am",
    "01/01/2018 06:00:00 AM",
    "01/01/2018 12:00:00 pM",
    "03/11/2018 02:30:00 AM",
    "07/20/1969 08:17:40 PM",
    "01/01/2018 00:30:00 AM",
    "01/01/2018 13:30:00 PM",
    "01/01/2018 01:30:60 PM",
    "02/30/2018 01:30:00 PM",
    None,
]
_DELAYS = [None, NAN, INF, -INF, -1.5, 0.0, 5.0, 5.25, 60.0, 754.5, 754.5]
_TEXTS = [
    None,
    "",
    "None",
    "docks",
    " Docks ",
    'a "b", c\\',
    "two\nlines",
    "007",
    "Ünï 🚒",
]
_LOCATIONS = [
    None,
    "unknown",
    "(0.0, 0.0)",
    "(91, 10)",
    "(1,2)",
    "(-90, 180)",
    "(0, 1.5)",
]

FIRE_CALLS = [
    *[make_dispatch(1, call_type="Medical Incident")] * 3,
    make_dispatch(
        1, "E2", call_type="medical incident", num_alarms=INT_MAX, als_unit=True
    ),
    make_dispatch(1, "e1", call_date="03/08/2018", num_alarms=INT_MAX, als_unit=False),
    make_dispatch(2, call_date="12/31/2018", zip_code=None, incident_number=1),
    make_dispatch(3, call_date="01/01/2018", zip_code=94103, num_alarms=None),
    make_dispatch(4, call_date="01/01/2018", address="3 Elm St", incident_number=2),
    make_dispatch(5, call_date="02/29/2016", call_type="Rescue"),
    make_dispatch(6, call_date="12/31/2015", call_type="Rescue"),
    make_dispatch(7, call_date="01/01/2019", call_type="Rescue"),
    make_dispatch(8, call_date="10/10/1582", watch_date="01/01/0001"),
    *(
        make_dispatch(100 + n, call_date=text, watch_date=text)
        for n, text in enumerate(_BAD_DATES)
    ),
    *(
        make_dispatch(
            200 + n,
            available_dt_tm=text,
            address="Pier 1",
            battalion="B1",
            delay=n + 0.5,
        )
        for n, text in enumerate(_TIMES)
    ),
    *(
        make_dispatch(
            300 + n // 3, f"U{n}", delay=delay, neighborhood="Hills" if n % 2 else None
        )
        for n, delay in enumerate(_DELAYS)
    ),
    *(
        make_dispatch(
            400 + n,
            call_type=text,
            neighborhood=text,
            address=text,
            city=text,
            box=text,
        )
        for n, text in enumerate(_TEXTS)
    ),
    *(make_dispatch(500 + n, geo_location=text) for n, text in enumerate(_LOCATIONS)),
]

FIRE_CALL_UPDATES = [
    update(1, 5, 1, call_type="Newest"),
    update(2, 4, 1, call_type="Older but delivered later"),
    *[update(3, 1, 2, delay=None)] * 2,
    update(4, 1, 2, neighborhood=None, delay=NAN),
    update(5, 1, 5, call_date="06/01/2020"),
    update(6, 1, 6, call_date=None),
    update(7, 1, 100),
    update(8, 1, 9_000_000_000),
]

_FIRE_HEADER = ",".join(schemas.FIRE_CALL)
FIRE_CALL_LINES = _lines(
    "calls.csv",
    _FIRE_HEADER,
    *[make_fire_line(1)] * 2,
    "",
    "   ",
    _FIRE_HEADER,
    "-- export resumed --",
    make_fire_line(
        "+2", address='"1 ""A"" St, rear\\"', box="007", als_unit="TRUE", delay="1e1"
    ),
    make_fire_line(3, call_type='""', neighborhood=" Docks ", delay=".5"),
    make_fire_line("#4"),
    make_fire_line("", zip_code="n/a"),
    make_fire_line(6, unit_id=""),
    make_fire_line(7, zip_code="94102-0417", als_unit="Y"),
    make_fire_line(8, num_alarms=INT_MAX + 1),
    make_fire_line(9, final_priority=" 3"),
    make_fire_line(10, delay="NaN"),
    make_fire_line(11, delay="3 min", call_date="yesterday"),
    make_fire_line(12, watch_date="02/30/2018"),
    make_fire_line(
        13, available_dt_tm="03/09/2018 14:05:07 PM", call_date="01/02/2003"
    ),
    make_fire_line(14) + ",surplus",
    make_fire_line(15)[:25],
)

_BOUNDARY_DELAYS = [
    None,
    -5,
    0,
    1,
    10,
    11,
    59,
    60,
    61,
    119,
    120,
    121,
    359,
    360,
    361,
    INT_MAX,
]
_FLIGHT_DATES = [
    None,
    "",
    "0101",
    "unknown",
    "010106300",
    "01012400",
    "13010630",
    "02310000",
]
_CODES = [None, "", "sea", "SEA", "DEN", "???"]

FLIGHTS = [
    *(("01010630", delay, 679, "SEA", "SFO") for delay in _BOUNDARY_DELAYS),
    *(("02281845", delay, 1846, "SFO", "ORD") for delay in _BOUNDARY_DELAYS),
    *((text, 130, 1001, "SFO", "ORD") for text in _FLIGHT_DATES),
    *(("02011200", 7, 1000, *route) for route in product(_CODES, _CODES)),
    *[(None, None, None, None, None)] * 2,
    *[("01010959", 4, 0, "SEA", "SFO")] * 2,
    *(("03270800", 15, -1, "JFK", code) for code in ("LAX", "ATL", "SEA", "DEN")),
    *(("01150800", delay, 900, "SEA", "LAX") for delay in (-1, 0, 0, 0, 0, 0, 0, 0)),
    ("03150800", 1, 900, "SEA", "ONLY MARCH"),
    ("04010800", None, 4983, "HNL", "JFK"),
    ("04010800", 3, 50, "ISLE A", "ISLE B"),
    ("04010800", 3, 50, "ISLE B", "ISLE A"),
]

_FLIGHT_HEADER = ",".join(schemas.FLIGHT)
FLIGHT_LINES = [
    *_lines(
        "day 1+2 (50%).csv",
        _FLIGHT_HEADER,
        *["01010630,5,679,SEA,SFO"] * 2,
        '"01010700","+11",679,"SEA",SFO,surplus',
        "01010800, 12 , 679,SEA,SFO",
        "01010900,12.5,far,SEA,SFO",
        "0101,121,1846,SFO,ORD",
        "02011200,NA,99999999999,JFK,LAX",
        "02011200,360,1001,JFK,ATL",
        "02011200,60",
        ",,,,",
        "",
        "  ",
        "-- export resumed --",
    ),
    *_lines("a=b.csv", "01010630,,679, SEA,sfo", first_id=100),
    *_lines("headers only.csv", _FLIGHT_HEADER, _FLIGHT_HEADER, first_id=200),
]

AIRPORTS = [
    *[("SEA", "Seatown", "WA", "USA")] * 2,
    ("SFO", "Baytown", "CA", "USA"),
    ("DEN", "Zed", "CO", "USA"),
    ("DEN", "Alpha", None, "USA"),
    ("ORD", None, None, None),
    ("jfk", "Lower", "NY", "USA"),
    (None, "Nowhere", "XX", "USA"),
    ("IDL", "Idle", "NY", "USA"),
]

AIRPORT_LINES = _lines(
    "airports.tsv",
    "\t".join(schemas.AIRPORT),
    *["SEA\tSeatown, North\tWA\tUSA"] * 2,
    '007\t"Québec ""Old"" Town"\t\tCanada\tsurplus',
    "\tNowhere",
    "iata",
    " ",
    "\t\t\t",
)

CANDY_COUNTS = [
    *[("CA", "Red", 5)] * 2,
    ("CA", "Blue", 10),
    ("ca", "Red", INT_MAX),
    ("ca", "Red", INT_MAX),
    ("NV", "Red", -1),
    ("NV", "Green", 1),
    ("WY", "Brown", None),
    ("TX", None, 3),
    (None, "Pink", 3),
]

CANDY_LINES = _lines(
    "forms.csv",
    ",".join(schemas.CANDY_FORM),
    *["CA,Red,5"] * 2,
    '"NV","Red","+7",surplus',
    "CO,Blue,1.5",
    "CO,Blue, 2",
    "ca,Red,3",
    ",Red,3",
    "TX",
    "",
)

BOOK_LINES = [
    *((1, line_no, f"Line {line_no} " + "x" * line_no) for line_no in range(50, 0, -2)),
    (2, 7, "Café café CAFÉ café l'eau well-known 42nd"),
    (2, 3, ""),
    (2, 8, "🚒" * 21),
    (2, 9, "🚒" * 20),
    (-3, 1, "\t line  "),
]

TEMPERATURE_SERIES = list(
    enumerate(
        [
            None,
            [],
            [None],
            [38, None],
            [1, None],
            [-9999, -1, 39, 39],
            [INT_MAX, INT_MAX],
        ]
    )
)

ROWS = {
    "fire_calls": FIRE_CALLS,
    "fire_call_updates": FIRE_CALL_UPDATES,
    "fire_call_lines": FIRE_CALL_LINES,
    "departure_delays": FLIGHTS,
    "flight_lines": FLIGHT_LINES,
    "airports": AIRPORTS,
    "airport_lines": AIRPORT_LINES,
    "candy_counts": CANDY_COUNTS,
    "candy_lines": CANDY_LINES,
    "book_lines": BOOK_LINES,
    "temperature_series": TEMPERATURE_SERIES,
}


def write(data_dir: Path, rows_by_table: Mapping[str, list]) -> str:
    """Write every table to Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(data_dir)
