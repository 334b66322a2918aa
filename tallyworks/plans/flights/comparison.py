"""Compare two origin airports using a plain SQL script of the kind an analyst would submit."""

from pyspark.sql import DataFrame

from tallyworks.sources.scripts import run_script
from tallyworks.sources.views import drop_view, register_view
from tallyworks.sources.warehouse import Warehouse

COMPARISON_TABLE = "origin_comparison"
_INPUT_VIEW = "compared_flights"

# An explicit LOCATION lets the table be recreated over files left by an interrupted run.
SCRIPT = f"""
CREATE OR REPLACE GLOBAL TEMPORARY VIEW sfo_departures AS
SELECT destination, delay FROM {_INPUT_VIEW} WHERE origin = 'SFO';

CREATE OR REPLACE TEMPORARY VIEW jfk_departures AS
SELECT destination, delay FROM {_INPUT_VIEW} WHERE origin = 'JFK';

CREATE TABLE IF NOT EXISTS {COMPARISON_TABLE} (
    destination STRING,
    sfo_flights BIGINT, sfo_avg_delay DOUBLE,
    jfk_flights BIGINT, jfk_avg_delay DOUBLE
) USING parquet LOCATION '{COMPARISON_TABLE}';

INSERT OVERWRITE {COMPARISON_TABLE}
SELECT destination,
       count_if(from_sfo), avg(delay) FILTER (WHERE from_sfo),
       count_if(NOT from_sfo), avg(delay) FILTER (WHERE NOT from_sfo)
FROM (SELECT *, true AS from_sfo FROM global_temp.sfo_departures
      UNION ALL
      SELECT *, false FROM jfk_departures)
GROUP BY destination;

DROP VIEW IF EXISTS global_temp.sfo_departures;
DROP VIEW IF EXISTS jfk_departures;

SELECT * FROM {COMPARISON_TABLE};
"""


def compare_origins(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save and return a table comparing SFO and JFK flight counts and mean delays per destination."""
    with warehouse.as_current():
        register_view(flights, _INPUT_VIEW)
        try:
            return run_script(warehouse.spark, SCRIPT)
        finally:
            drop_view(warehouse.spark, _INPUT_VIEW)
