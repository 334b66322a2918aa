"""Predict departure delays with logistic regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.functions import departures
from tallyworks.operators.models import fit_logistic_regression

# Delays accumulate over the day, are seasonal and vary by airport. Adding destination and
# distance as features does not improve predictions on held-out flights.
_FEATURES = ("month", "hour", "origin")


def predict_delays(flights: DataFrame, last_training_day: int = 24) -> DataFrame:
    """Train on each month through ``last_training_day`` and predict delay probabilities for the rest.

    Flights with an invalid date or a null delay are excluded.
    """
    date, delay = col("flight_date"), col("delay")
    labeled_flights = flights.filter(
        departures.is_valid_flight_date(date) & delay.isNotNull()
    ).withColumns(
        {
            "month": departures.flight_month(date),
            "hour": departures.flight_hour(date),
            "is_delayed": ~departures.is_on_time(delay),
        }
    )
    is_training = departures.flight_day(date) <= last_training_day
    model = fit_logistic_regression(
        labeled_flights.filter(is_training), _FEATURES, "is_delayed"
    )
    return model.score(labeled_flights.filter(~is_training), "probability").select(
        "flight_date", "origin", "destination", "distance", "is_delayed", "probability"
    )
