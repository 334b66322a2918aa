"""Jobs and reports for flight departures, delays and airport reference data."""
