"""Spark jobs and reports for fire calls, flight delays, candy polls, books and sensor series."""

__version__ = "0.1.0"
