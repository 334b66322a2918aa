"""Reports and jobs, organized by domain.

In each domain, ``queries`` runs the reports on the tables in a data directory, and ``duckdb_sql``
provides the reference SQL implementations that the tests compare them against.
"""
