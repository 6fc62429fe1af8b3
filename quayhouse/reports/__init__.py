"""Business reports. Reports on stored tables accept a data directory or a warehouse location.

A `.sql` file next to a report contains the equivalent DuckDB query, and the tests compare the two results.
"""
