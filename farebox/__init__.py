"""farebox: a Spark-native toolkit for a monthly trip-record data lake.

Monthly trip files are landed under ``year=YYYY/month=MM/`` folders, read under
their own (drifting) column types, conformed to one schema, checked against
seven data-quality rules, stored in a table partitioned by pickup year and
month, and reported on.  Every operator takes and returns Spark DataFrames so
that the work is planned by Catalyst and runs on the executors.
"""

from farebox.schema import CLEAN_COLUMNS, TABLE_SCHEMA, TRIP_COLUMNS, Period

__all__ = ["CLEAN_COLUMNS", "TABLE_SCHEMA", "TRIP_COLUMNS", "Period"]
