"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A data directory contains the tables listed in ``cartcast.sources.tables.CATALOG``. Queries that write
output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The queries are configured for the October 2019 reporting month. For other dates or settings, call the
underlying operators and jobs directly.

A module's ``_sql`` counterpart defines equivalent DuckDB queries, which the tests use as a reference.
"""

from datetime import date, datetime

MID_MONTH = datetime(2019, 10, 16)
MONTH_END = datetime(2019, 11, 1)
FEED_END = datetime(2019, 11, 4)
RETRAINING_DAYS = (date(2019, 10, 11), date(2019, 10, 18), date(2019, 10, 25))
