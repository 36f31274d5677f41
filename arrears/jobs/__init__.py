"""Runnable jobs. Each takes a SparkSession and a ``source`` location and returns a DataFrame.

``source`` is a directory of input tables, in which the seven feeds may be CSV files. Jobs that only
report on the warehouse also accept the path of a loaded store or the JDBC URL of a copy, and then
skip all cleaning. Jobs that write take ``target``, the path of their store, which defaults to a new
store in the cluster's shared directory. Jobs that need both an input table and the warehouse read
the latter from ``warehouse``, falling back to the feeds in ``source``.

Each module has a matching ``<module>_sql`` with DuckDB reference queries for the tests.
"""

from __future__ import annotations

import os
from datetime import date

AS_OF_YEAR_ENV_VAR = "ARREARS_AS_OF_YEAR"


def resolve_reporting_year(as_of_year: int | None) -> int:
    """Return ``as_of_year``, falling back to ``AS_OF_YEAR_ENV_VAR`` and then the current year."""
    if as_of_year is not None:
        return as_of_year
    return int(os.environ.get(AS_OF_YEAR_ENV_VAR) or date.today().year)
