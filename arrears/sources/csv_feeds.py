"""Read UTF-8 CSV feeds, matching columns by header name and numbering records in file order.

A feed may be split across any number of files, each with its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from arrears import model
from arrears.functions.values import parse_as
from arrears.sources.csv_records import POSITION_COLUMNS, read_records
from arrears.sources.scratch import materialize

# Spark CSV writer options that produce the format this module reads.
CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
MALFORMED = "malformed_record"


def read_feed(
    spark: SparkSession, path: str, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Read the given CSV columns as strings, with a 1-based record number in ``line_no``.

    Empty fields are null, as are columns missing from a header unless they are ``required``. A
    record with invalid quoting or a different field count than its header raises an error.
    """
    well_formed = "assert_true(NOT malformed, 'malformed record ' || line_no) IS NULL"
    records = read_records(spark, path, columns, required).where(well_formed)
    return materialize(records.select("line_no", *columns))


def default_name_pattern(feed: str) -> str:
    """Return a glob for a feed's ``NAME`` directory, ``NAME.csv`` file or numbered CSV file."""
    return f"{{{feed},{feed}.csv,{list(model.FEED_SCHEMAS).index(feed) + 1:03d}.csv}}"


def read_typed_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read all records of one of the seven feeds, cast to its schema, with an ``outcome`` column.

    The outcome is 'malformed', 'bad_value' if a cast fails, or 'landed' otherwise. Values that fail
    to cast are null, as are all values of a malformed record. Rejected records keep their raw text
    in ``record``, and ``faults`` lists the ``column_name`` and ``text`` of each error.
    """
    schema = model.FEED_SCHEMAS[feed]
    [table] = (
        table for table, source in model.STAGING_TABLE_FEEDS.items() if source == feed
    )
    casts = (
        parse_as(col(name), data_type).alias(name) for name, data_type in schema.items()
    )

    def build_error(condition: str, column: str, text_sql: str) -> str:
        return f"if({condition}, struct('{column}' AS column_name, {text_sql} AS text), NULL)"

    error_exprs = [
        build_error("malformed", MALFORMED, "record"),
        *(
            build_error(f"{name} IS NOT NULL AND typed.{name} IS NULL", name, name)
            for name in schema
        ),
    ]
    outcome = "CASE WHEN malformed THEN 'malformed' WHEN faulty THEN 'bad_value' ELSE 'landed' END"

    def cast_and_materialize(records: DataFrame) -> DataFrame:
        typed_records = (
            records.withColumn("typed", struct(*casts))
            .withColumn(
                "faulty", expr(f"coalesce({', '.join(error_exprs)}) IS NOT NULL")
            )
            .selectExpr(
                *POSITION_COLUMNS,
                "typed.*",
                f"{outcome} AS outcome",
                "if(faulty, record, NULL) AS record",
                f"if(faulty, array_compact(array({', '.join(error_exprs)})), NULL) AS faults",
            )
        )
        return materialize(typed_records, compact=True)

    return read_records(spark, path, list(schema), table.required, cast_and_materialize)
