"""Stream deduplication across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use update mode.

    ``dropDuplicates`` would send every copy of a row to one task, whereas an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp, which
    Spark logs and replays, so a row is new if its first and last batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(_batch) = max(_batch) AS _new"))
        .where("_new")
        .drop("_new")
    )
