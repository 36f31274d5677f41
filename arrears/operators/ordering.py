"""Sorting, pagination and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arrears.functions.text import fold
from arrears.operators.measures import position
from arrears.operators.sizing import coalesce_scan
from arrears.operators.slices import SortOrder, with_window_measures
from arrears.operators.windows import assign_surrogate_keys

MAX_TOP_K = 10_000


def sort_rows(
    df: DataFrame, column: str, descending: bool = False, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``column``, ignoring case and accents in strings, then by ``tiebreak`` ascending."""
    sort_key = fold(column) if dict(df.dtypes)[column] == "string" else col(column)
    return df.orderBy(sort_key.desc() if descending else sort_key, *tiebreak)


def paginate(
    df: DataFrame, order_by: SortOrder, offset: int = 0, limit: int = 100
) -> DataFrame:
    """Return one page of sorted rows, with the global row number as ``row_no``.

    Early pages use a top-k, in which each task emits up to ``offset + limit`` rows. Deeper or
    larger pages would overload the final merge task, so all rows are numbered instead.
    """
    if offset + limit > MAX_TOP_K:
        page_filter = f"row_no BETWEEN {offset + 1:d} AND {offset + limit:d}"
        return (
            assign_surrogate_keys(df, "row_no", order_by)
            .where(page_filter)
            .orderBy("row_no")
        )
    top_df = coalesce_scan(df).orderBy(*map(expr, order_by)).limit(offset + limit)
    row_no_expr = (
        f"bigint(row_number() OVER (ORDER BY {', '.join(order_by)})) AS row_no"
    )
    return top_df.selectExpr("*", row_no_expr).where(f"row_no > {offset:d}")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank_no``.

    Up to the window group limit threshold, Spark applies the limit in each task before the
    shuffle, so few rows are shuffled per group. Above it, groups are ranked in slices.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
        ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS rank_no")
    else:
        ranked_df = with_window_measures(df, keys, order_by, rank_no=position())
    return ranked_df.where(f"rank_no <= {n:d}").withColumn(
        "rank_no", expr("int(rank_no)")
    )
