"""Flag rows of a large table without shuffling it.

Rows are selected on a narrow projection. The selection is broadcast back to the full rows as a
bitmap of bounded size, which preserves their partitioning and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from arrears.operators.sizing import is_small
from arrears.sources.scratch import materialize

# Caps the broadcast bitmap at 64 MiB.
MAX_BITMAP_BITS = 1 << 29

# A Spark bitmap holds 2^15 bits. Splitting it into 64-bit words avoids copying it for each row.
_PAGE, _BIT = "shiftright({}, 15)", "({} & 32767)"
_BITMAP_WORDS_SQL = "transform(sequence(1, 4096, 8), at -> bigint(conv(hex(substr(bits, at, 8)), 16, -10)))"


def build_bitmap(rows: DataFrame, number: str) -> DataFrame:
    """Build a paged bitmap of the SQL expression ``number``, with a ``rows`` count per page."""
    return materialize(
        rows.selectExpr(f"{number} AS number")
        .groupBy(expr(f"{_PAGE.format('number')} AS _page"))
        .agg(
            expr(f"bitmap_construct_agg({_BIT.format('number')}) AS bits"),
            expr("count(*) AS rows"),
        )
        .selectExpr("_page", f"{_BITMAP_WORDS_SQL} AS _words", "rows")
    )


def with_bitmap_flag(
    rows: DataFrame, bitmap_df: DataFrame, number: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's ``number`` is in the bitmap."""
    pages_df = broadcast(bitmap_df.drop("rows"))
    join_condition = expr(f"{_PAGE.format(number)} = _page")
    # Words are big-endian, so XOR the bit offset with 56 to reverse the byte order.
    is_set_sql = f"getbit(_words[int({_BIT.format(number)} div 64)], int({number} & 63) ^ 56) <=> 1"
    joined_df = rows.join(pages_df, join_condition, "left")
    return joined_df.withColumn(flag_col, expr(is_set_sql)).drop("_page", "_words")


def mark_lines(
    lines_df: DataFrame, selected_df: DataFrame, flag_col: str
) -> DataFrame | None:
    """Add a boolean ``flag_col`` to ``lines_df``, true where ``line_no`` is in ``selected_df``.

    ``lines_df`` should be cheap to scan. Returns None when the caller must fall back to a shuffle:
    the input is too small to benefit, or its line numbers contain nulls, span too wide a range or
    do not uniquely identify the selected rows.
    """
    if is_small(lines_df):
        return None
    stats_df = lines_df.selectExpr(
        "min(line_no)", "max(line_no)", "every(line_no IS NOT NULL)"
    )
    min_line_no, max_line_no, all_non_null = stats_df.first()
    if not all_non_null or max_line_no - min_line_no >= MAX_BITMAP_BITS:
        return None
    bitmap_df = build_bitmap(selected_df, "line_no")
    flagged_df = with_bitmap_flag(lines_df, bitmap_df, "line_no", flag_col)
    selected_count = bitmap_df.agg(F.sum("rows")).first()[0] or 0
    return flagged_df if flagged_df.where(flag_col).count() == selected_count else None
