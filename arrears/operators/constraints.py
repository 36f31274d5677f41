"""Relational constraint checks, implemented as queries that return the violations.

Checks given an ``order_col``, such as the line number, also report the first occurrence of each
violation as ``first_<order_col>``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from arrears.model import ColumnTypes, Table, max_text_length
from arrears.operators.dedup import union_all
from arrears.operators.projection import quoted
from arrears.operators.sizing import shuffle_width
from arrears.operators.skew import find_column_hot_keys


class ConstraintViolation(Exception):
    """Raised when a table about to be published violates its constraints."""


def _first(order_col: str | None) -> list[Column]:
    return [F.min(order_col).alias(f"first_{order_col}")] if order_col else []


def _is_missing(df: DataFrame, column: str) -> str:
    """Build a SQL predicate that matches nulls and, for string columns, empty strings."""
    is_string = dict(df.dtypes)[column] == "string"
    return (
        f"nullif({quoted(column)}, '') IS NULL"
        if is_string
        else f"{quoted(column)} IS NULL"
    )


def check_unique(
    df: DataFrame, keys: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys with a null or empty part."""
    is_complete = " AND ".join(f"NOT ({_is_missing(df, key)})" for key in keys)
    grouped = df.where(is_complete).groupBy(*keys)
    return grouped.agg(expr("count(*) AS occurrences"), *_first(order_col)).where(
        "occurrences > 1"
    )


def check_not_null(
    df: DataFrame, columns: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Return ``total_rows`` and ``missing_rows`` per column. Empty strings count as missing."""

    def build_stats(column: str) -> Column:
        is_missing = _is_missing(df, column)
        metrics = ["count(*) AS total_rows", f"count_if({is_missing}) AS missing_rows"]
        if order_col:
            metrics.append(
                f"min(if({is_missing}, {quoted(order_col)}, NULL)) AS first_{order_col}"
            )
        return struct(lit(column).alias("column_name"), *map(expr, metrics))

    return df.agg(array(*map(build_stats, columns)).alias("found")).selectExpr(
        "inline(found)"
    )


def check_foreign_key(
    child_df: DataFrame,
    fk: str,
    parent_df: DataFrame,
    pk: str,
    order_col: str | None = None,
) -> DataFrame:
    """Return each orphaned ``missing_key`` with its ``child_rows`` count, ignoring null keys.

    Child and parent keys are counted in a single aggregation, avoiding a join and a sort. The
    explicit repartition uses all shuffle partitions: keys compress so well that size-based
    coalescing would put millions of them in one task. Hot keys are aggregated before the shuffle.
    """
    child_exprs = [f"{quoted(fk)} AS missing_key", "true AS _refers"]
    child_exprs += [f"{quoted(order_col)} AS _order"] if order_col else []
    pk_df = parent_df.selectExpr(f"{quoted(pk)} AS missing_key", "false AS _refers")
    keys_df = union_all([child_df.selectExpr(*child_exprs), pk_df]).where(
        "missing_key IS NOT NULL"
    )
    agg_exprs = [expr("every(_refers) AS _undefined"), expr("count(*) AS child_rows")]
    agg_exprs += [F.min("_order").alias(f"first_{order_col}")] if order_col else []
    is_hot = find_column_hot_keys(keys_df, "missing_key").holds("missing_key")
    non_hot_df = keys_df.where(~is_hot).repartition(
        shuffle_width(child_df), "missing_key"
    )
    counts_df = union_all(
        df.groupBy("missing_key").agg(*agg_exprs)
        for df in (non_hot_df, keys_df.where(is_hot))
    )
    typed_key = col("missing_key").cast(child_df.schema[fk].dataType)
    return (
        counts_df.where("_undefined")
        .drop("_undefined")
        .withColumn("missing_key", typed_key)
    )


def _type_violation_expr(column: str, sql_type: str) -> Column:
    value = quoted(column)
    size = max_size = "NULL"
    if max_length := max_text_length(sql_type):
        size = f"length({value})"
        max_size = max_length
        is_invalid = f"length({value}) > {max_length}"
    else:
        is_invalid = f"{value} IS NOT NULL AND try_cast({value} AS {sql_type}) IS NULL"
    if decimal_match := re.fullmatch(r"decimal\((\d+), *(\d+)\)", sql_type):
        precision, scale = map(int, decimal_match.groups())
        size = f"length(string(floor(abs(try_cast({value} AS decimal(38,{scale}))))))"
        max_size = precision - scale
    size_exprs = expr(f"int({size}) AS actual_size"), expr(
        f"int({max_size}) AS allowed_size"
    )
    return when(expr(is_invalid), struct(lit(column).alias("column_name"), *size_exprs))


def check_column_types(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Return one row per value that is too long, too large or malformed for its declared type.

    The result has the columns of ``df`` plus ``column_name``. ``actual_size`` and ``allowed_size``
    are measured in characters for strings and in integer digits after rounding for decimals.
    """
    checks = array(
        *(_type_violation_expr(column, sql_type) for column, sql_type in types.items())
    )
    violations_df = df.withColumn("_finding", explode(checks)).where(
        "_finding IS NOT NULL"
    )
    return violations_df.select("*", "_finding.*").drop("_finding")


def _key_usage_exprs(
    table: Table, tables_to_check: Sequence[Table]
) -> Iterator[tuple[str, str]]:
    """Yield the name and usage SQL for each key that ``table`` defines or references.

    A usage has four fields: whether it applies, two bigints encoding the key value, and 1 for a
    definition or 0 for a reference. Keys of one or two integers are used directly; others use a
    128-bit hash. A row with a null required column references a sentinel that is never defined.
    """

    def build_usage_sql(columns: Sequence[str], is_definition: int) -> str:
        if len(columns) <= 2 and all(
            table.types[c] in ("int", "bigint") for c in columns
        ):
            key_parts = [*(f"bigint({column})" for column in columns), "0L"]
        else:
            key_parts = [f"xxhash64({seed}, {', '.join(columns)})" for seed in (1, 2)]
        is_complete = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"{is_complete}, {key_parts[0]}, {key_parts[1]}, {is_definition}"

    if table.key:
        yield f"{table.name} ({table.key})", build_usage_sql([table.key], 1)
    if table not in tables_to_check:
        return
    for columns in table.unique:
        yield f"{table.name} ({', '.join(columns)})", build_usage_sql(columns, 1)
    for column, parent in table.references.items():
        yield f"{parent.name} ({parent.key})", build_usage_sql([column], 0)
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in table.required)
    yield f"{table.name} (required columns)", f"{is_incomplete}, 0L, 0L, 0"


def enforce_constraints(
    tables_to_check: Sequence[Table], dfs: Mapping[str, DataFrame]
) -> None:
    """Raise ``ConstraintViolation`` if any uniqueness, foreign key or not-null constraint fails.

    All constraints reduce to one rule: every key value in use must be defined exactly once. This
    takes only one scan per table and a single aggregation.
    """
    parents = (
        parent for table in tables_to_check for parent in table.references.values()
    )
    key_ids: dict[str, int] = {}
    usage_dfs = []
    for table in dict.fromkeys([*tables_to_check, *parents]):
        rows = [
            f"{key_ids.setdefault(name, len(key_ids))}, {usage_sql}"
            for name, usage_sql in _key_usage_exprs(table, tables_to_check)
        ]
        stack_expr = f"stack({len(rows)}, {', '.join(rows)}) AS (key, counts, high, low, defines)"
        usage_dfs.append(dfs[table.name].selectExpr(stack_expr))
    violations = (
        union_all(usage_dfs)
        .where("counts")
        .groupBy("key", "high", "low")
        .agg(expr("sum(defines) AS definitions"))
        .where("definitions <> 1")
        .selectExpr("key", "if(definitions = 0, 'missing', 'repeated') AS fault")
        .distinct()
        .collect()
    )
    if violations:
        key_names = list(key_ids)
        messages = sorted(
            f"{kind} values in {key_names[key_id]}" for key_id, kind in violations
        )
        raise ConstraintViolation("; ".join(messages))
