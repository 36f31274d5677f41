"""Batch validation and execution of saved debt searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract

from arrears.functions.text import build_contains_pattern, fold
from arrears.functions.values import parse_debt_number
from arrears.operators.screening import Rule, ValidationResult
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.slices import SLICE_COLUMN, assign_range_slices
from arrears.parallel import run_concurrently
from arrears.plans.search import (
    SORT_COLUMNS,
    SORT_ORDERS,
    Search,
    format_search_results,
    select_search_columns,
    sort_value,
)
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import materialize, materialize_with_count

# Null arguments are treated as omitted and pass validation.
SEARCH_RULES = (
    Rule("min_saldo", "saldo_range", "min_saldo > max_saldo"),
    Rule("min_ano", "ano_range", "min_ano > max_ano"),
    Rule("sort_by", "sort_by", f"sort_by NOT IN {tuple(SORT_COLUMNS)}"),
    Rule("sort_order", "sort_order", f"sort_order NOT IN {SORT_ORDERS}"),
    Rule("skip_rows", "skip", "skip_rows < 0"),
    Rule("limit_rows", "limit", "limit_rows <= 0"),
)

_SEARCH_FILTER_SQL = """
    (number IS NULL OR num_cda = number)
    AND (agrupamento_situacao IS NULL OR fk_situacao = agrupamento_situacao)
    AND (min_ano IS NULL OR ano_inscricao >= min_ano)
    AND (max_ano IS NULL OR ano_inscricao <= max_ano)
    AND (min_saldo IS NULL OR valor_saldo >= min_saldo)
    AND (max_saldo IS NULL OR valor_saldo <= max_saldo)
"""
_ORDERINGS = [(field, direction) for field in SORT_COLUMNS for direction in SORT_ORDERS]


def apply_search_rules(searches: DataFrame) -> ValidationResult:
    """Split searches into valid and invalid, with the first failed rule as ``reason``."""
    return ValidationResult(searches, SEARCH_RULES)


def validate_searches(searches: DataFrame) -> DataFrame:
    """Return ``search_id``, ``valid`` and ``error`` (the first failed rule) for each search."""
    validated = apply_search_rules(searches).judged
    return validated.selectExpr(
        "search_id", "reason IS NULL AS valid", "reason AS error"
    )


def _with_defaults(searches: DataFrame) -> DataFrame:
    """Apply defaults and derive ``number``, ``ordering``, ``first_row`` and ``last_row``.

    Expects valid searches. Those with an unparseable debt number cannot match and are dropped.
    """
    field = f"coalesce(sort_by, '{Search.sort_by}')"
    direction = f"coalesce(sort_order, '{Search.sort_order}')"
    orderings = tuple(" ".join(ordering) for ordering in _ORDERINGS)
    offset = f"bigint(coalesce(skip_rows, {Search.skip}))"
    return (
        searches.withColumn("number", parse_debt_number(col("num_cda")))
        .where("number IS NOT NULL OR nullif(num_cda, '') IS NULL")
        .selectExpr(
            "* EXCEPT (num_cda, sort_by, sort_order, skip_rows, limit_rows)",
            f"int(array_position(array{orderings}, {field} || ' ' || {direction})) - 1 AS ordering",
            f"{offset} + 1 AS first_row",
            f"{offset} + coalesce(limit_rows, {Search.limit}) AS last_row",
        )
    )


def _join_matching_natures(searches: DataFrame, natures: DataFrame) -> DataFrame:
    """Join each search to every nature whose name contains its search text.

    The join key is the text's first literal characters (up to three), which any match contains.
    """
    search_text = coalesce("natureza", lit(""))
    keyed_searches = searches.withColumns(
        {
            "pattern": build_contains_pattern(search_text),
            "fragment": regexp_extract(fold(search_text), r"[^%_\\]{1,3}", 0),
        }
    )
    ngrams_sql = """explode(array_distinct(flatten(transform(
        sequence(1, length(name) + 1), at -> transform(array(1, 2, 3), n -> substr(name, at, n))
    )))) AS fragment"""
    nature_ngrams = natures.withColumn("name", fold("descricao_natureza")).selectExpr(
        "id_natureza AS fk_natureza", "name", ngrams_sql
    )
    matches = keyed_searches.join(nature_ngrams, "fragment").where("name LIKE pattern")
    return matches.drop("natureza", "pattern", "fragment", "name")


def _explode_orderings(debts: DataFrame) -> DataFrame:
    """Return one row per debt and ordering, with its ``sort_value`` and range slice."""
    debts, debt_count = materialize_with_count(select_search_columns(debts))
    sort_values = ", ".join(sort_value(*ordering) for ordering in _ORDERINGS)
    exploded = debts.selectExpr(
        "*", f"posexplode(array({sort_values})) AS (ordering, sort_value)"
    )
    order_by = ["ordering", "sort_value", "num_cda"]
    return assign_range_slices(exploded, debt_count * len(_ORDERINGS), [], order_by)[0]


def execute_searches(
    wh: Warehouse, valid_searches: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return the requested page of each search, with ``search_id`` and ``row_no``.

    Sorting each search's matches would shuffle the debts once per search. Instead, a first scan
    counts matches per range slice to find the slices that overlap the page, at any offset.
    A second scan shuffles and sorts only the matches in those slices.
    """
    searches, debts = run_concurrently(
        valid_searches.sparkSession,
        lambda: materialize(
            _join_matching_natures(_with_defaults(valid_searches), wh.natures)
        ),
        lambda: _explode_orderings(wh.debts),
    )

    def join_matching_debts(criteria: DataFrame, *extra_keys: str) -> DataFrame:
        join_keys = ["ordering", "fk_natureza", *extra_keys]
        return debts.join(broadcast_if_small(criteria), join_keys).where(
            _SEARCH_FILTER_SQL
        )

    rows_before_sql = (
        f"sum(count) OVER (PARTITION BY search_id ORDER BY {SLICE_COLUMN}) - count"
    )
    slice_counts = (
        join_matching_debts(searches).groupBy("search_id", SLICE_COLUMN).count()
    )
    slices_on_page = materialize(
        slice_counts.withColumn("rows_before", expr(rows_before_sql))
        .join(searches, "search_id")
        .where("rows_before < last_row AND rows_before + count >= first_row")
    )
    row_number_sql = f"row_number() OVER (PARTITION BY search_id, {SLICE_COLUMN} ORDER BY sort_value, num_cda)"
    pages = (
        join_matching_debts(slices_on_page, SLICE_COLUMN)
        .withColumn("row_no", expr(f"rows_before + {row_number_sql}"))
        .where("row_no BETWEEN first_row AND last_row")
        .select("search_id", "row_no", *debts.columns)
    )
    return format_search_results(
        wh.with_nature(wh.with_scores(pages)), ["search_id", "row_no"], as_of_year
    )
