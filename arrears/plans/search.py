"""Paginated debt search and bulk lookups of debts and debtors."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from arrears.functions.text import fold
from arrears.functions.values import age_in_years, parse_debt_number
from arrears.operators.filters import filter_contains, filter_equals, filter_range
from arrears.operators.joins import filter_linked_members, star_join
from arrears.operators.ordering import MAX_TOP_K, paginate
from arrears.operators.skew import (
    find_column_hot_keys,
    salted_join,
    repartition_unless_skewed,
)
from arrears.operators.windows import assign_surrogate_keys
from arrears.plans.warehouse import Warehouse

SORT_COLUMNS = {"ano": "ano_inscricao", "valor": "valor_saldo"}
SORT_ORDERS = ("asc", "desc")


@dataclass(frozen=True)
class Search:
    """Debt search parameters. Filters are combined with AND; empty strings are ignored.

    ``number`` is an unparsed debt number, ``nature`` is a substring of the nature's name and
    ``status`` is a status code. Bounds are inclusive. Invalid arguments raise ``ValueError``.
    """

    number: str | None = None
    min_balance: Decimal | float | None = None
    max_balance: Decimal | float | None = None
    min_year: int | None = None
    max_year: int | None = None
    nature: str | None = None
    status: int | None = None
    sort_by: str = "ano"
    sort_order: str = "asc"
    skip: int = 0
    limit: int = 100

    def __post_init__(self) -> None:
        for field in ("balance", "year"):
            low = getattr(self, f"min_{field}")
            high = getattr(self, f"max_{field}")
            if None not in (low, high) and low > high:
                raise ValueError(f"min_{field} {low} is above max_{field} {high}")
        for argument, choices in (
            ("sort_by", tuple(SORT_COLUMNS)),
            ("sort_order", SORT_ORDERS),
        ):
            if getattr(self, argument) not in choices:
                raise ValueError(f"{argument} must be one of {choices}")
        for argument, minimum in (("skip", 0), ("limit", 1)):
            if getattr(self, argument) < minimum:
                raise ValueError(f"{argument} must be at least {minimum}")


def sort_value(sort_by: str, sort_order: str) -> str:
    """Return the SQL sort key for a search, negated for descending order."""
    return ("-" if sort_order == "desc" else "") + SORT_COLUMNS[sort_by]


def select_search_columns(debts: DataFrame) -> DataFrame:
    """Drop the debt columns that searches neither filter on nor return."""
    return debts.drop("data_cadastramento", "data_situacao", "cod_fase_cobranca")


def format_search_results(
    debts: DataFrame, leading_columns: list[str], as_of_year: int | None
) -> DataFrame:
    """Project debts, already joined to scores and nature names, to the search result schema."""
    debts_with_age = debts.withColumn(
        "age", age_in_years(col("ano_inscricao"), as_of_year)
    )
    return debts_with_age.selectExpr(
        *leading_columns,
        "string(num_cda) AS numCDA",
        "double(valor_saldo) AS valor_saldo_atualizado",
        "age AS qtde_anos_idade_cda",
        "fk_situacao AS agrupamento_situacao",
        "natureza",
        "prob_recuperacao AS score",
    )


def search_debts(
    wh: Warehouse, search: Search = Search(), as_of_year: int | None = None
) -> DataFrame:
    """Return one page of matching debts. Debt number breaks ties, so pages never overlap."""
    debts = filter_equals(select_search_columns(wh.debts), fk_situacao=search.status)
    if search.number:
        debts = filter_equals(debts, num_cda=parse_debt_number(lit(search.number)))
    # Decimal bounds compare exactly and allow predicate pushdown to the Parquet scan.
    bounds = (search.min_balance, search.max_balance)
    debts = filter_range(debts, "valor_saldo", *(b and Decimal(str(b)) for b in bounds))
    debts = filter_range(debts, "ano_inscricao", search.min_year, search.max_year)
    natures = wh.natures.withColumnRenamed("descricao_natureza", "natureza")
    natures = filter_contains(natures, "natureza", search.nature)
    debts = star_join(debts, (natures, "fk_natureza", "id_natureza"))

    order_by = [sort_value(search.sort_by, search.sort_order), "num_cda"]
    page = wh.with_scores(paginate(debts, order_by, search.skip, search.limit))
    results = format_search_results(page, ["row_no"], as_of_year).orderBy("row_no")
    # Reapplying the limit lets Spark sort a small page without another shuffle.
    return results.limit(search.limit) if search.limit <= MAX_TOP_K else results


def paginate_all_debts(
    wh: Warehouse, page_size: int = Search.limit, as_of_year: int | None = None
) -> DataFrame:
    """Return all debts with ``row_no`` and ``page_no`` assigned by descending balance."""
    numbered = assign_surrogate_keys(
        select_search_columns(wh.scored_debts), "row_no", ["-valor_saldo", "num_cda"]
    )
    paged = numbered.withColumn("page_no", expr(f"(row_no - 1) div {page_size:d} + 1"))
    return format_search_results(
        wh.with_nature(paged), ["row_no", "page_no"], as_of_year
    )


def _join_requests(requests: DataFrame, key: str, lookup_table: DataFrame) -> DataFrame:
    """Deduplicate requests and inner join them to ``lookup_table``, salting any hot keys."""
    keyed_requests = requests.where(f"{key} IS NOT NULL")
    hot_keys = find_column_hot_keys(keyed_requests, key)
    distinct_requests = repartition_unless_skewed(
        keyed_requests, key, hot_keys
    ).distinct()
    return salted_join(
        distinct_requests,
        lookup_table,
        key,
        "inner",
        hot=hot_keys,
        spread_by="request_id",
    )


def lookup_debts(
    wh: Warehouse, requests: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Look up each request's debt by number. Malformed and unknown numbers return no row."""
    parsed_requests = requests.select(
        "request_id", parse_debt_number(col("num_cda")).alias("num_cda")
    )
    matches = wh.with_nature(
        _join_requests(parsed_requests, "num_cda", wh.scored_debts)
    )
    return format_search_results(matches, ["request_id"], as_of_year)


def get_debtors_with_debts(wh: Warehouse) -> DataFrame:
    """Return the debtors linked through the bridge table to a debt of any status."""
    return filter_linked_members(
        wh.debtors, wh.links_to_facts, "id_devedor", "id_devedor"
    )


def debtor_details(wh: Warehouse, debtor_id: int | None = None) -> DataFrame:
    """Return the distinct ``name``, ``tipo_pessoa`` and ``cpf_cnpj`` of debtors with debts.

    Filters by ``debtor_id`` if given. Debtors with the same normalized name and type and no tax id
    collapse into one row, using the spelling that sorts first.
    """
    debtors = filter_equals(get_debtors_with_debts(wh), id_devedor=debtor_id)
    grouped = debtors.groupBy(fold("nome").alias("folded"), "tipo_pessoa", "cpf_cnpj")
    return grouped.agg(F.min("nome").alias("name")).select(
        "name", "tipo_pessoa", "cpf_cnpj"
    )


def lookup_debtors(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Look up each request's debtor by id, excluding debtors with no debts."""
    ids = requests.select("request_id", "id_devedor")
    return _join_requests(ids, "id_devedor", get_debtors_with_debts(wh)).selectExpr(
        "request_id", "id_devedor", "nome AS name", "tipo_pessoa", "cpf_cnpj"
    )
