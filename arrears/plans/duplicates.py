"""Deduplicate debtors registered more than once under the same tax id.

The load assigns the tax id to the first debtor and stores the rest as separate debtors without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from arrears import model
from arrears.functions.values import sum_money, normalize_tax_id
from arrears.operators.dedup import union_all
from arrears.operators.skew import (
    skew_aware_join,
    find_column_hot_keys,
    with_group_totals,
)
from arrears.plans.staging import deduplicate_feed
from arrears.plans.warehouse import Warehouse
from arrears.sources.inputs import Tables
from arrears.sources.scratch import materialize


def with_survivors(debtors: DataFrame, feeds: Tables) -> DataFrame:
    """Normalize ``cpf_cnpj`` and add ``survivor``, the id of the first debtor with that tax id.

    The tax id comes from the debtor's first feed line, falling back to the stored value.
    A debtor without a usable tax id is its own survivor.
    """

    def with_tax_id(kind: model.PersonKind) -> DataFrame:
        first_lines = deduplicate_feed(feeds[kind.feed], "id_pessoa").selectExpr(
            "id_pessoa AS id_devedor", "line_no", kind.tax_id
        )
        joined = debtors.where(f"tipo_pessoa = '{kind.tag}'").join(
            first_lines, "id_devedor", "left"
        )
        raw_tax_id = coalesce(kind.tax_id, "cpf_cnpj")
        return joined.withColumn(
            "cpf_cnpj", normalize_tax_id(raw_tax_id, kind.tax_id_digits)
        )

    columns = ["line_no", *debtors.columns]
    normalized = materialize(
        union_all(with_tax_id(kind).select(columns) for kind in model.PERSON_KINDS)
    )
    # CPFs and CNPJs differ in length, so an individual is never merged with a company.
    identified = normalized.where("cpf_cnpj IS NOT NULL")
    survivor_id = expr("min_by(id_devedor, (line_no, id_devedor))")
    merged = with_group_totals(
        identified,
        "cpf_cnpj",
        find_column_hot_keys(identified, "cpf_cnpj"),
        survivor=survivor_id,
    )
    unidentified = normalized.where("cpf_cnpj IS NULL").withColumn(
        "survivor", col("id_devedor")
    )
    return union_all([merged, unidentified]).drop("line_no")


def remap_to_survivors(
    df: DataFrame, column: str, id_map: DataFrame, spread_by: str
) -> DataFrame:
    """Remap the debtor ids in ``column`` using ``id_map`` (``old_id`` to ``id_devedor``)."""
    changed_ids = id_map.where("old_id <> id_devedor")
    lookup = materialize(
        changed_ids.selectExpr(f"old_id AS {column}", "id_devedor AS _survivor")
    )
    joined = skew_aware_join(df, lookup, column, "left", spread_by)
    return joined.withColumn(column, coalesce("_survivor", column)).select(*df.columns)


def merged_debtors(wh: Warehouse, survivors: DataFrame) -> DataFrame:
    """Return each debtor with its ``merged_ids`` count, debt count and total balance."""
    totals = (
        union_all([wh.owed.select("id_devedor", "valor_saldo"), survivors])
        .groupBy("id_devedor")
        .agg(
            count("old_id").alias("merged_ids"),
            count("valor_saldo").alias("debts"),
            sum_money("valor_saldo").alias("balance"),
        )
    )
    persons = wh.debtors.select("id_devedor", "tipo_pessoa", "nome", "cpf_cnpj")
    return persons.join(totals, "id_devedor")
