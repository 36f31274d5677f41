"""Debtor balance reports. Unless noted, a shared debt counts in full for each of its debtors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from arrears import model
from arrears.functions.groups import IN_COLLECTION
from arrears.functions.values import (
    MONEY_TOTAL_TYPE,
    sum_money,
    percent,
    normalize_tax_id,
)
from arrears.operators.aggregates import count_by
from arrears.operators.dedup import union_all
from arrears.operators.measures import position, running, group_sum
from arrears.operators.ordering import top_n_per_group
from arrears.operators.pairs import generate_member_pairs
from arrears.operators.skew import salted_join, with_group_totals
from arrears.operators.slices import ordered_groups, with_window_measures
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import materialize

# A debtor gets the first class whose threshold exceeds the cumulative balance percentage of all
# higher-ranked debtors.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def _get_links_with_debtor_count(wh: Warehouse) -> DataFrame:
    """Return debt-debtor links with their debt details and ``sharers``, the debt's debtor count."""
    return with_group_totals(
        wh.owed, "num_cda", wh.hot_links["num_cda"], sharers=count("*")
    )


def compute_debtor_exposure(wh: Warehouse) -> DataFrame:
    """Compute each debtor's debt count and ``balance``.

    ``apportioned_balance`` splits shared debts evenly among their debtors.
    """
    totals_df = (
        _get_links_with_debtor_count(wh)
        .groupBy("id_devedor")
        .agg(
            expr("count(*) AS debts"),
            expr("count_if(sharers > 1) AS shared_debts"),
            expr("sum(valor_saldo) AS balance"),
            expr("sum(double(valor_saldo) / sharers) AS apportioned_balance"),
            expr("min(ano_inscricao) AS oldest_year"),
        )
    )
    return wh.debtors.drop("cpf_cnpj").join(totals_df, "id_devedor")


def build_debtor_statements(wh: Warehouse) -> DataFrame:
    """Number each debtor's debts from oldest to newest, and add running and total balances."""
    debts_df = wh.owed.select(
        "id_devedor", "num_cda", "ano_inscricao", "fk_natureza", "valor_saldo"
    )
    debtor_groups = ordered_groups(
        debts_df,
        ["id_devedor"],
        ["ano_inscricao", "num_cda"],
        wh.hot_links["id_devedor"],
    )
    line_items = debtor_groups.measure(
        item_no=position(),
        so_far=running("valor_saldo"),
        in_all=group_sum("valor_saldo"),
    )
    return wh.with_nature(line_items.rows).selectExpr(
        "id_devedor",
        "item_no",
        "num_cda",
        "ano_inscricao",
        "natureza",
        "valor_saldo",
        f"CAST(so_far AS {MONEY_TOTAL_TYPE}) AS running_balance",
        f"CAST(in_all AS {MONEY_TOTAL_TYPE}) AS total_balance",
    )


def get_top_debtors_by_tax_group(wh: Warehouse, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` debtors in each tax group, ranked by balance in collection."""
    in_collection_df = wh.with_status(wh.with_nature(wh.debts)).where(
        f"tax_group IS NOT NULL AND status_group = '{IN_COLLECTION}'"
    )
    totals_df = wh.per_debtor(
        in_collection_df,
        by=["tax_group"],
        debts=count("*"),
        balance=F.sum("valor_saldo"),
    )
    top_debtors_df = top_n_per_group(
        totals_df, ["tax_group"], ["-balance", "id_devedor"], top_n
    )
    return top_debtors_df.select(
        "tax_group", "rank_no", "id_devedor", "nome", "debts", "balance"
    )


def compute_debtor_concentration(wh: Warehouse) -> DataFrame:
    """Rank all debtors by balance, and add their cumulative percentage and ABC class."""
    ranked_df = with_window_measures(
        wh.per_debtor(balance=F.sum("valor_saldo")).select("id_devedor", "balance"),
        [],
        ["-balance", "id_devedor"],
        rank_no=position(),
        so_far=running("balance"),
        in_all=group_sum("balance"),
    )
    class_cases = " ".join(
        f"WHEN (so_far - balance) * 100 < in_all * {threshold} THEN '{abc_class}'"
        for abc_class, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked_df.select(
        "id_devedor",
        "balance",
        "rank_no",
        percent("so_far", "in_all").alias("cumulative_percent"),
        expr(f"CASE {class_cases} ELSE '{DEFAULT_ABC_CLASS}' END AS size_class"),
    )


def find_co_debtor_pairs(wh: Warehouse) -> DataFrame:
    """Find debtor pairs that share debts; ``overlap`` is the Jaccard similarity of their debts."""
    links_df = materialize(
        _get_links_with_debtor_count(wh).select(
            "num_cda", "id_devedor", "valor_saldo", "sharers"
        )
    )
    pairs_df = (
        generate_member_pairs(links_df, "num_cda", "id_devedor", "sharers")
        .groupBy(expr("member_a AS debtor_a"), expr("member_b AS debtor_b"))
        .agg(
            expr("count(*) AS shared_debts"), expr("sum(valor_saldo) AS shared_balance")
        )
    )
    debt_counts_df = count_by(links_df, ["id_devedor"])
    hot = wh.hot_links["id_devedor"]
    for join_key, other_key in (("debtor_a", "debtor_b"), ("debtor_b", "debtor_a")):
        lookup_df = debt_counts_df.toDF(join_key, f"{join_key}_debts")
        pairs_df = salted_join(
            pairs_df, lookup_df, join_key, "inner", hot=hot, spread_by=other_key
        )
    return pairs_df.selectExpr(
        "debtor_a",
        "debtor_b",
        "shared_debts",
        "shared_balance",
        "shared_debts / (debtor_a_debts + debtor_b_debts - shared_debts) AS overlap",
    )


def compute_company_group_exposure(wh: Warehouse) -> DataFrame:
    """Aggregate debt per company, grouping branches by CNPJ root (the first eight tax id digits).

    A debt shared by several branches of a company is counted once.
    """
    branches_df = materialize(
        wh.debtors.where(f"tipo_pessoa = '{model.COMPANY.tag}'")
        .withColumn("cnpj", normalize_tax_id("cpf_cnpj", model.COMPANY.tax_id_digits))
        .where("cnpj IS NOT NULL")
        .selectExpr("id_devedor", "cnpj", "left(cnpj, 8) AS cnpj_root")
    )
    hot = wh.hot_links
    links_df = salted_join(
        wh.link_pairs,
        branches_df,
        "id_devedor",
        "inner",
        hot=hot["id_devedor"],
        spread_by="num_cda",
    )
    company_links_df = links_df.select("cnpj_root", "num_cda").distinct()
    company_debts_df = salted_join(
        company_links_df,
        wh.debts,
        "num_cda",
        "inner",
        hot=hot["num_cda"],
        spread_by="cnpj_root",
    )
    ids_per_branch_df = count_by(branches_df, ["cnpj_root", "cnpj"], "ids").drop("cnpj")
    return (
        union_all(
            [ids_per_branch_df, company_debts_df.select("cnpj_root", "valor_saldo")]
        )
        .groupBy("cnpj_root")
        .agg(
            expr("sum(ids) AS debtors"),
            expr("count(ids) AS branches"),
            expr("count(valor_saldo) AS debts"),
            sum_money("valor_saldo").alias("balance"),
        )
    )
