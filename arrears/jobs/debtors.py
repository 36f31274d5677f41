"""Reports by debtor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.loading import open_warehouse
from arrears.plans import debtors


def debtor_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compute each debtor's balance, both in full and with shared debts split evenly.

    The full balance is the debtor's total liability. The apportioned balance sums across debtors
    without double counting. Returns one row per debtor with a debt of any status.
    """
    return debtors.compute_debtor_exposure(open_warehouse(spark, source))


def debtor_statements(spark: SparkSession, source: str) -> DataFrame:
    """List each debtor's debts from oldest to newest, with a running balance.

    These are the line items of the notices sent to debtors, so a shared debt appears in full on
    each and no statement is truncated. The longest statements are split across many tasks.
    """
    return debtors.build_debtor_statements(open_warehouse(spark, source))


def top_debtors_by_tax_group(
    spark: SparkSession, source: str, top: int = 20
) -> DataFrame:
    """Return the debtors with the largest balances in collection for each tax group.

    This is the call list for each tax's collection team: ``top`` rows per group, by descending
    balance. A shared debt counts in full for each debtor.
    """
    return debtors.get_top_debtors_by_tax_group(open_warehouse(spark, source), top)


def debtor_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all debtors by balance and assign ABC classes by cumulative share.

    Class A covers the largest debtors, who owe 80% of the total and warrant individual attention.
    Class B brings the cumulative share to 95%, and class C covers the rest.
    """
    return debtors.compute_debtor_concentration(open_warehouse(spark, source))


def co_debtor_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of debtors who are liable for the same debts, with their shared balance.

    An ``overlap`` near 1 indicates partners or spouses, who are best contacted together. A debt
    with n debtors contributes to n(n-1)/2 rows, so prefer the ``debtor_groups`` job when some debts
    have many thousands of debtors.
    """
    return debtors.find_co_debtor_pairs(open_warehouse(spark, source))


def company_group_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each company's debt across all its branches.

    Branches are separate debtors but one legal entity, identified by the first eight CNPJ digits.
    A debt shared by several branches counts once. Returns one row per company, including those
    without debts.
    """
    return debtors.compute_company_group_exposure(open_warehouse(spark, source))
