"""Exact and approximate reports on the debt portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import resolve_reporting_year
from arrears.loading import open_warehouse
from arrears.plans import estimates, portfolio
from arrears.sources.store import Store


def classify_debts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Write a denormalized reporting table of all debts with their dimension names, groups and age.

    Lets analysts filter and group without joins and without knowing how tax groups and status
    groups are derived from names. Returns the ``classified_debts`` table.
    """
    year = resolve_reporting_year(as_of_year)
    debts = portfolio.classified_debts(open_warehouse(spark, source), year)
    with Store(spark, target).revision() as revision:
        return revision.replace("classified_debts", debts)


def portfolio_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate debt count and balance by tax group, status group and year, with all subtotals.

    Lets dashboards drill down without querying the fact table. Null marks a rolled-up dimension;
    debts that belong to no group are labeled 'Outros'.
    """
    return portfolio.cube(open_warehouse(spark, source))


def portfolio_aging(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Build an aging report of debts in collection, including expected recovery.

    Old debt is rarely recovered, so this is the basis for the loss allowance. Returns one row per
    tax group and age band. Expected recovery is balance times score, summed over scored debts.
    """
    year = resolve_reporting_year(as_of_year)
    return portfolio.compute_aging(open_warehouse(spark, source), year)


def debt_percentile_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Compute each debt's rank, percentile ``bucket`` and running balance within its tax group.

    Provides the debt-level detail for ``balance_concentration``, for example to identify debts
    below a litigation threshold.
    """
    return portfolio.compute_percentile_buckets(open_warehouse(spark, source))


def balance_spread_by_nature(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact balance quartiles, extreme outliers and the Gini coefficient per nature.

    Balances are heavy-tailed, so the mean is a poor summary. A debt is an extreme outlier if its
    balance is more than three interquartile ranges above the upper quartile.
    """
    return portfolio.compute_balance_distribution(open_warehouse(spark, source))


def collection_worklist(
    spark: SparkSession, source: str, target_percent: int = 80
) -> DataFrame:
    """Select the fewest debts in collection that cover ``target_percent`` of expected recovery.

    Prioritizes collection by ranking debts in descending order of balance times score. Debts
    without a usable score are excluded.
    """
    return portfolio.build_collection_worklist(
        open_warehouse(spark, source), target_percent
    )


def audit_sample_by_balance(
    spark: SparkSession, source: str, points: int = 500
) -> DataFrame:
    """Select a deterministic audit sample weighted by balance.

    Uses monetary-unit sampling, with ``points`` sampling points evenly spaced over the cumulative
    balance. Returns one row per selected debt, with the portion of the total it represents.
    """
    return portfolio.select_audit_sample(open_warehouse(spark, source), points)


def approx_balance_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the concentration curves to within 0.05 percentage points, without sorting.

    Runs in a single pass and shuffles only a histogram, so it suits frequent refreshes of a very
    large portfolio. Returns one row per tax group and percentile checkpoint.
    """
    return estimates.estimate_balance_concentration(open_warehouse(spark, source))


def approx_balance_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate balance percentiles for each nature and for the whole portfolio.

    Runs in a single pass, avoiding the sort in ``balance_spread_by_nature``. Each estimate is an
    actual balance with a relative rank error well below 0.1%. A null nature marks the whole
    portfolio.
    """
    return estimates.estimate_balance_percentiles(open_warehouse(spark, source))


def approx_distinct_debtors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct debtor counts by nature and year, with all subtotals.

    The counts are not additive because a debtor can appear in many cells. Each cell has a sketch
    with a standard error below 1%, and subtotals merge the sketches. Null marks a rolled-up
    dimension.
    """
    return estimates.estimate_distinct_debtors(open_warehouse(spark, source))
