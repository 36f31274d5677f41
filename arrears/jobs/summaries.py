"""Jobs that compute the five standard summaries individually or publish them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.loading import open_warehouse
from arrears.plans import summaries
from arrears.publishing import publish_reports, published_figures
from arrears.sources.store import Store


def count_by_nature(spark: SparkSession, source: str) -> DataFrame:
    """Count debts by nature.

    Shows how the caseload is distributed. Debts of every status are included, and names that differ
    only in case and accents are grouped together. Sorted by name.
    """
    return summaries.count_by_nature(open_warehouse(spark, source))


def balance_by_nature(spark: SparkSession, source: str) -> DataFrame:
    """Sum debt balances by nature.

    Shows how the portfolio's value is distributed. Sums are exact to the cent before being cast to
    double. Names are grouped and sorted as in ``count_by_nature``.
    """
    return summaries.balance_by_nature(open_warehouse(spark, source))


def registrations_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Count debts by registration year.

    Shows how the debt register has grown. Years are taken from the source as is, and years without
    debts are omitted. Sorted by year.
    """
    return summaries.count_registrations_by_year(open_warehouse(spark, source))


def status_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of debts in collection, cancelled and paid for each nature.

    Shows which kinds of debt get paid and which get written off. Other statuses count only in the
    denominator, so a row may sum to less than 100. Sorted by name.
    """
    return summaries.compute_status_distribution(open_warehouse(spark, source))


def balance_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute each tax group's cumulative balance share at 21 percentiles, smallest debts first.

    Shows how little would be lost by not pursuing the smallest debts. ``Percentual`` is the
    percentage of debts included, and each tax group has a column. Sorted by percentile.
    """
    return summaries.compute_balance_concentration(open_warehouse(spark, source))


def publish_summaries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all five summaries as JSON, then read back and return the published metrics.

    Dashboards show the summaries side by side, so they are computed from one snapshot of the fact
    table and replace the previous publication atomically. A record with a null or a type mismatch
    fails the job. Returns one row per report, record and metric.
    """
    store = Store(spark, target)
    publish_reports(open_warehouse(spark, source), store)
    return published_figures(store.snapshot())
