"""Pre-load data quality checks and audits of the changes made by the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.loading import open_staging
from arrears.plans import audits, feed_checks
from arrears.sources.inputs import InputFolder, read_input


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate primary and unique keys in the raw feeds.

    The load resolves most duplicates silently; this reports them. Returns one row per duplicate
    value, with its row count and first line number. Keys with a missing component are ignored.
    """
    return feed_checks.find_duplicate_keys(InputFolder(spark, source))


def check_required_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values in each feed column required by a stored table.

    Detects a broken export before the load quarantines its rows. Returns one row per column, even
    if nothing is missing. Empty strings count as missing.
    """
    return feed_checks.count_missing_values(InputFolder(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find references to codes, debts or persons that no feed defines.

    Detects feeds that are incomplete or were extracted at different times. Returns one row per
    foreign key and missing value, with the referencing row count and first line number.
    """
    return feed_checks.find_undefined_references(InputFolder(spark, source))


def check_value_fit(spark: SparkSession, source: str) -> DataFrame:
    """Find raw values that exceed their column's length or precision.

    A database would reject or truncate these. Returns one row per value, with its size and the
    limit: characters for strings, and digits before the decimal point for balances.
    """
    return feed_checks.find_oversized_values(InputFolder(spark, source))


def check_tax_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find raw tax ids that are placeholders, have invalid check digits or are not normalized.

    A debt cannot be enforced against an invalid tax id. The ``fault`` is 'unusable' for free text
    and placeholders, 'check digits' for a typo, and 'format' for a valid id that contains
    punctuation or is missing its leading zeros.
    """
    return feed_checks.find_invalid_tax_ids(InputFolder(spark, source))


def profile_feed_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile each feed column: row count, null count, max length and approximate distinct count.

    Comparing this with the previous delivery's profile detects export drift with a single scan.
    Only the distinct count is approximate, with a standard error under 1%.
    """
    return feed_checks.profile_columns(InputFolder(spark, source))


def approx_frequent_debtors(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find persons who account for a large share of the raw link feed.

    These heavy hitters are placeholders or very large debtors, worth identifying before the load.
    Candidates come from a fixed-size sketch and are counted exactly, so the feed is never shuffled.
    """
    return feed_checks.find_frequent_persons(
        read_input(spark, source, "feed_links"), share
    )


def reconcile_debt_feed(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts and balances between the debt feed and the fact table.

    Shows auditors why the warehouse total differs from the source total. Each feed row has one of
    six outcomes, from a missing debt number to a successful load, and the six result rows sum to
    the feed totals.
    """
    return audits.debt_feed_reconciliation(open_staging(spark, source))


def conflicting_debt_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Find debts with conflicting duplicate rows, where keeping the first loses data.

    These duplicates may be corrections that the load ignores. Returns one row per debt, with its
    first and last line numbers, their balances, and the columns that differ.
    """
    return audits.find_conflicting_duplicates(read_input(spark, source, "feed_debts"))


def entry_date_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Count the entry dates that the load keeps, clamps or cannot parse, by registration year.

    Shows how reliable the stored entry dates are for each year. ``other_year`` counts the
    unchanged dates that fall outside the registration year.
    """
    return audits.count_entry_date_repairs(read_input(spark, source, "feed_debts"))


def blanked_tax_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find each person whose duplicate tax id is nullified by the load, and who retains it.

    Matching names suggest a duplicate registration, and many ``claimants`` suggest a placeholder.
    Individuals and companies are handled separately, as in the load.
    """
    return audits.find_nullified_tax_ids(open_staging(spark, source))


def person_id_clashes(spark: SparkSession, source: str) -> DataFrame:
    """Find id collisions between individuals and companies, with the debt linked to each id.

    The load assigns the id to the individual, who may then be billed for a company's debt. Returns
    one row per id, with both names and tax ids, for manual review.
    """
    return audits.find_person_id_collisions(open_staging(spark, source))


def dropped_links(spark: SparkSession, source: str) -> DataFrame:
    """Find the debt-debtor links that the load silently drops, and which side is missing.

    Returns one row per pair. Each side is 'loaded', 'not_loaded' if it was delivered but excluded,
    or 'unknown' if it is in no feed. This distinguishes cleaning rules from gaps in the delivery.
    """
    return audits.find_dropped_links(open_staging(spark, source))


def debts_without_debtor(spark: SparkSession, source: str) -> DataFrame:
    """Find loaded debts that have no debtor.

    They count toward every total but cannot be collected. ``lost_debtors`` is the number of linked
    persons that were not loaded, or 0 if the debt had no links.
    """
    return audits.find_debts_without_debtor(open_staging(spark, source))
