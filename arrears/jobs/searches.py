"""Debt search and debtor lookup jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import resolve_reporting_year
from arrears.loading import open_warehouse
from arrears.plans import saved_searches, search
from arrears.plans.search import Search
from arrears.sources.inputs import read_input
from arrears.sources.store import Store, quarantine_table_name

MID_SIZED_SERVICE_TAX = Search(
    nature="iss",
    min_balance=100,
    max_balance=50_000,
    min_year=2000,
    max_year=2023,
    sort_by="valor",
    sort_order="desc",
    skip=50,
    limit=50,
)


def search_debts(
    spark: SparkSession, source: str, as_of_year: int | None = None, **arguments: object
) -> DataFrame:
    """Return one page of debts, by default the 100 oldest. Accepts the arguments of ``Search``.

    Filtering, sorting and pagination arguments are optional; invalid values raise ``ValueError``
    before any data is read. Each row has its ``row_no`` among all matches, and the debt's number,
    balance, age, status code, nature and score.
    """
    year = resolve_reporting_year(as_of_year)
    criteria = Search(**arguments)
    return search.search_debts(open_warehouse(spark, source), criteria, year)


def search_debts_filtered(
    spark: SparkSession, source: str, as_of_year: int | None = None, **arguments: object
) -> DataFrame:
    """Return the second page of mid-sized service tax debts, sorted by descending balance.

    This preset combines text and range filters with sorting and pagination, and shows how to define
    a reusable search as a ``Search`` instance. Pass ``arguments`` to override its fields.
    """
    year = resolve_reporting_year(as_of_year)
    criteria = replace(MID_SIZED_SERVICE_TAX, **arguments)
    return search.search_debts(open_warehouse(spark, source), criteria, year)


def export_search_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Export all debts to JSON with row and page numbers, then read back and return the export.

    Fetching pages individually would scan the fact table once per page, so this numbers all rows
    once, by descending balance. Nulls are written explicitly, and each export overwrites the last.
    """
    year = resolve_reporting_year(as_of_year)
    pages = search.paginate_all_debts(open_warehouse(spark, source), as_of_year=year)
    with Store(spark, target).revision() as revision:
        return revision.replace("search_pages", pages, "json")


def validate_saved_searches(spark: SparkSession, source: str) -> DataFrame:
    """Validate the arguments of each saved search and report the first failed rule, if any.

    Lets users fix their searches before a batch runs. The rules are the same as for a single
    search: no minimum above its maximum, a supported sort field and direction, a non-negative skip,
    and a limit of at least 1.
    """
    return saved_searches.validate_searches(read_input(spark, source, "saved_searches"))


def answer_saved_searches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Run all valid saved searches, against ``warehouse`` if given, and quarantine invalid ones.

    The batch scans the fact table twice, regardless of the number of searches or their page
    offsets. Returns one row per search and debt on its page, with the columns of ``search_debts``.
    """
    year = resolve_reporting_year(as_of_year)
    validation = saved_searches.apply_search_rules(
        read_input(spark, source, "saved_searches")
    )
    with Store(spark, target).revision() as revision:
        revision.replace(quarantine_table_name("saved_searches"), validation.rejected)
    wh = open_warehouse(spark, warehouse or source)
    return saved_searches.execute_searches(wh, validation.accepted, year)


def lookup_debts_by_number(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Look up the debt for each logged request, using ``warehouse`` if given.

    Debt numbers are user input, so leading zeros and surrounding spaces are accepted. Duplicate
    requests produce a single row, and unmatched requests produce none.
    """
    year = resolve_reporting_year(as_of_year)
    requests = read_input(spark, source, "lookup_requests")
    return search.lookup_debts(
        open_warehouse(spark, warehouse or source), requests, year
    )


def debtor_details(
    spark: SparkSession, source: str, debtor_id: int | None = None
) -> DataFrame:
    """Return the name, type and tax id of every person with a debt, or of a single debtor.

    The result is a contact list, so indistinguishable records are deduplicated: those with the same
    type, no tax id, and names that differ only in case and accents.
    """
    return search.debtor_details(open_warehouse(spark, source), debtor_id)


def lookup_debtors_by_id(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Look up the debtor for each logged request, using ``warehouse`` if given.

    Returns one row per distinct request whose debtor has a debt. Persons without debts are not
    disclosed.
    """
    requests = read_input(spark, source, "lookup_requests")
    return search.lookup_debtors(open_warehouse(spark, warehouse or source), requests)
