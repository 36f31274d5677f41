"""Batch jobs for incremental debt file loads, debt changes and debtor deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears import model, updating
from arrears.jobs import resolve_reporting_year
from arrears.loading import ensure_bridge, ensure_facts, open_warehouse
from arrears.plans import debt_files, duplicates, history, updates
from arrears.plans.warehouse import Warehouse
from arrears.sources.inputs import InputFolder, read_input
from arrears.sources.scratch import materialize
from arrears.sources.store import Store, quarantine_table_name


def _quarantine_invalid_rows(
    lines: DataFrame, store: Store, invalid_predicate: str
) -> DataFrame:
    """Quarantine rows matching the SQL predicate, and return all rows without ``line_text``."""
    lines = materialize(lines)
    with store.revision() as revision:
        revision.replace(
            quarantine_table_name("debt_file_lines"), lines.where(invalid_predicate)
        )
    return lines.drop("line_text")


def read_debt_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw debt files into string columns and quarantine malformed lines.

    Column order, spelling and quoting vary by office, so each file is parsed using its own header.
    Returns one row per data line. Lines with invalid quoting or the wrong field count are flagged
    as ``malformed`` and have null values.
    """
    parsed = debt_files.read_lines(read_input(spark, source, "debt_file_lines"))
    return _quarantine_invalid_rows(parsed, Store(spark, target), "malformed")


def conform_debt_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cast raw debt file fields to their target types and quarantine lines that fail.

    Invalid values become null and are listed in ``bad_columns``, so a single line cannot fail the
    batch. Quarantined lines retain their original text.
    """
    parsed = debt_files.read_lines(read_input(spark, source, "debt_file_lines"))
    invalid_predicate = "malformed OR bad_columns <> ''"
    conformed = _quarantine_invalid_rows(
        debt_files.conform_lines(parsed), Store(spark, target), invalid_predicate
    )
    return conformed.where("NOT malformed").drop("malformed")


def append_debt_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new debts from raw files to the fact table and return the full table.

    Loads new registrations incrementally. Existing debts are never updated, so reloading a batch
    adds nothing. Invalid lines are quarantined, and each appended debt retains its ``file_id``.
    """
    tables = InputFolder(spark, source)
    store = Store(spark, target)
    ensure_facts(tables, store)
    updating.append_files(store, tables["debt_file_lines"])
    return store.snapshot()[model.FACTS.name].select(*model.FACTS.required, "file_id")


def upsert_debt_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert debt changes into the fact table and return the full table.

    The latest valid change inserts or updates each debt, or deletes it if the balance is negative.
    Changes older than the stored state are ignored, and invalid changes are quarantined. The merge
    is atomic and idempotent.
    """
    tables = InputFolder(spark, source)
    store = Store(spark, target)
    ensure_facts(tables, store)
    updating.apply_changes(store, tables["debt_changes"])
    return store.snapshot()[model.FACTS.name].select(*model.FACTS.required, "change_id")


def merge_duplicate_debtors(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate debtors that share a tax ID.

    The load stores duplicates separately, which splits a debtor's balance across records. The
    first record by line number survives, with the padded tax ID and all of the group's debt links.
    ``debtor_survivors`` maps each original ID to its surviving ID. The merge is idempotent.
    Returns one row per surviving debtor with their total balance.
    """
    feeds = InputFolder(spark, source)
    store = Store(spark, target)
    ensure_bridge(feeds, store)
    updating.merge_debtors(store, feeds)
    tables = store.snapshot()
    return duplicates.merged_debtors(
        Warehouse(tables), tables[updating.DEBTOR_SURVIVORS]
    )


def balance_movement_by_nature(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile each debt nature's balance before and after applying the changes.

    Breaks the difference down for accounting into debts inserted, removed, moved between natures
    and revalued. In each row, these movements reconcile ``opening`` to ``closing`` exactly.
    """
    wh = open_warehouse(spark, warehouse or source)
    changes = updates.validate_changes(read_input(spark, source, "debt_changes"), wh)
    movement = updates.compute_balance_movement(
        wh.debts, updates.get_latest_changes(changes.accepted)
    )
    return wh.with_nature(movement).selectExpr(
        "fk_natureza AS id_natureza", "natureza", *movement.columns[1:]
    )


def _read_feed_and_changes(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, source, "feed_debts"), read_input(
        spark, source, "debt_changes"
    )


def debt_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each debt's status history as consecutive validity periods (SCD Type 2).

    The fact table holds only the current state; this table supports point-in-time queries. Periods
    use event time rather than arrival time, and each debt's latest period is open-ended.
    """
    periods = history.status_history(*_read_feed_and_changes(spark, source))
    with Store(spark, target).revision() as revision:
        return revision.replace("status_history", periods)


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count status transitions and compute the mean time spent in the preceding status.

    Helps identify collection bottlenecks. Returns one row per pair of status codes, with its
    ``share`` of all transitions out of ``from_status``.
    """
    return history.count_status_transitions(*_read_feed_and_changes(spark, source))


def month_end_portfolio(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Compute month-end portfolio snapshots by status for the reporting year.

    Restates previously reported figures to include late-arriving changes. Returns one row per
    month and status code, with the debt count and balance as of month end.
    """
    year = resolve_reporting_year(as_of_year)
    return history.compute_month_end_portfolio(
        *_read_feed_and_changes(spark, source), year
    )


def closures_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and balance of debts paid or cancelled in each month.

    Closed debts often have a zero balance, so the fact table does not show the amount recovered or
    written off. The balance is therefore taken from the last state before closure. Debts already
    closed when first seen are included, and are also counted in ``unknown_balances``.
    """
    changes = read_input(spark, source, "debt_changes")
    return history.count_closures_by_month(open_warehouse(spark, source), changes)


def stale_lookups(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Flag logged debt lookups whose loaded status was stale at request time.

    The share of ``stale`` responses indicates how often changes need to be merged. Only changes
    received by the request time are considered. Facts are read from ``warehouse`` if given.
    """
    return history.get_statuses_as_of_requests(
        open_warehouse(spark, warehouse or source),
        read_input(spark, source, "debt_changes"),
        read_input(spark, source, "lookup_requests"),
    )
