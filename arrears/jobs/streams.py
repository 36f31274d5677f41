"""Streaming jobs. Each processes the files added since its last run on the same ``target``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.loading import open_warehouse
from arrears.sources.inputs import stream_input
from arrears.sources.store import Store
from arrears.streaming import changes, feeds


def stream_load_debts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally load the fact table from the debt and score streams.

    Records may arrive out of order: a score long before or after its debt, or a debt's first line
    after its second. The table always matches a batch load of all records received so far.
    """
    return feeds.load_debts(
        stream_input(spark, source, "feed_debts"),
        stream_input(spark, source, "feed_scores"),
        open_warehouse(spark, source),
        Store(spark, target),
    )


def stream_debtor_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Add streamed links to the bridge table and update each debtor's debt count and balance.

    Facts and debtors are static, read from ``warehouse`` if given. Debt-debtor pairs are
    deduplicated across all micro-batches, and only the debtors in each micro-batch are rewritten.
    """
    links = stream_input(spark, source, "feed_links")
    wh = open_warehouse(spark, warehouse or source)
    return feeds.debtor_balances(links, wh, Store(spark, target))


def stream_current_debts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each debt's latest state from a change stream with late and duplicate events.

    Gives service desks the current state without waiting for a merge. Late changes are counted but
    never overwrite newer state. Changes without a debt number or event time are quarantined.
    """
    return changes.current_debts(
        stream_input(spark, source, "debt_changes"), Store(spark, target)
    )


def stream_balance_by_nature(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally update the debt count and balance of each nature from the change stream.

    Totals are initialized from the fact table and follow the rules of ``upsert_debt_changes``. Each
    change retracts its debt's previous contribution, so no full recomputation is needed.
    """
    stream = stream_input(spark, source, "debt_changes")
    wh = open_warehouse(spark, warehouse or source)
    return changes.balance_by_nature(stream, wh, Store(spark, target))


def stream_daily_status_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count changes per day and status, separating those that arrive more than a week late.

    Daily counts must be final once reported. Late changes are counted in a separate column and
    written to the ``late_changes`` table.
    """
    stream = stream_input(spark, source, "debt_changes")
    return changes.daily_status_changes(stream, Store(spark, target))


def stream_reopened_debts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain an alert for every paid or cancelled debt that returns to collection.

    Dunning someone who has paid is a costly mistake, so each reopening should be reviewed. A late
    change is inserted into the debt's history in event-time order and may raise or retract an
    alert.
    """
    stream = stream_input(spark, source, "debt_changes")
    wh = open_warehouse(spark, warehouse or source)
    return changes.reopened_debts(stream, wh, Store(spark, target))
