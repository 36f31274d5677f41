"""Tables maintained incrementally from the debt change stream.

Changes can be late or duplicated, and none may be lost, so these queries use no watermark. State
grows with the number of distinct keys, so use the RocksDB state store on a cluster. Each query
processes all available data and returns the updated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from arrears.functions.groups import CANCELLED, IN_COLLECTION, PAID
from arrears.functions.values import MONEY_TYPE, sum_money
from arrears.operators.dedup import union_all
from arrears.operators.measures import lag
from arrears.operators.projection import create_empty_df
from arrears.operators.screening import ValidationResult, required
from arrears.operators.skew import find_column_hot_keys
from arrears.operators.slices import ordered_groups
from arrears.plans.updates import get_latest_changes, merge_changes, validate_changes
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import cached, materialize
from arrears.sources.store import Revision, Snapshot, Store, quarantine_table_name
from arrears.streaming.repeats import deduplicate_stream
from arrears.streaming.sink import AggregatedTable, KeyedTable, run_stream

# Structs compare field by field, so max picks the latest timestamp, then the highest change ID.
_STATE_COLUMNS = ("dat_situacao", "change_id", "cod_situacao_cda", "val_saldo")
_LATEST_STATE_SQL = f"max(struct({', '.join(_STATE_COLUMNS)}))"

CURRENT_DEBTS = AggregatedTable(
    "current_debts",
    {
        "num_cda": "bigint",
        "change_id": "bigint",
        "dat_situacao": "timestamp_ntz",
        "cod_situacao_cda": "bigint",
        "val_saldo": "decimal(18,4)",
        "changes": "bigint",
    },
    merges={
        **{field: f"{_LATEST_STATE_SQL}.{field}" for field in _STATE_COLUMNS},
        "changes": "sum(changes)",
    },
)
DEBT_STATES = KeyedTable(
    "debt_states",
    "num_cda",
    {
        "num_cda": "bigint",
        "data_situacao": "timestamp_ntz",
        "change_id": "bigint",
        "fk_natureza": "int",
        "valor_saldo": MONEY_TYPE,
    },
)
STATUS_EVENTS = KeyedTable(
    "status_events",
    "change_id",
    {
        "change_id": "bigint",
        "num_cda": "bigint",
        "dat_situacao": "timestamp_ntz",
        "status_group": "string",
    },
)
REOPENED_DEBTS = KeyedTable(
    "reopened_debts",
    "change_id",
    {
        "change_id": "bigint",
        "num_cda": "bigint",
        "reopened_at": "timestamp_ntz",
        "closed_change_id": "bigint",
        "closed_at": "timestamp_ntz",
        "closed_as": "string",
    },
)
NATURE_TOTALS = "nature_totals"
DAILY_CHANGES = "daily_status_changes"
LATE_CHANGES = "late_changes"

_DAILY_KEYS = {"status_day": "date", "cod_situacao_cda": "bigint"}
_DAILY_COUNTS = {"changes": "bigint", "debts": "bigint", "late_changes": "bigint"}


def current_debts(changes_df: DataFrame, store: Store) -> DataFrame:
    """Maintain each debt's latest state as delivered, with its count of distinct ``changes``."""
    validation = ValidationResult(
        changes_df, [required("num_cda"), required("dat_situacao")]
    )
    deduplicated_df = deduplicate_stream(
        validation.accepted.select("num_cda", *_STATE_COLUMNS)
    )
    rejected_df = validation.rejected.selectExpr("struct(*) AS rejected")

    def apply_batch(batch_df: DataFrame, revision: Revision) -> None:
        with cached(batch_df):
            valid_df = batch_df.where("rejected IS NULL").withColumn("changes", lit(1))
            CURRENT_DEBTS.upsert(revision, valid_df)
            quarantine_df = batch_df.where("rejected IS NOT NULL").select("rejected.*")
            revision.append(quarantine_table_name(CURRENT_DEBTS.name), quarantine_df)

    run_stream(
        union_all([deduplicated_df, rejected_df]),
        store,
        CURRENT_DEBTS.name,
        apply_batch,
        "update",
    )
    return CURRENT_DEBTS.read(store.snapshot())


def _aggregate_nature_totals(*dfs: DataFrame) -> DataFrame:
    agg_exprs = F.sum("debts").alias("debts"), sum_money("balance").alias("balance")
    return union_all(dfs).groupBy("fk_natureza").agg(*agg_exprs).where("debts > 0")


def _get_signed_contributions(states_df: DataFrame, sign: int = 1) -> DataFrame:
    return states_df.where("valor_saldo >= 0").selectExpr(
        "fk_natureza", f"{sign}L AS debts", f"{sign} * valor_saldo AS balance"
    )


def balance_by_nature(changes_df: DataFrame, wh: Warehouse, store: Store) -> DataFrame:
    """Maintain the debt count and balance per nature, initialized from the facts in ``wh``.

    Each batch subtracts the previous contributions of its debts and adds the new ones, so the
    totals never need a full recomputation.
    """
    if NATURE_TOTALS not in store.snapshot():
        with store.revision() as revision:
            DEBT_STATES.upsert(revision, wh.debts.withColumn("change_id", lit(None)))
            initial_df = _get_signed_contributions(DEBT_STATES.read(revision))
            revision.replace(NATURE_TOTALS, _aggregate_nature_totals(initial_df))

    def apply_batch(batch_df: DataFrame, revision: Revision) -> None:
        valid_df = validate_changes(batch_df, wh).accepted
        latest_df = materialize(get_latest_changes(valid_df.select(*DEBT_STATES.types)))
        with cached(
            DEBT_STATES.read(revision, among=latest_df.select("num_cda"))
        ) as before_df:
            after_df = DEBT_STATES.upsert(revision, merge_changes(before_df, latest_df))
            dfs = (
                revision[NATURE_TOTALS],
                _get_signed_contributions(after_df),
                _get_signed_contributions(before_df, -1),
            )
            revision.replace(NATURE_TOTALS, _aggregate_nature_totals(*dfs))

    run_stream(changes_df, store, NATURE_TOTALS, apply_batch)
    return wh.with_nature(store.snapshot()[NATURE_TOTALS]).selectExpr(
        "fk_natureza AS id_natureza", "natureza", "debts", "balance"
    )


def daily_status_changes(
    changes_df: DataFrame, store: Store, late_hours: int = 168
) -> DataFrame:
    """Count on-time changes, their distinct debts, and late changes per day and status.

    Lateness is based on each change's own arrival time, so it does not depend on batching.
    """
    flagged_df = changes_df.dropna(
        subset=["num_cda", "cod_situacao_cda", "dat_situacao"]
    ).selectExpr(
        "*",
        "date(dat_situacao) AS status_day",
        f"received_at > dat_situacao + INTERVAL {late_hours:d} HOURS AS is_late",
    )
    # Unpivot each change into one row for the change count and one for the debt count. A single
    # deduplication then covers both, leaving only rows that have not been counted yet.
    unpivoted_df = flagged_df.selectExpr(
        *_DAILY_KEYS,
        f"if(is_late, struct({', '.join(changes_df.columns)}), NULL) AS late",
        """stack(2,
            if(is_late, 'late_changes', 'changes'), change_id,
            if(is_late, NULL, 'debts'), num_cda
        ) AS (counter, counted)""",
    )
    deduplicated_df = deduplicate_stream(unpivoted_df.where("counter IS NOT NULL"))

    def read_summary(snapshot: Snapshot) -> DataFrame:
        if DAILY_CHANGES in snapshot:
            return snapshot[DAILY_CHANGES]
        return create_empty_df(store.spark, {**_DAILY_KEYS, **_DAILY_COUNTS})

    def apply_batch(batch_df: DataFrame, revision: Revision) -> None:
        with cached(batch_df):
            increment_exprs = (
                f"bigint(counter = '{name}') AS {name}" for name in _DAILY_COUNTS
            )
            counts_df = union_all(
                [
                    batch_df.selectExpr(*_DAILY_KEYS, *increment_exprs),
                    read_summary(revision),
                ]
            )
            agg_exprs = (F.sum(name).alias(name) for name in _DAILY_COUNTS)
            revision.replace(
                DAILY_CHANGES, counts_df.groupBy(*_DAILY_KEYS).agg(*agg_exprs)
            )
            revision.append(
                LATE_CHANGES, batch_df.where("late IS NOT NULL").select("late.*")
            )

    run_stream(deduplicated_df, store, DAILY_CHANGES, apply_batch, "update")
    return read_summary(store.snapshot())


def _find_reopened_debts(events_df: DataFrame) -> DataFrame:
    """Return the in-collection events that directly follow a debt's paid or cancelled event."""
    ordered_events = ordered_groups(
        events_df,
        ["num_cda"],
        ["dat_situacao", "change_id"],
        find_column_hot_keys(events_df, "num_cda"),
    )
    lagged_df = ordered_events.measure(
        before=lag("struct(change_id, dat_situacao, status_group)")
    ).rows
    was_closed = f"before.status_group IN ('{PAID}', '{CANCELLED}')"
    return lagged_df.where(
        f"status_group = '{IN_COLLECTION}' AND {was_closed}"
    ).selectExpr(
        "change_id",
        "num_cda",
        "dat_situacao AS reopened_at",
        "before.change_id AS closed_change_id",
        "before.dat_situacao AS closed_at",
        "before.status_group AS closed_as",
    )


def reopened_debts(changes_df: DataFrame, wh: Warehouse, store: Store) -> DataFrame:
    """Maintain an alert for each change that moves a paid or cancelled debt back into collection.

    A late change can fall anywhere in a debt's history, so alerts are recomputed for every debt
    in the batch, and those that no longer apply are retracted.
    """

    def apply_batch(batch_df: DataFrame, revision: Revision) -> None:
        status_df = wh.with_status(
            batch_df.withColumnRenamed("cod_situacao_cda", "fk_situacao")
        )
        status_df = status_df.select(*STATUS_EVENTS.types).dropna().distinct()
        affected_keys_df = (
            STATUS_EVENTS.upsert(revision, status_df).select("num_cda").distinct()
        )
        with cached(STATUS_EVENTS.read(revision, among=affected_keys_df)) as events_df:
            existing_alerts_df = REOPENED_DEBTS.read(
                revision, among=affected_keys_df
            ).select("change_id", "num_cda")
            alerts_df = _find_reopened_debts(events_df).join(
                existing_alerts_df, existing_alerts_df.columns, "full"
            )
            REOPENED_DEBTS.upsert(revision, alerts_df, removed="reopened_at IS NULL")

    run_stream(changes_df, store, REOPENED_DEBTS.name, apply_batch)
    return REOPENED_DEBTS.read(store.snapshot())
