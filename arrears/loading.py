"""Load the staging layer and star schema into a store, and read them back.

Rejected rows are written to each table's quarantine table with the rejection reason. Constraints
are checked on the written data before it is published; the completion marker is written last.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from arrears import model
from arrears.functions.values import MONEY_TOTAL_TYPE, sum_money
from arrears.operators.aggregates import create_labels_df
from arrears.operators.constraints import ConstraintViolation, enforce_constraints
from arrears.operators.dedup import union_all
from arrears.operators.projection import conform_types, create_empty_df
from arrears.operators.screening import ValidationResult
from arrears.parallel import map_concurrently, run_concurrently
from arrears.plans.audits import rejected_lines
from arrears.plans.staging import (
    KeyShuffleStaging,
    Staging,
    build_staging,
    merge_natures,
)
from arrears.plans.warehouse import (
    PlannedWarehouse,
    Warehouse,
    bridge_layout,
    build_warehouse,
)
from arrears.sources.buckets import BucketSpec
from arrears.sources.database import Database
from arrears.sources.inputs import (
    InputFolder,
    Tables,
    rejected_records_table_name,
    unreadable_values,
)
from arrears.sources.scratch import materialize, materialize_with_count
from arrears.sources.store import Revision, Snapshot, Store, quarantine_table_name
from arrears.updating import REMOVED_DEBTS, DEBTOR_SURVIVORS

_log = logging.getLogger(__name__)

UNREADABLE_VALUES = quarantine_table_name("unreadable_values")
# Store metadata keys: the later deliveries applied, and whether it was loaded table by table.
ADDED_DELIVERIES = "added_deliveries"
INCREMENTAL = "piecemeal"

# Maps each star schema table to its source staging tables.
STAR_SOURCES = {
    model.NATURES: [model.STAGED_NATURES],
    model.STATUSES: [model.STAGED_STATUSES],
    model.DEBTORS: [model.STAGED_INDIVIDUALS, model.STAGED_COMPANIES],
    model.FACTS: [model.STAGED_DEBTS],
    model.BRIDGE: [model.STAGED_LINKS],
}


class LoadRejectedError(Exception):
    """A strict load found ``violations`` and published nothing. Invalid lines are in ``folder``."""

    def __init__(self, violations: int, folder: str):
        super().__init__(f"{violations} faulty lines, listed in {folder}")
        self.violations, self.folder = violations, folder


def raw_lines_table_name(feed: str) -> str:
    """Return the name of the table of a code list's raw lines, which later deliveries extend."""
    return f"delivered/{feed}"


def read_stored_warehouse(store: Store) -> Warehouse:
    """Read the warehouse from a store. All tables are empty until the load is marked complete.

    A store initialized by updates or single-table loads needs no completion marker. Its existing
    tables are readable, and accessing a missing table raises ``KeyError``.
    """
    is_complete = store.is_complete()
    snapshot = store.snapshot()
    if is_complete or snapshot.notes.get(INCREMENTAL):
        return Warehouse(snapshot)
    _log.warning("%s holds no complete load and reads as empty", store.folder.location)
    empty_dfs = {
        table.name: create_empty_df(store.spark, table.types)
        for table in model.ALL_TABLES
    }
    empty_crosswalk = create_empty_df(
        store.spark, {"old_id": "bigint", "new_id": "int"}
    )
    return Warehouse({**empty_dfs, model.CROSSWALK: empty_crosswalk})


def open_staging(spark: SparkSession, folder: str) -> Staging:
    """Build the staging layer plan from the input tables in ``folder``."""
    return build_staging(InputFolder(spark, folder))


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a warehouse from a store or JDBC URL, or build its plan from an input folder."""
    if str(location).startswith("jdbc:"):
        return Warehouse(Database.from_settings(spark, location).tables())
    store = Store(spark, location)
    if store.is_complete() or (store.exists() and "feed_debts" not in store.snapshot()):
        return read_stored_warehouse(store)
    return build_warehouse(open_staging(spark, location))


def conform_to_table_schema(
    table: model.Table, rows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Select and cast the table's declared columns, keeping hidden columns and ``extra_cols``."""
    input_types = dict(rows.dtypes)
    extra_types = {
        name: input_types[name] for name in (*table.layout.hidden, *extra_cols)
    }
    return conform_types(rows, {**table.types, **extra_types})


def store_table(revision: Revision, table: model.Table, rows: DataFrame) -> DataFrame:
    """Write a table with its declared schema and layout, and return it read back from storage."""
    return revision.replace(
        table.name, conform_to_table_schema(table, rows), layout=table.layout
    )


def store_screened(
    revision: Revision,
    table: model.Table,
    screened: ValidationResult,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write and return the accepted rows, applying ``finish`` if given, and quarantine the rest.

    Expensive inputs are computed only once. Unless the accepted rows need ``finish`` or bucketing,
    that same pass writes them directly to the target table.
    """
    quarantine_name = quarantine_table_name(table.name)
    bucket_spec = BucketSpec.from_settings(revision.spark, table.layout.bucketed_by)
    if screened.costly and not (finish or bucket_spec):
        rows = conform_to_table_schema(
            table, screened.with_aside("rejected"), "rejected"
        )
        rejected = revision.replace_setting_aside(
            table.name, rows, "rejected", table.layout
        )
        revision.replace(
            quarantine_name, replace(screened, candidates=rejected).rejected
        )
        return revision[table.name]
    if screened.costly:
        screened = replace(screened, candidates=materialize(screened.candidates))
    accepted = finish(screened.accepted) if finish else screened.accepted
    stored, _ = run_concurrently(
        revision.spark,
        lambda: store_table(revision, table, accepted),
        lambda: revision.replace(quarantine_name, screened.rejected),
    )
    return stored


def store_code_lists(revision: Revision, wh: Warehouse) -> None:
    """Write the lookup tables for the fact keys: natures, statuses and the crosswalk."""
    run_concurrently(
        revision.spark,
        lambda: store_table(revision, model.NATURES, wh.natures),
        lambda: store_table(revision, model.STATUSES, wh.statuses),
        lambda: revision.replace(model.CROSSWALK, wh.crosswalk),
    )


def store_facts(revision: Revision, wh: PlannedWarehouse) -> DataFrame:
    """Write the fact table and its quarantine table, and drop the stale removed-debts table."""
    revision.forget(REMOVED_DEBTS)
    return store_screened(revision, model.FACTS, wh.fact_screening, wh.join_scores)


def store_bridge(
    revision: Revision, wh: PlannedWarehouse, facts: DataFrame, debtors: DataFrame
) -> DataFrame:
    """Write the bridge table between materialized facts and debtors, and read it back."""
    layout = bridge_layout(wh.hot_links["num_cda"])
    return revision.replace(
        model.BRIDGE.name, wh.bridge_between(facts, debtors), layout=layout
    )


def store_staged(revision: Revision, staging: Staging, table: model.Table) -> DataFrame:
    """Write a staging table, its quarantine table and any code list state later deliveries need."""
    is_natures = table is model.STAGED_NATURES
    feed = model.STAGING_TABLE_FEEDS[table]
    auxiliary_tables = {model.CROSSWALK: staging.crosswalk} if is_natures else {}
    if table in model.STAGED_CODE_LISTS:
        auxiliary_tables[raw_lines_table_name(feed)] = staging.feeds[feed]
    validation = staging.screening_to_store(table)
    transform = merge_natures if is_natures else None
    stored, *_ = run_concurrently(
        revision.spark,
        partial(store_screened, revision, table, validation, transform),
        *(partial(revision.replace, name, df) for name, df in auxiliary_tables.items()),
    )
    return stored


def store_staging(revision: Revision, staging: Staging) -> None:
    """Start a full load by writing the seven staging tables and their quarantine tables."""
    revision.notes |= {INCREMENTAL: False, ADDED_DELIVERIES: []}
    revision.forget(UNREADABLE_VALUES)
    parse_errors = unreadable_values(staging.feeds)
    writes = [
        partial(store_staged, revision, staging, table)
        for table in model.STAGING_TABLE_FEEDS
    ]
    if parse_errors is not None:
        writes.append(partial(revision.replace, UNREADABLE_VALUES, parse_errors))
    run_concurrently(revision.spark, *writes)


def store_dimensions(revision: Revision, wh: PlannedWarehouse) -> None:
    run_concurrently(
        revision.spark,
        lambda: store_screened(revision, model.DEBTORS, wh.debtor_screening),
        lambda: store_table(revision, model.NATURES, wh.natures),
        lambda: store_table(revision, model.STATUSES, wh.statuses),
    )


def store_star(revision: Revision) -> None:
    """Write the dimensions and facts, then the bridge; enforce constraints on all twelve tables."""
    revision.forget(DEBTOR_SURVIVORS)
    wh = build_warehouse(revision)
    facts, *_ = run_concurrently(
        revision.spark,
        lambda: store_facts(revision, wh),
        lambda: store_dimensions(revision, wh),
        lambda: enforce_constraints(list(model.STAGING_TABLE_FEEDS), revision),
        # Detect skewed link keys now so the bridge write doesn't have to wait for them.
        lambda: wh.hot_links,
    )
    store_bridge(revision, wh, facts, revision[model.DEBTORS.name])
    enforce_constraints(model.STAR_TABLES, revision)


def _load_from_staging(staging: Staging, store: Store) -> None:
    with store.revision() as revision:
        store_staging(revision, staging)
        store_star(revision)
    store.mark_complete()


def load(feeds: Tables, store: Store) -> None:
    """Load all twelve tables, atomically replacing any previous load."""
    _load_from_staging(KeyShuffleStaging(feeds), store)


def load_staging_layer(feeds: Tables, store: Store) -> None:
    """Publish the staging layer. If the store has a complete load, rebuild the star schema too."""
    with store.revision() as revision:
        store_staging(revision, KeyShuffleStaging(feeds))
        if store.is_complete():
            store_star(revision)


@contextmanager
def partial_revision(store: Store) -> Iterator[Revision]:
    """Yield a revision that replaces some tables, published only if referential integrity holds.

    Raises ``ConstraintViolation`` if a foreign key would be orphaned, or if a nature ID in an
    unchanged table would be remapped.
    """
    previous = store.snapshot()
    with store.revision() as revision:
        yield revision

        def is_unchanged(table: model.Table) -> bool:
            name = table.name
            return name in previous and previous.folders(name) == revision.folders(name)

        nature_id_tables = (
            model.STAGED_DEBTS,
            model.STAGED_NATURES,
            model.NATURES,
            model.FACTS,
        )
        if model.CROSSWALK in previous and any(map(is_unchanged, nature_id_tables)):
            mapping_cols = ["new_id", "nom_natureza_divida"]
            old, new = (
                tables[model.CROSSWALK].select(mapping_cols)
                for tables in (previous, revision)
            )
            if missing := old.subtract(new).first():
                raise ConstraintViolation(
                    f"nature {missing[0]} would no longer be {missing[1]!r}"
                )
        related_tables = {
            table: (table, *table.references.values()) for table in model.STAR_TABLES
        }
        affected_tables = [
            table
            for table, related in related_tables.items()
            if all(t.name in revision for t in related)
            and not all(map(is_unchanged, related))
        ]
        if affected_tables:
            enforce_constraints(affected_tables, revision)
        revision.notes.setdefault(INCREMENTAL, True)


def ensure_facts(feeds: Tables, store: Store) -> None:
    """If the fact table is missing, write the minimum updates need: unscored facts and code lists.

    If the store has the staging layer of an incomplete load, resume that load instead.
    """
    if has_staging_layer(store) and not store.is_complete():
        load_star_schema(store)
    if model.FACTS.name in store.snapshot():
        return
    wh = build_warehouse(build_staging(feeds))
    unscored = wh.debts.selectExpr("*", "double(NULL) AS prob_recuperacao")
    facts = conform_to_table_schema(model.FACTS, unscored, "cod_fase_cobranca")
    with partial_revision(store) as revision:
        run_concurrently(
            store.spark,
            lambda: revision.replace(
                model.FACTS.name, facts, layout=model.FACTS.layout
            ),
            lambda: store_code_lists(revision, wh),
        )


def ensure_bridge(feeds: Tables, store: Store) -> None:
    """Run ``ensure_facts``, then write the debtor and bridge tables if the bridge is missing."""
    ensure_facts(feeds, store)
    if model.BRIDGE.name in store.snapshot():
        return
    wh = build_warehouse(build_staging(feeds))
    with partial_revision(store) as revision:
        debtors = store_screened(revision, model.DEBTORS, wh.debtor_screening)
        store_bridge(revision, wh, revision[model.FACTS.name], debtors)


def land_csv_feeds(delivery: InputFolder, store: Store) -> None:
    """Publish a delivery's seven CSV feeds as typed tables, storing rejected records separately."""
    with store.revision() as revision:

        def land_feed(feed: str) -> None:
            records = delivery.csv_records(feed)
            landed = records.where("outcome = 'landed'").select(
                *model.INPUT_SCHEMAS[feed]
            )
            rejected = records.where("outcome <> 'landed'").drop(
                *model.FEED_SCHEMAS[feed]
            )
            revision.replace(feed, landed)
            revision.replace(rejected_records_table_name(feed), rejected)

        map_concurrently(store.spark, land_feed, model.FEED_SCHEMAS)


def has_staging_layer(store: Store) -> bool:
    """Return whether all staging tables have been published."""
    snapshot = store.snapshot()
    return all(table.name in snapshot for table in model.STAGING_TABLE_FEEDS)


def load_star_schema(store: Store) -> None:
    """Publish the star schema from the stored staging layer and mark the load complete."""
    with store.revision() as revision:
        store_star(revision)
    store.mark_complete()


def load_if_incomplete(
    feeds: Tables, store: Store, stop_after_staging: bool = False
) -> str:
    """Load a store unless it is complete, resuming from the staging layer if it exists.

    Returns 'skipped', 'loaded', or 'stopped' if ``stop_after_staging`` ended the load early.
    """
    if store.is_complete():
        return "skipped"
    if not has_staging_layer(store):
        load_staging_layer(feeds, store)
    if stop_after_staging:
        return "stopped"
    load_star_schema(store)
    return "loaded"


def find_invalid_lines(staging: Staging) -> DataFrame:
    """Return one row per input line that fails validation or CSV parsing."""
    parse_errors = unreadable_values(staging.feeds)
    rejected = rejected_lines(staging)
    if parse_errors is None:
        return rejected
    map_args = ", ".join(
        f"'{feed}', '{table.name}'" for table, feed in model.STAGING_TABLE_FEEDS.items()
    )
    malformed = (
        parse_errors.groupBy("feed", "line_no")
        .agg(F.min("column_name").alias("bad_column"))
        .selectExpr("*", f"map({map_args})[feed] AS target", "'unreadable' AS reason")
    )
    return union_all([rejected.join(malformed, ["feed", "line_no"], "anti"), malformed])


def load_if_valid(feeds: Tables, store: Store) -> dict[str, int]:
    """Load only if ``find_invalid_lines`` is empty. Return the invalid line count per table."""
    staging = KeyShuffleStaging(feeds)
    rejected_counts = dict(
        find_invalid_lines(staging).groupBy("target").count().collect()
    )
    if rejected_counts:
        _log.warning("load refused; rejected lines by table: %s", rejected_counts)
    else:
        _load_from_staging(staging, store)
    return {
        table.name: rejected_counts.get(table.name, 0) for table in model.ALL_TABLES
    }


def load_if_incomplete_and_valid(feeds: Tables, store: Store) -> str:
    """Run a strict load and return 'loaded', or 'skipped' if the store is already complete.

    Raises ``LoadRejectedError`` if any input line is invalid.
    """
    if store.is_complete():
        return "skipped"
    staging = KeyShuffleStaging(feeds)
    invalid_lines, invalid_count = materialize_with_count(find_invalid_lines(staging))
    if invalid_count:
        folder = store.folder.path(f"refused/{uuid4().hex}")
        invalid_lines.write.parquet(folder)
        raise LoadRejectedError(invalid_count, folder)
    _load_from_staging(staging, store)
    return "loaded"


def get_published_totals(store: Store) -> DataFrame:
    """Return one row with the published fact, debtor and bridge row counts and total balance."""
    wh = read_stored_warehouse(store)
    return union_all([wh.facts, wh.debtors, wh.bridge]).select(
        count("valor_saldo").alias("fact_rows"),
        count("id_devedor").alias("debtor_rows"),
        count("id_juncao").alias("bridge_rows"),
        sum_money("valor_saldo").alias("balance"),
    )


def get_table_totals(tables: Tables) -> DataFrame:
    """Return ``layer``, ``stored_rows`` and ``balance`` (if any) for each of the twelve tables."""

    def compute_totals(table: model.Table) -> DataFrame:
        balance_expr = f"coalesce(sum({table.balance}), 0)" if table.balance else "NULL"
        return tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{'warehouse' if table in model.STAR_TABLES else 'staging'}' AS layer",
            "count(*) AS stored_rows",
            f"CAST({balance_expr} AS {MONEY_TOTAL_TYPE}) AS balance",
        )

    return union_all(map(compute_totals, model.ALL_TABLES))


def reconcile_row_counts(
    tables: Snapshot, inputs: Mapping[model.Table, Iterable[DataFrame]]
) -> DataFrame:
    """Return the number of rows read, dropped, rejected and stored for each table."""
    labeled_dfs = [
        create_labels_df(tables.spark, "table_name", [table.name for table in inputs])
    ]
    for table, sources in inputs.items():
        parts = [
            *(("read", source) for source in sources),
            ("stored", tables[table.name]),
        ]
        if quarantine_table_name(table.name) in tables:
            parts.append(("rejected", tables[quarantine_table_name(table.name)]))
        label_expr = f"'{table.name}' AS table_name"
        labeled_dfs += [
            df.selectExpr(label_expr, f"'{part}' AS part") for part, df in parts
        ]
    counts = (
        expr(f"count_if(part = '{p}') AS {p}_rows")
        for p in ("read", "rejected", "stored")
    )
    return (
        union_all(labeled_dfs)
        .groupBy("table_name")
        .agg(*counts)
        .selectExpr(
            "table_name",
            "read_rows",
            "read_rows - rejected_rows - stored_rows AS dropped_rows",
            "rejected_rows",
            "stored_rows",
        )
    )
