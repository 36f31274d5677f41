"""Jobs that load the full warehouse, a single layer or a single table.

A single-table load is rejected if it would be inconsistent with the other tables in its store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from arrears import loading, model
from arrears.deliveries import add_delivery
from arrears.loading import open_staging, open_warehouse, partial_revision, store_staged
from arrears.operators.constraints import enforce_constraints
from arrears.operators.dedup import union_all
from arrears.operators.sizing import broadcast_if_small
from arrears.parallel import map_concurrently, run_concurrently
from arrears.plans.audits import rejected_lines
from arrears.plans.updates import classify_fact_changes
from arrears.plans.warehouse import build_warehouse
from arrears.publishing import copy_to_database
from arrears.sources.database import Database
from arrears.sources.inputs import InputFolder, rejected_records_table_name
from arrears.sources.scratch import materialize, materialize_all
from arrears.sources.store import Store, quarantine_table_name


def load_feeds_to_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a folder of seven CSV feeds into all twelve tables and report the stored totals.

    This is the main entry point. Rows that violate a constraint go to their table's quarantine
    with the reason, and malformed records or values go to ``quarantine/unreadable_values``; neither
    fails the load. Primary and foreign keys are validated before the tables are published together,
    and the completion marker is written last. ``files`` maps a feed to its file, folder or glob
    pattern when it has a non-standard name. Returns one row per table, with totals read back from
    the store.
    """
    store = Store(spark, target)
    loading.load(InputFolder(spark, source, files), store)
    return loading.get_table_totals(store.snapshot())


def land_csv_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest seven CSV feeds into typed tables with ``line_no``, rejecting only malformed records.

    Any job can then use ``target`` as its source without reparsing the CSV. Rejected records are
    saved with their raw text and errors, and a rerun overwrites everything. Returns one row per
    input record, read back from the store, with its ``outcome`` and, if it landed, its first
    numeric column, its first string column and any balance.
    """
    store = Store(spark, target)
    loading.land_csv_feeds(InputFolder(spark, source, files), store)
    tables, feed_reports = store.snapshot(), []
    for feed, schema in model.FEED_SCHEMAS.items():
        first_string_expr = next(
            (name for name in schema if schema[name] == "string"), "string(NULL)"
        )
        landed_df = tables[feed].selectExpr(
            "*",
            "'landed' AS outcome",
            f"{next(iter(schema))} AS first_value",
            f"{first_string_expr} AS first_text",
        )
        records = union_all([landed_df, tables[rejected_records_table_name(feed)]])
        feed_reports.append(records.withColumn("feed", lit(feed)))
    return union_all(feed_reports).select(
        "feed", "line_no", "outcome", "first_value", "first_text", "val_saldo"
    )


def load_strictly_once(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a delivery only if all of it is valid, skipping the load if the store is complete.

    Run this job at service startup. A complete store is detected before any feed is read. If the
    delivery is rejected, the invalid rows are written to a new folder under ``refused`` and
    ``LoadRejectedError`` is raised, so startup fails. Returns one row with the ``outcome`` and the
    published totals.
    """
    store = Store(spark, target)
    outcome = loading.load_if_incomplete_and_valid(
        InputFolder(spark, source, files), store
    )
    return loading.get_published_totals(store).select(
        lit(outcome).alias("outcome"), "*"
    )


def load_next_delivery(
    spark: SparkSession,
    source: str,
    target: str,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Incrementally load a new delivery of all seven feeds into an already loaded store.

    Deliveries are treated as one combined input: deduplication keeps the earlier row, and a row
    missing only its referenced code, debt or debtor is loaded once that arrives. Link ids are
    stable, and reloading a delivery is a no-op. Returns one row per fact, with its debtors and
    whether it was inserted, updated or unchanged.
    """
    store = Store(spark, target)
    previous_wh = loading.read_stored_warehouse(store)
    add_delivery(InputFolder(spark, source, files), store)
    return classify_fact_changes(previous_wh, loading.read_stored_warehouse(store))


def load_once(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load the feed tables unless the store is complete, finishing any interrupted load.

    The job is idempotent, so a scheduler can safely rerun it. Returns one row with the ``outcome``
    ('loaded' or 'skipped') and the published fact count, link count and total balance.
    """
    return _start_load(InputFolder(spark, source), Store(spark, target))


def load_once_with_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Simulate a restart by stopping a load after staging, then rerunning it twice.

    Demonstrates on real feeds that an incomplete store reads as empty, the second run completes it
    without duplicating rows, and the third is a no-op. Returns one row of published totals per
    ``attempt``.
    """
    feeds = InputFolder(spark, source)
    store = Store(spark, target)
    return union_all(
        _start_load(feeds, store, stop_after_staging=attempt == 1).selectExpr(
            f"{attempt} AS attempt", "*"
        )
        for attempt in (1, 2, 3)
    )


def _start_load(
    feeds: InputFolder, store: Store, stop_after_staging: bool = False
) -> DataFrame:
    outcome = loading.load_if_incomplete(feeds, store, stop_after_staging)
    status_cols = lit(outcome).alias("outcome"), lit(store.is_complete()).alias(
        "completed"
    )
    return loading.get_published_totals(store).select(
        *status_cols, "fact_rows", "bridge_rows", "balance"
    )


def load_or_refuse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only if no row violates a constraint, and report the violation count per table.

    Use this when an incomplete warehouse is worse than a stale one. All rows are validated before
    anything is written, so a rejected delivery leaves the previous load intact. Returns one row per
    table; ``published`` has the same value in every row.
    """
    violations = loading.load_if_valid(InputFolder(spark, source), Store(spark, target))
    values_sql = ", ".join(
        f"('{name}', {count}L)" for name, count in violations.items()
    )
    report = spark.sql(f"VALUES {values_sql} AS report(table_name, violations)")
    return report.withColumn("published", lit(not any(violations.values())))


def load_staging_layer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the seven staging tables and reconcile their row counts against the feeds.

    This is the first half of the load. Returns one row per table with the number of rows read,
    dropped as duplicates, quarantined and stored, so that no row is silently lost.
    """
    feeds = InputFolder(spark, source)
    store = Store(spark, target)
    loading.load_staging_layer(feeds, store)
    inputs_by_table = {
        table: [feeds[feed]] for table, feed in model.STAGING_TABLE_FEEDS.items()
    }
    return loading.reconcile_row_counts(store.snapshot(), inputs_by_table)


def load_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the star schema from the stored staging tables, staging ``source`` first if none exist.

    This is the second half of the load and can be rerun without the feeds. Returns one row per
    table with the number of staged rows read, dropped, quarantined and stored.
    """
    store = Store(spark, target)
    if not loading.has_staging_layer(store):
        loading.load_staging_layer(InputFolder(spark, source), store)
    loading.load_star_schema(store)
    tables = store.snapshot()
    inputs_by_table = {
        table: [tables[staging_table.name] for staging_table in staging_tables]
        for table, staging_tables in loading.STAR_SOURCES.items()
    }
    return loading.reconcile_row_counts(tables, inputs_by_table)


def list_rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List all rejected rows and quarantine the raw rows per feed so they can be sent upstream.

    Each row gives the feed, line number, target table and first invalid column, so that the record
    can be located and fixed in the source system. Rows that are only filtered out, such as
    duplicates and negative balances, are not errors and are not listed.
    """
    staging = open_staging(spark, source)
    rejected_df = materialize(rejected_lines(staging))
    with Store(spark, target).revision() as revision:

        def quarantine_raw_rows(feed: str) -> None:
            violations = broadcast_if_small(
                rejected_df.where(f"feed = '{feed}'").drop("feed")
            )
            revision.replace(
                quarantine_table_name(feed),
                staging.feeds[feed].join(violations, "line_no"),
            )

        map_concurrently(spark, quarantine_raw_rows, model.FEED_SCHEMAS)
    return rejected_df.drop("reason")


def copy_warehouse_to_database(
    spark: SparkSession, source: str, url: str | None = None
) -> DataFrame:
    """Copy the star schema and its keys to a database, and verify the copy by reading it back.

    This supports SQL-only tools. The connection URL comes from ``url`` or from the settings that
    ``Database`` reads. Existing copies are overwritten. Returns one row per table with its row
    count, null count and total balance in the database; the job fails unless ``differing_rows`` is
    0. A ``ColumnWidened`` warning is emitted when a value needs a wider column than declared.
    """
    database = Database.from_settings(spark, url)
    dependency_order = [
        [model.NATURES, model.STATUSES, model.DEBTORS],
        [model.FACTS],
        [model.BRIDGE],
    ]
    return copy_to_database(
        open_warehouse(spark, source).pinned_tables(), dependency_order, database
    )


def copy_staging_to_database(
    spark: SparkSession, source: str, url: str | None = None
) -> DataFrame:
    """Copy the seven staging tables and their keys to a database, and verify the copy.

    Operational systems need the normalised layer, which retains negative balances, the collection
    phase and all links. Behaviour and output match ``copy_warehouse_to_database``.
    """
    database = Database.from_settings(spark, url)
    store = Store(spark, source)
    is_staged = loading.has_staging_layer(store)
    tables = (
        store.snapshot() if is_staged else materialize_all(open_staging(spark, source))
    )
    projected_dfs = {
        table.name: tables[table.name].select(*table.columns)
        for table in model.STAGING_TABLE_FEEDS
    }
    return copy_to_database(projected_dfs, [list(model.STAGING_TABLE_FEEDS)], database)


def _stage_table(
    spark: SparkSession, source: str, target: str | None, table: model.Table
) -> DataFrame:
    staging = open_staging(spark, source)
    with partial_revision(Store(spark, target)) as revision:
        if table is model.STAGED_DEBTS:
            revision.replace(model.CROSSWALK, staging.crosswalk)
        return store_staged(revision, staging, table)


def stage_debts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean and stage the first row for each debt.

    Entry timestamps are clamped, nature codes are mapped to merged ids and balances are rounded to
    cents. A first row with a missing required value, an unknown nature or an oversized value is
    quarantined, with no fallback to a later duplicate. Returns the table ``cda``.
    """
    return _stage_table(spark, source, target, model.STAGED_DEBTS)


def stage_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the first recovery score for each debt.

    Keeping one row per debt prevents fan-out when joining scores to facts. NaN becomes null, and
    rows without a debt number are quarantined. Returns the table ``probabilidades``.
    """
    return _stage_table(spark, source, target, model.STAGED_SCORES)


def stage_links(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the debt-person links unchanged, rejecting only incomplete ones.

    Duplicates and orphans are kept so that links excluded from the bridge table can be traced
    later. Rows missing either key are quarantined. Returns the table ``cda_devedores``.
    """
    return _stage_table(spark, source, target, model.STAGED_LINKS)


def stage_individuals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage one row per individual, keeping only the first occurrence of each tax id.

    Later individuals with the same CPF are kept with a null CPF, so that tax ids are unique and no
    debt loses its debtor. Rows with a missing or oversized value are quarantined. Returns the table
    ``devedores_pf``.
    """
    return _stage_table(spark, source, target, model.STAGED_INDIVIDUALS)


def stage_companies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage one row per company, keeping only the first occurrence of each tax id.

    Applies the ``stage_individuals`` rules to the CNPJ. Returns the table ``devedores_pj``.
    """
    return _stage_table(spark, source, target, model.STAGED_COMPANIES)


def _load_code_list(
    spark: SparkSession, source: str, target: str | None, dimension: model.Table
) -> DataFrame:
    with partial_revision(Store(spark, target)) as revision:
        store_staged(
            revision, open_staging(spark, source), *loading.STAR_SOURCES[dimension]
        )
        return loading.store_table(
            revision, dimension, build_warehouse(revision).table(dimension)
        )


def load_natures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the nature staging and dimension tables, deduplicated by name with new surrogate keys.

    The source lists the same debt type under several codes, which would split it in every report.
    Identical names are merged into one nature, with ids assigned in order of first appearance. Rows
    missing a code or a name are quarantined. Returns the table ``dim_naturezas``.
    """
    return _load_code_list(spark, source, target, model.NATURES)


def load_statuses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the status staging and dimension tables with one row per status code.

    Rows missing a code or a name are quarantined, as are duplicates of a code, which could define
    it differently. Returns the table ``dim_situacoes``.
    """
    return _load_code_list(spark, source, target, model.STATUSES)


def nature_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Map each nature code in the feed to its merged id.

    Use it to rekey any other data that carries the source's codes. A code listed under several
    names maps to the last one, so joining to this crosswalk never causes fan-out.
    """
    return open_staging(spark, source).crosswalk.toDF("old_id", *model.NATURES.columns)


def load_dim_debtors(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load individuals and companies into one dimension with unique ids and tax ids.

    Links do not include the person type, so each id must identify a single debtor; the individual
    takes precedence when ids collide. A company that shares a tax id with an individual is
    quarantined. Returns the table ``dim_devedores``.
    """
    wh = build_warehouse(open_staging(spark, source))
    with partial_revision(Store(spark, target)) as revision:
        return loading.store_screened(revision, model.DEBTORS, wh.debtor_screening)


def load_fact_debts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the fact table with cleaned debts and their scores, excluding negative balances.

    All reports are built on this table. Debts with a missing status timestamp or an unknown status
    are quarantined; unscored, paid and cancelled debts are kept. The primary key, required columns
    and both foreign keys are validated before publishing. Returns the table ``fatos_cdas``.
    """
    wh = build_warehouse(open_staging(spark, source))
    with partial_revision(Store(spark, target)) as revision:
        _, facts = run_concurrently(
            spark,
            lambda: loading.store_code_lists(revision, wh),
            lambda: loading.store_facts(revision, wh),
        )
    return facts


def load_debt_debtor_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the debt-debtor bridge table, dropping duplicates and orphans.

    A debt can have several debtors, so links are stored separately from the facts to avoid double
    counting. Pairs get consecutive ids starting at 1 and are validated against both parent tables
    before publishing. Returns the table ``jun_cdas_devedores``.
    """
    wh = build_warehouse(open_staging(spark, source))
    parents = materialize_all(
        {
            model.FACTS.name: wh.debts.select(model.FACTS.key),
            model.DEBTORS.name: wh.debtors.select(model.DEBTORS.key),
        }
    )
    with partial_revision(Store(spark, target)) as revision:
        bridge = loading.store_bridge(revision, wh, *parents.values())
        enforce_constraints([model.BRIDGE], {**parents, model.BRIDGE.name: bridge})
    return bridge
