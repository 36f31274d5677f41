"""Incrementally load a new delivery of the seven feeds into a fully loaded store.

The result matches a full load of all deliveries in order, without rereading the earlier feeds. The
store has all the required state: its tables and quarantine tables hold every key and tax id seen so
far, rows that reference a missing code, debt or debtor are retained for reprocessing, and each
staged debt keeps its source nature code.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit

from arrears import loading, model
from arrears.operators.constraints import enforce_constraints
from arrears.operators.dedup import union_all
from arrears.operators.joins import remap_key
from arrears.operators.sieve import split_by_possible_match
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.skew import skew_aware_join
from arrears.parallel import map_concurrently, run_concurrently
from arrears.plans.staging import build_staging
from arrears.plans.warehouse import (
    PlannedWarehouse,
    build_warehouse,
    is_updated,
    build_bridge_with_ids,
)
from arrears.sources.inputs import Tables, unreadable_values
from arrears.sources.scratch import materialize
from arrears.sources.store import Revision, Store, quarantine_table_name
from arrears.updating import (
    BRIDGE,
    DEBTORS,
    FACTS,
    REMOVED_DEBTS,
    DEBTOR_SURVIVORS,
    get_max_link_id,
    replace_bridge,
    replace_facts,
)


def _fingerprint_feeds(feeds: Tables) -> str:
    """Return a fingerprint of the feed rows, independent of how they are split into files."""
    row_hashes = union_all(
        feeds[feed].selectExpr(f"xxhash64('{feed}', to_json(struct(*))) AS hash")
        for feed in model.FEED_SCHEMAS
    )
    return "-".join(map(str, row_hashes.agg(count("*"), bit_xor("hash")).first()))


def _get_existing_values(
    revision: Revision, table: model.Table, column: str
) -> DataFrame:
    """Return the non-null values of a unique column from a table and its quarantine table."""
    tables = revision[table.name], revision[quarantine_table_name(table.name)]
    return union_all(df.select(column) for df in tables).dropna()


def _select_rows_to_stage(
    revision: Revision, feeds: Tables, table: model.Table
) -> DataFrame:
    """Return a code list's full history, or a large feed deduplicated against earlier loads."""
    feed = model.STAGING_TABLE_FEEDS[table]
    incoming = feeds[feed]
    if table in model.STAGED_CODE_LISTS:
        existing = revision[loading.raw_lines_table_name(feed)]
        max_line_no = existing.agg(F.max("line_no")).first()[0] or 0
        min_line_no = incoming.agg(F.min("line_no")).first()[0] or 0
        shifted = incoming.withColumn(
            "line_no", col("line_no") + (max_line_no + 1 - min_line_no)
        )
        return union_all([existing, shifted])
    if table.key:
        existing_keys = _get_existing_values(revision, table, table.key)
        incoming = skew_aware_join(
            incoming, existing_keys, table.key, "anti", "line_no"
        )
    if table is model.STAGED_DEBTS:
        quarantined = revision[quarantine_table_name(table.name)].where(
            "num_cda IS NOT NULL"
        )
        return union_all(
            [incoming, quarantined.select(*incoming.columns).to(incoming.schema)]
        )
    for kind in (kind for kind in model.PERSON_KINDS if kind.table is table):
        existing_tax_ids = _get_existing_values(
            revision, table, kind.tax_id
        ).withColumn("taken", lit(True))
        incoming = materialize(incoming)
        with_tax_id = incoming.where(f"{kind.tax_id} IS NOT NULL")
        flagged = skew_aware_join(
            with_tax_id, existing_tax_ids, kind.tax_id, "left", "line_no"
        )
        nullified = flagged.withColumn(
            kind.tax_id, expr(f"if(taken, NULL, {kind.tax_id})")
        )
        return union_all(
            [incoming.where(f"{kind.tax_id} IS NULL"), nullified.drop("taken")]
        )
    return incoming


def _update_staging(revision: Revision, feeds: Tables) -> None:
    """Rebuild the staged code lists and append new rows to the other staging tables."""
    spark, debts = revision.spark, model.STAGED_DEBTS
    staging_inputs = map_concurrently(
        spark,
        lambda table: _select_rows_to_stage(revision, feeds, table),
        model.STAGING_TABLE_FEEDS,
    )
    staging = build_staging(
        dict(zip(model.STAGING_TABLE_FEEDS.values(), staging_inputs))
    )
    # Quarantined debts are revalidated because their nature code may now be in the code list.
    null_key_debts = revision[quarantine_table_name(debts.name)].where(
        "num_cda IS NULL"
    )
    revision.replace(quarantine_table_name(debts.name), null_key_debts)
    # If a code is redelivered under another name, remap the existing debts that use it.
    if not revision[model.CROSSWALK].subtract(staging.crosswalk).isEmpty():
        stored = revision.with_hidden_columns(debts.name)
        unmapped = stored.drop("id_natureza_divida")
        nature_column = "id_natureza_divida"
        remapped = remap_key(
            unmapped, model.SOURCE_NATURE, staging.crosswalk, into=nature_column
        )
        loading.store_table(revision, debts, remapped)

    def write_staging_table(table: model.Table) -> None:
        if table in model.STAGED_CODE_LISTS:
            loading.store_staged(revision, staging, table)
            return
        screening = staging.screening_to_store(table)
        screening = replace(screening, candidates=materialize(screening.candidates))
        revision.append(
            table.name,
            loading.conform_to_table_schema(table, screening.accepted),
            table.layout,
        )
        revision.append(quarantine_table_name(table.name), screening.rejected)

    map_concurrently(spark, write_staging_table, model.STAGING_TABLE_FEEDS)


def _upsert_facts(revision: Revision, warehouse: PlannedWarehouse) -> None:
    """Insert new facts and refresh scores and natures, preserving changes made by updates.

    Only debt numbers, scores and natures are compared. Full rows are fetched for those that differ.
    """
    stored = revision[FACTS]
    known_debts = union_all(
        revision[name] for name in (FACTS, REMOVED_DEBTS) if name in revision
    )
    new_keys = warehouse.debts.select("num_cda").join(
        known_debts.select("num_cda"), "num_cda", "anti"
    )
    natures = revision[model.STAGED_DEBTS.name].select("num_cda", "id_natureza_divida")
    tracked_struct = "struct(fk_natureza, prob_recuperacao)"
    previous = stored.selectExpr(
        "num_cda",
        "ano_inscricao",
        f"{tracked_struct} AS was",
        f"{is_updated(stored)} AS updated",
    )
    remapped = previous.join(natures, "num_cda", "left").selectExpr(
        "num_cda",
        "ano_inscricao AS stored_year",
        "was",
        "if(updated, was.fk_natureza, id_natureza_divida) AS fk_natureza",
    )
    modified = (
        warehouse.join_scores(remapped).where(f"{tracked_struct} <> was").drop("was")
    )
    changes = materialize(union_all([modified, warehouse.join_scores(new_keys)]))
    updates = changes.where("stored_year IS NOT NULL")
    inserts = changes.where("stored_year IS NULL").select("num_cda", "prob_recuperacao")

    def fetch_full_rows(changed: DataFrame, source: DataFrame) -> DataFrame:
        missing_columns = [
            column for column in source.columns if column not in changed.columns
        ]
        candidates, _ = split_by_possible_match(
            source.select("num_cda", *missing_columns), changed, "num_cda"
        )
        return candidates.join(changed, "num_cda")

    upserts = [
        fetch_full_rows(updates, stored),
        fetch_full_rows(inserts, warehouse.debts.drop("cod_fase_cobranca")),
    ]
    replace_facts(revision, updates, union_all(upserts))


def _update_bridge(revision: Revision, warehouse: PlannedWarehouse) -> None:
    """Insert new bridge links and delete stale ones, preserving the ids of the rest.

    A link is deleted only when a new individual has replaced a company with the same id.
    """
    bridge = revision[BRIDGE]
    join_keys = ["fk_cda", "fk_devedor"]
    pairs = warehouse.links_between(revision[FACTS], revision[DEBTORS]).toDF(*join_keys)
    expected = pairs.selectExpr("*", "true AS wanted")
    existing = bridge.selectExpr(*join_keys, "true AS held")
    changes = materialize(
        expected.join(existing, join_keys, "full").where(
            "wanted IS NULL OR held IS NULL"
        )
    )
    deletes = materialize(changes.where("held").select(join_keys))
    if not deletes.isEmpty():
        replace_bridge(
            revision, bridge.join(broadcast_if_small(deletes), join_keys, "anti")
        )
    inserts = changes.where("wanted").select(join_keys).toDF("num_cda", "id_devedor")
    revision.append(
        BRIDGE,
        build_bridge_with_ids(inserts, after=get_max_link_id(bridge)),
        model.BRIDGE.layout,
    )


def add_delivery(feeds: Tables, store: Store) -> None:
    """Update all twelve tables in one revision, skipping a delivery that was already added."""
    if not store.is_complete() or DEBTOR_SURVIVORS in store.snapshot():
        raise ValueError(
            "a delivery can be added only to a complete load with unmerged debtors"
        )
    unreadable = unreadable_values(feeds)
    fingerprint = _fingerprint_feeds(feeds)
    loaded_fingerprints = store.snapshot().notes.get(loading.ADDED_DELIVERIES, [])
    if fingerprint in loaded_fingerprints:
        return
    with store.revision() as revision:
        if unreadable is not None:
            revision.append(loading.UNREADABLE_VALUES, unreadable)
        _update_staging(revision, feeds)
        warehouse = build_warehouse(revision)
        run_concurrently(
            store.spark,
            lambda: loading.store_dimensions(revision, warehouse),
            lambda: _upsert_facts(revision, warehouse),
            lambda: revision.replace(
                quarantine_table_name(FACTS), warehouse.fact_screening.rejected
            ),
        )
        _update_bridge(revision, warehouse)
        enforce_constraints(model.ALL_TABLES, revision)
        revision.notes[loading.ADDED_DELIVERIES] = [*loaded_fingerprints, fingerprint]
