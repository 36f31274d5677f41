"""Incremental updates to a stored warehouse. Each update is committed as one store revision.

New records are validated against the stored code lookup tables, so their keys match the
dimensions. An update rewrites only the year partitions in which an existing fact changes, and
rewrites the bridge only if a link must be removed. Staging tables are left unchanged as a record
of what the feeds delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import model
from arrears.operators.constraints import enforce_constraints
from arrears.operators.dedup import union_all
from arrears.operators.sieve import split_by_possible_match
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.skew import skew_aware_join, find_column_hot_keys
from arrears.parallel import run_concurrently
from arrears.plans.debt_files import conform_lines, read_lines
from arrears.plans.duplicates import remap_to_survivors, with_survivors
from arrears.plans.updates import (
    get_applied_changes,
    get_latest_changes,
    find_new_debts,
    validate_changes,
    validate_file_debts,
)
from arrears.plans.warehouse import Warehouse, bridge_layout, build_bridge_with_ids
from arrears.sources.inputs import Tables
from arrears.sources.scratch import materialize
from arrears.sources.store import Revision, Store, quarantine_table_name

FACTS = model.FACTS.name
BRIDGE = model.BRIDGE.name
DEBTORS = model.DEBTORS.name
# Tombstones: the last state of each debt deleted by a change.
REMOVED_DEBTS = "removed_debts"
# Maps each ``old_id`` to its surviving ``id_devedor`` after debtors are merged.
DEBTOR_SURVIVORS = "debtor_survivors"


def _filter_by_debts(
    df: DataFrame, debts_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi- or anti-join ``df``, which has one row per debt, to the materialized ``debts_df``."""
    return df.join(broadcast_if_small(debts_df.select("num_cda")), "num_cda", how)


def _with_staged_scores(revision: Revision, debts_df: DataFrame) -> DataFrame:
    if model.STAGED_SCORES.name not in revision:
        return debts_df
    scores_df = _filter_by_debts(revision[model.STAGED_SCORES.name], debts_df)
    return debts_df.drop("prob_recuperacao").join(scores_df, "num_cda", "left")


def replace_facts(
    revision: Revision, deletes_df: DataFrame, inserts_df: DataFrame
) -> None:
    """Delete the debts in ``deletes_df`` from their ``stored_year`` and insert ``inserts_df``.

    Facts known to be unaffected are already partitioned by year and are copied without a shuffle.
    """

    def merge_facts(existing_df: DataFrame) -> DataFrame:
        candidates_df, unaffected_df = split_by_possible_match(
            existing_df, deletes_df, "num_cda"
        )
        merged_df = union_all(
            [
                _filter_by_debts(candidates_df, deletes_df, "anti"),
                inserts_df.drop("stored_year"),
            ]
        )
        return union_all(
            [
                merged_df.hint("rebalance", model.FACTS.layout.partitioned_by),
                unaffected_df,
            ]
        )

    years = [year for (year,) in deletes_df.select("stored_year").distinct().collect()]
    revision.rewrite(FACTS, years, merge_facts, model.FACTS.layout, gather=False)


def replace_bridge(revision: Revision, links_df: DataFrame) -> None:
    """Overwrite the bridge with ``links_df``, a possibly modified subset of the stored links."""
    layout = bridge_layout(find_column_hot_keys(revision[BRIDGE], "fk_cda"))
    revision.replace(BRIDGE, links_df.select(*model.BRIDGE.columns), layout=layout)


def get_max_link_id(bridge_df: DataFrame) -> int:
    return bridge_df.agg(F.max("id_juncao")).first()[0] or 0


def _add_staged_links(revision: Revision, debts_df: DataFrame) -> None:
    """Append the staged links of newly inserted debts to the bridge."""
    if (
        BRIDGE not in revision
        or model.STAGED_LINKS.name not in revision
        or debts_df.isEmpty()
    ):
        return
    staged_df = revision[model.STAGED_LINKS.name].toDF("num_cda", "id_devedor")
    links_df = skew_aware_join(
        staged_df, debts_df.select("num_cda"), "num_cda", "semi", "id_devedor"
    )
    if DEBTOR_SURVIVORS in revision:
        links_df = remap_to_survivors(
            links_df, "id_devedor", revision[DEBTOR_SURVIVORS], spread_by="num_cda"
        )
    debtors_df = revision[DEBTORS].select("id_devedor")
    matched_df = skew_aware_join(
        materialize(links_df.distinct()), debtors_df, "id_devedor", "semi", "num_cda"
    )
    new_links_df = build_bridge_with_ids(
        matched_df, after=get_max_link_id(revision[BRIDGE])
    )
    if not new_links_df.isEmpty():
        revision.append(BRIDGE, new_links_df, model.BRIDGE.layout)


def _remove_links(revision: Revision, debts_df: DataFrame) -> None:
    if BRIDGE not in revision or debts_df.isEmpty():
        return

    def filter_links(how: str) -> DataFrame:
        debt_keys_df = debts_df.selectExpr("num_cda AS fk_cda")
        return skew_aware_join(
            revision[BRIDGE], debt_keys_df, "fk_cda", how, "fk_devedor"
        )

    if not filter_links("semi").isEmpty():
        replace_bridge(revision, filter_links("anti"))


def append_files(store: Store, lines_df: DataFrame) -> None:
    """Append the debts from raw files that are not yet stored, each with its ``file_id``.

    Existing facts are never updated or rewritten, so the append is idempotent. A debt deleted by
    an earlier change counts as new and is reinserted. New debts get their staged scores and links.
    The quarantine table holds the rejected lines from the latest delivery.
    """
    conformed_df = materialize(conform_lines(read_lines(lines_df)))
    with store.revision() as revision:
        validation = validate_file_debts(conformed_df, Warehouse(revision))
        new_debts_df, _ = run_concurrently(
            store.spark,
            lambda: materialize(find_new_debts(validation.accepted, revision[FACTS])),
            lambda: revision.replace(
                quarantine_table_name("debt_file_lines"), validation.rejected
            ),
        )
        revision.append(
            FACTS, _with_staged_scores(revision, new_debts_df), model.FACTS.layout
        )
        _add_staged_links(revision, new_debts_df)
        if REMOVED_DEBTS in revision:
            revision.replace(
                REMOVED_DEBTS,
                _filter_by_debts(revision[REMOVED_DEBTS], new_debts_df, "anti"),
            )


def apply_changes(store: Store, changes_df: DataFrame) -> None:
    """Insert, update or delete facts by their latest valid change, recording its ``change_id``.

    Inserted debts get their staged scores and links. Deleted debts are removed from the bridge
    and kept as tombstones, so out-of-order or duplicate deliveries produce the same facts.
    """
    with store.revision() as revision:
        validation = validate_changes(changes_df, Warehouse(revision))
        latest_df, _ = run_concurrently(
            store.spark,
            lambda: materialize(get_latest_changes(validation.accepted)),
            lambda: revision.replace(
                quarantine_table_name("debt_changes"), validation.rejected
            ),
        )
        tombstone_dfs = [revision[REMOVED_DEBTS]] if REMOVED_DEBTS in revision else []
        existing_df = revision[FACTS].selectExpr("*", "ano_inscricao AS stored_year")
        affected_df = _filter_by_debts(
            union_all([existing_df, *tombstone_dfs]), latest_df
        )
        changed_df = materialize(get_applied_changes(affected_df, latest_df))
        matched_df = changed_df.where("stored_year IS NOT NULL")
        inserts_df = changed_df.where("stored_year IS NULL AND valor_saldo >= 0")
        upsert_dfs = [
            matched_df.where("valor_saldo >= 0"),
            _with_staged_scores(revision, inserts_df),
        ]
        tombstone_dfs = [
            _filter_by_debts(df, changed_df, "anti") for df in tombstone_dfs
        ]
        tombstone_dfs.append(changed_df.where("valor_saldo < 0").drop("stored_year"))

        def update_bridge() -> None:
            _add_staged_links(revision, inserts_df)
            _remove_links(revision, matched_df.where("valor_saldo < 0"))

        run_concurrently(
            store.spark,
            lambda: replace_facts(revision, matched_df, union_all(upsert_dfs)),
            lambda: revision.replace(REMOVED_DEBTS, union_all(tombstone_dfs)),
            update_bridge,
        )


def merge_debtors(store: Store, feeds: Tables) -> None:
    """Merge debtors that share a tax ID in the person feeds, and remap links to the survivors."""
    with store.revision() as revision:
        resolved_df = materialize(with_survivors(revision[DEBTORS], feeds))
        id_mapping_df = resolved_df.selectExpr(
            "id_devedor AS old_id", "survivor AS id_devedor"
        )
        full_mapping_df = id_mapping_df
        if DEBTOR_SURVIVORS in revision:
            full_mapping_df = remap_to_survivors(
                revision[DEBTOR_SURVIVORS],
                "id_devedor",
                id_mapping_df,
                spread_by="old_id",
            )
        links_df = (
            remap_to_survivors(
                revision[BRIDGE], "fk_devedor", id_mapping_df, spread_by="fk_cda"
            )
            .groupBy("fk_cda", "fk_devedor")
            .agg(F.min("id_juncao").alias("id_juncao"))
        )
        survivors_df = resolved_df.where("id_devedor = survivor").select(
            *model.DEBTORS.columns
        )
        run_concurrently(
            store.spark,
            lambda: revision.replace(DEBTOR_SURVIVORS, full_mapping_df),
            lambda: revision.replace(
                DEBTORS, survivors_df, layout=model.DEBTORS.layout
            ),
            lambda: replace_bridge(revision, links_df),
        )
        enforce_constraints([model.DEBTORS, model.BRIDGE], revision)
