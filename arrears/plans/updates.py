"""Incremental updates to the fact table from additional files and change records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from arrears.functions.values import MONEY_TOTAL_TYPE, entry_time
from arrears.operators.dedup import keep_first, keep_last, union_all
from arrears.operators.screening import Rule, ValidationResult
from arrears.operators.sizing import shuffle_width
from arrears.operators.skew import find_column_hot_keys
from arrears.plans.staging import DEBT_RULES, with_stored_values
from arrears.plans.warehouse import FACT_RULES, Warehouse, with_status_key

# Maps the columns of a validated debt record to their names in the fact table.
FACT_COLUMN_MAPPING = {
    "num_cda": "num_cda",
    "ano_inscricao": "ano_inscricao",
    "dat_cadastramento": "data_cadastramento",
    "dat_situacao": "data_situacao",
    "valor_saldo": "valor_saldo",
    "fk_natureza": "fk_natureza",
    "fk_situacao": "fk_situacao",
    "cod_fase_cobranca": "cod_fase_cobranca",
}


def validate_debt_records(
    records: DataFrame,
    wh: Warehouse,
    extra_columns: Sequence[str] = (),
    leading_rules: Sequence[Rule] = (),
) -> ValidationResult:
    """Apply all load rules, mapping accepted records to the fact schema plus ``extra_columns``.

    Negative balances pass validation; the caller decides how to handle them.
    """
    return ValidationResult(
        with_status_key(with_stored_values(records, wh.crosswalk), wh.statuses),
        [*leading_rules, *DEBT_RULES, *FACT_RULES],
        stored_as={
            **FACT_COLUMN_MAPPING,
            **{column: column for column in extra_columns},
        },
    )


def validate_file_debts(conformed: DataFrame, wh: Warehouse) -> ValidationResult:
    """Validate each debt's first line in a batch of files, rejecting lines with no debt number."""
    parse_rules = [
        Rule("line_text", "malformed", "malformed"),
        Rule("line_text", "unreadable value", "bad_columns <> ''"),
    ]
    deduplicated = keep_first(
        conformed.where("num_cda IS NOT NULL"), ["num_cda"], ["file_id", "line_no"]
    )
    validation = validate_debt_records(deduplicated, wh, ["file_id"], parse_rules)
    return replace(validation, set_aside=lambda: conformed.where("num_cda IS NULL"))


def find_new_debts(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Return incoming debts that are not yet in the fact table, excluding negative balances."""
    return incoming.where("valor_saldo >= 0").join(
        facts.select("num_cda"), "num_cda", "left_anti"
    )


def validate_changes(changes: DataFrame, wh: Warehouse) -> ValidationResult:
    """Validate change records, mapping accepted ones to the fact schema plus ``change_id``."""
    records = changes.withColumn(
        "dat_cadastramento", entry_time(col("dat_cadastramento"))
    )
    return validate_debt_records(records, wh, ["change_id"])


def get_latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return each debt's latest change by status timestamp, then by highest ``change_id``."""
    return keep_last(valid_changes, ["num_cda"], ["data_situacao", "change_id"])


def _merged(
    target: DataFrame, latest_changes: DataFrame, only_changed: bool
) -> DataFrame:
    update_columns = [
        column for column in latest_changes.columns if column != "num_cda"
    ]
    target = union_all([target, latest_changes.limit(0)])
    incoming = latest_changes.select("num_cda", struct(*update_columns).alias("change"))
    # Nulls sort first in struct comparisons, which handles new debts and those never updated.
    upsert_condition = """change IS NOT NULL AND
        (change.data_situacao, change.change_id) > (data_situacao, change_id)"""
    joined = target.join(incoming, "num_cda", "full")
    return (joined.where(upsert_condition) if only_changed else joined).selectExpr(
        *(
            (
                f"if({upsert_condition}, change.{column}, {column}) AS {column}"
                if column in update_columns
                else column
            )
            for column in target.columns
        )
    )


def merge_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert each debt's latest change into ``target``, unless the stored row is newer.

    Negative balances stay in the result as tombstones, so a late-arriving older change cannot
    restore a deleted debt. Columns absent from the changes, such as the score, are preserved.
    """
    return _merged(target, latest_changes, only_changed=False)


def get_applied_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return only the rows that ``merge_changes`` inserts or updates."""
    return _merged(target, latest_changes, only_changed=True)


def classify_fact_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each fact in ``after`` with its ``debtors`` count and ``outcome`` versus ``before``.

    The outcome is 'inserted', 'updated' (score, nature or set of debtors differs) or 'unchanged'.
    """
    snapshots = [
        before.bridge.selectExpr("*", "0 AS now"),
        after.bridge.selectExpr("*", "1 AS now"),
    ]
    all_links = union_all(snapshots)
    if not find_column_hot_keys(all_links, "fk_cda"):
        # Both aggregates and both joins reuse this shuffle; its partitions must not be coalesced.
        all_links = all_links.repartition(shuffle_width(all_links), "fk_cda")
    link_summary = (
        all_links.groupBy("fk_cda", "fk_devedor")
        .agg(expr("max(now) AS now"), expr("count(*) = 1 AS moved"))
        .groupBy(expr("fk_cda AS num_cda"))
        .agg(expr("sum(now) AS debtors"), expr("any(moved) AS relinked"))
    )
    tracked_columns_sql = "struct(prob_recuperacao, fk_natureza)"
    outcome_sql = f"""CASE WHEN was IS NULL THEN 'inserted'
        WHEN was <> {tracked_columns_sql} OR relinked THEN 'updated' ELSE 'unchanged' END"""
    return (
        after.facts.join(
            before.facts.selectExpr("num_cda", f"{tracked_columns_sql} AS was"),
            "num_cda",
            "left",
        )
        .join(link_summary, "num_cda", "left")
        .selectExpr(
            "num_cda",
            "valor_saldo",
            "prob_recuperacao",
            "fk_natureza",
            "coalesce(debtors, 0) AS debtors",
            f"{outcome_sql} AS outcome",
        )
    )


def compute_balance_movement(facts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Reconcile the balance of each ``fk_natureza`` before and after applying the changes.

    closing = opening + inserted - removed + moved_in - moved_out + revalued
    """
    with_old_values = facts.selectExpr(
        "*", "fk_natureza AS old_nature", "valor_saldo AS old"
    )
    merged = merge_changes(with_old_values, latest_changes).selectExpr(
        "old_nature",
        "old",
        "if(valor_saldo >= 0, fk_natureza, NULL) AS nature",
        "valor_saldo AS new",
    )
    transitions = merged.groupBy("old_nature", "nature").agg(
        expr("sum(old) AS old"), expr("sum(new) AS new")
    )
    by_nature = transitions.selectExpr(
        "*",
        "explode(array_compact(array_distinct(array(old_nature, nature)))) AS fk_natureza",
    )
    measures = {
        "opening": ("old", "old_nature = fk_natureza"),
        "inserted": ("new", "old_nature IS NULL"),
        "removed": ("old", "nature IS NULL"),
        "moved_in": ("new", "old_nature <> fk_natureza"),
        "moved_out": ("old", "nature <> fk_natureza"),
        "revalued": ("new - old", "old_nature = nature"),
        "closing": ("new", "nature = fk_natureza"),
    }
    return by_nature.groupBy("fk_natureza").agg(
        *(
            expr(
                f"CAST(sum(if({condition}, {amount}, 0)) AS {MONEY_TOTAL_TYPE}) AS {measure}"
            )
            for measure, (amount, condition) in measures.items()
        )
    )
