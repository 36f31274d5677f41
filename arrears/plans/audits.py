"""Audit reports on the records that the load drops or modifies, and why."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from arrears import model
from arrears.functions.text import fold
from arrears.functions.values import (
    MIN_ENTRY_DATE,
    MONEY_TOTAL_TYPE,
    sum_money,
    parse_timestamp,
)
from arrears.operators.aggregates import count_by, create_labels_df
from arrears.operators.dedup import union_all
from arrears.operators.screening import ValidationResult, any_violation_sql
from arrears.operators.skew import find_column_hot_keys, salted_join, with_group_totals
from arrears.plans.staging import DEBT_RULES, Staging, deduplicate_feed
from arrears.plans.warehouse import FACT_RULES, build_warehouse, with_status_key

DEBT_LOAD_OUTCOMES = (
    "no_number",
    "repeat",
    "rejected_in_staging",
    "negative",
    "rejected_in_warehouse",
    "loaded",
)


def _classify_load_outcomes(staging: Staging) -> DataFrame:
    """Return each debt's first line with its staging and warehouse load outcome in ``fate``."""
    first_lines_df = with_status_key(
        staging.debts.candidates, build_warehouse(staging).statuses
    )
    outcome_sql = f"""CASE
        WHEN {any_violation_sql(DEBT_RULES)} THEN 'rejected_in_staging'
        WHEN valor_saldo < 0 THEN 'negative'
        WHEN {any_violation_sql(FACT_RULES)} THEN 'rejected_in_warehouse'
        ELSE 'loaded'
    END"""
    return first_lines_df.withColumn("fate", expr(outcome_sql))


def rejected_lines(staging: Staging) -> DataFrame:
    """Return each rejected line's ``feed``, ``line_no``, ``target`` table and validation error."""

    def select_rejections(
        feed: str, target_sql: str, validation: ValidationResult
    ) -> DataFrame:
        return validation.rejected.selectExpr(
            f"'{feed}' AS feed",
            "line_no",
            f"{target_sql} AS target",
            "bad_column",
            "reason",
        )

    # Apply the staging and fact table rules together so that the debts are shuffled only once.
    debt_validation = replace(
        staging.debts,
        candidates=_classify_load_outcomes(staging).where("fate <> 'negative'"),
        rules=DEBT_RULES + FACT_RULES,
    )
    staging_table = model.STAGED_DEBTS.name
    fact_table = model.FACTS.name
    debt_target_sql = (
        f"if(fate = 'rejected_in_warehouse', '{fact_table}', '{staging_table}')"
    )
    debtor_validation = build_warehouse(staging).debtor_screening
    return union_all(
        [
            select_rejections("feed_debts", debt_target_sql, debt_validation),
            select_rejections(
                model.COMPANY.feed, f"'{model.DEBTORS.name}'", debtor_validation
            ),
            *(
                select_rejections(feed, f"'{table.name}'", staging.screening(table))
                for table, feed in model.STAGING_TABLE_FEEDS.items()
                if table is not model.STAGED_DEBTS
            ),
        ]
    )


def debt_feed_reconciliation(staging: Staging) -> DataFrame:
    """Return the debt feed's line count and balance totals for all six load outcomes, one row each.

    Duplicate totals are derived by subtracting each debt's first line from all lines with a debt
    number, so duplicates do not need to be identified individually.
    """
    feed_df = staging.feeds["feed_debts"]

    def aggregate_by_outcome(df: DataFrame, outcome_sql: str) -> DataFrame:
        return df.groupBy(expr(f"{outcome_sql} AS fate")).agg(
            expr("count(*) AS lines"),
            expr("sum(val_saldo) AS raw"),
            expr("sum(round(val_saldo, 2)) AS rounded"),
        )

    reclassify_sql = "stack(2, fate, 1, 'repeat', -1) AS (fate, sign)"
    signed_totals_df = union_all(
        [
            aggregate_by_outcome(
                feed_df, "if(num_cda IS NULL, 'no_number', 'repeat')"
            ).selectExpr("*", "1 AS sign"),
            aggregate_by_outcome(_classify_load_outcomes(staging), "fate").selectExpr(
                "* EXCEPT (fate)", reclassify_sql
            ),
            create_labels_df(feed_df.sparkSession, "fate", DEBT_LOAD_OUTCOMES),
        ]
    )
    return signed_totals_df.groupBy("fate").agg(
        expr("coalesce(sum(sign * lines), 0) AS line_count"),
        expr("CAST(coalesce(sum(sign * raw), 0) AS decimal(28,4)) AS raw_total"),
        sum_money("sign * rounded").alias("rounded_total"),
    )


def find_conflicting_duplicates(feed_df: DataFrame) -> DataFrame:
    """Find debts whose duplicate lines conflict, and list the columns that differ."""
    value_cols = [column for column in model.DEBT_RECORD_SCHEMA if column != "num_cda"]
    keyed_df = feed_df.where("num_cda IS NOT NULL")
    hot = find_column_hot_keys(feed_df, "num_cda")
    # Most debts appear only once. Filter them out before the expensive full-row comparison.
    versions_df = (
        with_group_totals(keyed_df, "num_cda", hot, copies=count("*"))
        .where("copies > 1")
        .groupBy("num_cda", *value_cols)
        .agg(
            expr("count(*) AS lines"),
            expr("min(line_no) AS first_line"),
            expr("max(line_no) AS last_line"),
        )
    )
    differing_cols_sql = ", ".join(
        f"if(min({c}) <> max({c}) OR count({c}) NOT IN (0, count(*)), '{c}', NULL)"
        for c in value_cols
    )
    per_debt_df = versions_df.groupBy("num_cda").agg(
        expr("sum(lines) AS line_count"),
        expr("count(*) AS versions"),
        expr("min(first_line) AS kept_line_no"),
        expr("max(last_line) AS last_line_no"),
        expr("min_by(val_saldo, first_line) AS kept_saldo"),
        expr("max_by(val_saldo, last_line) AS last_saldo"),
        expr(f"concat_ws(',', {differing_cols_sql}) AS differing_columns"),
    )
    return per_debt_df.where("versions > 1")


def count_entry_date_repairs(feed_df: DataFrame) -> DataFrame:
    """Count entry dates that are kept, clamped to 1980, unparseable or missing.

    Counts are per registration year. ``other_year`` counts the kept dates outside that year.
    """
    entry_dates_df = feed_df.select(
        "line_no",
        "num_cda",
        expr("ano_inscricao AS ano"),
        expr("nullif(dat_cadastramento, '') IS NOT NULL AS given"),
        parse_timestamp(col("dat_cadastramento")).alias("entered"),
    )
    in_range_sql = f"entered >= TIMESTAMP_NTZ '{MIN_ENTRY_DATE}'"
    return (
        deduplicate_feed(entry_dates_df, "num_cda")
        .groupBy("ano")
        .agg(
            expr("count(*) AS debts"),
            expr(f"count_if({in_range_sql}) AS kept"),
            expr(f"count_if(NOT {in_range_sql}) AS floored"),
            expr("count_if(given AND entered IS NULL) AS unreadable"),
            expr("count_if(NOT given) AS missing"),
            expr(f"count_if({in_range_sql} AND year(entered) <> ano) AS other_year"),
        )
    )


def find_nullified_tax_ids(staging: Staging) -> DataFrame:
    """Find persons whose tax id is nulled as a duplicate of an earlier person's.

    ``same_name`` indicates whether the two have the same normalized name.
    """

    def find_duplicate_tax_ids(kind: model.PersonKind) -> DataFrame:
        persons_df = staging.first_person_lines(kind).where(
            f"{kind.tax_id} IS NOT NULL"
        )
        with_holder_df = with_group_totals(
            persons_df,
            kind.tax_id,
            find_column_hot_keys(staging.feeds[kind.feed], kind.tax_id),
            claimants=count("*"),
            holder=expr("min_by(struct(id_pessoa, desc_nome), line_no)"),
        )
        same_name = coalesce(fold("desc_nome") == fold("holder.desc_nome"), lit(False))
        return with_holder_df.where("id_pessoa <> holder.id_pessoa").select(
            lit(kind.tag).alias("tipo_pessoa"),
            "id_pessoa",
            col(kind.tax_id).alias("tax_id"),
            col("holder.id_pessoa").alias("holder_id"),
            "claimants",
            same_name.alias("same_name"),
        )

    return union_all(map(find_duplicate_tax_ids, model.PERSON_KINDS))


def find_person_id_collisions(staging: Staging) -> DataFrame:
    """Find ids shared by an individual and a company, with the debt charged to the individual."""
    individuals_df = staging.individuals.accepted.withColumnRenamed(
        "desc_nome", "individual_name"
    )
    companies_df = staging.companies.accepted.withColumnRenamed(
        "desc_nome", "company_name"
    )
    debt_totals_df = (
        build_warehouse(staging)
        .linked_debts()
        .groupBy(expr("id_devedor AS id_pessoa"))
        .agg(expr("count(*) AS debts"), expr("sum(valor_saldo) AS balance"))
    )
    collisions_df = individuals_df.join(companies_df, "id_pessoa").join(
        debt_totals_df, "id_pessoa", "left"
    )
    return collisions_df.selectExpr(
        "id_pessoa",
        "individual_name",
        "company_name",
        "num_cpf",
        "num_cnpj",
        "coalesce(debts, 0) AS debts",
        f"CAST(coalesce(balance, 0) AS {MONEY_TOTAL_TYPE}) AS balance",
    )


def find_dropped_links(staging: Staging) -> DataFrame:
    """Find debt-debtor links that are missing from the bridge table.

    Each side is labeled with its load state: ``loaded``, ``not_loaded`` or ``unknown``.
    """
    wh = build_warehouse(staging)
    feeds = staging.feeds

    def get_load_states(
        loaded_df: DataFrame, source_df: DataFrame, key: str, state_col: str
    ) -> DataFrame:
        keys_df = union_all(
            [loaded_df.selectExpr(key, "true AS loaded"), source_df.select(key)]
        )
        return keys_df.groupBy(key).agg(
            expr(f"if(any(loaded), 'loaded', 'not_loaded') AS {state_col}")
        )

    persons_df = union_all(
        feeds[kind.feed].selectExpr("id_pessoa AS id_devedor")
        for kind in model.PERSON_KINDS
    )
    debt_states_df = get_load_states(
        wh.debts, feeds["feed_debts"], "num_cda", "debt_state"
    )
    debtor_states_df = get_load_states(
        wh.debtors, persons_df, "id_devedor", "debtor_state"
    )

    links_df = staging.links.accepted.withColumnRenamed("id_pessoa", "id_devedor")
    pairs_df = count_by(links_df, ["num_cda", "id_devedor"], "line_count")
    for lookup_df, join_key, other_key in (
        (debt_states_df, "num_cda", "id_devedor"),
        (debtor_states_df, "id_devedor", "num_cda"),
    ):
        pairs_df = salted_join(
            pairs_df,
            lookup_df,
            join_key,
            "left",
            hot=wh.hot_links[join_key],
            spread_by=other_key,
        )
    return pairs_df.selectExpr(
        "num_cda",
        "id_devedor AS id_pessoa",
        "line_count",
        "coalesce(debt_state, 'unknown') AS debt_state",
        "coalesce(debtor_state, 'unknown') AS debtor_state",
    ).where("debt_state <> 'loaded' OR debtor_state <> 'loaded'")


def find_debts_without_debtor(staging: Staging) -> DataFrame:
    """Find fact rows with no loaded debtor, and count the persons their links referenced."""
    wh = build_warehouse(staging)
    debtors_df = wh.debtors.selectExpr("id_devedor", "true AS is_debtor")
    hot = wh.hot_links["id_devedor"]
    person_counts_df = (
        salted_join(
            wh.link_pairs,
            debtors_df,
            "id_devedor",
            "left",
            hot=hot,
            spread_by="num_cda",
        )
        .groupBy("num_cda")
        .agg(expr("count(*) AS persons"), expr("any(is_debtor) AS has_debtor"))
    )
    orphans_df = wh.debts.join(person_counts_df, "num_cda", "left").where(
        "has_debtor IS NULL"
    )
    return orphans_df.selectExpr(
        "num_cda",
        "ano_inscricao",
        "valor_saldo",
        "coalesce(persons, 0) AS lost_debtors",
    )
