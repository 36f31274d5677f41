"""Single-step extracts that run one load stage in isolation or query a subset of the warehouse.

Use them to debug a stage when a metric looks wrong, or to answer ad hoc requests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from arrears import model
from arrears.functions.groups import CANCELLED, PAID, TAX_PREFIXES
from arrears.functions.values import age_in_years, clamp_timestamp, parse_timestamp
from arrears.jobs import resolve_reporting_year
from arrears.loading import open_staging, open_warehouse
from arrears.operators import (
    aggregates,
    constraints,
    dedup,
    filters,
    joins,
    ordering,
    windows,
)
from arrears.operators.projection import conform_types, select_and_rename
from arrears.plans import search
from arrears.plans.warehouse import build_warehouse
from arrears.publishing import JSON_NAMES
from arrears.sources.inputs import read_input
from arrears.sources.json_records import export_json
from arrears.sources.scratch import new_output_path
from arrears.sources.store import read_table, write_table

_DEBT_COLUMNS = ("num_cda", "ano_inscricao", "valor_saldo")


def first_debt_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the first raw feed row for each debt, which is the row the load uses."""
    keyed_df = read_input(spark, source, "feed_debts").where("num_cda IS NOT NULL")
    return dedup.keep_first(keyed_df, ["num_cda"], ["line_no"]).select(
        *keyed_df.columns
    )


def parsed_entry_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw and parsed entry timestamps for each debt feed row."""
    raw_df = read_input(spark, source, "feed_debts").select(
        "line_no", "dat_cadastramento"
    )
    return raw_df.withColumn("entered", parse_timestamp(col("dat_cadastramento")))


def repaired_entry_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw, parsed and stored (clamped) entry timestamps for each debt feed row."""
    return parsed_entry_times(spark, source).withColumn(
        "stored", clamp_timestamp(col("entered"))
    )


def nature_code_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return each nature code with its merged id and the number of debt feed rows that use it."""
    staging = open_staging(spark, source)
    codes = select_and_rename(
        staging.feeds["feed_debts"], {"id_natureza_divida": "old_id"}
    )
    code_counts = aggregates.count_by(codes, ["old_id"], "debt_lines")
    return joins.enrich(staging.crosswalk, code_counts, "old_id").fillna(
        0, ["debt_lines"]
    )


def remapped_debt_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt feed row with its merged nature id, or null if its code is unknown."""
    staging = open_staging(spark, source)
    raw_df = staging.feeds["feed_debts"].select(
        "line_no", "num_cda", "id_natureza_divida"
    )
    return joins.remap_key(raw_df, "id_natureza_divida", staging.crosswalk)


def individual_tax_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return each individual's first row, nulling any tax id already seen in an earlier row."""
    individuals = open_staging(spark, source).first_person_lines(model.INDIVIDUAL)
    return dedup.nullify_duplicates(individuals, "num_cpf", "line_no", "id_pessoa")


def person_register(spark: SparkSession, source: str) -> DataFrame:
    """Union staged individuals and companies, keeping the individual when ids collide."""
    staging = open_staging(spark, source)
    persons_by_kind = {
        kind.tag: staging[kind.table.name].select("id_pessoa", "desc_nome")
        for kind in model.PERSON_KINDS
    }
    return dedup.union_tagged(persons_by_kind, "tipo_pessoa", ["id_pessoa"])


def links_as_bridge_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw links with the bridge table's column names so the two can be compared."""
    links = read_input(spark, source, "feed_links")
    return select_and_rename(links, {"num_cda": "fk_cda", "id_pessoa": "fk_devedor"})


def distinct_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct debt-person pairs in the link feed, including those with null keys."""
    return dedup.distinct_rows(
        read_input(spark, source, "feed_links"), ["num_cda", "id_pessoa"]
    )


def links_with_both_ends(spark: SparkSession, source: str) -> DataFrame:
    """Return the links whose debt and debtor both exist, which make up the bridge table."""
    wh = build_warehouse(open_staging(spark, source))
    parents = {
        "num_cda": wh.debts.select("num_cda"),
        "id_devedor": wh.debtors.select("id_devedor"),
    }
    return joins.drop_orphans(wh.link_pairs, parents, wh.hot_links)


def staged_debts_with_scores(spark: SparkSession, source: str) -> DataFrame:
    """Left join all staged debts, including negative balances, to their recovery scores."""
    staging = open_staging(spark, source)
    debts = staging.debts.accepted.select("num_cda", "val_saldo")
    return joins.enrich(debts, staging.scores.accepted.drop("line_no"), "num_cda")


def staged_debts_without_credits(spark: SparkSession, source: str) -> DataFrame:
    """Return the staged debts with a non-negative balance."""
    return filters.drop_negative(
        open_staging(spark, source).debts.accepted, "val_saldo"
    )


def _union_tables(tables: Mapping[model.Table, DataFrame]) -> DataFrame:
    return dedup.union_all(
        df.select(lit(table.name).alias("table_name"), *table.columns)
        for table, df in tables.items()
    )


def staging_preview(spark: SparkSession, source: str) -> DataFrame:
    """Preview all staging rows, tagged with ``table_name``, without writing the tables."""
    staging = open_staging(spark, source)
    return _union_tables(
        {table: staging[table.name] for table in model.STAGING_TABLE_FEEDS}
    )


def star_preview(spark: SparkSession, source: str) -> DataFrame:
    """Preview all star schema rows, tagged with ``table_name``, without writing the tables."""
    tables = build_warehouse(open_staging(spark, source)).pinned_tables()
    return _union_tables({table: tables[table.name] for table in model.STAR_TABLES})


def debts_in_phase(spark: SparkSession, source: str, phase: int = 1) -> DataFrame:
    """Return the debts in the given collection phase."""
    wh = open_warehouse(spark, source)
    return filters.filter_equals(
        wh.with_phase(wh.debts), cod_fase_cobranca=phase
    ).select(*_DEBT_COLUMNS)


def debts_by_balance(
    spark: SparkSession,
    source: str,
    low: float | None = 100,
    high: float | None = 50_000,
) -> DataFrame:
    """Return the debts with a balance between ``low`` and ``high``."""
    debts = open_warehouse(spark, source).debts.select(*_DEBT_COLUMNS)
    return filters.filter_range(debts, "valor_saldo", low, high)


def debts_with_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt with its nature and status names."""
    wh = open_warehouse(spark, source)
    return joins.star_join(
        wh.debts,
        (wh.natures, "fk_natureza", "id_natureza"),
        (wh.statuses, "fk_situacao", "id_situacao"),
    ).select(*_DEBT_COLUMNS, "descricao_natureza", "descricao_situacao")


def debts_by_nature_text(
    spark: SparkSession, source: str, text: str = "multa"
) -> DataFrame:
    """Return the debts whose nature name contains ``text``."""
    return filters.filter_contains(
        debts_with_names(spark, source), "descricao_natureza", text
    )


def real_estate_debts(spark: SparkSession, source: str) -> DataFrame:
    """Return property tax (IPTU) and property transfer tax (ITBI) debts."""
    prefixes = TAX_PREFIXES["IPTU"] + TAX_PREFIXES["ITBI"]
    return filters.filter_prefixes(
        debts_with_names(spark, source), "descricao_natureza", prefixes
    )


def debt_tax_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt with the tax group derived from its nature name."""
    wh = open_warehouse(spark, source)
    return wh.with_nature(wh.debts).select("num_cda", "natureza", "tax_group")


def debt_status_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt with the status group derived from its status name."""
    wh = open_warehouse(spark, source)
    return wh.with_status(wh.debts).select("num_cda", "situacao", "status_group")


def closed_debts(spark: SparkSession, source: str) -> DataFrame:
    """Return the debts that were paid or cancelled."""
    wh = open_warehouse(spark, source)
    debts = wh.with_status(wh.debts).select(*_DEBT_COLUMNS, "status_group")
    return filters.filter_in(debts, "status_group", [PAID, CANCELLED])


def debt_ages(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Return each debt with its age in calendar years."""
    year = resolve_reporting_year(as_of_year)
    debts = open_warehouse(spark, source).debts.select(*_DEBT_COLUMNS)
    return debts.withColumn("age_years", age_in_years(col("ano_inscricao"), year))


def debts_for_spreadsheets(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt with ``num_cda`` cast to string so spreadsheets do not round it."""
    column_types = {
        "num_cda": "string",
        "ano_inscricao": "int",
        "valor_saldo": "double",
    }
    return conform_types(open_warehouse(spark, source).debts, column_types)


def count_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Count debts by status code."""
    return aggregates.count_by(
        open_warehouse(spark, source).debts, ["fk_situacao"], "debts"
    )


def balance_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Sum debt balances by registration year."""
    return aggregates.sum_by(
        open_warehouse(spark, source).debts, ["ano_inscricao"], "valor_saldo"
    )


def gaps_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return null score, null entry timestamp and zero balance percentages by registration year."""
    conditions = {
        "unscored": col("prob_recuperacao").isNull(),
        "undated": col("data_cadastramento").isNull(),
        "zero_balance": col("valor_saldo") == 0,
    }
    return aggregates.percent_by(
        open_warehouse(spark, source).facts, ["ano_inscricao"], conditions
    )


def mean_balance_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean balance per registration year, pivoted by tax group."""
    wh = open_warehouse(spark, source)
    return aggregates.pivot_fixed(
        wh.with_nature(wh.debts),
        "ano_inscricao",
        "tax_group",
        "valor_saldo",
        list(TAX_PREFIXES),
    )


def numbered_debts(spark: SparkSession, source: str) -> DataFrame:
    """Assign each debt a consecutive ``entry_no`` in registration order."""
    debts = open_warehouse(spark, source).debts.select(*_DEBT_COLUMNS)
    return windows.assign_surrogate_keys(
        debts, "entry_no", ["ano_inscricao", "num_cda"]
    )


def _read_debts_with_nature(spark: SparkSession, source: str) -> DataFrame:
    return open_warehouse(spark, source).debts.select("fk_natureza", *_DEBT_COLUMNS)


def balance_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt with its balance decile within its nature."""
    debts = _read_debts_with_nature(spark, source)
    return windows.with_quantile_buckets(
        debts, ["fk_natureza"], ["valor_saldo", "num_cda"], 10
    )


def balance_build_up(spark: SparkSession, source: str) -> DataFrame:
    """Return the running total of debt balances per nature, in registration order."""
    debts = _read_debts_with_nature(spark, source)
    return windows.running_sum(
        debts, ["fk_natureza"], ["ano_inscricao", "num_cda"], "valor_saldo"
    )


def share_of_nature(spark: SparkSession, source: str) -> DataFrame:
    """Return each debt's balance as a percentage of the total for its nature."""
    debts = _read_debts_with_nature(spark, source)
    return windows.with_share_of_total(
        debts, ["fk_natureza"], "valor_saldo", "valor_saldo"
    )


def debtors_who_owe(spark: SparkSession, source: str) -> DataFrame:
    """Return the debtors, by id, who have at least one debt."""
    return search.get_debtors_with_debts(open_warehouse(spark, source))


def debtor_directory(spark: SparkSession, source: str) -> DataFrame:
    """Return all debtors with their ``position`` in alphabetical order."""
    wh = open_warehouse(spark, source)
    sorted_debtors = ordering.sort_rows(
        wh.pinned(wh.debtors), "nome", tiebreak=["id_devedor"]
    )
    return windows.number_rows(sorted_debtors, "position")


def largest_debtors(
    spark: SparkSession, source: str, skip: int = 0, limit: int = 100
) -> DataFrame:
    """Return one page of debtors, ordered by total balance descending."""
    totals = open_warehouse(spark, source).per_debtor(balance=F.sum("valor_saldo"))
    return ordering.paginate(totals, ["-balance", "id_devedor"], skip, limit)


def redelivered_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate ``change_id`` values in the change records."""
    return constraints.check_unique(
        read_input(spark, source, "debt_changes"), ["change_id"]
    )


def gaps_in_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in each column of the change records."""
    changes = read_input(spark, source, "debt_changes")
    return constraints.check_not_null(
        changes, list(model.DEBT_RECORD_SCHEMA), "change_id"
    )


def changes_to_new_debts(spark: SparkSession, source: str) -> DataFrame:
    """Report the debts referenced by change records but missing from the initial feed."""
    changes, debts = (
        read_input(spark, source, name) for name in ("debt_changes", "feed_debts")
    )
    return constraints.check_foreign_key(
        changes, "num_cda", debts, "num_cda", "change_id"
    )


def oversized_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report the change records whose balance overflows the staging column type."""
    balances = read_input(spark, source, "debt_changes").select(
        "change_id", "val_saldo"
    )
    return constraints.check_column_types(
        balances, {"val_saldo": model.STAGED_DEBTS.types["val_saldo"]}
    )


def archive_persons(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append both person feeds to a single archive table and return that table."""
    target = target or new_output_path(spark, "store")
    for kind in model.PERSON_KINDS:
        write_table(read_input(spark, source, kind.feed), target, "person_archive")
    return read_table(spark, target, "person_archive")


def archive_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the score archive, including feed line numbers, and return its debt numbers."""
    target = target or new_output_path(spark, "store")
    write_table(
        open_staging(spark, source).scores.accepted,
        target,
        "score_archive",
        "overwrite",
    )
    return read_table(spark, target, "score_archive", ["num_cda"])


def export_debtor_details(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the debtor details as JSON to a new folder, then read back and return them."""
    target = target or new_output_path(spark, "debtor-details")
    details = search.debtor_details(open_warehouse(spark, source))
    export_json(details, target, JSON_NAMES)
    exported_df = spark.read.schema(details.withColumnsRenamed(JSON_NAMES).schema).json(
        target
    )
    return exported_df.toDF(*details.columns)
