"""Streaming ingestion of feeds that arrive incrementally and in any order.

Each function processes all available data and returns the updated table.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import model
from arrears.functions.values import MONEY_TOTAL_TYPE
from arrears.operators.dedup import union_all
from arrears.operators.screening import any_violation_sql
from arrears.operators.skew import find_hot_keys_by_column, salted_join
from arrears.parallel import map_concurrently
from arrears.plans.updates import validate_debt_records
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import cached
from arrears.sources.store import Revision, Store
from arrears.streaming.repeats import deduplicate_stream
from arrears.streaming.sink import AggregatedTable, KeyedTable, run_stream

LIVE_FACTS = KeyedTable(
    "live_facts",
    "num_cda",
    {
        column: model.FACTS.types[column]
        for column in (*model.FACTS.required, "prob_recuperacao")
    },
)
DEBTOR_BALANCES = AggregatedTable(
    "debtor_balances",
    {
        "id_devedor": "bigint",
        "tipo_pessoa": "string",
        "debts": "bigint",
        "balance": MONEY_TOTAL_TYPE,
    },
    merges={"debts": "sum(debts)", "balance": "sum(balance)"},
)
LIVE_BRIDGE = "live_bridge"


def load_debts(
    debts_df: DataFrame, scores_df: DataFrame, wh: Warehouse, store: Store
) -> DataFrame:
    """Maintain the facts and their scores, matching a batch load of all lines received so far.

    One aggregation over both streams keeps the debt and the score with the lowest line number per
    key. Unlike a stream-stream join, it can wait indefinitely for a score and can retract a fact.
    Only the code lookup tables in ``wh`` are used.
    """
    debt_columns_sql = (
        "ano_inscricao, id_natureza_divida, cod_situacao_cda, dat_situacao, val_saldo"
    )
    lines_df = union_all(
        [
            debts_df.selectExpr(
                "num_cda", f"struct(line_no, {debt_columns_sql}) AS debt"
            ),
            scores_df.selectExpr(
                "num_cda", "struct(line_no, prob_recuperacao) AS score"
            ),
        ]
    )
    first_lines_df = (
        lines_df.where("num_cda IS NOT NULL")
        .groupBy("num_cda")
        .agg(F.min("debt").alias("debt"), F.min("score").alias("score"))
    )

    def apply_batch(batch_df: DataFrame, revision: Revision) -> None:
        records_df = batch_df.where("debt IS NOT NULL").selectExpr(
            "num_cda",
            "debt.*",
            "nanvl(score.prob_recuperacao, NULL) AS prob_recuperacao",
        )
        validation = validate_debt_records(records_df, wh)
        delete_condition = f"{any_violation_sql(validation.rules)} OR valor_saldo < 0"
        updates_df = validation.candidates.selectExpr(
            "*", "dat_situacao AS data_situacao"
        )
        LIVE_FACTS.upsert(revision, updates_df, removed=delete_condition)

    run_stream(first_lines_df, store, LIVE_FACTS.name, apply_batch, "update")
    return LIVE_FACTS.read(store.snapshot())


def debtor_balances(links_df: DataFrame, wh: Warehouse, store: Store) -> DataFrame:
    """Append streamed links to the bridge and maintain each debtor's debt count and balance."""
    non_null_links_df = links_df.selectExpr(
        "num_cda AS fk_cda", "id_pessoa AS fk_devedor"
    ).dropna()

    @cache
    def get_parent_tables() -> list[DataFrame]:
        """Return debts and debtors, read in place if stored or else computed on the first batch."""
        debts_df = wh.debts.selectExpr("num_cda AS fk_cda", "valor_saldo")
        debtors_df = wh.debtors.selectExpr("id_devedor AS fk_devedor", "tipo_pessoa")
        return map_concurrently(store.spark, wh.pinned, [debts_df, debtors_df])

    def join_parent_tables(df: DataFrame) -> DataFrame:
        debts_df, debtors_df = get_parent_tables()
        hot_keys = find_hot_keys_by_column(df, df.columns)
        for parent_df, join_key, salt_column in (
            (debts_df, "fk_cda", "fk_devedor"),
            (debtors_df, "fk_devedor", "fk_cda"),
        ):
            df = salted_join(
                df,
                parent_df,
                join_key,
                "inner",
                hot=hot_keys[join_key],
                spread_by=salt_column,
            )
        return df

    def apply_batch(batch_df: DataFrame, revision: Revision) -> None:
        with cached(batch_df), cached(join_parent_tables(batch_df)) as matched_df:
            revision.append(LIVE_BRIDGE, matched_df.select("fk_cda", "fk_devedor"))
            increments_df = matched_df.selectExpr(
                "fk_devedor AS id_devedor",
                "tipo_pessoa",
                "1L AS debts",
                "valor_saldo AS balance",
            )
            DEBTOR_BALANCES.upsert(revision, increments_df)

    run_stream(
        deduplicate_stream(non_null_links_df),
        store,
        DEBTOR_BALANCES.name,
        apply_batch,
        "update",
    )
    return DEBTOR_BALANCES.read(store.snapshot())
