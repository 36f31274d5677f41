"""Debt history built from the initial feed and subsequent change events.

A debt's states are its first feed line and its changes, ordered by event time (the status
timestamp) rather than arrival time. When timestamps tie, the highest ``change_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from arrears.functions.groups import CANCELLED, PAID, status_group
from arrears.functions.values import sum_money, parse_debt_number, round_to_cents
from arrears.operators.dedup import keep_last, union_all
from arrears.operators.measures import lead, group_size, position, lag, running_max
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.skew import (
    find_column_hot_keys,
    salted_join,
    repartition_unless_skewed,
)
from arrears.operators.slices import OrderedGroups, ordered_groups
from arrears.plans.staging import deduplicate_feed
from arrears.plans.warehouse import Warehouse

_SECONDS_PER_DAY = 86_400
_STATE_COLUMNS = ("num_cda", "cod_situacao_cda", "dat_situacao", "val_saldo")


def _select_states(records: DataFrame) -> DataFrame:
    return records.select("change_id", *_STATE_COLUMNS).where(
        "num_cda IS NOT NULL AND cod_situacao_cda IS NOT NULL AND dat_situacao IS NOT NULL"
    )


def _get_initial_states(debt_feed: DataFrame) -> DataFrame:
    """Return the feed's states with a null ``change_id``, which sorts before that of any change.

    The result is already partitioned by debt and needs no further shuffle.
    """
    return _select_states(
        deduplicate_feed(debt_feed, "num_cda").selectExpr(
            "*", "bigint(NULL) AS change_id"
        )
    )


def _build_timelines(
    debt_feed: DataFrame, changes: DataFrame, *columns: str
) -> OrderedGroups:
    """Return each debt's states in event-time order, with the given columns."""
    hot_keys = find_column_hot_keys(changes, "num_cda")
    states = union_all(
        [
            _get_initial_states(debt_feed),
            repartition_unless_skewed(_select_states(changes), "num_cda", hot_keys),
        ]
    )
    states = keep_last(states, ["num_cda", "dat_situacao"], ["change_id"])
    return ordered_groups(
        states.select("num_cda", "dat_situacao", *columns),
        ["num_cda"],
        ["dat_situacao"],
        hot_keys,
    )


def _build_status_periods(debt_feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the first state of each status period, with the following period's in ``next``."""
    return (
        _build_timelines(debt_feed, changes, "cod_situacao_cda")
        .measure(
            before=lag("cod_situacao_cda"), place=position(), last_place=group_size()
        )
        .where("before IS DISTINCT FROM cod_situacao_cda")
        .measure(
            period_no=position(),
            next=lead("struct(cod_situacao_cda, dat_situacao, place)"),
        )
        .rows
    )


def status_history(debt_feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each debt's SCD Type 2 status history. The current period has a null ``valid_to``."""
    return _build_status_periods(debt_feed, changes).selectExpr(
        "num_cda",
        "int(period_no) AS period_no",
        "cod_situacao_cda",
        "dat_situacao AS valid_from",
        "next.dat_situacao AS valid_to",
        "coalesce(next.place, last_place + 1) - place AS states",
    )


def count_status_transitions(debt_feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Count transitions between statuses, with the mean days spent in the source status."""
    transitions = _build_status_periods(debt_feed, changes).where("next IS NOT NULL")
    # Unlike timestampdiff, subtraction does not depend on the session time zone.
    duration_seconds = "CAST(next.dat_situacao - dat_situacao AS decimal(20,6))"
    duration_days = f"double({duration_seconds}) / {_SECONDS_PER_DAY}"
    counts = transitions.groupBy(
        expr("cod_situacao_cda AS from_status"),
        expr("next.cod_situacao_cda AS to_status"),
    ).agg(
        expr("count(*) AS moves"),
        expr("count(DISTINCT num_cda) AS debts"),
        expr(f"avg({duration_days}) AS mean_days"),
    )
    share = "moves / sum(moves) OVER (PARTITION BY from_status) AS share"
    return counts.selectExpr(
        "from_status", "to_status", "moves", "debts", share, "mean_days"
    )


def compute_month_end_portfolio(
    debt_feed: DataFrame, changes: DataFrame, year: int
) -> DataFrame:
    """Compute month-end snapshots of debt count and balance by status for ``year``.

    Only the last change in each month matters, so a debt has at most 13 states. States are
    aggregated by the range of months they cover, and only the aggregates are exploded by month.
    """

    def with_month(states: DataFrame) -> DataFrame:
        month = expr(f"if(year(dat_situacao) < {year:d}, 1, month(dat_situacao))")
        return states.where(f"year(dat_situacao) <= {year:d}").withColumn(
            "month", month
        )

    order_by = ["dat_situacao", "change_id"]
    monthly = keep_last(
        with_month(_select_states(changes)), ["num_cda", "month"], order_by
    )
    states = union_all(
        [with_month(_get_initial_states(debt_feed)), monthly.repartition("num_cda")]
    )
    next_month = F.lead("month", default=13).over(
        Window.partitionBy("num_cda").orderBy(*order_by)
    )
    range_totals = (
        states.withColumns(
            {"last_month": next_month - 1, "cents": round_to_cents(col("val_saldo"))}
        )
        .where("cents >= 0 AND last_month >= month")
        .groupBy("cod_situacao_cda", "month", "last_month")
        .agg(expr("count(*) AS debts"), expr("sum(cents) AS balance"))
    )
    month_end = expr(f"last_day(make_date({year:d}, month, 1)) AS month_end")
    return (
        range_totals.withColumn("month", expr("explode(sequence(month, last_month))"))
        .groupBy(month_end, "cod_situacao_cda")
        .agg(expr("sum(debts) AS debts"), sum_money("balance").alias("balance"))
    )


def count_closures_by_month(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Count payments and cancellations per month and sum the balances just before closure.

    A debt's states are its fact row and its changes. If its first known state is already closed,
    that state's timestamp is the closure time; the prior balance is unknown, so it also counts
    toward ``unknown_balances``. Unknown statuses are treated as open, and balances that would be
    invalid in the fact table as zero.
    """
    loaded_states = wh.debts.selectExpr(
        "0L AS line_no",
        "num_cda",
        "fk_situacao AS cod_situacao_cda",
        "data_situacao AS dat_situacao",
        "valor_saldo AS val_saldo",
    )
    timelines = _build_timelines(
        loaded_states, changes, "cod_situacao_cda", "val_saldo"
    )
    transitions = timelines.measure(
        before=lag("struct(cod_situacao_cda, val_saldo)")
    ).rows
    closed_as = status_group("descricao_situacao").alias("closed_as")
    closed_statuses = wh.statuses.select("id_situacao", closed_as)
    closed_statuses = broadcast_if_small(
        closed_statuses.where(col("closed_as").isin(PAID, CANCELLED))
    )
    return (
        transitions.join(
            closed_statuses, expr("before.cod_situacao_cda = id_situacao"), "left_anti"
        )
        .join(closed_statuses, expr("cod_situacao_cda = id_situacao"))
        .withColumn("owed", round_to_cents(col("before.val_saldo")))
        .groupBy(expr("trunc(date(dat_situacao), 'month') AS month"), "closed_as")
        .agg(
            expr("count(*) AS closures"),
            sum_money("greatest(owed, 0)").alias("balance"),
            expr("count_if(before IS NULL) AS unknown_balances"),
        )
    )


def get_statuses_as_of_requests(
    wh: Warehouse, changes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each request for a loaded debt with its loaded status and the latest known by then.

    A range join of requests to earlier changes would be quadratic for hot keys. Instead, this
    as-of join unions both into one timeline per debt and forward-fills the latest state.
    """
    change_events = changes.dropna(
        subset=["cod_situacao_cda", "dat_situacao"]
    ).selectExpr(
        "num_cda",
        "received_at AS at",
        "struct(dat_situacao, change_id, cod_situacao_cda) AS state",
    )
    parsed_requests = requests.withColumn("num_cda", parse_debt_number(col("num_cda")))
    events = union_all(
        [
            change_events,
            parsed_requests.selectExpr("num_cda", "requested_at AS at", "request_id"),
        ]
    )
    events = events.where("num_cda IS NOT NULL")
    hot_keys = find_column_hot_keys(events, "num_cda")
    deduped = repartition_unless_skewed(events, "num_cda", hot_keys).distinct()
    # Changes have a null request id, so they sort before requests with the same timestamp.
    timelines = ordered_groups(
        deduped, ["num_cda"], ["at", "request_id", "state.change_id"], hot_keys
    )
    as_of_states = timelines.measure(newest=running_max("state")).rows.where(
        "request_id IS NOT NULL"
    )
    joined = salted_join(
        as_of_states, wh.debts, "num_cda", "inner", hot=hot_keys, spread_by="request_id"
    )
    is_newer = "newest.dat_situacao >= data_situacao"
    return joined.selectExpr(
        "request_id",
        "num_cda",
        "at AS requested_at",
        "fk_situacao AS loaded_status",
        f"if({is_newer}, newest.cod_situacao_cda, fk_situacao) AS known_status",
        "known_status <> loaded_status AS stale",
    )
