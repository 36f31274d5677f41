"""Test that each estimate is within its documented error bound of the exact result."""

from __future__ import annotations

from collections import defaultdict

import pytest

from arrears import model
from arrears.jobs import checks, portfolio
from arrears.jobs.shared_sql import BASE_CTES
from arrears.plans.summaries import CHECKPOINTS
from tests.compare import connect


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


def get_sorted_balances(source, group_expr):
    balances = defaultdict(list)
    query = f"{BASE_CTES} SELECT {group_expr}, valor_saldo FROM classified ORDER BY valor_saldo"
    for group, balance in connect(source).sql(query).fetchall():
        balances[group].append(balance)
    return balances


def test_approx_concentration_is_within_tolerance(spark, source):
    balances = get_sorted_balances(source, "tax_group")
    rows = sorted(portfolio.approx_balance_concentration(spark, source).collect())
    assert [row[:2] for row in rows] == [
        (group, percentile)
        for group in sorted(balances.keys() - {None})
        for percentile in CHECKPOINTS
    ]
    for group, percentile, debt_count, estimate in rows:
        amounts = balances[group]
        cutoff, remainder = divmod(len(amounts) * percentile, 100)
        cumulative_balance = (
            sum(amounts[:cutoff]) + sum(amounts[cutoff : cutoff + 1]) * remainder // 100
        )
        assert debt_count == len(amounts)
        assert estimate == pytest.approx(
            float(100 * cumulative_balance / sum(amounts)), abs=0.05
        )
        assert percentile < 100 or estimate == 100


def test_approx_percentiles_are_observed_balances_within_rank_error(spark, source):
    balances = get_sorted_balances(source, "natureza") | get_sorted_balances(
        source, "NULL"
    )
    rows = portfolio.approx_balance_percentiles(spark, source).collect()
    assert len(rows) == 6 * len(balances)
    for nature, percentile, debt_count, estimate in rows:
        ranks = [
            rank
            for rank, balance in enumerate(balances[nature], 1)
            if balance == estimate
        ]
        assert debt_count == len(balances[nature])
        assert (
            min(abs(rank - percentile * debt_count / 100) for rank in ranks)
            <= debt_count / 1000 + 1
        )


def test_approx_distinct_debtors_are_within_five_percent(spark, source):
    query = f"""{BASE_CTES} SELECT natureza, ano_inscricao, count(*), count(DISTINCT id_devedor)
        FROM owed GROUP BY CUBE (natureza, ano_inscricao)"""
    exact = {row[:2]: row[2:] for row in connect(source).sql(query).fetchall()}
    rows = portfolio.approx_distinct_debtors(spark, source).collect()
    assert len(rows) == len(exact)
    for nature, year, link_count, estimate in rows:
        assert link_count == exact[nature, year][0]
        assert estimate == pytest.approx(exact[nature, year][1], rel=0.05)


def test_column_profiles_have_exact_counts_and_approx_cardinality(spark, delivery):
    rows = checks.profile_feed_columns(spark, delivery).collect()
    assert {row[:2] for row in rows} == {
        (f, c) for f, schema in model.FEED_SCHEMAS.items() for c in schema
    }
    connection = connect(delivery)
    for feed, column, *counts, estimate in rows:
        max_length_expr = (
            f"max(length({column}))"
            if model.FEED_SCHEMAS[feed][column] == "string"
            else "NULL"
        )
        aggregates = f"count(*), count(*) - count({column}), {max_length_expr}, count(DISTINCT {column})"
        [(*expected, distinct_count)] = connection.sql(
            f"SELECT {aggregates} FROM {feed}"
        ).fetchall()
        assert counts == expected
        assert estimate == pytest.approx(distinct_count, rel=0.05)
