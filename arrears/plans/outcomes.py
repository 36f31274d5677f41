"""Debt outcomes and forecasts: score calibration, time to payment and registration trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    product,
    sequence,
)

from arrears.functions.groups import CANCELLED, PAID, UNGROUPED
from arrears.plans.portfolio import with_valid_score
from arrears.plans.warehouse import Warehouse

SCORE_BANDS = 10


def with_outcome(wh: Warehouse, debts: DataFrame) -> DataFrame:
    """Add ``paid``: 1 for a paid debt, 0 for a cancelled one and null while it is open."""
    outcome = f"CASE status_group WHEN '{PAID}' THEN 1 WHEN '{CANCELLED}' THEN 0 END"
    return wh.with_status(debts).withColumn("paid", expr(outcome))


def get_scored_outcomes(wh: Warehouse) -> DataFrame:
    """Return ``score`` and ``paid`` for closed debts with a valid score."""
    return (
        with_outcome(wh, with_valid_score(wh.scored_debts))
        .select("score", "paid")
        .dropna()
    )


def compute_score_calibration(wh: Warehouse) -> DataFrame:
    """Compute the mean score, paid rate and Brier score for ten equal-width score bands."""
    # Compare against each bound to avoid the rounding error from multiplying the score by ten.
    band = " + ".join(
        f"int(score >= {bound / SCORE_BANDS}D)" for bound in range(1, SCORE_BANDS)
    )
    return (
        get_scored_outcomes(wh)
        .groupBy(expr(f"{band} AS band"))
        .agg(
            expr("count(*) AS closed_debts"),
            expr("sum(paid) AS paid_debts"),
            expr("avg(score) AS mean_score"),
            expr("avg(paid) AS paid_rate"),
            expr("avg(pow(score - paid, 2)) AS brier"),
        )
    )


def estimate_time_to_payment(wh: Warehouse, last_year: int) -> DataFrame:
    """Estimate the cumulative share of debts paid, by tax group and years since registration.

    Uses the Aalen-Johansen estimator: open debts are censored at ``last_year``, and cancellation
    is a competing risk. The windows run over one row per group and duration.
    """
    end_year = f"if(paid IS NULL, {last_year:d}, year(data_situacao))"
    durations = (
        with_outcome(wh, wh.with_nature(wh.debts))
        .fillna(UNGROUPED, ["tax_group"])
        .groupBy("tax_group", expr(f"greatest({end_year} - ano_inscricao, 0) AS years"))
        .agg(
            expr("count(*) AS debts"),
            expr("count_if(paid = 1) AS paid"),
            expr("count_if(paid = 0) AS cancelled"),
        )
    )
    group_window = Window.partitionBy("tax_group")
    duration_window = group_window.orderBy("years")
    paid_increment = expr("paid / at_risk") * lag("still_open", default=1.0).over(
        duration_window
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("debts").over(group_window.orderBy(desc("years")))
        )
        .withColumn("stays_open", expr("1 - (paid + cancelled) / at_risk"))
        .withColumn("still_open", product("stays_open").over(duration_window))
        .withColumn("paid_now", paid_increment)
        .withColumn("paid_share", F.sum("paid_now").over(duration_window))
        .select(
            "tax_group",
            "years",
            "at_risk",
            "paid",
            "cancelled",
            "still_open",
            "paid_share",
        )
    )


def registration_forecast(
    wh: Warehouse, last_year: int, observed_years: int = 10, horizon: int = 3
) -> DataFrame:
    """Forecast yearly registrations per nature beyond ``last_year`` with a least-squares trend.

    With years centered on the period's midpoint, the slope is the sum of the debts' centered years
    divided by a constant, so years without debts need no rows.
    """
    first_year = last_year - observed_years + 1
    mean_year = (first_year + last_year) / 2
    sum_of_squares = sum(
        (year - mean_year) ** 2 for year in range(first_year, last_year + 1)
    )
    year = col("ano_inscricao")
    trends = (
        wh.debts.where(year.between(first_year, last_year))
        .groupBy("fk_natureza")
        .agg(
            expr("count(*) AS observed_debts"),
            (F.sum(year - mean_year) / sum_of_squares).alias("slope"),
        )
    )
    forecast = col("observed_debts") / observed_years + col("slope") * (
        col("ano") - mean_year
    )
    forecast_years = sequence(lit(last_year + 1), lit(last_year + horizon))
    return (
        wh.with_nature(trends)
        .withColumn("ano", explode(forecast_years))
        .select(
            "natureza",
            "ano",
            "observed_debts",
            F.round("slope", 6).alias("slope"),
            F.round(greatest(forecast, lit(0.0)), 6).alias("forecast"),
        )
    )
