"""Statistical and machine learning jobs for recovery, registrations and debtors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import resolve_reporting_year
from arrears.learning import outliers, scores, segments
from arrears.loading import open_warehouse
from arrears.plans import outcomes


def score_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare recovery scores with the outcomes of closed debts in ten score bands.

    Worklists rely on these scores, which come from an external model. If they are well calibrated,
    each band's ``paid_rate`` is close to its ``mean_score``.
    """
    return outcomes.compute_score_calibration(open_warehouse(spark, source))


def recalibrate_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a monotonic mapping from the external score to the observed payment probability.

    Isotonic regression on paid and cancelled debts calibrates the scores while preserving their
    order. Returns one row per distinct score.
    """
    return scores.recalibrate_scores(open_warehouse(spark, source))


def fill_missing_scores(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Estimate a recovery score for every debt with a model trained on the scored debts.

    Without imputation, unscored debts would be excluded from every worklist. The logistic model
    uses year, balance, nature and phase as features. Scored debts whose ``role`` is 'test' are held
    out for evaluation.
    """
    year = resolve_reporting_year(as_of_year)
    return scores.estimate_scores(open_warehouse(spark, source), year)


def predict_debt_payment(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Predict each debt's payment probability with a model trained on paid and cancelled debts.

    The prediction is independent of the external score. The logistic model uses year, balance,
    nature and phase as features. Closed debts whose ``role`` is 'test' are held out for evaluation.
    """
    year = resolve_reporting_year(as_of_year)
    return scores.predict_payment(open_warehouse(spark, source), year)


def time_to_payment(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Estimate each tax group's cumulative share of debts paid, by years since registration.

    Averaging over paid debts alone would overstate recovery, so open debts are right-censored and
    cancellation is treated as a competing risk. Returns one row per tax group and duration.
    """
    year = resolve_reporting_year(as_of_year)
    return outcomes.estimate_time_to_payment(
        open_warehouse(spark, source), last_year=year - 1
    )


def forecast_registrations(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Forecast three years of registrations per nature from the trend of the previous ten years.

    Provides a baseline for staffing and budgeting. The trend is a linear least-squares fit in which
    years without debts count as 0. Negative forecasts are clipped to 0.
    """
    year = resolve_reporting_year(as_of_year)
    return outcomes.registration_forecast(
        open_warehouse(spark, source), last_year=year - 1
    )


def segment_debtors(
    spark: SparkSession, source: str, as_of_year: int | None = None
) -> DataFrame:
    """Cluster debtors into five segments by the count, balance and age of their debts.

    Each segment can have its own collection strategy, from a letter to a lawsuit. Segments come
    from k-means and are numbered by ascending balance. Returns one row per debtor with a debt.
    """
    year = resolve_reporting_year(as_of_year)
    return segments.segment_debtors(open_warehouse(spark, source), year)


def flag_unusual_debts(
    spark: SparkSession, source: str, flagged_share: float = 0.01
) -> DataFrame:
    """Rank all debts by how anomalous they are within their nature and flag the outliers.

    Focuses limited review capacity on likely errors. Balance, year, entry date, status, status date
    and score are each evaluated against comparable debts. ``oddest_aspect`` names the most
    anomalous feature, and the top ``flagged_share`` of debts are marked as ``flagged``.
    """
    return outliers.rank_debt_outliers(open_warehouse(spark, source), flagged_share)
