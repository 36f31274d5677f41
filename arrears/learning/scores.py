"""Recovery probability models that impute, replace or recalibrate the external score."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from arrears.plans.outcomes import get_scored_outcomes, with_outcome
from arrears.plans.portfolio import with_valid_score
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import materialize, materialize_with_count

# Labelled debts whose number is divisible by this value are held out for model evaluation.
HOLDOUT_MODULUS = 5
SCORES_PER_TASK = 2_000_000
DEFAULT_PROBABILITY = 0.5

_NUMERIC_FEATURES = ["decades", "magnitude", "is_zero"]
_CATEGORICAL_FEATURES = ["nature", "phase"]


def _build_examples(
    debts: DataFrame, label_col: str, unlabelled_role: str, as_of_year: int
) -> DataFrame:
    """Build each debt's label, split (``role``) and features. Clamp extreme years and balances."""
    return materialize(
        debts.selectExpr(
            "num_cda",
            label_col,
            f"""CASE WHEN {label_col} IS NULL THEN '{unlabelled_role}'
                WHEN num_cda % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS role""",
            f"least(greatest({as_of_year:d}L - ano_inscricao, 0), 50) / 10 AS decades",
            "least(rint(2 * log1p(valor_saldo)) / 2, 16) AS magnitude",
            "double(valor_saldo = 0) AS is_zero",
            "fk_natureza AS nature",
            "coalesce(string(cod_fase_cobranca), 'none') AS phase",
        )
    )


def _fit_predict_logistic(
    examples: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Fit a logistic regression on the training split and add ``prediction_col`` to all rows.

    The features are discrete, so examples are first aggregated into one weighted row per feature
    combination, with the mean label. This gives an identical fit, and the solver iterates over a
    table whose size does not scale with the number of debts.
    """
    weighted_examples, row_count = materialize_with_count(
        examples.where("role = 'train'")
        .groupBy(*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
        .agg(avg(label_col).alias("label"), count("*").alias("weight"))
    )
    if not row_count:
        return examples.withColumn(prediction_col, lit(DEFAULT_PROBABILITY))
    index_cols = [f"{feature}_index" for feature in _CATEGORICAL_FEATURES]
    vector_cols = [f"{feature}_vector" for feature in _CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *vector_cols], outputCol="features"
        ),
        GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            predictionCol=prediction_col,
            regParam=1e-3,
            tol=1e-3,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_examples).transform(examples)


def estimate_scores(wh: Warehouse, as_of_year: int) -> DataFrame:
    """Return each debt's valid ``score``, if any, and an ``estimate`` fitted on scored debts."""
    scored = with_valid_score(wh.with_phase(wh.scored_debts))
    examples = _build_examples(scored, "score", "unscored", as_of_year)
    predictions = _fit_predict_logistic(examples, "score", "estimate")
    return predictions.select("num_cda", "score", "role", "estimate")


def predict_payment(wh: Warehouse, as_of_year: int) -> DataFrame:
    """Predict each debt's ``probability`` of being paid rather than cancelled.

    The model is trained on closed debts using only year, balance, nature and phase. Status and the
    external score are never used as features.
    """
    examples = _build_examples(
        with_outcome(wh, wh.with_phase(wh.debts)), "paid", "open", as_of_year
    )
    if examples.where("role = 'train'").selectExpr("min(paid) < max(paid)").first()[0]:
        predictions = _fit_predict_logistic(examples, "paid", "probability")
    else:
        predictions = examples.withColumn("probability", lit(DEFAULT_PROBABILITY))
    return predictions.select("num_cda", "paid", "role", "probability")


def recalibrate_scores(wh: Warehouse) -> DataFrame:
    """Map each distinct score to a ``calibrated`` payment rate using isotonic regression."""
    outcomes, score_count = materialize_with_count(
        get_scored_outcomes(wh)
        .groupBy("score")
        .agg(expr("count(*) AS closed_debts"), expr("sum(paid) AS paid_debts"))
    )
    rates = outcomes.withColumn("label", expr("paid_debts / closed_debts"))
    if not score_count:
        return rates.withColumnRenamed("label", "calibrated")
    isotonic = IsotonicRegression(
        featuresCol="score", weightCol="closed_debts", predictionCol="calibrated"
    )
    # Each task holds its entire score range in memory and emits only its local fit's breakpoints.
    repartitioned = rates.repartition(math.ceil(score_count / SCORES_PER_TASK))
    return isotonic.fit(repartitioned).transform(rates).drop("label")
