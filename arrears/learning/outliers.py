"""Outlier detection within each debt nature.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): training takes a single
aggregation, and each score is explainable as a sum of per-feature contributions. Missing values
are not treated as anomalous: the feed quality checks report them, and they would otherwise
dominate the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr

from arrears.functions.values import MIN_ENTRY_DATE
from arrears.operators.aggregates import count_by
from arrears.operators.measures import group_size, position
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.slices import with_window_measures
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import materialize

_DECADE_EXPR = "least(greatest(ano_inscricao, 1950), 2100) div 10"
_LOG_BALANCE_EXPR = "ceil(log1p(valor_saldo))"
# Entry timestamps clamped to the minimum during the load are uninformative, so treat them as null.
_ENTRY_DATE_EXPR = f"nullif(data_cadastramento, TIMESTAMP_NTZ '{MIN_ENTRY_DATE}')"


def _bucket_elapsed_years(timestamp_expr: str) -> str:
    """Return SQL that buckets the years from registration to a timestamp on a signed log2 scale."""
    years = f"(bigint(year({timestamp_expr})) - ano_inscricao)"
    return f"sign({years}) * ceil(log2(1 + abs({years})))"


# Feature name -> (context, value) expressions. Values are compared within a nature and context.
_FEATURES = {
    "balance": ("0", _LOG_BALANCE_EXPR),
    "year": ("0", _DECADE_EXPR),
    "entry_date": ("0", _bucket_elapsed_years(_ENTRY_DATE_EXPR)),
    "status": (_DECADE_EXPR, "fk_situacao"),
    "status_date": (_DECADE_EXPR, _bucket_elapsed_years("data_situacao")),
    "score": (
        f"{_DECADE_EXPR} * 100 + {_LOG_BALANCE_EXPR} div 3",
        """CASE WHEN prob_recuperacao BETWEEN 0 AND 1 THEN least(floor(prob_recuperacao * 10), 9)
            WHEN prob_recuperacao IS NOT NULL THEN -1 END""",
    ),
}


def _compute_surprisal(debts: DataFrame) -> DataFrame:
    """Compute ln(mode count / value count) for each value, per nature, feature and context."""
    stack_args = ", ".join(
        f"'{feature}', {feature}_context, {feature}_value" for feature in _FEATURES
    )
    unpivoted = debts.selectExpr(
        "fk_natureza",
        f"stack({len(_FEATURES)}, {stack_args}) AS (aspect, context, value)",
    )
    mode_count = "max(count) OVER (PARTITION BY fk_natureza, aspect, context)"
    counts = count_by(unpivoted, unpivoted.columns)
    return materialize(
        counts.selectExpr(*unpivoted.columns, f"ln({mode_count} / count) AS surprise")
    )


def rank_debt_outliers(wh: Warehouse, outlier_fraction: float = 0.01) -> DataFrame:
    """Rank all debts by outlier score (``oddness``) and flag the top ``outlier_fraction``.

    ``oddest_aspect`` names the feature that contributes most to the score. A debt with the most
    common value for every feature scores 0 and is never ``flagged``.
    """
    bin_columns = {
        f"{feature}_{suffix}": expr(f"bigint({expression})")
        for feature, expressions in _FEATURES.items()
        for suffix, expression in zip(("context", "value"), expressions)
    }
    base_columns = ["num_cda", "fk_natureza", "ano_inscricao", "valor_saldo"]
    debts = materialize(
        wh.scored_debts.withColumns(bin_columns).select(*base_columns, *bin_columns)
    )
    surprisals = _compute_surprisal(debts)
    for feature in _FEATURES:
        join_keys = ["fk_natureza", f"{feature}_context", f"{feature}_value"]
        lookup = (
            surprisals.where(f"aspect = '{feature}'")
            .drop("aspect")
            .toDF(*join_keys, feature)
        )
        debts = debts.join(broadcast_if_small(lookup), join_keys, "left")

    score_structs = ", ".join(
        f"struct({feature} AS surprise, '{feature}' AS name)" for feature in _FEATURES
    )
    scored = debts.fillna(0.0, list(_FEATURES)).selectExpr(
        *base_columns,
        f"{' + '.join(_FEATURES)} AS oddness",
        f"if(oddness > 0, greatest({score_structs}).name, NULL) AS oddest_aspect",
    )
    ranked = with_window_measures(
        scored, [], ["-oddness", "num_cda"], rank_no=position(), debts=group_size()
    )
    is_outlier = (col("rank_no") <= ceil(col("debts") * outlier_fraction)) & (
        col("oddness") > 0
    )
    return wh.with_nature(ranked).select(
        "rank_no",
        "num_cda",
        "natureza",
        "ano_inscricao",
        "valor_saldo",
        "oddness",
        "oddest_aspect",
        is_outlier.alias("flagged"),
    )
