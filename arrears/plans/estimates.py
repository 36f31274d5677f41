"""Approximate reports built from fixed-size sketches, for portfolios too large to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from arrears.operators.sizing import coalesce_scan
from arrears.plans.feed_checks import SKETCH_BITS
from arrears.plans.summaries import (
    BIN_GROWTH,
    bin_debts_by_balance,
    expand_bins_by_checkpoint,
)
from arrears.plans.warehouse import Warehouse


def estimate_balance_concentration(
    wh: Warehouse, bin_width: float = BIN_GROWTH
) -> DataFrame:
    """Estimate concentration curves in one pass from a histogram with exact counts and sums.

    Bins grow geometrically at rate ``bin_width``. Only the bin containing a checkpoint is
    interpolated, so the error is at most a quarter of that rate: 0.05 percentage points by default.
    """
    bins = (
        bin_debts_by_balance(wh, bin_width)
        .groupBy("tax_group", "bin")
        .agg(expr("count(*) AS bin_debts"), expr("sum(valor_saldo) AS bin_balance"))
    )
    # Scale debt counts by 100 so that checkpoint positions are integers.
    excess_debts = "(debts_before + bin_debts) * 100 - group_debts * Percentual"
    excess_balance = "double(bin_balance) * unreached / (bin_debts * 100)"
    return (
        expand_bins_by_checkpoint(bins)
        .withColumn("unreached", expr(excess_debts))
        .where("unreached BETWEEN 0 AND bin_debts * 100 - 1")
        .selectExpr(
            "tax_group",
            "Percentual AS percentual",
            "group_debts AS debts",
            f"(balance_before + bin_balance - {excess_balance}) / group_balance * 100 AS balance_percent",
        )
    )


def estimate_balance_percentiles(
    wh: Warehouse,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate balance percentiles per debt nature and overall (null ``natureza``).

    Each result is an observed balance with a relative rank error of at most about ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    groups = (
        coalesce_scan(wh.with_nature(wh.debts))
        .rollup("natureza")
        .agg(
            expr("count(*) AS debts"),
            percentile_approx("valor_saldo", fractions, accuracy).alias("balances"),
        )
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "balances")
    exploded = groups.select("*", explode(by_percentile).alias("percentile", "balance"))
    return exploded.select("natureza", "percentile", "debts", "balance")


def estimate_distinct_debtors(wh: Warehouse) -> DataFrame:
    """Count links and estimate distinct debtors by nature and year, with all subtotals.

    Subtotals merge the HyperLogLog sketches of their cells, so debtors are not double-counted.
    """
    cells = wh.owed.groupBy("fk_natureza", expr("ano_inscricao AS ano")).agg(
        expr("count(*) AS links"),
        hll_sketch_agg("id_devedor", SKETCH_BITS).alias("sketch"),
    )
    return (
        wh.with_nature(cells)
        .cube("natureza", "ano")
        .agg(
            expr("sum(links) AS links"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS debtors"),
        )
    )
