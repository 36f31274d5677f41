"""Exact portfolio reports: classification, subtotals, aging, ranking and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arrears.functions.groups import IN_COLLECTION, UNGROUPED
from arrears.functions.values import MONEY_TOTAL_TYPE, age_in_years, sum_money, percent
from arrears.operators.aggregates import count_by
from arrears.operators.dedup import union_all
from arrears.operators.joins import star_join
from arrears.operators.measures import group_size, position, running, group_sum
from arrears.operators.slices import with_window_measures
from arrears.operators.windows import ntile_bucket
from arrears.plans.summaries import PERCENTILES
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import materialize

# Maps each age band to its inclusive upper bound in years.
AGE_BANDS = {"0-1": 1, "2-5": 5, "6-10": 10, "11-20": 20}
OLDEST_BAND = "21+"


def with_valid_score(scored_debts: DataFrame) -> DataFrame:
    """Add ``score``: the recovery score if it is between 0 and 1, otherwise null."""
    valid_score = "if(prob_recuperacao BETWEEN 0 AND 1, prob_recuperacao, NULL)"
    return scored_debts.withColumn("score", expr(valid_score))


def _get_debts_in_collection(wh: Warehouse) -> DataFrame:
    debts = wh.with_status(with_valid_score(wh.scored_debts))
    return debts.where(f"status_group = '{IN_COLLECTION}'")


def classified_debts(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    """Return each debt with its age and the names and groups of its nature and status."""
    return wh.with_status(wh.with_nature(wh.debts)).select(
        "num_cda",
        "ano_inscricao",
        "valor_saldo",
        age_in_years(col("ano_inscricao"), as_of_year).alias("age_years"),
        "natureza",
        "situacao",
        "tax_group",
        "status_group",
    )


def cube(wh: Warehouse) -> DataFrame:
    """Aggregate debt count and balance by tax group, status group and year, with all subtotals.

    Rolled-up dimensions are null. Facts are pre-aggregated before the cube multiplies rows.
    """
    cells = wh.debts.groupBy(
        "fk_natureza", "fk_situacao", expr("ano_inscricao AS ano")
    ).agg(expr("count(*) AS debts"), expr("sum(valor_saldo) AS balance"))
    dims = ["tax_group", "status_group", "ano"]
    totals = expr("coalesce(sum(debts), 0) AS debts"), sum_money("balance").alias(
        "balance"
    )
    grouped = wh.with_status(wh.with_nature(cells)).fillna(UNGROUPED, dims[:2])
    # A cube over empty input has no grand total, so add a zero row to guarantee one.
    zero_row = cells.sparkSession.sql("SELECT 0L AS debts")
    return (
        union_all([grouped.cube(*dims).agg(*totals), zero_row])
        .groupBy(*dims)
        .agg(*totals)
    )


def compute_aging(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    """Aggregate debts in collection by tax group and age band, with their expected recovery."""
    bands = " ".join(
        f"WHEN age <= {max_age} THEN '{band}'" for band, max_age in AGE_BANDS.items()
    )
    band_totals = (
        wh.with_nature(_get_debts_in_collection(wh))
        .fillna(UNGROUPED, ["tax_group"])
        .withColumn("age", age_in_years(col("ano_inscricao"), as_of_year))
        .groupBy(
            "tax_group", expr(f"CASE {bands} ELSE '{OLDEST_BAND}' END AS age_band")
        )
        .agg(
            expr("count(*) AS debts"),
            expr("sum(valor_saldo) AS balance"),
            expr("count(score) AS scored_debts"),
            expr("coalesce(sum(valor_saldo * score), 0) AS expected_recovery"),
        )
    )
    share = percent("balance", "sum(balance) OVER (PARTITION BY tax_group)")
    return band_totals.select(
        "tax_group",
        "age_band",
        "debts",
        "balance",
        share.alias("balance_percent"),
        "scored_debts",
        "expected_recovery",
    )


def compute_percentile_buckets(wh: Warehouse) -> DataFrame:
    """Compute each debt's rank, percentile bucket and running balance within its tax group."""
    debts = wh.with_nature(wh.debts).where("tax_group IS NOT NULL")
    ranked = with_window_measures(
        debts.select("num_cda", "tax_group", "valor_saldo"),
        ["tax_group"],
        ["valor_saldo", "num_cda"],
        rank_no=position(),
        group_debts=group_size(),
        so_far=running("valor_saldo"),
        in_all=group_sum("valor_saldo"),
    )
    return ranked.select(
        "num_cda",
        "tax_group",
        "valor_saldo",
        "rank_no",
        ntile_bucket("rank_no", "group_debts", PERCENTILES).alias("bucket"),
        expr(f"CAST(so_far AS {MONEY_TOTAL_TYPE}) AS running_balance"),
        percent("so_far", "in_all").alias("running_percent"),
    )


def compute_balance_distribution(wh: Warehouse) -> DataFrame:
    """Compute quartiles, maximum balance, Gini coefficient and extreme outlier count per nature.

    Quartiles are observed balances, never interpolated. An extreme outlier is more than three
    interquartile ranges above the upper quartile.
    """
    # Collapse equal balances, such as zeros and flat fees, into one row before sorting.
    balance_counts = with_window_measures(
        count_by(wh.debts, ["fk_natureza", "valor_saldo"], "debts"),
        ["fk_natureza"],
        ["valor_saldo"],
        debts_so_far=running("debts"),
        group_debts=group_sum("debts"),
    )
    quartiles = (
        f"min(if(debts_so_far * 100 >= group_debts * {p}, valor_saldo, NULL)) AS p{p}"
        for p in (25, 50, 75)
    )
    # For tied balances, the Gini weights 2i - n - 1 sum to the tie count times the mean weight.
    mean_weight = "2 * debts_so_far - debts - group_debts"
    stats = balance_counts.groupBy("fk_natureza").agg(
        expr("max(group_debts) AS group_debts"),
        *map(expr, quartiles),
        expr("max(valor_saldo) AS largest"),
        expr(f"""try_divide(
                double(sum(valor_saldo * debts * ({mean_weight}))),
                double(sum(valor_saldo * debts)) * max(group_debts)
            ) AS gini"""),
    )
    joined = star_join(
        balance_counts.select("fk_natureza", "valor_saldo", "debts"),
        (materialize(stats), "fk_natureza", "fk_natureza"),
    )
    stats_with_outliers = joined.groupBy(*stats.columns).agg(
        expr("sum(if(valor_saldo > p75 + 3 * (p75 - p25), debts, 0)) AS extreme_debts")
    )
    return wh.with_nature(stats_with_outliers).selectExpr(
        "natureza",
        "group_debts AS debts",
        "p25",
        "p50",
        "p75",
        "largest",
        "extreme_debts",
        "gini",
    )


def build_collection_worklist(wh: Warehouse, target_percent: int = 80) -> DataFrame:
    """Select the fewest debts in collection that cover ``target_percent`` of expected recovery."""
    expected_recovery = "valor_saldo * CAST(score AS decimal(7,6)) AS expected_recovery"
    candidates = _get_debts_in_collection(wh).where("score IS NOT NULL")
    ranked = with_window_measures(
        candidates.selectExpr("num_cda", "valor_saldo", expected_recovery),
        [],
        ["-expected_recovery", "num_cda"],
        rank_no=position(),
        so_far=running("expected_recovery"),
        in_all=group_sum("expected_recovery"),
    )
    # Limit the decimal precision so Spark does not reduce the scale when multiplying by 100.
    prior_total = "CAST(so_far - expected_recovery AS decimal(33,8))"
    return ranked.where(f"{prior_total} * 100 < in_all * {target_percent:d}").select(
        "rank_no",
        "num_cda",
        "valor_saldo",
        "expected_recovery",
        percent("so_far", "in_all").alias("cumulative_percent"),
    )


def select_audit_sample(wh: Warehouse, sample_size: int = 500) -> DataFrame:
    """Select a systematic monetary-unit sample over the running balance, ordered by debt number.

    Each sampling point is the midpoint of its interval, so the sample is deterministic.
    """
    cumulative = with_window_measures(
        wh.debts.where("valor_saldo > 0").select("num_cda", "valor_saldo"),
        [],
        ["num_cda"],
        so_far=running("valor_saldo"),
        in_all=group_sum("valor_saldo"),
    )

    def count_points_up_to(amount: str) -> str:
        return f"(({amount}) * {2 * sample_size:d} + in_all) div (2 * in_all)"

    hits = f"int({count_points_up_to('so_far')} - {count_points_up_to('so_far - valor_saldo')})"
    represented_balance = (
        f"double(hits * in_all) / {sample_size:d} AS represented_balance"
    )
    sampled = cumulative.withColumn("hits", expr(hits)).where("hits > 0")
    return sampled.selectExpr("num_cda", "valor_saldo", "hits", represented_balance)
