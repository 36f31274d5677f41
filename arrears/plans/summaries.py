"""The five standard portfolio summaries. Each includes debts of every status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from arrears.functions.groups import CANCELLED, IN_COLLECTION, PAID, TAX_PREFIXES
from arrears.functions.text import fold
from arrears.functions.values import percent
from arrears.operators.aggregates import count_by, percent_by, pivot_fixed, sum_by
from arrears.operators.ordering import sort_rows
from arrears.operators.sizing import is_small
from arrears.operators.windows import ntile_bucket_end
from arrears.plans.warehouse import Warehouse

SUMMARISED_COLUMNS = ("ano_inscricao", "valor_saldo", "fk_natureza", "fk_situacao")
PERCENTILES = 100
CHECKPOINTS = (1, *range(5, PERCENTILES + 1, 5))
# Relative growth in width between histogram bins; 18,000 bins cover the full balance range.
BIN_GROWTH = 0.002


def _with_canonical_name(wh: Warehouse, nature_totals: DataFrame) -> DataFrame:
    """Add ``name``, the spelling that sorts first among a nature's case and accent variants.

    The facts are pre-aggregated by their integer keys, so few rows need string comparison.
    """
    named_totals = wh.with_nature(nature_totals)
    if is_small(wh.natures):
        # Unlike coalesce, repartition keeps the merge of partial aggregates parallel.
        named_totals = named_totals.repartition(1)
    normalized = named_totals.withColumn("folded", fold("natureza"))
    return normalized.selectExpr(
        "*", "min(natureza) OVER (PARTITION BY folded) AS name"
    )


def count_by_nature(wh: Warehouse) -> DataFrame:
    """Return the debt count (``Quantidade``) per nature, sorted by ``name``."""
    counts = _with_canonical_name(wh, count_by(wh.debts, ["fk_natureza"], "Quantidade"))
    return sort_rows(sum_by(counts, ["name"], "Quantidade"), "name")


def balance_by_nature(wh: Warehouse) -> DataFrame:
    """Return the total balance (``Saldo``) per nature, summed exactly and sorted by ``name``."""
    sums = _with_canonical_name(wh, sum_by(wh.debts, ["fk_natureza"], "valor_saldo"))
    totals = sum_by(sums, ["name"], "valor_saldo")
    return sort_rows(totals.selectExpr("name", "double(valor_saldo) AS Saldo"), "name")


def count_registrations_by_year(wh: Warehouse) -> DataFrame:
    """Count registered debts (``Quantidade``) per year, sorted by ``ano``. Omits empty years."""
    years = wh.debts.selectExpr("ano_inscricao AS ano")
    return sort_rows(count_by(years, ["ano"], "Quantidade"), "ano")


def compute_status_distribution(wh: Warehouse) -> DataFrame:
    """Return the percentage of debts in collection, cancelled and paid for each nature.

    Statuses outside these three groups count in the denominator only.
    """
    counts = wh.with_status(count_by(wh.debts, ["fk_natureza", "fk_situacao"], "debts"))
    status_group = col("status_group")
    labels_by_column = {
        "em_cobranca": IN_COLLECTION,
        "Cancelada": CANCELLED,
        "Quitada": PAID,
    }
    conditions = {
        column: status_group == label for column, label in labels_by_column.items()
    }
    percentages = percent_by(
        _with_canonical_name(wh, counts), ["name"], conditions, weight="debts"
    )
    return sort_rows(percentages, "name")


def bin_debts_by_balance(wh: Warehouse, growth_rate: float = BIN_GROWTH) -> DataFrame:
    """Assign each debt that has a tax group a logarithmic ``bin``, non-decreasing in balance."""
    bin_sql = f"coalesce(floor(log({1 + growth_rate}D, double(valor_saldo) * 100)), -1)"
    tax_debts = wh.with_nature(wh.debts).where("tax_group IS NOT NULL")
    return tax_debts.selectExpr("tax_group", "valor_saldo", f"{bin_sql} AS bin")


def expand_bins_by_checkpoint(bins: DataFrame) -> DataFrame:
    """Explode each bin into one row per percentile checkpoint (``Percentual``).

    Adds the sums of ``bin_debts`` and ``bin_balance`` over the whole tax group and over its
    preceding bins. Groups without a positive total balance are dropped.
    """
    partition_by = "PARTITION BY tax_group"
    return (
        bins.selectExpr(
            "*",
            f"sum(bin_debts) OVER ({partition_by} ORDER BY bin) - bin_debts AS debts_before",
            f"sum(bin_balance) OVER ({partition_by} ORDER BY bin) - bin_balance AS balance_before",
            f"sum(bin_debts) OVER ({partition_by}) AS group_debts",
            f"sum(bin_balance) OVER ({partition_by}) AS group_balance",
        )
        .where("group_balance > 0")
        .withColumn("Percentual", expr(f"explode(array{CHECKPOINTS})"))
    )


def compute_balance_concentration(wh: Warehouse) -> DataFrame:
    """Compute a Lorenz curve per tax group: the cumulative balance share of its smallest debts.

    Each group's debts are split into 100 equal-count buckets. ``Percentual`` is the bucket number,
    and each group's column is its cumulative balance percentage through that bucket: 0.0 if it has
    too few debts to reach the bucket, or no balance.

    The result is exact without a full sort. A histogram locates the narrow bin containing each
    checkpoint's last debt, and only the distinct balances in those bins are sorted.
    """
    balance_counts = count_by(
        bin_debts_by_balance(wh), ["tax_group", "bin", "valor_saldo"], "debts"
    )
    bins = balance_counts.groupBy("tax_group", "bin").agg(
        expr("sum(debts) AS bin_debts"), expr("sum(valor_saldo * debts) AS bin_balance")
    )
    boundary_rank = ntile_bucket_end("Percentual", "group_debts", PERCENTILES)
    # One row per tax group and checkpoint, with the number of debts needed from its boundary bin.
    boundary_bins = (
        expand_bins_by_checkpoint(bins)
        .withColumn("needed", boundary_rank - col("debts_before"))
        .where("needed BETWEEN 1 AND bin_debts")
    )
    preceding_count_sql = "sum(debts) OVER (PARTITION BY tax_group, Percentual ORDER BY valor_saldo) - debts"
    cumulative_balance_sql = (
        "max(balance_before) + sum(valor_saldo * least(debts, needed - smaller))"
    )
    curve = (
        balance_counts.join(broadcast(boundary_bins), ["tax_group", "bin"])
        .withColumn("smaller", expr(preceding_count_sql))
        .where("smaller < needed")
        .groupBy("tax_group", "Percentual")
        .agg(percent(cumulative_balance_sql, "max(group_balance)").alias("share"))
    )
    pivoted = pivot_fixed(curve, "Percentual", "tax_group", "share", list(TAX_PREFIXES))
    # Only one row per checkpoint, so sort in one partition to skip a global sort's sampling pass.
    return sort_rows(pivoted.coalesce(1), "Percentual")
