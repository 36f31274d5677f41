"""Sample a corpus to target weights defined on a hierarchy, such as domain, language and source.

A token budget is allocated top-down through the tree, then each leaf contributes a prefix of its
documents in a seeded order. Only built-in Spark functions are used, and the approach scales to
large numbers of leaves and siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from arrears.llm.frames import wrap_row_struct, unwrap_row_struct
from arrears.operators.measures import running, running_max, group_sum
from arrears.operators.skew import skew_aware_join, find_column_hot_keys, salted_join
from arrears.operators.slices import ordered_groups, with_window_measures
from arrears.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One tree level: a SQL expression for a document's label, and label weights among siblings.

    Null and unlisted labels are regular nodes with the default weight ``others``. Nothing is
    sampled from the subtree of a node with weight 0.
    """

    label: str
    weights: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self) -> None:
        if min([self.others, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, label: Column) -> Column:
        weight_map = create_map(*map(lit, chain.from_iterable(self.weights.items())))
        return coalesce(
            weight_map.cast("map<string,double>")[label], lit(float(self.others))
        )


@dataclass(frozen=True)
class Mixture:
    """Sampling config. The budget is ``tokens`` if set, else ``share`` times the corpus tokens.

    No document is sampled more than ``epochs`` times. If the budget cannot be met within that
    limit, every eligible document is sampled ``epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    share: float = 1.0
    tokens: int | None = None
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.epochs < 1 or min(self.share, self.tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, an epoch and a budget of at least 0"
            )

    @property
    def path(self) -> Column:
        """A document's labels from the root to its leaf."""
        return array(*(expr(level.label).cast("string") for level in self.levels))


def _allocate_child_budgets(
    parents: DataFrame, leaves: DataFrame, level: MixtureLevel, depth: int
) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at each child's supply.

    Uses water-filling: children are processed in the order their supply is exhausted, and any
    shortfall increases the tokens per unit of weight for the remaining siblings.
    """
    parent = F.slice("path", 1, depth - 1).alias("parent")
    hot_keys = find_column_hot_keys(leaves.select(parent), "parent")
    children = (
        leaves.groupBy(F.slice("path", 1, depth).alias("path"))
        .agg(F.sum("supply").alias("supply"))
        .select("*", parent, level.weight_of(col("path")[depth - 1]).alias("weight"))
    )
    parent_budgets = parents.selectExpr("path AS parent", "budget AS offer")
    joined = salted_join(
        children, parent_budgets, "parent", "inner", hot=hot_keys, spread_by="path"
    )
    siblings = ordered_groups(
        joined, ["parent"], ["supply / weight", "path"], hot_keys
    ).measure(
        supplied=running("supply"),
        weighed=running("weight"),
        all_weights=group_sum("weight"),
    )
    tokens_per_weight = running_max(
        "(offer - supplied + supply) / (all_weights - weighed + weight)"
    )
    allocations = siblings.measure(rate=tokens_per_weight).rows
    return allocations.selectExpr("path", "least(supply, rate * weight) AS budget")


def compute_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the ``path``, ``leaf_tokens`` and ``budget`` of each leaf eligible for sampling.

    ``token_counts`` has the ``path`` and ``tokens`` of each document. A node keeps its budget as
    long as its subtree can supply it, so a shortfall is redistributed to siblings first, and to an
    ancestor's siblings only when the whole subtree is exhausted.
    """
    leaf_totals = materialize(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("leaf_tokens"))
    )
    supply = col("leaf_tokens") * mixture.epochs
    leaves = leaf_totals.where("leaf_tokens > 0").withColumn("supply", supply)
    for index, level in enumerate(mixture.levels):
        leaves = leaves.where(level.weight_of(col("path")[index]) > 0)
    total_budget = (
        F.sum("leaf_tokens") * mixture.share
        if mixture.tokens is None
        else mixture.tokens
    )
    budgets = leaf_totals.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        lit(total_budget).alias("budget")
    )
    for depth, level in enumerate(mixture.levels, 1):
        budgets = _allocate_child_budgets(budgets, leaves, level, depth)
    return leaves.join(budgets, "path").selectExpr(
        "path", "leaf_tokens", "bigint(round(budget)) AS budget"
    )


def _join_leaves(df: DataFrame, leaves: DataFrame) -> DataFrame:
    return skew_aware_join(df, leaves, "path", "inner", spread_by="id")


def sample_mixture(docs: DataFrame, mixture: Mixture, token_count: Column) -> DataFrame:
    """Sample documents to the mixture's weights, with one row per draw and its 0-based ``epoch``.

    Each epoch of a leaf contains all its documents, in an order that depends only on the seed, the
    epoch and ``doc_id``. Each leaf contributes the shortest prefix of its epochs that meets its
    budget, so only the last epoch is sorted, in slices and without the texts, to find the cutoff.

    A null or negative ``token_count`` is treated as 0; such a document is still sampled if it falls
    within the prefix. Rows with equal or null ids tie and are sampled together. An existing
    ``epoch`` column is replaced. Empty input produces empty output.
    """
    keys = {"path": mixture.path, "id": col("doc_id")}
    docs_with_counts = wrap_row_struct(
        docs, **keys, tokens=greatest(token_count.cast("bigint"), lit(0))
    )
    doc_sizes = materialize(docs_with_counts.drop("row"))
    leaves = materialize(
        compute_leaf_budgets(doc_sizes, mixture).selectExpr(
            "path",
            "int(budget div leaf_tokens) AS whole_epochs",
            "budget % leaf_tokens AS rest",
        )
    )
    sort_key = xxhash64(lit(mixture.seed), "whole_epochs", "id")
    last_epoch = (
        _join_leaves(doc_sizes, leaves).where("rest > 0").withColumn("turn", sort_key)
    )
    cutoffs = (
        with_window_measures(last_epoch, ["path"], ["turn"], upto=running("tokens"))
        .where("upto - tokens < rest")
        .groupBy("path")
        .agg(F.max("turn").alias("last_turn"))
    )
    num_draws = col("whole_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    sampled = (
        _join_leaves(
            wrap_row_struct(docs, **keys),
            materialize(leaves.join(cutoffs, "path", "left")),
        )
        .where(num_draws > 0)
        .select("row", explode(sequence(lit(0), num_draws - 1)).alias("epoch"))
    )
    return unwrap_row_struct(sampled, epoch=col("epoch"))
