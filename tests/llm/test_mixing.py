from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql.functions import col, explode, lit, xxhash64

from arrears.llm.mixing import (
    MixtureLevel,
    Mixture,
    compute_leaf_budgets,
    sample_mixture,
)
from tests.conditions import no_table_is_small
from tests.llm.corpus import assert_no_python_udfs, frame

SCHEMA = "doc_id bigint, domain string, source string, tokens bigint"
NESTED_MIXTURE = Mixture(
    [MixtureLevel("domain", {"web": 3, "spam": 0}), MixtureLevel("source")], tokens=800
)


def collect_leaf_budgets(spark, leaf_tokens, mixture):
    leaves_df = frame(spark, leaf_tokens.items(), "path array<string>, tokens bigint")
    return {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(leaves_df, mixture).collect()
    }


def test_reallocates_unused_budget_to_siblings_before_other_domains(spark):
    leaf_tokens = {
        ("web", "a"): 50,
        ("web", "b"): 250,
        ("web", "c"): 900,
        ("books", "d"): 900,
    }
    budgets = collect_leaf_budgets(
        spark, {**leaf_tokens, ("spam", "e"): 900}, NESTED_MIXTURE
    )
    assert budgets == {
        ("web", "a"): 50,
        ("web", "b"): 250,
        ("web", "c"): 300,
        ("books", "d"): 200,
    }


def test_reallocates_exhausted_domain_budget_with_many_siblings(spark, tiny_hot_keys):
    book_tokens = {("books", str(n)): 900 for n in range(10)}
    leaf_tokens = {("web", "a"): 100, (None, None): 900, **book_tokens}
    with no_table_is_small():
        budgets = collect_leaf_budgets(
            spark, leaf_tokens, replace(NESTED_MIXTURE, epochs=2)
        )
    assert budgets == {
        ("web", "a"): 200,
        (None, None): 300,
        **dict.fromkeys(book_tokens, 30),
    }


def test_samples_shortest_prefix_of_shuffled_epochs_that_meets_leaf_budget(spark):
    rows = [(n, "web", "hot", 1 + n % 9) for n in range(300)]
    rows += [(n, None, None, 10) for n in range(300, 308)]
    rows += [(400, "web", "hot", None), (401, "spam", "e", 5), (402, "empty", "f", 0)]
    docs = frame(spark, rows, SCHEMA)
    mixture = replace(NESTED_MIXTURE, epochs=3, seed=7)
    sampled_df = sample_mixture(
        docs.withColumn("epoch", lit("old")), mixture, col("tokens")
    )
    assert_no_python_udfs(sampled_df)

    epochs_df = docs.select(
        "doc_id", "domain", "tokens", explode(lit([0, 1, 2])).alias("epoch")
    )
    remaining_budget = {"web": 600, None: 200}
    expected = []
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect():
        if remaining_budget.get(row.domain, 0) > 0:
            remaining_budget[row.domain] -= row.tokens or 0
            expected.append((row.doc_id, row.epoch, "extra"))
    assert sorted(
        map(tuple, sampled_df.select("doc_id", "epoch", "path").collect())
    ) == sorted(expected)
    small_leaf_counts = Counter(
        epoch for doc_id, epoch, _ in expected if 300 <= doc_id < 308
    )
    assert small_leaf_counts == {0: 8, 1: 8, 2: 4}


def test_rows_with_same_id_are_sampled_together(spark):
    rows = [(1, "web", "a", 10)] * 2 + [(None, "books", "b", 10**12)] * 2
    sampled_df = sample_mixture(
        frame(spark, rows, SCHEMA), replace(NESTED_MIXTURE, tokens=8), col("tokens")
    )
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 2, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(
        frame(spark, [], SCHEMA), replace(NESTED_MIXTURE, tokens=None), col("tokens")
    ).isEmpty()
