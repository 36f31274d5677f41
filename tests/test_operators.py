"""Test the skew-handling operators against their native Spark equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears import model
from arrears.operators import dedup, filters, measures, ordering, slices, windows
from arrears.operators.constraints import ConstraintViolation, enforce_constraints
from arrears.operators.projection import conform_types
from arrears.operators.sizing import is_small
from arrears.operators.skew import (
    KeySet,
    find_column_hot_keys,
    salted_join,
    with_group_totals,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third share one hot key, a sixth have a null key, and some amounts are null."""
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'h\"ot' WHEN id % 6 <> 1 THEN string(id % 701) END AS key",
        "if(id % 11 = 0, NULL, CAST(pmod(hash(id), 40) / 4 AS decimal(15,2))) AS amount",
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "all rows"])
def test_sliced_measures_match_native_window_functions(skewed, keys):
    actual_df = slices.with_window_measures(
        skewed,
        keys,
        ["-amount", "id"],
        place=measures.position(),
        size=measures.group_size(),
        so_far=measures.running("amount"),
        highest=measures.running_max("if(amount > 2, id, NULL)"),
        in_all=measures.group_sum("amount"),
        before=measures.lag("amount"),
        after=measures.lead("amount"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    window_spec = f"{partition_clause} ORDER BY -amount, id"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() OVER ({window_spec})",
        f"count(*) OVER ({partition_clause})",
        f"coalesce(sum(amount) OVER ({window_spec}), 0)",
        f"max(if(amount > 2, id, NULL)) OVER ({window_spec})",
        f"sum(amount) OVER ({partition_clause})",
        f"lag(amount) OVER ({window_spec})",
        f"lead(amount) OVER ({window_spec})",
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_measures_skip_empty_slices_after_filter(skewed):
    predicate = "id < 40 OR id > 2950"
    groups = slices.ordered_groups(skewed, ["key"], ["id"]).measure(
        place=measures.position()
    )
    actual_df = groups.where(predicate).measure(after=measures.lead("place")).rows
    window = "OVER (PARTITION BY key ORDER BY id)"
    filtered_df = skewed.selectExpr("*", f"row_number() {window} AS place").where(
        predicate
    )
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(filtered_df.selectExpr("*", f"lead(place) {window}")),
    )


def test_hot_key_is_split_into_small_slices(skewed):
    sliced_df, _ = slices.assign_range_slices(skewed, 3000, ["key"], ["amount", "id"])
    sizes = [
        size for _, size in sliced_df.groupBy(slices.SLICE_COLUMN).count().collect()
    ]
    assert max(sizes) < 3000 / 16


def test_plan_stays_small_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(slices, "shuffle_width", lambda _: 500)
    numbered_df = windows.assign_surrogate_keys(spark.range(40_000), "number", ["-id"])
    assert numbered_df.where("number <> 40000 - id").isEmpty()
    comparison_count = (
        numbered_df._jdf.queryExecution().optimizedPlan().toString().count("_point#")
    )
    assert comparison_count < 200


@pytest.mark.parametrize("buckets", [3, 100])
def test_quantile_buckets_match_ntile(skewed, buckets):
    actual_df = windows.with_quantile_buckets(
        skewed, ["key"], ["amount", "id"], buckets
    )
    expected_df = skewed.selectExpr(
        "*", f"ntile({buckets}) OVER (PARTITION BY key ORDER BY amount, id)"
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("rows", [0, 1])
def test_surrogate_keys_handle_empty_and_single_row_input(spark, rows):
    assert (
        collect_rows(windows.assign_surrogate_keys(spark.range(rows), "number", ["id"]))
        == [(0, 1)] * rows
    )


@pytest.mark.parametrize("skip", [3, ordering.MAX_TOP_K + 3])
def test_paginate_handles_small_and_large_offsets(spark, skip):
    page_df = ordering.paginate(spark.range(1, 20_001), ["-id"], skip, limit=2)
    assert collect_rows(page_df) == [
        (20_000 - skip, skip + 1),
        (19_999 - skip, skip + 2),
    ]


def test_only_frequent_keys_are_detected_as_hot(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert collect_rows(
        df.where(find_column_hot_keys(df, "key").holds("key")).distinct()
    ) == [(-1,)]


def test_hot_key_split_count_scales_with_share_of_task_size(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 12 = 1 THEN -2 ELSE id % 50 END AS key"
    )
    df = spark.range(3_000_000).selectExpr(key_expr)
    splits_df = df.distinct().select(
        "key", find_column_hot_keys(df, "key").pieces("key", tasks=8)
    )
    assert {key: count for key, count in splits_df.collect() if count > 1} == {
        -1: 64,
        -2: 16,
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(skewed, tiny_hot_keys, how):
    lookup_df = skewed.where("id < 300").groupBy("key").agg(F.max("id").alias("latest"))
    hot_keys = find_column_hot_keys(skewed, "key")
    assert hot_keys
    actual_df = salted_join(skewed, lookup_df, "key", how, hot=hot_keys, spread_by="id")
    assert_same_rows(
        collect_rows(actual_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_group_totals_do_not_depend_on_hot_keys(skewed, tiny_hot_keys):
    actual_df = with_group_totals(
        skewed, "key", find_column_hot_keys(skewed, "key"), total=F.sum("amount")
    )
    expected_df = with_group_totals(skewed, "key", KeySet(), total=F.sum("amount"))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = spark.sql(
        "VALUES (1, 2, 5, 'b'), (1, 1, NULL, NULL), (2, 3, 7, 'c') t(k, line, n, s)"
    )
    assert sorted(collect_rows(dedup.keep_first(df, ["k"], ["line"]))) == [
        (1, 1, None, None),
        (2, 3, 7, "c"),
    ]
    numeric_df = df.drop("s")
    assert sorted(collect_rows(dedup.keep_first(numeric_df, ["k"], ["line"]))) == [
        (1, 1, None),
        (2, 3, 7),
    ]
    assert sorted(collect_rows(dedup.keep_last(numeric_df, ["k"], ["line"]))) == [
        (1, 2, 5),
        (2, 3, 7),
    ]


def test_filters_apply_zero_and_ignore_none(spark):
    df = spark.range(-1, 2, 1, 1)
    assert collect_rows(filters.filter_range(df, "id", high=0)) == [(-1,), (0,)]
    assert collect_rows(filters.filter_equals(df, id=0)) == [(0,)]
    assert filters.filter_equals(df, id=None) is df


def test_conform_types_raises_on_invalid_cast(spark):
    df = spark.sql("VALUES ('1'), (NULL), ('x') AS t(n)")
    assert collect_rows(conform_types(df.limit(2), {"n": "int"})) == [(1,), (None,)]
    with pytest.raises(Exception, match="n cannot be read as int: x"):
        conform_types(df, {"n": "int"}).collect()


def test_is_small_requires_small_size_estimate(spark):
    assert is_small(spark.range(100))
    assert not is_small(spark.range(10**9))


def test_error_message_lists_all_constraint_violations(spark):
    tables = {
        model.FACTS.name: spark.sql("VALUES (1L) AS t(num_cda)"),
        model.DEBTORS.name: spark.sql(
            """VALUES (1L, 'a', '7', 'PF'), (2L, NULL, '7', 'PJ'), (3L, 'c', NULL, 'PF'),
                (4L, 'd', NULL, 'PF') AS t(id_devedor, nome, cpf_cnpj, tipo_pessoa)"""
        ),
        model.BRIDGE.name: spark.sql(
            "VALUES (1L, 1L, 1L), (2L, 1L, 1L), (3L, 9L, 2L) AS t(id_juncao, fk_cda, fk_devedor)"
        ),
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints([model.DEBTORS, model.BRIDGE], tables)
    assert str(exc_info.value).split("; ") == [
        "missing values in dim_devedores (required columns)",
        "missing values in fatos_cdas (num_cda)",
        "repeated values in dim_devedores (cpf_cnpj)",
        "repeated values in jun_cdas_devedores (fk_cda, fk_devedor)",
    ]


@pytest.mark.parametrize("top", [2, 1001])
def test_top_n_per_group_handles_small_and_large_n(spark, top):
    df = spark.range(3000).selectExpr("id", "id % 2 AS key")
    expected = [(2999 - n, (2999 - n) % 2, n // 2 + 1) for n in range(2 * top)]
    assert_same_rows(
        collect_rows(ordering.top_n_per_group(df, ["key"], ["-id"], top)), expected
    )


def test_share_of_total_handles_hot_and_null_keys(skewed, tiny_hot_keys):
    share_expr = "100 * try_divide(double(amount), sum(amount) OVER (PARTITION BY key))"
    actual_df = windows.with_share_of_total(skewed, ["key"], "amount", "amount")
    assert_same_rows(
        collect_rows(actual_df), collect_rows(skewed.selectExpr("*", share_expr))
    )
