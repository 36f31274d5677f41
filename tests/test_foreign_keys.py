"""Test that orphaned foreign keys are detected with work spread evenly across tasks."""

from __future__ import annotations

from contextlib import nullcontext

import pytest

from arrears.operators.constraints import check_foreign_key
from arrears.operators.sizing import shuffle_width
from tests.compare import assert_same_rows, collect_rows
from tests.conditions import every_repeated_key_is_hot
from tests.test_plans import get_physical_plan


@pytest.mark.parametrize("condition", [nullcontext, every_repeated_key_is_hot])
def test_orphaned_keys_are_counted_across_all_partitions_without_a_join(
    spark, condition
):
    codes = [*[1] * 9, *[2] * 9, 3, 4, 4, None]
    child = spark.createDataFrame(list(enumerate(codes, 1)), "line_no long, code int")
    parent = spark.createDataFrame([(1,), (1,), (3,), (2**40,), (None,)], "id long")
    with condition():
        orphans = check_foreign_key(child, "code", parent, "id", "line_no")
    assert_same_rows(collect_rows(orphans), [(2, 9, 10), (4, 2, 20)])
    assert orphans.dtypes[0] == ("missing_key", "int")
    assert "Join" not in get_physical_plan(orphans) and "Sort" not in get_physical_plan(
        orphans
    )
    assert orphans.rdd.getNumPartitions() >= shuffle_width(child)
