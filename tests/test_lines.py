"""Test shuffle-free row selection by line number against its shuffle-based equivalent."""

from __future__ import annotations

import pytest

from arrears.operators import lines
from arrears.plans.audits import rejected_lines
from arrears.plans.staging import KeyShuffleStaging, build_staging
from arrears.plans.warehouse import build_warehouse
from arrears.sources.inputs import InputFolder
from tests.compare import assert_same_rows, collect_rows
from tests.test_plans import get_shuffle_keys


@pytest.fixture(autouse=True)
def as_if_all_feeds_were_large(monkeypatch):
    monkeypatch.setattr(lines, "is_small", lambda _: False)


def test_mark_lines_flags_exactly_the_selected_rows(spark):
    lines_df = spark.range(-40_000, 70_000).toDF("line_no")
    predicate = "hash(line_no) % 3 = 0"
    predicate += " AND line_no < 65000 OR line_no BETWEEN 100 AND 400"
    marked_df = lines.mark_lines(lines_df, lines_df.where(predicate), "mark")
    assert (
        marked_df.where(f"mark = ({predicate})").count() == marked_df.count() == 110_000
    )


@pytest.mark.parametrize("numbers", ["1, 1, 2", "1, NULL", f"1, {2**40}"])
def test_mark_lines_returns_none_for_unsupported_line_numbers(spark, numbers):
    lines_df = spark.sql(
        f"SELECT bigint(col) AS line_no FROM explode(array({numbers}))"
    )
    assert lines.mark_lines(lines_df, spark.sql("SELECT 1L AS line_no"), "mark") is None


def test_key_shuffle_staging_matches_default_without_shuffling_rows(spark, delivery):
    feeds = InputFolder(spark, delivery)
    key_staging = KeyShuffleStaging(feeds)
    default_staging = build_staging(feeds)
    for table in "cda", "devedores_pf", "devedores_pj":
        assert get_shuffle_keys(key_staging[table]) == []
        assert_same_rows(
            collect_rows(key_staging[table]), collect_rows(default_staging[table])
        )
    for transform in rejected_lines, lambda staging: build_warehouse(staging).debtors:
        assert_same_rows(
            collect_rows(transform(key_staging)),
            collect_rows(transform(default_staging)),
        )
