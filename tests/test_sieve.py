"""Test that updating a few facts does not shuffle unchanged rows or inflate file sizes."""

from __future__ import annotations

import pytest

from arrears import model
from arrears.operators import sieve
from arrears.sources.store import Store
from arrears.updating import FACTS, replace_facts
from tests.compare import assert_same_rows, collect_rows
from tests.test_plans import get_shuffle_keys


@pytest.fixture(autouse=True, params=[True, False], ids=["few keys", "many keys"])
def keys_are_few(request, monkeypatch):
    monkeypatch.setattr(sieve, "is_small", lambda *_: request.param)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).selectExpr("nullif(id, 1) AS key")
    candidates_df, unmatched_df = sieve.split_by_possible_match(
        df, df.where("key % 10 = 0 OR key IS NULL"), "key"
    )
    assert_same_rows(collect_rows(candidates_df.union(unmatched_df)), collect_rows(df))
    assert (
        candidates_df.where("key % 10 = 0").count() == 500
        and candidates_df.count() < 1000
    )
    assert get_shuffle_keys(unmatched_df) == []


def test_replace_facts_loses_no_rows_and_keeps_files_small(spark, tmp_path):
    facts_df = spark.range(300).selectExpr(
        "id AS num_cda", "int(2000 + id % 3) AS ano_inscricao"
    )
    stale_df = facts_df.where("num_cda % 30 = 0").withColumnRenamed(
        "ano_inscricao", "stored_year"
    )
    with Store(spark, str(tmp_path)).revision() as revision:
        revision.replace(FACTS, facts_df, layout=model.FACTS.layout)
        replace_facts(
            revision, stale_df, stale_df.selectExpr("num_cda", "2001 AS ano_inscricao")
        )
    expected = [
        (debt_id, 2000 + debt_id % 3 if debt_id % 30 else 2001)
        for debt_id in range(300)
    ]
    assert_same_rows(collect_rows(revision[FACTS]), expected)
    assert max(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
