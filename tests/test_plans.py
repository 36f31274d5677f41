"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from arrears import model
from arrears.jobs import checks, extracts, searches, summaries, updates
from arrears.loading import open_warehouse
from arrears.operators.projection import conform_types
from arrears.plans.staging import build_staging
from arrears.sources.csv_feeds import read_feed
from arrears.sources.inputs import read_input
from tests.conditions import settings


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys(df: DataFrame) -> list[str]:
    return sorted(
        re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    )


def test_partial_deduplication_runs_before_shuffle(spark, delivery):
    plan = get_physical_plan(open_warehouse(spark, delivery).debts)
    assert re.search(
        r"Exchange hashpartitioning\(num_cda.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_facts_shuffle_each_feed_once_and_no_lookup_tables(spark, delivery):
    assert get_shuffle_keys(open_warehouse(spark, delivery).facts) == ["num_cda"] * 2


@pytest.mark.parametrize("natures", [2, 20_000])
def test_csv_lookup_tables_are_broadcast(spark, delivery, tmp_path, natures):
    csv_rows = "".join(f"{code},Taxa {code}\n" for code in range(natures))
    (tmp_path / "natures.csv").write_text(
        f"idNaturezaDivida,nomNaturezaDivida\n{csv_rows}"
    )
    schema = model.INPUT_SCHEMAS["feed_natures"]
    feeds = {
        "feed_debts": read_input(spark, delivery, "feed_debts"),
        "feed_natures": conform_types(
            read_feed(spark, str(tmp_path), list(schema)[1:]), schema
        ),
    }
    assert get_shuffle_keys(build_staging(feeds).debts.accepted) == ["num_cda"]


def test_links_are_deduplicated_and_joined_in_one_shuffle(spark, delivery):
    assert (
        get_shuffle_keys(open_warehouse(spark, delivery).linked_debts())
        == ["num_cda"] * 2
    )


def test_link_join_salts_hot_debt_keys(spark, delivery, tiny_hot_keys):
    assert "num_cda, _salt" in get_shuffle_keys(
        open_warehouse(spark, delivery).linked_debts()
    )


def test_conflict_detection_uses_one_shuffle(spark, delivery):
    assert get_shuffle_keys(checks.conflicting_debt_repeats(spark, delivery)) == [
        "num_cda"
    ]


@pytest.mark.parametrize(
    "job", [updates.status_transitions, updates.month_end_portfolio]
)
def test_history_jobs_shuffle_feed_and_changes_once_by_debt_key(spark, delivery, job):
    assert get_shuffle_keys(job(spark, delivery)).count("num_cda") == 2


@pytest.mark.parametrize("job", [summaries.balance_by_nature, searches.debtor_details])
def test_reports_prune_unused_score_and_entry_time_columns(spark, delivery, job):
    plan = get_physical_plan(job(spark, delivery))
    assert "prob_recuperacao" not in plan and "dat_cadastramento" not in plan


def test_balance_concentration_scans_debts_once(spark, delivery):
    curve_df = summaries.balance_concentration(spark, delivery)
    curve_df.collect()
    final_plan = get_physical_plan(curve_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[line_no,num_cda", final_plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        summaries.status_distribution,
        summaries.count_by_nature,
        extracts.balance_build_up,
    ],
)
def test_partial_aggregates_are_merged_before_single_partition_stage(
    spark, delivery, job
):
    plan = get_physical_plan(job(spark, delivery))
    assert "Exchange SinglePartition, REPARTITION_BY_NUM" in plan
    # Only scans of the small lookup tables may be coalesced to one partition without a shuffle.
    coalesced_nodes = re.findall(
        r"Coalesce 1\n(?:.*- (?:Project|Filter) .*\n)*.*?- (\w+)", plan
    )
    assert set(coalesced_nodes) <= {"FileScan"}
