"""Test that each deterministic job returns the same rows and schema as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from arrears.jobs import extracts, loads, searches, streams, summaries
from tests.compare import assert_matches_sql
from tests.conditions import every_repeated_key_is_hot, no_table_is_small, settings
from tests.random_rows import generate_random_delivery
from tests.statements import STATEMENTS
from tests.tables import write_tables

# Extracts and loads share their steps, so test only the two loads that cover all of those steps.
JOBS_WITH_OWN_STEPS = [
    loads.copy_warehouse_to_database,
    loads.list_rejected_rows,
    *(
        job
        for job in STATEMENTS
        if job.__module__ not in (extracts.__name__, loads.__name__)
    ),
]


@pytest.fixture(scope="class")
def comparisons(request, spark, source):
    """Compare all selected jobs concurrently, since query planning dominates their runtime."""

    def compare(job):
        assert_matches_sql(job(spark, source), STATEMENTS[job], source)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


class TestOnASampleWithOddRows:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, delivery):
        return delivery

    @pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
    def test_job_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()


class TestOnRandomRowsWithHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, spark, tmp_path_factory):
        """Yield random input under a session time zone with DST, which must not affect results."""
        timezone_conf = {"spark.sql.session.timeZone": "America/Sao_Paulo"}
        with settings(spark, timezone_conf), every_repeated_key_is_hot():
            yield write_tables(
                tmp_path_factory.mktemp("random"), generate_random_delivery(seed=1)
            )

    @pytest.mark.parametrize("job", JOBS_WITH_OWN_STEPS, ids=lambda job: job.__name__)
    def test_job_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()


class TestWithoutShortcutsForSmallTables:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, spark, delivery):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), no_table_is_small():
            yield delivery

    @pytest.mark.parametrize(
        "job",
        [
            loads.list_rejected_rows,
            searches.answer_saved_searches,
            streams.stream_reopened_debts,
            summaries.status_distribution,
        ],
        ids=lambda job: job.__name__,
    )
    def test_job_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()
