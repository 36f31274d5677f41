"""Test that streaming output is independent of batch boundaries, row order and restarts."""

from __future__ import annotations

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arrears.jobs import streams
from arrears.sources.store import Revision, Store, quarantine_table_name
from arrears.streaming import sink
from tests.compare import assert_matches_sql, connect
from tests.statements import STATEMENTS

STREAMED_TABLES = {
    streams.stream_load_debts: ["feed_debts", "feed_scores"],
    streams.stream_debtor_balances: ["feed_links"],
    streams.stream_current_debts: ["debt_changes"],
    streams.stream_balance_by_nature: ["debt_changes"],
    streams.stream_daily_status_changes: ["debt_changes"],
    streams.stream_reopened_debts: ["debt_changes"],
}
SIDE_TABLE_ROWS = {
    streams.stream_debtor_balances: (
        "live_bridge",
        "SELECT sum(debts) FROM ({result})",
    ),
    streams.stream_daily_status_changes: (
        "late_changes",
        "SELECT sum(late_changes) FROM ({result})",
    ),
    streams.stream_current_debts: (
        quarantine_table_name("current_debts"),
        "SELECT count(*) FROM debt_changes WHERE num_cda IS NULL OR dat_situacao IS NULL",
    ),
}


def inject_publish_failures():
    """Wrap publish to fail each store's first batch just before commit and its second just after."""
    original_publish = Revision.publish
    seen_batches = set()

    def publish_with_failures(revision):
        batch_entries = (
            entry for entry in revision.notes.items() if entry[0].endswith(".batch")
        )
        entry = next(batch_entries, (None, None))
        should_fail = entry[1] in (0, 1) and entry not in seen_batches
        seen_batches.add(entry)
        if not should_fail or entry[1] == 1:
            original_publish(revision)
        if should_fail:
            raise ConnectionError("made-up failure")

    return publish_with_failures


def run_in_three_shuffled_pieces(spark, job, delivery, folder):
    tables = STREAMED_TABLES[job]
    ignore_streamed = shutil.ignore_patterns(*(f"{name}.parquet" for name in tables))
    source = shutil.copytree(delivery, folder / "in", ignore=ignore_streamed)
    target = str(folder / "out")

    def write_input_batch(batch_id):
        for name in tables:
            table = pq.read_table(Path(delivery, f"{name}.parquet"))
            indices = random.Random(name).sample(range(len(table)), len(table))[
                batch_id::3
            ]
            (source / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table.take(indices), source / f"{name}.parquet" / f"{batch_id}.parquet"
            )

    for batch_id in (0, 1):
        write_input_batch(batch_id)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(spark, str(source), target)
    write_input_batch(2)
    return job(spark, str(source), target), Store(spark, target).snapshot()


@pytest.fixture(scope="module")
def runs(spark, delivery, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(Revision, "publish", inject_publish_failures())
        patch.setattr(sink, "MOST_FOLDERS", 2)
        folders = {
            job: tmp_path_factory.mktemp(job.__name__) for job in STREAMED_TABLES
        }
        return {
            job: pool.submit(run_in_three_shuffled_pieces, spark, job, delivery, folder)
            for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_restarted_stream_matches_batch_result(runs, delivery, job):
    result_df, _ = runs[job].result()
    assert_matches_sql(result_df, STATEMENTS[job], delivery)


@pytest.mark.parametrize("job", SIDE_TABLE_ROWS, ids=lambda job: job.__name__)
def test_side_tables_have_no_missing_or_duplicate_rows(runs, delivery, job):
    _, tables = runs[job].result()
    name, count_sql = SIDE_TABLE_ROWS[job]
    [(expected_count,)] = (
        connect(delivery).sql(count_sql.format(result=STATEMENTS[job])).fetchall()
    )
    assert tables[name].count() == expected_count > 0


def test_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "MOST_FOLDERS", 2)
    table = sink.KeyedTable("t", "num_cda", {"num_cda": "bigint", "value": "int"})
    store, folders = Store(spark, tmp_path), []
    for value, key_range in enumerate([(0, 500), (7, 8), (7, 8)]):
        with store.revision() as revision:
            batch_df = spark.range(*key_range).selectExpr(
                "id AS num_cda", f"{value} AS value"
            )
            upserted_df = table.upsert(revision, batch_df)
        folders.append(set(revision.folders("t")))
    assert [len(paths) for paths in folders] == [16, 17, 16] and len(
        folders[0] & folders[2]
    ) == 15
    result_df = table.read(store.snapshot(), among=upserted_df)
    assert result_df.collect() == [(7, 2)]
    assert len(set(result_df.inputFiles()) - set(upserted_df.inputFiles())) == 1
    assert table.read(store.snapshot()).count() == 500
