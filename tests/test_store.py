"""Test that the store publishes revisions atomically, so readers never see partial writes."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from arrears.sources import scratch
from arrears.sources.store import Store, read_table, write_table
from tests.compare import assert_same_rows, collect_rows


def test_append_matches_columns_by_name_and_overwrite_replaces(spark, tmp_path):
    write_table(spark.sql("SELECT 1 AS a, 'x' AS b"), tmp_path, "t")
    write_table(spark.sql("SELECT true AS c, 2 AS a"), tmp_path, "t")
    appended_df = read_table(spark, tmp_path, "t")
    write_table(appended_df.where("a = 2"), tmp_path, "t", "overwrite")
    assert collect_rows(read_table(spark, tmp_path, "t", ["a"])) == [(2,)]
    assert_same_rows(collect_rows(appended_df), [(1, "x", None), (2, None, True)])
    with pytest.raises(TypeError):
        write_table(spark.sql("SELECT 'text' AS a"), tmp_path, "t")


def test_failed_revision_is_not_published(spark, tmp_path):
    write_table(spark.range(1), tmp_path, "t")
    store = Store(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), store.revision() as revision:
        revision.replace("t", spark.range(5))
        revision.replace("other", spark.range(1 // 0))
    assert {name: collect_rows(df) for name, df in store.snapshot().items()} == {
        "t": [(0,)]
    }


def test_store_resolves_latest_revision(spark, tmp_path):
    for version in range(1, 20):
        with Store(spark, tmp_path).revision() as revision:
            assert revision.notes.get("last", 0) == version - 1
            revision.notes["last"] = version


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.revision(), store.revision():
        pass


def test_json_tables_write_explicit_nulls(spark, tmp_path):
    with Store(spark, tmp_path).revision() as revision:
        revision.replace(
            "t", spark.sql("""SELECT ' "Zé" ' AS name, int(NULL) AS `a/b`"""), "json"
        )
    [folder] = revision.folders("t")
    [file] = Path(folder).glob("*.json")
    assert json.loads(file.read_text("utf-8")) == {"name": ' "Zé" ', "a/b": None}


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.shared_folder(spark)
