"""Test that loading deliveries incrementally matches a full load. Names and tax IDs are synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from arrears import model
from arrears.jobs import loads, updates
from arrears.parallel import run_concurrently
from arrears.sources.store import Store, quarantine_table_name
from tests.compare import assert_same_rows, collect_rows
from tests.tables import change, debt, write_tables

FIRST_DELIVERY = {
    "feed_natures": [(9, "IPTU"), (8, "ISS")],
    "feed_statuses": [(1, "Paga")],
    "feed_debts": [
        *(debt(number, ano_inscricao=2000 + number) for number in (1, 2, 3, 4)),
        debt(5, id_natureza_divida=8),
        debt(6, id_natureza_divida=7),
        debt(7, cod_situacao_cda=2),
        debt(8, None),
        debt(None),
    ],
    "feed_scores": [(1, 0.1), (9, 0.9)],
    "feed_links": [(1, 1), (3, 4), (4, 20), (4, 21), (9, 1), (6, 3)],
    "feed_individuals": [(1, "Ana", "A"), (3, None, "C")],
    "feed_companies": [(20, "Sol Ltda", "S"), (21, "Lua Ltda", "L")],
}
SECOND_DELIVERY = {
    "feed_natures": [(7, "ITBI"), (8, "IPTU")],
    "feed_statuses": [(2, "Cobrança"), (1, "Cancelada")],
    "feed_debts": [debt(1, 999), debt(8), debt(9), debt(9, 999), debt(None)],
    "feed_scores": [(1, 0.5), (2, 0.2)],
    "feed_links": [(1, 1), (7, 5), (None, 1)],
    "feed_individuals": [
        (1, "Bia", "B"),
        (3, "Eva"),
        (4, "Ivo", "C"),
        (5, "Rui", "L"),
        (20, "Zé"),
    ],
    "feed_companies": [(22, "Mar Ltda", "S")],
}


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """Return paths to the second delivery, a store with the first, and a full load of both."""
    folder = tmp_path_factory.mktemp("deliveries")

    def load_store(name, rows):
        target = str(folder / f"{name} store")
        loads.load_once(spark, write_tables(folder / name, rows), target)
        return target

    combined = {
        feed: FIRST_DELIVERY[feed] + SECOND_DELIVERY[feed] for feed in FIRST_DELIVERY
    }
    paths = run_concurrently(
        spark,
        lambda: load_store("first", FIRST_DELIVERY),
        lambda: load_store("both", combined),
    )
    return write_tables(folder / "second", SECOND_DELIVERY), *paths


def test_incremental_load_matches_full_load_and_is_idempotent(spark, stores, tmp_path):
    second_delivery, initial_store, full_store = stores
    target = str(shutil.copytree(initial_store, tmp_path / "store"))
    report = loads.load_next_delivery(spark, second_delivery, target)
    assert {row.num_cda: row[2:] for row in report.collect()} == {
        1: (0.1, 1, 1, "unchanged"),
        2: (0.2, 1, 0, "updated"),
        3: (None, 1, 1, "updated"),
        4: (None, 1, 1, "updated"),
        5: (None, 1, 0, "updated"),
        6: (None, 3, 0, "inserted"),
        7: (None, 1, 1, "inserted"),
        9: (0.9, 1, 1, "inserted"),
    }
    before, after, expected = (
        Store(spark, store).snapshot() for store in (initial_store, target, full_store)
    )
    for table in model.ALL_TABLES:
        actual_df, expected_df = (
            tables[table.name].drop("id_juncao") for tables in (after, expected)
        )
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
        if (quarantine := quarantine_table_name(table.name)) in expected:
            assert after[quarantine].count() == expected[quarantine].count()
    old_links, new_links = (
        set(collect_rows(tables[model.BRIDGE.name])) for tables in (before, after)
    )
    assert [link[1:] for link in old_links - new_links] == [(4, 21)]
    assert min(new_links - old_links) > max(old_links)
    assert (
        after.partitions(model.FACTS.name)["2001"]
        == before.partitions(model.FACTS.name)["2001"]
    )

    rerun_report = loads.load_next_delivery(spark, second_delivery, target)
    assert {row.outcome for row in rerun_report.collect()} == {"unchanged"}
    assert Store(spark, target).snapshot().number == after.number


def test_incremental_load_preserves_upserted_changes(spark, stores, tmp_path):
    second_delivery, initial_store, _ = stores
    target = str(shutil.copytree(initial_store, tmp_path / "store"))
    march = datetime(2025, 3, 1)
    changes = {"debt_changes": [change(1, 2, march, 77), change(2, 3, march, -1)]}
    updates.upsert_debt_changes(
        spark, write_tables(tmp_path / "changes", changes), target
    )
    facts = loads.load_next_delivery(spark, second_delivery, target).where(
        "num_cda IN (2, 3)"
    )
    assert collect_rows(facts) == [(2, 77, 0.2, 1, 0, "updated")]


def test_incremental_load_requires_completed_initial_load(spark, stores, tmp_path):
    with pytest.raises(ValueError, match="complete load"):
        loads.load_next_delivery(spark, stores[0], str(tmp_path))
