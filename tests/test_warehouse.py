"""Load, query and update a small, valid dataset; all expected values are calculated by hand.

Names and tax ids are synthetic.
"""

from __future__ import annotations

import json
import re
import shutil
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from arrears import cli, loading, model
from arrears.jobs import (
    AS_OF_YEAR_ENV_VAR,
    checks,
    debtors,
    extracts,
    loads,
    searches,
    summaries,
    updates,
)
from arrears.operators.constraints import ConstraintViolation
from arrears.operators.ordering import sort_rows
from arrears.sources.buckets import BUCKETS_SETTING
from arrears.sources.database import Database, create_embedded_database_url
from arrears.sources.store import Store
from tests.compare import assert_same_rows, collect_rows
from tests.conditions import settings
from tests.tables import change, debt, write_tables

CODE_LISTS = {
    "feed_natures": [(9, "IPTU"), (0, "ISS"), (4, "IPTU"), (5, "Comissão")],
    "feed_statuses": [(1, "Cobrança"), (2, "Paga"), (3, "Suspensa")],
}
CLEAN_DELIVERY = {
    **CODE_LISTS,
    "feed_debts": [
        *(
            debt(number, number, id_natureza_divida=(9, 4)[number % 2])
            for number in range(1, 101)
        ),
        *(
            debt(200 + balance, balance, id_natureza_divida=0)
            for balance in range(1, 8)
        ),
        *(
            debt(
                300 + code,
                0,
                id_natureza_divida=5,
                cod_situacao_cda=code,
                ano_inscricao=2001,
            )
            for code in (1, 2, 3)
        ),
        debt(400, -5),
        debt(400, 10),
    ],
    "feed_scores": [(7, 0.5), (7, 0.9), (700, 0.7)],
    "feed_links": [
        (7, 1),
        (7, 1),
        (8, 3),
        (9, 4),
        (400, 2),
        (7, 99),
        (700, 2),
        (700, 99),
    ],
    "feed_individuals": [
        (1, "Ana", "X"),
        (1, "Bia", "Y"),
        (2, "Eva", "Y"),
        (3, "Zé", "X"),
        (4, "ZE"),
    ],
    "feed_companies": [(1, "Ana Ltda", "Z")],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("clean")
    source = write_tables(base_dir / "feeds", CLEAN_DELIVERY)
    target = str(base_dir / "store")
    assert {
        row[1:] for row in loads.load_or_refuse(spark, source, target).collect()
    } == {(0, True)}
    return target


@pytest.fixture
def copy_of_loaded(loaded, tmp_path):
    return str(shutil.copytree(loaded, tmp_path / "store"))


def test_stored_tables_have_expected_schemas_and_rows(spark, loaded):
    tables = Store(spark, loaded).snapshot()
    for table in model.ALL_TABLES:
        expected_dtypes = [
            (name, model.to_spark_type(type_)) for name, type_ in table.types.items()
        ]
        assert tables[table.name].dtypes == expected_dtypes
    assert_same_rows(
        collect_rows(tables["dim_naturezas"]),
        [(1, "IPTU"), (2, "ISS"), (3, "Comissão")],
    )
    ids, *foreign_keys = zip(*tables["jun_cdas_devedores"].collect())
    assert sorted(ids) == [1, 2, 3] and sorted(zip(*foreign_keys)) == [
        (7, 1),
        (8, 3),
        (9, 4),
    ]
    assert_same_rows(
        collect_rows(tables["dim_devedores"]),
        [
            (1, "Ana", "X", "PF"),
            (2, "Eva", "Y", "PF"),
            (3, "Zé", None, "PF"),
            (4, "ZE", None, "PF"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (summaries.count_by_nature, [("Comissão", 3), ("IPTU", 100), ("ISS", 7)]),
        (
            summaries.balance_by_nature,
            [("Comissão", 0.0), ("IPTU", 5050.0), ("ISS", 28.0)],
        ),
        (summaries.registrations_by_year, [(2001, 3), (2020, 107)]),
        (
            summaries.status_distribution,
            [
                ("Comissão", 33.33333, 0, 33.33333),
                ("IPTU", 100, 0, 0),
                ("ISS", 100, 0, 0),
            ],
        ),
    ],
)
def test_summaries_return_sorted_rows(spark, loaded, job, expected):
    assert collect_rows(job(spark, loaded)) == expected


def test_balance_concentration_is_zero_for_empty_percentiles(spark, loaded):
    curve = collect_rows(summaries.balance_concentration(spark, loaded))
    iss_shares = {1: 100 / 28, 5: 1500 / 28}
    assert curve == [
        pytest.approx((pct, pct * (pct + 1) / 101, iss_shares.get(pct, 0), 0, 0, 0))
        for pct in (1, *range(5, 101, 5))
    ]


@pytest.mark.parametrize(
    ("arguments", "numbers"),
    [
        ({"number": "", "nature": "", "limit": 4}, [301, 302, 303, 1]),
        ({"number": "007"}, [7]),
        ({"number": "7x"}, []),
        ({"max_balance": 0, "status": 2}, [302]),
        ({"min_year": 2020, "skip": 8, "limit": 2}, [9, 10]),
        (
            {"nature": "iss", "max_balance": 1.5, "sort_order": "desc"},
            [201, 301, 302, 303],
        ),
        ({"min_balance": 7, "max_balance": 8, "sort_by": "valor"}, [7, 207, 8]),
    ],
)
def test_search_filters_sorts_and_paginates(spark, loaded, arguments, numbers):
    page = searches.search_debts(spark, loaded, **arguments).collect()
    first_row_no = arguments.get("skip", 0) + 1
    assert [(row.row_no, int(row.numCDA)) for row in page] == list(
        enumerate(numbers, first_row_no)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"min_balance": 1, "max_balance": 0},
        {"min_year": 1, "max_year": 0},
        {"sort_by": "score"},
        {"sort_order": "DESC"},
        {"skip": -1},
        {"limit": 0},
    ],
)
def test_search_rejects_invalid_arguments_before_reading(arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        searches.search_debts(None, "nowhere", **arguments)


def test_search_pushes_down_filters_and_avoids_shuffle(spark, loaded, capsys):
    searches.search_debts(spark, loaded, number="7", min_balance=1.5).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "EqualTo(num_cda,7)" in plan and "GreaterThanOrEqual(valor_saldo,1.50)" in plan
    )
    assert "TakeOrderedAndProject" in plan and ") Exchange" not in plan


def count_scanned_rows(df):
    """Run a query and return the number of rows read by its fact table scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    [fact_scan] = (scan for scan in scans if "valor_saldo" in scan.toString())
    return fact_scan.metrics().apply("numOutputRows").value()


def test_search_uses_partition_pruning_and_data_skipping(
    spark, data_dir, tmp_path, capsys
):
    store_path = str(tmp_path)
    facts = loads.load_fact_debts(
        spark, str(data_dir / "sf0.001"), store_path
    ).collect()
    median_number = sorted(row.num_cda for row in facts)[len(facts) // 2]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        by_year_df = searches.search_debts(
            spark, store_path, min_year=2001, max_year=2003
        )
        by_year_df.explain("formatted")
        assert re.search(
            r"PartitionFilters: .*>= 2001.*<= 2003", capsys.readouterr().out
        )
        assert count_scanned_rows(by_year_df) == sum(
            2001 <= row.ano_inscricao <= 2003 for row in facts
        )
        by_number_df = searches.search_debts(
            spark, store_path, number=str(median_number)
        )
        assert 0 < count_scanned_rows(by_number_df) < len(facts) / 5


def test_debt_age_uses_current_year_unless_overridden(spark, loaded, monkeypatch):
    def get_debt_age(**kwargs):
        return (
            searches.search_debts(spark, loaded, **kwargs).first().qtde_anos_idade_cda
        )

    assert (get_debt_age(), get_debt_age(as_of_year=2011)) == (24, 10)
    monkeypatch.delenv(AS_OF_YEAR_ENV_VAR)
    assert get_debt_age() == date.today().year - 2001


@pytest.mark.parametrize(
    ("descending", "expected"), [(False, [2, 5, 1, 4, 3]), (True, [3, 1, 4, 5, 2])]
)
def test_sort_ignores_case_and_accents_and_breaks_ties_ascending(
    spark, descending, expected
):
    names = [(4, "EVA"), (3, "Zé"), (1, "éva"), (5, "bia"), (2, "Ângela")]
    df = spark.createDataFrame(names, "id int, name string")
    assert [
        row.id for row in sort_rows(df, "name", descending, ["id"]).collect()
    ] == expected


def test_debtor_reports_read_stored_bridge_table(spark, loaded):
    expected_details = [("Ana", "PF", "X"), ("ZE", "PF", None)]
    assert_same_rows(
        collect_rows(searches.debtor_details(spark, loaded)), expected_details
    )
    assert collect_rows(searches.debtor_details(spark, loaded, debtor_id=3)) == [
        ("Zé", "PF", None)
    ]
    balances_df = debtors.debtor_exposure(spark, loaded).select("id_devedor", "balance")
    assert dict(balances_df.collect()) == {1: 7, 3: 8, 4: 9}
    assert extracts.debts_in_phase(spark, loaded).count() == 110


def test_bucketed_store_joins_without_shuffle(spark, loaded, tmp_path, capsys):
    bucketed_path = str(shutil.copytree(loaded, tmp_path / "it's 100% bucketed"))
    with settings(
        spark, {BUCKETS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        loading.load_star_schema(Store(spark, bucketed_path))
        joined_df = loading.open_warehouse(spark, bucketed_path).owed
        joined_df.explain()
        assert_same_rows(
            collect_rows(joined_df),
            collect_rows(loading.open_warehouse(spark, loaded).owed),
        )
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables()


def test_store_without_completion_marker_reads_as_empty(spark, loaded, tmp_path):
    ignore_marker = shutil.ignore_patterns("_LOAD*")
    incomplete_path = shutil.copytree(loaded, tmp_path / "store", ignore=ignore_marker)
    assert summaries.count_by_nature(spark, str(incomplete_path)).isEmpty()


def test_rejected_failed_and_skipped_loads_do_not_commit(
    spark, loaded, tmp_path, monkeypatch
):
    initial_version = Store(spark, loaded).snapshot().number
    source = write_tables(
        tmp_path, {**CODE_LISTS, "feed_debts": [debt(1, cod_situacao_cda=77)]}
    )
    report_df = loads.load_or_refuse(spark, source, loaded)
    assert collect_rows(report_df.where("violations > 0 OR published")) == [
        ("fatos_cdas", 1, False)
    ]
    assert collect_rows(loads.load_once(spark, source, loaded)) == [
        ("skipped", True, 110, 3, 5078)
    ]
    monkeypatch.setattr(loading, "store_star", lambda _: 1 // 0)
    with pytest.raises(ZeroDivisionError):
        loading.load(loading.open_staging(spark, source).feeds, Store(spark, loaded))
    assert Store(spark, loaded).snapshot().number == initial_version


def test_upsert_updates_deletes_and_restores_debts(spark, copy_of_loaded, tmp_path):
    def apply_changes(batch_name, *changes):
        source = write_tables(
            tmp_path / batch_name, {**CODE_LISTS, "debt_changes": changes}
        )
        updates.upsert_debt_changes(spark, source, copy_of_loaded)
        warehouse = loading.open_warehouse(spark, copy_of_loaded)
        facts = warehouse.facts.where("num_cda IN (7, 8, 500)").collect()
        return (
            {row.num_cda: (row.valor_saldo, row.prob_recuperacao) for row in facts},
            {row.fk_cda for row in warehouse.bridge.collect()},
        )

    march, april, may = (datetime(2025, month, 1) for month in (3, 4, 5))
    first_batch = (
        change(1, 7, april, 70),
        change(2, 8, april, -1),
        change(3, 500, april, 5),
    )
    expected = {7: (70, 0.5), 500: (5, None)}, {7, 9}
    assert apply_changes("first", *first_batch) == expected
    assert (
        apply_changes(
            "again, with an older change", *first_batch, change(4, 8, march, 80)
        )
        == expected
    )
    assert apply_changes("later", change(5, 8, may, 80)) == (
        {**expected[0], 8: (80, None)},
        {7, 8, 9},
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (loads.load_natures, {"feed_natures": CODE_LISTS["feed_natures"][::-1]}),
        (loads.stage_debts, {"feed_natures": CODE_LISTS["feed_natures"][::-1]}),
        (loads.load_statuses, {"feed_statuses": [(1, "Cobrança")]}),
        (loads.load_dim_debtors, {"feed_individuals": [(1, "Ana")]}),
        (loads.load_fact_debts, {"feed_debts": [debt(7)]}),
        (loads.load_debt_debtor_bridge, {"feed_debts": [debt(700)]}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_table_load_enforces_referential_integrity(
    spark, copy_of_loaded, tmp_path, job, rows
):
    initial_version = Store(spark, copy_of_loaded).snapshot().number
    with pytest.raises(ConstraintViolation):
        job(
            spark,
            write_tables(tmp_path / "feeds", CLEAN_DELIVERY | rows),
            copy_of_loaded,
        )
    assert Store(spark, copy_of_loaded).snapshot().number == initial_version


def test_adding_lookup_codes_preserves_existing_facts(spark, copy_of_loaded, tmp_path):
    extended = {"feed_natures": [*CODE_LISTS["feed_natures"], (6, "ITBI")]}
    natures_df = loads.load_natures(
        spark, write_tables(tmp_path / "feeds", extended), copy_of_loaded
    )
    assert natures_df.count() == 4
    assert ("IPTU", 5050.0) in collect_rows(
        summaries.balance_by_nature(spark, copy_of_loaded)
    )


def test_store_initialized_by_upsert_is_readable(spark, tmp_path):
    feeds = CLEAN_DELIVERY | {"debt_changes": [change(1, 7, datetime(2025, 1, 1), 107)]}
    target = str(tmp_path / "store")
    updates.upsert_debt_changes(spark, write_tables(tmp_path / "feeds", feeds), target)
    assert ("IPTU", 5150.0) in collect_rows(summaries.balance_by_nature(spark, target))
    assert extracts.debts_in_phase(spark, target).count() == 110
    with pytest.raises(KeyError, match="has no table dim_devedores"):
        searches.debtor_details(spark, target)


def test_upsert_rewrites_only_affected_partition_and_updates_phase(
    spark, copy_of_loaded, tmp_path
):
    changes = {
        "debt_changes": [change(1, 301, datetime(2025, 1, 1), cod_fase_cobranca=4)]
    }
    before = Store(spark, copy_of_loaded).snapshot()
    updates.upsert_debt_changes(
        spark, write_tables(tmp_path / "feeds", changes), copy_of_loaded
    )
    after = Store(spark, copy_of_loaded).snapshot()
    old_paths, new_paths = (
        {p for name in tables for p in tables.folders(name)}
        for tables in (before, after)
    )
    [rewritten_partition] = old_paths - new_paths
    assert rewritten_partition.endswith("ano_inscricao=2001")
    assert after.folders(model.BRIDGE.name) == before.folders(model.BRIDGE.name)
    assert collect_rows(extracts.debts_in_phase(spark, copy_of_loaded, 4)) == [
        (301, 2020, 10)
    ]
    assert extracts.debts_in_phase(spark, copy_of_loaded, 1).count() == 109


def test_inserted_debt_is_enriched_with_staged_score_and_links(
    spark, copy_of_loaded, tmp_path
):
    changes = {"debt_changes": [change(1, 700, datetime(2025, 1, 1))]}
    updates.upsert_debt_changes(
        spark, write_tables(tmp_path / "feeds", changes), copy_of_loaded
    )
    warehouse = loading.open_warehouse(spark, copy_of_loaded)
    assert warehouse.facts.where("num_cda = 700").first().prob_recuperacao == 0.7
    assert collect_rows(warehouse.bridge.where("fk_cda = 700")) == [(4, 700, 2)]


def test_debtor_merge_persists_and_applies_to_new_links(
    spark, copy_of_loaded, tmp_path
):
    feeds = {
        "feed_individuals": [
            (3, "Zé", "000.000.001-23"),
            (1, "Ana", "123"),
            (2, "Eva", "0123"),
        ],
        "debt_changes": [change(1, 700, datetime(2025, 1, 1))],
    }
    source = write_tables(tmp_path / "feeds", feeds)
    survivor = (3, "PF", "Zé", "00000000123", 3)
    unmerged = (4, "PF", "ZE", None, 1, 1, 9)
    merged_df = updates.merge_duplicate_debtors(spark, source, copy_of_loaded)
    assert sorted(collect_rows(merged_df)) == [(*survivor, 2, 15), unmerged]
    updates.upsert_debt_changes(spark, source, copy_of_loaded)
    merged_df = updates.merge_duplicate_debtors(spark, source, copy_of_loaded)
    assert sorted(collect_rows(merged_df)) == [(*survivor, 3, 25), unmerged]


def test_closures_include_debts_already_closed_at_ingestion(spark, tmp_path):
    may = datetime(2024, 5, 9)
    june = datetime(2025, 6, 9)
    feeds = {
        **CODE_LISTS,
        "feed_debts": [
            debt(1, 0, cod_situacao_cda=2, dat_situacao=may),
            debt(2, 40),
            debt(3),
        ],
        "debt_changes": [change(n, n, june, 0, cod_situacao_cda=2) for n in (1, 2, 4)],
    }
    assert sorted(
        collect_rows(updates.closures_by_month(spark, write_tables(tmp_path, feeds)))
    ) == [
        (date(2024, 5, 1), "Quitada", 1, 0, 1),
        (date(2025, 6, 1), "Quitada", 2, 40, 1),
    ]


def test_closures_match_closed_facts_when_change_feed_is_empty(
    spark, data_dir, tmp_path
):
    source = write_tables(tmp_path / "feeds", {}, base=data_dir / "sf0.001")
    shutil.copy(f"{write_tables(tmp_path / 'none', {})}/debt_changes.parquet", source)
    warehouse = loading.open_warehouse(spark, source)
    closed_debts = (
        warehouse.with_status(warehouse.debts)
        .where("status_group IN ('Quitada', 'Cancelada')")
        .collect()
    )
    monthly_rows = updates.closures_by_month(spark, source).collect()
    closures = Counter(
        row.month.year for row in monthly_rows for _ in range(row.closures)
    )
    assert (
        closures == Counter(row.data_situacao.year for row in closed_debts)
        and closures[2024] > 50
    )


def test_upsert_resolves_keys_from_stored_lookup_tables(
    spark, copy_of_loaded, tmp_path
):
    nature_change = change(1, 7, datetime(2025, 1, 1), id_natureza_divida=5)
    feeds = {
        "feed_natures": CODE_LISTS["feed_natures"][::-1],
        "debt_changes": [nature_change],
    }
    updates.upsert_debt_changes(
        spark, write_tables(tmp_path / "changes", feeds), copy_of_loaded
    )
    assert (
        searches.search_debts(spark, copy_of_loaded, number="7").first().natureza
        == "Comissão"
    )


def test_append_debt_files_is_idempotent(spark, copy_of_loaded, tmp_path):
    lines = [
        (
            1,
            1,
            "numCDA,anoInscricao,idNaturezaDivida,codSituacaoCDA,DatSituacao,ValSaldo",
        ),
        (1, 2, "7,2025,9,1,2025-01-01,1"),
        (1, 3, "600,2025,9,1,2025-01-01,2.5"),
    ]
    source = write_tables(tmp_path / "files", {**CODE_LISTS, "debt_file_lines": lines})
    for _ in range(2):
        facts_df = updates.append_debt_files(spark, source, copy_of_loaded)
    totals_df = facts_df.selectExpr("count(*)", "count(file_id)", "sum(valor_saldo)")
    assert collect_rows(totals_df) == [(111, 1, Decimal("5080.50"))]


@pytest.mark.parametrize(
    "bring_back", [updates.append_debt_files, loads.load_star_schema]
)
def test_restoring_deleted_debt_does_not_duplicate_it(
    spark, copy_of_loaded, tmp_path, bring_back
):
    lines = [
        (
            1,
            1,
            "numCDA,anoInscricao,idNaturezaDivida,codSituacaoCDA,DatSituacao,ValSaldo",
        ),
        (1, 2, "8,2025,9,1,2025-05-01,1"),
    ]
    feeds = {
        "debt_changes": [change(1, 8, datetime(2025, 4, 1), -1)],
        "debt_file_lines": lines,
    }
    source = write_tables(tmp_path / "first", {**CODE_LISTS, **feeds})
    updates.upsert_debt_changes(spark, source, copy_of_loaded)
    bring_back(spark, source, copy_of_loaded)

    later_feeds = {
        **CODE_LISTS,
        "debt_changes": [change(2, 8, datetime(2025, 6, 1), 80)],
    }
    updates.upsert_debt_changes(
        spark, write_tables(tmp_path / "later", later_feeds), copy_of_loaded
    )
    restored_df = loading.open_warehouse(spark, copy_of_loaded).owed.where(
        "num_cda = 8"
    )
    assert collect_rows(restored_df.select("id_devedor", "valor_saldo")) == [(3, 80)]


def test_reports_read_warehouse_over_jdbc(spark, loaded):
    url = create_embedded_database_url(spark)
    loads.copy_staging_to_database(spark, loaded, url)
    loads.copy_warehouse_to_database(spark, loaded, url)
    for job in (
        searches.search_debts,
        searches.debtor_details,
        extracts.debts_in_phase,
    ):
        assert_same_rows(
            collect_rows(job(spark, url)), collect_rows(job(spark, loaded))
        )


def test_database_copy_enforces_keys_and_handles_reruns_and_duplicate_writes(
    spark, loaded, monkeypatch
):
    monkeypatch.setenv("ARREARS_JDBC_URL", create_embedded_database_url(spark))
    first_report = collect_rows(loads.copy_warehouse_to_database(spark, loaded))
    assert ("fatos_cdas", 110, 109, 5078, 0) in first_report

    original_append = Database.append
    tables_to_duplicate = {f"{model.FACTS.name}_draft"}

    def duplicate_first_append(database, table, df):
        original_append(
            database, table, df.union(df) if table.name in tables_to_duplicate else df
        )
        tables_to_duplicate.discard(table.name)

    monkeypatch.setattr(Database, "append", duplicate_first_append)
    assert_same_rows(
        collect_rows(loads.copy_warehouse_to_database(spark, loaded)), first_report
    )
    assert not tables_to_duplicate

    monkeypatch.setattr(Database, "append", lambda *_: 1 // 0)
    with pytest.raises(ZeroDivisionError):
        loads.copy_warehouse_to_database(spark, loaded)
    assert Database.from_settings(spark).read(model.FACTS).count() == 110
    with pytest.raises(Exception, match="foreign key"):
        Database.from_settings(spark).execute(
            "INSERT INTO jun_cdas_devedores VALUES (9, 404, 1)"
        )


def test_validates_tax_id_format_and_check_digits(spark, tmp_path):
    # Synthetic tax ids, based on sequential digits and their matching check digits.
    cpfs = [
        "12345678909",
        "12345678990",
        "1234567890",
        "123.456.789-09",
        "11111111111",
        None,
    ]
    cnpjs = ["12345678000195", "12345678000196"]
    feeds = {
        "feed_individuals": [(1, "Ana", cpf) for cpf in cpfs],
        "feed_companies": [(2, "Ana Ltda", cnpj) for cnpj in cnpjs],
    }
    invalid_df = checks.check_tax_ids(spark, write_tables(tmp_path, feeds))
    assert dict(invalid_df.select("tax_id", "fault").collect()) == {
        "12345678990": "check digits",
        "1234567890": "format",
        "123.456.789-09": "format",
        "11111111111": "unusable",
        "12345678000196": "check digits",
    }


def test_cli_runs_job_and_exports_json(spark, loaded, tmp_path, capsys):
    cli.main(
        [
            "run",
            "debtor_details",
            loaded,
            "debtor_id=4",
            "--json",
            str(tmp_path / "out"),
        ]
    )
    exported_json = "".join(
        file.read_text() for file in (tmp_path / "out").glob("*.json")
    )
    assert json.loads(exported_json) == {
        "name": "ZE",
        "tipo_pessoa": "PF",
        "CPF/CNPJ": None,
    }
    arguments = cli.parse_job_arguments(
        searches.search_debts, ["number=007", "limit=5"]
    )
    assert arguments == {"number": "007", "limit": 5}
    cli.main(["list"])
    assert "balance_by_nature" in capsys.readouterr().out
    cli.main(["describe", "search_debts"])
    assert "as_of_year=None, number" in capsys.readouterr().out
    for job, invalid_arg in (
        ("count_by_nature", "colour=red"),
        ("search_debts", "limit=many"),
    ):
        with pytest.raises(SystemExit, match="2"):
            cli.main(["run", job, loaded, invalid_arg])
