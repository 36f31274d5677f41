"""Test that CSV feeds are read by column name and in file order. All test data is synthetic."""

from __future__ import annotations

from contextlib import nullcontext
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from arrears.jobs import checks, loads, summaries
from arrears.loading import LoadRejectedError
from arrears.sources import scratch
from arrears.sources.csv_feeds import read_feed
from arrears.sources.csv_records import read_records
from arrears.sources.inputs import read_input, rejected_records_table_name
from arrears.sources.store import Store, quarantine_table_name
from tests.compare import collect_rows
from tests.conditions import no_table_is_small, settings

COLUMNS = ["id_pessoa", "desc_nome", "num_cpf"]
DEBT_HEADER = (
    "numCDA,anoInscricao,idNaturezaDivida,codSituacaoCDA,DatSituacao,ValSaldo\n"
)
VALID_CSV_FILES = {
    "001.csv": f"{DEBT_HEADER}1,2020,9,1,2021-01-01,5\n",
    "002.csv": "idNaturezaDivida,nomNaturezaDivida\n9,IPTU\n",
    "003.csv": "codSituacaoCDA,nomSituacaoCDA\n1,Paga\n",
    "004.csv": "numCDA,probRecuperacao\n1,NaN\n1,1.0E-4\n",
    "005.csv": "numCDA,idPessoa\n1,7\n",
    "006.csv": "idpessoa,descNome,numcpf\n7,Ana,\n",
    "007.csv": "",
}


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "part 10.csv": 'NUMCPF,extra,IDPESSOA\r\n007,x,4\r\n"",x,5\r\n',
        "part 2.csv": '\N{BYTE ORDER MARK}"idpessoa","descNome"\n1," Zé, ""Z"" \\"\n\n2,NA\n',
        "part 3[b].csv": 'idpessoa,descNome\n3,"two\nlines"\n',
        "part 4.csv": "",
    }
    assert sorted(
        collect_rows(read_feed(spark, write_files(tmp_path, files), COLUMNS))
    ) == [
        (1, "1", ' Zé, "Z" \\', None),
        (2, "2", "NA", None),
        (3, "3", "two\nlines", None),
        (4, "4", None, "007"),
        (5, "5", None, None),
    ]


@pytest.mark.parametrize(
    "size", [nullcontext, no_table_is_small], ids=["small", "large"]
)
def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, size):
    text = "idpessoa\n" + "".join(f"{number}\n" for number in range(1, 20_001))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}), size():
        feed = read_feed(
            spark, write_files(tmp_path, {"feed.csv": text}), ["id_pessoa"]
        )
    assert sorted(collect_rows(feed)) == [
        (number, str(number)) for number in range(1, 20_001)
    ]


@pytest.mark.parametrize(
    "size", [nullcontext, no_table_is_small], ids=["small", "large"]
)
def test_malformed_quotes_do_not_affect_other_records_or_file_splitting(
    spark, tmp_path, size
):
    names = {number: f"Ana {number}" for number in range(1, 1001)}
    names |= {
        7: "two\r\nlines\r",
        8: '\n\n1,"looks like",a record\n',
        500: ",and\n" * 900,
    }
    lines = {n: f"""{n},"{name.replace('"', '""')}",123""" for n, name in names.items()}
    lines |= {n: f"{n},{names[n]},123" for n in range(100, 400)}
    malformed = {
        5: '5,"Ana,123',
        99: '0,"cut',
        400: '400,Ana 12" x,123',
        499: '0,"cut',
        1000: '"',
    }
    malformed |= {200: '200,"Ana,123', 300: '300,Ana 12",123'}
    text = "\r\n".join(["idpessoa,descNome,numcpf", *(lines | malformed).values()])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}), size():
        records = read_records(
            spark, write_files(tmp_path, {"feed.csv": text}), COLUMNS
        )
        assert records.rdd.getNumPartitions() > 5
        actual = sorted(collect_rows(records))
    assert actual == [
        (
            (n, malformed[n], True, None, None, None)
            if n in malformed
            else (n, lines[n], False, str(n), name, "123")
        )
        for n, name in names.items()
    ]


@pytest.mark.parametrize("text", ["descNome\nAna\n", "1,Ana\nidpessoa,descNome\n"])
def test_header_missing_required_column_raises(spark, tmp_path, text):
    with pytest.raises(ValueError, match="lacks id_pessoa"):
        read_feed(
            spark, write_files(tmp_path, {"feed.csv": text}), COLUMNS, ["id_pessoa"]
        )


@pytest.mark.parametrize("record", ["2", "2,Ana,Maria"])
def test_record_with_wrong_field_count_raises(spark, tmp_path, record):
    folder = write_files(
        tmp_path, {"feed.csv": f"idpessoa,descNome\n1,Bia\n{record}\n"}
    )
    with pytest.raises(Exception, match="malformed record 2"):
        read_feed(spark, folder, ["id_pessoa"]).collect()


def test_loads_delivery_from_csv(spark, tmp_path):
    debts_csv = (
        "numCDA,anoInscricao,idNaturezaDivida,codSituacaoCDA,DatSituacao,ValSaldo\n"
        "1,2020,9,1,2021-01-01 10:00:00.000,1.004999\n"
        "1,2020,9,1,2021-01-01,50\n"
        "2,2020,9,1,2021-01-01,-3\n"
        "3,MMXX,9,1,2021-01-01,7\n"
    )
    files = {
        "extract.csv": debts_csv,
        "feed_natures.csv": "idNaturezadivida,nomnaturezadivida\n9,IPTU\n4,IPTU\n",
        "003.csv": "codSituacaoCDA,nomSituacaoCDA\n1,Paga\n",
        "feed_scores.csv": "numCDA,probRecuperacao\n1,0.5\n",
        "feed_links.csv": "idPessoa,numCDA\n7,1\n7,1\n7,2\n7,3,4\n",
        "feed_individuals.csv": "idpessoa,descNome,numcpf\n7,Ana,00123\n",
        "feed_companies.csv": "idpessoa,descNome,numCNPJ\n",
    }
    source = write_files(tmp_path / "csv", files)
    target = str(tmp_path / "store")
    report = loads.load_feeds_to_warehouse(
        spark, source, target, {"feed_debts": "extract.csv"}
    )
    table_totals = {
        row.table_name: (row.stored_rows, row.balance) for row in report.collect()
    }
    assert len(table_totals) == 12
    assert {
        name: totals for name, totals in table_totals.items() if totals != (1, None)
    } == {
        "cda": (2, Decimal("-2.00")),
        "cda_devedores": (3, None),
        "devedores_pj": (0, None),
        "fatos_cdas": (1, Decimal("1.00")),
    }
    tables = Store(spark, target).snapshot()
    assert collect_rows(tables["dim_devedores"]) == [(7, "Ana", "00123", "PF")]
    unreadable = tables[quarantine_table_name("unreadable_values")]
    assert sorted(collect_rows(unreadable)) == [
        ("feed_debts", 4, "ano_inscricao", "MMXX"),
        ("feed_links", 4, "malformed_record", "7,3,4"),
    ]
    assert collect_rows(
        tables[quarantine_table_name("cda_devedores")].select("line_no")
    ) == [(4,)]
    rejected = tables[quarantine_table_name("cda")].select(
        "line_no", "bad_column", "reason"
    )
    assert collect_rows(rejected) == [(4, "ano_inscricao", "missing")]


def test_landing_rejects_invalid_records_and_writes_tables_for_downstream_jobs(
    spark, tmp_path
):
    invalid_records = [
        "2,2020,9,1,2021,1e3",
        " 3,2020,9,1,2021-01-01,5",
        '4,"2020,9,1,2021-01-01,5',
    ]
    files = VALID_CSV_FILES | {
        "001.csv": VALID_CSV_FILES["001.csv"] + "\n".join(invalid_records)
    }
    source = write_files(tmp_path / "csv", files)
    target = str(tmp_path / "landed")
    report = loads.land_csv_delivery(spark, source, target).where("feed = 'feed_debts'")
    outcomes = [row.outcome for row in sorted(report.collect())]
    assert outcomes == ["landed", "bad_value", "bad_value", "malformed"]
    rejected = sorted(
        Store(spark, target)
        .snapshot()[rejected_records_table_name("feed_debts")]
        .collect()
    )
    assert [row.record for row in rejected] == invalid_records
    assert rejected[0].faults == [("dat_situacao", "2021"), ("val_saldo", "1e3")]
    assert (
        read_input(spark, target, "feed_scores")
        .where("isnan(prob_recuperacao)")
        .count()
        == 1
    )
    assert collect_rows(summaries.balance_by_nature(spark, target)) == [("IPTU", 5.0)]
    violations = loads.load_or_refuse(spark, target).where("violations > 0")
    assert collect_rows(violations) == [("cda", 3, False)]
    with pytest.raises(Exception, match="does not exist"):
        loads.land_csv_delivery(spark, str(tmp_path / "nothing"), target)


def test_checks_and_restartable_load_accept_csv_input(spark, tmp_path):
    source = write_files(tmp_path / "csv", VALID_CSV_FILES)
    assert checks.check_unique_keys(spark, source).count() == 1
    assert collect_rows(loads.load_once(spark, source)) == [("loaded", True, 1, 1, 5)]


def test_strict_load_fails_until_delivery_is_valid(spark, tmp_path):
    source = tmp_path / "csv"
    target = str(tmp_path / "store")
    invalid_source = write_files(
        source, VALID_CSV_FILES | {"005.csv": 'numCDA,idPessoa\n1,"7\n1,\n1,7\n'}
    )
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.load_strictly_once(spark, invalid_source, target)
    violations = spark.read.parquet(exc_info.value.folder).select(
        "line_no", "bad_column", "reason"
    )
    expected = [(1, "malformed_record", "unreadable"), (2, "id_pessoa", "missing")]
    assert sorted(collect_rows(violations)) == expected
    assert not Store(spark, target).exists()
    report = loads.load_strictly_once(
        spark, write_files(source, VALID_CSV_FILES), target
    )
    assert collect_rows(report) == [("loaded", 1, 1, 1, 5)]
    assert collect_rows(loads.load_strictly_once(spark, "nowhere", target)) == [
        ("skipped", 1, 1, 1, 5)
    ]


def test_large_feed_is_written_to_scratch_once(spark, tmp_path, monkeypatch):
    links = [(debt, debt % 7) for debt in range(1000)]
    (feed_dir := tmp_path / "feed_links").mkdir()
    for name, part in ("2.csv", links[:400]), ("3.csv", []), ("10.csv", links[400:]):
        lines = "".join(f"{debt},{person}\n" for debt, person in part)
        (feed_dir / name).write_text(f"\nnumCDA,idPessoa\n{lines}")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with no_table_is_small():
        actual = collect_rows(read_input(spark, str(tmp_path), "feed_links"))
    assert sorted(actual) == [(line_no, *link) for line_no, link in enumerate(links, 1)]
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert len(links) <= rows_written < 1.1 * len(links)
