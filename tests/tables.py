"""Helpers for writing small input tables in tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arrears.model import FEED_SCHEMAS, INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(15,2)": pa.decimal128(15, 2),
}


def debt(number: int | None, balance: object = 10, **others: object) -> dict:
    """Build a debt record with valid defaults (nature code 9, status code 1) and any overrides."""
    return {
        "num_cda": number,
        "ano_inscricao": 2020,
        "dat_cadastramento": "2020-03-04 05:06:07.000",
        "id_natureza_divida": 9,
        "cod_situacao_cda": 1,
        "dat_situacao": datetime(2021, 1, 1),
        "cod_fase_cobranca": 1,
        "val_saldo": None if balance is None else Decimal(str(balance)),
        **others,
    }


def change(
    change_id: int,
    number: int | None,
    status_time: datetime | None,
    balance=10,
    **others,
) -> dict:
    """Build a debt change record whose ``received_at`` defaults to its status time."""
    metadata = {
        "change_id": change_id,
        "received_at": status_time or datetime(2025, 1, 1),
    }
    return {**metadata, **debt(number, balance, dat_situacao=status_time, **others)}


def build_arrow_table(
    table_name: str, rows: Sequence[dict | tuple], first_line: int = 1
) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading columns, adding ``line_no`` for feeds."""
    columns = list(FEED_SCHEMAS.get(table_name, INPUT_SCHEMAS[table_name]))
    records = [
        {
            "line_no": line_no,
            **(row if isinstance(row, dict) else dict(zip(columns, row))),
        }
        for line_no, row in enumerate(rows, first_line)
    ]
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in INPUT_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(
    folder: Path, rows_by_table: Mapping[str, Sequence], base: Path | None = None
) -> str:
    """Write all input tables as Parquet, appending the given rows to those from ``base`` if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        table = build_arrow_table(
            name, rows_by_table.get(name, []), first_line=10**6 if base else 1
        )
        if base:
            base_table = pq.read_table(base / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
