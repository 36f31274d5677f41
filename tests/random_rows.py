"""Random deliveries with low-cardinality values, to cover combinations of ties, collisions and nulls.

All names, tax IDs and malformed values are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

_NATURES = [
    None,
    "",
    "IPTU",
    "iptu",
    "ÍPTU ",
    "ISS",
    "Taxa 5%",
    "Multa_a\\b",
    " ITBI",
    "Comissão",
]
_STATUSES = [
    None,
    "",
    "Cobrança",
    "COBRANCA X",
    "Paga",
    "Cancelada",
    "Leilao",
    "Suspensa",
]
_NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ANA",
    "Aña",
    "Ana ",
    "Anna",
    "Bia",
    "Bea",
    "😀",
    "x" * 256,
]
_TAX_IDS = [
    None,
    "",
    "0",
    "1" * 11,
    "123",
    "123 ",
    "0123",
    "1.2-3",
    "9" * 15,
    "12345678000199",
]
_YEARS = [None, -5, 0, 1999, 2015, 2020, 2020, 2023, 2024, 2099]
_ENTRY_TIMES = [
    None,
    "",
    "0001-01-01",
    "2020-02-30",
    "2020-01-01T01:02:03.5",
    " 2020-01-01",
    "x",
]
_BALANCES = (
    "0 -0.004 -0.005 0.005 100 100 100.1 250.505 9999999999999.994 9999999999999.995 -7"
)
_SCORES = [None, float("nan"), -1.0, 0.0, 0.1, 0.3, 0.7, 0.7, 1.0, 1.5]
_STATUS_TIMES = [
    None,
    datetime(1500, 1, 1),
    datetime(2018, 11, 4, 0, 30),
    datetime(2024, 12, 31),
    datetime(2025, 1, 31, 23, 59, 59, 999_999),
    datetime(2025, 2, 1),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1),
]
_HEADER = "numCDA,anoInscricao,idNaturezaDivida,codSituacaoCDA,DatSituacao,ValSaldo"


def generate_random_delivery(
    seed: int, num_debts: int = 150, num_persons: int = 40
) -> dict[str, list[tuple]]:
    """Generate random rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    debt_numbers = [None, -5, 2**63 - 1, *range(num_debts)]
    person_ids = [None, -1, 2**63 - 1, *range(num_persons)]
    codes = [None, *range(8)]
    balances = [None, *map(Decimal, _BALANCES.split())]
    debt_pools = (
        debt_numbers,
        _YEARS,
        _ENTRY_TIMES,
        codes,
        codes,
        _STATUS_TIMES,
        [None, 1, 2],
        balances,
    )
    raw_debt_numbers = [
        None,
        None,
        None,
        "",
        " ",
        "7x",
        "-5",
        " 007 ",
        "9" * 19,
        "8",
        "9",
        "10",
    ]

    def sample_rows(count: int, *value_pools: list) -> list[tuple]:
        return [tuple(map(rng.choice, value_pools)) for _ in range(count)]

    def add_ids_and_duplicates(rows: list[tuple]) -> list[tuple]:
        numbered = [(row_id, *row) for row_id, row in enumerate(rows, -3)]
        return numbered + rng.choices(numbered, k=len(numbered) // 3)

    def generate_file_lines(file_id: int, header: str | None) -> list[tuple]:
        fields = sample_rows(
            30,
            [
                "",
                "x",
                *(f"0{number}" for number in range(num_debts - 20, num_debts + 20)),
            ],
            ["2025", '"2025"', "2025", "", "2025,1", '"2025'],
            list("01234567"),
            list("01234567"),
            ["2025-01-01", "2025-01-01 10:00:00", "01/01/2025"],
            ["1.005", "-0.004", "-1", "20", "1e3"],
        )
        lines = [header, *map(",".join, fields), header, "", None]
        return [(file_id, line_no, line) for line_no, line in enumerate(lines, 1)]

    def pad_with_nulls(*values: object) -> list:
        return [*values, *[None] * (2 * len(values))]

    arrival_times = [
        datetime(2025, 2, 8) + timedelta(microseconds=offset) for offset in (-1, 0, 1)
    ]
    bounds = pad_with_nulls(Decimal(0), Decimal(100))
    years = pad_with_nulls(0, 2020)
    searches = sample_rows(
        80,
        pad_with_nulls(*raw_debt_numbers),
        *(bounds, bounds, years, years),
        pad_with_nulls("", "iptu", "%", "_s", "\\", "5\\%", "a\\b", " "),
        pad_with_nulls(0, 3),
        pad_with_nulls("ano", "valor", "valor", "Ano"),
        pad_with_nulls("asc", "desc", "desc", ""),
        pad_with_nulls(-1, 0, 3, 10, 2**31 - 1),
        pad_with_nulls(0, 1, 7, 2**31 - 1),
    )
    headers = [_HEADER, "\N{BYTE ORDER MARK}" + _HEADER.upper(), '"' + _HEADER, None]
    return {
        "feed_debts": sample_rows(2 * num_debts, *debt_pools),
        "feed_natures": sample_rows(25, codes, _NATURES),
        "feed_statuses": sample_rows(25, codes, _STATUSES),
        "feed_scores": sample_rows(2 * num_debts, debt_numbers, _SCORES),
        "feed_links": sample_rows(num_debts, debt_numbers, person_ids)
        + sample_rows(num_debts // 2, debt_numbers, person_ids[2:6]),
        "feed_individuals": sample_rows(num_persons, person_ids, _NAMES, _TAX_IDS),
        "feed_companies": sample_rows(
            num_persons, person_ids, _NAMES, _TAX_IDS + ["12345678000270", "77"]
        ),
        "debt_changes": add_ids_and_duplicates(
            sample_rows(4 * num_debts, arrival_times, *debt_pools)
        ),
        "debt_file_lines": [
            line for file in enumerate(headers) for line in generate_file_lines(*file)
        ],
        "saved_searches": [(search_id, *row) for search_id, row in enumerate(searches)],
        "lookup_requests": add_ids_and_duplicates(
            sample_rows(60, arrival_times, raw_debt_numbers, person_ids)
        ),
    }
