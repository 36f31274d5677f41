"""Edge-case rows for every rule. All names, tax IDs and malformed text are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.tables import change, debt

_HEADER = "numCDA,anoInscricao,idNaturezaDivida,codSituacaoCDA,DatSituacao,ValSaldo"
_MARCH, _APRIL, _MAY = (datetime(2025, month, 1) for month in (3, 4, 5))
_TIMES = (
    "1979-12-31 23:59:59.999999",
    "1980-01-01",
    "0001-01-01T00:00:00",
    "0000-01-01",
    "2023-02-29",
    "2020-01-01 24:00:00",
    "2020-01-01 10:00",
    "2020-01-01 10:00:00.1234567",
    " 2020-01-01",
    "2020-01-01\n",
    "9999-12-31 23:59:59",
    "",
    None,
)
_BALANCES = (
    "0",
    "-0.004",
    "-0.005",
    "1.005",
    "9999999999999.9949",
    "9999999999999.995",
    None,
)

EDGE_CASE_ROWS = {
    "feed_natures": [
        (9, "IPTU Ce\N{COMBINING ACUTE ACCENT}u"),
        (10, "iptu céu"),
        (11, "Taxa 5% a_b\\c"),
        (12, ""),
        (13, "Nome Antigo"),
        (13, "Multa Nova"),
        (13, None),
        (14, "ITBI " + "longo " * 50),
    ],
    "feed_statuses": [
        (1, "cobranca simples"),
        (2, ""),
        (2, "PAGA", None, None, None, ""),
        (2, "Cancelada"),
        (3, "Migracao Cancelamento", None, None, None, "XY"),
        (4, "Leilão "),
    ],
    "feed_debts": [
        *(
            debt(number, dat_cadastramento=text)
            for number, text in enumerate(_TIMES, 1)
        ),
        *(debt(number, balance) for number, balance in enumerate(_BALANCES, 20)),
        *(debt(code + 20, id_natureza_divida=code) for code in range(10, 16)),
        *(debt(code + 40, cod_situacao_cda=code) for code in range(2, 6)),
        debt(0, ano_inscricao=0),
        debt(-5, ano_inscricao=2099),
        debt(50, -5),
        debt(50, 10),
        debt(51, dat_situacao=None),
        debt(52, -1, dat_situacao=None),
        debt(53, cod_situacao_cda=77, dat_situacao=None),
        debt(54, None, ano_inscricao=None),
        debt(55),
        debt(55, cod_fase_cobranca=None),
        debt(None),
        debt(None),
    ],
    "feed_scores": [
        (1, float("nan")),
        (1, 0.5),
        (2, None),
        (3, 1.5),
        (4, 0.0000005),
        (42, 0.3),
        (43, 1.0),
        (None, 0.1),
    ],
    "feed_links": [
        *((number, -1) for number in range(14)),
        *((1, -person) for person in range(1, 12)),
        (1, -1),
        (50, -2),
        (20, None),
        (21, -404),
        (None, None),
    ],
    "feed_individuals": [
        (-1, "Zé \N{GRINNING FACE}", "1"),
        (-2, "ZE\N{COMBINING ACUTE ACCENT} \N{GRINNING FACE}", "1"),
        (-3, "zé \N{GRINNING FACE}", ""),
        (-3, "Zé", "000.000.000-01"),
        (-4, "", "2"),
        (-5, "x" * 255, "2"),
        (-6, "x" * 256, "3"),
        (-7, " a  b ", "4" * 15),
        (-8, "a", "4" * 15),
        (None, "b", "5"),
    ],
    "feed_companies": [
        (-1, "Clash Ltda", "7"),
        (-4, "Stays Ltda", "11.222.333/0001-00"),
        (-9, "Taken Ltda", "1"),
        (-10, "Branch Ltda", "11222333000200"),
        (-11, "Branch Ltda", "11222333000100"),
        (-12, "Nobody Ltda", "1" * 14),
    ],
    "debt_changes": [
        change(-1, 1, _MARCH, cod_situacao_cda=2),
        change(-1, 1, _MARCH, cod_situacao_cda=2),
        change(-2, 1, _APRIL, cod_situacao_cda=4),
        change(-3, 1, _MAY, id_natureza_divida=13),
        change(-4, 2, datetime(2021, 1, 1), 99),
        change(-5, 3, datetime(2020, 1, 1), -1),
        change(-6, 4, _MARCH, -1),
        change(-7, 4, _MARCH, 5),
        change(-8, 5, _MARCH, None),
        change(-9, 60, _MARCH, received_at=datetime(2025, 3, 8)),
        change(-10, 61, _MARCH, -1, received_at=datetime(2025, 3, 8, 0, 0, 0, 1)),
        change(-11, 6, datetime(2026, 1, 1), cod_situacao_cda=None),
        change(-12, None, _MARCH),
        change(-13, 7, None),
    ],
    "debt_file_lines": [
        (-1, 1, "\N{BYTE ORDER MARK}" + _HEADER),
        (-1, 2, _HEADER),
        (-1, 3, '0070,"2025",9,1,2025-01-01,1.005'),
        (-1, 4, "71,2025,9,1,2025-01-01,-1"),
        (-1, 5, "71,2025,9,1,2025-01-01,1"),
        (-1, 6, '72,"20""25","",NA,2025-02-30,1.'),
        (-1, 7, '73,2025,9,1,2025-01-01,"1'),
        (-1, 8, '74,20"25,9,1,2025-01-01,1'),
        (
            -1,
            9,
            "9223372036854775808,2147483648, 9,+1,2025-01-01T00:00:00.5,9999999999999.995",
        ),
        (-1, 10, ",,,,,"),
        (-1, 11, ""),
        (-1, 12, None),
        (-1, 13, '1,2025,9,1,2025-01-01,"' + 'a,"" ' * 20_000 + '"'),
        (-2, 2, "75,2025,9,1,2025-01-01,1"),
        (-3, 1, '"numCDA'),
        (-3, 2, "76"),
        (-4, 1, "NUMCDA,numcda,num_cda"),
        (-4, 2, "77,78,79"),
        (-5, 1, ""),
        (-5, 2, "80"),
    ],
    "saved_searches": [
        (-1, " 007 "),
        (-2, "7x"),
        (-3, " "),
        (-4, "0"),
        (-5, None, Decimal(0), Decimal(0)),
        *(
            {"search_id": search_id, "natureza": text}
            for search_id, text in enumerate(
                ("\\", "\\\\c", "5\\%", "c_u", "\\a\\_", "__"), -20
            )
        ),
        {"search_id": -6, "skip_rows": 2**31 - 1, "limit_rows": 2**31 - 1},
        {
            "search_id": -7,
            "skip_rows": 700,
            "limit_rows": 2**31 - 1,
            "sort_order": "desc",
        },
    ],
    "lookup_requests": [
        (-1, _MARCH, " 007 ", None),
        (-1, _MARCH, " 007 ", None),
        (-2, _MARCH, "\t7", -4),
        (-3, _MARCH, "-5", -1),
        (-4, _MARCH, "9" * 30, -12),
        (-5, _MARCH, "0" * 30, None),
    ],
}
