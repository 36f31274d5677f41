"""Test column functions against hand-computed values. Tax IDs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, explode, like, lit

from arrears.functions import groups, text, values


def check(spark, column_fn, expected: dict) -> None:
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("given"))
    assert dict(input_df.select("given", column_fn(col("given"))).collect()) == expected


def test_fold_normalizes_only_case_and_accents(spark):
    expected = {
        "AÇÃO": "acao",
        "Ce\N{COMBINING ACUTE ACCENT}u": "ceu",
        " Straße-Ø_1 ": " straße-ø_1 ",
        "ЁЖ": "еж",
        None: None,
    }
    check(spark, text.fold, expected)
    check(spark, text.fold_name, {"  Zé   DA  Luz ": "ze da luz", "a\tb": "a\tb"})


def test_contains_pattern_supports_wildcards_and_escapes(spark):
    def matches(search_text):
        return like(
            text.fold(lit("Taxa de Inspeção 5%\\")),
            text.build_contains_pattern(search_text),
        )

    expected = {
        "taxa%inspe_ao": True,
        "5\\%": True,
        "o\\%": False,
        "\\t\\a": True,
        "\\": True,
        "de\\": False,
        "t.xa": False,
    }
    check(spark, matches, expected)


def test_entry_times_are_parsed_strictly_and_clamped_to_minimum(spark):
    expected = {
        "1979-12-31 23:59:59": datetime(1980, 1, 1),
        "1980-01-01 00:00:01": datetime(1980, 1, 1, 0, 0, 1),
        "2018-11-04T00:30:00.123456": datetime(2018, 11, 4, 0, 30, 0, 123456),
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2020", "17/03/2008", "2020-01-01 ", "0000-01-01"]
        ),
        **dict.fromkeys(["", None]),
    }
    check(spark, values.entry_time, expected)


def test_money_is_rounded_half_away_from_zero(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-0.004": Decimal(0),
        "-0.005": Decimal("-0.01"),
        "0" * 50 + "1.00" + "4" + "9" * 50: Decimal(1),
        **dict.fromkeys(["9999999999999.995", "1e3", ".5", "1.", "+1", "1,5"]),
    }
    check(spark, values.parse_money, expected)


def test_number_parsing_requires_ascii_digits(spark):
    check(
        spark,
        values.parse_integer,
        {"-007": -7, " 7": None, "7.0": None, "9" * 19: None},
    )
    check(
        spark, values.parse_debt_number, {" 007 ": 7, "7x": None, "-7": None, "٧": None}
    )


def test_tax_ids_are_normalized_or_null_if_invalid(spark):
    expected = {
        "123.456.789-00": "12345678900",
        "11": "00000000011",
        **dict.fromkeys(["0", "111.111.111-11", "123456789000", "ISENTO", " 1", "-"]),
    }
    check(spark, lambda tax_id: values.normalize_tax_id(tax_id, 11), expected)


def test_tax_and_status_groups_are_derived_from_names(spark):
    expected_tax_groups = {
        "ISS - Multa": "ISS",
        "MULTA/OBRA": "Multas",
        "Ítbi": "ITBI",
        "Iptu/Taxa": "IPTU",
        "taxas": "Taxas",
        **dict.fromkeys(["Outorga - Multa", " Taxa", "", None]),
    }
    expected_status_groups = {
        "COBRANCA JUDICIAL": groups.IN_COLLECTION,
        "parcelamento irregular": groups.IN_COLLECTION,
        "Migração Cancelamento": groups.CANCELLED,
        "Pagamento": groups.PAID,
        **dict.fromkeys(["Parcelada em Juízo", "Cancelamento", "Leilão\n", None]),
    }
    check(spark, groups.tax_group, expected_tax_groups)
    check(spark, groups.status_group, expected_status_groups)


def test_age_is_calendar_year_difference(spark):
    check(spark, lambda year: values.age_in_years(year, 2025), {2001: 24, 2099: -74})
    check(spark, values.age_in_years, {2000: date.today().year - 2000})
