"""Schemas and constraints for the input tables and the twelve stored tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

ColumnTypes = Mapping[str, str]


def max_text_length(sql_type: str) -> int | None:
    """Return the maximum length of a ``char`` or ``varchar`` type, or None for other types."""
    match = re.fullmatch(r"(?:var)?char\((\d+)\)", sql_type)
    return int(match[1]) if match else None


def to_spark_type(sql_type: str) -> str:
    """Convert a SQL type to its DataFrame type. String lengths are validated separately."""
    return "string" if max_text_length(sql_type) else sql_type


def to_ddl_schema(types: ColumnTypes) -> str:
    """Convert column types to a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {to_spark_type(sql_type)}" for name, sql_type in types.items()
    )


DEBT_RECORD_SCHEMA = {
    "num_cda": "bigint",
    "ano_inscricao": "int",
    "dat_cadastramento": "string",
    "id_natureza_divida": "bigint",
    "cod_situacao_cda": "bigint",
    "dat_situacao": "timestamp_ntz",
    "cod_fase_cobranca": "int",
    "val_saldo": "decimal(18,4)",
}

# The seven feeds in a delivery. Each also has ``line_no``, the row's line number in its feed.
FEED_SCHEMAS: Mapping[str, ColumnTypes] = {
    "feed_debts": DEBT_RECORD_SCHEMA,
    "feed_natures": {
        "id_natureza_divida": "bigint",
        "nom_natureza_divida": "string",
        "desc_natureza_divida": "string",
    },
    "feed_statuses": {
        "cod_situacao_cda": "bigint",
        "nom_situacao_cda": "string",
        "cod_situacao_fiscal": "int",
        "cod_fase_cobranca": "int",
        "cod_exigibilidade": "int",
        "tipo_situacao": "string",
    },
    "feed_scores": {"num_cda": "bigint", "prob_recuperacao": "double"},
    "feed_links": {"num_cda": "bigint", "id_pessoa": "bigint"},
    "feed_individuals": {
        "id_pessoa": "bigint",
        "desc_nome": "string",
        "num_cpf": "string",
    },
    "feed_companies": {
        "id_pessoa": "bigint",
        "desc_nome": "string",
        "num_cnpj": "string",
    },
}

INPUT_SCHEMAS: Mapping[str, ColumnTypes] = {
    **{name: {"line_no": "bigint", **types} for name, types in FEED_SCHEMAS.items()},
    "debt_changes": {
        "change_id": "bigint",
        "received_at": "timestamp_ntz",
        **DEBT_RECORD_SCHEMA,
    },
    "debt_file_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "saved_searches": {
        "search_id": "bigint",
        "num_cda": "string",
        "min_saldo": "decimal(15,2)",
        "max_saldo": "decimal(15,2)",
        "min_ano": "int",
        "max_ano": "int",
        "natureza": "string",
        "agrupamento_situacao": "bigint",
        "sort_by": "string",
        "sort_order": "string",
        "skip_rows": "int",
        "limit_rows": "int",
    },
    "lookup_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "num_cda": "string",
        "id_devedor": "bigint",
    },
}


@dataclass(frozen=True)
class Layout:
    """The physical file layout of a table, used in place of indexes.

    ``partitioned_by`` creates one directory per value, so reads and updates skip unaffected
    partitions. ``sorted_by`` sorts each file by the search filter columns, so Parquet can skip
    non-matching row groups and pages; a single numeric column is cheapest because it uses radix
    sort. ``looked_up_by`` adds a Bloom filter so that point lookups skip whole files.

    If the session configures a bucket count, tables are ``bucketed_by`` their join key instead of
    partitioned, which avoids a shuffle in joins. ``hidden`` columns are stored for later loads but
    are not exposed to readers.
    """

    sorted_by: tuple[str, ...] = ()
    bucketed_by: str | None = None
    partitioned_by: str | None = None
    looked_up_by: str | None = None
    hidden: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table definition. Columns are required unless listed in ``optional``."""

    name: str
    types: ColumnTypes
    key: str | None = None
    optional: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: Mapping[str, Table] = field(default_factory=dict)
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def balance(self) -> str | None:
        """The name of the monetary (decimal) column, if any."""
        decimal_cols = (
            name for name, dtype in self.types.items() if dtype.startswith("decimal")
        )
        return next(decimal_cols, None)


# A staged debt's original nature code, retained in case a later delivery renames that code.
SOURCE_NATURE = "source_nature"

STAGED_DEBTS = Table(
    "cda",
    {
        "num_cda": "bigint",
        "ano_inscricao": "int",
        "dat_cadastramento": "timestamp_ntz",
        "id_natureza_divida": "int",
        "cod_situacao_cda": "bigint",
        "dat_situacao": "timestamp_ntz",
        "cod_fase_cobranca": "int",
        "val_saldo": "decimal(15,2)",
    },
    key="num_cda",
    optional=("dat_cadastramento", "dat_situacao", "cod_fase_cobranca"),
    layout=Layout(bucketed_by="num_cda", hidden=(SOURCE_NATURE,)),
)
STAGED_NATURES = Table(
    "naturezas_divida",
    {"id_natureza_divida": "int", "nom_natureza_divida": "varchar(255)"},
    key="id_natureza_divida",
)
STAGED_STATUSES = Table(
    "situacoes_cda",
    {
        "cod_situacao_cda": "bigint",
        "nom_situacao_cda": "varchar(255)",
        "tipo_situacao": "char(1)",
    },
    key="cod_situacao_cda",
    optional=("tipo_situacao",),
)
STAGED_SCORES = Table(
    "probabilidades",
    {"num_cda": "bigint", "prob_recuperacao": "double"},
    key="num_cda",
    optional=("prob_recuperacao",),
    layout=Layout(bucketed_by="num_cda"),
)
STAGED_LINKS = Table("cda_devedores", {"num_cda": "bigint", "id_pessoa": "bigint"})
STAGED_INDIVIDUALS = Table(
    "devedores_pf",
    {"id_pessoa": "bigint", "desc_nome": "varchar(255)", "num_cpf": "varchar(14)"},
    key="id_pessoa",
    optional=("num_cpf",),
)
STAGED_COMPANIES = Table(
    "devedores_pj",
    {"id_pessoa": "bigint", "desc_nome": "varchar(255)", "num_cnpj": "varchar(18)"},
    key="id_pessoa",
    optional=("num_cnpj",),
)

NATURES = Table(
    "dim_naturezas",
    {"id_natureza": "int", "descricao_natureza": "varchar(255)"},
    key="id_natureza",
)
STATUSES = Table(
    "dim_situacoes",
    {
        "id_situacao": "bigint",
        "descricao_situacao": "varchar(255)",
        "tipo_situacao": "char(1)",
    },
    key="id_situacao",
    optional=("tipo_situacao",),
)
DEBTORS = Table(
    "dim_devedores",
    {
        "id_devedor": "bigint",
        "nome": "varchar(255)",
        "cpf_cnpj": "varchar(18)",
        "tipo_pessoa": "char(2)",
    },
    key="id_devedor",
    optional=("cpf_cnpj",),
    unique=(("cpf_cnpj",),),
    layout=Layout(sorted_by=("id_devedor",), bucketed_by="id_devedor"),
)
FACTS = Table(
    "fatos_cdas",
    {
        "num_cda": "bigint",
        "ano_inscricao": "int",
        "data_cadastramento": "timestamp_ntz",
        "data_situacao": "timestamp_ntz",
        "valor_saldo": "decimal(15,2)",
        "prob_recuperacao": "double",
        "fk_natureza": "int",
        "fk_situacao": "bigint",
    },
    key="num_cda",
    optional=("data_cadastramento", "prob_recuperacao"),
    references={"fk_natureza": NATURES, "fk_situacao": STATUSES},
    layout=Layout(
        sorted_by=("num_cda",),
        bucketed_by="num_cda",
        partitioned_by="ano_inscricao",
        looked_up_by="num_cda",
    ),
)
BRIDGE = Table(
    "jun_cdas_devedores",
    {"id_juncao": "bigint", "fk_cda": "bigint", "fk_devedor": "bigint"},
    key="id_juncao",
    unique=(("fk_cda", "fk_devedor"),),
    references={"fk_cda": FACTS, "fk_devedor": DEBTORS},
    layout=Layout(sorted_by=("fk_devedor",), bucketed_by="fk_cda"),
)

# Maps each staging table to its source feed.
STAGING_TABLE_FEEDS: Mapping[Table, str] = {
    STAGED_DEBTS: "feed_debts",
    STAGED_NATURES: "feed_natures",
    STAGED_STATUSES: "feed_statuses",
    STAGED_SCORES: "feed_scores",
    STAGED_LINKS: "feed_links",
    STAGED_INDIVIDUALS: "feed_individuals",
    STAGED_COMPANIES: "feed_companies",
}

STAGED_CODE_LISTS = (STAGED_NATURES, STAGED_STATUSES)

# Star schema tables in dependency order (parents before children).
STAR_TABLES = (NATURES, STATUSES, DEBTORS, FACTS, BRIDGE)

ALL_TABLES = (*STAGING_TABLE_FEEDS, *STAR_TABLES)

# Stored alongside the natures table because later deliveries still use the source codes.
CROSSWALK = "nature_crosswalk"


@dataclass(frozen=True)
class PersonKind:
    """The source feed, staging table and tax ID format for individuals or companies."""

    tag: str
    feed: str
    table: Table
    tax_id: str
    tax_id_digits: int
    top_check_weight: int


INDIVIDUAL = PersonKind("PF", "feed_individuals", STAGED_INDIVIDUALS, "num_cpf", 11, 11)
COMPANY = PersonKind("PJ", "feed_companies", STAGED_COMPANIES, "num_cnpj", 14, 9)
PERSON_KINDS = (INDIVIDUAL, COMPANY)
