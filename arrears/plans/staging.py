"""Deduplicate and validate the seven raw feeds into the seven staging tables.

Each feed line is stored, dropped as a duplicate of an earlier key, or rejected by a validation
rule. Deduplication runs before validation, so a valid later line never replaces an invalid first
occurrence.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arrears import model
from arrears.functions.values import clamp_timestamp, parse_timestamp, round_to_cents
from arrears.model import PersonKind, Table, max_text_length
from arrears.operators.dedup import keep_first, nullify_duplicates
from arrears.operators.joins import build_key_crosswalk, remap_key
from arrears.operators.lines import mark_lines
from arrears.operators.screening import (
    Rule,
    ValidationResult,
    max_length_rule,
    required,
)
from arrears.operators.sizing import is_small
from arrears.operators.windows import assign_surrogate_keys
from arrears.sources.inputs import LazyTables, Tables

# Rules follow the feed's column order, so the leftmost invalid column is reported.
DEBT_RULES = (
    required("num_cda"),
    required("ano_inscricao"),
    required("id_natureza_divida"),
    Rule("id_natureza_divida", "unknown code", "fk_natureza IS NULL"),
    required("cod_situacao_cda"),
    required("val_saldo"),
    Rule("val_saldo", "too large", "valor_saldo IS NULL"),
)


def with_stored_values(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``fk_natureza`` (merged nature key) and ``valor_saldo`` (balance rounded to cents)."""
    remapped = remap_key(records, "id_natureza_divida", crosswalk, into="fk_natureza")
    return remapped.withColumn("valor_saldo", round_to_cents(col("val_saldo")))


def deduplicate_feed(feed: DataFrame, key: str) -> DataFrame:
    """Keep the first line for each key in a feed, dropping lines with a null key."""
    return keep_first(feed.where(f"{key} IS NOT NULL"), [key], ["line_no"])


def merge_natures(lines: DataFrame) -> DataFrame:
    """Deduplicate natures by name and assign ids from 1 in order of first appearance.

    Input known to be small is numbered within the query plan; otherwise separate Spark jobs run.
    """
    distinct_names = keep_first(
        lines.drop("id_natureza_divida"), ["nom_natureza_divida"], ["line_no"]
    )
    if is_small(lines):
        numbering_sql = (
            "posexplode(sort_array(collect_list(struct(line_no, nom_natureza_divida))))"
        )
        numbered = distinct_names.selectExpr(numbering_sql).selectExpr(
            "col.*", "pos + 1 AS id"
        )
    else:
        numbered = assign_surrogate_keys(distinct_names, "id", ["line_no"])
    return numbered.selectExpr(
        "line_no", "int(id) AS id_natureza_divida", "nom_natureza_divida"
    )


class Staging(LazyTables):
    """A batch's staging tables and crosswalk, keyed by name and planned lazily on first access.

    In addition to its declared columns, every table has ``line_no``, the source feed line number.
    """

    def __init__(self, feeds: Tables):
        self._declared = {table.name: table for table in model.STAGING_TABLE_FEEDS}
        super().__init__([*self._declared, model.CROSSWALK], self._plan)
        self.feeds = feeds

    def _plan(self, name: str) -> DataFrame:
        if name == model.CROSSWALK:
            return self.crosswalk
        if name == model.STAGED_NATURES.name:
            return self.merged_natures
        return self.screening(self._declared[name]).accepted

    def screening(self, table: Table) -> ValidationResult:
        """Return the accepted and rejected lines for a staging table."""
        attribute = {
            model.STAGED_DEBTS: "debts",
            model.STAGED_NATURES: "natures",
            model.STAGED_STATUSES: "statuses",
            model.STAGED_SCORES: "scores",
            model.STAGED_LINKS: "links",
            model.STAGED_INDIVIDUALS: "individuals",
            model.STAGED_COMPANIES: "companies",
        }[table]
        return getattr(self, attribute)

    def screening_to_store(self, table: Table) -> ValidationResult:
        """Return the ``screening`` result with the table's hidden columns included."""
        if table is not model.STAGED_DEBTS:
            return self.screening(table)
        column_mapping = {
            **self.debts.stored_as,
            "id_natureza_divida": model.SOURCE_NATURE,
        }
        return replace(self.debts, stored_as=column_mapping)

    @cached_property
    def debts(self) -> ValidationResult:
        """Validated debts. Entry timestamps are parsed first to reduce shuffle size."""
        feed = self.feeds["feed_debts"]
        entry_timestamp = col("dat_cadastramento")
        lines = feed.withColumn("dat_cadastramento", parse_timestamp(entry_timestamp))
        deduplicated = self._first_lines(lines, "num_cda")
        deduplicated = deduplicated.withColumn(
            "dat_cadastramento", clamp_timestamp(entry_timestamp)
        )
        source_columns = {
            "id_natureza_divida": "fk_natureza",
            "val_saldo": "valor_saldo",
        }
        columns = ["line_no", *model.STAGED_DEBTS.columns]
        return ValidationResult(
            with_stored_values(deduplicated, self.crosswalk),
            DEBT_RULES,
            stored_as={
                source_columns.get(column, column): column for column in columns
            },
            set_aside=lambda: lines.where("num_cda IS NULL"),
            costly=True,
        )

    @cached_property
    def natures(self) -> ValidationResult:
        lines = self._code_list(model.STAGED_NATURES)
        return ValidationResult(
            lines, [required("id_natureza_divida"), required("nom_natureza_divida")]
        )

    @cached_property
    def merged_natures(self) -> DataFrame:
        return merge_natures(self.natures.accepted)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Mapping from each source nature code (``old_id``) to its merged ``new_id`` and name."""
        return build_key_crosswalk(
            self.natures.accepted,
            self.merged_natures,
            "nom_natureza_divida",
            "id_natureza_divida",
        )

    @cached_property
    def statuses(self) -> ValidationResult:
        """Validated statuses. Duplicate codes are rejected, not dropped, as they may conflict."""
        first_named_line = expr(
            "min(if(nom_situacao_cda IS NULL, NULL, line_no)) OVER (PARTITION BY cod_situacao_cda)"
        )
        lines = self._code_list(model.STAGED_STATUSES)
        return ValidationResult(
            lines.withColumn("first_line_no", first_named_line),
            [
                required("cod_situacao_cda"),
                required("nom_situacao_cda"),
                Rule("cod_situacao_cda", "repeated key", "line_no > first_line_no"),
            ],
            stored_as={column: column for column in lines.columns},
        )

    @cached_property
    def scores(self) -> ValidationResult:
        """Validated scores. NaN is stored as null, since Spark sorts it above every real score."""
        lines = self._declared_columns(model.STAGED_SCORES)
        score = expr("nanvl(prob_recuperacao, NULL)")
        return ValidationResult(
            deduplicate_feed(lines, "num_cda").withColumn("prob_recuperacao", score),
            [required("num_cda")],
            set_aside=lambda: lines.where("num_cda IS NULL"),
        )

    @cached_property
    def links(self) -> ValidationResult:
        lines = self._declared_columns(model.STAGED_LINKS)
        return ValidationResult(lines, [required("num_cda"), required("id_pessoa")])

    @cached_property
    def individuals(self) -> ValidationResult:
        return self._persons(model.INDIVIDUAL)

    @cached_property
    def companies(self) -> ValidationResult:
        return self._persons(model.COMPANY)

    def first_person_lines(self, kind: PersonKind) -> DataFrame:
        """Return each person's first line, before duplicate tax ids are set to null."""
        return self._first_lines(self._declared_columns(kind.table), "id_pessoa")

    def _first_lines(self, lines: DataFrame, key: str) -> DataFrame:
        return deduplicate_feed(lines, key)

    def _with_first_holders(self, persons: DataFrame, tax_id: str) -> DataFrame:
        return nullify_duplicates(persons, tax_id, "line_no", "id_pessoa")

    def _persons(self, kind: PersonKind) -> ValidationResult:
        """Validate persons. Only the first with a given tax id keeps it, even if later rejected."""
        types = kind.table.types
        return ValidationResult(
            self._with_first_holders(self.first_person_lines(kind), kind.tax_id),
            [
                required("id_pessoa"),
                required("desc_nome"),
                max_length_rule("desc_nome", max_text_length(types["desc_nome"])),
                max_length_rule(kind.tax_id, max_text_length(types[kind.tax_id])),
            ],
            set_aside=lambda: self._declared_columns(kind.table).where(
                "id_pessoa IS NULL"
            ),
            costly=True,
        )

    def _declared_columns(self, table: Table) -> DataFrame:
        """Select a table's declared columns from its feed, converting empty strings to null."""
        columns = (
            (
                f"nullif({column}, '') AS {column}"
                if max_text_length(data_type)
                else column
            )
            for column, data_type in table.types.items()
        )
        return self.feeds[model.STAGING_TABLE_FEEDS[table]].selectExpr(
            "line_no", *columns
        )

    def _code_list(self, table: Table) -> DataFrame:
        """Return a lookup feed, in one partition to avoid shuffles if it is known to be small."""
        lines = self._declared_columns(table)
        return lines.coalesce(1) if is_small(lines) else lines


class KeyShuffleStaging(Staging):
    """Staging layer for loads that shuffles only the keys of large debt and person feeds.

    Duplicates are identified on first access to a table, so each use then needs only a scan.
    """

    def _first_lines(self, lines: DataFrame, key: str) -> DataFrame:
        flagged = mark_lines(
            lines, deduplicate_feed(lines.select(key, "line_no"), key), "_first"
        )
        if flagged is None:
            return super()._first_lines(lines, key)
        return flagged.where("_first").selectExpr(key, f"* EXCEPT (_first, {key})")

    def _with_first_holders(self, persons: DataFrame, tax_id: str) -> DataFrame:
        first_occurrences = deduplicate_feed(persons.select(tax_id, "line_no"), tax_id)
        flagged = mark_lines(persons, first_occurrences, "_holds")
        if flagged is None:
            return super()._with_first_holders(persons, tax_id)
        return flagged.withColumn(tax_id, expr(f"if(_holds, {tax_id}, NULL)")).drop(
            "_holds"
        )


def build_staging(feeds: Tables) -> Staging:
    """Plan the staging layer over the raw feeds. Nothing runs until a table is used."""
    return Staging(feeds)
