"""Star schema with three dimensions, a debt fact table and a debt-to-debtor bridge table.

Reports query the ``Warehouse`` interface. ``Warehouse`` reads stored tables, while
``PlannedWarehouse`` derives them lazily from staging tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from arrears import model
from arrears.functions.groups import status_group, tax_group
from arrears.operators.dedup import distinct_rows, union_all, union_tagged
from arrears.operators.filters import drop_negative
from arrears.operators.joins import drop_orphans, enrich, star_join
from arrears.operators.projection import alias_columns, select_and_rename
from arrears.operators.screening import Rule, ValidationResult, required
from arrears.operators.sizing import broadcast_if_small
from arrears.operators.skew import (
    KeySet,
    find_hot_keys_by_column,
    salted_join,
    repartition_unless_skewed,
)
from arrears.operators.windows import number_rows
from arrears.plans.staging import KeyShuffleStaging, Staging
from arrears.sources.inputs import Tables
from arrears.sources.scratch import materialize, materialize_all

FACT_RULES = (
    Rule("cod_situacao_cda", "unknown code", "fk_situacao IS NULL"),
    required("dat_situacao"),
)


def with_status_key(records: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the ``fk_situacao`` foreign key to debt records, or null for unknown status codes."""
    status_keys = broadcast_if_small(
        select_and_rename(statuses, {"id_situacao": "fk_situacao"})
    )
    return records.join(status_keys, expr("cod_situacao_cda = fk_situacao"), "left")


def build_bridge_with_ids(links: DataFrame, after: int = 0) -> DataFrame:
    """Build the bridge table from distinct links, with consecutive ids starting at ``after + 1``.

    Rows are sorted within partitions, so a rerun with the same settings assigns the same ids.
    """
    pairs = select_and_rename(links, {"num_cda": "fk_cda", "id_devedor": "fk_devedor"})
    numbered = number_rows(pairs.sortWithinPartitions(*pairs.columns), "id")
    return numbered.selectExpr(f"id + {after:d} AS id_juncao", *pairs.columns)


def is_updated(stored_facts: DataFrame) -> str:
    """Return a SQL predicate for facts whose values come from a change or a file, not staging."""
    lineage_columns = sorted(
        {"change_id", "file_id"}.intersection(stored_facts.columns)
    )
    return f"coalesce({', '.join([*lineage_columns, 'NULL'])}) IS NOT NULL"


def bridge_layout(hot_debt_keys: KeySet) -> model.Layout:
    """Return the bridge layout, without bucketing if hot debt keys would skew the bucket files."""
    return (
        model.Layout(model.BRIDGE.layout.sorted_by)
        if hot_debt_keys
        else model.BRIDGE.layout
    )


class Warehouse:
    """Star schema backed by stored tables, with the joins shared by reports."""

    def __init__(self, tables: Tables):
        self._tables = tables

    @cached_property
    def natures(self) -> DataFrame:
        return self._tables[model.NATURES.name]

    @cached_property
    def statuses(self) -> DataFrame:
        return self._tables[model.STATUSES.name]

    @cached_property
    def debtors(self) -> DataFrame:
        return self._tables[model.DEBTORS.name]

    @cached_property
    def facts(self) -> DataFrame:
        return self._tables[model.FACTS.name].select(*model.FACTS.columns)

    @cached_property
    def bridge(self) -> DataFrame:
        return self._tables[model.BRIDGE.name]

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Mapping from each source nature code (``old_id``) to its ``new_id`` in ``natures``."""
        return self._tables[model.CROSSWALK]

    def table(self, table: model.Table) -> DataFrame:
        """Return the DataFrame for one of the five star schema table definitions."""
        attributes = dict(
            zip(
                model.STAR_TABLES, ("natures", "statuses", "debtors", "facts", "bridge")
            )
        )
        return getattr(self, attributes[table])

    def pinned(self, df: DataFrame) -> DataFrame:
        """Return a table projection, materialized if needed to make repeated reads cheap."""
        return df

    def pinned_tables(self) -> Tables:
        """Return the five tables by name, materialized if needed for repeated reads."""
        return {table.name: self.table(table) for table in model.STAR_TABLES}

    def pinned_debts(self, columns: Sequence[str]) -> Warehouse:
        """Return a warehouse with the lookup tables and given ``debts`` columns materialized."""
        return self

    @cached_property
    def debts(self) -> DataFrame:
        """The fact rows, for queries that do not need scores."""
        return self._tables[model.FACTS.name]

    @cached_property
    def scored_debts(self) -> DataFrame:
        """``debts`` with ``prob_recuperacao``."""
        return self.debts

    def with_scores(self, debt_subset: DataFrame) -> DataFrame:
        """Ensure that a small subset of ``debts`` has ``prob_recuperacao``."""
        return debt_subset

    def with_phase(self, debts: DataFrame) -> DataFrame:
        """Ensure that debts have ``cod_fase_cobranca``, taken from staging unless updated."""
        staging_name = model.STAGED_DEBTS.name
        if "cod_fase_cobranca" not in debts.columns:
            phases = self._tables[staging_name].select("num_cda", "cod_fase_cobranca")
            return enrich(debts, phases, "num_cda")
        if staging_name not in self._tables:
            return debts
        phases = self._tables[staging_name].selectExpr(
            "num_cda", "cod_fase_cobranca AS staged_phase"
        )
        phase = expr(f"if({is_updated(debts)}, cod_fase_cobranca, staged_phase)")
        enriched = enrich(debts, phases, "num_cda")
        return enriched.withColumn("cod_fase_cobranca", phase).drop("staged_phase")

    def with_nature(self, debts: DataFrame) -> DataFrame:
        """Add the nature description (``natureza``) and its ``tax_group``."""
        natures = self.natures.withColumnRenamed("descricao_natureza", "natureza")
        nature_dim = natures.withColumn("tax_group", tax_group("natureza"))
        return star_join(debts, (nature_dim, "fk_natureza", "id_natureza"))

    def with_status(self, debts: DataFrame) -> DataFrame:
        """Add the status description (``situacao``) and its ``status_group``."""
        statuses = self.statuses.selectExpr(
            "id_situacao", "descricao_situacao AS situacao"
        )
        status_dim = statuses.withColumn("status_group", status_group("situacao"))
        return star_join(debts, (status_dim, "fk_situacao", "id_situacao"))

    @cached_property
    def hot_links(self) -> dict[str, KeySet]:
        """Hot keys in the ``num_cda`` and ``id_devedor`` columns of the links."""
        return find_hot_keys_by_column(self._link_rows, ["num_cda", "id_devedor"])

    @cached_property
    def owed(self) -> DataFrame:
        """One row per bridge link, with ``id_devedor`` and the columns of ``debts``."""
        return self.linked_debts()

    def per_debtor(
        self,
        debts: DataFrame | None = None,
        /,
        by: Sequence[str] = (),
        **agg_exprs: Column,
    ) -> DataFrame:
        """Aggregate linked ``debts`` (all by default) per debtor and join the debtor dimension.

        Pre-aggregating avoids join skew from debtors with many debts.
        """
        aggregated = (
            self.linked_debts(debts)
            .groupBy("id_devedor", *by)
            .agg(*alias_columns(agg_exprs))
        )
        return aggregated.join(self.debtors, "id_devedor")

    @cached_property
    def _link_rows(self) -> DataFrame:
        return select_and_rename(
            self.bridge, {"fk_cda": "num_cda", "fk_devedor": "id_devedor"}
        )

    @cached_property
    def link_pairs(self) -> DataFrame:
        """Distinct (``num_cda``, ``id_devedor``) pairs. ``PlannedWarehouse`` includes orphans."""
        return self._link_rows

    @cached_property
    def links_to_facts(self) -> DataFrame:
        """The ``link_pairs`` with a matching fact row. In a stored bridge, all pairs match."""
        return self.link_pairs

    def linked_debts(self, debts: DataFrame | None = None) -> DataFrame:
        """Join ``debts`` (all by default) to ``link_pairs``, giving one row per debt and debtor."""
        debts = self.debts if debts is None else debts
        hot_keys = self.hot_links["num_cda"]
        return salted_join(
            self.link_pairs,
            debts,
            "num_cda",
            "inner",
            hot=hot_keys,
            spread_by="id_devedor",
        )


class PlannedWarehouse(Warehouse):
    """Star schema derived lazily from staging tables, so reports compute only what they use."""

    @cached_property
    def natures(self) -> DataFrame:
        return self._renamed(model.STAGED_NATURES, model.NATURES)

    @cached_property
    def statuses(self) -> DataFrame:
        return self._renamed(model.STAGED_STATUSES, model.STATUSES)

    @cached_property
    def debtor_screening(self) -> ValidationResult:
        """Prefer individuals on duplicate ids and reject companies with an individual's tax id."""
        persons = {
            kind.tag: self._tables[kind.table.name].withColumnsRenamed(
                {
                    "id_pessoa": "id_devedor",
                    "desc_nome": "nome",
                    kind.tax_id: "cpf_cnpj",
                }
            )
            for kind in model.PERSON_KINDS
        }
        # Each tax id has at most one person of each kind. Null tax ids are counted per person.
        count_sql = "count(*) OVER (PARTITION BY cpf_cnpj, if(cpf_cnpj IS NULL, id_devedor, NULL))"
        individual_tag = model.INDIVIDUAL.tag
        is_company = f"tipo_pessoa = '{model.COMPANY.tag}'"

        def union_with_tax_id_counts(persons_by_kind: Tables) -> DataFrame:
            unioned = union_tagged(persons_by_kind, "tipo_pessoa", ["id_devedor"])
            return unioned.withColumn("tax_id_holders", expr(count_sql))

        if self._is_costly_to_read:
            candidates = union_with_tax_id_counts(persons)
        else:
            # Individuals are never rejected, so only their keys are needed to validate companies.
            keys = persons[individual_tag].select("id_devedor", "cpf_cnpj")
            companies = union_with_tax_id_counts(
                persons | {individual_tag: keys}
            ).where(is_company)
            individuals = persons[individual_tag].withColumn(
                "tipo_pessoa", lit(individual_tag)
            )
            candidates = union_all([individuals, companies])
        has_tax_id_conflict = f"{is_company} AND tax_id_holders > 1"
        return ValidationResult(
            candidates,
            [Rule(model.COMPANY.tax_id, "held by an individual", has_tax_id_conflict)],
            stored_as={column: column for column in model.DEBTORS.columns},
            costly=True,
        )

    @cached_property
    def debtors(self) -> DataFrame:
        return self.debtor_screening.accepted

    @cached_property
    def fact_screening(self) -> ValidationResult:
        """Validate staged debts. Negative balances are dropped first and never count as errors."""
        staged = drop_negative(self._tables[model.STAGED_DEBTS.name], "val_saldo")
        return ValidationResult(
            with_status_key(staged, self.statuses),
            FACT_RULES,
            stored_as={
                "num_cda": "num_cda",
                "ano_inscricao": "ano_inscricao",
                "dat_cadastramento": "data_cadastramento",
                "dat_situacao": "data_situacao",
                "val_saldo": "valor_saldo",
                "id_natureza_divida": "fk_natureza",
                "fk_situacao": "fk_situacao",
                "cod_fase_cobranca": "cod_fase_cobranca",
            },
            costly=self._is_costly_to_read,
        )

    @cached_property
    def debts(self) -> DataFrame:
        return self.fact_screening.accepted

    @cached_property
    def facts(self) -> DataFrame:
        return self.scored_debts.select(*model.FACTS.columns)

    @cached_property
    def scored_debts(self) -> DataFrame:
        return self.join_scores(self.debts)

    def join_scores(self, debts: DataFrame) -> DataFrame:
        """Add ``prob_recuperacao`` to any number of debts, with null for unscored debts."""
        return enrich(debts, self._scores, "num_cda")

    @cached_property
    def bridge(self) -> DataFrame:
        return build_bridge_with_ids(self.owed)

    @cached_property
    def owed(self) -> DataFrame:
        linked = self.linked_debts()
        hot_keys = self.hot_links["id_devedor"]
        debtor_ids = self.debtors.select("id_devedor")
        return salted_join(
            linked, debtor_ids, "id_devedor", "inner", hot=hot_keys, spread_by="num_cda"
        )

    def links_between(self, facts: DataFrame, debtors: DataFrame) -> DataFrame:
        """Return the ``link_pairs`` that match both the precomputed facts and debtors."""
        parents = {
            "num_cda": facts.select("num_cda"),
            "id_devedor": debtors.select("id_devedor"),
        }
        return drop_orphans(self.link_pairs, parents, self.hot_links)

    def bridge_between(self, facts: DataFrame, debtors: DataFrame) -> DataFrame:
        """Build the bridge table from the result of ``links_between``."""
        return build_bridge_with_ids(self.links_between(facts, debtors))

    def pinned(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def pinned_tables(self) -> Tables:
        parents = [table for table in model.STAR_TABLES if table is not model.BRIDGE]
        tables = materialize_all({table.name: self.table(table) for table in parents})
        bridge = self.bridge_between(
            tables[model.FACTS.name], tables[model.DEBTORS.name]
        )
        return {**tables, model.BRIDGE.name: materialize(bridge)}

    def pinned_debts(self, columns: Sequence[str]) -> Warehouse:
        tables = {
            table.name: self.table(table) for table in (model.NATURES, model.STATUSES)
        }
        return Warehouse(
            materialize_all({**tables, model.FACTS.name: self.debts.select(*columns)})
        )

    def with_scores(self, debt_subset: DataFrame) -> DataFrame:
        """Add scores, materializing the subset first so scores are filtered before the shuffle."""
        debt_subset = materialize(debt_subset)
        debt_keys = broadcast_if_small(debt_subset.select("num_cda"))
        return enrich(
            debt_subset, self._scores.join(debt_keys, "num_cda", "left_semi"), "num_cda"
        )

    def with_phase(self, debts: DataFrame) -> DataFrame:
        return debts

    @property
    def _is_costly_to_read(self) -> bool:
        return isinstance(self._tables, Staging) and not isinstance(
            self._tables, KeyShuffleStaging
        )

    @cached_property
    def _scores(self) -> DataFrame:
        return self._tables[model.STAGED_SCORES.name].select(
            *model.STAGED_SCORES.columns
        )

    @cached_property
    def _link_rows(self) -> DataFrame:
        staged = self._tables[model.STAGED_LINKS.name]
        return select_and_rename(
            staged, {"num_cda": "num_cda", "id_pessoa": "id_devedor"}
        )

    @cached_property
    def link_pairs(self) -> DataFrame:
        links = repartition_unless_skewed(
            self._link_rows, "num_cda", self.hot_links["num_cda"]
        )
        return distinct_rows(links, ["num_cda", "id_devedor"])

    @cached_property
    def links_to_facts(self) -> DataFrame:
        return self.linked_debts(self.debts.select("num_cda"))

    def _renamed(self, staging_table: model.Table, dimension: model.Table) -> DataFrame:
        column_mapping = dict(zip(staging_table.columns, dimension.columns))
        return select_and_rename(self._tables[staging_table.name], column_mapping)


def build_warehouse(staging: Tables) -> PlannedWarehouse:
    """Build a lazily evaluated star schema from planned or stored staging tables."""
    return PlannedWarehouse(staging)
