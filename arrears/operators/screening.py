"""Row-level validation that splits rows into accepted and rejected, with rejection reasons."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from arrears.operators.dedup import union_all
from arrears.operators.projection import select_and_rename


@dataclass(frozen=True)
class Rule:
    """A validation rule on ``column`` that rejects rows matching the SQL predicate ``broken``."""

    column: str
    reason: str
    broken: str


def required(column: str) -> Rule:
    """Return a rule that rejects null values in ``column``."""
    return Rule(column, "missing", f"{column} IS NULL")


def max_length_rule(column: str, max_length: int) -> Rule:
    """Return a rule that rejects strings longer than ``max_length`` characters."""
    return Rule(column, "too long", f"length({column}) > {max_length}")


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true if a row violates any rule, and is never null."""
    return "(" + " OR ".join(f"({rule.broken}) IS TRUE" for rule in rules) + ")"


@dataclass(frozen=True)
class ValidationResult:
    """Candidate rows and the validation rules they must pass.

    ``stored_as`` maps candidate columns to the output columns of accepted rows; if omitted, all
    columns are kept. ``set_aside`` returns invalid rows that were excluded from the candidates.
    ``costly`` marks candidates worth materializing before both outputs are written.
    """

    candidates: DataFrame
    rules: Sequence[Rule]
    stored_as: Mapping[str, str] | None = None
    set_aside: Callable[[], DataFrame] | None = None
    costly: bool = False

    @cached_property
    def accepted(self) -> DataFrame:
        valid_df = self.candidates.where(f"NOT {any_violation_sql(self.rules)}")
        return (
            select_and_rename(valid_df, self.stored_as) if self.stored_as else valid_df
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """Invalid rows, with ``bad_column`` and ``reason`` from the first violated rule."""
        invalid_df = self.candidates.where(any_violation_sql(self.rules))
        return self._with_fault(
            union_all([invalid_df, self.set_aside()]) if self.set_aside else invalid_df
        )

    @cached_property
    def judged(self) -> DataFrame:
        """All candidates with ``bad_column`` and ``reason``, both null for accepted rows."""
        return self._with_fault(self.candidates)

    def with_aside(self, rejected_col: str) -> DataFrame:
        """Return all candidates, packing rejected rows into the struct column ``rejected_col``.

        All other columns are null for rejected rows, and the struct is null for accepted rows.
        """
        mapping = self.stored_as or {
            column: column for column in self.candidates.columns
        }
        rejected_sql = (
            f"if({any_violation_sql(self.rules)}, struct(*), NULL) AS {rejected_col}"
        )
        columns = (
            f"if({rejected_col} IS NULL, {old}, NULL) AS {new}"
            for old, new in mapping.items()
        )
        return self.candidates.selectExpr("*", rejected_sql).selectExpr(
            *columns, rejected_col
        )

    def _with_fault(self, df: DataFrame) -> DataFrame:
        column_cases = " ".join(
            f"WHEN {rule.broken} THEN '{rule.column}'" for rule in self.rules
        )
        reason_cases = " ".join(
            f"WHEN {rule.broken} THEN '{rule.reason}'" for rule in self.rules
        )
        return df.selectExpr(
            "*",
            f"CASE {column_cases} END AS bad_column",
            f"CASE {reason_cases} END AS reason",
        )
