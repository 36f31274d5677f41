"""Window functions that the ``slices`` module can compute over groups split into slices."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

_UNBOUNDED_FRAME_PREFIX = "ROWS BETWEEN UNBOUNDED PRECEDING AND"


class WindowMeasure(Protocol):
    """A window function decomposed into four steps, each of which takes and returns SQL."""

    def within(self, window: str) -> str:
        """Compute the local result over ``window``, which covers a single slice of a group."""

    def summary(self, sort_key: str) -> str:
        """Compute the partial aggregate for one slice of a group."""

    def carried(self, summary: str, window: str) -> str:
        """Compute the carry-over from other slices, using ``window`` over the slice summaries."""

    def combined(self, local: str, carry: str) -> str:
        """Compute a row's final result. ``carry`` is null if the group has only one slice."""


@dataclass(frozen=True)
class _RunningSum:
    value: str

    def within(self, window: str) -> str:
        return f"sum(coalesce({self.value}, 0)) OVER ({window} {_UNBOUNDED_FRAME_PREFIX} CURRENT ROW)"

    def summary(self, sort_key: str) -> str:
        return f"sum({self.value})"

    def carried(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_UNBOUNDED_FRAME_PREFIX} 1 PRECEDING)"

    def combined(self, local: str, carry: str) -> str:
        return f"{local} + coalesce({carry}, 0)"


@dataclass(frozen=True)
class _RunningMax:
    value: str

    def within(self, window: str) -> str:
        return (
            f"max({self.value}) OVER ({window} {_UNBOUNDED_FRAME_PREFIX} CURRENT ROW)"
        )

    def summary(self, sort_key: str) -> str:
        return f"max({self.value})"

    def carried(self, summary: str, window: str) -> str:
        return f"max({summary}) OVER ({window} {_UNBOUNDED_FRAME_PREFIX} 1 PRECEDING)"

    def combined(self, local: str, carry: str) -> str:
        return f"greatest({local}, {carry})"


@dataclass(frozen=True)
class _GroupSum:
    value: str

    def within(self, window: str) -> str:
        return self.carried(self.value, window)

    def summary(self, sort_key: str) -> str:
        return f"sum({self.value})"

    def carried(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_UNBOUNDED_FRAME_PREFIX} UNBOUNDED FOLLOWING)"

    def combined(self, local: str, carry: str) -> str:
        return f"coalesce({carry}, {local})"


@dataclass(frozen=True)
class _LagLead:
    """Lag or lead. Wraps the value in a struct to distinguish a null value from a missing row."""

    value: str
    shift: str
    at_edge: str

    def within(self, window: str) -> str:
        return self.carried(f"struct({self.value} AS value)", window)

    def summary(self, sort_key: str) -> str:
        return f"{self.at_edge}(struct({self.value} AS value), {sort_key})"

    def carried(self, summary: str, window: str) -> str:
        return f"{self.shift}({summary}) OVER ({window})"

    def combined(self, local: str, carry: str) -> str:
        return f"coalesce({local}, {carry}).value"


def running(value: str) -> WindowMeasure:
    """Return the group's running sum through the current row, treating nulls as zero."""
    return _RunningSum(value)


def running_max(value: str) -> WindowMeasure:
    """Return the group's running maximum through the current row, ignoring nulls."""
    return _RunningMax(value)


def group_sum(value: str) -> WindowMeasure:
    """Return the sum over the whole group."""
    return _GroupSum(value)


def position() -> WindowMeasure:
    """Return the 1-based row number in the group. Unlike ``row_number``, it can exceed 2^31."""
    return _RunningSum("1")


def group_size() -> WindowMeasure:
    """Return the number of rows in the group."""
    return _GroupSum("1")


def lag(value: str) -> WindowMeasure:
    """Return the previous row's value, or null for the first row in a group."""
    return _LagLead(value, shift="lag", at_edge="max_by")


def lead(value: str) -> WindowMeasure:
    """Return the next row's value, or null for the last row in a group."""
    return _LagLead(value, shift="lead", at_edge="min_by")
