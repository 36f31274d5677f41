"""Context managers that override session config or force large-data code paths in tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from arrears.operators import sizing, skew


@contextmanager
def every_repeated_key_is_hot() -> Iterator[None]:
    """Lower the skew thresholds so that keys with only a few rows are treated as hot keys."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "UNPROBED_BYTES", -1)
        patch.setattr(skew, "PROBED_FRACTION", 1.0)
        patch.setattr(skew, "HOT_KEY_ROWS", 5)
        patch.setattr(skew, "HOT_TASK_SHARE", 0)
        yield


@contextmanager
def no_table_is_small() -> Iterator[None]:
    """Inflate all size estimates to disable small-table optimizations."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "estimated_bytes", lambda _: 2**63)
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values, resetting them to their defaults on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
