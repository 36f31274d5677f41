"""Export results as JSON Lines for consumers outside Spark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_json(
    df: DataFrame, path: str, aliases: Mapping[str, str] | None = None
) -> None:
    """Write UTF-8 JSON with explicit nulls to a new directory, renaming fields by ``aliases``.

    To overwrite an existing export, write through a ``Store`` instead.
    """
    df.withColumnsRenamed(dict(aliases or {})).write.options(**JSON_OPTIONS).json(path)
