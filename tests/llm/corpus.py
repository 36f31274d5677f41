"""Helpers for testing with small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two words",
    "12 34 ?!",
    "É ß\x1c 語\n\n😀 İ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row id path size tokens start end band bands ids part before shift turn rest counts answer
    digest fingerprint content spans words place upto payload refers_to segment batch count
    _word _bits _slice _salt _place a.b
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text that passes the quality rules and shares no passages across seeds."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )
    return " ".join(
        "the" if position % 7 == 3 else word
        for position, word in enumerate(random_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with the prefix followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string")


def fetch_sql_rows(query: str, input_dir: Path) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir / name}.parquet'")
    return connection.sql(query).fetchall()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
