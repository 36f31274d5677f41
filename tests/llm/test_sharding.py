from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, expr, lit

from arrears.llm import sharding
from tests.llm.corpus import assert_no_python_udfs, frame

SCHEMA = "doc_id bigint, lang string, score double, size bigint, shard string"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    coordinates = [
        expr(f"shiftright(id, {axis * bits}) % {2**bits}") for axis in range(axes)
    ]
    grid_df = spark.range(2 ** (axes * bits))
    path = sorted(
        grid_df.select(
            sharding.compute_hilbert_index(coordinates, bits), array(*coordinates)
        ).collect()
    )
    assert [index for index, _ in path] == list(range(len(path)))
    for (_, cell), (_, next_cell) in zip(path, path[1:]):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_quantization_produces_ordered_equal_frequency_buckets(spark):
    values_df = frame(spark, [(None,), *((2.0**n,) for n in range(70))], "value double")
    buckets = dict(
        values_df.select(
            "value", sharding.quantize_column(values_df, "value", 3)
        ).collect()
    )
    assert buckets.pop(None) == 0
    assert [buckets[value] for value in sorted(buckets)] == [
        1 + n // 10 for n in range(70)
    ]


def test_shards_are_balanced_and_hilbert_ordered_on_skewed_data(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice("abc"), rng.random(), rng.randint(1, 90), "x")
        for n in range(400)
    ]
    rows += [(n, "hot", 0.5, 40, "x") for n in range(400, 600)]
    rows += [
        rows[0],
        (None,) * 5,
        (700, "", float("nan"), 0, "x"),
        (701, "a", 0.1, 900, ""),
    ]
    docs = frame(spark, rows, SCHEMA)
    sharded_df = sharding.assign_hilbert_shards(docs, ["lang", "score"], 5, col("size"))
    assert_no_python_udfs(sharded_df)
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert sorted(row.doc_id or 0 for row in sorted_rows) == sorted(
        row[0] or 0 for row in rows
    )
    assert {row["place"] for row in sorted_rows} == {"extra"}
    sort_keys = [(row.curve_index, row.doc_id or 0) for row in sorted_rows]
    assert sort_keys == sorted(sort_keys)
    shards = defaultdict(list)
    for row in sorted_rows:
        shards[row.shard].append(row)
    target_size = sum(row["size"] or 1 for row in sorted_rows) / 5
    assert list(shards) == list(range(5))
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] or 1 for row in shard_rows) - target_size) <= 900


def test_written_files_support_data_skipping_on_either_dimension(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "id div 64 AS y"
    )
    sharded_df = sharding.assign_hilbert_shards(grid_df, ["x", "y"], 4, lit(1))
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=256)
    files = [
        pq.ParquetFile(path).read().to_pydict() for path in tmp_path.rglob("*.parquet")
    ]
    assert len(files) == 16
    for axis in "xy":
        assert sum(min(file[axis]) <= 8 <= max(file[axis]) for file in files) <= 5


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_hilbert_shards(
        frame(spark, [], SCHEMA), ["lang"], 8, col("size")
    ).isEmpty()
