"""Readers for the input tables of a data delivery.

Each table is a ``NAME.parquet`` file or directory. The seven feeds may instead be CSV files, or
tables already ingested from CSV into a store.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from arrears.model import FEED_SCHEMAS, INPUT_SCHEMAS, to_ddl_schema
from arrears.operators.dedup import union_all
from arrears.parallel import map_concurrently
from arrears.sources.csv_feeds import read_typed_feed, default_name_pattern
from arrears.sources.store import Store, quarantine_table_name

Tables = Mapping[str, DataFrame]


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return InputFolder(spark, input_dir)[name]


def rejected_records_table_name(feed: str) -> str:
    """Return the quarantine table name for a feed's CSV records rejected during ingestion."""
    return quarantine_table_name(f"{feed}_records")


def stream_input(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{input_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl_schema(INPUT_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)


class LazyTables(Mapping):
    """Mapping of names to tables, each loaded on first access. Unused tables need not exist."""

    def __init__(self, names: Collection[str], load_table: Callable[[str], DataFrame]):
        self._names = names
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class InputFolder(LazyTables):
    """Input tables in a directory. ``csv_files`` overrides the default file name per feed."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        csv_files: Mapping[str, str] | None = None,
    ):
        super().__init__(INPUT_SCHEMAS, self._open)
        self.spark = spark
        self._folder = input_dir
        self._files = csv_files or {}
        self._unlanded: dict[str, DataFrame] = {}

    def csv_records(self, feed: str) -> DataFrame:
        """Read a feed's CSV records with ``read_typed_feed``."""
        path = f"{self._folder}/{self._files.get(feed, default_name_pattern(feed))}"
        return read_typed_feed(self.spark, path, feed)

    def unlanded_records(self) -> dict[str, DataFrame]:
        """Load all feeds concurrently and return the rejected records of each CSV-sourced feed."""
        map_concurrently(self.spark, self.__getitem__, FEED_SCHEMAS)
        return self._unlanded

    def _open(self, name: str) -> DataFrame:
        store = Store(self.spark, self._folder)
        parquet_name = f"{name}.parquet"
        if name not in self._files:
            if name not in FEED_SCHEMAS or store.folder.holds(parquet_name):
                reader = self.spark.read.schema(to_ddl_schema(INPUT_SCHEMAS[name]))
                return reader.parquet(f"{self._folder}/{parquet_name}")
            if name in (snapshot := store.snapshot()):
                self._unlanded[name] = snapshot[rejected_records_table_name(name)]
                return snapshot[name]
        records = self.csv_records(name)
        self._unlanded[name] = records.where("outcome <> 'landed'")
        return records.select(*INPUT_SCHEMAS[name])


def unreadable_values(feeds: Tables) -> DataFrame | None:
    """Return one row per failed cast or malformed CSV record, or None if no feed came from CSV."""
    rejected_by_feed = (
        feeds.unlanded_records() if isinstance(feeds, InputFolder) else {}
    )
    error_dfs = [
        records.selectExpr(f"'{feed}' AS feed", "line_no", "inline(faults)")
        for feed, records in rejected_by_feed.items()
    ]
    return union_all(error_dfs) if error_dfs else None
