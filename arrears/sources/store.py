"""A directory of named tables with atomic multi-table commits.

Each write goes to a new directory, and a numbered manifest lists the directories that make up
each table. Readers use the latest manifest, so they never see a partial write, a failed job
leaves existing tables unchanged, and a job can read the table it is overwriting. Nothing is
deleted: directories that no recent manifest references are left to the storage retention
policy. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arrears.model import Layout
from arrears.operators.projection import create_empty_df, quoted
from arrears.sources.buckets import BucketSpec
from arrears.sources.files import Folder
from arrears.sources.json_records import JSON_OPTIONS
from arrears.sources.scratch import new_output_path

_log = logging.getLogger(__name__)

COMPLETION_MARKER = "_LOAD_COMPLETE"
_FORMAT_OPTIONS = {"parquet": {}, "json": JSON_OPTIONS}
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from table ``name``."""
    return f"quarantine/{name}"


def _manifest_file(number: int) -> str:
    return f"_manifests/{number:010d}.json"


def _bloom_filter_options(column: str | None) -> dict[str, str]:
    """Return the Parquet options for a Bloom filter sized adaptively per row group."""
    options = {
        f"enabled#{column}": "true",
        f"candidates.number#{column}": "10",
        # Parquet ignores this option when it is set per column.
        "adaptive.enabled": "true",
    }
    return {f"parquet.bloom.filter.{name}": options[name] for name in options if column}


class Snapshot(Mapping):
    """A mapping of table names to DataFrames at one revision of a store."""

    def __init__(self, store: Store, number: int, manifest: dict):
        self.spark = store.spark
        self.number = number
        self.notes: dict = manifest["notes"]
        self._folder = store.folder
        self._tables: dict = manifest["tables"]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_hidden_columns(name).drop(
            *self._tables[name].get("hidden", ())
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data directories."""
        return [self._folder.path(folder) for folder in self._tables[name]["folders"]]

    def with_hidden_columns(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"the store at {self._folder.location} has no table {name}")
        return self._read(self._tables[name])

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Return a table's directories, grouped by partition value as a string."""
        folders_by_value = defaultdict(list)
        for folder in self._tables[name]["folders"]:
            folders_by_value[folder.rpartition("=")[2]].append(folder)
        return dict(folders_by_value)

    def read_partitions(
        self, name: str, partition_values: Iterable[object]
    ) -> DataFrame:
        """Read the given partitions without listing the files in any other partition."""
        return self._read(
            {**self._tables[name], "folders": self._folders_of(name, partition_values)}
        )

    def _folders_of(self, name: str, partition_values: Iterable[object]) -> list[str]:
        if not self._tables[name].get("partitioned_by"):
            return self._tables[name]["folders"]
        partitions = self.partitions(name)
        return [
            folder
            for value in partition_values
            for folder in partitions.get(str(value), ())
        ]

    def _read(self, entry: dict) -> DataFrame:
        """Read and memoize a manifest entry. Files are immutable, so one listing is enough."""
        if (cache_key := json.dumps(entry)) not in self._opened:
            self._opened[cache_key] = self._open(entry)
        return self._opened[cache_key]

    def _open(self, entry: dict) -> DataFrame:
        paths = [self._folder.path(folder) for folder in entry["folders"]]
        schema = StructType.fromJson(entry["schema"])
        file_format = entry["format"]
        if not paths:
            return create_empty_df(
                self.spark, {f.name: f.dataType.simpleString() for f in schema}
            )
        # Bucketing is tracked per directory, so an append disables it until the next overwrite.
        if entry.get("buckets") and len(paths) == 1:
            return BucketSpec(**entry["buckets"]).read(self.spark, *paths, schema)
        reader = self.spark.read.options(**_FORMAT_OPTIONS[file_format])
        if not entry.get("partitioned_by"):
            return reader.load(paths, file_format, schema)
        df = reader.load(
            paths, file_format, schema, basePath=paths[0].rsplit("/", 2)[0]
        )
        return df.select(*map(quoted, schema.names))


class Revision(Snapshot):
    """A pending revision of a store, visible only to its writer until it is published."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        layout: Layout = Layout(),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        self._tables[name] = self._write(name, df, file_format, layout)
        return self[name]

    def replace_setting_aside(
        self, name: str, df: DataFrame, rejected_column: str, layout: Layout = Layout()
    ) -> DataFrame:
        """Overwrite the table with the rows where the ``rejected_column`` struct is null.

        Return the non-null structs, expanded into columns. Both sets are written in one pass to
        separate subdirectories. The table is sorted per ``layout``, but not partitioned or bucketed.
        """
        flagged_df = df.withColumn("kept", df[rejected_column].isNull())
        split_layout = replace(layout, bucketed_by=None, partitioned_by="kept")
        entry = self._tables[name] = self._write(
            name, flagged_df, "parquet", split_layout, gather=False
        )
        rejected_df = self.read_partitions(name, ["false"]).select(
            f"{rejected_column}.*"
        )
        self._tables[name] = entry | {
            "schema": df.drop(rejected_column).schema.jsonValue(),
            "folders": self._folders_of(name, ["true"]),
            "partitioned_by": None,
        }
        return rejected_df

    def append(
        self, name: str, df: DataFrame, layout: Layout = Layout(), gather: bool = True
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as read back from storage.

        Schemas are merged: a column missing from either side is read as null.
        """
        if name not in self:
            return self.replace(name, df, layout=layout)
        existing_entry = self._tables[name]
        schema = StructType.fromJson(existing_entry["schema"])
        for field in df.schema:
            if field.name not in schema.names:
                schema.add(field)
            elif (
                field.dataType.simpleString()
                != schema[field.name].dataType.simpleString()
            ):
                raise TypeError(f"{name}.{field.name} is stored with another type")
        append_layout = replace(
            layout,
            bucketed_by=None,
            partitioned_by=existing_entry.get("partitioned_by"),
        )
        new_entry = self._write(
            name, df, existing_entry["format"], append_layout, gather
        )
        folders = existing_entry["folders"] + new_entry["folders"]
        self._tables[name] = {
            **existing_entry,
            "schema": schema.jsonValue(),
            "folders": folders,
        }
        return self._read(new_entry)

    def rewrite(
        self,
        name: str,
        partition_values: Sequence[object],
        transform: Callable[[DataFrame], DataFrame],
        layout: Layout,
        gather: bool = True,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, without reading the others.

        Output rows may belong to any partition. An unpartitioned table is rewritten in full.
        With ``gather=False`` rows are not rebalanced, so ``transform`` must keep them clustered.
        """
        transformed_df = transform(self.read_partitions(name, partition_values))
        entry = self._tables[name]
        if not entry.get("partitioned_by"):
            self.replace(name, transformed_df, layout=layout)
            return
        replaced_folders = set(self._folders_of(name, partition_values))
        self._tables[name] = entry | {
            "folders": [f for f in entry["folders"] if f not in replaced_folders]
        }
        self.append(name, transformed_df, layout, gather)

    def forget(self, *names: str) -> None:
        """Drop tables from this and later revisions, keeping their files for older snapshots."""
        for name in names:
            self._tables.pop(name, None)

    def publish(self) -> None:
        """Commit this revision. Fails if another writer has published since it was opened."""
        manifest = {"tables": self._tables, "notes": self.notes}
        self._folder.create_text(
            _manifest_file(self.number), json.dumps(manifest, indent=1)
        )
        _log.info("published revision %d of %s", self.number, self._folder.location)

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        layout: Layout,
        gather: bool = True,
    ) -> dict:
        """Write ``df`` to a new directory and return its manifest entry.

        ``gather`` rebalances rows by the partition column to produce evenly sized files.
        """
        # Hive-style naming gives the partitions of all revisions one base path that Spark accepts.
        folder = f"{name}/revision={self.number:06d}-{uuid4().hex[:12]}"
        path = self._folder.path(folder)
        partition_column = layout.partitioned_by
        entry = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": [folder],
        }
        entry["hidden"] = list(layout.hidden)
        _log.info("writing %s", folder)
        if bucket_spec := BucketSpec.from_settings(self.spark, layout.bucketed_by):
            bucket_spec.write(df, path, layout.sorted_by)
            return entry | {"buckets": asdict(bucket_spec)}
        if partition_column and gather:
            df = df.hint("rebalance", partition_column)
        if sort_columns := [*filter(None, [partition_column]), *layout.sorted_by]:
            df = df.sortWithinPartitions(*sort_columns)
        options = _FORMAT_OPTIONS[file_format] | _bloom_filter_options(
            layout.looked_up_by
        )
        if file_format == "parquet":
            options["compression"] = self.spark.conf.get(_CODEC_SETTING, "zstd")
        df.write.save(path, file_format, partitionBy=partition_column, **options)
        if not partition_column:
            return entry
        partition_dirs = (
            p
            for p in self._folder.entries(folder)
            if p.startswith(f"{partition_column}=")
        )
        return entry | {
            "partitioned_by": partition_column,
            "folders": [f"{folder}/{p}" for p in partition_dirs],
        }


class Store:
    """A versioned table store at ``location``, or at a new path in the shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location or new_output_path(spark, "store"))

    def exists(self) -> bool:
        """Return whether any revision has been published."""
        return self.folder.holds(_manifest_file(1))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published revision, isolated from later writes."""
        return Snapshot(self, *self._newest_manifest())

    @contextmanager
    def revision(self) -> Iterator[Revision]:
        """Open a revision and publish it atomically if the block exits without an error."""
        number, manifest = self._newest_manifest()
        revision = Revision(self, number + 1, manifest)
        yield revision
        revision.publish()

    def is_complete(self) -> bool:
        """Return whether a full load has been published."""
        return self.folder.holds(COMPLETION_MARKER)

    def mark_complete(self) -> None:
        if not self.is_complete():
            self.folder.create_text(COMPLETION_MARKER, "")

    def _newest_manifest(self) -> tuple[int, dict]:
        """Return the latest revision number and its manifest.

        Manifests are numbered consecutively, so an exponential search avoids a directory listing.
        """
        number, stride = 0, 1
        while stride:
            if self.folder.holds(_manifest_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number == 0:
            return 0, {"tables": {}, "notes": {}}
        return number, json.loads(self.folder.read_text(_manifest_file(number)))


def read_table(
    spark: SparkSession,
    store_path: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table from the store at ``store_path``, optionally selecting only ``columns``."""
    df = Store(spark, store_path).snapshot()[name]
    return df.select(*columns) if columns else df


def write_table(
    df: DataFrame, store_path: str, name: str, mode: str = "append"
) -> None:
    """Append to or overwrite a table in the store at ``store_path``."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    with Store(df.sparkSession, store_path).revision() as revision:
        write = revision.append if mode == "append" else revision.replace
        write(name, df)
