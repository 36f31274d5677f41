"""Exactly-once micro-batch writes to a store, without a full table rewrite per batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arrears.model import ColumnTypes, Layout
from arrears.operators.dedup import keep_last
from arrears.operators.projection import conform_types, create_empty_df
from arrears.operators.skew import skew_aware_join
from arrears.sources.store import Revision, Snapshot, Store

_log = logging.getLogger(__name__)

# Compact a table or bucket once readers would have to merge more than this many directories.
MOST_FOLDERS = 32
# Number of hash partitions in a keyed table. Fixed when the table is first written.
KEY_BUCKETS_CONFIG_KEY = "spark.arrears.stream.buckets"
DEFAULT_KEY_BUCKETS = 16


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, Revision], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run of stream ``name``, then stop.

    Each micro-batch is committed as one store revision that also records the batch ID. Its tables
    are therefore updated atomically, and a batch replayed after a failure is not applied twice.
    """
    batch_id_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.snapshot().notes.get(batch_id_key, -1) >= batch_id:
            _log.info("batch %d of %s was applied before the restart", batch_id, name)
            # The batch must still be fully consumed, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.revision() as revision:
            apply_batch(batch_df, revision)
            revision.notes[batch_id_key] = batch_id

    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.folder.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only changed rows, and readers take the latest version of each key. Rows
    are hash-partitioned on the ``looked_up_by`` column, which must never change for a given key,
    so a batch reads and compacts only the affected buckets.
    """

    name: str
    key: str
    types: ColumnTypes
    looked_up_by: str = "num_cda"

    def read(self, tables: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among`` on ``looked_up_by``.

        ``among`` should already be materialized.
        """
        if self.name not in tables:
            return create_empty_df(tables.spark, self.types)
        if among is None:
            versions_df = tables[self.name]
        else:
            lookup_keys_df = among.select(self.looked_up_by)
            buckets = (
                lookup_keys_df.selectExpr(self._bucket(tables)).distinct().collect()
            )
            pruned_df = tables.read_partitions(
                self.name, [bucket for (bucket,) in buckets]
            )
            versions_df = skew_aware_join(
                pruned_df, lookup_keys_df, self.looked_up_by, "semi", self.key
            )
        if any(len(folders) > 1 for folders in tables.partitions(self.name).values()):
            versions_df = self._newest(versions_df)
        return versions_df.where("NOT _removed").select(*self.types)

    def upsert(
        self, revision: Revision, rows: DataFrame, removed: str = "false"
    ) -> DataFrame:
        """Upsert ``rows``, one per key, and return them as read back from storage.

        Rows matching the SQL predicate ``removed`` delete their key instead.
        """
        num_buckets = int(
            revision.spark.conf.get(KEY_BUCKETS_CONFIG_KEY, str(DEFAULT_KEY_BUCKETS))
        )
        revision.notes.setdefault(f"{self.name}.buckets", num_buckets)
        versions_df = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            ),
            f"{revision.number}L AS _revision",
            f"{removed} AS _removed",
        ).selectExpr("*", self._bucket(revision))
        layout = Layout(sorted_by=(self.looked_up_by,), partitioned_by="bucket")
        written_df = revision.append(self.name, versions_df, layout)
        partitions = revision.partitions(self.name)
        if buckets_to_compact := [
            bucket for bucket in partitions if len(partitions[bucket]) > MOST_FOLDERS
        ]:
            revision.rewrite(self.name, buckets_to_compact, self._newest, layout)
        return written_df.where("NOT _removed").select(*self.types)

    def _bucket(self, tables: Snapshot) -> str:
        num_buckets = tables.notes[f"{self.name}.buckets"]
        return f"int(pmod(xxhash64({self.looked_up_by}), {num_buckets:d})) AS bucket"

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return keep_last(versions_df, [self.key], ["_revision"]).where("NOT _removed")


@dataclass(frozen=True)
class AggregatedTable:
    """A merge-on-read table with one row of mergeable aggregates per key.

    ``merges`` maps each aggregate column to its SQL expression; the other columns form the key.
    Batches append partial aggregates that readers merge, so an upsert need not read the table.
    """

    name: str
    types: ColumnTypes
    merges: Mapping[str, str]

    def read(self, tables: Snapshot) -> DataFrame:
        """Return the current aggregates for each key."""
        if self.name not in tables:
            return create_empty_df(tables.spark, self.types)
        partials_df = tables[self.name]
        return (
            self._merged(partials_df)
            if len(tables.folders(self.name)) > 1
            else partials_df
        )

    def upsert(self, revision: Revision, rows: DataFrame) -> None:
        """Merge ``rows`` into the table. Multiple rows per key are allowed."""
        revision.append(self.name, self._merged(rows))
        if len(revision.folders(self.name)) > MOST_FOLDERS:
            revision.replace(self.name, self.read(revision))

    def _merged(self, rows: DataFrame) -> DataFrame:
        key_columns = [column for column in self.types if column not in self.merges]
        agg_exprs = (
            expr(f"{agg_sql} AS {column}") for column, agg_sql in self.merges.items()
        )
        return conform_types(rows.groupBy(*key_columns).agg(*agg_exprs), self.types)
