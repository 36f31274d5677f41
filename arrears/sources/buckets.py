"""Bucketed Parquet directories that can be joined on the bucket column without a shuffle.

Spark stores bucketing metadata only in its catalog. Each read or write therefore registers a
uniquely named external table and drops it immediately, which leaves the data files intact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKETS_SETTING = "spark.arrears.buckets"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"arrears_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketSpec:
    """Specification for hash-partitioning rows by ``column`` into ``count`` bucket files."""

    column: str
    count: int

    @classmethod
    def from_settings(
        cls, spark: SparkSession, column: str | None
    ) -> BucketSpec | None:
        """Build a spec from the session config, or return None without a bucket count or column.

        The bucket count has no default because it depends on the size of the debt register.
        """
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, "0")) if column else 0
        return cls(column, num_buckets) if num_buckets else None

    def write(self, df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
        """Write one sorted file per bucket to a new directory."""
        writer = df.repartition(self.count, self.column).write.bucketBy(
            self.count, self.column
        )
        with _temporary_table(df.sparkSession) as name:
            writer.sortBy(*(sort_columns or [self.column])).saveAsTable(
                name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory created by ``write``."""
        with _temporary_table(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({self.column}) INTO {self.count:d} BUCKETS LOCATION :path""",
                args={"path": path},
            )
            return spark.table(name)
