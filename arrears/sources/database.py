"""Read and write relational tables over JDBC. The driver JAR must be on Spark's classpath."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from arrears.model import ALL_TABLES, Table, max_text_length
from arrears.operators.projection import conform_types
from arrears.sources.inputs import LazyTables, Tables
from arrears.sources.scratch import is_local_mode, new_scratch_path

SETTING_PREFIX = "spark.arrears.jdbc."
VARIABLE_PREFIX = "ARREARS_JDBC_"

# The embedded database is discarded when the application exits, so commits can skip disk syncs.
_EMBEDDED_DERBY_PROPERTIES = {
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
}


@dataclass(frozen=True)
class _Dialect:
    """Database-specific settings needed to preserve values exactly."""

    timestamp: str = "TIMESTAMP"
    exact_collation: str | None = None
    # String comparisons ignore trailing spaces, regardless of collation.
    pads_text: bool = False
    # Spark sends null strings as CLOBs, which the database rejects. Omitting the column works.
    refuses_null_text: bool = False
    rename: str = "ALTER TABLE {} RENAME TO {}"


_DIALECTS = {
    "derby": _Dialect(
        pads_text=True, refuses_null_text=True, rename="RENAME TABLE {} TO {}"
    ),
    "mysql": _Dialect("DATETIME(6)", exact_collation="utf8mb4_0900_bin"),
    "mariadb": _Dialect("DATETIME(6)", exact_collation="utf8mb4_nopad_bin"),
}


def get_partition_column(table: Table) -> str:
    """Return the numeric column used to range-partition parallel JDBC reads of a table."""
    return table.key or table.columns[0]


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed by at most ``connections`` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Load ``url``, ``user``, ``password`` and ``connections`` from configuration.

        Each comes from the session's ``spark.arrears.jdbc.NAME``, falling back to the environment
        variable ``ARREARS_JDBC_NAME``. A local session without a URL uses a temporary embedded
        database that is visible only to its own process.
        """

        def get_setting(name: str) -> str | None:
            session_value = spark.conf.get(SETTING_PREFIX + name, None)
            return session_value or os.environ.get(VARIABLE_PREFIX + name.upper())

        credentials = {
            name: value for name in ("user", "password") if (value := get_setting(name))
        }
        connections = int(get_setting("connections") or cls.connections)
        return cls(
            spark,
            url or get_setting("url") or create_embedded_database_url(spark),
            credentials,
            connections,
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements that return no rows."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def drop(self, table: Table) -> None:
        """Drop a table if it exists."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            matches = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            if matches.next():
                connection.createStatement().execute(f"DROP TABLE {table.name}")

    def rename(self, table: Table, new_name: str) -> None:
        self.execute(self._dialect.rename.format(table.name, new_name))

    def create(self, table: Table) -> None:
        """Create a table with its declared column types but no key constraints."""
        column_defs = [
            f"{name} {self._column_type(data_type)}"
            + ("" if name in table.optional else " NOT NULL")
            for name, data_type in table.types.items()
        ]
        column_defs += [
            f"{length_column} INT GENERATED ALWAYS AS (length({text_column}))"
            for key in table.unique
            for text_column, length_column in self._length_columns(table, key).items()
        ]
        self.execute(f"CREATE TABLE {table.name} ({', '.join(column_defs)})")

    def add_keys(self, table: Table) -> None:
        """Add key constraints. Adding them after loading the data is several times faster."""
        constraints = [
            *([f"PRIMARY KEY ({table.key})"] if table.key else []),
            *(
                f"UNIQUE ({', '.join([*key, *self._length_columns(table, key).values()])})"
                for key in table.unique
            ),
            *(
                f"FOREIGN KEY ({column}) REFERENCES {parent.name} ({parent.key})"
                for column, parent in table.references.items()
            ),
        ]
        self.execute(
            *(
                f"ALTER TABLE {table.name} ADD {constraint}"
                for constraint in constraints
            )
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows from the executors, matching columns by name."""
        parts = [df]
        if self._dialect.refuses_null_text:
            for name in (
                name for name in table.optional if max_text_length(table.types[name])
            ):
                non_null = [part.where(f"{name} IS NOT NULL") for part in parts]
                parts = non_null + [
                    part.where(f"{name} IS NULL").drop(name) for part in parts
                ]
        for part in parts:
            writer = part.write.options(
                numPartitions=self.connections, batchsize=10_000
            )
            writer.jdbc(self.url, table.name, "append", dict(self.properties))

    def tables(self) -> Tables:
        """Return this database's warehouse tables, each read in equal-width key ranges."""
        by_name = {table.name: table for table in ALL_TABLES}
        return LazyTables(
            by_name,
            lambda name: self.read(by_name[name], self._even_cuts(by_name[name])),
        )

    def read(self, table: Table, partition_bounds: Sequence[int] = ()) -> DataFrame:
        """Read a table with one partition per key range, split at ``partition_bounds``."""
        column = get_partition_column(table)
        bounds = sorted(set(partition_bounds))
        lower = ["1 = 1", *(f"{column} >= {bound:d}" for bound in bounds)]
        upper = [*(f"{column} < {bound:d}" for bound in bounds), "1 = 1"]
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=[f"{low} AND {high}" for low, high in zip(lower, upper)],
            properties={
                **self.properties,
                "preferTimestampNTZ": "true",
                "fetchsize": "10000",
            },
        )
        return conform_types(
            df.toDF(*(name.lower() for name in df.columns)), table.types
        )

    def _even_cuts(self, table: Table) -> list[int]:
        column = get_partition_column(table)
        with self._connection() as connection:
            bounds = connection.createStatement().executeQuery(
                f"SELECT min({column}), max({column}) FROM {table.name}"
            )
            bounds.next()
            min_key = bounds.getLong(1)
            key_range = bounds.getLong(2) - bounds.getLong(1)
        return [
            min_key + key_range * i // self.connections
            for i in range(1, self.connections)
        ]

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _Dialect())

    def _length_columns(self, table: Table, key: Sequence[str]) -> dict[str, str]:
        """Map a unique key's text columns to length columns if trailing spaces are ignored."""
        text_columns = (name for name in key if max_text_length(table.types[name]))
        return (
            {name: f"{name}_length" for name in text_columns}
            if self._dialect.pads_text
            else {}
        )

    def _column_type(self, data_type: str) -> str:
        if max_text_length(data_type) and self._dialect.exact_collation:
            return f"{data_type.upper()} COLLATE {self._dialect.exact_collation}"
        if data_type == "timestamp_ntz":
            return self._dialect.timestamp
        return "DOUBLE PRECISION" if data_type == "double" else data_type.upper()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database that is discarded on application exit."""
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    db_path = urlparse(new_scratch_path(spark)).path
    for name, value in {
        **_EMBEDDED_DERBY_PROPERTIES,
        "derby.stream.error.file": f"{db_path}.log",
    }.items():
        spark._jvm.java.lang.System.setProperty(name, value)
    return f"jdbc:derby:{db_path};create=true"
