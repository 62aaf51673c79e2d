"""JDBC access to the feature table in a relational database."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from candlemill.runtime import is_local, create_local_dataframe
from candlemill.schemas import FEATURES, MARKS

TABLE_NAME = "stocks_features"
INSERT_BATCH_ROWS = 1000


def create_in_memory_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, for testing loads without a server."""
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an in-process database; supply a JDBC URL"
        )
    # Derby would otherwise leave a log file in the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", null_stream_method
    )
    return f"jdbc:derby:memory:candlemill_{uuid4().hex};create=true"


@dataclass(frozen=True)
class DatabaseTable:
    """A feature table at a JDBC ``url``, with ``properties`` such as user, password and driver.

    Spark commits each task's inserts separately and repeats them after executor loss. Tasks
    therefore write to a staging table, and a single statement then inserts the rows with new keys
    into the target. This makes a load atomic and safe to retry at any point. A unique index
    prevents duplicates even if two attempts run concurrently, in which case one of them may fail.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    name: str = TABLE_NAME
    max_connections: int = 8
    ticker_type: str = "VARCHAR(1024)"
    schema: ClassVar[StructType] = FEATURES

    def exists(self) -> bool:
        """Return whether the table is in the catalog. Raises if the database is unreachable."""
        return "" in self._name_suffixes()

    def latest_date(self) -> date | None:
        """Query the database for the high-water mark; None if the table is missing or empty."""
        return self._date_range()[1]

    def ticker_marks(self) -> DataFrame:
        """Return each ticker's high-water mark as ``mark``, aggregated in the database."""
        if not self.exists():
            return create_local_dataframe(self.spark, [], MARKS)
        query = f"""
            SELECT "ticker", MAX("date") AS "mark" FROM {self.name}
            GROUP BY "ticker", LENGTH("ticker")
        """
        return self._reader().load(query=query, fetchsize=10_000)

    def read(self) -> DataFrame:
        """Read all rows over parallel JDBC connections, partitioned by date range."""
        min_date, max_date = self._date_range()
        if max_date is None:
            return create_local_dataframe(self.spark, [], FEATURES)
        df = self._reader().load(
            dbtable=self.name,
            partitionColumn="date",
            lowerBound=str(min_date),
            upperBound=str(max_date),
            numPartitions=max(1, min(self.max_connections, (max_date - min_date).days)),
            fetchsize=10_000,
        )
        return df.select(*FEATURES.names)

    def append(self, features: DataFrame) -> None:
        self.append_new(features)

    def append_new(self, features: DataFrame) -> int:
        """Insert the rows with new (ticker, date) keys and return the inserted row count.

        First recovers from any interrupted load by creating the unique index if it is missing and
        dropping orphaned staging tables.
        """
        suffixes = self._name_suffixes()
        if "" not in suffixes:
            self._create(self.name)
        self._ensure_key()
        for suffix in suffixes:
            if re.fullmatch("(?i)_in_[0-9a-f]{12}", suffix):
                self._execute(f"DROP TABLE {self.name}{suffix}")
        staging_table = f"{self.name}_in_{uuid4().hex[:12]}"
        self._create(staging_table)
        try:
            self._write(features.select(*FEATURES.names), staging_table, "append")
            return self._execute(self._move_new_rows(staging_table))
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _name_suffixes(self) -> list[str]:
        """Return the suffix of each table name that starts with this table's name."""
        with self._catalog() as (metadata, db_schema, table):
            names = _read_string_column(
                metadata.getTables(None, db_schema, f"{table}%", None), "TABLE_NAME"
            )
        return [name.removeprefix(table) for name in names if name.startswith(table)]

    def _ensure_key(self) -> None:
        with self._catalog() as (metadata, db_schema, table):
            unique_indexes = _read_string_column(
                metadata.getIndexInfo(None, db_schema, table, True, True), "INDEX_NAME"
            )
            columns = _read_string_column(
                metadata.getColumns(None, db_schema, table, "ticker%"), "COLUMN_NAME"
            )
        index_name = f"{table}_unique_key"
        key_columns = '"date", "ticker"'
        if index_name.lower() in map(str.lower, unique_indexes):
            return
        if self._ignores_trailing_spaces():
            key_columns += ', "ticker_length"'
            if "ticker_length" not in columns:
                column_ddl = (
                    '"ticker_length" INT GENERATED ALWAYS AS (LENGTH("ticker"))'
                )
                self._execute(f"ALTER TABLE {self.name} ADD COLUMN {column_ddl}")
        self._execute(
            f"CREATE UNIQUE INDEX {index_name} ON {self.name} ({key_columns})"
        )

    def _ignores_trailing_spaces(self) -> bool:
        single_row_subquery = (
            f"(SELECT COUNT(*) AS n FROM {self.name} WHERE 1 = 0) one_row"
        )
        with self._connect() as connection:
            statement = connection.createStatement()
            return statement.executeQuery(
                f"SELECT n FROM {single_row_subquery} WHERE 'a' = 'a '"
            ).next()

    def _move_new_rows(self, staging_table: str) -> str:
        # Also compare lengths, because some databases ignore trailing spaces in string comparisons.
        columns = ", ".join(f'"{name}"' for name in FEATURES.names)
        return f"""
            INSERT INTO {self.name} ({columns})
            SELECT {columns}
            FROM (SELECT DISTINCT {columns}, LENGTH("ticker") AS ticker_length FROM {staging_table}) arrived
            WHERE NOT EXISTS (
                SELECT 1 FROM {self.name} held
                WHERE held."date" = arrived."date"
                  AND held."ticker" = arrived."ticker"
                  AND LENGTH(held."ticker") = arrived.ticker_length
            )
        """

    def _date_range(self) -> tuple[date | None, date | None]:
        if not self.exists():
            return None, None
        query = f'SELECT MIN("date") AS first_date, MAX("date") AS last_date FROM {self.name}'
        return tuple(self._reader().load(query=query).first())

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _create(self, table: str) -> None:
        self._write(
            create_local_dataframe(self.spark, [], FEATURES), table, "errorifexists"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.options(
            batchsize=INSERT_BATCH_ROWS,
            numPartitions=self.max_connections,
            createTableColumnTypes=f"ticker {self.ticker_type}",
        ).jdbc(self.url, table, mode, dict(self.properties))

    def _execute(self, statement: str) -> int:
        with self._connect() as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    @contextmanager
    def _catalog(self) -> Iterator[tuple[JavaObject, str, str]]:
        """Yield the JDBC metadata and the schema and table names in the database's stored case."""
        with self._connect() as connection:
            metadata, name = connection.getMetaData(), self.name
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            db_schema, _, table = name.rpartition(".")
            yield metadata, db_schema or connection.getSchema(), table

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        if driver := self.properties.get("driver"):
            # JARs passed with --jars or --packages are visible only to Spark's class loader.
            datasources = self.spark._jvm.org.apache.spark.sql.execution.datasources
            datasources.jdbc.DriverRegistry.register(driver)
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _read_string_column(result_set: JavaObject, column: str) -> list[str]:
    return list(
        filter(
            None, (result_set.getString(column) for _ in iter(result_set.next, False))
        )
    )
