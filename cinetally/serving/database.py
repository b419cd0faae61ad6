"""Replicate serving tables to an external SQL database over JDBC.

Spark commits JDBC writes per task, so a failure leaves a partial write and a retried task can insert
duplicates. Rows are therefore written to a staging table first, then copied to the target table inside
the database, in a single transaction where supported. The target table is never dropped, which
preserves its keys, indexes and grants.

Databases differ in string collation and cannot index strings of arbitrary length. Tables with a string key
are therefore keyed by an additional column, `key_digest`, which holds the SHA-256 hash of that key.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, reflect, sha2
from pyspark.sql.types import IntegerType, StringType

from cinetally.serving.tables import TABLES, ServingTable
from cinetally.sources.files import empty_dataframe
from cinetally.workspace import is_single_process

SESSION_PREFIX = "spark.cinetally.database."

_DIGEST_COLUMN = "key_digest"
_COPY_ID_COLUMN = "copy_id"


@dataclass(frozen=True)
class Database:
    """JDBC client for a database managed by the caller.

    Two settings handle engine-specific behavior:

    - `table_options` is appended to CREATE TABLE, with `{key}` as a placeholder for the table's key columns.
      If unset, new tables get an index on those columns.
    - `replaces_by_key` indicates that the table engine keeps only the latest row per key, as some column
      stores do, so updated windows can simply be appended.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8
    rows_per_insert: int = 10_000
    table_options: str = ""
    replaces_by_key: bool = False

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Build a client from the session's `spark.cinetally.database.*` settings.

        If no URL is set, a single-process session falls back to a new in-memory Derby database for experimentation.
        """
        setting_names = ("url", "user", "password", "jdbc_class")
        settings = {
            name: spark.conf.get(SESSION_PREFIX + name, None) for name in setting_names
        }
        if settings["url"]:
            return cls(**settings)
        if not is_single_process(spark):
            raise ValueError(
                f"set {SESSION_PREFIX}url to a database that every executor can reach"
            )
        return cls(f"jdbc:derby:memory:cinetally{uuid.uuid4().hex};create=true")

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC data source."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in options.items() if value is not None}

    def create(self, spark: SparkSession, table: ServingTable) -> None:
        """Create the table if it does not exist, indexing its key unless `table_options` is set."""
        if self._has_table(spark, table.name):
            return
        self._save(
            table, empty_dataframe(spark, table.schema), table.name, mode="error"
        )
        if not self.table_options:
            self.execute(spark, self._index(spark, table, table.name))

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        spark = df.sparkSession
        with self._staged(table, df) as staging:
            self.execute(
                spark,
                f"DELETE FROM {table.name} WHERE 1 = 1",
                self._insert(spark, table, staging),
            )

    def update(self, table: ServingTable, df: DataFrame) -> None:
        """Upsert rows by window and key, so that sums over the table do not double-count a window."""
        if self.replaces_by_key:
            self._save(table, df, table.name, mode="append")
            return
        spark = df.sparkSession
        window, key = (
            f"{table.name}.{self._quoted(spark, column)}"
            for column in _key_columns(table)
        )
        with self._staged(table, df) as staging:
            staged_window, staged_key = (
                f"{staging}.{self._quoted(spark, column)}"
                for column in _key_columns(table)
            )
            # Handle null keys in a separate statement so that the main one remains an equi-join.
            delete_statements = [
                f"DELETE FROM {table.name} WHERE {window} >= (SELECT MIN({staged_window}) FROM {staging}) "
                f"AND EXISTS (SELECT 1 FROM {staging} WHERE {staged_window} = {window} AND {key_condition})"
                for key_condition in (
                    f"{staged_key} = {key}",
                    f"{staged_key} IS NULL AND {key} IS NULL",
                )
            ]
            self.execute(spark, *delete_statements, self._insert(spark, table, staging))

    def read(self, spark: SparkSession, table: ServingTable) -> DataFrame:
        """Read the table. Tables with an integer key are read in parallel, partitioned by key range."""
        options = {
            **self.options(),
            "dbtable": table.name,
            "fetchsize": self.rows_per_insert,
        }
        if table.key_type == IntegerType():
            key = self._quoted(spark, table.key)
            query = f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table.name}"
            min_key, max_key = (
                spark.read.format("jdbc").load(**self.options(), query=query).first()
            )
            if min_key is not None:
                options.update(
                    partitionColumn=table.key,
                    lowerBound=min_key,
                    upperBound=max_key,
                    numPartitions=self.connections,
                )
        return spark.read.format("jdbc").load(**options).select(*table.schema.names)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements, in a single transaction if the database supports transactions."""
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(
                self.url, self.user, self.password
            )
        ) as conn:
            supports_transactions = conn.getMetaData().supportsTransactions()
            conn.setAutoCommit(not supports_transactions)
            try:
                with closing(conn.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                if supports_transactions:
                    conn.commit()
            except BaseException:
                if supports_transactions:
                    conn.rollback()
                raise

    def _has_table(self, spark: SparkSession, table_name: str) -> bool:
        """Return whether the table exists. Connection errors return False and surface when creating the table."""
        try:
            spark.read.format("jdbc").load(**self.options(), dbtable=table_name)
        except Py4JJavaError:
            return False
        return True

    def _index(self, spark: SparkSession, table: ServingTable, table_name: str) -> str:
        return f"CREATE INDEX {table_name}_key ON {table_name} ({self._quoted(spark, *_key_columns(table))})"

    def _insert(self, spark: SparkSession, table: ServingTable, staging: str) -> str:
        """Build a deduplicating INSERT from staging. Input keys are unique, so duplicates come from task retries."""
        if table.key_type != StringType():
            cols = self._quoted(spark, *table.schema.names)
            return f"INSERT INTO {table.name} ({cols}) SELECT DISTINCT {cols} FROM {staging}"
        cols = self._quoted(spark, *table.schema.names, _DIGEST_COLUMN)
        copy_id = self._quoted(spark, _COPY_ID_COLUMN)
        keys = (self._quoted(spark, column) for column in _key_columns(table))
        key_condition = " AND ".join(f"twin.{key} = {staging}.{key}" for key in keys)
        duplicate_query = f"SELECT 1 FROM {staging} twin WHERE {key_condition} AND twin.{copy_id} < {staging}.{copy_id}"
        return f"INSERT INTO {table.name} ({cols}) SELECT {cols} FROM {staging} WHERE NOT EXISTS ({duplicate_query})"

    @contextmanager
    def _staged(self, table: ServingTable, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table, yield the table's name, and drop it on exit."""
        spark = df.sparkSession
        self.create(spark, table)
        staging = f"{table.name}_{uuid.uuid4().hex[:8]}"
        df = df.repartition(self.connections, *table.row_key)
        if table.key_type == StringType():
            # Unlike Spark's built-in random functions, randomUUID produces different values when a task is retried.
            df = df.withColumn(
                _COPY_ID_COLUMN, reflect(lit("java.util.UUID"), lit("randomUUID"))
            )
        try:
            self._save(table, df, staging, mode="error")
            if table.window_minutes and not self.table_options:
                self.execute(spark, self._index(spark, table, staging))
            yield staging
        finally:
            # The table may not exist if the write failed early; do not mask the original error.
            with suppress(Py4JJavaError):
                self.execute(spark, f"DROP TABLE {staging}")

    def _save(
        self, table: ServingTable, df: DataFrame, table_name: str, mode: str
    ) -> None:
        if table.key_type == StringType():
            df = df.withColumn(
                _DIGEST_COLUMN, coalesce(sha2(table.key, 256), lit("null"))
            )
        column_types = ", ".join(
            f"{column} VARCHAR(64)"
            for column in (_DIGEST_COLUMN, _COPY_ID_COLUMN)
            if column in df.columns
        )
        key = self._quoted(df.sparkSession, *_key_columns(table))
        df.write.format("jdbc").mode(mode).save(
            **self.options(),
            **({"createTableColumnTypes": column_types} if column_types else {}),
            dbtable=table_name,
            numPartitions=self.connections,
            batchsize=self.rows_per_insert,
            createTableOptions=self.table_options.replace("{key}", key),
        )

    def _quoted(self, spark: SparkSession, *columns: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ", ".join(dialect.quoteIdentifier(column) for column in columns)


@dataclass(frozen=True)
class DatabaseTables:
    """Reads serving tables from a database by name, with the same `read` interface as `ServingStore`."""

    spark: SparkSession
    database: Database

    def read(self, name: str) -> DataFrame:
        return self.database.read(self.spark, TABLES[name])


def _key_columns(table: ServingTable) -> list[str]:
    return [
        *table.row_key[:-1],
        _DIGEST_COLUMN if table.key_type == StringType() else table.key,
    ]
