"""Read and write a deployment's serving tables by name."""

from pyspark.sql import Column, DataFrame, SparkSession

from cinetally.config import Settings
from cinetally.serving.tables import BATCH_TABLES, STREAM_TABLES, TABLES, ServingTable
from cinetally.serving.update_log import UpdateLog
from cinetally.serving.versions import VersionedTable
from cinetally.sources.files import Folder


class ServingStore:
    """Stores batch tables as versioned Parquet folders and streaming tables as update logs, sorted by key.

    If a database is configured, every write is replicated to it, and a database error fails the write.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    def create(self) -> None:
        """Create the namespace and the eight tables, also in the database if any. Stored rows stay as they are."""
        location = _quoted(self.settings.folder("tables"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.settings.namespace} LOCATION {location}"
        )
        for table in BATCH_TABLES:
            self._publish_version(table)
        for table in STREAM_TABLES:
            self._publish_log(table)
        if self.settings.database:
            for table in TABLES.values():
                self.settings.database.create(self.spark, table)

    def qualified(self, name: str) -> str:
        """Return the qualified catalog name registered by `create`. Writers point the entry at committed data."""
        return f"{self.settings.namespace}.{name}"

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if nothing has been written yet."""
        table = TABLES[name]
        return (
            self.log(table) if table.window_minutes else self._versions(table)
        ).read()

    def sql(self, query: str) -> DataFrame:
        """Run a query that uses unqualified table names. Temporary views are used, so `create` is not required."""
        session = self.spark.newSession()
        for option, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(option):
                session.conf.set(option, value)
        for name in TABLES:
            if name in query.lower():
                ServingStore(session, self.settings).read(name).createTempView(name)
        return session.sql(query)

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        """Overwrite a batch table. Readers see the previous version until the new one is committed."""
        stored_df = self._versions(table).replace(df.sortWithinPartitions(table.key))
        if self._is_in_catalog(table):
            self._publish_version(table)
        if self.settings.database:
            self.settings.database.replace(table, stored_df)

    def add(
        self, table: ServingTable, df: DataFrame, batch_id: int, scan_filter: Column
    ) -> None:
        """Merge a batch's partial aggregates, one row per window and key, into a streaming table.

        Only existing rows that match `scan_filter` are read.
        """
        log = self.log(table)
        if log.has_batches(before=batch_id):
            existing_df = log.read_touched(
                df.select(*table.row_key),
                batch_id,
                scan_filter,
                distinct_rows=df.count(),
            )
            df = (
                df.unionByName(existing_df)
                .groupBy(*table.window_columns, table.key)
                .agg(*table.merged_measures())
            )
        self.update(table, df, batch_id)

    def update(self, table: ServingTable, df: DataFrame, batch_id: int) -> None:
        """Upsert window aggregates into a streaming table. Replaying a batch is idempotent."""
        stored_df = self.log(table).write(df, batch_id)
        if self._is_in_catalog(table):
            self._publish_log(table)
        if self.settings.database:
            self.settings.database.update(table, stored_df)

    def compact(self) -> None:
        """Compact each streaming table to one row per window and key."""
        for table in STREAM_TABLES:
            self.log(table).compact()
            if self._is_in_catalog(table):
                self._publish_log(table)

    def superseded(self) -> list[Folder]:
        """Return the folders that readers no longer need. Those from earlier runs must be deleted by their owner."""
        tables = [*map(self._versions, BATCH_TABLES), *map(self.log, STREAM_TABLES)]
        return [folder for table in tables for folder in table.superseded()]

    def log(self, table: ServingTable) -> UpdateLog:
        return UpdateLog(
            self.spark,
            self.settings.table_folder(table.name),
            table.schema,
            table.row_key,
        )

    def _versions(self, table: ServingTable) -> VersionedTable:
        return VersionedTable(
            self.spark, self.settings.table_folder(table.name), table.schema
        )

    def _is_in_catalog(self, table: ServingTable) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table.name))

    def _publish_version(self, table: ServingTable) -> None:
        versioned_table = self._versions(table)
        folder = versioned_table.current() or versioned_table.folder.child("empty")
        folder.create()
        if self._is_in_catalog(table):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table.name)} SET LOCATION {_quoted(folder.qualified_uri())}"
            )
        else:
            self.spark.catalog.createTable(
                self.qualified(table.name),
                folder.qualified_uri(),
                "parquet",
                table.schema,
            )

    def _publish_log(self, table: ServingTable) -> None:
        """Register a view of the latest row per window and key, over the same committed folders as `read`."""
        log = self.log(table)
        if folder_names := log.current_names():
            keys = ", ".join([*table.window_columns, table.key])
            latest_measures = ", ".join(
                f"max_by({column}, batch_id) AS {column}" for column in table.measures
            )
            path_glob = f"{log.folder.qualified_uri().replace('`', '``')}/{{{','.join(folder_names)}}}"
            query = f"SELECT {keys}, {latest_measures} FROM parquet.`{path_glob}` GROUP BY {keys}"
        else:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in table.schema
            )
            query = f"SELECT {', '.join(null_columns)} LIMIT 0"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(table.name)} AS {query}"
        )


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
