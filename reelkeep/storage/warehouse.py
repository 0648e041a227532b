"""Catalog tables with schema enforcement and atomic full overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkeep.operators.conform import SchemaMismatchError, conform_to_schema
from reelkeep.storage.snapshots import SnapshotStore, Tags, Version


class WarehouseTable:
    """An external Parquet table that any SQL client of the catalog can query by name.

    A load writes a new folder and then updates the table location. Readers therefore see either the
    old or the new data, a failed load changes nothing, and the input may be derived from the table.
    """

    def __init__(self, name: str, schema: StructType, store: SnapshotStore) -> None:
        self.name = name
        self.schema = schema
        self.store = store

    @property
    def spark(self) -> SparkSession:
        """The Spark session whose catalog contains the table."""
        return self.store.spark

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later loads do not affect the result."""
        return self.spark.table(self.name)

    def load(self, df: DataFrame, tags: Tags | None = None) -> Version:
        """Overwrite the table with ``df``, creating the table on first load."""
        self._check_catalog_schema()
        # Commit to the store first so the table never points at files the store would expire.
        return self.serve(self.store.publish(conform_to_schema(df, self.schema), tags))

    def roll_back(self, version_no: int) -> Version:
        """Roll back the table to an earlier retained version."""
        return self.serve(self.store.restore(version_no))

    def serve(self, version: Version) -> Version:
        """Set the table location to a version in its store. This operation is idempotent."""
        location = self.store.locate(version.folders[0])
        if self.exists():
            escaped = location.replace("\\", "\\\\").replace("'", "\\'")
            statement = f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped}'"
            self.spark.sql(statement, args={"name": self.name})
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.catalog.createTable(self.name, location, "parquet", self.schema)
        return version

    def _check_catalog_schema(self) -> None:
        if not self.exists():
            return
        actual = {(field.name, field.dataType) for field in self.read().schema}
        expected = {(field.name, field.dataType) for field in self.schema}
        if actual != expected:
            raise SchemaMismatchError(sorted({name for name, _ in actual ^ expected}))
