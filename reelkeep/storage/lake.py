"""Data lake folder layout shared by a job's zones, tables and reports."""

import uuid
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelkeep.storage.files import qualify
from reelkeep.storage.raw_zone import RawZone
from reelkeep.storage.scratch import get_checkpoint_folder
from reelkeep.storage.snapshots import PartitionedStore, SnapshotStore
from reelkeep.storage.warehouse import WarehouseTable


class Lake:
    """Root folder containing the unpacked, raw and processed zones and warehouse table files."""

    def __init__(self, spark: SparkSession, root: str, table_name: str) -> None:
        self.spark = spark
        self.root = qualify(spark, root)
        self.table_name = table_name
        self.unpacked = RawZone(spark, self.path("unpacked"))
        self.raw = RawZone(spark, self.path("raw"))
        self.processed = self.store("processed")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty lake in the shared checkpoint folder, with a unique table name."""
        run_id = f"{label}_{uuid.uuid4().hex[:16]}"
        return cls(spark, f"{get_checkpoint_folder(spark)}/{run_id}", table_name=run_id)

    def path(self, name: str) -> str:
        """Return the path of a folder under the lake root."""
        return f"{self.root}/{name}"

    def store(self, name: str) -> SnapshotStore:
        """Return the snapshot store in the named folder."""
        return SnapshotStore(self.spark, self.path(name))

    def partitioned_store(self, name: str, partition_by: str) -> PartitionedStore:
        """Return the snapshot store in the named folder, partitioned by the given column."""
        return PartitionedStore(self.spark, self.path(name), partition_by)

    def warehouse(self, schema: StructType) -> WarehouseTable:
        """Return the lake's catalog table, which is created on first load."""
        return WarehouseTable(self.table_name, schema, self.store("warehouse"))
