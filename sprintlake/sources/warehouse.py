"""The stored warehouse: Parquet tables partitioned by load and run.

Every run writes partitions of its own, ``load_id`` and then ``run_id``, so
it never overwrites rows that another run committed. The load manifest,
written last, records which runs committed a load; readers keep the rows of
the newest of them. Until a reload has committed, readers see the load as it
was. Readers pass the table's schema, so an empty or partial table still
reads with its declared columns.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    names = set(schema.fieldNames())
    return T.StructType([*schema.fields, *[f for f in fields if f.name not in names]])


RUN_FIELD = T.StructField("run_id", T.StringType())
LOAD_FIELD = T.StructField("load_id", T.IntegerType())


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Ids of later runs are greater.
        self.run_id = run_id or f"{time.time_ns():020d}-{uuid.uuid4().hex}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_loads(self, df: DataFrame, table: str, partition: str = "load_id") -> None:
        """Write this run's rows of the loads present in ``df``; rows of other runs stay."""
        (df.withColumn("run_id", F.lit(self.run_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition, "run_id").parquet(self.path(table)))

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace a whole (small, unpartitioned) table."""
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, table: str, schema) -> DataFrame:
        """Every stored row (all runs); use for tables without run stamps."""
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read_run(self, table: str, schema: T.StructType, partition: T.StructField = LOAD_FIELD) -> DataFrame:
        """The rows this store's run wrote, with ``schema``'s columns."""
        stored = self.spark.read.schema(_with(schema, partition, RUN_FIELD)).parquet(self.path(table))
        return stored.where(F.col("run_id") == self.run_id).select(*schema.fieldNames())

    def read_committed(self, table: str, schema: T.StructType, committed: DataFrame) -> DataFrame:
        """Rows of committed runs: ``committed`` is ``(load_id, run_id)``, one row per finished load."""
        stored = self.spark.read.schema(_with(schema, LOAD_FIELD, RUN_FIELD)).parquet(self.path(table))
        return (stored.join(F.broadcast(committed), ["load_id", "run_id"], "left_semi")
                .select(*_with(schema, LOAD_FIELD).fieldNames()))

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(conf).exists(p)
