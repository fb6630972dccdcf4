"""The dashboard's relational database, reached over JDBC.

Writes are batched and the number of parallel connections is capped, so a
large cluster cannot overwhelm the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str],
               batch_size: int = 10000, max_connections: int = 8) -> None:
    """Write a frame to a JDBC table; ``mode`` is ``append`` or ``overwrite`` (truncating)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("numPartitions", max_connections)
     .option("truncate", "true").options(**properties).mode(mode).save())


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a JDBC table, split over ``partitions`` range queries when a numeric column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    return reader.load()


#: Which loads of which table the database holds, and the ending of tables that rows arrive in.
PUBLISHED, ARRIVING = "published_loads", "_arriving"


class Database:
    """A database that a warehouse is published to.

    Rows are appended by way of a table of their own: Spark fills it over many
    connections, then the database takes them over and notes the loads in one
    transaction. If the writing stops part-way, the table itself is as before.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark, self.url, self.properties = spark, url, properties or {}

    def loads(self, table: str) -> list[int]:
        """The loads of a table that were taken over whole: one id per load."""
        if self.columns(PUBLISHED) is None:
            return []
        held = read_jdbc(self.spark, self.url, PUBLISHED, self.properties).where(F.col("table_name") == table)
        return [r.load_id for r in held.select("load_id").distinct().collect()]

    def columns(self, table: str) -> T.StructType | None:
        """A table's columns, or None if there is no such table."""
        return read_jdbc(self.spark, self.url, table, self.properties).schema if self._exists(table) else None

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if driver := self.properties.get("driver"):
            jvm.java.lang.Class.forName(driver, True, jvm.java.lang.Thread.currentThread().getContextClassLoader())
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _exists(self, table: str) -> bool:
        connection = self._connection()
        try:
            found = connection.getMetaData().getTables(None, None, None, None)
            while found.next():
                if found.getString("TABLE_NAME").lower() == table.lower():
                    return True
            return False
        finally:
            connection.close()

    def append(self, rows: DataFrame, table: str, loads: list[int]) -> None:
        """Append the rows of some loads, all or none."""
        for name, columns in ((table, rows), (PUBLISHED, self.spark.createDataFrame([], "table_name STRING, load_id INT"))):
            if not self._exists(name):
                write_jdbc(columns.limit(0), self.url, name, "append", self.properties)
        write_jdbc(rows, self.url, table + ARRIVING, "overwrite", self.properties)
        names = ", ".join(rows.columns)
        connection = self._connection()
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            statement.executeUpdate(f"INSERT INTO {table} ({names}) SELECT {names} FROM {table}{ARRIVING}")
            for load in loads:
                statement.executeUpdate(f"INSERT INTO {PUBLISHED} (table_name, load_id) VALUES ('{table}', {int(load)})")
            connection.commit()
        finally:
            # Without a commit, closing leaves nothing behind.
            connection.close()

    def replace(self, rows: DataFrame, table: str) -> None:
        """Truncate the table, keeping its definition and constraints, and fill it."""
        write_jdbc(rows, self.url, table, "overwrite", self.properties)
