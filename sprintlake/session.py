"""Spark session settings and the shared output folder of a job."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast decisions from measured sizes, skewed-partition splitting,
# partition coalescing) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sprintlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: snapshot dates are UTC days of fetch times.

    Partition overwrite behaviour is set per write, not on the session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def recommended_conf(input_bytes: int, shuffle_fraction: float = 0.1,
                     partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of landed tables.

    Jobs shuffle only the columns they use, roughly ``shuffle_fraction`` of
    the input; shuffle partitions are sized so each holds about
    ``partition_bytes`` (adaptive execution coalesces smaller ones and splits
    skewed ones), and scans split files at the same size.
    """
    shuffle_partitions = max(200, int(input_bytes * shuffle_fraction // partition_bytes))
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only when the session
    names none (a local test session) is a fresh local folder created and
    registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="sprintlake-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written to the cluster's checkpoint folder and read from there.

    What follows neither repeats the work before it nor depends on the
    executors that did it.
    """
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def saved_columns(rows: DataFrame) -> DataFrame:
    """As ``saved``, but packed by column, for large tables: less is written, and later steps read only what they use.

    The rows' order and partitioning are not kept.
    """
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/sprintlake/saved/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# Layout version of the stored warehouse (4: identities of versions as 16 bytes); a new
# layout starts in new folders rather than misreading tables written by an older one.
WAREHOUSE_FORMAT = 4


def warehouse_dir(spark: SparkSession, source_dir: str, job: str = "main") -> str:
    """Default warehouse folder of a job over the landed tables under ``source_dir``.

    One folder per source and job, so that reruns of a job replace their own
    output and jobs running side by side never write the same files.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sprintlake/warehouse-f{WAREHOUSE_FORMAT}-{tag}/{job}"
