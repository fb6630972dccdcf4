"""Continuous warehouse loading as landed payload files arrive.

Each micro-batch of newly landed rows (any of the six tracker tables) names
the snapshots it touches; those of which rows have landed since their last load
are loaded again with the batch load, which takes in all that has landed. So
many batches of late rows reload a snapshot once, and a replayed batch changes
nothing. The warehouse always equals a batch load of what it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.plans.common import open_tables
from sprintlake.plans.warehouse import STORED_TABLES, changed_loads, run_load, table_counts
from sprintlake.schemas import TRACKER_TABLES
from sprintlake.session import apply_job_conf, warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore
from sprintlake.streaming.metrics import stream_source


def stream_snapshot_load(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         max_files_per_batch: int | None = None) -> DataFrame:
    """Load snapshots continuously; return row counts per stored table and load afterwards."""
    apply_job_conf(spark)
    wh = warehouse or warehouse_dir(spark, source_dir, "stream_snapshot_load")
    landed = None
    for name in TRACKER_TABLES:
        ids = stream_source(spark, source_dir, name, max_files_per_batch).select("snapshot_id")
        landed = ids if landed is None else landed.unionByName(ids)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The snapshot ids of one batch: one per weekly snapshot, a bounded list.
        touched = [r.snapshot_id for r in batch.where(F.col("snapshot_id").isNotNull())
                   .select("snapshot_id").distinct().collect()]
        changed = set(touched) & set(changed_loads(open_tables(spark, source_dir), WarehouseStore(spark, wh)))
        if changed:
            run_load(spark, source_dir, wh, snapshots=sorted(changed), reload=True)

    # The stream's checkpoint lives inside the warehouse it feeds, so the two
    # always start, move and restart together.
    query = (landed.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{wh}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table_counts(spark, wh, STORED_TABLES)
