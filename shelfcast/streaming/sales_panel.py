"""Keep the sales panel table current from a stream of daily sales files.

Each micro-batch is merged into the day-partitioned panel table: only the
days it touches are rewritten, and a key keeps the row that wins the panel
ordering (latest ``recorded_at`` first). A micro-batch that was stopped is
replayed: from its staged copy if that was complete, else from the table, of
which nothing had been replaced. The final table equals the panel of all rows
whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.ingest import PANEL_SCHEMA, PANEL_TABLE_SCHEMA, merge_sales_batch, read_partitioned
from shelfcast.sources.tables import StagedBatches, path_exists


def _ensure_table(spark: SparkSession, table: str) -> None:
    if not path_exists(spark, table):
        spark.createDataFrame([], PANEL_TABLE_SCHEMA).write.mode("overwrite").partitionBy("day").parquet(table)


def run_sales_panel_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume every file now in ``source_dir`` and upsert it into the panel table.

    Files are taken in arrival order, ``files_per_batch`` per micro-batch,
    with ``availableNow`` so the call returns once the backlog is merged.
    Returns the panel table as it stands afterwards.
    """
    _ensure_table(spark, table)
    stream = spark.readStream.schema(schemas.DAILY_SALES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    staged = StagedBatches(spark, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_sales_batch(spark, table, batch, staged.folder(batch_id))

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_partitioned(spark, table, PANEL_SCHEMA)
