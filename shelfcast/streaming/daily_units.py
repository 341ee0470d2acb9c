"""Keep per-SKU daily unit totals current from a stream of order-line files.

Lines may arrive days after their sale and re-sent copies may arrive in
later micro-batches. Each micro-batch merges its lines into a table of
distinct lines partitioned by sale day, then recomputes the totals of just
the touched days from that table and replaces those days in the totals
table. The merged lines are complete in a staged copy before the first day is
replaced, and a micro-batch that was stopped is replayed from it, so no line is
lost or counted twice, and late lines update the day they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shelfcast.sources import schemas
from shelfcast.sources.ingest import on_days_of
from shelfcast.sources.tables import StagedBatches, is_complete, path_exists

DAY = "day"
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("sku_id", StringType(), True),
        StructField("date", DateType(), True),
        StructField("quantity", LongType(), True),
        StructField(DAY, DateType(), True),
    ]
)
TOTALS_COLUMNS = ["sku_id", "date", "units_sold", "n_lines"]
TOTALS_SCHEMA = StructType(
    [
        StructField("sku_id", StringType(), True),
        StructField("date", DateType(), True),
        StructField("units_sold", LongType(), True),
        StructField("n_lines", LongType(), True),
        StructField(DAY, DateType(), True),
    ]
)


def _ensure(spark: SparkSession, path: str, schema: StructType) -> None:
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(DAY).parquet(path)


def _overwrite_days(df: DataFrame, path: str) -> None:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, DAY, "sku_id")
        .sortWithinPartitions(DAY, "sku_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def merge_line_batch(spark: SparkSession, lines_table: str, totals_table: str, batch: DataFrame, staging: str) -> None:
    """Merge one batch of raw order lines into the distinct-lines and daily-totals tables."""
    staged_path = f"{staging}/lines"
    if not is_complete(spark, staged_path):
        _stage_merged_lines(spark, lines_table, batch, staged_path)
    staged = spark.read.schema(LINES_SCHEMA).parquet(staged_path)
    _overwrite_days(staged, lines_table)
    totals = staged.groupBy("sku_id", "date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )
    _overwrite_days(totals.withColumn(DAY, F.col("date")), totals_table)


def _stage_merged_lines(spark: SparkSession, lines_table: str, batch: DataFrame, path: str) -> None:
    """Write the distinct lines of the batch's days, old and new."""
    incoming = batch.select("line_id", "sku_id", F.to_date("sold_at").alias("date"), "quantity").withColumn(DAY, F.col("date"))
    current = on_days_of(spark.read.schema(LINES_SCHEMA).parquet(lines_table), incoming)
    current.unionByName(incoming).distinct().write.mode("overwrite").parquet(path)


def run_daily_units_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume every order-line file now in ``source_dir``; returns the daily totals table."""
    lines_table = f"{out_dir}/distinct_lines"
    totals_table = f"{out_dir}/daily_units"
    _ensure(spark, lines_table, LINES_SCHEMA)
    _ensure(spark, totals_table, TOTALS_SCHEMA)
    stream = spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    staged = StagedBatches(spark, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_line_batch(spark, lines_table, totals_table, batch, staged.folder(batch_id))

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_table).select(*TOTALS_COLUMNS)
