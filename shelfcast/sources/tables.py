"""Readers and writers for the sales tables.

Every reader applies a declared schema (no inference). Parquet is the
default format; CSV with a header row is read in FAILFAST mode, so an
unparseable date stops the job instead of turning into a null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.sources import schemas


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside a folder holding one file or folder per table."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_with_schema(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; CSV needs a header and fails on bad values."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables (``daily_sales``, ``order_lines``, ...) from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name, fmt), schemas.TABLE_SCHEMAS[name], fmt)


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The daily sales feed (``date, sku_id, category, units_sold, recorded_at``)."""
    return read_with_schema(spark, path, schemas.DAILY_SALES, fmt)


def read_metrics(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved model errors. CSV files use the published headers ``MAE, RMSE, MAPE_%``."""
    if fmt == "csv":
        csv_schema = StructType(
            [StructField(schemas.METRICS_CSV_HEADERS.get(f.name, f.name), f.dataType, True) for f in schemas.METRICS.fields]
        )
        df = read_with_schema(spark, path, csv_schema, "csv")
        for col, header in schemas.METRICS_CSV_HEADERS.items():
            df = df.withColumnRenamed(header, col)
        return df
    return read_with_schema(spark, path, schemas.METRICS, fmt)


def read_plan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A written inventory plan."""
    return read_with_schema(spark, path, schemas.PLAN, fmt)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with ``df``. CSV gets a header row and ISO dates, and keeps
    leading and trailing spaces of strings (Spark's CSV writer trims them by default).

    ``single_file`` coalesces to one task and is meant for small reports only.
    """
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def write_sales(sales: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the sales panel with its declared columns and no index column."""
    write_table(sales.select(*schemas.DAILY_SALES.fieldNames()), path, fmt)


def write_metrics(metrics: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write model errors; CSV output renames the error columns to the published headers."""
    out = metrics.select(*schemas.METRICS.fieldNames())
    if fmt == "csv":
        for col, header in schemas.METRICS_CSV_HEADERS.items():
            out = out.withColumnRenamed(col, header)
    write_table(out, path, fmt)


def write_plan(plan: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Write an inventory plan with its eight columns."""
    write_table(plan.select(*schemas.PLAN.fieldNames()), path, fmt, single_file=single_file)


def timestamp_micros(col) -> "F.Column":
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    Built from the date and clock parts, which never involve a time zone, so
    the value does not depend on the session time zone (a cast to a zoned
    timestamp would map two local times of a daylight-saving gap to one instant).
    """
    day = F.unix_date(F.to_date(col)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), col)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(col).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(col).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table's write to ``path`` was finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


class StagedBatches:
    """Folders of a stream's staged batches, inside its checkpoint, so that both start and end together.

    A batch's folder stays until the next batch starts, which shows that it was
    committed. Only folders made by this run are removed.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.checkpoint, self.made = spark, checkpoint, None

    def folder(self, batch_id: int) -> str:
        path = f"{self.checkpoint}/staged/batch-{batch_id}"
        if self.made and self.made != path:
            files, place = _file_system(self.spark, self.made)
            files.delete(place, True)
        self.made = None if path_exists(self.spark, path) else path
        return path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back.

    Used where one intermediate feeds several branches of a job: the branches
    then read a table instead of each recomputing (and rescanning) its lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
