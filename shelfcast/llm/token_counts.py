"""Token counts by source, language and tokenizer, kept current by signed changes.

A batch of changes is reduced to what it adds to or takes from each total, and
only that is stored. Totals are sums over all committed batches, so deletes and
revised documents need no second look at the documents that stayed.

A batch is written first and entered in the log afterwards. Rows of a write that
never reached the log do not count, and of a batch that was entered more than
once, one write counts: repeating a batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices
from shelfcast.llm.tokens import tokenizer_path, word_ids

#: Kinds of change and what they do to a total; a revised document comes as its old and its new row.
SIGNS = {"insert": 1, "update_after": 1, "delete": -1, "update_before": -1}
KEYS = ("source", "lang", "tokenizer")
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, write string"
LOG = "batch string, write string"


def signed_counts(changes: DataFrame, tokenizer: str | None = None, version: str = "word_bpe_49k") -> DataFrame:
    """What a batch of ``changes`` (change, source, lang, text) adds to each total: source, lang, tokenizer, documents, tokens.

    Null and empty texts count as documents without tokens. A null source or
    language is a group of its own. Rows with another kind of change are
    refused. Each repeated row counts; other columns are ignored.
    """
    path = tokenizer_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        for part, texts in text_slices(batches):
            tokens = pa.array([len(words.encode(text)) // 4 for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("sign", "source", "lang")), tokens], ["sign", "source", "lang", "tokens"])

    known = F.create_map(*[F.lit(x) for pair in SIGNS.items() for x in pair])
    sign = F.coalesce(known[F.col("change")], F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce("change", F.lit("null")))).cast("int"))
    counted = changes.select(sign.alias("sign"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        count, "sign int, source string, lang string, tokens bigint"
    )
    return counted.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def create_rollup(spark: SparkSession, path: str) -> None:
    """An empty table of totals in a new folder."""
    spark.createDataFrame([], DELTAS).write.parquet(f"{path}/deltas")
    spark.createDataFrame([], LOG).write.parquet(f"{path}/log")


def commit_batch(spark: SparkSession, path: str, batch: str, deltas: DataFrame) -> bool:
    """Adds the result of ``signed_counts`` to the totals under a name; returns False if that batch is in already."""
    log = spark.read.schema(LOG).parquet(f"{path}/log")
    if not log.where(F.col("batch") == batch).isEmpty():
        return False
    write = uuid.uuid4().hex
    deltas.withColumn("write", F.lit(write)).write.mode("append").parquet(f"{path}/deltas")
    spark.createDataFrame([(batch, write)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return True


def _counted_writes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(f"{path}/log").groupBy("batch").agg(F.min("write").alias("write"))


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents, tokens. Groups whose documents are all gone are left out."""
    counted = spark.read.schema(DELTAS).parquet(f"{path}/deltas").join(_counted_writes(spark, path).select("write").distinct(), "write")
    totals = counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")


def compact_rollup(spark: SparkSession, path: str, new_path: str) -> None:
    """Writes the totals to a new folder as a single write that stands for all batches so far, which stay known by name."""
    write = uuid.uuid4().hex
    token_totals(spark, path).withColumn("write", F.lit(write)).write.parquet(f"{new_path}/deltas")
    _counted_writes(spark, path).select("batch", F.lit(write).alias("write")).write.parquet(f"{new_path}/log")
