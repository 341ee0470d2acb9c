"""Sharding: groups of equal texts dealt into shards of nearly equal bytes.

A group of documents with the same text stays together, so that a later pass
over one shard sees all copies. Shards are balanced by largest differencing:
every group starts as a partial division with one filled shard, and the two
partial divisions with the largest spread are combined again and again, the
fullest shard of one with the emptiest of the other.

Groups are dealt to tasks of bounded size, each of which reduces its groups to
one division; the driver combines those, one row of shard sums for every
``GROUPS_PER_TASK`` groups.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import run_dir

SHARDS = 24
ROW_BYTES = 8
GROUPS_PER_TASK = 100_000
ROWS_PER_COUNT = 20_000


def combine_by_difference(divisions: list[list[int]]) -> list[list[int]]:
    """The final shard of every place of every partial division; each division is sorted, smallest sum first."""
    if not divisions:
        return []
    width = len(divisions[0])
    states = dict(enumerate(divisions))
    heap = [(d[0] - d[-1], n) for n, d in states.items()]
    heapq.heapify(heap)
    merges: list[tuple[int, int, list[int]]] = []
    new = len(divisions)
    while len(heap) > 1:
        one, two = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        sums = [a + b for a, b in zip(states.pop(one), reversed(states.pop(two)))]
        order = sorted(range(width), key=sums.__getitem__)
        least = sums[order[0]]
        states[new] = [sums[k] - least for k in order]
        heapq.heappush(heap, (-states[new][-1], new))
        merges.append((one, two, order))
        new += 1
    places: dict[int, list[int]] = {heap[0][1]: list(range(width))}
    for made, (one, two, order) in zip(range(new - 1, len(divisions) - 1, -1), reversed(merges)):
        final, left, right = places.pop(made), [0] * width, [0] * width
        for place, k in enumerate(order):
            left[k] = right[width - 1 - k] = final[place]
        places[one], places[two] = left, right
    return [places[n] for n in range(len(divisions))]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the row. A null
    text counts as empty, and empty texts form one group. ``slot`` numbers the
    rows of a shard from 0 without gaps, in an order that depends on doc_id
    alone; repeated rows get slots of their own. A group larger than an even
    share fills its shard alone. Other columns are ignored, and an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).write.parquet(f"{work}/measured")
    measured = spark.read.parquet(f"{work}/measured")
    text_key = ["text_hash", "text_crc32", "size"]

    copies = measured.groupBy(text_key).agg(F.sum("size").alias("group_bytes"))
    copies.write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    tasks = max(1, math.ceil(groups.count() / GROUPS_PER_TASK))

    def divide(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(text_key, ignore_index=True)
        alone = [[0] * (shards - 1) + [int(size)] for size in part["group_bytes"]]
        part["place"] = np.array([places[-1] for places in combine_by_difference(alone)], dtype=np.int32)
        return part

    kinds = "text_hash bigint, text_crc32 bigint, size bigint, group_bytes bigint, task bigint, place int"
    dealt = groups.withColumn("task", F.pmod(F.xxhash64("text_hash", "text_crc32"), F.lit(tasks)).cast("long"))
    dealt.groupBy("task").applyInPandas(divide, kinds).write.parquet(f"{work}/divided")
    divided = spark.read.parquet(f"{work}/divided")

    final = spark.createDataFrame(list(_final_shards(divided, shards)), "task bigint, place int, shard int")
    placed = divided.join(final, ["task", "place"]).select(*text_key, "shard")
    rows = measured.join(placed, text_key).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(_buckets(measured, shards))))
    rows.select("doc_id", "size", "text_crc32", "shard", "bucket").write.parquet(f"{work}/placed")
    return _number(spark.read.parquet(f"{work}/placed"))


def _final_shards(divided: DataFrame, shards: int) -> Iterator[tuple[int, int, int]]:
    """Combines the tasks' divisions: (task, place, shard)."""
    sums: dict[int, list[int]] = {}
    for row in divided.groupBy("task", "place").agg(F.sum("group_bytes").alias("bytes")).collect():
        sums.setdefault(row.task, [0] * shards)[row.place] = row.bytes
    order = {task: sorted(range(shards), key=of.__getitem__) for task, of in sorted(sums.items())}
    combined = combine_by_difference([[sums[task][k] for k in order[task]] for task in order])
    for task, shard_of in zip(order, combined):
        for place, shard in zip(order[task], shard_of):
            yield task, place, shard


def _buckets(rows: DataFrame, shards: int) -> int:
    return max(1, math.ceil(rows.count() / shards / ROWS_PER_COUNT))


def _number(placed: DataFrame) -> DataFrame:
    """Gapless slots in each shard: rows are numbered inside small buckets, which start where the ones before end."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id")) - 1
    slots = placed.withColumn("inside", inside).join(starts, ["shard", "bucket"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside")).alias("slot"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    shards = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
