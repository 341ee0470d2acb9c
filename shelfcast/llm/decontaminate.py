"""Benchmark decontamination: documents that hold a benchmark item, also in edited form.

Runs of three words link documents to items, or runs of two for short items, which
a few edits leave without three words in a row. Only each item's rarer runs count,
by how often they occur in the whole corpus, and at least two, so that stock phrases start no
comparison; a short item needs all of its runs. Where a document holds two of them about as far apart as the item
does, that passage is aligned with the item word by word (Smith-Waterman), and
the best local alignment, as a share of the item's length, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices
from shelfcast.llm.words import runs, word_codes
from shelfcast.session import run_dir

RUN_WORDS = 3
#: Items of up to this many words are linked by shorter runs.
SHORT_ITEM, SHORT_RUN_WORDS = 16, 2
#: The share of an item's runs, rarest first, that may start a comparison.
SEED_SHARE = 0.75
SEEDS_TOGETHER = 2
#: How far insertions and deletions may move a passage's words against the item's.
SHIFT = 32
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
LEAST_SCORE = 0.5
FILTER_BITS = 22


def _widths(n_words: int) -> tuple[int, ...]:
    """The lengths of run that link an item of so many words."""
    return () if n_words < RUN_WORDS else (SHORT_RUN_WORDS,) if n_words <= SHORT_ITEM else (RUN_WORDS,)


def _word_runs(table: DataFrame, key: str, widths: tuple[int, ...] = (), wanted: np.ndarray | None = None) -> DataFrame:
    """(key, place, width, run) for every run of words: of an item, or with ``wanted`` all runs of ``widths`` whose leading bits are marked there."""
    kind = table.schema[key].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for part, texts in text_slices(batches):
            rows, places, lengths, found = [], [], [], []
            for row, text in enumerate(texts):
                own = codes.of(text)
                for width in widths if wanted is not None else _widths(len(own)):
                    hashed = runs(own, width) if len(own) >= width else own[:0]
                    place = np.arange(len(hashed)) if wanted is None else np.flatnonzero(wanted[hashed >> np.uint64(64 - FILTER_BITS)])
                    rows.append(np.full(len(place), row))
                    places.append(place)
                    lengths.append(np.full(len(place), width, dtype=np.int32))
                    found.append(hashed[place])
            if rows:
                columns = [pa.array(np.concatenate(x)) for x in (places, lengths)]
                yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(np.concatenate(rows))), *columns, pa.array(np.concatenate(found).view(np.int64))], [key, "place", "width", "run"])

    return table.select(key, "text").mapInArrow(find, f"{key} {kind}, place bigint, width int, run bigint")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """The best local alignment of each item with its passage, as a share of the item's length."""
    best = np.zeros(len(items))
    order = np.argsort([len(i) for i in items], kind="stable")
    for start in range(0, len(order), 256):
        chosen = order[start : start + 256]
        item = np.zeros((len(chosen), max(len(items[n]) for n in chosen)), dtype=np.uint64)
        passage = np.ones((len(chosen), max(1, *(len(passages[n]) for n in chosen))), dtype=np.uint64)
        for row, n in enumerate(chosen):  # what pads items and passages never matches
            item[row, : len(items[n])] = items[n]
            passage[row, : len(passages[n])] = passages[n]
        slope = GAP * np.arange(passage.shape[1], dtype=np.float32)
        above, top = np.zeros((len(chosen), passage.shape[1] + 1), dtype=np.float32), np.zeros(len(chosen), dtype=np.float32)
        for k in range(item.shape[1]):
            step = np.where(passage == item[:, k, None], np.float32(MATCH), np.float32(MISMATCH))
            here = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + np.float32(GAP)), 0)
            above[:, 1:] = np.maximum.accumulate(here - slope, axis=1) + slope  # gaps in the item
            top = np.maximum(top, above.max(axis=1))
        best[chosen] = top / np.maximum([len(items[n]) for n in chosen], 1) / MATCH
    return best


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score): the documents that hold a benchmark item, with the best score of each pair.

    ``benchmark`` has columns item_id and text. Case and marks make no
    difference. Null or empty texts match nothing, and neither do items of
    fewer than three words, which any text can hold by chance. Repeated rows of
    either table give one row for each pair of ids. Other columns are ignored;
    if either table is empty, so is the result.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "decontaminate")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    _word_runs(items, "item_id").write.parquet(f"{work}/item-runs")
    item_runs = spark.read.parquet(f"{work}/item-runs")
    # A table of fixed size tells which runs can occur in an item; the join below is exact.
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    marked = item_runs.select(F.shiftrightunsigned("run", 64 - FILTER_BITS).cast("int").alias("bits")).distinct().toPandas()
    wanted[marked["bits"].to_numpy(dtype=np.int64)] = True
    widths = tuple(sorted(r.width for r in item_runs.select("width").distinct().collect()))
    _word_runs(docs, "doc_id", widths, wanted).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")

    common = found.groupBy("run").agg(F.count(F.lit(1)).alias("uses"))
    own = Window.partitionBy("item_id")
    rarest = own.orderBy("uses", "run")
    counted = item_runs.withColumn("needed", F.least(F.count(F.lit(1)).over(own), F.lit(SEEDS_TOGETHER)))  # an item of three words has a single run
    ranked = counted.join(common, "run").withColumn("rank", F.percent_rank().over(rarest)).withColumn("number", F.row_number().over(rarest))
    seeds = ranked.where((F.col("rank") <= SEED_SHARE) | (F.col("number") <= SEEDS_TOGETHER) | (F.col("width") == SHORT_RUN_WORDS))
    meet = found.join(seeds.select("run", "item_id", "needed", F.col("place").alias("item_place")), "run")
    stretch = F.floor((F.col("place") - F.col("item_place")) / SHIFT)
    near = meet.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))  # two close seeds share a stretch
    passages = near.groupBy("doc_id", "item_id", "stretch", "needed").agg(F.size(F.collect_set("item_place")).alias("seeds")).where("seeds >= needed")
    wanted_passages = passages.join(items.withColumnRenamed("text", "item"), "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "item", "stretch")).alias("passages")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for part, texts in text_slices(batches):
            rows, ids, item_words, passage_words = [], [], [], []
            for row, (text, wanted_) in enumerate(zip(texts, part.column("passages").to_pylist())):
                own = codes.of(text)
                for passage in wanted_:
                    item = codes.of(passage["item"])
                    first = (passage["stretch"] - 2) * SHIFT
                    rows.append(row)
                    ids.append(passage["item_id"])
                    item_words.append(item)
                    passage_words.append(own[max(0, first) : max(0, first + 4 * SHIFT + len(item))])
            scores = pa.array(alignment_scores(item_words, passage_words))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, item_type), scores], ["doc_id", "item_id", "score"])

    item_type = pa.int64() if items.schema["item_id"].dataType.simpleString() in ("bigint", "int") else pa.string()
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {'bigint' if item_type == pa.int64() else 'string'}, score double"
    scored = docs.select("doc_id", "text").join(wanted_passages, "doc_id").mapInArrow(align, kinds)
    return scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the item and the alignment's score."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
