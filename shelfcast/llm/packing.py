"""Packing: documents cut into pieces whose lengths are powers of two.

A document of ``n`` tokens becomes as many full sequences as fit and one piece
for every binary digit of the rest, longest first. Each piece is a sequence of
its own, so no sequence crosses documents and none is padded; training draws
its batches from the bucket of one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices
from shelfcast.llm.tokens import tokenizer_path, word_ids

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then the powers of two that add up to the rest, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, sequence_id, offset, ids (little-endian 32-bit).

    ``longest`` must be a power of two. Every document ends with ``end_id``, so
    a null or empty text gives one sequence of one token. Very long texts give
    many rows; repeated rows are packed once for each row. Other columns of
    ``docs`` are ignored. An empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    path = tokenizer_path(tokenizer)
    last = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        for part, texts in text_slices(batches):
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(texts):
                encoded = words.encode(text) + last
                total, start = len(encoded) // 4, 0
                for length in binary_lengths(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    ids.append(encoded[4 * start : 4 * (start + length)])
                    start += length
            columns = [part.column("doc_id").take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")
    # Each task numbers its own rows: a task that runs anew after a loss gives the same numbers.
    numbered = pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return numbered.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def write_buckets(packed: DataFrame, path: str) -> None:
    """Writes the sequences to a new folder with one sub-folder for each length."""
    packed.write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each sequence's ids."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
