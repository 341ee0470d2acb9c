"""Short codes for embeddings: each vector becomes one entry number for each of its parts.

Vectors are cut into parts, and every part has a codebook of typical pieces that
is fitted over all vectors. The pieces of a block of vectors are arranged once in
metric trees (see ``balls``), which are kept as a table. Every fitting round
walks the trees instead of the single pieces: a ball whose pieces all belong to
one entry adds its stored sum at once. All sums are exact integers, so codes do
not depend on how the table is dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.balls import Balls, build, nearest_entries
from shelfcast.llm.batches import list_column
from shelfcast.llm.sums import is_finite_vector, sums_by_cell, whole_components
from shelfcast.operators.joins import join_dimension
from shelfcast.session import run_dir

#: Larger whole numbers are held to this, so that products of pieces are exact in double precision.
LARGEST = 1 << 22
BLOCK_VECTORS = 4096
TREES = "pieces array<int>, places array<int>, spans array<int>, centres array<double>, radii array<double>, sums array<bigint>"


def _one_list(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.ravel(), kind))


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[dict, np.ndarray, Balls]]:
    """The written rows as they were before: columns, pieces by part and vector, and trees."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names}
            read = {name: row[name].to_numpy() for name in ("pieces", "places", "spans", "centres", "radii", "sums")}
            vectors = len(read["places"]) // parts
            pieces = read["pieces"].astype(np.int64).reshape(parts, vectors, -1)
            width = pieces.shape[2]
            yield row, pieces, Balls(read["places"], read["spans"].reshape(-1, 5), read["centres"].reshape(-1, width), read["radii"], read["sums"].reshape(-1, 1 + width))


def encode_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks by part, entry and component.

    The codes have one row for each vector: vec_id, label, code (array of entry
    numbers, one for each part) and error (squared distance to the coded
    vector). Vectors that are null or hold null or non-finite components are left
    out. Components count as ``floor(scale * x)``, held to 2^22; if the length is
    no multiple of ``parts``, zeros fill the last part. Vectors must be as long
    as the one with the smallest vec_id; others are left out too. Codebooks
    start as the pieces of the vectors with the smallest vec_ids (null last).
    Each round assigns every piece to the nearest entry, the smaller number if
    equally near, and moves each entry to the floor of its pieces' mean; an
    entry without pieces stays. Repeated rows count each time. Other columns are
    ignored, and an empty table gives no rows and empty codebooks.
    """
    spark, work = embeddings.sparkSession, run_dir(embeddings.sparkSession, "vector-codes")
    usable = embeddings.select("vec_id", "label", "embedding").where(is_finite_vector("embedding"))
    whole = usable.select("vec_id", "label", whole_components("embedding", scale, LARGEST).cast("array<int>").alias("whole"))
    first = [r.whole for r in whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()]
    length = len(first[0]) if first else 0
    width = max(1, -(-length // parts))
    seeds = np.zeros((sum(len(f) == length for f in first), parts * width), dtype=np.int64)
    seeds[:, :length] = [f for f in first if len(f) == length]
    books = np.ascontiguousarray(seeds.reshape(-1, parts, width).transpose(1, 0, 2))
    ids = ", ".join(f"{name} array<{embeddings.schema[name].dataType.simpleString()}>" for name in ("vec_id", "label"))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                vectors = np.zeros((block.num_rows, parts * width), dtype=np.int64)
                vectors[:, :length] = block.column("whole").flatten().to_numpy().reshape(-1, length)
                pieces = np.ascontiguousarray(vectors.reshape(-1, parts, width).transpose(1, 0, 2))
                trees = build(pieces)
                named = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(name)) for name in ("vec_id", "label")]
                held = [(pieces, pa.int32()), (trees.order, pa.int32()), (trees.spans, pa.int32()), (trees.centres, pa.float64()), (trees.radii, pa.float64()), (trees.sums, pa.int64())]
                names = ["vec_id", "label", "pieces", "places", "spans", "centres", "radii", "sums"]
                yield pa.RecordBatch.from_arrays([*named, *(_one_list(np.asarray(v), kind) for v, kind in held)], names)

    alike = whole.where(F.size("whole") == length)
    alike.mapInArrow(arrange, f"{ids}, {TREES}").write.parquet(f"{work}/trees")
    trees = spark.read.parquet(f"{work}/trees")
    for _ in range(rounds):
        for cell, (count, *sums) in sums_by_cell(trees.select("pieces", "places", "spans", "centres", "radii", "sums").mapInArrow(_adder(books), "cell int, sums array<bigint>")).items():
            books[divmod(cell, books.shape[1])] = [total // count for total in sums]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pieces, tree in _blocks(batches, parts):
            _, _, places, found = nearest_entries(pieces, tree, books, each=True)
            part, vector = places // pieces.shape[1], tree.order[places]
            codes = np.empty((pieces.shape[1], parts), dtype=np.int32)
            codes[vector, part] = found
            gap = pieces - books[np.arange(parts)[:, None], codes.T]
            error = np.einsum("pnd,pnd->n", gap, gap)
            yield pa.RecordBatch.from_arrays([row["vec_id"], row["label"], list_column(codes, parts), pa.array(error)], ["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{name} {embeddings.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    trees.mapInArrow(code, f"{kinds}, code array<int>, error bigint").write.parquet(f"{work}/codes")
    return spark.read.parquet(f"{work}/codes"), books


def _adder(books: np.ndarray):
    """Sums for each entry of each part, one row for each task and entry: the number of pieces, then their components."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, 1 + width), dtype=np.int64)
        for _, pieces, tree in _blocks(batches, parts):
            owned, owners, places, found = nearest_entries(pieces, tree, books, each=False)
            np.add.at(sums, tree.spans[owned, 0] * entries + owners, tree.sums[owned])
            part = places // pieces.shape[1]
            cell = part * entries + found
            single = pieces[part, tree.order[places]]
            sums[:, 0] += np.bincount(cell, minlength=len(sums))
            for k in range(width):  # exact in double precision: a block's sums stay far below 2^53
                sums[:, 1 + k] += np.bincount(cell, single[:, k], len(sums)).astype(np.int64)
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), list_column(sums[held], 1 + width)], ["cell", "sums"])

    return add


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, as hex digits, with the error of each label and a digest of the codebooks."""
    codes, books = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel()))), 256)
    # A key without nulls, so that the vectors without a label find their sum.
    codes = codes.withColumn("known", F.col("label").isNotNull()).withColumn("named", F.coalesce(F.col("label").cast("string"), F.lit("")))
    totals = codes.groupBy("known", "named").agg(F.sum("error").alias("label_error"))
    digits = F.concat_ws("", F.transform("code", lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))))
    return join_dimension(codes, totals, ["known", "named"]).select("vec_id", digits.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
