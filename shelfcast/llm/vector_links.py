"""Near-duplicate embeddings: an exact join of vectors within an angle of each other.

The vectors of a label form one cell. Large cells are cut by pivots, one part for
each nearest pivot, if a sample shows that this saves comparisons. A vector can only
be within the angle of one behind the border to another part if it lies that close
to the border itself, by the triangle inequality; it visits those parts with a
smaller number, so every pair meets in exactly one cell. Cells are joined
independently, in pairs of blocks. Nothing is approximated: pivots decide where
pairs are compared, never whether.

In many dimensions, vectors without structure lie close to every border. Their
labels stay whole, and the join compares all pairs of a label. Blocks are large, so
that a vector travels once for each ``BLOCK_VECTORS`` vectors of its cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import SAME, SECOND, group_bounds, in_block_pairs, whole_groups
from shelfcast.llm.components import connected_components
from shelfcast.session import run_dir

SIMILARITY = 0.93
CELL_VECTORS = 2000
MOST_PIVOTS = 256
#: Vectors of one block, of up to ``SHORT`` components; blocks of longer vectors have fewer.
BLOCK_VECTORS = 200_000
SHORT = 64
#: Vectors of a block that are compared with as many others at once.
TILE = 1024
#: Cells of more vectors are cut, this many vectors of a cell in one piece of work.
LARGE_CELL = 40_000
PIECE_VECTORS = 20_000
#: One vector in this many shows whether cutting a cell saves comparisons.
TRIED = 16
#: A cut may make this many copies of the vectors on average.
MOST_COPIES = 4
#: One more task compares vectors for so many pairs, or so many vectors.
TASK_PAIRS, TASK_VECTORS = 50_000_000, 100_000
CELL = ["label", "dimensions", "cell"]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by the largest component first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.ListArray, dimensions: int) -> np.ndarray:
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _visits(units: np.ndarray, pivots: np.ndarray, gaps: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own cell, for each cell that a vector has to visit."""
    if not len(pivots):
        return np.arange(len(units)), np.zeros(len(units), dtype=np.int64), np.ones(len(units), dtype=bool)
    near = units @ pivots.T
    own, every = near.argmax(axis=1), np.arange(len(units))
    border = near[every, own][:, None] - near
    visits = (border <= reach * gaps[own] + 1e-12) & (np.arange(len(pivots)) < own[:, None])
    visits[every, own] = True
    row, cell = np.nonzero(visits)
    return row, cell, cell == own[row]


def _gaps(pivots: np.ndarray) -> np.ndarray:
    """Distances between pivots."""
    return np.sqrt(np.maximum(2 - 2 * (pivots @ pivots.T), 0.0))


def _beside(placed: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Joins vectors with a table of large cells, which are few: one in ``LARGE_CELL`` vectors at most."""
    return placed.join(F.broadcast(cells), CELL, how)


def _sizes(placed: DataFrame) -> DataFrame:
    return placed.groupBy(CELL).agg(F.count(F.lit(1)).alias("members"))


def _cut_large_cells(placed: DataFrame, reach: float, work: str) -> DataFrame:
    """``placed`` with its large cells cut into smaller ones, again and again while that halves the comparisons.

    A cell's pivots are some of its own vectors, picked by a hash. They go along
    with every piece of the cell, so no machine holds the pivots of all cells.
    In each turn, one more bit of ``guest`` marks the vectors that only visit.
    """
    spark, columns = placed.sparkSession, placed.columns
    finished, turn = None, 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            bounds = group_bounds(table.column("piece").to_numpy())
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                leading = int(table.column("pivot").slice(lo, hi - lo).to_numpy().sum())
                units = _unit(_matrix(table.column("vector").slice(lo, hi - lo), table.column("dimensions")[int(lo)].as_py()))
                gaps = _gaps(units[:leading])
                for start in range(leading, hi - lo, TILE):
                    rows = table.slice(lo + start, min(TILE, hi - lo - start)).select(columns)
                    row, part, home = _visits(units[start : start + len(rows)], units[:leading], gaps, reach)
                    yield from rows.take(pa.array(row)).append_column("part", pa.array(part)).append_column("home", pa.array(home)).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema) + ", part bigint, home boolean"
    while True:
        folder = f"{work}/cut{turn}"
        large = _beside(placed, _sizes(placed).where(F.col("members") > LARGE_CELL))
        pieces = F.ceil(F.col("members") / PIECE_VECTORS)
        wanted = F.least(F.lit(MOST_PIVOTS), F.ceil(F.col("members") / CELL_VECTORS))
        picked = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 40)) < wanted / F.col("members") * (1 << 40)
        own = large.withColumn("deal", F.pmod(F.xxhash64("node", F.lit("deal")), pieces)).withColumn("pivot", F.lit(0))
        pivots = large.where(picked).withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).withColumn("pivot", F.lit(1))
        dealt = own.unionByName(pivots).withColumn("piece", F.xxhash64(*CELL, "deal")).select(*columns, "piece", "pivot")

        def parts(rows: DataFrame) -> DataFrame:
            return rows.repartition("piece").sortWithinPartitions("piece", F.desc("pivot"), "node").mapInArrow(cut, schema)

        tried = parts(dealt.where((F.col("pivot") == 1) | (F.pmod(F.xxhash64("node", F.lit("try")), F.lit(TRIED)) == 0)))
        counts = tried.groupBy(*CELL, "part").agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if("home").alias("own"))
        saving = counts.groupBy(CELL).agg(F.sum(F.col("n") ** 2).alias("pairs"), F.sum("n").alias("copies"), F.sum("own").alias("members"))
        saving = saving.where((2 * F.col("pairs") < F.col("members") ** 2) & (F.col("copies") <= MOST_COPIES * F.col("members")))
        saving.select(CELL).write.parquet(f"{folder}/saving")
        saving = spark.read.parquet(f"{folder}/saving")
        kept = _beside(placed, saving, "left_anti").select(columns)
        finished = kept if finished is None else finished.unionByName(kept)
        if saving.isEmpty():
            return finished
        turn += 1
        guest = F.col("guest") + F.when(F.col("home"), 0).otherwise(1 << turn).cast("long")
        smaller = parts(_beside(dealt, saving).select(dealt.columns)).withColumn("guest", guest).withColumn("cell", F.xxhash64("cell", "part"))
        smaller.select(columns).write.parquet(f"{folder}/placed")
        placed = spark.read.parquet(f"{folder}/placed")


def _linked(vectors: np.ndarray, copies: np.ndarray, guest: np.ndarray, side: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a pair of blocks, sorted by ``side``, how many others it links to, and the first row that links reach.

    Cosines are taken in single precision; those that its rounding leaves open
    are taken again in double precision.
    """
    n, open_ = len(vectors), (vectors.shape[1] + 8) * 2.0**-23
    first, within = int((side != SECOND).sum()), side[0] == SAME
    unit = lambda rows: _unit(vectors[rows].astype(np.float64))
    units = np.empty(vectors.shape, dtype=np.float32)
    for start in range(0, n, TILE):
        units[start : start + TILE] = unit(slice(start, start + TILE))
    links, root = np.zeros(n), np.arange(n)
    for top in range(0, first, TILE):
        rows = units[top : min(top + TILE, first)]
        for left in range(top if within else first, n, TILE):
            near = (rows @ units[left : left + TILE].T).ravel()
            pair = np.flatnonzero(near >= similarity - open_)
            if not len(pair):
                continue
            near, (a, b) = near[pair], divmod(pair, min(TILE, n - left))
            a, b, keep = a + top, b + left, near >= similarity
            doubtful = np.flatnonzero(near <= similarity + open_)
            for part in np.split(doubtful, range(TILE, len(doubtful), TILE)):
                keep[part] = (unit(a[part]) * unit(b[part])).sum(axis=1) >= similarity
            keep &= (guest[a] & guest[b]) == 0
            if within:
                keep &= a < b
            a, b = a[keep], b[keep]
            for x, other, start in ((a, b, top), (b, a, left)):
                found = np.bincount(x - start, copies[other])
                links[start : start + len(found)] += found
            a, b = root[a], root[b]
            while (a != b).any():
                a, b = a[a != b], b[a != b]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                a, b = root[a], root[b]
    return links.astype(np.int64), root


def link_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each row of ``embeddings``: vec_id, n_links, component_id and kept.

    Vectors of one ``label`` link if their cosine, in double precision, is at
    least ``similarity`` (above 0). ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id that links reach, and
    ``kept`` marks it. Vectors that are null, empty or zero, hold a null or
    non-finite component, or have no label link with nothing, and vectors of
    different lengths never link. Repeated rows count as copies; if an id comes
    with several vectors, its links are added up. Other columns are ignored; an
    empty table gives no rows. ``vec_id`` must be an integer.
    """
    spark = embeddings.sparkSession
    work = run_dir(spark, "vector-links")
    kind = "array<float>" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    key = F.unhex(F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("vector").cast("array<string>")), 256))
    read = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(usable, F.col("embedding").cast(kind)).alias("vector"))
    read = read.withColumn("vector_key", F.when(F.col("vector").isNotNull(), key))
    # Copies are compared once and weigh as many as they are.
    read.where("vector is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    ).withColumn("dimensions", F.size("vector")).write.parquet(f"{work}/vectors")
    vectors = spark.read.parquet(f"{work}/vectors")

    placed = vectors.select("node", "copies", "label", "dimensions", "vector", F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("guest"))
    if not _sizes(placed).where(F.col("members") > LARGE_CELL).isEmpty():
        placed = _cut_large_cells(placed, math.sqrt(1 - similarity**2) + 1e-9, work)  # sine of the angle: how far from a border a vector can link across
    blocks = F.ceil(F.col("members") * F.greatest("dimensions", F.lit(SHORT)) / (BLOCK_VECTORS * SHORT))
    sizes = _sizes(placed).withColumn("blocks", blocks)
    work_load = sizes.agg(F.sum("members"), F.sum(F.col("members").cast("double") ** 2), F.sum(F.col("blocks") * (F.col("blocks") + 1))).first()
    rows, pairs, n_pieces = (x or 0 for x in work_load)
    tasks = 1 + int(max(rows / TASK_VECTORS, min(pairs / TASK_PAIRS, 2 * n_pieces)))
    members = _beside(placed, sizes.where("blocks > 1").select(*CELL, "blocks"), "left")
    pieces = in_block_pairs(members, F.xxhash64(*CELL), F.col("node"), F.coalesce("blocks", F.lit(1)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            bounds = group_bounds(table.column("piece").to_numpy())
            found: list[list[np.ndarray]] = [[], [], []]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                group = table.slice(lo, hi - lo)
                node, copies, guest, side = (group.column(c).to_numpy() for c in ("node", "copies", "guest", "side"))
                vectors = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(node), -1)
                links, root = _linked(vectors, copies, guest, side, similarity)
                for held, x in zip(found, (node, node[root], links)):
                    held.append(x[links > 0])
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["a", "b", "links"])

    dealt = pieces.select("piece", "side", "guest", "node", "copies", "vector").repartition(tasks, "piece").sortWithinPartitions("piece", "side", "node")
    dealt.mapInArrow(link, "a bigint, b bigint, links bigint").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    found = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")).join(connected_components(links.select("a", "b")), "node", "left")
    classes = vectors.select("vector_key", "node", "copies").join(found, "node", "left").select(
        "vector_key", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    component = F.coalesce("component", "vec_id")
    return read.select("vec_id", "vector_key").join(classes, "vector_key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label at a cosine of 0.93 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
