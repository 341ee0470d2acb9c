"""Arrow batches inside tasks: bounded slices of text, and whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Each batch in slices of about 4 MB of text, with the texts as strings (null: empty)."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` as tables that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        other = np.flatnonzero(keys != keys[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def list_column(values: np.ndarray, width: int) -> pa.ListArray:
    """A two-dimensional array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width, dtype=np.int32)), pa.array(values.reshape(-1)))


#: Which rows of a pair of blocks meet: rows of one block meet rows of the other,
#: and a block that is paired with itself compares all its rows.
FIRST, SECOND, SAME = 0, 1, 2


def in_block_pairs(members: DataFrame, group: Column, member: Column, blocks: Column) -> DataFrame:
    """Deals the members of each group into pairs of blocks, so that every pair of members meets exactly once.

    A group of ``blocks`` blocks gives one task-sized piece of work for each
    pair of blocks, whatever its size. Adds ``piece`` (long, the pair of
    blocks) and ``side`` (``FIRST``, ``SECOND`` or ``SAME``).
    """
    own = F.pmod(F.xxhash64(member, F.lit("block")), blocks)
    dealt = members.withColumn("_blocks", blocks.cast("long")).withColumn("_own", own.cast("long"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    piece = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    side = F.when(F.col("_own") == F.col("_other"), SAME).when(F.col("_own") < F.col("_other"), FIRST).otherwise(SECOND)
    return dealt.withColumn("piece", piece).withColumn("side", side.cast("int")).drop("_blocks", "_own", "_other")


def may_meet(side: np.ndarray) -> np.ndarray:
    """Square mask of the pairs (row before column) that one piece of ``in_block_pairs`` has to compare."""
    upper = np.triu(np.ones((len(side), len(side)), dtype=bool), 1)
    across = (side[:, None] != side[None, :]) | (side[:, None] == SAME)
    return upper & across


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row reachable from it."""
    first = np.arange(len(linked))
    while True:
        new = np.minimum(first, np.where(linked, first[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == first).all():
            return first
        first = new
