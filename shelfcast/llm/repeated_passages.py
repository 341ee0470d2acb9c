"""Removes passages that an earlier document already holds, byte by byte.

A byte goes if a string of 50 bytes around it also starts in a document with a
smaller id. Suffixes are dealt to buckets by an anchor in their first 50 bytes,
and each bucket is sorted by itself (see ``suffixes``). Three steps keep the
amount of data that moves small:

1. Anchors that occur in two documents are found from their hashes alone.
2. Only the text around such anchors is dealt to buckets and sorted there.
3. The documents meet their repeated ranges and lose them. They were dealt to
   tasks for the second step already and are not moved again.

Copies inside one slice of a task are settled on the spot and only the first of
them is compared with the rest of the table, so a passage that very many
documents hold costs one row for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import SLICE_BYTES, group_bounds, whole_groups
from shelfcast.llm.suffixes import LENGTH, anchored_runs, starts_elsewhere
from shelfcast.session import run_dir

TASK_BYTES = 64 << 20
#: Rows without an id come after all others.
NO_ID = (1 << 63) - 1
#: A document and, should several texts share its id, a hash that tells them apart.
KEY, KEY_TYPES = ["doc", "text_hash"], "doc bigint, text_hash int"
HALF = np.uint64(32)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts one after the other, and where each ends."""
    held = texts.to_pylist()
    return np.frombuffer(b"".join(held), dtype=np.uint8), np.cumsum([len(t) for t in held], dtype=np.int64)


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in slices of about 4 MB of text, each in the order of the ids."""
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part.take(pc.sort_indices(part.column("doc")))
            start = stop


def _anchors_of(parts: int):
    """Hashes of each document's anchors, dealt to ``parts``; those in two documents of a slice are known to repeat."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _text_slices(batches):
            doc = piece.column("doc").to_numpy()
            row, _, _, gram = anchored_runs(*_joined(piece.column("text")))
            order = np.lexsort((row, gram))
            row, gram = row[order], gram[order]
            single = np.ones(len(row), dtype=bool)
            single[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
            row, gram = row[single], gram[single]
            if not len(row):
                continue
            bounds = group_bounds(gram)
            known = np.repeat(doc[row[bounds[1:] - 1]] != doc[row[bounds[:-1]]], np.diff(bounds))
            asked = ~known
            asked[bounds[:-1]] = True
            for chosen, settled in ((asked, False), (known, True)):
                r, g = row[chosen], gram[chosen]
                # What is settled only passes through; it is spread by document, not by anchor.
                part = doc[r] % parts if settled else (g % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((part, r))
                r, g, part = r[order], g[order], part[order]
                if len(r):
                    cuts = group_bounds(r * parts + part)
                    of = pa.array(r[cuts[:-1]])
                    columns = [pa.array(part[cuts[:-1]].astype(np.int32)), *(piece.column(k).take(of) for k in KEY), pa.array(np.full(len(of), settled))]
                    yield pa.RecordBatch.from_arrays([*columns, _lists((g >> HALF).astype(np.uint32).view(np.int32), np.diff(cuts))], ["part", *KEY, "known", "grams"])

    return find


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the anchors that occur in two documents; a task holds the hashes of one part, of bounded size.

    Half of a hash is enough here: the few anchors that only seem to repeat are sorted out later.
    """
    held = []
    for batch in batches:
        known = batch.column("known")
        yield batch.filter(known).select([*KEY, "grams"])
        held.append(batch.filter(pc.invert(known)).select([*KEY, "grams"]))
    asked = pa.Table.from_batches(held).combine_chunks().to_batches() if held else []
    if not asked:
        return
    sizes = asked[0].column("grams").value_lengths().to_numpy()
    row, gram = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), asked[0].column("grams").flatten().to_numpy()
    order = np.argsort(gram)
    doc, bounds = asked[0].column("doc").to_numpy()[row[order]], group_bounds(gram[order])
    several = np.minimum.reduceat(doc, bounds[:-1]) != np.maximum.reduceat(doc, bounds[:-1])
    found = np.sort(order[np.repeat(several, np.diff(bounds))])
    if len(found):
        cuts = group_bounds(row[found])
        of = pa.array(row[found][cuts[:-1]])
        yield pa.RecordBatch.from_arrays([*(asked[0].column(k).take(of) for k in KEY), _lists(gram[found], np.diff(cuts))], [*KEY, "grams"])


def _shared_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around repeated anchors, once for each slice, with its places in the first document that holds it.

    Later documents of the slice are known to repeat it: their rows have no
    ``stretch``, and ``places`` holds the start and end of the range.
    """
    for piece in _text_slices(batches):
        text, ends = _joined(piece.column("text"))
        doc, begins = piece.column("doc").to_numpy(), np.concatenate([[0], ends[:-1]]).astype(np.int64)
        row, first, last, gram = anchored_runs(text, ends)
        lists = piece.column("grams")
        marked = np.repeat(np.arange(len(lists), dtype=np.uint64), lists.value_lengths().to_numpy())
        repeats = np.isin(row.astype(np.uint64) << HALF | gram >> HALF, marked << HALF | lists.flatten().to_numpy().view(np.uint32))
        row, first, last, gram = row[repeats], first[repeats], last[repeats], gram[repeats]
        whole, seen = text.tobytes(), {}
        asked, places, stretches, settled = [], [], [], []
        for n, (r, a, b) in enumerate(zip(row.tolist(), first.tolist(), last.tolist())):
            stretch = whole[a : b + LENGTH]
            holder, own = seen.get(stretch, (None, None))
            if holder is not None and doc[holder] < doc[r]:
                settled.append(n)
                continue
            if holder != r:
                own = []
                seen.setdefault(stretch, (r, own))
                asked.append(n)
                places.append(own)
                stretches.append(stretch)
            own.append(a - int(begins[r]))
        asked, settled = np.array(asked, dtype=np.int64), np.array(settled, dtype=np.int64)
        if len(settled):  # neighbouring runs become one range
            cut = np.flatnonzero((np.diff(row[settled], prepend=-1) != 0) | (first[settled] != np.concatenate([[-1], last[settled[:-1]] + 1])))
            to = last[settled[np.append(cut[1:], len(settled)) - 1]] + LENGTH
            settled = settled[cut]
            places += (np.stack([first[settled], to], axis=1) - begins[row[settled], None]).tolist()
        of, kept = pa.array(row[np.concatenate([asked, settled])]), pa.array(stretches + [None] * len(settled), pa.binary())
        bucket = np.concatenate([gram[asked] >> HALF, gram[settled] + first[settled].astype(np.uint64)]).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *(piece.column(k).take(of) for k in KEY), pa.array(places, pa.list_(pa.int32())), kept], ["bucket", *KEY, "places", "stretch"])


def _repeated_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of each bucket and returns the ranges that an earlier document holds, start and end in one number."""
    for table in whole_groups(batches, "bucket"):
        settled = pc.is_null(table.column("stretch"))
        known, asked = table.filter(settled), table.filter(pc.invert(settled))
        if len(known):
            ends = known.column("places").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, 2)
            yield _ranges(known, np.arange(len(known)), ends[:, 0], ends[:, 1])
        if len(asked):
            doc, stretches, first, copies, single = asked.column("doc").to_numpy(), asked.column("stretch").to_pylist(), {}, [], []
            for n in np.argsort(doc, kind="stable").tolist():
                (copies if doc[first.setdefault(stretches[n], n)] < doc[n] else single).append(n)
            if copies:  # only the first of equal stretches has to be sorted
                yield _at_places(asked, np.array(copies), 0, np.array([len(stretches[n]) for n in copies]))
            single = np.sort(single)
            sizes = np.diff(group_bounds(asked.column("bucket").to_numpy()[single]))
            asked = asked.take(pa.array(single[np.repeat(sizes > 1, sizes)]))
        if len(asked):
            text, ends = _joined(asked.column("stretch"))
            begins = np.concatenate([[0], ends[:-1]])
            windows = ends - begins - LENGTH + 1
            row = np.repeat(np.arange(len(asked)), windows)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            gone = np.flatnonzero(starts_elsewhere(text, begins[row] + inside, asked.column("doc").to_numpy()[row]))
            if len(gone):
                cut = np.flatnonzero((np.diff(gone, prepend=-2) != 1) | (np.diff(row[gone], prepend=-1) != 0))
                start, end, row = inside[gone[cut]], inside[gone[np.append(cut[1:], len(gone)) - 1]] + LENGTH, row[gone[cut]]
                yield _at_places(asked, row, start, end)


def _at_places(table: pa.Table, row: np.ndarray, start: np.ndarray | int, end: np.ndarray) -> pa.RecordBatch:
    """The ranges from ``start`` to ``end`` of stretches, wherever these stand in their documents."""
    places = table.column("places").combine_chunks().take(pa.array(row))
    times = places.value_lengths().to_numpy()
    at = places.flatten().to_numpy().astype(np.int64)
    start = np.broadcast_to(start, row.shape)
    return _ranges(table, np.repeat(row, times), at + np.repeat(start, times), at + np.repeat(end, times))


def _ranges(table: pa.Table, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    keys = [table.column(k).combine_chunks().take(pa.array(row)) for k in KEY]
    return pa.RecordBatch.from_arrays([*keys, pa.array(start << 32 | end)], [*KEY, "range"])


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text after its repeated ranges are taken out."""
    for piece in _text_slices(batches):
        text, ends = _joined(piece.column("text"))
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        lists = piece.column("ranges")
        both = lists.flatten().to_numpy()
        shift = np.repeat(begins, pc.fill_null(lists.value_lengths(), 0).to_numpy())
        depth = np.zeros(len(text) + 1, dtype=np.int32)
        np.add.at(depth, shift + (both >> 32), 1)
        np.add.at(depth, shift + (both & 0xFFFFFFFF), -1)
        gone = np.cumsum(depth[:-1]) > 0
        own = [gone[a:b] for a, b in zip(begins, ends)]
        kept = [text[a:b][~g].tobytes() for a, b, g in zip(begins, ends, own)]
        spans = [int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for g in own]
        columns = [piece.column("doc_id"), pa.array(ends - begins), pa.array([int(g.sum()) for g in own], pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept (binary).

    A byte of the UTF-8 text is removed if a string of 50 bytes that covers it
    also starts in a document with a smaller ``doc_id`` (an integer). Repeats are
    judged on the texts as given, never across the border of two documents.
    ``kept`` holds the other bytes in order and may cut a character in two;
    ``n_spans`` counts the stretches that were removed. A null text counts as
    empty, and rows without an id come after all others. Rows that share an id
    never remove anything from each other. Other columns are ignored, and an
    empty table gives no rows.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "passages")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("text_hash"), text.cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    # Equal texts are compared once: the one with the smallest id stands for all.
    digests = texts.select(*KEY, F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    digests.join(first, "digest").where("doc > first").select(*KEY, "size").distinct().write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    single = texts.join(copies, KEY, "left_anti")

    # Fewer parts keep more of a document's anchors together in one row.
    anchor_parts = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    anchors = single.mapInArrow(_anchors_of(anchor_parts), f"part int, {KEY_TYPES}, known boolean, grams array<int>")
    repeated = anchors.repartitionById(anchor_parts, "part").mapInArrow(_repeated_anchors, f"{KEY_TYPES}, grams array<int>")
    grams = repeated.groupBy(KEY).agg(F.flatten(F.collect_list("grams")).alias("grams"))
    # This join and the last one deal the texts by the same key, so Spark moves them once.
    stretches = texts.join(grams, KEY).mapInArrow(_shared_stretches, f"bucket int, {KEY_TYPES}, places array<int>, stretch binary")
    buckets = stretches.repartition(parts, "bucket").sortWithinPartitions("bucket")
    found = buckets.mapInArrow(_repeated_ranges, f"{KEY_TYPES}, range bigint")
    found = found.unionByName(copies.where(F.col("size") >= LENGTH).select(*KEY, F.col("size").alias("range")))  # from 0 to the end
    ranges = found.groupBy(KEY).agg(F.collect_list("range").alias("ranges"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(ranges, KEY, "left").mapInArrow(_without_ranges, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
