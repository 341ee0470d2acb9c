"""Near duplicates: a chosen-path join of texts whose word shingles overlap.

Texts are compared by the Jaccard similarity of their runs of five words. The
join finds similar texts without comparing all: each run of it samples one
shared token of every text and splits the texts by it. Buckets that stay large
are split again on further sampled tokens, unless their members are alike
anyway; small and uniform buckets are compared whole. A pair as similar as the
threshold can be split apart by chance, the more so the longer its path, so the
join repeats for every text until the chance of having missed such a partner in
all runs is below the target. Tokens are sampled from a signature of the
smallest hashed shingles, whose agreement is the similarity.

Copies are joined as one text. Links are counted inside the bucket where a pair
first meets, so no table of all pairs exists, and each is checked on the
complete texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import group_bounds, in_block_pairs, list_column, may_meet, smallest_reachable, text_slices, whole_groups
from shelfcast.llm.components import connected_components
from shelfcast.llm.words import runs, word_codes
from shelfcast.session import run_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Chance of finding a pair that is just as similar as the threshold; more similar pairs are missed less often.
RECALL = 0.9999
SIGNATURE = 64
BUCKET_TEXTS = 256
BUCKET_SHINGLES = 400_000
#: A bucket is uniform if two of its members share a sampled token at least this often.
UNIFORM = 0.5


def shingle_set(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct runs of ``width`` words of a text, sorted; a shorter text is one run."""
    return np.unique(runs(word_codes().of(text), width))


def _signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(least, (short[start : start + 4096, None] * factors + offsets).min(axis=0), out=least)
    return least.view(np.int32)


def _signed(docs: DataFrame, width: int, places: int = SIGNATURE, seed: int = 5) -> DataFrame:
    """doc_id, digest of the shingle set, number of shingles and signature; a text without words has no digest."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1 << 31, size=places, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(1 << 32, size=places, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            digests, sizes, signatures = [], [], np.zeros((len(texts), places), dtype=np.int32)
            for row, text in enumerate(texts):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    signatures[row] = _signature(shingles, factors, offsets)
            columns = [part.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), list_column(signatures, places)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "shingles", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id bigint, digest binary, shingles bigint, signature array<int>")


def _token(path: Column, place: Column) -> Column:
    """The next bucket on a path: the path so far and the text's token at the sampled place."""
    return F.xxhash64(path, place, F.get("signature", place))


def _buckets(texts: DataFrame, batch: range, depth: int, places: int, work: str) -> tuple[DataFrame, DataFrame]:
    """Every text's final bucket in each run of the batch, if it shares it with others, and the longer paths.

    The first table has node, run, bucket, members and words; the second has
    node and run, once for every token that was sampled after the first. Every
    run has ``depth`` of the signature's ``places`` for itself, and goes on to
    those of the next run only on a longer path.
    """
    spark = texts.sparkSession

    def place(run: Column, level: int) -> Column:
        return F.pmod((run - batch.start) * depth + level, F.lit(places)).cast("int")

    first = F.explode(F.transform(F.sequence(F.lit(batch.start), F.lit(batch.stop - 1)), lambda r: F.struct(r.alias("run"), _token(r, place(r, 0)).alias("bucket"))))
    opened = texts.select("node", "shingles", first.alias("at")).select("node", "shingles", "at.run", "at.bucket")
    found, longer, level = None, opened.select("node", "run").where(F.lit(False)), 0
    while True:
        shared = opened.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("shingles").alias("words")).where("members > 1")
        opened.join(shared, "bucket").write.parquet(f"{work}/level{level}")
        sized = spark.read.parquet(f"{work}/level{level}").select("node", "run", "bucket", "members", "words", "shingles")
        small = (F.col("members") <= BUCKET_TEXTS) & (F.col("words") <= BUCKET_SHINGLES)
        found = sized.where(small) if found is None else found.unionByName(sized.where(small))
        large = sized.where(~small)
        if large.isEmpty():
            return found.drop("shingles"), longer
        level += 1
        # Sample one more token for each large bucket, and see how often two members share it.
        split = large.join(texts.select("node", "signature"), "node").withColumn("next", _token(F.col("bucket"), place(F.col("run"), level))).drop("signature")
        split.write.parquet(f"{work}/split{level}")
        split = spark.read.parquet(f"{work}/split{level}")
        alike = split.groupBy("bucket", "next", "members").count().groupBy("bucket").agg(F.sum((F.col("count") / F.col("members")) ** 2).alias("alike"))
        judged = split.join(alike, "bucket")
        found = found.unionByName(judged.where(F.col("alike") >= UNIFORM).select(sized.columns))
        judged.where(F.col("alike") < UNIFORM).select("node", "shingles", "run", F.col("next").alias("bucket")).write.parquet(f"{work}/opened{level}")
        opened = spark.read.parquet(f"{work}/opened{level}")
        longer = longer.unionByName(opened.select("node", "run"))


def _all_buckets(texts: DataFrame, docs: DataFrame, width: int, threshold: float, recall: float, work: str) -> tuple[DataFrame, int]:
    """The buckets of as many runs as the recall takes, and the number of runs.

    A pair at the threshold stays together over a path of ``n`` tokens with a
    chance of ``threshold ** n``. One batch of runs is enough for paths of up to
    two tokens; texts whose paths were longer go on to the next batch, with a
    new signature from other hash functions. Runs are independent as long as
    they sample different places, so a run whose path was longer than its own
    places does not count, and the next signature has more of them.
    """
    spark = texts.sparkSession
    size = math.ceil(math.log(1 - recall) / math.log(1 - threshold**2))
    short = math.log(1 - threshold)
    places, depth = SIGNATURE, max(1, SIGNATURE // size)
    going, missed, found, done = texts, texts.select("node", F.lit(0.0).alias("missed")), None, 0
    while True:
        folder = f"{work}/runs{done}"
        buckets, longer = _buckets(going, range(done, done + size), depth, places, folder)
        buckets.write.parquet(f"{folder}/buckets")
        buckets = spark.read.parquet(f"{folder}/buckets")
        found = buckets if found is None else found.unionByName(buckets)
        done += size
        tokens = longer.groupBy("node", "run").agg((F.count(F.lit(1)) + 1).alias("tokens"))
        apart = F.when(F.col("tokens") <= depth, F.log(1 - F.pow(F.lit(threshold), F.col("tokens")))).otherwise(0.0)
        extra = tokens.groupBy("node").agg(F.sum(apart - short).alias("extra"), F.max("tokens").alias("longest"))
        chance = (F.col("missed") + size * short + F.col("extra")).alias("missed")
        missed.select("node", "missed").join(extra, "node").select("node", chance, "longest").where(F.col("missed") > math.log(1 - recall)).write.parquet(f"{folder}/missed")
        missed = spark.read.parquet(f"{folder}/missed")
        longest = missed.agg(F.max("longest")).first()[0]
        if longest is None:
            return found, done
        if longest > depth:
            depth = 2 * longest
            places = size * depth
        again = texts.join(missed, "node", "left_semi").select("node", "digest")
        fresh = _signed(docs.join(again.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), width, places, 5 + done)
        fresh.withColumnRenamed("doc_id", "node").join(again, ["node", "digest"], "left_semi").dropDuplicates(["node", "digest"]).write.parquet(f"{folder}/signed")
        going = spark.read.parquet(f"{folder}/signed")


def _first_meeting(buckets: np.ndarray, run: int, pairs: np.ndarray) -> np.ndarray:
    """Of the masked pairs, those that shared no bucket in an earlier run."""
    for earlier in range(run):
        own = buckets[:, earlier]
        pairs = pairs & ((own[:, None] != own[None, :]) | (own[:, None] == 0))
    return pairs


def _lists(table: pa.Table, column: str, width: int) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def similar_enough(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Symmetric mask of the pairs of sorted sets whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), dtype=np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        common += held @ held.T
    total = sizes[:, None] + sizes[None, :] - common
    alike = common >= threshold * total - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """One row for each row of ``docs``: doc_id, class_id (the smallest doc_id that links reach) and n_links.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``threshold``; ``n_links`` counts the others that a
    document links with, exact copies included. Case and marks are ignored, and
    a text shorter than a shingle is one shingle. A null or empty text, or one
    of marks alone, links with nothing. Repeated rows count as copies; if an id
    comes with several texts, one of them stands for it. Other columns are
    ignored; an empty table gives no rows. ``doc_id`` must be an integer.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "near-duplicates")
    _signed(docs, width).write.parquet(f"{work}/signed")
    signed = spark.read.parquet(f"{work}/signed")
    copies = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("shingles").alias("shingles"), F.first("signature").alias("signature")
    )
    copies.write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")

    buckets, runs_ = _all_buckets(texts, docs, width, threshold, recall, work)
    paths = buckets.groupBy("node").agg(*(F.max(F.when(F.col("run") == r, F.col("bucket"))).alias(f"b{r}") for r in range(runs_)))
    paths = paths.select("node", F.array(*(F.coalesce(f"b{r}", F.lit(0).cast("long")) for r in range(runs_))).alias("buckets"))
    members = buckets.join(texts.select("node", "copies", "signature").join(paths, "node"), "node")
    blocks = F.ceil(F.greatest(F.col("members") / BUCKET_TEXTS, F.col("words") / BUCKET_SHINGLES))
    pieces = in_block_pairs(members, F.col("bucket"), F.col("node"), blocks).select("piece", "side", "run", "node", "copies", "buckets", "signature")
    # Signatures agree on a share of their places that strays little from the similarity: this leaves over four standard deviations.
    near = threshold - 4.5 * math.sqrt(threshold * (1 - threshold) / SIGNATURE)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            bounds = group_bounds(table.column("piece").to_numpy())
            side, run = table.column("side").to_numpy(), table.column("run").to_numpy()
            signatures, paths_ = _lists(table, "signature", SIGNATURE), _lists(table, "buckets", runs_)
            keep = np.zeros(len(side), dtype=bool)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                own = signatures[lo:hi]
                alike = np.zeros((hi - lo, hi - lo), dtype=np.uint8)
                for place in range(SIGNATURE):
                    alike += own[:, place, None] == own[None, :, place]
                pairs = _first_meeting(paths_[lo:hi], run[lo], may_meet(side[lo:hi]) & (alike >= near * SIGNATURE))
                keep[lo:hi] = pairs.any(axis=0) | pairs.any(axis=1)
            yield from table.drop_columns(["signature"]).filter(pa.array(keep)).to_batches()

    kinds = "piece bigint, side int, run int, node bigint, copies bigint, buckets array<bigint>"
    pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(candidates, kinds).write.parquet(f"{work}/candidates")
    with_text = spark.read.parquet(f"{work}/candidates").join(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            bounds = group_bounds(table.column("piece").to_numpy())
            nodes, weights, links = [], [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                group = table.slice(lo, hi - lo)
                node, once = np.unique(group.column("node").to_numpy(), return_index=True)
                side, copies_ = group.column("side").to_numpy()[once], group.column("copies").to_numpy()[once]
                sets = [shingle_set(t or "", width) for t in group.column("text").take(pa.array(once)).to_pylist()]
                pairs = _first_meeting(_lists(group, "buckets", runs_)[once], group.column("run")[0].as_py(), may_meet(side) & similar_enough(sets, threshold))
                both = pairs | pairs.T
                linked = both.any(axis=1)
                nodes.append(node[linked])
                weights.append((both @ copies_)[linked])
                links.append(node[smallest_reachable(both)][linked])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (nodes, links, weights)], ["a", "b", "links"])

    with_text.repartition("piece").sortWithinPartitions("piece").mapInArrow(link, "a bigint, b bigint, links bigint").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    found = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")).join(connected_components(links.select("a", "b")), "node")
    classes = texts.select("digest", "node", "copies").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of links."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
