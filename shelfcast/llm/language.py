"""Language identification with a table of n-gram filters, one bit for each language.

Every language has a Bloom filter of the byte 4-grams that are typical of it.
The filters are stored bit-sliced: one slot holds the same bit of all filters,
so combining the slots that an n-gram hashes to gives every language whose
filter holds it. A text's n-grams are counted for each language, and the counts
are corrected for the share of slots that a filter fills by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.batches import text_slices
from shelfcast.session import run_dir

#: Rows that a filter is learned from, at most, for each language: those with the smallest hash of their id.
DOCS_PER_LANGUAGE = 1500
SLOTS = 1 << 20
HASHES = (0x9E3779B1, 0x85EBCA6B)
#: A 4-gram is typical of a language if it is at least this many times as frequent there as on average.
TYPICAL = 1.6
LEAST_SEEN = 3
UNDETERMINED = "und"
#: Four spaces.
BLANK = 0x20202020


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams of lower-case UTF-8 bytes of all texts, and where each text's start. A text is framed by spaces."""
    encoded = [(" " + t.lower() + "   ").encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    letter = (raw >= 97) & (raw <= 122) | (raw >= 128)
    plain = np.where(letter, raw, 32).astype(np.uint32)  # digits and marks say nothing about a language
    grams = plain[:-3] | plain[1:-2] << 8 | plain[2:-1] << 16 | plain[3:] << 24
    return grams, np.cumsum([0, *(len(e) for e in encoded[:-1])])


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint32(32 - (SLOTS.bit_length() - 1))
    mixed = grams ^ (grams >> np.uint32(15))
    return [(mixed * np.uint32(h)) >> shift for h in HASHES]


@dataclass
class LanguageFilters:
    """Learned filters: ``masks`` has a row for each slot, with a word for every 64 languages and a bit for each."""

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray
    typical_rate: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Evidence of each text (row) for each language (column), adding up to 1, or 0 without any."""
        grams, starts = _grams(texts)
        first, second = _slots(grams)
        found = (self.masks[first] & self.masks[second]).T.copy()
        total = np.diff([*starts, len(grams)])
        blank = np.add.reduceat(grams == BLANK, starts)
        evidence = np.zeros((len(texts), len(self.languages)))
        for n in range(len(self.languages)):
            hits = np.add.reduceat((found[n // 64] >> np.uint64(n % 64) & np.uint64(1)).astype(np.int32), starts)
            chance = self.by_chance[n]
            evidence[:, n] = np.maximum(0, hits - chance * (total - blank)) / (1 - chance) / self.typical_rate[n]
        return evidence / np.maximum(evidence.sum(axis=1, keepdims=True), 1e-9)


def learn_filters(labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageFilters:
    """Learns from ``text`` and ``lang`` of at most ``per_language`` rows of each language (rows lacking one are ignored).

    Tasks reduce the sampled texts to n-gram counts, and Spark tells which are
    typical of a language. The driver receives the finished slots, 8 MB at most
    for every 64 languages.
    """
    known = labelled.where("lang is not null").select("doc_id", "lang", "text")
    shares = {r.lang: min(1.0, per_language / r.rows) for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 1), np.uint64), np.zeros(0), np.ones(0))
    table = [(n, lang, shares[lang]) for n, lang in enumerate(languages)]
    numbered = F.broadcast(labelled.sparkSession.createDataFrame(table, "number int, lang string, share double"))
    sampled = known.join(numbered, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            numbers = part.column("number").to_numpy()
            for number in np.unique(numbers):
                grams, seen = np.unique(_grams([texts[row] for row in np.flatnonzero(numbers == number)])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), number)), pa.array(grams.astype(np.int64)), pa.array(seen)], ["number", "gram", "seen"])

    counts = sampled.select("number", "text").mapInArrow(count, "number int, gram bigint, seen bigint").groupBy("number", "gram").agg(F.sum("seen").alias("seen"))
    counts = counts.where((F.col("seen") >= LEAST_SEEN) & (F.col("gram") != BLANK))
    work = run_dir(labelled.sparkSession, "languages")
    counts.write.parquet(f"{work}/counts")
    counts = labelled.sparkSession.read.parquet(f"{work}/counts")
    totals = counts.groupBy("number").agg(F.sum("seen").alias("total"))
    rates = counts.join(F.broadcast(totals), "number").select("number", "gram", (F.col("seen") / F.col("total")).alias("rate"))
    average = rates.groupBy("gram").agg((F.sum("rate") / len(languages)).alias("average"))
    typical = rates.join(average, "gram").where(F.col("rate") >= (TYPICAL if len(languages) > 1 else 0) * F.col("average"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            slots = np.concatenate(_slots(batch.column("gram").to_numpy().astype(np.uint32))).astype(np.int64)
            bits = np.uint64(1) << (number % 64).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.tile(number // 64, len(HASHES))), pa.array(np.tile(bits, len(HASHES)).view(np.int64))], ["slot", "word", "bits"])

    found = typical.select("number", "gram").mapInArrow(place, "slot bigint, word int, bits bigint").groupBy("slot", "word").agg(F.bit_or("bits").alias("bits")).toPandas()
    masks = np.zeros((SLOTS, (len(languages) + 63) // 64), dtype=np.uint64)
    masks[found["slot"], found["word"]] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    filled = np.array([np.mean(masks[:, n // 64] >> np.uint64(n % 64) & np.uint64(1)) for n in range(len(languages))])
    usual = dict(typical.groupBy("number").agg(F.sum("rate")).collect())
    return LanguageFilters(languages, masks, filled ** len(HASHES), np.array([max(usual.get(n, 0.0), 1e-3) for n in range(len(languages))]))


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to the rows of ``docs``, from their whole texts.

    A text that is null or has no letter is ``und`` with score 0, as is any text
    if no language was learned. Ties go to the language first in the alphabet.
    Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # one word for each slot and 64 languages
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, texts in text_slices(batches):
            lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            if known.languages:
                scores = known.scores(texts)
                best, top = scores.argmax(axis=1), scores.max(axis=1)
                names = np.array(known.languages, dtype=object)[best]
            else:
                names, top, lettered = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), lettered & False
            columns = [*part.columns, pa.array(np.where(lettered, names, UNDETERMINED), pa.string()), pa.array(np.where(lettered, top, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning, by a checksum of the id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    filters = learn_filters(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
