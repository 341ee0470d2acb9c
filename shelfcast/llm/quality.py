"""Text quality: a generalised additive model with pairwise interactions.

The score of a text is a sum of small tables, one for each feature and one for
each of a few pairs of features, so every score can be read off as parts.
Boosting goes round the features again and again and adds a shallow tree on one
feature at a time; the trees of a feature add up to its table. Scoring looks up
the bins of a whole batch of texts and adds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.batches import list_column, text_slices

#: About how many labelled rows the model is fitted on at most, chosen by a hash of the id.
TRAINING_ROWS = 20_000
GOOD = 0.7
FEATURES = (
    "log_length", "letters", "capitals", "digits", "marks", "rare_marks", "blanks", "lines",
    "word_length", "distinct_words", "commonest_word", "repeated_next", "words_with_rare_marks",
)
BINS, COARSE_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 60, 6
RATE, SMOOTHING = 0.15, 1.0


def _kinds() -> np.ndarray:
    """For every byte: 0 letter, 1 capital, 2 digit, 3 usual mark, 4 rare mark, 5 blank, 6 line end."""
    kind = np.full(256, 4, dtype=np.uint8)
    for n, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"", b" \t\r", b"\n")):
        kind[list(chars)] = n
    return kind


KINDS = _kinds()


def _word_features(text: str) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return 0.0, 0.0, 0.0, 0.0, 0.0
    seen, n = Counter(words), len(words)
    odd = sum(count for word, count in seen.items() if not word[-1].isalnum() and word[-1] not in ".,;:?'\"-()")
    # Longer texts repeat more words, so the distinct ones are set against a power of the length.
    return len(text) / n, len(seen) / n**0.8, max(seen.values()) / n, sum(map(eq, words, words[1:])) / n, odd / n


def features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros only."""
    encoded = [t.encode("utf-8", "replace") + b" " for t in texts]
    kinds = KINDS[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    sizes = np.array([len(e) for e in encoded])
    starts = np.cumsum(sizes) - sizes
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(7)], axis=1)
    counts[:, 5] -= 1  # the blank that frames each text
    letters, capitals = counts[:, 0] + counts[:, 1], counts[:, 1]
    n = np.maximum(sizes - 1, 1)
    shares = (letters / n, capitals / np.maximum(letters, 1), counts[:, 2] / n, counts[:, 3] / n, counts[:, 4] / n, counts[:, 5] / n, counts[:, 6] / n)
    return np.column_stack([np.log1p(sizes - 1), *shares, np.array([_word_features(t) for t in texts])])


@dataclass
class AdditiveModel:
    """``edges`` cut each feature into bins; ``tables`` and ``pairs`` hold what each bin or pair of bins adds to the log-odds."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of features."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        if self.pairs:
            bins = _bin(x, self.coarse)
            for (a, b), table in self.pairs.items():
                total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _cuts(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]


def _bin(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T)], axis=1)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a row of bins, and the first bin behind it (0: none helps)."""
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if not len(left):
        return 0.0, 0
    all_, all_weight = slope.sum(), weight.sum()
    gain = left**2 / (left_weight + SMOOTHING) + (all_ - left) ** 2 / (all_weight - left_weight + SMOOTHING) - all_**2 / (all_weight + SMOOTHING)
    best = int(gain.argmax())
    return (float(gain[best]), best + 1) if gain[best] > 1e-9 else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over the bins of one feature: the step of each bin."""
    cut = _best_cut(slope, weight)[1] if depth else 0
    if not cut:
        return np.full(len(slope), slope.sum() / (weight.sum() + SMOOTHING))
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of the first feature with one of the second on either side: its gain, and the step of each pair of bins."""

    def gain(cut: int) -> float:
        return sum(_best_cut(slope[rows].sum(axis=0), weight[rows].sum(axis=0))[0] for rows in (slice(0, cut), slice(cut, None)))

    gains = [gain(cut) for cut in range(1, len(slope))] or [gain(1)]
    cut, step = int(np.argmax(gains)) + 1, np.zeros_like(slope)
    for rows in (slice(0, cut), slice(cut, None)):
        step[rows] = _tree(slope[rows].sum(axis=0), weight[rows].sum(axis=0), 1)
    return max(gains), step


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fits the model to features ``x`` and labels ``y`` (0 or 1); without both labels, the smoothed share of 1 is every score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(math.log(share / (1 - share)))
    if len(set(y.tolist())) < 2:
        return model
    model.edges, model.coarse = _cuts(x, BINS), _cuts(x, COARSE_BINS)
    bins, coarse = _bin(x, model.edges), _bin(x, model.coarse)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            slope, weight = (np.bincount(bins[:, j], v, len(table)) for v in gradient())
            step = RATE * _tree(slope, weight)
            table += step
            total += step[bins[:, j]]

    def pair_sums(a: int, b: int) -> list[np.ndarray]:
        shape = (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)
        cell = coarse[:, a] * shape[1] + coarse[:, b]
        return [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in gradient()]

    gains = {(a, b): _pair_tree(*pair_sums(a, b))[0] for a, b in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {(a, b): np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)) for a, b in chosen}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            step = RATE * _pair_tree(*pair_sums(a, b))[1]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fits the model to the texts of about ``rows`` labelled documents at most.

    Rows without a quality label are ignored. Features are computed in tasks;
    the driver gets one short row of numbers for each sampled document.
    """
    marked = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    share = min(1.0, rows / max(1, marked.count()))

    def chosen(table: DataFrame) -> DataFrame:
        return table.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    sampled = chosen(docs.select("doc_id", "text")).join(chosen(marked), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([list_column(features(texts), len(FEATURES)), part.column("quality")], ["x", "y"])

    found = sampled.mapInArrow(measure, "x array<double>, y double").toPandas()
    if found.empty:
        return AdditiveModel()
    return fit(np.stack(found["x"].to_list()), found["y"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) to every row of ``docs``, from its whole text.

    A null text is scored as an empty one. An existing ``score`` is replaced. A
    model that was fitted to no rows scores 0.5.
    """
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(features(texts)))], [*part.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
