"""Clusters and codes of embeddings, and passage removal, against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfcast.llm import balls, repeated_passages, suffixes, vector_clusters, vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int, cluster string, code string, planes int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    made = [(n, (rng.normal(size=64) * 0.2 + n % 5 * 0.1).astype(np.float32).tolist(), n % 7 if n % 11 else None) for n in range(300)]
    copies = [(300 + n, made[n][1], 3) for n in range(20)]  # ties
    odd = [(400, None, 1), (401, [float("nan")] * 64, 1), (402, [None] + [0.5] * 63, 1), (403, [float("inf")] * 64, 1), (404, [], 1), (405, [0.0] * 64, None)]
    return [(*row, "x", "y", 3) for row in [*made, *copies, *odd, made[0]]]  # one row comes twice


def _usable(rows, length=64):
    return [r for r in rows if r[1] is not None and len(r[1]) == length and all(x is not None and np.isfinite(x) for x in r[1])]


def test_clusters_equal_plain_arithmetic(spark, vectors):
    rows = _usable(vectors)
    whole = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * 64).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), i))[:16]
    centroids = whole[first].copy()
    distances = lambda: ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(3):
        own = distances().argmin(axis=1)
        for k in set(own.tolist()):
            centroids[k] = whole[own == k].sum(axis=0) // (own == k).sum()
    own, least = distances().argmin(axis=1), distances().min(axis=1)
    found = vector_clusters.cluster_vectors(spark.createDataFrame(vectors, VECTORS).repartition(5)).collect()
    expected = sorted((r[0], int(k), int(d), int(least[own == k].sum()), int(least.sum()), centroids[k].tolist()) for r, k, d in zip(rows, own, least))
    assert sorted(map(tuple, found)) == expected


def test_bit_planes_keep_every_number():
    whole = np.random.default_rng(2).integers(-(1 << 27), 1 << 27, (50, 64))
    planes = vector_clusters.bit_planes(whole, 28)
    assert (vector_clusters.from_planes(planes) == whole).all()
    assert (vector_clusters.dot_products(planes, planes[:7]) == whole @ whole[:7].T).all()


def test_codes_equal_plain_arithmetic(spark, vectors):
    rows = sorted(_usable(vectors), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * 256).astype(np.int64)
    pieces = whole.reshape(len(rows), 16, 4).transpose(1, 0, 2)
    books = pieces[:, :64].copy()
    distances = lambda: ((pieces[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    for _ in range(2):
        own = distances().argmin(axis=2)
        for part, entry in {(p, int(e)) for p in range(16) for e in own[p]}:
            books[part, entry] = pieces[part][own[part] == entry].sum(axis=0) // (own[part] == entry).sum()
    table = [r for r in vectors if r[1] != []]
    codes, found = vector_codes.encode_vectors(spark.createDataFrame(table, VECTORS).repartition(5))
    assert (found == books).all()
    expected = sorted((r[0], codes_.tolist(), int(e)) for r, codes_, e in zip(rows, distances().argmin(axis=2).T, distances().min(axis=2).sum(axis=0)))
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == expected


def test_trees_find_the_nearest_entry_of_every_piece(monkeypatch):
    monkeypatch.setattr(balls, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(4)
    for parts in (rng.integers(-40, 40, (3, 500, 2)), rng.integers(0, 2, (2, 90, 1)), np.zeros((2, 6, 3), np.int64)):
        tree, books = balls.build(parts), parts[:, ::7].copy()
        owned, _, single, _ = balls.nearest_entries(parts, tree, books, each=False)
        assert tree.sums[owned, 0].sum() + len(single) == parts.shape[0] * parts.shape[1]
        _, _, places, entries = balls.nearest_entries(parts, tree, books, each=True)
        found = np.full(parts.shape[:2], -1)
        found[places // parts.shape[1], tree.order[places]] = entries
        assert (found == ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)).all()


def test_empty_tables_give_no_clusters_codes_or_texts(spark, vectors):
    none = spark.createDataFrame([], VECTORS)
    assert vector_clusters.cluster_vectors(none).count() == 0
    assert vector_codes.encode_vectors(none)[0].count() == 0
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    few = spark.createDataFrame(vectors[:3], VECTORS)  # fewer vectors than centroids and entries
    assert {r.distance for r in vector_clusters.cluster_vectors(few).collect()} == {0}
    assert {r.error for r in vector_codes.encode_vectors(few)[0].collect()} == {0}


def _plain_removal(rows):
    """The bytes that are left of each text, and how many went in how many stretches."""
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            piece = raw[k : k + 50]
            first[piece] = min(first.get(piece, doc_id), doc_id)
    for doc_id, text in rows:
        raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 49):
            gone[k : k + 50] |= first[raw[k : k + 50].tobytes()] < doc_id
        yield doc_id, len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), raw[~gone].tobytes()


@pytest.mark.parametrize("tasks", [1, 40])  # copies meet in one slice, or in the buckets
def test_passages_equal_a_search_of_all_strings(spark, tasks):
    rng = random.Random(9)
    letters = lambda n, of="abcdeé ": "".join(rng.choices(of, k=n))
    shared = [letters(n) for n in (40, 49, 50, 51, 60, 90, 300)] + ["a" * 120, "ab" * 70, "x\x00" * 40]
    texts = ["".join(rng.choice([letters(rng.randrange(60)), rng.choice(shared)]) for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    texts += [texts[3], texts[3], None, "", "a", "a" * 5000, letters(60_000), shared[6] * 3]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    table = spark.createDataFrame([(*r, "t", 1) for r in [*rows, rows[0]]], "doc_id bigint, text string, kept string, doc int").repartition(tasks)
    found = repeated_passages.remove_repeated_passages(table).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in found) == sorted([*_plain_removal(rows), next(x for x in _plain_removal(rows) if x[0] == rows[0][0])])


def test_suffixes_that_tie_for_long_are_still_in_order():
    rng = np.random.default_rng(7)
    text = np.tile(rng.integers(97, 99, 70).astype(np.uint8), 12)
    text[rng.integers(0, len(text), 9)] = 100
    starts = np.arange(len(text) - suffixes.LENGTH)
    order, differs = suffixes.sort_suffixes(text, starts)
    heads = [text[s : s + suffixes.LENGTH].tobytes() for s in order]
    assert sorted(order) == starts.tolist() and heads == sorted(heads)
    assert differs.tolist() == [True, *(a != b for a, b in zip(heads, heads[1:]))]
