"""Every text and embedding operator against a plain version of itself, on small rows made up for the tests.

The rows hold null and empty texts, repeated rows, ties, a very long text and
further columns whose names clash with those the operators add.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import decontaminate, language, licenses, near_duplicates, packing, personal_data, quality, sharding, token_counts, vector_links
from shelfcast.llm.tokens import tokenizer_path, word_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, node string, label string"
VOCABULARY = {"en": "the of and house river window green quickly under morning", "de": "der die und haus fluß fenster grün schnell unter morgen"}


def _prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    stems = VOCABULARY[lang].split()
    return " ".join(rng.choice(stems) + rng.choice(["", "", "s", "en", "ly", "ing"]) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(3)
    texts = [_prose(rng, lang) for lang in ("en", "de") for _ in range(40)]
    edited = [t.replace("river", "stream", 1).upper() for t in texts[:6]]
    odd = [None, "", "  \n", "!!! ***", "word", "word", "Zürich 東京 😀", _prose(rng, words=60_000)]
    made = [*texts, *texts[:5], *edited, *odd]
    return [(n, t, "de" if 40 <= n < 80 else "en") for n, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    full = [(n, t, lang, "s", None, "x", "y", "z", "w") for n, t, lang in rows]
    return spark.createDataFrame([*full, full[0]], SCHEMA).repartition(4)  # one row comes twice


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_gives_every_token_back(docs, none, rows):
    assert packing.pack(none).count() == 0
    packed = packing.pack(docs.dropDuplicates(["doc_id"])).toPandas()
    assert packed.sequence_id.is_unique and set(packed.offset) == {0}
    assert all(n <= 2048 and n & (n - 1) == 0 for n in packed.length)
    encoder = word_ids(tokenizer_path()).tokenizer
    for doc_id, text, _ in rows:
        own = packed[packed.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}


def test_word_by_word_ids_equal_those_of_the_whole_text():
    rng, words = random.Random(1), word_ids(tokenizer_path())
    for _ in range(300):
        text = "".join(rng.choice(["a", "É", "don't", " ", "\n", "\x1d", "12", ".", ",", "ΑΣ", "́", "<|endoftext|>", "İ", " ", "x,"]) for _ in range(20))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, none):
    assert sharding.assign_shards(none, 4).count() == 0
    short = docs.where("text is null or length(text) < 10000")
    found = sharding.assign_shards(short, 4).toPandas()
    assert len(found) == short.count()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 20
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert found.groupby(["text_crc32", "size"]).shard.nunique().max() == 1


def test_languages_of_held_out_texts(docs, none):
    learned = language.learn_filters(docs.where("doc_id % 4 <> 0 and doc_id < 80"))
    found = {r.doc_id: r for r in language.identify(docs, learned).select("doc_id", "lang", "lang_pred", "score").collect()}
    held_out = [r for n, r in found.items() if n % 4 == 0 and n < 80]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[n].lang_pred for n in range(91, 95)] == ["und"] * 4
    assert language.identify(none, learned).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.learn_filters(none)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, none):
    rng = random.Random(5)
    good = [(n, _prose(rng)) for n in range(0, 300, 2)]
    bad = [(n, " ".join(w.upper() + "!!" for w in _prose(rng).split()) if n % 4 == 1 else "word " * 50) for n in range(1, 300, 2)]
    table = spark.createDataFrame([*good, *bad, (999, None)], "doc_id bigint, text string")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("quality"))
    model = quality.learn_quality(table, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert all((scores[n] >= 0.7) == (n % 2 == 0) for n in range(200, 300))
    assert 0 <= scores[999] <= 1
    assert quality.score_quality(none, model).count() == 0
    assert {r.score for r in quality.score_quality(table, quality.learn_quality(table, labels.limit(0))).collect()} == {0.5}


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit(x[:2000], y[:2000]).scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, none, rows):
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs.dropDuplicates(["doc_id"])).collect()}
    sets = {n: set(near_duplicates.shingle_set(t or "").tolist()) for n, t, _ in rows}
    links = {n: {m for m in sets if m != n and s and len(s & sets[m]) >= 0.8 * len(s | sets[m])} for n, s in sets.items()}
    assert {n: r.n_links for n, r in found.items()} == {n: len(s) for n, s in links.items()}
    for n, near in links.items():
        assert found[n].class_id <= n and all(found[m].class_id == found[n].class_id for m in near)


def test_a_large_group_of_near_copies_is_linked_in_blocks(spark):
    rng = random.Random(8)
    base = _prose(rng, words=200).split()
    texts = [(n, " ".join(base[: n % 200] + [f"edit{n}"] + base[n % 200 + 1 :])) for n in range(600)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id bigint, text string")).toPandas()
    assert set(found.class_id) == {0} and set(found.n_links) == {599}


def test_texts_that_share_a_passage_take_longer_paths_and_more_runs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", 4)
    monkeypatch.setattr(near_duplicates, "UNIFORM", 0.9)
    taken, every_bucket = [], near_duplicates._all_buckets
    monkeypatch.setattr(near_duplicates, "_all_buckets", lambda *given: taken.append(every_bucket(*given)) or taken[-1])
    rng = random.Random(6)
    passage = _prose(rng, words=160)
    texts = [f"{passage} {_prose(rng, words=60)}" for _ in range(150)]
    texts += [t.rsplit(" ", 1 + n % 22)[0] for n, t in enumerate(texts)]  # up to a similarity of about 0.9 and more
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    links = [sum(len(s & o) >= 0.8 * len(s | o) for o in sets) - 1 for s in sets]
    assert {r.doc_id: r.n_links for r in found.collect()} == dict(enumerate(links))
    assert taken[0][1] > 10 and 1 <= min(links) < 5


def test_runs_with_paths_of_ten_tokens_sample_places_of_their_own(spark, monkeypatch):
    taken = []

    def ten_tokens(texts, batch, depth, places, work):
        taken.append((len(batch) * depth <= places and depth >= 10, set(texts.first()["signature"])))
        runs = spark.range(batch.start, batch.stop).select(F.col("id").alias("run"))
        return runs.limit(0), texts.select("node").crossJoin(runs).crossJoin(spark.range(9)).select("node", "run")

    monkeypatch.setattr(near_duplicates, "_buckets", ten_tokens)
    docs = spark.createDataFrame([(1, _prose(random.Random(1)))], "doc_id bigint, text string")
    texts = near_duplicates._signed(docs, 5).withColumnRenamed("doc_id", "node")
    near_duplicates._all_buckets(texts, docs, 5, 0.8, 0.9, tempfile.mkdtemp(prefix="shelfcast-runs-"))
    assert len(taken) >= 7 and all(own for own, _ in taken)
    assert all(len(a & b) <= 2 for (_, a), (_, b) in itertools.combinations(taken, 2))


def test_personal_data_equals_plain_expressions(spark, docs, none):
    rng = random.Random(2)
    parts = ["a", "@", ".", "1", "45", "+", " ", "-", "(", ")", "b.c", "é", "_", "😀", "4111111111111111", "0", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    texts += ["", "1.2.3.4.5.6.7.8", "a@b.c_d@e.f", " ".join(["me@x.org"] * 600), "1 " * 40_000, "+" + "(" * 40_000]
    folder = tempfile.mkdtemp(prefix="shelfcast-personal-")
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")

    def luhn(text: str) -> bool:
        digits = [int(c) for c in reversed(text) if c.isdigit()]
        return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0

    plain = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", luhn),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    )
    for row in personal_data.document_personal_data(spark, folder).collect():
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, valid) in enumerate(plain) for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0]))
        assert row.base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(), texts[row.doc_id][:80]
    assert personal_data.find_personal_data(none).count() == 0
    assert personal_data.find_personal_data(docs).count() == docs.count()


def test_validators_and_context_decide_what_is_masked(spark):
    # Made-up numbers: a valid and an invalid account, and one number with and without a word that explains it.
    texts = ["Pay GB82 WEST 1234 5698 7654 32 now", "Pay GB83 WEST 1234 5698 7654 32 now", "her ssn 123-45-6789", "part 123-45-6789", "write to me@x.org"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    masked = [r.text for r in personal_data.mask_personal_data(table).orderBy("doc_id").collect()]
    assert masked == ["Pay [IBAN] now", texts[1], "her ssn [NATIONAL_ID]", texts[3], "write to [EMAIL]"]


def test_account_numbers_before_capitals_and_lists_of_national_ids(spark):
    # Made-up numbers.
    masked = {
        "DE89370400440532013000 Please pay": "[IBAN] Please pay",
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "[IBAN] BIC COBADEFFXXX",
        "her ssn 123-45-6789, his 223-45-6789": "her ssn [NATIONAL_ID], his [NATIONAL_ID]",
        "123-45-6789 (SSN)": "[NATIONAL_ID] (SSN)",
        f"ssn 123-45-6789{' and' * 12} 223-45-6789": f"ssn [NATIONAL_ID]{' and' * 12} 223-45-6789",
    }
    table = spark.createDataFrame(list(enumerate(masked)), "doc_id int, text string")
    assert [r.text for r in personal_data.mask_personal_data(table).orderBy("doc_id").collect()] == list(masked.values())
    assert [len(r.spans) for r in personal_data.find_personal_data(table).orderBy("doc_id").collect()] == [1, 1, 2, 1, 1]


def test_edited_benchmark_items_are_found_and_other_texts_are_not(spark, docs, none):
    rng = random.Random(9)
    items = [(n, " ".join(f"{rng.choice('bcdfg')}{rng.randrange(400)}" for _ in range(30))) for n in range(20)] + [(50, None), (51, ""), (52, "the of")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    planted = []
    for n, text in items[:20]:
        words = text.split()
        for k in range(3, 30, 9):
            words[k] = "changed"
        planted.append((1000 + n, f"{_prose(rng)} {' '.join(words).upper()} {_prose(rng)}"))
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id bigint, text string"))
    found = decontaminate.contaminated_documents(table, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000 + n, n) for n in range(20)}
    assert decontaminate.contaminated_documents(none, benchmark).count() == 0
    assert decontaminate.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_items_with_two_known_runs_are_found(spark):
    benchmark = spark.createDataFrame([(1, "amber violin harbour"), (2, "seven quiet copper lanterns"), (3, "one two three four x six seven")], "item_id bigint, text string")
    table = spark.createDataFrame([(1, "an amber violin harbour here"), (2, "the seven quiet copper lanterns"), (3, "so one two three four y six z")], "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(table, benchmark).collect()} == {(1, 1), (2, 2), (3, 3)}


@pytest.mark.parametrize("large", [10**6, 25])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, large):
    for name, value in {"CELL_VECTORS": 40 if large > 25 else 12, "BLOCK_VECTORS": 30, "MOST_PIVOTS": 4, "LARGE_CELL": large, "PIECE_VECTORS": 20, "TRIED": 1}.items():
        monkeypatch.setattr(vector_links, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 6))
    vectors = [(centres[n % 30] + rng.normal(size=6) * 0.15).tolist() for n in range(300)]
    rows = [(n, v, n % 2) for n, v in enumerate(vectors)] + [(300, vectors[0], 0), (301, vectors[0], None), (302, None, 0), (303, [0.0] * 6, 0), (304, [float("nan")] * 6, 0), (305, [1.0, None], 0), (306, [1.0, 2.0], 0), (307, [], 0)]
    schema = "vec_id bigint, embedding array<double>, label int"
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, schema)).collect()}
    links = {n: set() for n, *_ in rows}
    for (a, v, k), (b, w, m) in itertools.combinations([r for r in rows if r[0] <= 300], 2):
        if k == m and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
            links[a].add(b)
            links[b].add(a)
    assert {n: r.n_links for n, r in found.items()} == {n: len(s) for n, s in links.items()}
    for n in links:
        reached, new = {n}, {n}
        while new:
            new = set().union(*(links[m] for m in new)) - reached
            reached |= new
        assert found[n].component_id == min(reached) and found[n].kept == (n == min(reached))
    assert vector_links.link_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vectors_without_structure_travel_once(spark, monkeypatch):
    for name, value in {"CELL_VECTORS": 100, "LARGE_CELL": 500}.items():
        monkeypatch.setattr(vector_links, name, value)
    dealt, deal = [], vector_links.in_block_pairs
    monkeypatch.setattr(vector_links, "in_block_pairs", lambda *given: dealt.append(deal(*given)) or dealt[0])
    vectors = np.random.default_rng(6).normal(size=(1500, 64))
    found = vector_links.link_vectors(spark.createDataFrame([(n, v.tolist(), 0) for n, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int"))
    assert found.where("kept").count() == dealt[0].count() == 1500


def test_links_are_exact_close_to_the_limit(spark):
    cosines = [0.93 + sign * 10.0**-k for k in range(5, 13) for sign in (-1, 1)]
    rows = [(0, [1.0, 0.0], 0)] + [(n, [c, (1 - c * c) ** 0.5], 0) for n, c in enumerate(cosines, 1)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert found.where("vec_id = 0").first().n_links == 8


def test_large_cells_are_cut_while_that_saves_comparisons(spark, monkeypatch, tmp_path):
    for name, value in {"CELL_VECTORS": 50, "LARGE_CELL": 200, "PIECE_VECTORS": 300}.items():
        monkeypatch.setattr(vector_links, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    grouped = centres[np.arange(2400) % 12] + rng.normal(size=(2400, 16)) * 0.05
    schema = "node bigint, copies bigint, label int, dimensions int, vector array<double>, cell bigint, guest bigint"
    for name, vectors, smaller in (("grouped", grouped, True), ("one direction", grouped[:1] + rng.normal(size=(900, 16)) * 0.01, False)):
        placed = spark.createDataFrame([(n, 1, 0, 16, v.tolist(), 0, 0) for n, v in enumerate(vectors)], schema)
        cells = vector_links._sizes(vector_links._cut_large_cells(placed, 0.3676, str(tmp_path / name))).collect()
        sizes = sorted(c.members for c in cells)
        assert (len(sizes) > 20 and sizes[-1] < 800) if smaller else sizes == [900], (name, sizes)


def test_license_notices_in_other_spellings(spark, none):
    texts = ["Copyright 2020 Someone\nRELEASED UNDER THE MIT LICENCE", "prose\nLicensed under the Apache License -- version 2.0\nprose", "about the MIT License", None, "", "..."]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license_id, r.part) for r in found} == {(0, "MIT", "text"), (0, "MIT", "line"), (1, "Apache-2.0", "line")}
    assert licenses.find_licenses(none).count() == 0


def test_full_license_texts_under_any_usual_heading(spark):
    body = {name: (licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "GPL-3.0")}
    wrapped = body["ISC"].replace("\n", " ").replace(" copyright notice", "\ncopyright notice")
    named = re.sub(r"(?i)neither the name of .*?\snor", "Neither the name of Example Inc. nor", body["BSD-3-Clause"], flags=re.S)
    texts = [
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n{body['MIT']}"), ("MIT", body["MIT"]), ("ISC", f"ISC License\n\nCopyright Someone\n\n{wrapped}"),
        ("BSD-3-Clause", f"Copyright 2020, Example Inc.\nAll rights reserved.\n\n{named}"), ("Apache-2.0", body["Apache-2.0"]), ("Apache-2.0", body["Apache-2.0"].split("APPENDIX")[0]), ("GPL-3.0", body["GPL-3.0"]),
    ]
    found = licenses.find_licenses(spark.createDataFrame([(n, t) for n, (_, t) in enumerate(texts)], "doc_id int, text string")).where("part = 'text'")
    assert {(r.doc_id, r.license_id) for r in found.collect()} == {(n, name) for n, (name, _) in enumerate(texts)}
    lines = ["copyright notice and this permission notice", "(c) You must retain all notices", "Copyright 2020 Someone", "(c) Someone", "© Someone"]
    kept = spark.createDataFrame([(t,) for t in lines], "text string").select(licenses.canonical(F.col("text"))).collect()
    assert [bool(r[0]) for r in kept] == [True, True, False, False, False]


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark, none):
    path = tempfile.mkdtemp(prefix="shelfcast-tokens-") + "/rollup"
    schema = "change string, source string, lang string, text string"
    load = token_counts.signed_counts(spark.createDataFrame([("insert", "a", "en", "one two three"), ("insert", "a", "en", None), ("insert", None, "de", "eins")], schema))
    edits = token_counts.signed_counts(spark.createDataFrame([("update_before", "a", "en", "one two three"), ("update_after", "a", "en", "one"), ("delete", None, "de", "eins")], schema))
    token_counts.create_rollup(spark, path)
    assert token_counts.commit_batch(spark, path, "load", load)
    assert token_counts.commit_batch(spark, path, "edits", edits)
    assert not token_counts.commit_batch(spark, path, "load", load)
    edits.withColumn("write", F.lit("never logged")).write.mode("append").parquet(f"{path}/deltas")  # a write that was stopped
    expected = [("a", "en", "word_bpe_49k", 2, 1)]
    assert [tuple(r) for r in token_counts.token_totals(spark, path).collect()] == expected
    token_counts.compact_rollup(spark, path, f"{path}-new")
    assert not token_counts.commit_batch(spark, f"{path}-new", "edits", edits)
    assert [tuple(r) for r in token_counts.token_totals(spark, f"{path}-new").collect()] == expected
    with pytest.raises(Exception, match="unknown kind of change"):
        token_counts.signed_counts(spark.createDataFrame([("other", "a", "en", "x")], schema)).collect()


def test_pipeline_stages_keep_clean_documents_and_the_columns(spark, docs, rows):
    folder = tempfile.mkdtemp(prefix="shelfcast-corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, rows[10][1])], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [n for n in range(80) if n != 10] + [95, 97, 98]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == 82
    assert packed.agg(F.sum(F.length("ids")) == 4 * F.sum("length")).first()[0]


def test_unlabelled_corpus_keeps_every_text_with_a_letter(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, "東京", None), (3, "12 !", None), (4, None, None)], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()) == [1, 2]


def test_no_part_of_a_reported_span_stays(spark):
    rng = random.Random(8)
    # Made-up credentials and numbers, some inside others.
    secrets = ["api_key=ab4111111111111111cdefgh", "token=abcdef+49301234567xyzxyz", "password=Zk+12345678901/qqqq"]
    pieces = [*secrets, "a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567", "DE89 3704 0044 0532 0130 00", "ssn 123-45-6789", "é😀", "x", " ", "\n", "; "]
    texts = [*secrets, None, "", *("".join(rng.choices(pieces, k=rng.choice([3, 10, 300]))) for _ in range(60))]
    rows = spark.createDataFrame([(n, t, "kept", "kept") for n, t in enumerate(texts)], "doc_id bigint, text string, email string, found string")
    masked = personal_data.mask_personal_data(rows)
    assert masked.columns == rows.columns and masked.where("email = 'kept' and found = 'kept'").count() == len(texts)
    after = {r.doc_id: r.text for r in masked.collect()}
    assert [after[n] for n in range(5)] == ["[SECRET]", "[SECRET]", "[SECRET]", None, ""]
    for row in personal_data.find_personal_data(rows).collect():
        text, out, at = texts[row.doc_id] or "", "", 0
        for span in row.spans:  # in the order of their starts
            if span.start >= at:
                out += text[at : span.start] + f"[{span.kind.upper()}]"
            at = max(at, span.end)
        assert (after[row.doc_id] or "") == out + text[at:]


def test_more_languages_than_bits_of_a_word_equal_plain_sets(spark, none):
    rng = random.Random(6)
    syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöüßéñ", k=3)) for _ in range(900)]
    words = {f"l{n:03}": ["".join(rng.choices(syllables[n * 9 : n * 9 + 9], k=2)) for _ in range(30)] for n in range(100)}
    rows = [(n, " ".join(rng.choices(words[lang], k=40)), lang) for n, lang in enumerate(sorted(words) * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = language.learn_filters(docs.where("doc_id >= 100"))
    found = language.identify(docs.where("doc_id < 100"), filters).collect()
    assert len(filters.languages) == 100 and all(r.lang_pred == r.lang for r in found)
    # The filters hold the n-grams that plain counts call typical, and few others.
    counts = {lang: {} for lang in words}
    for _, text, lang in rows[100:]:
        for gram in language._grams([text])[0].tolist():
            counts[lang][gram] = counts[lang].get(gram, 0) + 1
    rates = {lang: {g: n for g, n in own.items() if n >= language.LEAST_SEEN and g != language.BLANK} for lang, own in counts.items()}
    rates = {lang: {g: n / sum(own.values()) for g, n in own.items()} for lang, own in rates.items()}
    every = sorted({g for own in rates.values() for g in own})
    first, second = language._slots(np.array(every, dtype=np.uint32))
    for n in (0, 63, 64, 99):
        own = rates[filters.languages[n]]
        typical = {g for g in own if own[g] >= language.TYPICAL * sum(r.get(g, 0) for r in rates.values()) / 100}
        held = (filters.masks[first, n // 64] & filters.masks[second, n // 64]) >> np.uint64(n % 64) & np.uint64(1)
        held = {g for g, bit in zip(every, held.tolist()) if bit}
        assert typical <= held and len(held) <= len(typical) + 0.01 * len(every)


def test_edited_items_of_any_length_are_found_like_by_full_alignment(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.choice([2, 4, 6, 8]))) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=length)) for length in (8, 12, 30) for _ in range(100)]

    def edited(item: str, share: float) -> str:
        out = []
        for word in item.split():
            change = rng.choice(["replace", "insert", "delete"]) if rng.random() < share else ""
            out += {"": [word], "replace": [rng.choice(words)], "insert": [word, rng.choice(words)], "delete": []}[change]
        return " ".join(out)

    passages = {(n, share): edited(item, share) for n, item in enumerate(items) for share in (0.1, 0.2, 0.3)}
    rows = [(k, " ".join([*rng.choices(words, k=40), passage, *rng.choices(words, k=40)])) for k, passage in enumerate(passages.values())]
    docs, benchmark = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    codes = decontaminate.word_codes()
    scores = decontaminate.alignment_scores([codes.of(items[n]) for n, _ in passages], [codes.of(text) for _, text in rows])
    for length in (8, 12, 30):
        for share in (0.1, 0.2, 0.3):
            due = [(k, n) for k, (n, s) in enumerate(passages) if s == share and len(items[n].split()) == length and scores[k] >= decontaminate.LEAST_SCORE]
            recall = len(found & set(due)) / len(due)
            assert recall >= 0.9


def test_copyright_notices_over_several_lines(spark):
    known = {name: text for name, text in licenses.known_licenses() if name in ("BSD-3-Clause", "MIT") and "\n" in text}
    notices = [
        "Copyright (c) 1990, 1993, 1994, 1995,\n    1996 The Regents of the University. All rights reserved.\n\n",
        "Copyright (c) 2001-2010 Jane Doe and\nother people who wrote parts\n\n",
        "Copyright (c) 2015\n  Jane Doe.  All rights reserved.\n",
        "Copyright 2015 Jane Doe\nAll rights reserved.\n",
        "Copyright Jane Doe 2015\n",
    ]
    bodies = {name: (licenses.TEXTS / f"{name}.txt").read_text(encoding="utf-8") for name in known}
    texts = [(name, notice + body) for name, body in bodies.items() for notice in notices]
    rows = [(n, text) for n, (_, text) in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).where("part = 'text'").collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(n, name) for n, (name, _) in enumerate(texts)}
