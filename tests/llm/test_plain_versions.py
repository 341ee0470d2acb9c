"""Token totals, license lookup and shards against plain versions that handle one row after the other."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import licenses, sharding, token_counts
from shelfcast.llm.tokens import tokenizer_path


def test_token_totals_equal_a_count_over_the_documents_that_are_left(spark, tmp_path):
    rng, path = random.Random(11), str(tmp_path / "rollup")
    words = ["river", "Fenster", "東京", "don't", "  ", "\n", "x1y2", "😀", "quickly,"]
    schema = "change string, source string, lang string, text string, tokens string, sign string"  # the last two only clash by name
    token_counts.create_rollup(spark, path)
    now: dict[int, tuple] = {}
    for batch in range(4):
        changes = []
        for doc in range(batch * 20, batch * 20 + 20):
            text = rng.choice([None, "", " ".join(rng.choices(words, k=rng.choice([1, 9, 40])))])
            now[doc] = (rng.choice(["shop", "help", None]), rng.choice(["en", None]), text)
            changes += [("insert", *now[doc])] * (1 + (doc % 9 == 0))  # some rows come twice and count twice
        for doc in rng.sample(sorted(now), 12):
            copies = 1 + (doc % 9 == 0)
            if rng.random() < 0.5:
                changes += [("delete", *now.pop(doc))] * copies
            else:
                before, now[doc] = now[doc], (*now[doc][:2], "river " * 30_000 if doc % 10 == 3 else "revised text")
                changes += [("update_before", *before), ("update_after", *now[doc])] * copies
        assert token_counts.commit_batch(spark, path, f"batch {batch}", token_counts.signed_counts(spark.createDataFrame([(*c, "x", "y") for c in changes], schema)))
    assert token_counts.commit_batch(spark, path, "nothing", token_counts.signed_counts(spark.createDataFrame([], schema)))
    tokenizer, documents, tokens = Tokenizer.from_file(str(tokenizer_path(None))), Counter(), Counter()
    for doc, (source, lang, text) in now.items():
        copies = 1 + (doc % 9 == 0)
        documents[source, lang] += copies
        tokens[source, lang] += copies * len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.token_totals(spark, path).collect()}
    assert found == {k: (documents[k], tokens[k]) for k in documents}


def test_licenses_equal_a_comparison_with_every_known_text(spark):
    rng = random.Random(12)
    known = [("A", "Free to use, by anyone."), ("A", "Anyone may use it"), ("B", "free to USE -- by anyone"), ("C", "Under the licence, version 2.0"), ("D", "...")]
    pieces = ["Free to use by anyone", "FREE TO USE: by anyone!", "under the license version 2 0", "anyone may use it", "anyone may use it all", "prose", "", "***"]
    texts = [None, "", "prose " * 50_000 + "\nanyone may use it", *("\n".join(rng.choices(pieces, k=rng.choice([1, 1, 2, 6]))) for _ in range(80))]
    rows = [(n, t, "x", "y") for n, t in enumerate(texts)]
    rows.append(rows[2])  # one row comes twice

    def plain(text: str) -> str:
        return " ".join(re.sub(r"[\W_]+", " ", text.lower()).split()).replace("licence", "license")

    expected = Counter()
    for doc, text, *_ in rows:
        whole = [("text", text)] if text is not None else []
        for part, content in whole + [("line", line) for line in (text or "").split("\n") if "\n" in (text or "")]:
            for license_id in {name for name, of in known if plain(of) and plain(of) == plain(content)}:
                expected[doc, license_id, part] += 1
    table = spark.createDataFrame(rows, "doc_id int, text string, license_id string, digest string")
    found = licenses.find_licenses(table, spark.createDataFrame(known, "license_id string, text string"))
    assert {(r.doc_id, r.license_id, r.part): r.found for r in found.collect()} == expected


def test_differencing_equals_a_version_that_carries_the_items_along():
    rng = random.Random(13)
    for width, count in itertools.product((2, 3, 7), (1, 2, 5, 60)):
        sizes = [rng.randrange(1, 10**9) for _ in range(count)]
        partial = [[[] for _ in range(width - 1)] + [[size]] for size in sizes]
        while len(partial) > 1:
            partial.sort(key=lambda p: sum(p[-1]) - sum(p[0]))
            one, two = partial.pop(), partial.pop()
            partial.append(sorted((a + b for a, b in zip(one, reversed(two))), key=sum))
        places = sharding.combine_by_difference([[0] * (width - 1) + [size] for size in sizes])
        sums = [0] * width
        for size, place in zip(sizes, places):
            sums[place[-1]] += size
        assert sorted(sums) == [sum(shard) for shard in partial[0]]


def test_shards_stay_whole_with_a_very_long_text(spark):
    texts = ["long " * 100_000, *("same" for _ in range(50)), *(f"text {n}" * (n % 7) for n in range(200)), None, ""]
    rows = [(n, t, 0, "x") for n, t in enumerate(texts)]
    found = sharding.assign_shards(spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, shard int, slot string"), 5).toPandas()
    assert sorted(found.doc_id) == sorted([*range(len(texts)), 3])
    assert (found.sort_values("doc_id").drop_duplicates("doc_id")["size"].tolist()) == [len((t or "").encode()) + 8 for t in texts]
    alone = found[found.shard == found.shard[found["size"].idxmax()]]
    assert len(alone) == 1 and found[found.doc_id.between(1, 50)].shard.nunique() == 1
    others = found[found.shard != alone.shard.iloc[0]].groupby("shard")["size"].sum()
    assert len(others) == 4 and all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))


def test_pipeline_of_an_empty_corpus_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one two three four five six seven eight")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
