"""Corpus operators on small made-up texts: nulls, empty texts, copies, ties, empty tables."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rinkwise.llm import fingerprints as fp
from rinkwise.llm.components import connected_components
from rinkwise.llm.elias_fano import EliasFano
from rinkwise.llm.fixity import audit_replicas, warc_records
from rinkwise.llm.language_codes import fit_language_codes
from rinkwise.llm.language_model import fit_ngrams
from rinkwise.llm.licenses import align, license_notices
from rinkwise.llm.line_quality import fit_line_quality
from rinkwise.llm.mixing import mix_documents
from rinkwise.llm.near_duplicates import near_duplicates
from rinkwise.llm.neighbours import nearest_vectors
from rinkwise.llm.ordering import word_count
from rinkwise.llm.packing import best_bounds, pack_documents

SCHEMA = "doc_id long, text string, epoch string, label string"
ODD = [(900, None, "x", None), (901, "", "x", "en"), (902, " \n\t ", None, None), (903, "é", "x", "fr")]


def invented(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = invented(1, 300)
    edited = base.replace(base.split()[150], "changed")
    rows = [(1, base), (2, edited), (3, base.upper()), (4, invented(2, 300)), (5, "two words"), (6, "Two  words")]
    return spark.createDataFrame([(i, text, "x", "en") for i, text in rows] + ODD + [ODD[0]], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, nothing):
    rows = near_duplicates(docs, width=4).collect()
    got = {r["doc_id"]: r["component_id"] for r in rows}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 900: 900, 901: 901, 902: 902, 903: 903}
    sizes = {r["doc_id"]: r["n_shingles"] for r in rows}
    assert (sizes[1], sizes[5], sizes[900], sizes[902]) == (297, 1, 0, 0) and len(rows) == 11
    assert near_duplicates(nothing).count() == 0


def test_near_copies_among_many_similar_texts_are_found(spark):
    # Forms filled in with 22 invented words each; alike to 78%. Forty have a copy with the same first four words, alike to 81%.
    form = invented(20, 181).split()
    filled = [invented(100 + i, 22).split() for i in range(600)]
    filled += [words[:4] + invented(1000 + i, 18).split() for i, words in enumerate(filled[:40])]
    docs = spark.createDataFrame([(i, " ".join(form[:90] + x + form[90:])) for i, x in enumerate(filled)], "doc_id long, text string")
    rows = near_duplicates(docs, width=4).where("NOT kept").collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(600 + i, i) for i in range(40)]


def test_components_join_long_chains(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(50, 51), (51, 52), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(31)}, 50: 50, 51: 50, 52: 50}


def test_best_bounds_match_all_choices():
    draw = random.Random(3)
    for _ in range(100):
        lengths = sorted(draw.sample(range(1, 60), draw.randint(1, 7)))
        counts, most = [draw.randint(1, 9) for _ in lengths], draw.randint(1, 4)

        def cost(bounds):
            return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))

        choices = [c for k in range(1, most + 1) for c in itertools.combinations(lengths, k) if c[-1] == lengths[-1]]
        assert cost(best_bounds(lengths, counts, most)) == min(map(cost, choices))


def test_batches_hold_every_row_within_the_budget(docs, nothing):
    rows = pack_documents(docs, word_count("text"), buckets=3, budget=700).collect()
    assert len(rows) == docs.count() == len({(r["padded_tokens"], r["batch"], r["slot"]) for r in rows})
    assert all(r["n_tokens"] <= r["padded_tokens"] and (r["slot"] + 1) * r["padded_tokens"] <= 700 for r in rows)
    assert pack_documents(nothing, word_count("text")).count() == 0


def test_mix_gives_shortages_to_siblings_first(spark, nothing):
    rows = [(i, "w " * 10, "x", leaf) for i, leaf in enumerate("a" * 10 + "b" * 100 + "c" * 200)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("family", F.when(F.col("label") == "c", "2").otherwise("1"))
    mixed = mix_documents(docs, [F.col("family"), F.col("label")], F.lit(10), {}, share=0.5, epochs=1)
    counts = {r["label"]: r["count"] for r in mixed.groupBy("label").count().collect()}
    # 155 documents: 77.5 a family; leaf a has only 10 of its 38.75, b takes the rest.
    assert counts == {"a": 10, "b": 67, "c": 77} and mixed.schema["epoch"].dataType.simpleString() == "int"
    assert mix_documents(nothing, [F.col("label")], word_count("text"), {}).count() == 0


def test_quality_and_language_learn_from_labels(spark, docs, nothing):
    clean = [(i, f"{invented(i, 40)}.\n{invented(i + 500, 30)}.", "x", "en") for i in range(60)]
    junk = [(i, " ".join(w.upper() + "!!" for w in invented(i, 60).split()), "x", "xx") for i in range(60, 90)]
    table = spark.createDataFrame(clean + junk, SCHEMA)
    quality = fit_line_quality(table, table.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("label")))
    scores = {r["doc_id"]: r["s"] for r in table.select("doc_id", quality.score("text").alias("s")).collect()}
    assert min(scores[i] for i in range(60)) > 0.7 > 0.3 > max(scores[i] for i in range(60, 90))
    assert all(0 <= r["s"] <= 1 for r in docs.select(quality.score("text").alias("s")).collect())
    texts = [(i, "the cat and the hat " * 3, "x", "en") for i in range(9)] + [(i, "der hund und das haus " * 3, "x", "de") for i in range(9, 18)]
    table = spark.createDataFrame(texts, SCHEMA)
    model = fit_language_codes(table, table.select("doc_id", "label"))
    found = spark.createDataFrame([("The hat",), ("das Haus und",), ("12 !",), ("",), (None,)], "t string")
    assert [r[0] for r in found.select(model.identify("t")["lang"]).collect()] == ["en", "de", "und", "und", "und"]
    empty = fit_language_codes(nothing, nothing.select("doc_id", "label"))
    assert {r[0] for r in docs.select(empty.identify("text")["lang"]).collect()} == {"und"}
    none = fit_line_quality(nothing, nothing.select("doc_id", F.lit(1).alias("label")))
    assert {r[0] for r in docs.select(none.score("text")).collect()} == {0.5}


def test_fingerprints_add_and_subtract(spark):
    rows = spark.createDataFrame([("a b. c d\ne", "e, x y, a b", "e. x y. a b\nc d. a b, e"), ("", "x", "x"), (None, "z." * 40_000, "z\n" * 40_000)], "a string, b string, c string")
    prints = rows.select(*[fp.fingerprint(c).alias(c) for c in "abc"])
    assert all(r[0] and r[1] for r in prints.select(fp.added("a", "b") == F.col("c"), fp.removed("c", "b") == F.col("a")).collect())
    near = prints.select(*[fp.lanes(c).alias(c) for c in "abc"]).select(fp.likeness("a", "a"), fp.likeness("b", "c")).collect()
    assert all(r[0] == 1 for r in near) and near[2][1] == 1


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "<p>" * (i % 40)) for i in range(3000)] + [(3000, None, None)], "page_id long, url string, html string")
    records = warc_records(pages, 1000).cache()
    replica = records.where("page_id != 17").withColumn("record", F.when(F.col("page_id") == 2500, "?").otherwise(F.col("record")))
    faults = {(r["page_id"], r["fault"]) for r in audit_replicas(records, replica).collect()}
    assert faults == {(17, "missing"), (2500, "changed")}
    assert audit_replicas(records, records).count() == 0 == audit_replicas(records.limit(0), records.limit(0)).count()


def test_notices_align_through_changes(spark):
    assert align([1, 2, 9, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    text = "one two\nLicensed under the old Apache License, Version 2.0. All rights reserved.\nAll rights reserved."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "rights all"), (4, "")], "doc_id long, text string")
    found = sorted((r["license"], r["first_word"], r["n_words"]) for r in license_notices(docs).collect())
    assert found == [("Apache-2.0", 2, 8), ("all-rights-reserved", 10, 3), ("all-rights-reserved", 13, 3)]


def licenses(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted((r["doc_id"], r["first_word"], r["license"]) for r in license_notices(docs).collect())
    return [[name for i, _, name in rows if i == k] for k in range(len(texts))]


def test_notices_of_other_licenses_and_punctuation(spark):
    other, newer, rights, comment = licenses(
        spark,
        [
            "Released under the BSD License.",
            "This work is licensed under the GNU General Public License, version 2.",
            "(All rights reserved)",
            "# Licensed under the\n# Apache License, Version 2.0",
        ],
    )
    assert "MIT" not in other and "GPL-3.0" not in newer
    assert (rights, comment) == (["all-rights-reserved"], ["Apache-2.0"])


def test_standard_headers_are_told_apart(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    mozilla = (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    )
    texts = [gnu.format("General", 3), gnu.format("General", 2), gnu.format("Lesser General", 3), mozilla, "Released under the BSD License."]
    assert licenses(spark, texts) == [["GPL-3.0"], ["GPL-2.0"], ["LGPL-3.0"], ["MPL-2.0"], ["BSD"]]


def test_elias_fano_finds_every_value():
    draw = np.random.default_rng(0)
    for n, universe in ((0, 10), (1, 1), (900, 1000), (5000, 10**12)):
        values = np.unique(draw.integers(0, universe, n))
        asked = np.concatenate([values, draw.integers(0, universe, 500)])
        place = np.searchsorted(values, asked)
        there = np.isin(asked, values)
        assert (EliasFano.of(values, universe).find(asked) == np.where(there, place, -1)).all()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_text_scores_match_counts(docs, nothing, order):
    scored = fit_ngrams(docs.where("doc_id < 5"), order, strength=3.0).score(docs).collect()
    rows = {r["doc_id"]: r for r in scored}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["\n"] for i, text in texts.items()}
    seen = [t for i in range(1, 5) for t in tokens[i]]
    grams, contexts = Counter(), Counter()
    for i in range(1, 5):
        for n in range(1, order):
            padded = [""] * n + tokens[i]
            for at in range(n, len(padded)):
                grams[tuple(padded[at - n : at + 1])] += 1
                contexts[tuple(padded[at - n : at])] += 1
    assert len(scored) == docs.count()
    for i, own in tokens.items():
        base = whole = 0.0
        for at, token in enumerate(own):
            chance = (seen.count(token) + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))
            base += math.log10(chance)
            for n in range(1, order):
                before = tuple(([""] * n + own)[at : at + n])
                chance = (grams[(*before, token)] + 3 * chance) / (contexts[before] + 3)
            whole += math.log10(chance)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["n_tokens"] == len(own)
        assert rows[i]["score"] == pytest.approx(whole, rel=1e-3)
        assert rows[i]["n_known"] == sum(t in seen for t in own) and rows[i]["train_tokens"] == len(seen)
    assert fit_ngrams(nothing, order).score(nothing).count() == 0
    unlearned = fit_ngrams(nothing, order).score(docs)
    assert unlearned.where("n_known = 0 AND train_tokens = 0 AND score = base_score").count() == docs.count()


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(5).normal(size=(300, 8))
    rows = [(i, row.tolist()) for i, row in enumerate(draw)] + [(500, None), (501, [0.0] * 8), (502, [math.nan] * 8), (503, draw[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, spark.createDataFrame([(0,), (20,), (501,)], "query_id long"), 5).collect()
    everyone = np.vstack([draw, draw[:1]])
    ids = np.array([*range(300), 503])
    for q in (0, 20):
        score = everyone @ draw[q]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [m[1] for m in mine] == ids[best].tolist() and np.allclose([m[2] for m in mine], score[best])
    assert len(got) == 10 and nearest_vectors(table.limit(0), table.select(F.col("vec_id").alias("query_id"))).count() == 0


def test_one_huge_vector_leaves_the_others_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 8))
    vectors[299] *= 1e9
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, spark.createDataFrame([(0,), (20,)], "query_id long"), 5, hops=1).collect()
    for q in (0, 20):
        best = [i for i in np.argsort(-(vectors @ vectors[q])).tolist() if i != q][:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == best
