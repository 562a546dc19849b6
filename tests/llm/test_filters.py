"""Quality rules, language, toxicity, leaks and near duplicates against plain Python or held-out labels."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from insight_engine.llm import decontamination, language_id, near_duplicates, quality_rules, toxicity
from tests.llm.plain import SCHEMA, odd_documents, repeated_words, sentence, shingle_set, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def test_text_statistics_equal_a_plain_count(spark, docs):
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, None), (99, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.judge(docs, labels).collect()}
    assert len(got) == len(odd_documents())
    for doc, text, *_ in odd_documents():
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        r = got[doc]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), repeated_words(text))
        assert r["base_failed"] == (len(found) < 10 or 5 * repeated_words(text) > len(found))
        assert r["kept"] == (not r["base_failed"]), "too few labels to certify any rule"


@pytest.mark.parametrize("k, n, p", [(0, 3000, 0.005), (4, 2000, 0.01), (30, 9000, 0.005), (0, 1, 0.5)])
def test_binomial_tail_is_exact(spark, k, n, p):
    exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
    row = spark.createDataFrame([(float(k), float(n))], "k double, n double")
    got = row.select(quality_rules.binomial_tail(F.col("k"), F.col("n"), p)).first()[0]
    assert got == pytest.approx(exact, rel=1e-9)


def test_a_rule_is_used_only_where_it_is_proven_harmless(spark):
    rows = [("many", int(i % 10 > 0), 0.0 if i % 10 else 0.35, 0.0, 0.0) for i in range(4000)]
    rows += [("few", int(i % 10 > 0), 0.0 if i % 10 else 0.35, 0.0, 0.0) for i in range(300)]
    rows += [("risky", int(i % 2), 0.35, 0.0, 0.0) for i in range(8000)]
    labelled = spark.createDataFrame(rows, "stratum string, good int, symbol_share double, capital_share double, "
                                           "duplicate_line_share double")
    got = [tuple(r) for r in quality_rules.certified_cutoffs(labelled).collect()]
    assert got == [("many", "symbol_share", 0.3)]


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from function words of four languages.
    common = {"en": "the and of to in that with for was from", "de": "der die und das nicht mit ist auf ein zu",
              "fr": "le les des est dans pour que une pas sur", "es": "el los las del que por una con para como"}
    rows = [(i, " ".join((common[lang].split() * 4)[i % 7:i % 7 + 20]), lang) for i in range(80) for lang in common]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    tests = [(0, "zu das mit der und", "de"), (1, "pour les que dans le", "fr"), (2, "con los para el una", "es"),
             (3, "that was from the", "en"), (4, None, "und"), (5, " 12 -- 3", "und"), (6, "", "und")]
    got = language_id.predict_languages(spark.createDataFrame(tests, "doc_id long, text string, want string"), model,
                                        "text", want=F.col("want")).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1 for r in got) and len(got) == len(tests)


def test_languages_without_any_label(spark, docs):
    model = language_id.fit_languages(docs.where("false"), "text", "lang", "doc_id")
    got = language_id.predict_languages(docs, model, "text", doc_id=F.col("doc_id")).collect()
    assert {(r["lang_pred"], r["score"]) for r in got} == {("und", 0.0)}


def test_toxicity_separates_held_out_texts(spark):
    # Made-up texts; one invented word marks the toxic ones.
    rows = [(i, sentence(i, 30) + (" Grumbag!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), "text", "toxic", "doc_id")
    tests = [(i, sentence(i, 40) + (" grumbag, x" if i % 2 else "")) for i in range(1000, 1040)] + [(0, None), (2, "")]
    got = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model, "text", doc_id=F.col("doc_id"))
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 2 == 1) for r in got.collect())
    assert 0 < len(model.weights) < 200


def test_toxicity_learns_the_same_from_labels_in_a_table_of_their_own(spark):
    # Made-up texts; one invented word marks the toxic ones.
    rows = [(i, sentence(i, 30) + (" Grumbag!" if i % 4 == 0 else ""), i % 4) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, [1, 0, 0, None][i % 4]) for i in range(0, 400)] + [(8, 1)], "doc_id long, toxic int")
    joined = toxicity.fit_toxicity(docs.join(labels, "doc_id"), "text", "toxic", "doc_id", 100)
    assert toxicity.fit_toxicity(docs, "text", "toxic", "doc_id", 100, labels) == joined


@pytest.mark.parametrize("block", [20_000, 4])
def test_contained_items_equal_a_plain_search(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
    long = odd_documents()[9][1].split()
    items = [(1, " ".join(long[9000:9030])), (2, " ".join(long[:9]).upper()), (3, sentence(1, 60)), (4, None), (5, ""), (6, "one"),
             (7, " ".join(long[19_960:] + ["other"] * 3)), (8, " ".join(long[50:60]) + " " + sentence(77, 30)), (6, "one")]
    got = decontamination.find_contained(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = []
    for doc, text, *_ in odd_documents():
        for item, body in items:
            both, size = len(shingle_set(text) & shingle_set(body)), len(shingle_set(body))
            if size and both >= 0.75 * size:
                want.append((doc, item, size, both))
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(want) and len(want) > 6


def test_near_duplicate_groups_equal_a_plain_comparison(spark):
    rows = odd_documents()
    chain = sentence(50, 100).split()
    rows += [(100 + i, " ".join(chain[4 * i:4 * i + 60]), "en", "s", "x", "x") for i in range(9)]
    shared = sentence(51, 40)
    rows += [(200 + i, sentence(300 + i, 15 + i % 3) + " " + shared, "en", "s", "x", "x") for i in range(40)]
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group[108] == 100


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality_rules.judge(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert decontamination.find_contained(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
