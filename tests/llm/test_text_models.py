"""Periodic runs, whitening and language scores against plain Python and numpy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from insight_engine.llm import context_mixing, embedding_whitening, language_model, periodic_runs
from tests.llm.plain import SCHEMA, odd_documents, sentence, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def _all_runs(found: list) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every word."""
    runs = []
    for q in range(1, len(found) // 4 + 1):
        start = 0
        while start + q < len(found):
            end = start
            while end + q < len(found) and found[end] == found[end + q]:
                end += 1
            length = end + q - start
            smaller = any(all(found[i] == found[i + d] for i in range(start, start + length - d)) for d in range(1, q))
            if end > start and length >= max(6, 4 * q) and not smaller:
                runs.append((start, length, q))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(4)
    for trial in range(400):
        found: list[bytes] = []
        while len(found) < draw.randint(0, 60):
            period = draw.choices([b"a", b"b", b"c", b"d"][:2 + trial % 3], k=draw.randint(1, 8))
            found += period * draw.randint(1, 6) + draw.choices([b"a", b"b"], k=draw.randint(0, 5))
        assert periodic_runs.periodic_runs(found) == _all_runs(found)


def test_runs_of_odd_documents_are_collapsed(docs):
    got = {r["doc_id"]: r for r in periodic_runs.find_periodic_runs(docs, "text", doc_id=F.col("doc_id")).collect()}
    assert len(got) == len(odd_documents())
    for doc, text, *_ in odd_documents():
        found = words(text)
        r = got[doc]
        assert r["n_words"] == len(found)
        if len(found) < 1000:
            assert [tuple(run) for run in r["runs"]] == _all_runs(found)
    assert got[10]["collapsed"] == "x y z" and got[0]["collapsed"] == "" and got[9]["collapsed"] == odd_documents()[9][1]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 1], [2, 0, 0, 0, 0, 0], [7, 7 - 1e-9, 1, 1, 1, 0]])
def test_components_solve_the_eigenproblem(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = embedding_whitening.leading_components(matrix, 4)
    assert np.allclose(found, values[:4], atol=1e-13 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * values[0])


def test_whitened_vectors_have_unit_covariance(spark):
    x = np.random.default_rng(2).standard_normal((300, 5)) * [9, 5, 3, 1, 0.1] + 4
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(300, [1.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>").repartition(3)
    model = embedding_whitening.fit_whitening(table, "v", 3)
    assert model.rows == 300 and np.allclose(model.mean, x.mean(axis=0))
    got = {r["id"]: r["whitened"] for r in embedding_whitening.whiten(table, model, "v", id=F.col("id")).collect()}
    white = np.array([got[i] for i in range(300)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-12)
    assert embedding_whitening.identity_error(table, model, "v") < 1e-12


def test_equal_and_missing_vectors_have_no_components(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "id long, v array<long>")
    for rows in (table, table.where("false")):
        model = embedding_whitening.fit_whitening(rows, "v", 4)
        assert len(model.components) == 0 and embedding_whitening.identity_error(rows, model, "v") == 0
        assert all(r["whitened"] == [] for r in embedding_whitening.whiten(rows, model, "v").collect())


def test_word_scores_equal_a_plain_count(docs):
    learned = docs.where("doc_id % 3 > 0")
    model, counts = language_model.fit_language_model(learned, "text"), language_model.count_words(learned, "text")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, "text", model, counts, doc_id=F.col("doc_id")).collect()}

    def tokens(text):
        return [*[w.encode().lower() for w in words(text)], "end"]

    seen = Counter(t for doc, text, *_ in odd_documents() if doc % 3 for t in tokens(text))
    total = sum(seen.values())
    assert len(got) == len(odd_documents())
    for doc, text, *_ in odd_documents():
        r, found = got[doc], tokens(text)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(seen[t] > 0 for t in found), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in found))
        assert r["score"] < 0 and r["bits_per_byte"] > 0


def test_chances_of_all_bytes_add_up_to_one_and_seen_text_is_likelier(spark):
    rows = [(i, f"{sentence(i % 5, 20)} {sentence(i, 5)}") for i in range(200)]
    model = language_model.fit_language_model(spark.createDataFrame(rows, "id long, text string"), "text")
    context = np.uint64(int.from_bytes(b"abc de") << 8)
    bits = model.mixer.cost(context + np.arange(256, dtype=np.uint64))
    assert (2.0 ** -bits).sum() == pytest.approx(1)
    bits, size = language_model.text_bits(model, pd.Series([sentence(3, 20), sentence(3, 20)[::-1], None]))
    assert bits[0] / size[0] < 0.5 * bits[1] / size[1] and size[2] == 1


def test_every_byte_teaches_the_mixing_weights(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LESSON", 20_000)
    rows = spark.createDataFrame([(i, sentence(i, 20)) for i in range(1500)], "id long, text string").repartition(4)
    taken, take = {}, context_mixing.Mixer.take
    monkeypatch.setattr(context_mixing.Mixer, "take", lambda mixer, lessons: (taken.update(lessons), take(mixer, lessons))[1])
    mixer = language_model.fit_language_model(rows, "text").mixer
    codes = np.frombuffer("".join(" ".join(sentence(i, 20).lower().split()) + "\n" for i in range(1500)).encode(), np.uint8)
    met = sum(lesson[context_mixing.CONTEXTS:].reshape(2, -1)[0].sum() for lesson in taken.values())
    assert met == mixer.code.length[codes].sum()


def test_scores_without_a_corpus(docs):
    nothing = docs.where("false")
    model, counts = language_model.fit_language_model(nothing, "text"), language_model.count_words(nothing, "text")
    got = language_model.score_texts(docs, "text", model, counts, doc_id=F.col("doc_id")).collect()
    assert {(r["n_known"], r["train_tokens"], r["base_score"]) for r in got} == {(0, 0, 0.0)}
    assert language_model.score_texts(nothing, "text", model, counts, doc_id=F.col("doc_id")).count() == 0
