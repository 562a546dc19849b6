"""The corpus jobs and the pipeline over a small data folder made for the test."""

from __future__ import annotations

import zlib
from base64 import b32encode
from hashlib import sha1

import pytest

import corpus_pipeline
from insight_engine.llm import corpus_jobs, html_text, language_id, web_archive
from tests.llm.plain import SCHEMA, odd_documents, sentence, shingle_set, words

COMMON = {"en": "the and of to in that with for was from", "de": "der die und das nicht mit ist auf ein zu"}
"""Frequent words, of which the test's documents have some."""

LEAKED = sentence(900, 40)


def _documents() -> list[tuple]:
    """Odd texts, invented ones in two languages of which some hold an insult, two groups of copies and a test item."""
    rows = odd_documents()
    for i in range(100, 400):
        lang = "de" if i % 2 else "en"
        insult = " Grumbag!" if i % 5 == 0 else ""
        rows.append((i, f"{COMMON[lang]} {sentence(i, 30)}\n{COMMON[lang][::-1]}{insult}", lang, f"s{i % 3}", "extra", "extra"))
    for i in range(400, 406):
        rows.append((i, f"{sentence(i % 2 + 500, 60)} {i}", "en", "copies", "extra", "extra"))
    return [*rows, (406, f"{sentence(7, 30)} {LEAKED} {sentence(8, 30)}", "en", None, "extra", "extra")]


PAGES = [(1 << 60, "http://a.example/x\r\ny", "<p>same"), ((1 << 60) + 1, "http://a.example/x", "<p>same"), (3, None, None), (4, "", "<p>ü"), (5, "u", "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_documents(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100, 400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [1.5, -1.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [0.0, 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def _held_out(doc: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc).encode()) % folds == fold


def test_languages_and_toxicity_of_the_held_out_fold(spark, folder):
    texts = {doc: (text, lang) for doc, text, lang, *_ in _documents()}
    found = corpus_jobs.document_languages(spark, folder).collect()
    assert len(found) == len(texts) and all(r["held_out"] == _held_out(r["doc_id"], 4, 2) for r in found)
    assert all(r["lang_pred"] == texts[r["doc_id"]][1] for r in found if 100 <= r["doc_id"] < 400)
    assert {r["lang_pred"] for r in found if not (texts[r["doc_id"]][0] or "").strip()} == {"und"}
    found = corpus_jobs.document_toxicity(spark, folder).collect()
    assert len(found) == len(texts) and all(r["held_out"] == _held_out(r["doc_id"], 3, 1) for r in found)
    assert all(r["predicted"] == int(r["score"] >= 0.7) for r in found)
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in found if 100 <= r["doc_id"] < 400)


def test_signs_without_letters_have_no_language(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = language_id.fit_languages(documents, "text", "lang", "doc_id")
    signs = spark.createDataFrame([("½ ² ①",), ("12 --",), ("Ж",)], "text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict_languages(signs, model, "text").collect()] == [True, True, False]


def test_shards_hold_every_document_once(spark, folder):
    found = corpus_jobs.document_shards(spark, folder).collect()
    texts = {doc: (text or "").encode() for doc, text, *_ in _documents()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    for shard in range(16):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_groups_equal_a_comparison_of_all_pairs(spark, folder):
    sets = {doc: shingle_set(text) for doc, text, *_ in _documents()}
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in corpus_jobs.document_groups(spark, folder).collect()}
    assert found == {doc: (len(sets[doc]), c, c == doc) for doc, c in component.items()}


def test_archived_pages_come_back_with_exact_ids(spark, folder):
    found = {r["page_id"]: r for r in corpus_jobs.page_archive(spark, folder).collect()}
    assert set(found) == {page for page, *_ in PAGES}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or ""))
        assert tuple(found[page])[1:5] == (len(payload), b32encode(sha1(payload).digest()).decode(),
                                           "response" if page == first else "revisit", None if page == first else first)
    nothing = spark.read.parquet(f"{folder}/pages.parquet").where("false")
    archive = web_archive.write_archive(nothing)
    assert web_archive.read_records(web_archive.look_up(archive, nothing.select("url"))).count() == 0


def test_linked_text_in_articles_is_kept_and_lists_of_links_are_not():
    page = ("<article><h2><a href=a>Linked heading</a></h2><p>Short text.</p><p><a href=b>A whole sentence is a link.</a></p>"
            "<ul><li><a href=c>One</a></li><li><a href=d>Two</a></li></ul><p><a href=e>Older</a> <a href=f>Newer posts</a></p></article>")
    assert html_text.main_text(page) == "Linked heading\nShort text.\nA whole sentence is a link."


def test_whitened_embeddings_use_finite_vectors_once(spark, folder):
    found = corpus_jobs.whitened_embeddings(spark, folder).collect()
    assert {(r["vec_id"], r["component"]) for r in found} == {(v, c) for v in (1, 2, 3, 7) for c in (1, 2)}
    steps = {1: (128, 64), 2: (128, 64), 3: (384, -256), 7: (0, 512)}
    sums = [sum(column) for column in zip(*set(steps.values()))]
    assert all(r["n"] == 3 and r["deviation"] == sum((3 * x - s) ** 2 for x, s in zip(steps[r["vec_id"]], sums)) for r in found)
    assert all(r["identity_error"] < 1e-12 for r in found) and sum(r["explained"] for r in found if r["vec_id"] == 1) == pytest.approx(1)


def test_every_pipeline_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.where("doc_id = 101"))
    stages, left = dict(corpus_pipeline.STAGES), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        left[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
        if name != "shard":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert len(stages) == 5
    poor = {doc for doc, text, *_ in _documents() if len(words(text)) < 10} | {10, 14}
    assert not poor & set(left["quality"]) and set(range(100, 407)) <= set(left["quality"])
    assert [d for d in left["deduplicate"] if 400 <= d < 406] == [400, 401] and set(range(100, 400)) <= set(left["deduplicate"])
    assert set(left["deduplicate"]) - set(left["decontaminate"]) == {406}
    assert left["decontaminate"] == left["mix"] == left["shard"] and left["shard"].count(101) == 2
    for shard in range(corpus_pipeline.SHARDS):
        slots = sorted(r["slot"] for r in docs.where(docs["shard"] == shard).collect())
        assert slots == list(range(len(slots)))


def test_the_pipeline_accepts_empty_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
