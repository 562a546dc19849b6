"""Mixing, sharding, archives, token files and page text: laws, round trips and small pages."""

from __future__ import annotations

import base64
import hashlib
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from insight_engine.llm import html_text, sharding, source_mixing, token_files, web_archive
from tests.llm.plain import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i, 1 + i * 7919 % 50) for i in range(5000)] + [(5000, None), (5001, 0)]
    got = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, bytes long"), [F.col("doc_id")], F.col("bytes"), 7).collect()
    got = sorted(got, key=lambda r: r["doc_id"])
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got) and len(got) == len(rows)
    totals, seen = Counter(), Counter()
    for r in got:
        assert r["slot"] == seen[r["shard"]]
        seen[r["shard"]] += 1
        totals[r["shard"]] += r["bytes"] or 0
    target = sum(totals.values()) / 7
    assert set(totals) == set(range(7)) and all(abs(t - target) < 50 for t in totals.values())


def test_shards_keep_extra_columns_and_take_odd_tables(spark, docs):
    got = sharding.shard_by_size(docs, [F.col("doc_id")], F.length("text"), 4)
    assert got.columns == ["doc_id", "text", "lang", "source", "size", "shard", "slot"]
    assert got.count() == len(odd_documents())
    assert sharding.shard_by_size(docs.where("false"), [F.col("doc_id")], F.length("text")).count() == 0


def test_every_source_stays_within_a_block_of_its_share(spark):
    rows = [(i, "abc"[(i % 10 > 5) + (i % 10 > 8)] if i % 97 else None) for i in range(6000)]
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, source_mixing.REST: 0.05}
    got = source_mixing.interleave(spark.createDataFrame(rows, "doc_id long, source string"), "source", weights, [F.col("doc_id")], 4)
    got = sorted(got.collect(), key=lambda r: (r["slot"], r["place"]))
    assert sorted(r["doc_id"] for r in got) == list(range(6000))
    first_end = min(max(r["slot"] for r in got if r["stream"] == s) for s in weights)
    served = Counter()
    for r in got:
        assert r["release"] <= r["slot"] < r["deadline"]
        if r["place"] == 0 and r["slot"] <= first_end:
            served[r["stream"]] += 1
            assert all(abs(served[s] - (r["slot"] + 1) * weights[s]) < 1 for s in served)
    for source in "abc":
        own = [r["doc_id"] for r in got if r["source"] == source]
        assert own == sorted(own)


def test_shares_do_not_drift_over_a_long_table(spark):
    rows = [(i, f"s{i % 57 % 20}" if i % 3 else "large") for i in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {s: n ** 0.7 for s, n in Counter(s for _, s in rows).items()}
    got = sorted(source_mixing.interleave(docs, "source", weights, [F.col("doc_id")], 1).collect(), key=lambda r: r["slot"])
    assert len({r["slot"] for r in got}) == len(rows)
    first_end = min(max(r["slot"] for r in got if r["stream"] == s) for s in weights)
    assert first_end > 5000
    served, total = Counter(), sum(weights.values())
    for r in got[:first_end]:
        served[r["stream"]] += 1
        assert all(abs(served[s] - (r["slot"] + 1) * w / total) < 1 for s, w in weights.items())


def test_every_source_has_its_own_stream(spark):
    rows = [(i, f"site{i % 300}" if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    got = source_mixing.interleave(docs, "source", source_mixing.smoothed_weights(docs, "source"), [F.col("doc_id")], 2).collect()
    assert sorted((r["doc_id"], r["source"]) for r in got) == sorted(rows, key=lambda r: r[0])
    assert all(r["stream"] == (r["source"] or source_mixing.REST) and r["release"] <= r["slot"] < r["deadline"] for r in got)
    assert len({r["stream"] for r in got}) == 301


def test_pipeline_mixes_sources_to_the_end(spark):
    rows = [(i, f"s{i % 57 % 20}" if i % 3 else "large") for i in range(9600)]
    mixed = [r["source"] for r in corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, source string"), "").collect()]
    assert Counter(mixed) == Counter(s for _, s in rows)
    for at in range(0, 9600, 600):
        assert 0.25 < mixed[at:at + 600].count("large") / 600 < 0.42


def test_mix_without_weights_or_rows(spark, docs):
    assert source_mixing.interleave(docs, "source", {}, [F.col("doc_id")]).count() == len(odd_documents())
    assert source_mixing.interleave(docs.where("false"), "source", {"s1": 1.0}, [F.col("doc_id")]).count() == 0


def test_archive_round_trip(spark):
    pages = [(5, "https://www.b.example/x?q=1#top", "<p>a</p>"), (2, "http://b.example/x?q=1", "<p>a</p>"), (3, None, None),
             (4, "", ""), (9, "https://a.example/é", "<p>é</p>" * 3000), (9, "https://a.example/é", "<p>é</p>" * 3000), (7, "no url", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = web_archive.write_archive(table)
    keys = table.select(web_archive.url_key(F.col("url")))
    got = Counter((r["page_id"], r["url"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                  for r in web_archive.read_records(web_archive.look_up(archive, keys)).collect())
    want = Counter()
    for page, url, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        want[page, url or "", len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
             "response" if page == first else "revisit", None if page == first else first] += 1
    assert got == want
    one = web_archive.look_up(archive, spark.createDataFrame([("example,b)/x?q=1",), ("example,none)/",)], "k string"))
    assert sorted(r["page_id"] for r in web_archive.read_records(one).collect()) == [2, 5]


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A byte-level tokenizer with a few merges, written by hand."""
    from tokenizers import pre_tokenizers
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [["a", "b"], ["c", "d"], ["ab", "cd"], ["Ġ", "a"], ["Ġ", "ab"]]
    vocab = {t: i + 3 for i, t in enumerate([*letters, *("".join(m) for m in merges)])}
    path = tmp_path_factory.mktemp("tokenizer") / "small.json"
    path.write_text(json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
        "decoder": None, "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                                   "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "vocab": vocab, "merges": merges}}))
    return str(path)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tokenizer):
    from tokenizers import Tokenizer
    plain, start = Tokenizer.from_file(tokenizer), 0
    extra = [(50, " ab  abcd\t ab\n abcd don't \x85 ab "), (49, "ab abcd\nab"), (51, "ab\n\nab ab")]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = {r["key"]: r for r in token_files.read_token_files(token_files.write_token_files(table, tokenizer, 2)).collect()}
    assert len(got) == table.count()
    for doc, text in sorted((r["doc_id"], r["text"]) for r in table.collect()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc]["start"], got[doc]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(got[doc]["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_known_words_are_not_encoded_anew_for_other_marks_or_lines(tokenizer, monkeypatch):
    from tokenizers import Tokenizer
    encoded, encode = [], token_files.Encoder._encode
    monkeypatch.setattr(token_files.Encoder, "_encode", lambda self, texts: (encoded.extend(texts), encode(self, texts))[1])
    encoder, plain = token_files.Encoder(tokenizer), Tokenizer.from_file(tokenizer)
    texts = ["a abcd ab", "a abcd, ab!", "a ab.\nab", "a abcd;\nab ab", "a (abcd)\n\nab! \u0661,\nab \n ab,\tab", "a abcd's ab\u00e9; 1,"]
    new = []
    for text in texts:
        encoded.clear()
        assert np.frombuffer(encoder([text])[0], "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids
        new.append(set(encoded) - {"a"})
    assert new[1:4] == [{",", "!"}, {"\nab", "."}, {";"}]


LONG = "The words of this paragraph are long enough to be judged on their own, and it is in the article for the reader."

RUSSIAN = "Весной река поднимается так высоко, что луга за деревней на несколько недель превращаются в озеро."


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("<p", ""), ("<nav><a href=x>Home</a></nav><footer>me</footer>", ""),
    (f"<title>t</title><nav>{LONG}</nav><div class='ad'>Buy</div><article><h1>Head</h1><p><b>{LONG}<br><p>Short &amp; \n sweet.</p>"
     f"<script>x='</p>'</script><div id=comments><p>{LONG}</p></div></article><footer>&copy; me</footer>",
     f"Head\n{LONG}\nShort & sweet."),
    (f"<body><ul class=menu><li>One</ul><div><h2>Head</h2><p>{LONG}</p><p>End</p></div><aside>{LONG}</aside>", f"Head\n{LONG}\nEnd"),
    (f"<article><p>{LONG}</p><p><a href=1>One link</a> <a href=2>Another link</a></p><form>{LONG}</form></article>", LONG),
    (f"<head><title>t</title><meta name=x><body><article><p>{LONG}</article>", LONG),
    (f"<head><title>t</title><style>p {{}}</style><article><p>{LONG}</article>", LONG),
    (f"<div class='layout has-sidebar'><article><h1>Head</h1><p>{LONG}</article><div class=sidebar>{LONG}</div></div>", f"Head\n{LONG}"),
    (f"<div class=nav-open><main><p>{LONG}</main></div><footer>{LONG}</footer>", LONG),
    (f"<form><nav>{LONG}</nav><article><p>{LONG}</article></form>", LONG),
    (f"<form><nav>{LONG}</nav><div><p>{LONG}</div></form>", LONG),
    (f"<title>t</title><nav>Меню</nav><p><a href=1>Ссылка на раздел</a></p><h1>Река</h1><p>{RUSSIAN}</p><footer>Подвал</footer>", f"Река\n{RUSSIAN}"),
    (f"<article><p><a href=1>Ссылка</a></p><p>{RUSSIAN}</p></article><p>Внизу</p>", RUSSIAN),
    ("<ul class=menu><li>One</ul><h1>Opening hours</h1><p>Monday to Friday</p><p>9 to 5</p>", "Opening hours\nMonday to Friday\n9 to 5"),
    (f"<main><article><p>{LONG}</article><div id=comments><article><p>{LONG}</article></div></main>", LONG),
])
def test_main_text(html, want):
    assert html_text.main_text(html) == want


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, "<p>" + LONG), (2, "")], "page_id long, html string")
    got = html_text.extract_main_text(pages, "html", page_id=F.col("page_id")).collect()
    assert sorted(map(tuple, got)) == [(1, ""), (1, LONG), (2, "")]
