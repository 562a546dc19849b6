"""Each corpus operator applied to the tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.llm import (
    decontamination, embedding_whitening, html_text, language_id, language_model, near_duplicates, quality_rules, sharding,
    source_mixing, token_files, toxicity, web_archive,
)
from insight_engine.llm.stored_tables import stored
from insight_engine.sources.tables import read_table

END_OF_TEXT = 2
TOXIC_SCORE = 0.7
COMPONENTS = 4


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each document, from a checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % folds


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the certified quality rules for every document."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.  One fold in four is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold("doc_id", 4) == 2
    model = language_id.fit_languages(docs.where(~held_out), "text", "lang", "doc_id")
    return (language_id.predict_languages(docs, model, "text", doc_id=F.col("doc_id"), held_out=held_out)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal size.  Documents are laid out by checksum, so every shard holds a cross-section
    of the corpus, and equal texts lie next to each other, though a cut may fall between them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return (sharding.shard_by_size(docs, [F.col("text_crc32"), F.col("doc_id")], F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document holds."""
    return decontamination.find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC files, looked up by URL in the archive's index, and read back."""
    pages = read_table(spark, data_dir, "pages")
    archive = web_archive.write_archive(pages)
    found = web_archive.look_up(archive, pages.select(web_archive.url_key(F.col("url"))))
    return (web_archive.read_records(found)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document.  One fold in three is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where(~held_out).select("doc_id", "text"), "text", "toxic", "doc_id", labels=labels)
    return (toxicity.score_toxicity(docs, model, "text", doc_id=F.col("doc_id"), held_out=held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position of every document in a mix that favours small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return source_mixing.interleave(docs, "source", source_mixing.smoothed_weights(docs, "source"), [F.col("doc_id")])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and written to token files, then read back: its place, length and checksum.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer, END_OF_TEXT)
    return token_files.read_token_files(manifest).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                                         F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (html_text.extract_main_text(read_table(spark, data_dir, "pages"), "html", page_id=F.col("page_id"), url=F.col("url"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under models of the corpus.  One fold in seven is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold("doc_id", 7) == 2
    learned = docs.where(~held_out)
    return (language_model.score_texts(docs, "text", language_model.fit_language_model(learned, "text"),
                                       language_model.count_words(learned, "text"), doc_id=F.col("doc_id"), held_out=held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened coordinates of every embedding, one row each.

    Entries are taken in steps of 1/256.  Components are fitted on distinct vectors, so copies carry no extra weight.
    ``deviation`` is the exact squared distance from the mean, times the squared number of fitted vectors; null beyond 64 bits.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    vectors = stored(read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
                     .select("vec_id", steps.alias("steps")), "embedding-steps")
    distinct = stored(vectors.select("steps").distinct(), "distinct-embeddings")
    model = embedding_whitening.fit_whitening(distinct, "steps", COMPONENTS)
    error = embedding_whitening.identity_error(distinct, model, "steps")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    exact = F.aggregate(F.zip_with("steps", sums, lambda x, s: (x * model.rows - s).cast("decimal(19,0)")), F.lit(0).cast("decimal(38,0)"),
                        lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    white = embedding_whitening.whiten(vectors, model, "steps", vec_id=F.col("vec_id"), deviation=exact.try_cast("long"))
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))
