"""Corpus jobs: each takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavlake.llm import (alignment, fingerprints, licenses, main_text, mixing, packing, passages, pieces, quality, search, simhash, url_filter,
                         whitening)
from eavlake.session import materialize
from eavlake.sources.tables import read_table

# Which pages a crawl keeps, by host and path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token pieces placed in sequences of at most 4096 tokens, with checksums of the ids."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, F.col("text"), ["doc_id"], tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a scorer fitted to the same documents, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = quality.fit_quality(docs, F.col("text"))
    return docs.select("doc_id", model.score(F.col("text")).alias("score")).withColumn("keep", F.col("score") >= quality.KEEP_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well, by word range."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return passages.repeated_passages(docs, "doc_id", "text").drop("text_hash")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources thinned out and small ones repeated, in random order."""
    return mixing.mix(read_table(spark, data_dir, "documents"), "doc_id", "source", "text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document and of its half-replaced text, with their likeness.

    Replacing half of each text by the next document's start shows how far fingerprints follow a
    known edit, over the whole corpus.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    texts = fingerprints.half_replaced(docs, "doc_id", "text")
    marked = fingerprints.with_fingerprint(fingerprints.with_fingerprint(texts, "text", "own"), "edited", "changed")
    marked = materialize(marked.select("id", "next_id", F.length("text").cast("long").alias("n_chars"),
                                       F.sha2("edited", 256).alias("edited_sha256"), "own", "changed"), "fingerprints")
    following = marked.groupBy(F.col("id").alias("next_id")).agg(F.min("own").alias("following"))
    return marked.join(following, "next_id", "left").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"), fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.similarity(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.similarity(F.col("own"), F.col("following")).alias("near_next"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by ``URL_RULES``; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge(read_table(spark, data_dir, "pages", ["page_id", "url"]), "url", rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product in steps of 1/1024."""
    steps = F.transform("x", lambda x: F.floor(x * 1024))
    return search.exact_top_k(finite_vectors(spark, data_dir), "vec_id", steps, F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding, in steps of 1/64, on the 16 directions of most variance, each scaled to variance 1.

    Copies of a vector count once in the fit. ``deviation`` is the squared distance from the mean in whole
    numbers (times n squared), to check the fit by; ``explained`` is a direction's share of all variance.
    """
    steps = F.transform("x", lambda x: F.floor(x * 64) + 1_000_000)
    vectors = finite_vectors(spark, data_dir).select("vec_id", steps.alias("x"))
    model = whitening.fit_whitening(vectors, F.col("x"))
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    away = F.zip_with("x", F.lit(model.sums.tolist()).cast("array<long>"), lambda x, total: x * model.count - total)
    rows = vectors.select("vec_id", F.aggregate(away, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
                          F.posexplode(model.whitened(F.col("x"))).alias("place", "whitened"))
    explained = F.get(F.lit((model.variances / model.total_variance).tolist()), F.col("place"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def finite_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as doubles in ``x``, without those that are null or hold a null, NaN or infinite component."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    return vectors.where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers fit together in every document, and how usual its links are."""
    docs, folder = read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.aligned_tokens(docs, F.col("text"), ["doc_id"], *[os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return alignment.with_link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and of the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = pieces.encode(docs, F.col("text"), ["doc_id"], "ids", model)
    digests = encoded.select("*", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    decoded = pieces.decode(digests, F.col("ids"), ["doc_id", "n_tokens", "ids_sha256"], "decoded", model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document's sentences show, with the identifiers of those sentences."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", licenses.sentence_ids(F.col("text")).alias("sentences"))
    return found.withColumn("licenses", licenses.licenses(F.col("sentences")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
