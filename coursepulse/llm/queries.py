"""One job per corpus operator. Each takes a session and the folder of the tables and covers a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from coursepulse.llm import (centroids, exact_dedup, language_model, mixing, neighbours, packing, personal_data, phrases, pieces,
                             quality, simhash, substrings, warc)

#: Documents with at least this score count as good.
GOOD = 0.3


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Pieces of `docs` in sequences of 4096 tokens, with their token ids and a checksum of these."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "ids")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packed_sequences(_table(spark, path, "documents")).drop("ids")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, path, "documents"))


def repeated_passages_removed(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document earlier ones repeat in runs of 13 words, and a digest of the rest."""
    kept = substrings.remove_repeated(_table(spark, path, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, path: str) -> DataFrame:
    """How often a training mix with weighted sources takes each document."""
    return mixing.mix(_table(spark, path, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_likelihoods(spark: SparkSession, path: str) -> DataFrame:
    """How predictable each document is from the trigrams of all."""
    return language_model.document_scores(_table(spark, path, "documents"))


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors by cosine to every vector whose id is divisible by 50."""
    return neighbours.nearest(_table(spark, path, "embeddings"), F.col("vec_id") % 50 == 0)


def held_out(doc_id: Column) -> Column:
    """Whether the label of a document is kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_rules(docs: DataFrame, labels: DataFrame) -> quality.QualityRules:
    """Rules learnt from the labels that are not held out."""
    return quality.learn_rules(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score and decision for each document."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    scored = quality.quality_scores(docs, quality_rules(docs, _table(spark, path, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write all pages to WARC bundles and list the records read back from them."""
    archive = warc.new_archive_path(spark)
    warc.write_archives(_table(spark, path, "pages"), archive)
    return warc.read_archives(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def pseudonymized_documents(spark: SparkSession, path: str, secret: str = "choose your own") -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return personal_data.pseudonymized(_table(spark, path, "documents"), secret)


def exact_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Which copy of each document's text stays."""
    return exact_dedup.exact_duplicates(_table(spark, path, "documents"))


def strongest_phrases(spark: SparkSession, path: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return phrases.collocations(_table(spark, path, "documents"))


def clustered_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Cluster of each vector, with the spread and a digest of the centroid."""
    rows, found = centroids.clustered(_table(spark, path, "embeddings"))
    return centroids.with_inertia(rows).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                               centroids.centroid_digest(found).alias("centroid_sha256"))


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = _table(spark, path, "documents").select("doc_id", pieces.encode("text", model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(pieces.decode("ids", model), 256).alias("decoded_sha256"))
