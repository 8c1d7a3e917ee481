"""From raw documents to packed training sequences, in five stages that can each be rerun alone.

Every stage takes the session, the documents its predecessor kept and the
folder of the tables. All but the last return rows with the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.llm import exact_dedup, mixing, quality, queries, simhash
from coursepulse.llm.common import checkpointed, stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learnt from the table `labels` accept."""
    rules = queries.quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # the score is computed apart, so that a column of its name in `docs` stays
    whole = docs.select("text", F.struct("*").alias("row"))
    return quality.quality_scores(whole, rules).filter(F.col("score") >= queries.GOOD).select("row.*")


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    """`docs` as a column `row` beside a unique `key`, stored so that the keys stay; ids may repeat or be null."""
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with the same text, one with the largest id."""
    rows = _keyed(docs, "exact-deduplication-keys")
    found = exact_dedup.exact_duplicates(rows.select(F.struct("row.doc_id", "key").alias("doc_id"), "row.text"))
    copies = found.filter("not kept").select("doc_id.key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row with the smallest id; rows without an id come last."""
    rows = _keyed(docs, "near-duplicate-keys")
    groups = checkpointed(simhash.near_duplicates(rows.select("key", "row.text"), id_col="key")
                          .select(F.col("doc_id").alias("key"), "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    kept = groups.join(rows.select("key", "row.doc_id"), "key").groupBy("component_id").agg(first).select("first.key")
    copies = groups.select("key").join(kept, "key", "left_anti")
    return rows.join(copies, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, up to three times."""
    mixed = mixing.mix(docs, keep=docs.columns).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return queries.packed_sequences(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
