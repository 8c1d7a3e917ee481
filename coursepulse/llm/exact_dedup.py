"""Exact deduplication of texts with counting quotient filters.

Every partition summarises its text fingerprints in a counting quotient
filter: the leading bits of a fingerprint are its quotient, the others its
remainder, stored in order with a count. Filters of all partitions merge without
loss by merging their sorted remainders. Only texts under a quotient that holds
a fingerprint counted more than once can have copies; these are compared byte by
byte, and no other text is moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from coursepulse.llm.common import checkpointed, join_frequent

#: Leading fingerprint bits; the occupied quotients are shared with all tasks as a bit map of 2^QUOTIENT_BITS bits (16 MB).
QUOTIENT_BITS = 27
_WORD = 1 << 15  # quotients in a slice of the bit map


def _merged(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    return remainders[first], np.add.reduceat(counts, first)


def partition_filters(fingerprints: DataFrame, slices: int) -> DataFrame:
    """Counting quotient filters of each partition of `fingerprints` (one long column), cut into slices of quotients.

    `slices` is a power of two. As a slice fixes the leading bits, whole
    fingerprints are kept in order instead of quotient and remainder apart.
    """
    shift = np.uint64(64 - (slices.bit_length() - 1))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pd.DataFrame]:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            of = (values >> shift).astype("int64") if slices > 1 else np.zeros(len(values), "int64")
            cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            ends = np.r_[cuts[1:], len(values)]
            yield pd.DataFrame({"slice": of[cuts],
                                "remainders": [values[a:b].tobytes() for a, b in zip(cuts, ends)],
                                "counts": [counts[a:b].astype("int64").tobytes() for a, b in zip(cuts, ends)]})

        for batch in batches:
            if len(batch):
                held.append(batch.iloc[:, 0].to_numpy("int64").view("uint64"))
            if sum(map(len, held)) > 4_000_000:
                yield from flush()
                held.clear()
        if held:
            yield from flush()

    return fingerprints.mapInPandas(build, "slice long, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merge partition filters; the fingerprints counted more than once, with their counts."""

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(pdf["remainders"]), "uint64")
        values, counts = _merged(values, np.frombuffer(b"".join(pdf["counts"]), "int64"))
        many = counts > 1
        return pd.DataFrame({"fingerprint": values[many].view("int64"), "n": counts[many]})

    return filters.groupBy("slice").applyInPandas(merge, "fingerprint long, n long")


def _occupied(repeated: DataFrame) -> np.ndarray:
    """Bit map of the quotients that hold a repeated fingerprint; at most 2^QUOTIENT_BITS bits reach the driver."""
    quotient = F.shiftrightunsigned("fingerprint", 64 - QUOTIENT_BITS)
    slot = F.floor(quotient / _WORD)

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(_WORD, "uint8")
        bits[pdf["bit"].to_numpy()] = 1
        return pd.DataFrame({"slot": pdf["slot"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    # 64 slots go together, so that few groups are called
    rows = (repeated.select(slot.alias("slot"), (quotient % _WORD).alias("bit")).distinct()
            .groupBy(F.floor(F.col("slot") / 64).alias("slots"))
            .applyInPandas(lambda pdf: pd.concat([pack(g) for _, g in pdf.groupby("slot")]), "slot long, bits binary"))
    held = np.zeros((1 << QUOTIENT_BITS) // 8, "uint8").reshape(-1, _WORD // 8)
    for slot_id, bits in rows.collect():
        held[slot_id] = np.frombuffer(bits, "uint8")
    return held.ravel()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256.

    Rows are copies when their texts have the same bytes; a null text equals the
    empty one. The largest id of a group stays. A row with a null id is kept only
    if no row of its group has an id; of rows that repeat the kept id, all are
    marked as kept. Other columns are ignored, and no rows give no rows.
    """
    spark = docs.sparkSession
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("fingerprint", F.xxhash64("text")))
    prints = rows.select("fingerprint")
    slices = 1 << max(4, (prints.count() // 500_000).bit_length())
    repeated = checkpointed(repeated_fingerprints(partition_filters(prints, slices)))
    occupied = spark.sparkContext.broadcast(_occupied(repeated))

    @F.pandas_udf("boolean")
    def may_repeat(fingerprint: pd.Series) -> pd.Series:
        quotient = fingerprint.to_numpy("int64").view("uint64") >> np.uint64(64 - QUOTIENT_BITS)
        bits = occupied.value[(quotient >> np.uint64(3)).astype("int64")]
        return pd.Series((bits >> (7 - (quotient & np.uint64(7)).astype("uint8"))) & 1 == 1)

    groups = (rows.filter(may_repeat("fingerprint")).groupBy("fingerprint", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1")
              .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keys = rows.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256"))
    return (join_frequent(keys, checkpointed(groups), ["fingerprint", "text_sha256"], "group_size", "doc_id")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce("group_size", F.lit(1)).eqNullSafe(1).__or__(F.col("doc_id").eqNullSafe(F.col("keep_id")))
                    .alias("kept"), "text_sha256"))
