"""Helpers shared by the corpus operators: stored tables, packed arrays and a join that copes with very frequent keys."""

from __future__ import annotations

import uuid

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from coursepulse.session import table_path, work_dir

#: Keys that `join_frequent` sends to every task; any other key has at most 1 / (HOT_KEYS + 1) of the rows.
HOT_KEYS = 1000

#: A word: a run of anything but the six white-space characters of ASCII, which are also those of `bytes.split()`.
WORD = "[^ \\t\\n\\x0B\\f\\r]+"


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write `df` under the shared work folder and read it back, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    path = table_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` with its lineage cut by a checkpoint in the shared work folder; for narrow tables."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words in `text`; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed(values: np.ndarray) -> bytes:
    """Compress an array of unsigned integers, byte planes apart; `sorted_gaps` makes sorted arrays small."""
    width = values.dtype.itemsize
    return zstandard.ZstdCompressor(level=1).compress(values.view("uint8").reshape(-1, width).T.tobytes())


def unpacked(blob: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), "uint8")
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def sorted_gaps(values: np.ndarray) -> np.ndarray:
    """The first value and the differences of a sorted array; `np.cumsum` gives it back."""
    return np.diff(values, prepend=values.dtype.type(0))


def join_frequent(left: DataFrame, right: DataFrame, keys: list[str], count: str, spread: str) -> DataFrame:
    """Left join of `left` with `right`, which has one row per key, safe where one key holds a large share of `left`.

    `right[count]` is the number of `left` rows with the key. The HOT_KEYS most
    frequent keys are broadcast, a bounded table, and their rows take no part in
    the shuffled join of the rest: a salt made from the column `spread` deals
    them out evenly. Null keys match nothing and are dealt out alike.
    """
    values = [c for c in right.columns if c not in keys]
    hot = (right.orderBy(F.desc(count), *keys).limit(HOT_KEYS)
           .select(*keys, F.struct(*values).alias("_hot")))
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    own = F.coalesce(F.xxhash64(spread), F.lit(1))
    salted = (left.join(F.broadcast(hot), keys, "left")
              .withColumn("_salt", F.when(F.col("_hot").isNotNull() | no_key, F.when(own == 0, 1).otherwise(own))
                          .otherwise(F.lit(0).cast("long"))))
    rest = right.select(*keys, F.struct(*values).alias("_rest"), F.lit(0).cast("long").alias("_salt"))
    met = F.coalesce("_hot", "_rest")
    return (salted.join(rest, [*keys, "_salt"], "left")
            .select(*left.columns, *(met[v].alias(v) for v in values)))
