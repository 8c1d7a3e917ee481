"""Documents dealt into blocks, for jobs that look at the same texts twice."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T


@F.pandas_udf(T.BinaryType())
def _compressed(text: pd.Series) -> pd.Series:
    compress = zstandard.ZstdCompressor(level=1).compress
    return text.map(lambda t: None if t is None else compress(t.encode()))


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id (0 if null), no_id, text and block for each row of `docs` (doc_id, text).

    Texts are compressed, which halves what the shuffle writes; `block_text` gives them back.
    """
    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"),
                       _compressed("text").alias("text"),
                       F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block"))


def block_text(data: bytes | None) -> bytes:
    """A text of a block in UTF-8, empty for null."""
    return b"" if data is None else zstandard.ZstdDecompressor().decompress(data)
