"""Stupid-backoff scores of documents under the n-gram counts of their whole corpus.

Documents are dealt into blocks. Each block lists its distinct n-grams with their
counts; the lists are partitioned by n-gram hash and added up there, and every
block gets the corpus-wide counts of its own n-grams back. Joined to the n-grams of
each document, the counts give one score per word, summed per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from coursepulse.llm.blocks import block_text, in_blocks
from coursepulse.llm.common import packed, sorted_gaps, unpacked, word_count
from coursepulse.llm.words import run_hashes, word_hashes

#: Words in a block of documents, and n-grams in a partition of the counts, on average.
BLOCK_WORDS = 2_000_000
BACKOFF = 0.4


class _Block:
    """The n-grams of some texts, by order: distinct ones, and for every position which it is."""

    def __init__(self, texts: pd.Series, order: int):
        words = [word_hashes(block_text(t)) for t in texts]
        self.sizes = np.array([len(w) for w in words], "int64")
        self.words = np.concatenate([*words, np.zeros(0, "uint64")])
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        #: words from each position to the end of its text
        self.left = ends - np.arange(len(self.words))
        self.order = order

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the `k`-grams that begin at the positions of the second array."""
        at = np.flatnonzero(self.left >= k)
        return run_hashes(self.words, k)[at], at


def document_scores(docs: DataFrame, order: int = 3, min_count: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For every row: doc_id, n_words, log_score (natural, summed over words) and perplexity.

    A word's score is the count of the longest n-gram that ends in it, has at most
    `order` words and occurs at least `min_count` times, divided by the count of that
    n-gram without its last word; each shortening costs a factor of 0.4. A single
    word counts however rare and is divided by the number of all words. With a
    `min_count` of 2, an n-gram that only its own document has once says nothing
    for it. Texts without words, null ones too, have log_score 0 and a null
    perplexity. Rows with null or repeated ids are documents of their own. Other
    columns are ignored; no rows give no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    blocks = max(6, total // BLOCK_WORDS)
    parts = 1 << max(3, (total // BLOCK_WORDS).bit_length())
    shift = np.uint64(64 - (parts.bit_length() - 1))
    dealt = in_blocks(rows, blocks)

    def count(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        block, out = _Block(pdf["text"], order), []
        for k in range(1, order + 1):
            grams, n = np.unique(block.grams(k)[0], return_counts=True)
            cuts = np.searchsorted((grams >> shift).astype("int64"), np.arange(parts + 1))
            out += [(key[0], k, part, packed(sorted_gaps(grams[a:b])), packed(n[a:b].astype("uint32")))
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pd.DataFrame(out, columns=["block", "k", "part", "grams", "n"])

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        lists = [np.cumsum(unpacked(g, "uint64"), dtype="uint64") for g in pdf["grams"]]
        _, which = np.unique(np.concatenate(lists), return_inverse=True)
        sums = np.bincount(which, np.concatenate([unpacked(n, "uint32") for n in pdf["n"]])).astype("uint64")
        ends = np.cumsum([len(x) for x in lists])
        return pdf[["block", "k", "part"]].assign(n=[packed(sums[which[b - len(x):b]]) for x, b in zip(lists, ends)])

    def score(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        block = _Block(docs["text"], order)
        counts = counts.sort_values(["k", "part"])
        logs = np.zeros(len(block.words))
        before = np.zeros(0)
        for k in range(1, order + 1):
            grams, at = block.grams(k)
            if not len(at):
                break
            known = np.concatenate([unpacked(n, "uint64") for n in counts.loc[counts["k"] == k, "n"]]).astype("float64")
            n = known[np.unique(grams, return_inverse=True)[1]]
            last = at + k - 1
            if k == 1:
                logs[last] = np.log(n / total)
            else:
                use = n >= min_count
                logs[last] = np.where(use, np.log(n / before[at]), logs[last] + np.log(BACKOFF))
            before = np.zeros(len(block.words))
            before[at] = n
        ends = np.cumsum(block.sizes)
        sums = np.array([logs[b - n:b].sum() for b, n in zip(ends, block.sizes)])
        return docs[["doc_id", "no_id"]].assign(n_words=block.sizes, log_score=sums)

    lists = dealt.groupBy("block").applyInPandas(count, "block long, k int, part long, grams binary, n binary")
    counts = lists.groupBy("k", "part").applyInPandas(add_up, "block long, k int, part long, n binary")
    scored = (dealt.groupBy("block").cogroup(counts.groupBy("block"))
              .applyInPandas(score, "doc_id long, no_id boolean, n_words long, log_score double"))
    return scored.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"))
