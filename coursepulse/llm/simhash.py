"""Near-duplicate groups by SimHash fingerprints, searched through a hierarchical index in Gray order.

The index has two parts. Its upper nodes are masked bit patterns: of
`max_bits` + 1 blocks of bits, two fingerprints that differ in at most `max_bits`
bits share one block whole, so fingerprints meet under the node of that block's
pattern. Nodes with many fingerprints are divided by further blocks in the same
way. Below, the fingerprints of a node are sorted by Gray rank, which puts
similar ones side by side, and runs of them are factored into nodes that hold the
bits their members share. A search adds up the differences in shared bits and
drops whole nodes as soon as these exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coursepulse.llm.common import checkpointed, join_frequent
from coursepulse.llm.components import connected_components

SEED = 42
FANOUT = 8
#: Fingerprints under one upper node beyond which it is divided, unless that is 1 in 100,000 of all.
NODE_SIZE = 20_000
#: Node pairs compared at once.
_CHUNK = 500_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of `text`; 0 without words.

    A text of fewer words is one shingle. A bit is set if more than half of the
    shingles' XXH64 values have it; repeated shingles count each time.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "uint64", n)
    votes = np.zeros(64, "int64")
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype="int32")
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (a long with the same bits) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), "uint64", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("int64"))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class _Groups:
    """Groups of items that links join; each is labelled by its first item."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(nearer := self.label[self.label], self.label):
                self.label = nearer


def link_similar(prints: np.ndarray, node: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of `prints`, the position of the first one it is linked to, directly or through others.

    Only fingerprints with the same value in `node` are compared. Both arrays are
    sorted by node, then by Gray rank.
    """
    n = len(prints)
    groups = _Groups(n)
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    within = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
    # levels of nodes: where each begins, the bits in which its members differ, the bits of its first member
    starts, free = [np.arange(n)], [np.zeros(n, "uint64")]
    while len(starts[-1]) > len(first):
        below = starts[-1]
        at = np.flatnonzero(within[below] % FANOUT ** len(starts) == 0)
        sizes = np.diff(np.r_[at, len(below)])
        unlike = free[-1] | (prints[below] ^ np.repeat(prints[below[at]], sizes))
        starts.append(below[at])
        free.append(np.bitwise_or.reduceat(unlike, at))
    child = [None] + [np.searchsorted(starts[k - 1], np.r_[starts[k], n]) for k in range(1, len(starts))]

    top = len(starts) - 1
    roots = np.arange(len(first))
    work = [(top, roots[i:i + _CHUNK], roots[i:i + _CHUNK]) for i in range(0, len(roots), _CHUNK)]
    while work:
        level, a, b = work.pop()
        pa_, pb = prints[starts[level][a]], prints[starts[level][b]]
        loose = free[level][a] | free[level][b]
        differ = np.bitwise_count((pa_ ^ pb) & ~loose)
        near = differ <= max_bits
        if level == 0:
            groups.join(a[near], b[near])
            continue
        if len(a) > 1000:  # nodes whose members are all in one group already
            low = np.minimum.reduceat(groups.label, starts[level])
            high = np.maximum.reduceat(groups.label, starts[level])
            near &= ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[near], b[near]
        c = child[level]
        na, nb = c[a + 1] - c[a], c[b + 1] - c[b]
        pairs = na * nb
        for cut in np.split(np.arange(len(a)), np.searchsorted(np.cumsum(pairs), np.arange(_CHUNK, pairs.sum(), _CHUNK))):
            if not len(cut):
                continue
            of = np.repeat(cut, pairs[cut])
            k = np.arange(len(of)) - np.repeat(np.cumsum(pairs[cut]) - pairs[cut], pairs[cut])
            x, y = c[a[of]] + k // nb[of], c[b[of]] + k % nb[of]
            once = (x < y) if level == 1 else (x <= y)
            work.append((level - 1, x[once], y[once]))
    return groups.label


def _blocks(mask: int, parts: int) -> list[int]:
    """Masks that add one of `parts` blocks of the bits not in `mask` to it."""
    rest = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in map(int, block)) for block in np.array_split(rest, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def similar_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the distinct fingerprints of `prints` (fingerprint, item) that differ in at most `max_bits` bits.

    The links (item, to) connect exactly what all pairs would connect, with at
    most one row per fingerprint and upper node.
    """
    total = prints.count()
    limit = max(NODE_SIZE, total // 100_000)

    def under(rows: DataFrame, masks: list[int]) -> DataFrame:
        nodes = F.array(*(F.struct(F.lit(_signed(m)).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                          for m in masks))
        return rows.select("fingerprint", "item", F.explode(nodes).alias("node")).select("fingerprint", "item", "node.*")

    masks, rows, settled = _blocks(0, max_bits + 1), None, None
    rows = under(prints, masks)
    for _ in range(2):
        # at most (max_bits + 1) * 100,000 nodes of a round are large
        large = checkpointed(rows.groupBy("mask", "bits").count().filter(F.col("count") > limit).select("mask", "bits"))
        if large.isEmpty():
            break
        small = rows.join(F.broadcast(large), ["mask", "bits"], "left_anti").select(rows.columns)
        settled = small if settled is None else settled.unionByName(small)
        hot = rows.join(F.broadcast(large), ["mask", "bits"], "left_semi")
        rows = None
        for m in masks:
            part = under(hot.filter(F.col("mask") == _signed(m)).select("fingerprint", "item"), _blocks(m, max_bits + 1))
            rows = part if rows is None else rows.unionByName(part)
        masks = [x for m in masks for x in _blocks(m, max_bits + 1)]
    rows = rows if settled is None else settled.unionByName(rows)

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["fingerprint"].to_numpy("int64").view("uint64")
        node = pd.MultiIndex.from_frame(pdf[["mask", "bits"]]).factorize()[0]
        order = np.lexsort((gray_rank(values), node))
        to = link_similar(values[order], node[order], max_bits)
        item = pdf["item"].to_numpy()[order]
        linked = to != np.arange(len(to))
        return pd.DataFrame({"item": item[linked], "to": item[to[linked]]})

    buckets = max(12, total * (max_bits + 1) // 200_000)
    return (rows.groupBy(F.pmod(F.xxhash64("mask", "bits"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(link, "item long, to long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For every row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable.

    Rows are linked when their fingerprints differ in at most `max_bits` bits.
    Texts without words, null ones too, have fingerprint 0 and are linked like any
    other. Rows with a null id link nothing on their own, but get the component of
    their fingerprint, null if no row with an id shares it. Repeated rows get equal
    results; other columns are ignored; no rows give no rows.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("item"), F.count("*").alias("n")))
    found = connected_components(similar_links(distinct.filter("item is not null").select("fingerprint", "item"), max_bits))
    labelled = (distinct.join(found.withColumnRenamed("node", "item"), "item", "left")
                .select("fingerprint", "n", F.coalesce("component", "item").alias("component_id")))
    return (join_frequent(prints, checkpointed(labelled), ["fingerprint"], "n", "doc_id")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
