"""Removal of passages that an earlier document already has.

A first pass counts all windows of `size` words in a count-min sketch per
partition. The merged sketch never underestimates, so a window that it counts once
has no copy. A second pass sends only the others to be grouped exactly, by
96-bit hashes: blocks of documents list their windows, the lists meet by hash, and
every block learns which of its windows an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coursepulse.llm.blocks import block_text, in_blocks
from coursepulse.llm.common import packed, sorted_gaps, unpacked
from coursepulse.llm.words import MULTIPLIERS, run_hashes, word_hashes

#: Counters per sketch row at most, as a power of two. Every task holds one bit per counter and row, 256 MB.
MOST_COUNTER_BITS = 30
_SLICE_BITS = 22
#: Windows that a task counts at once.
_CHUNK = 3_000_000
#: Text in a block of documents, on average.
BLOCK_BYTES = 12_000_000


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Two hashes of every window, in chunks."""
    held, n = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            words = word_hashes((text.as_py() or "").encode())
            if len(words) < size or not doc.is_valid:
                continue
            held.append([run_hashes(words, size, m) for m in MULTIPLIERS])
            n += len(words)
            if n >= _CHUNK:
                yield tuple(map(np.concatenate, zip(*held)))
                held, n = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def repeated_counters(docs: DataFrame, size: int, counter_bits: int) -> np.ndarray:
    """One bit per counter for each of the two rows of the merged sketch: set if it counts more than one window."""
    slice_bits = min(_SLICE_BITS, counter_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _windows(batches, size):
            out = []
            for row in (0, 1):
                at, n = np.unique(hashes[row] >> np.uint64(64 - counter_bits), return_counts=True)
                of = at >> np.uint64(slice_bits)
                at = (at & np.uint64((1 << slice_bits) - 1)).astype("uint32")
                cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
                for a, b in zip(cuts, np.r_[cuts[1:], len(of)]):
                    out.append((row, int(of[a]), packed(sorted_gaps(at[a:b])), packed(sorted_gaps(at[a:b][n[a:b] > 1]))))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "slice", "seen", "again"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        seen, again = np.zeros(1 << slice_bits, "bool"), np.zeros(1 << slice_bits, "bool")
        for once, more in zip(pdf["seen"], pdf["again"]):
            at = np.cumsum(unpacked(once, "uint32"))
            again[at] |= seen[at]
            seen[at] = True
            again[np.cumsum(unpacked(more, "uint32"))] = True
        return pd.DataFrame({"row": pdf["row"].iloc[:1], "slice": pdf["slice"].iloc[:1],
                             "bits": [np.packbits(again, bitorder="little").tobytes()]})

    sketches = docs.mapInArrow(count, "row int, slice long, seen binary, again binary")
    merged = np.zeros((2, 1 << (counter_bits - slice_bits), (1 << slice_bits) // 8), "uint8")
    for row, part, bits in sketches.groupBy("row", "slice").applyInPandas(merge, "row int, slice long, bits binary").toLocalIterator():
        merged[row, part] = np.frombuffer(bits, "uint8")
    return merged.reshape(2, -1)


def _repeated(docs: pd.DataFrame, size: int, counters: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of some documents that may have copies, in order: two hashes, row of the document, first word.

    The fifth array marks the first of each kind, the one in the document with the smallest id.
    """
    bits = np.uint64(64 - (8 * counters.shape[1]).bit_length() + 1)
    held = [np.zeros((4, 0), "uint64")]
    for row, (no_id, text) in enumerate(zip(docs["no_id"], docs["text"])):
        words = word_hashes(block_text(text))
        if len(words) < size or no_id:
            continue
        hashes = [run_hashes(words, size, m) for m in MULTIPLIERS]
        maybe = np.ones(len(hashes[0]), "bool")
        for counted, h in zip(counters, hashes):
            at = h >> bits
            maybe &= (counted[(at >> np.uint64(3)).astype("int64")] >> (at & np.uint64(7)).astype("uint8")) & 1 == 1
        start = np.flatnonzero(maybe).astype("uint64")
        held.append(np.stack([hashes[0][maybe], hashes[1][maybe] >> np.uint64(32), np.full(len(start), row, "uint64"), start]))
    one, two, row, start = np.concatenate(held, axis=1)
    row = row.astype("int64")
    order = np.lexsort((start, docs["doc_id"].to_numpy("int64")[row], two, one))
    one, two, row, start = one[order], two[order], row[order], start[order].astype("int64")
    new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][:len(one)]
    return one, two, row, start, new


def remove_repeated(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, n_words, n_removed and text, the kept words joined by single spaces.

    A word goes if a window of `size` consecutive words covers it whose words also
    stand together in a document with a smaller id. Windows are judged on the
    input. Null texts have no words. Rows with a null id keep all words and remove
    none elsewhere; rows that repeat an id count as one document, so repeated rows
    get equal results. Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counter_bits = min(MOST_COUNTER_BITS, max(16, (letters // 4).bit_length()))
    counters = spark.sparkContext.broadcast(repeated_counters(docs, size, counter_bits))
    blocks = max(6, letters // BLOCK_BYTES)
    parts = 1 << max(3, (letters // BLOCK_BYTES).bit_length())
    shift = np.uint64(64 - (parts.bit_length() - 1))
    dealt = in_blocks(docs, blocks)

    def ask(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        one, two, row, _, new = _repeated(pdf, size, counters.value)
        one, two, doc = one[new], two[new].astype("uint32"), pdf["doc_id"].to_numpy("int64")[row[new]]
        cuts = np.searchsorted((one >> shift).astype("int64"), np.arange(parts + 1))
        out = [(key[0], part, packed(sorted_gaps(one[a:b])), packed(two[a:b]), packed(doc[a:b]))
               for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pd.DataFrame(out, columns=["block", "part", "one", "two", "doc"])

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        # a window has one row from each block at most, however common it is
        lists = [np.cumsum(unpacked(x, "uint64"), dtype="uint64") for x in pdf["one"]]
        one = np.concatenate(lists)
        two = np.concatenate([unpacked(x, "uint32") for x in pdf["two"]])
        doc = np.concatenate([unpacked(x, "int64") for x in pdf["doc"]])
        order = np.lexsort((doc, two, one))
        one, two = one[order], two[order]
        first = np.flatnonzero(np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        earlier = np.empty(len(doc), "bool")
        earlier[order] = doc[order] > np.repeat(doc[order][first], np.diff(np.r_[first, len(doc)]))
        ends = np.cumsum([len(x) for x in lists])
        return pdf[["block", "part"]].assign(earlier=[np.packbits(earlier[b - len(x):b]).tobytes() for x, b in zip(lists, ends)],
                                             n=[len(x) for x in lists])

    def cut(pdf: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        one, _, row, start, new = _repeated(pdf, size, counters.value)
        if len(one):
            answers = answers.sort_values("part")
            earlier = np.concatenate([np.unpackbits(np.frombuffer(x, "uint8"), count=n) for x, n in zip(answers["earlier"], answers["n"])])
            doc, kind = pdf["doc_id"].to_numpy("int64")[row], np.cumsum(new) - 1
            gone = (earlier[kind] == 1) | (doc > doc[new][kind])
            row, start = row[gone], start[gone]
        order = np.argsort(row, kind="stable")
        row, start = row[order], start[order]
        bounds = np.searchsorted(row, np.arange(len(pdf) + 1))
        out = []
        for i, text in enumerate(pdf["text"]):
            words = block_text(text).split()
            kept = words
            if bounds[i + 1] > bounds[i]:
                edges = np.bincount(start[bounds[i]:bounds[i + 1]], minlength=len(words) + 1)
                edges[size:] -= edges[:-size].copy()
                kept = [words[j] for j in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pdf[["doc_id", "no_id"]].assign(**dict(zip(("n_words", "n_removed", "text"), map(list, zip(*out)))))

    asked = dealt.groupBy("block").applyInPandas(ask, "block long, part long, one binary, two binary, doc binary")
    settled = asked.groupBy("part").applyInPandas(settle, "block long, part long, earlier binary, n long")
    return (dealt.groupBy("block").cogroup(settled.groupBy("block"))
            .applyInPandas(cut, "doc_id long, no_id boolean, n_words long, n_removed long, text string")
            .select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_words", "n_removed", "text"))
