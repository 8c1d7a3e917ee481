"""Phrases whose words occur together more often than their parts suggest, mined by sorting suffixes.

Tasks turn texts into numbered words, count the distinct runs of up to `longest` words
of a few million words at a time and send each, as a packed list, to the bucket that its
words lead to, so that no frequent word or phrase fills a bucket. There a multikey three-way quicksort
partitions them word by word: runs with the same first words end in one equal part, and
its size at full depth is the count of a phrase. Parts smaller than the least count are
given up at once, whatever their depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

from coursepulse.llm.common import join_frequent, packed, stored, unpacked
from coursepulse.llm.words import run_hashes

#: Words that a task holds before it sends their runs on; one text more may come on top.
HELD_WORDS = 3_000_000
#: Bytes of text for each bucket.
BUCKET_BYTES = 8_000_000

#: No byte of UTF-8, so it can stand for the end of a piece.
END = b"\xff"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)


class _Numbers(dict):
    """Words numbered in the order they come; the end of a piece is 0."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _words(text: str) -> list[bytes]:
    """The words of a text, A to Z in lower case, with END after each piece."""
    return [*text.encode().lower().translate(PIECE_ENDS).replace(END, b" \xff ").split(), END]


def _runs(texts: list[np.ndarray], names: np.ndarray, hashes: np.ndarray, longest: int, buckets: int) -> Iterator[tuple]:
    """bucket, length, words and counts of the distinct runs in some texts; length 0 counts all words."""
    words = np.concatenate(texts)
    hashed = hashes[words]
    yield 0, 0, b"", packed(np.array([np.count_nonzero(words)], "uint64"))
    starts, same = np.flatnonzero(words), np.zeros(len(words), "int64")
    for length in range(1, longest + 1):
        starts = starts[starts + length <= len(words)]
        last = words[starts + length - 1]
        starts, last = starts[last > 0], last[last > 0]
        if not len(starts):
            return
        # runs that agree in all but the last word have the same number already
        found = np.unique(same[starts] * len(names) + last, return_index=True, return_counts=True,
                          return_inverse=length < longest)
        first, counts = found[1], found[-1]
        if length < longest:
            same[starts] = found[2]
        at = starts[first]
        bucket = (run_hashes(hashed, length)[at] % np.uint64(buckets)).astype("int64")
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for some in np.split(order, cuts[1:]):
            text = b" ".join(names[words[at[some][:, None] + np.arange(length)]].ravel())
            yield int(bucket[some[0]]), length, zstandard.ZstdCompressor(level=3).compress(text), packed(
                counts[some].astype("uint64"))


def frequent_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """One row and the total size for each distinct row of `words` with a total of at least `least`.

    A multikey quicksort over pointers to the rows: a part is split into the rows below, at
    and above a pivot, and the rows at the pivot go on to the next word. All parts are split
    in one step, and those that are too small are given up.
    """
    rows = np.arange(len(words))
    # rows with a word that is too rare in its place would only end in small parts
    for place in range(words.shape[1]):
        rows = rows[np.bincount(words[rows, place], sizes[rows])[words[rows, place]] >= least]
    # in random order, so that the last row of a part is a fair pivot
    rows = np.random.default_rng(0).permutation(rows)
    part, depth = np.zeros(len(rows), "int64"), np.zeros(1, "int64")
    found, totals = [], []
    while len(rows):
        pivot = np.empty(len(depth), "int64")
        pivot[part] = rows
        at = depth[part]
        value, middle = words[rows, at], words[pivot, depth][part]
        side = 3 * part + (value >= middle) + (value > middle)
        total = np.bincount(side, sizes[rows], 3 * len(depth)).astype("int64").reshape(-1, 3)
        large = total >= least
        whole = large[:, 1] & (depth + 1 == words.shape[1])
        found.append(pivot[whole])
        totals.append(total[whole, 1])
        large[whole, 1] = False
        go_on = large.ravel()[side]
        rows, part = rows[go_on], (np.cumsum(large) - 1)[side[go_on]]
        depth = (depth[:, None] + [0, 1, 0])[large]
    return np.concatenate([np.zeros(0, "int64"), *found]), np.concatenate([np.zeros(0, "int64"), *totals])


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """lang, phrase, n_words and count of all phrases of up to `longest` words that occur at least `least` times.

    Every language also has a row with an empty phrase, whose count is that of all its
    words. Null texts are empty, and a null language is `und`. Repeated rows count as often
    as they come. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets, at_once = size // BUCKET_BYTES + 1, HELD_WORDS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def sent(held: dict[str, list[np.ndarray]], numbers: _Numbers) -> Iterator[pa.RecordBatch]:
            names = np.array([*numbers, None], object)[:-1]
            hashes = np.fromiter(map(xxh64_intdigest, numbers), "uint64", len(numbers))
            for lang, texts in held.items():
                runs = zip(*_runs(texts, names, hashes, longest, buckets))
                bucket, length, words, counts = map(list, runs)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(bucket), "bucket": bucket, "n_words": length,
                                                  "words": words, "counts": counts}, schema=schema)

        schema = pa.schema({"lang": pa.string(), "bucket": pa.int64(), "n_words": pa.int32(), "words": pa.binary(),
                            "counts": pa.binary()})
        held, numbers, total = {}, _Numbers(), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                words = _words(text.as_py())
                held.setdefault(lang.as_py(), []).append(np.fromiter(map(numbers.__getitem__, words), "int64", len(words)))
                total += len(words)
                if total >= at_once:
                    yield from sent(held, numbers)
                    held, numbers, total = {}, _Numbers(), 0
        if held:
            yield from sent(held, numbers)

    def frequent(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for length, some in found.groupby("n_words"):
            sizes = np.concatenate([unpacked(c, "uint64") for c in some["counts"]]).astype("int64")
            if length == 0:
                out.append(("", 0, int(sizes.sum())))
                continue
            numbers = _Numbers()
            words = np.concatenate([np.fromiter(map(numbers.__getitem__, zstandard.ZstdDecompressor().decompress(w).split(b" ")),
                                                "int32") for w in some["words"]]).reshape(-1, length)
            names = list(numbers)
            out += [(b" ".join(names[w] for w in words[row]).decode(), int(length), int(total))
                    for row, total in zip(*frequent_runs(words, sizes, least))]
        table = pd.DataFrame(out, columns=["phrase", "n_words", "count"])
        table.insert(0, "lang", key[0])
        return table

    runs = rows.mapInArrow(counted, "lang string, bucket long, n_words int, words binary, counts binary")
    runs = runs.repartition(buckets, "lang", "bucket")
    return runs.groupBy("lang", "bucket").applyInPandas(frequent, "lang string, phrase string, n_words int, count long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, best: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `best` phrases of 2 to `longest` words of each language, by how far they exceed chance.

    Texts are cut into pieces at `.,;:!?` and line ends, and pieces into words at spaces
    and tabs; A to Z count as lower case. A phrase with count a, cut into parts with counts
    l and r, scores floor(1000000 a a / (l r)), and the cut with the lowest score counts.
    A phrase is left out if a longer one that contains it has at least `covered_percent`
    of its count. Columns: lang, rank, phrase, a, l, r, n (all words of the language) and
    score. For odd rows see `phrase_counts`; languages without phrases give no rows.
    """
    counts = stored(phrase_counts(docs, longest, least, text_col, lang_col), "phrase-counts")
    phrases = counts.filter("n_words > 1").withColumn("words", F.split("phrase", " "))

    def part(start, length) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "n_words", "words",
                          F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    known = counts.select("lang", "phrase", "count")
    for side, name in (("left", "l"), ("right", "r")):
        used = cuts.groupBy("lang", side).agg(F.count("*").alias("uses"))
        sizes = used.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
        cuts = join_frequent(cuts, sizes, ["lang", side], "uses", "phrase").drop("uses")
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = phrases.filter("n_words > 2").select("lang", "count", "words", "n_words", F.explode(
        F.sequence(F.lit(2), F.col("n_words") - 1)).alias("length"))
    inside = inside.select("lang", "count", "words", "length", F.explode(
        F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)).alias("start"))
    longer = inside.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    open_ = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = open_.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    total = counts.filter("n_words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
