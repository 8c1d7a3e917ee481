"""Concatenate-and-cut packing of tokenised documents into sequences of a fixed length.

The documents are tokenised once and stored with their offset inside their
partition. A prefix sum over the partitions' token totals turns these into
offsets in one global token stream, which is cut every `length` tokens. A
document that crosses a cut yields one piece per sequence it reaches.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from coursepulse.llm.common import stored

#: Words whose ids a Python worker remembers, about 200 MB.
REMEMBERED_WORDS = 700_000

#: Latin letters whose lower case is one letter too, and signs that no tokenizer joins to letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([!-&(-/:-@[-`{{-~]*)").fullmatch


def letter_encoder(tokenizer) -> Callable[[str], list[int]] | None:
    """A function from a run of small Latin letters to its ids, which asks the tokenizer's model directly.

    This takes a third of the time of a whole call. None unless the tokenizer lower-cases and
    takes runs of letters apart from signs.
    """
    if (not tokenizer.normalizer or not tokenizer.pre_tokenizer or tokenizer.normalizer.normalize_str("AbÉ.") != "abé."
            or [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str("ab.,c")] != ["ab", ".,", "c"]):
        return None
    letters = [c for c in map(chr, range(256)) if re.fullmatch(f"[{LETTERS}]", c)]
    written = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
    tokenize = tokenizer.model.tokenize
    return lambda text: [t.id for t in tokenize(text.translate(written))]


class _WordIds(dict):
    """Token ids of words as little-endian bytes, filled on demand and emptied when full."""

    def __init__(self, tokenizer):
        super().__init__()
        self._encode = functools.partial(tokenizer.encode, add_special_tokens=False)
        self._letters = letter_encoder(tokenizer)
        self._parts: dict[str, bytes] = {"": b""}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self._parts = {"": b""}
        text = word.decode()
        plain = PLAIN_WORD(text) if self._letters else None
        if plain is None:
            ids = self[word] = _packed(self._encode(text).ids)
            return ids
        letters, signs = plain.groups()
        letters, parts = letters.lower(), self._parts
        first, last = parts.get(letters), parts.get(signs)
        if first is None:
            first = parts[letters] = _packed(self._letters(letters))
        if last is None:
            last = parts[signs] = _packed(self._encode(signs).ids)
        ids = self[word] = first + last
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_path: str, by_word: bool) -> Callable[[str], bytes]:
    """A function from text to its token ids, each four little-endian bytes."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    if not by_word:
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    ids = _WordIds(tokenizer)
    return lambda text: b"".join(map(ids.__getitem__, text.encode().split()))


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = True,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored table of doc_id, ids, n_ids, and the partition and offset within it of each document.

    The tokenizer file must lie at `tokenizer_path` on every machine. `by_word`
    encodes each white-space separated word once and is right for tokenizers
    that drop white space; clear it for those that encode spaces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = text_encoder(tokenizer_path, by_word)
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids = [to_ids(t.as_py() or "") + end for t in some.column(1)]
                n = np.array([len(x) // 4 for x in ids], "int64")
                first = total + np.cumsum(n) - n
                total += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(ids, pa.binary()), pa.array(n), pa.array(np.full(len(n), part)),
                     pa.array(first)], ["doc_id", "ids", "n_ids", "part", "part_offset"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return stored(rows.mapInArrow(encode, "doc_id long, ids binary, n_ids long, part long, part_offset long"), "tokens")


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, by_word: bool = True,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in sequences of `length` tokens; only the last sequence is shorter.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (binary, four little-endian bytes per id), doc_tokens, sequence_id and offset
    in the sequence. Every document ends with `end_id`. A null or empty text is
    that id alone; rows with a null or repeated id are documents of their own; no
    rows give no pieces. Other columns are ignored.
    """
    docs = tokenized(docs, tokenizer_path, end_id, by_word, id_col, text_col)
    totals = docs.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # one row per partition of the input
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = docs.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("part_offset"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("at"), F.col("n_ids"))
        cut = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int"))
        return F.struct(start.alias("start"), (stop - start).alias("length"), cut.alias("ids"),
                        F.col("n_ids").alias("doc_tokens"), sequence.alias("sequence_id"),
                        (F.col("at") + start - sequence * length).alias("offset"))

    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("n_ids") - 1) / length)
    return placed.select("doc_id", F.inline(F.transform(F.sequence(first, last), piece)))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (binary) and n_ids, from the pieces of `pack`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return (pieces.groupBy("sequence_id").agg(whole.alias("ids"))
            .withColumn("n_ids", (F.length("ids") / 4).cast("long")))
