"""Exact byte-pair encoding with a SentencePiece vocabulary, and decoding.

A text's encoding is the sequence of pieces that merging its characters by score ends
in. Instead of merging whole texts, the encoder looks for that sequence: it takes the
longest piece at each place (Aho-Corasick finds all of them in one pass) and goes back
when two neighbours are not what merging their joint text gives. Places from which no
sequence reaches the end are marked in a bit field and not tried again. A sequence whose
pieces and neighbours all pass the merging test is the encoding: the first merge across a
border of the true run would also happen between these two pieces alone.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: What SentencePiece puts in place of a space.
SPACE = "▁"
#: Segments and neighbouring pieces that a Python worker remembers; longer segments are not remembered.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64


#: Spaces and the word behind them, or the spaces at the end.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall


class _Remembered(dict):
    """Results of a function of short texts; those not asked for lately are forgotten."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, text: str) -> bytes:
        found = self._older.get(text)
        if found is None:
            found = self._function(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[text] = found
        return found


class PieceEncoder:
    """Token ids of texts, for byte-pair models that change nothing in a text but its spaces."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        every = range(model.get_piece_size())
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self._unknown = model.unk_id()
        self.decode = model.decode
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self._id = {model.id_to_piece(i): i for i in plain}
        #: Merging makes the piece of the highest score first.
        self._order = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        long = [p for p in self._id if len(p) > 1]
        self._found = ahocorasick.Automaton()
        for piece in long:
            if self._merged(piece) == [piece]:
                self._found.add_word(piece, piece)
        self._found.make_automaton()
        self._whole = any(SPACE in p.lstrip(SPACE) for p in long)
        self._segments = re.compile(_segment_pattern(long), re.DOTALL).findall
        self._words = _Remembered(self._encode_word)
        self._parts = _Remembered(lambda part: b"".join(map(self._packed_ids, self.split(part))))
        self._packed: dict[str, bytes] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> bytes:
        """The ids of `text`, each four little-endian bytes."""
        if not text:
            return b""
        if self._whole:
            return b"".join(map(self._packed_ids, self.split(SPACE + text.replace(" ", SPACE))))
        # a piece can go on over several spaces, but not from a word to the space behind it
        words = text.split(" ") if "  " not in text and SPACE not in text and " " not in (text[0], text[-1]) else None
        if words is None:
            words = [w[1:] for w in WORDS(SPACE + text.replace(" ", SPACE))]
        return b"".join(map(self._words.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word with one more space before it."""
        return b"".join(map(self._parts.__getitem__, self._segments(SPACE + word)))

    def _packed_ids(self, piece: str) -> bytes:
        found = self._packed.get(piece)
        if found is None:
            found = np.array(self._piece_ids(piece), "<u4").tobytes()
            if len(self._packed) < REMEMBERED:
                self._packed[piece] = found
        return found

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self._id:
            return [self._id[piece]]
        return [self._bytes.get(b, self._unknown) for b in piece.encode()] if self._bytes else [self._unknown]

    def _merged(self, text: str, border: int = 0) -> list[str]:
        """`text` merged from its characters: always the pair of the highest score, the first of several.

        Stops with an empty list when a merge would cross the place `border`.
        """
        order = self._order.get
        parts = list(text)
        ranks = [order(a + b, inf) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < inf:
            i = ranks.index(least)
            if i + 1 <= border:
                if i + 1 == border:
                    return []
                border -= 1
            parts[i] += parts[i + 1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = order(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = order(parts[i] + parts[i + 1], inf)
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives these two, so that no merge crosses their border."""
        pair = left, right
        known = self._neighbours.get(pair)
        if known is None:
            if len(self._neighbours) >= REMEMBERED:
                self._neighbours.clear()
            known = self._neighbours[pair] = bool(self._merged(left + right, len(left)))
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are already replaced."""
        n, known = len(text), self._neighbours.get
        # the pieces that start at each place, the longest last; single characters always fit
        fitting = [[c] for c in text]
        for end, piece in self._found.iter(text):
            fitting[end - len(piece) + 1].append(piece)
        failed, failures = bytearray(n // 8 + 1), 0
        pieces, tries, at, last = [], [], 0, None
        choices = reversed(fitting[0])
        while at < n:
            for piece in choices:
                end = at + len(piece)
                if failures and failed[end >> 3] >> (end & 7) & 1:
                    continue
                if last is not None:
                    fits = known((last, piece))
                    if not (self._compatible(last, piece) if fits is None else fits):
                        continue
                pieces.append(piece)
                tries.append(choices)
                at, last = end, piece
                choices = reversed(fitting[at]) if at < n else None
                break
            else:
                # nothing that ends here can go on
                failed[at >> 3] |= 1 << (at & 7)
                failures += 1
                at -= len(pieces.pop())
                choices, last = tries.pop(), pieces[-1] if pieces else None
        return pieces


def _segment_pattern(long: list[str]) -> str:
    """A pattern for parts of a text that no piece crosses: spaces with a run of characters that pieces can join.

    Characters that occur in one piece belong to one set; letters and signs thus mostly part.
    """
    groups: dict[str, set[str]] = {}
    for piece in long:
        joined = set(piece.lstrip(SPACE))
        for other in {id(groups[c]): groups[c] for c in joined if c in groups}.values():
            joined |= other
        groups.update(dict.fromkeys(joined, joined))
    classes = {id(g): g for g in groups.values()}.values()
    runs = "|".join(f"[{''.join(map(re.escape, sorted(g)))}]+" for g in sorted(classes, key=len, reverse=True) if len(g) > 1)
    return f"{SPACE}*(?:{runs})|{SPACE}*[^{SPACE}]|{SPACE}+" if runs else f"{SPACE}*[^{SPACE}]|{SPACE}+"


@functools.lru_cache(maxsize=2)
def piece_encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode(text: Column | str, model_path: str) -> Column:
    """The ids (array<int>) of a text, without ids for its begin and end; an empty or null text has none.

    The model file must lie at `model_path` on every machine.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_path)
        found = [np.frombuffer(encoder.encode(t.as_py() or ""), "<i4") for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype("int32")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, "int32"), *found])))

    return ids(text)


def decode(ids: Column | str, model_path: str) -> Column:
    """The text of an array of ids; null for null."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        decoder = piece_encoder(model_path)
        return pa.array([decoder.decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows], pa.string())

    return texts(ids)
