"""Encoding of texts into the pieces of a SentencePiece model, and decoding.

An Aho-Corasick automaton over all pieces passes once over a text and reports, at
each position, every piece that ends there. Which of them is taken depends on how
the model was trained; either way the ids are those of the model's own library.

* Merged pairs (BPE): scores are ranks of merges. A piece is taken if the merges
  leave it whole next to the piece before it. Merges inside two neighbours don't
  depend on the text around them, so this holds for exactly one piece per position,
  and the pieces taken are those that merging the whole text would leave.
* Unigram: scores are logarithms of probabilities, and the pieces with the highest
  sum are taken (Viterbi).

A character that no piece covers is written as its UTF-8 bytes. So is the character
▁, which the library would turn into a space: decoding restores every text.

No piece goes on after a space or spans a line break, so texts are cut there and
the parts, mostly words, are encoded once per worker.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Parts (and pairs of neighbours) kept by a worker, and the length up to which parts are kept.
KEPT_PARTS = 400_000
KEPT_CHARS = 40

_codecs: dict[bytes, PieceCodec] = {}


class PieceCodec(dict):
    """Encoder and decoder for one model; as a dict it maps text parts to their ids."""

    def __init__(self, content: bytes):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(size)]
        self.byte_ids, texts = {}, []
        self.automaton = ahocorasick.Automaton()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                texts.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                texts.append(piece.encode())
                self.automaton.add_word(piece, piece)
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
        if len(self.byte_ids) < 256:
            raise ValueError("this model has no byte pieces, so some texts can't be restored")
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in pieces):
            raise ValueError("a piece of this model spans a space or line break")
        self.automaton.make_automaton()
        self.unknown_score = min(self.scores.values()) - 10
        merged = all(score.is_integer() for score in self.scores.values())
        self._last_lengths = self._merged_lengths if merged else self._best_lengths
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.length = np.array([len(t) for t in texts], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.length)[:-1]])
        self.parts = re.compile(r"\n| *[^ \n]+| +")

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self._cut(part), np.int32).tobytes()
        if len(part) <= KEPT_CHARS:
            if len(self) >= KEPT_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def _cut(self, part: str) -> list[int]:
        lengths, n = self._last_lengths(part), len(part)
        ids: list[int] = []
        while n:
            piece = part[n - lengths[n] : n]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in reversed(piece.encode())]
            n -= lengths[n]
        return ids[::-1]

    def _merged_lengths(self, part: str) -> list[int]:
        """Length of the last piece of each beginning of ``part``, by the model's merges."""
        lengths = [0] + [1] * len(part)
        for last, piece in self.automaton.iter(part):
            end, begin = last + 1, last + 1 - len(piece)
            if lengths[end] == 1 < len(piece) and self._stay(part[begin - lengths[begin] : begin], piece):
                lengths[end] = len(piece)
        return lengths

    def _stay(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left + right`` ends with these two."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= KEPT_PARTS:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._merge(left + right) == [x for x in (left, right) if x]
        return known

    def _merge(self, text: str) -> list[str]:
        """``text`` after all merges: the best score first, the leftmost among equals."""
        symbols = list(text)
        while True:
            scores = [self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(scores, default=-math.inf)
            if best == -math.inf:
                return symbols
            k = scores.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]

    def _best_lengths(self, part: str) -> list[int]:
        """Length of the last piece of each beginning of ``part``, by the highest sum of scores."""
        score = [0.0] + [-math.inf] * len(part)
        lengths = [0] + [1] * len(part)
        done = 0

        def close(upto: int) -> None:
            """Positions that no piece has reached are reached by bytes."""
            nonlocal done
            while done < upto:
                done += 1
                unknown = score[done - 1] + self.unknown_score
                if score[done] < unknown:
                    score[done], lengths[done] = unknown, 1

        for last, piece in self.automaton.iter(part):
            close(last)
            total = score[last + 1 - len(piece)] + self.scores[piece]
            if total > score[last + 1]:
                score[last + 1], lengths[last + 1] = total, len(piece)
        return lengths

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers; a space in front marks the first word."""
        return b"".join(map(self.__getitem__, self.parts.findall(" " + text))) if text else b""

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and offsets of the texts whose ids begin at ``first``."""
        length = self.length[ids]
        ends = np.cumsum(length)
        source = np.repeat(self.start[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        offsets = np.concatenate([[0], ends])[first]
        marks = offsets[:-1][np.diff(offsets) > 0]  # the space in front of each text
        data = np.delete(self.text[source], marks)
        return data, offsets - np.searchsorted(marks, offsets)


def _codec(content: bytes) -> PieceCodec:
    if content not in _codecs:
        _codecs.clear()
        _codecs[content] = PieceCodec(content)
    return _codecs[content]


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for begin in range(0, batch.num_rows, rows):
        yield batch.slice(begin, rows)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text in ``ids_col``.

    The content of the model file (under a few megabytes) travels with the function.

    * NULL and empty texts have no ids.
    * Rows are independent: repeated rows and NULLs in other columns come back as they are.
    * A column named ``ids_col`` is replaced; all others pass through.
    """
    with open(model_path, "rb") as file:
        content = file.read()
    rest = [c for c in docs.columns if c != ids_col]
    rows = docs.select(*[docs[f"`{c}`"] for c in rest])
    at = rest.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in (part for whole in batches for part in _slices(whole)):
            found = [codec.encode(text or "") for text in batch.column(at).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), ids)], names=[*rest, ids_col]
            )

    return rows.mapInArrow(encode, StructType([*rows.schema, StructField(ids_col, ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each list of ids in ``text_col``.

    NULL and empty lists give an empty text. A column named ``text_col`` is replaced.
    """
    with open(model_path, "rb") as file:
        content = file.read()
    rest = [c for c in encoded.columns if c != text_col]
    rows = encoded.select(*[encoded[f"`{c}`"] for c in rest])
    at = rest.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in (part for whole in batches for part in _slices(whole)):
            lists = batch.column(at)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = [len(x) if x.is_valid else 0 for x in lists]
            data, offsets = codec.decode(ids, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
            texts = pa.StringArray.from_buffers(
                len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*rest, text_col])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField(text_col, StringType())]))
