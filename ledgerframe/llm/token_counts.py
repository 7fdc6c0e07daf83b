"""Token counts of whole texts, as the tokenizer's own library gives them.

Texts are encoded in batches of about equal bytes inside an Arrow function that
returns lengths only. A text longer than a batch is split where no token can
cross: at a space that follows a non-space and doesn't end the text. The tokenizer puts a space in front of
every text, so that space is left out of the second part and comes back as this
prefix. This holds for models whose pieces carry spaces at their beginning only,
which is checked when the model is loaded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_CHARS = 1 << 18
_CUT = re.compile(r"(?<=[^ ▁]) (?=.)", re.DOTALL)
_models: dict[bytes, object] = {}


def _model(content: bytes):
    """The processor for a model file's content, loaded once per worker."""
    if content not in _models:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this model spans a space; long texts can't be split safely")
        if model.normalize("  a  b ") != "▁▁▁a▁▁b▁":
            raise ValueError("this model changes white space; long texts can't be split safely")
        _models.clear()
        _models[content] = model
    return _models[content]


def split_safely(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """Parts of ``text`` of about ``size`` characters whose token counts add up."""
    begin = 0
    while len(text) - begin > size:
        cut = _CUT.search(text, begin + size)
        if cut is None:
            break
        yield text[begin : cut.start()]
        begin = cut.end()
    yield text[begin:]


def _lengths(model, texts: list[str | None]) -> Iterator[int]:
    """Token counts of ``texts``, encoding about BATCH_CHARS characters at a time."""
    parts: list[str] = []
    owners: list[int] = []
    counts = [0] * len(texts)
    room = BATCH_CHARS

    def flush() -> None:
        for owner, ids in zip(owners, model.encode_as_numpy(parts, num_threads=1)):
            counts[owner] += len(ids)
        parts.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in split_safely(text or ""):
            parts.append(part)
            owners.append(i)
            room -= len(part) + 1
            if room <= 0:
                flush()
                room = BATCH_CHARS
    if parts:
        flush()
    return iter(counts)


def count_tokens(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """Id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``model_path`` names a SentencePiece model file that the caller can read; its
    content (under a few megabytes) travels with the function. No begin or end
    tokens are counted.

    * NULL and empty texts have no bytes and no tokens.
    * Repeated rows and NULL ids come back as they are; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(content)
        for batch in batches:
            texts = batch.column(1)
            n_bytes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
            n_tokens = list(_lengths(model, texts.to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_bytes, pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array([n > limit for n in n_tokens], pa.bool_()),
                ],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(count, schema)
