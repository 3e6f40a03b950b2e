"""SentencePiece encoding and decoding.

Where no piece of a model crosses a white-space marker, a text's segmentation is
the segmentations of its marked words, one after the other. Each distinct marked
word is then segmented once and its ids are joined back by position, which gives
the library's own result at a fraction of the work. Models without that property
are applied to whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: A marked word: markers and the characters up to the next marker.
CHUNK = re.compile(r" *[^ ]+| +")
#: Longest marked word and most words a worker remembers; others are segmented anew each time.
LONGEST, MOST = 48, 100_000
#: Texts whose ids a worker holds at once.
PART = 200


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """The model file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def splits_at_markers(proto: bytes) -> bool:
    """Whether the model keeps text and spaces as they are, knows the marker, and has no piece with a marker after another character."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(proto)
    spec = model.normalizer_spec
    plain = not spec.precompiled_charsmap and spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces
    known = {p.piece for p in model.pieces}
    return bool(plain and model.trainer_spec.model_type == 2 and MARK in known and not any(re.search(f"[^{MARK}]{MARK}", p) for p in known))


class WordTable(dict):
    """Ids of marked words, filled as they are met and emptied when it is full."""

    def __init__(self, processor):
        self.encode = processor.encode
        self.marker = [processor.piece_to_id(MARK)]

    def __missing__(self, chunk: str) -> list[int]:
        ids = self.encode(chunk[1:]) if chunk != " " else self.marker  # the library puts the first marker back, but not before an empty text
        if len(chunk) <= LONGEST:
            if len(self) >= MOST:
                self.clear()
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> list[int]:
        if not text:
            return []
        return list(chain.from_iterable(map(self.__getitem__, CHUNK.findall(" " + text.replace(MARK, " ")))))


def encode(text: Column, model: str | None = None) -> Column:
    """Piece ids of each text, as the sentencepiece library gives them; NULL counts as empty.

    ``model`` is a file that the calling process can read; executors get its
    content (well under a megabyte) with the task.
    """
    with open(model or model_path(), "rb") as f:
        proto = f.read()
    by_word = splits_at_markers(proto)

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        one = WordTable(processor).ids if by_word else processor.encode
        for batch in batches:
            for i in range(0, len(batch), PART):
                yield pd.Series([np.array(one(t or ""), dtype=np.int32) for t in batch[i : i + PART]], dtype=object)

    return run(text)


def decode(ids: Column, model: str | None = None) -> Column:
    """The text that each array of ids stands for; NULL and empty arrays give an empty text."""
    with open(model or model_path(), "rb") as f:
        proto = f.read()

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            for i in range(0, len(batch), PART):
                yield pd.Series([processor.decode(x.tolist()) if x is not None and len(x) else "" for x in batch[i : i + PART]], dtype=object)

    return run(ids)


def round_trip(text: Column, model: str | None = None) -> Column:
    """A struct of :func:`encode`'s ``ids`` and the text ``decoded`` from them.

    Both steps run in one Python worker, which needs half the memory of two
    columns made one after the other.
    """
    with open(model or model_path(), "rb") as f:
        proto = f.read()
    by_word = splits_at_markers(proto)

    @F.pandas_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        one = WordTable(processor).ids if by_word else processor.encode
        for batch in batches:
            for i in range(0, len(batch), PART):
                ids = [one(t or "") for t in batch[i : i + PART]]
                decoded = [processor.decode(x) if x else "" for x in ids]
                yield pd.DataFrame({"ids": pd.Series([np.array(x, dtype=np.int32) for x in ids], dtype=object), "decoded": decoded})

    return run(text)
