"""SentencePiece encoding and decoding by a table of distinct marked words."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

TEXTS = 256  # texts whose new words are segmented in one call
TABLE_WORDS = 200_000
MARKED_WORD = re.compile(" +[^ ]*")


class PieceModel:
    """A SentencePiece model with the bytes of each piece.

    Spaces are spelt as the mark U+2581. If no piece has a mark after another character, a word with
    the marks before it is segmented alike in every text.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(p) for p in self.bytes])
        sample = " two  words▁and a\ttab "
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces) and WordTable(self).encode([sample])[0].tolist() == self.model.encode(sample)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(array("i", ids), np.int32) for ids in self.model.encode(texts, num_threads=1)]


class WordTable(dict):
    """Ids of distinct marked words, each segmented once. At ``TABLE_WORDS`` words the table starts anew."""

    def __init__(self, pieces: PieceModel):
        super().__init__()
        self.pieces = pieces

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts, joined from those of their words in order."""
        words = [MARKED_WORD.findall(" " + t.replace("▁", " ")) if t else [] for t in texts]
        if len(self) > TABLE_WORDS:
            self.clear()
        new = list({w for text in words for w in text if w not in self})
        # The model marks the start of what it is given, which stands for the word's first space.
        self.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.pieces.model.encode([w[1:] for w in new], num_threads=1), strict=True))
        self[" "] = array("i", [self.pieces.model.piece_to_id("▁")]).tobytes()
        return [np.frombuffer(b"".join(map(self.__getitem__, text)), np.int32) for text in words]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encoder(path: str) -> PieceModel | WordTable:
    """What encodes lists of texts within one task: a new word table, or the model itself if pieces cross marks."""
    model = piece_model(path)
    return WordTable(model) if model.by_word else model


def encode(rows: DataFrame, text: Column, keep: list[str], name: str, model_file: str) -> DataFrame:
    """Columns ``keep`` and, as ``name``, the ids of whole texts as the SentencePiece library gives them, without begin or end ids.

    Each task keeps a table of the marked words that it has met, segments a new word once and joins
    the ids back by position. Null and empty texts have no ids. ``model_file`` is a path on every
    executor.
    """
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = encoder(model_file)
        for part in texts:
            ids = table.encode([t or "" for t in part.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return _with_column(rows, text, keep, name, ArrayType(IntegerType()), run)


def decode(rows: DataFrame, ids: Column, keep: list[str], name: str, model_file: str) -> DataFrame:
    """Columns ``keep`` and, as ``name``, the texts of arrays of ids as the library decodes them. Null gives an empty text."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_file).model
        for part in arrays:
            values, ends = part.flatten().to_numpy(), np.cumsum([0, *part.value_lengths().fill_null(0).to_pylist()])
            ids = [values[start:end].tolist() for start, end in zip(ends, ends[1:], strict=False)]
            yield pa.array(model.decode(ids, num_threads=1), pa.string())

    return _with_column(rows, ids, keep, name, StringType(), run)


def _with_column(rows: DataFrame, source: Column, keep: list[str], name: str, kind: DataType,
                 run: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> DataFrame:
    """Kept columns and one computed in Python, ``TEXTS`` rows at a time."""
    if name in keep:
        raise ValueError(f"column {name} is there already; choose another name")
    schema = StructType([*rows.select(*keep).schema.fields, StructField(name, kind)])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = []

        def sources() -> Iterator[pa.Array]:
            for part in parts:
                for at in range(0, len(part), TEXTS):
                    current[:] = [part.slice(at, TEXTS)]
                    yield current[0][name]

        for column in run(sources()):
            yield pa.RecordBatch.from_arrays([*current[0].columns[:-1], column], names=schema.names)

    return rows.select(*keep, source.alias(name)).mapInArrow(batches, schema)
