"""Best-fit packing of tokenized documents into training sequences under several capacities."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from eavlake.session import materialize

CACHED_WORDS = 800_000
TEXTS = 1000  # texts whose tokens are held at once


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. The attention cost of a piece is its squared length.

    ``None`` leaves a capacity at a value that the token limit already implies.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.int64)


# How byte-level vocabularies spell bytes: printable Latin-1 as itself, the rest from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
# Letters followed by ASCII marks other than an apostrophe: the two parts are tokens of their own.
MARKED_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


class KnownWords(dict):
    """Values of a function by its argument, computed at first use."""

    def __init__(self, function: Callable[[bytes], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes) -> bytes:
        value = self[word] = self.function(word)
        return value


class WordTokenizer:
    """Token ids of whole texts, with the ids of up to ``CACHED_WORDS`` words kept until ``forget``.

    Holds for tokenizers that drop white space and split at it, so that each word's ids do not depend
    on its neighbours. If the tokenizer treats plain Latin words as lower-case byte-level runs of
    letters, they go straight to its vocabulary model, which saves most of the time of a new word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_letters = all(self.letters(w) == self.whole(w) for w in ("the", "Straße", "Élan", "antidisestablish"))
        self.known = KnownWords(self.split_word)

    def encode(self, data: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if self.by_letters and b"<|" not in data:  # else it may hold special tokens, which are spelt exactly
            data = data.lower()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, data.split()))

    def forget(self) -> None:
        """Free the kept words: Python processes outlive their tasks."""
        self.known.clear()

    def split_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.by_letters and max(text) < "\u0250":
            # Lower-casing a dotted capital I adds a mark, at which words are split.
            if text.isalpha() and text.lower().isalpha():
                return self.letters(text)
            if (marked := MARKED_WORD.fullmatch(text)) and marked[1].lower().isalpha():
                return b"".join(self.known[part.encode()] for part in marked.groups())
        return self.whole(text)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(self, text: str) -> bytes:
        spelling = text.lower()
        if not spelling.isascii():
            spelling = spelling.encode().decode("latin-1").translate(BYTE_SPELLING)
        return array("I", [t.id for t in self.model.tokenize(spelling)]).tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, text: Column, keep: list[str], tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Documents as token pieces of at most ``size`` ids; only longer documents are cut.

    Columns: ``keep``, then piece (from 0), start, length, token_ids (little-endian unsigned 32-bit),
    and the piece's task and its rank among that task's pieces of equal length.
    """
    source = docs.select(*keep, text.cast("binary").alias("_text"))
    added = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("token_ids", BinaryType()),
             ("task", IntegerType()), ("task_rank", LongType())]
    schema = StructType([*source.drop("_text").schema.fields, *[StructField(n, t) for n, t in added]])
    end, step = np.array([end_id], "<u4").tobytes(), 4 * size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, seen = word_tokenizer(tokenizer_file), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        try:
            for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
                rows, numbers, starts, lengths, ranks, parts = [], [], [], [], [], []
                for row, data in enumerate(batch.column("_text")):
                    ids = tokenizer.encode(data.as_py() or b"") + end
                    for number, at in enumerate(range(0, len(ids), step)):
                        parts.append(ids[at:at + step])
                        length = len(parts[-1]) // 4
                        rows.append(row)
                        numbers.append(number)
                        starts.append(at // 4)
                        lengths.append(length)
                        ranks.append(seen[length])
                        seen[length] += 1
                kept = batch.select(keep).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(parts, pa.binary()), pa.array([task] * len(rows), pa.int32()), pa.array(ranks, pa.int64())],
                    names=schema.names)
        finally:
            tokenizer.forget()

    return source.mapInArrow(cut, schema)


def plan_sequences(counts: np.ndarray, capacity: Capacity) -> pd.DataFrame:
    """Vector best-fit decreasing over piece counts by length.

    ``counts[n]`` is the number of pieces of n tokens. Sequences with equal contents form one class,
    so the work depends on the number of lengths, not of pieces. Each length in turn, longest first,
    goes to the class that satisfies every capacity and keeps the smallest weighted norm of
    residuals, else to new sequences. Each row places pieces ``first`` to ``first + number - 1`` of a
    length, ``each`` to a sequence, from sequence ``sequence`` and token ``offset`` on.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    left, ids, many = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps, opened = [], 0
    lengths = [int(n) for n in np.flatnonzero(counts)[::-1]]
    for length in lengths:
        need, first, open_pieces = np.array([length, 1, length ** 2]), 0, int(counts[length])
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        while open_pieces:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                after = (left[fits] - need) / limits
                best = fits[np.argmin((weights * after ** 2).sum(1))]
                room, sequence, available = left[best].copy(), int(ids[best]), int(many[best])
            else:
                best, room, sequence = None, limits.copy(), opened
            each = int((room // need).min())
            if best is None:
                available = -(-open_pieces // each)
                opened += available
            number = min(open_pieces, each * available)
            steps.append((length, first, number, each, sequence, int(limits[0] - room[0])))
            full, rest = divmod(number, each)
            parts = [(room - each * need, sequence, full), (room - rest * need, sequence + full, int(rest > 0)),
                     (room, sequence + full + (rest > 0), available - full - (rest > 0))]
            parts = [p for p in parts if p[2] > 0]
            if best is not None:
                left, ids, many = (np.delete(x, best, 0) for x in (left, ids, many))
            left = np.concatenate([left, np.array([p[0] for p in parts])])
            ids = np.concatenate([ids, np.array([p[1] for p in parts])])
            many = np.concatenate([many, np.array([p[2] for p in parts])])
            first, open_pieces = first + number, open_pieces - number
        useful = (left >= [lengths[-1], 1, lengths[-1] ** 2]).all(1)
        left, ids, many = left[useful], ids[useful], many[useful]
    return pd.DataFrame(steps, columns=["length", "first", "number", "each", "sequence", "offset"], dtype="int64")


def pack(docs: DataFrame, text: Column, keep: list[str], tokenizer_file: str, end_id: int = 1,
         capacity: Capacity = Capacity()) -> DataFrame:
    """Every document, tokenized and placed in sequences: one row per piece.

    Columns: ``keep``, piece, start (ids of the document before the piece), length, token_ids,
    sequence_id and offset. Offsets leave no gap in a sequence. ``end_id`` ends each document, so a
    null or empty text is one piece of one id. Repeated rows are packed as often as they occur; an
    empty table gives an empty one; names in ``keep`` must differ from the added ones.

    The driver sees one count per length. The plan is a table of a few rows per length, whatever the
    number of documents, and every task looks its own pieces up in it.
    """
    clash = {"piece", "start", "length", "token_ids", "task", "task_rank", "sequence_id", "offset"} & set(keep)
    if clash:
        raise ValueError(f"columns {sorted(clash)} are added by packing; rename them first")
    pieces = materialize(token_pieces(docs, text, keep, tokenizer_file, end_id, capacity.tokens), "packing")
    per_task = materialize(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "packing")
    counts = np.zeros(capacity.tokens + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    shared = docs.sparkSession.sparkContext.broadcast({c: plan[c].to_numpy() for c in plan})
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        steps = shared.value
        key = (steps["length"] << 40) + steps["first"]
        at = np.searchsorted(key, (length.to_numpy() << 40) + rank.to_numpy(), side="right") - 1
        sequence, slot = np.divmod(rank.to_numpy() - steps["first"][at], steps["each"][at])
        return pd.DataFrame({"sequence_id": steps["sequence"][at] + sequence, "offset": steps["offset"][at] + slot * length.to_numpy()})

    placed = pieces.join(base, ["task", "length"]).withColumn("place", place("length", F.col("base") + F.col("task_rank")))
    return placed.select(*keep, "piece", "start", "length", "token_ids", "place.sequence_id", "place.offset")
