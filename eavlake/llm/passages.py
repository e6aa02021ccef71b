"""Exact repeated passages across documents, by a sparse suffix array over minimiser positions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from eavlake.session import materialize

WINDOW = 8  # neighbouring positions of which one suffix is kept
GRAM = 5  # words whose hash orders the positions of a window
CODE = 6  # bytes kept of the hash of a run of min_words words
TEXTS = 500  # texts whose suffixes are held at once
HELD = 200_000  # suffixes of one key that are compared within a task
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2^64


def suffixes(data: bytes, min_words: int) -> tuple[np.ndarray, ...]:
    """Sampled suffixes of a text, each with the runs of ``min_words`` words that chose it.

    Gives the word at which a suffix's first run starts, the hash of the ``min_words - WINDOW + 1``
    words that all its runs have in common, how many runs it has, and the codes of all runs in order.
    Every run of the text belongs to one suffix, and equal runs to suffixes of equal hash.
    """
    words = data.split()
    size, reach = len(words), min_words - WINDOW + 1
    if size < min_words:
        return *(np.zeros(0, np.int64),) * 3, np.zeros((0, CODE), np.uint8)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, size)
    powers = np.full(size + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    undo = np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
    undo[0] = 1
    undo = np.cumprod(undo, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])

    def run(length: int) -> np.ndarray:
        value = (sums[length:] - sums[:-length]) * undo[:size - length + 1]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(29)

    runs = size - min_words + 1
    order = run(GRAM)[:size - reach + 1]
    least = np.lib.stride_tricks.sliding_window_view(order, WINDOW).argmin(1) + np.arange(runs)
    at, first = np.unique(least, return_index=True)
    codes = run(min_words).view(np.uint8).reshape(-1, 8)[:, :CODE]
    return first, run(reach)[at].view(np.int64), np.diff(first, append=runs), codes


def repeated_passages(docs: DataFrame, doc_id: str, text: str, min_words: int = 50) -> DataFrame:
    """Maximal word ranges that an earlier document, by id, has as well: the first occurrence stays unlisted.

    Columns: doc_id, text_hash, start_word, end_word (exclusive) and also_in, the id of one such
    document. Words are split at ASCII white space and compared as bytes. Rows with the same id and
    text count as one document; null, short and empty texts have no passages.

    Of every ``WINDOW`` neighbouring suffixes the one with the least hash of its first words is kept,
    so equal runs of ``min_words`` words keep the same suffix. Suffixes are sorted over the cluster by
    their next ``min_words - WINDOW + 1`` words (as a hash), then by document; the suffixes of a passage
    have different hashes, which spreads it over tasks. Where all suffixes of a hash have the same
    runs, the runs of all but the first document are repeats. Elsewhere, as at the ends of a passage
    and among its variants, each run is looked up by itself: it is a repeat if the first document that
    has it is another one.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    source = source.select("doc_id", F.xxhash64("doc_id", "text").alias("text_hash"), "text")
    id_fields, long = source.drop("text").schema.fields, LongType()
    suffix_type = StructType([*id_fields, StructField("start_word", long), StructField("key", long), StructField("runs", BinaryType())])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
            found = [suffixes(t.as_py() or b"", min_words) for t in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            first, key, number, codes = (np.concatenate(c) for c in zip(*found, strict=True))
            ends = np.concatenate([[0], np.cumsum(number) * CODE]).astype(np.int32)
            runs = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])
            ids = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(first), pa.array(key), runs], names=suffix_type.names)

    order = ["key", "doc_id", "text_hash"]
    in_order = source.mapInArrow(sample, suffix_type).repartitionByRange("key").sortWithinPartitions(*order)
    shared_type = StructType([*suffix_type.fields, StructField("also_in", id_fields[0].dataType)])
    found = materialize(in_order.mapInArrow(lambda b: shared_suffixes(b, shared_type.names), shared_type), "passages")
    number = (F.length("runs") / CODE).cast("int")
    return merged_ranges(found.select("doc_id", "text_hash", "also_in", "start_word", (F.col("start_word") + number + min_words - 1).alias("end_word")))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes in sort order, cut between keys.

    A key with more than ``HELD`` rows comes in parts. Each further part starts with the rows that were
    the first to have one of the key's runs, so that the first document of every run is in it.
    """
    held, limit = None, HELD
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if held else batch
        key = rows["key"].to_numpy()
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if cut:
            yield rows.slice(0, cut)
            rows, limit = rows.slice(cut), HELD
        held = rows
        if len(rows) > limit:
            yield rows
            row, codes, _ = exploded(rows)
            held = rows.take(pa.array(np.unique(row[np.unique(codes, return_index=True)[1]])))
            limit = max(HELD, 2 * len(held))
    if held:
        yield held


def exploded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some suffixes: the suffix of each, its code as a number, and its place in the suffix."""
    data = batch["runs"].to_pylist()
    number = np.array([len(d) // CODE for d in data])
    codes = np.zeros((number.sum(), 8), np.uint8)
    codes[:, :CODE] = np.frombuffer(b"".join(data), np.uint8).reshape(-1, CODE)
    row = np.repeat(np.arange(len(data)), number)
    return row, codes.view(np.int64).ravel(), np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)


def shared_suffixes(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Of suffixes in sort order, those whose key several documents have.

    If all suffixes of a key have the same runs, those of later documents are given, with the first
    document. Else each run is looked up among the key's, and stretches of repeated runs are given.
    """
    for batch in whole_keys(batches):
        key, text = batch["key"].to_numpy(), batch["text_hash"].to_numpy()
        runs = batch["runs"].dictionary_encode().indices.to_numpy()
        new = np.concatenate([[True], key[1:] != key[:-1]])
        begins, group = np.flatnonzero(new), np.cumsum(new) - 1
        first = begins[group]
        later = text != text[first]
        shared, varied = (np.logical_or.reduceat(x, begins) for x in (later, runs != runs[first]))
        kept = np.flatnonzero(later & ~varied[group])
        also_in = batch["doc_id"].take(pa.array(first[kept]))
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(kept)).columns, also_in], names=names)
        mixed = np.flatnonzero((shared & varied)[group])
        if len(mixed):
            yield repeated_stretches(batch.take(pa.array(mixed)), group[mixed], names)


def repeated_stretches(batch: pa.RecordBatch, group: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Stretches of runs that an earlier document has under the same key, from all suffixes of some keys in sort order."""
    text, (row, codes, step) = batch["text_hash"].to_numpy(), exploded(batch)
    distinct, code = np.unique(codes, return_inverse=True)
    _, at, run = np.unique(group[row] * len(distinct) + code, return_index=True, return_inverse=True)
    owner = row[at[run]]  # the first suffix with this run
    repeat = np.flatnonzero(text[row] != text[owner])
    new = np.concatenate([[True], (np.diff(repeat) != 1) | (np.diff(row[repeat]) != 0)])[:len(repeat)]
    begins = np.flatnonzero(new)
    start, length = repeat[begins], np.diff(begins, append=len(repeat))
    stretches = batch.take(pa.array(row[start]))
    columns = dict(zip(batch.schema.names, stretches.columns, strict=True))
    columns["start_word"] = pa.array(columns["start_word"].to_numpy() + step[start])
    columns["runs"] = pa.array([codes[a:a + n].view(np.uint8).reshape(-1, 8)[:, :CODE].tobytes() for a, n in zip(start, length, strict=True)], pa.binary())
    also_in = batch["doc_id"].take(pa.array(np.minimum.reduceat(owner[repeat], begins) if len(begins) else begins))
    return pa.RecordBatch.from_arrays([*columns.values(), also_in], names=names)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Overlapping or touching word ranges of a document joined into one."""
    by_text = Window.partitionBy("doc_id", "text_hash")
    so_far = by_text.orderBy("start_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("gap", F.coalesce(F.col("start_word") > F.max("end_word").over(so_far), F.lit(True)))
    up_to = by_text.orderBy("start_word", "end_word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("part", F.sum(F.col("gap").cast("int")).over(up_to))
    return ranges.groupBy("doc_id", "text_hash", "part").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("also_in").alias("also_in")).drop("part")


def without_passages(docs: DataFrame, ranges: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The documents with the listed word ranges cut out of their texts; other texts stay as they are.

    White space before a cut stays, that after it goes with it. Columns keep their names and order.
    """
    cuts = ranges.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start_word", "end_word")).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("cuts").alias("_cuts"))
    key = F.xxhash64(F.col(doc_id), F.col(text).cast("binary"))
    joined = docs.withColumn("_key", key).join(cuts, (F.col("_key") == F.col("_hash")) & F.col(doc_id).eqNullSafe(F.col("_id")), "left")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, r) for t, r in zip(texts, ranges, strict=True)], dtype="object")

    shorter = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(cut(F.col(text).cast("binary"), F.col("_cuts")))
    return joined.withColumn(text, shorter).select(*[f"`{c}`" for c in docs.columns])


def cut_words(data: bytes | None, ranges: list | None) -> str | None:
    """A UTF-8 text without the words of the given (start, end) ranges."""
    if ranges is None or data is None:
        return None
    starts = [m.start() for m in re.finditer(rb"[^ \t-\r]+", data)] + [len(data)]
    kept, at = [], 0
    for start, end in sorted((r["start_word"], r["end_word"]) for r in ranges):
        kept.append(data[at:starts[start]])
        at = starts[min(end, len(starts) - 1)]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")
