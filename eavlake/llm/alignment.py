"""Alignment of two tokenizers' tokens over the same text, and how common each link between them is."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from eavlake.llm.packing import BYTE_SPELLING, PRINTABLE
from eavlake.llm.pieces import encoder, piece_model
from eavlake.session import materialize

TEXTS = 256  # texts aligned at once
ID_BITS = 28  # a link is first id << ID_BITS | second id
FREQUENT = 1 << 18  # links with at least this share of all occurrences are few enough to send to every task
# How byte-level vocabularies part texts before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level vocabulary file whose ids follow its merges; special tokens in texts are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        spelt = {chr(b): b for b in PRINTABLE} | {chr(c): b for b, c in BYTE_SPELLING.items()}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(spelt[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.encode = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


@lru_cache(maxsize=2)
def spelt_ids(size: int) -> list[str]:
    """Each id as text, followed by a comma, a bar or a semicolon."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two increasing sequences of token ends where both have the same end.

    Divide and conquer, one level of all open intervals at a time: from the middle of an interval,
    bisection finds the next common end. It parts the interval, and both sides go on: the left one up
    to the middle, since nothing between there and the common end is shared. An interval without a
    common end is left as it is.
    """
    low, high, found = np.array([0]), np.array([len(a)]), []
    while len(low):
        middle = (low + high) // 2
        at, cut, open_ = middle.copy(), np.full(len(low), -1), np.arange(len(low))
        while len(open_):
            other = np.searchsorted(b, a[at[open_]])
            open_, other = open_[other < len(b)], other[other < len(b)]
            same = b[other] == a[at[open_]]
            cut[open_[same]] = at[open_[same]]
            open_, other = open_[~same], other[~same]
            at[open_] = np.searchsorted(a, b[other])
            open_ = open_[at[open_] < high[open_]]
        hit = cut >= 0
        found.append(cut[hit])
        low, high = np.concatenate([low, cut[hit] + 1]), np.concatenate([middle, high[hit]])
        low, high = low[low < high], high[low < high]
    places = np.sort(np.concatenate(found))
    return places, np.searchsorted(b, a[places])


def align(first: list[np.ndarray], second: list[np.ndarray], first_lengths: np.ndarray, second_lengths: np.ndarray) -> tuple:
    """Aligns texts given as two lists of ids: groups per text, their spelling, and links with their number.

    The texts are laid end to end, so that one search serves all of them; every text's end is shared.
    """
    a, b = np.concatenate([*first, np.zeros(0, np.int32)]), np.concatenate([*second, np.zeros(0, np.int32)])
    last_a, last_b = shared_ends(np.cumsum(first_lengths[a]), np.cumsum(second_lengths[b]))
    ends_a, ends_b = (np.cumsum([len(ids) for ids in side]) for side in (first, second))
    groups = np.diff(np.searchsorted(last_a, ends_a), prepend=0)

    # Each group's ids of the first tokenizer stand before those of the second.
    spelling = np.empty(len(a) + len(b), np.int64)
    before = np.concatenate([[0], last_b + 1])
    spelling[np.arange(len(a)) + before[np.searchsorted(last_a, np.arange(len(a)))]] = 3 * a.astype(np.int64)
    spelling[last_a + before[:-1]] += 1
    spelling[np.arange(len(b)) + last_a[np.searchsorted(last_b, np.arange(len(b)))] + 1] = 3 * b.astype(np.int64)
    spelling[last_b + last_a + 1] += 2
    names, spelling = spelt_ids(max(len(first_lengths), len(second_lengths))), spelling.tolist()
    stops = [0, *(ends_a + ends_b).tolist()]
    texts = ["".join(map(names.__getitem__, spelling[start:end]))[:-1] for start, end in zip(stops, stops[1:], strict=False)]

    # Text and link together may not fit in 64 bits, so links are numbered before they are counted by text.
    links, place = np.unique((a[last_a].astype(np.int64) << ID_BITS) + b[last_b], return_inverse=True)
    pairs, number = np.unique(np.repeat(np.arange(len(first)), groups) * len(links) + place, return_counts=True)
    return groups, texts, links[pairs % max(len(links), 1)], number, np.searchsorted(pairs, np.arange(len(first) + 1) * len(links))


def aligned_tokens(docs: DataFrame, text: Column, keep: list[str], byte_file: str, piece_file: str) -> DataFrame:
    """Tokens of each text by two tokenizers, cut into the smallest groups that cover the same bytes.

    The first tokenizer is a byte-level vocabulary that reads a space and the text, the second a
    SentencePiece model, which adds the space itself. Columns: ``keep``, then n_a and n_b (tokens),
    n_groups, groups (``a1,a2|b1;a3|b2,b3``: ids of both tokenizers by group), links (distinct pairs of
    ids that end together, see ``ID_BITS``) and link_counts (how often the text has each). A text that
    is null or empty, or that the second tokenizer does not give back, has no tokens. Rows that are
    repeated stay so; names in ``keep`` must differ from the added ones.
    """
    added = [("n_a", LongType()), ("n_b", LongType()), ("n_groups", LongType()), ("groups", StringType()),
             ("links", ArrayType(LongType())), ("link_counts", ArrayType(IntegerType()))]
    if clash := {name for name, _ in added} & set(keep):
        raise ValueError(f"columns {sorted(clash)} are added by the alignment; rename them first")
    source = docs.select(*keep, text.alias("_text"))
    schema = StructType([*source.drop("_text").schema.fields, *[StructField(n, t) for n, t in added]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytewise, pieces, table = byte_tokenizer(byte_file), piece_model(piece_file), encoder(piece_file)
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
            texts = [t or "" for t in batch["_text"].to_pylist()]
            second = table.encode(texts)
            given_back = [b"".join(map(pieces.bytes.__getitem__, ids.tolist())) == b" " + t.encode() for t, ids in zip(texts, second, strict=True)]
            second = [ids if same else ids[:0] for ids, same in zip(second, given_back, strict=True)]
            first = [np.array(bytewise.encode(" " + t) if same else [], np.int32) for t, same in zip(texts, given_back, strict=True)]
            groups, spelt, links, number, ends = align(first, second, bytewise.lengths, pieces.lengths)
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keep).columns, *[pa.array([len(ids) for ids in side], pa.int64()) for side in (first, second)],
                 pa.array(groups, pa.int64()), pa.array(spelt, pa.string()),
                 pa.ListArray.from_arrays(ends, pa.array(links, pa.int64())), pa.ListArray.from_arrays(ends, pa.array(number, pa.int32()))],
                names=schema.names)

    return source.mapInArrow(run, schema)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Adds how well the corpus supports each text's links; links and link_counts go.

    The count of a link is how often all texts have it. Added columns: n_links, n_best (links that no
    other partner of the same second id exceeds) and count_sum (the counts of all its links).

    Links with at least 1 in ``FREQUENT`` of all occurrences are at most ``FREQUENT`` in number. They
    are sent to every task and looked up there. What is left of each text is joined by link; none of
    these links has many rows.
    """
    spark = aligned.sparkSession
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment")
    single = F.inline(F.arrays_zip("links", "link_counts")).alias("link", "number")
    counts = materialize(rows.select(single).groupBy("link").agg(F.sum("number").alias("count")), "alignment")
    second = F.col("link").bitwiseAND((1 << ID_BITS) - 1).alias("second")
    best = counts.groupBy(second).agg(F.max("count").alias("highest"))  # one row per id of a vocabulary
    counts = materialize(counts.withColumn("second", second).join(F.broadcast(best), "second").select(
        "link", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "alignment")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") * FREQUENT >= total).toArrow().sort_by("link")
    known = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("link", "count", "best")])
    looked_up = StructType.fromDDL("_row long, n_links long, n_best long, count_sum long, links array<long>, link_counts array<int>")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = known.value
        for batch in batches:
            links, number = batch["links"].flatten().to_numpy(), batch["link_counts"].flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(link, links), max(len(link) - 1, 0))
            found = link[at] == links if len(link) else np.zeros(len(links), bool)
            at = at[found]
            sums = np.zeros((3, len(links) + 1), np.int64)
            sums[0, 1:] = number
            sums[1:, 1:][:, found] = best[at] * number[found], count[at] * number[found]
            sums = np.diff(np.cumsum(sums, 1)[:, ends])
            rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], *map(pa.array, sums), pa.ListArray.from_arrays(rest, pa.array(links[~found], pa.int64())),
                 pa.ListArray.from_arrays(rest, pa.array(number[~found], pa.int32()))], names=looked_up.names)

    partly = materialize(rows.select("_row", "links", "link_counts").mapInArrow(look_up, looked_up), "alignment")
    rare = partly.select("_row", single).join(counts, "link").select(
        "_row", (F.col("best") * F.col("number")).alias("n_best"), (F.col("count") * F.col("number")).alias("count_sum"))
    sums = partly.select("_row", "n_best", "count_sum").unionByName(rare).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links", "link_counts").join(partly.select("_row", "n_links"), "_row").join(sums, "_row").drop("_row")
