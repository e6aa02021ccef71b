"""Near-duplicate documents by SimHash fingerprints and tables of distances to reference fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eavlake.llm.components import connected_components
from eavlake.session import materialize

HASH_SEED = 42
REFERENCES = 12
BLOCK = 1 << 16


def simhash(data: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text as a signed integer; see ``fingerprint``."""
    words = data.lower().split() if data else []
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False))
    total = len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        size = min(BLOCK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, size), repeat(HASH_SEED)), "<u8", size)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column: a bit is set if it is set in over half of the shingles' XXH64 values.

    Words are runs of non-space bytes after lower-casing A-Z; shingles are ``shingle_words`` of them
    joined by spaces, repeats included. A text of fewer words is one shingle; null, empty and blank
    texts get fingerprint zero.
    """
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(batch, LongType())(text.cast("binary"))


def near_duplicates(docs: DataFrame, doc_id: Column, text: Column, shingle_words: int = 3,
                    max_bits: int = 2, blocks: int = 4) -> DataFrame:
    """One row per document: id, fingerprint (long) and the smallest id of its near-duplicate group.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits; groups are
    the connected components. Equal fingerprints are folded first, so copies cost one row however
    many there are. Repeated rows stay repeated; ids may be of any orderable type, and a null id
    takes part but never names a group that has another id.

    Pairs come from the pigeonhole principle: ``max_bits`` differing bits leave at least
    ``blocks - max_bits`` of the blocks equal. Among those that share such blocks, the distances to
    ``REFERENCES`` fixed fingerprints are compared: two fingerprints within ``max_bits`` of each
    other differ by no more than that in any of them. Survivors are verified bit by bit. More
    ``blocks`` make the shared part longer, for corpora of many billions of documents.
    """
    marked = materialize(docs.select(doc_id.alias("doc_id"), fingerprint(text, shingle_words).alias("fp")), "simhash")
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    roots = connected_components(fingerprint_links(classes.select("fp"), max_bits, blocks))
    classes = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    classes = materialize(classes, "simhash")
    named = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_print = materialize(classes.join(named, "root").select("fp", "component_id"), "simhash")
    return marked.join(by_print, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits."""
    bits = [sum(1 << i for i in range(64) if i * blocks // 64 == k) for k in range(blocks)]
    masks = [_signed(sum(group)) for group in combinations(bits, blocks - max_bits)]
    references = [_signed(xxhash.xxh64_intdigest(f"reference {i}")) for i in range(REFERENCES)]
    table = prints.select("fp", *[F.bit_count(F.col("fp").bitwiseXOR(F.lit(r))).cast("byte").alias(f"d{i}")
                                  for i, r in enumerate(references)])
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    table = table.select("*", F.inline(keys))
    left, right = table.alias("l"), table.alias("r")
    apart = [F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) <= max_bits for i in range(REFERENCES)]
    near = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits
    same = (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp"))
    return left.join(right, same & reduce(Column.__and__, apart) & near).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value
