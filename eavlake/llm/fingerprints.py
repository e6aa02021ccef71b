"""Document fingerprints by one-permutation MinHash, in DataFrame functions only."""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavlake.session import materialize

BIN_BITS = 8
BINS = 1 << BIN_BITS
CODE_BITS = 4
PER_LONG = 64 // CODE_BITS
CODE_MASK = (1 << CODE_BITS) - 1
BELOW_BIN = (1 << 64 - BIN_BITS) - 1  # the part of a hash below its bin number
VALUE = (1 << 32) - 1  # the part of a bin's hash that its code is made of
PROBES = 4


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """Add the MinHash fingerprint of a text column as ``BINS`` codes of ``CODE_BITS`` bits in an array of longs.

    Shingles are runs of ``shingle_words`` lower-cased words, split at white space. A text of fewer
    words is one shingle; null, empty and blank texts count as one empty word. Each shingle is hashed
    once: the top bits of the hash are its bin, and every bin keeps a code of its least hash.
    An empty bin takes over the value of a filled one, which it looks for in an order of its own, so
    that equal sets of shingles fill alike and similar sets mostly do (optimal densification).
    Equal texts get equal fingerprints; ``similarity`` compares two of them.
    """
    words = F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\r\f\v")), r"\s+")
    step = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    count = F.greatest(F.size("_words") - shingle_words + 1, F.lit(1))
    runs = F.arrays_zip(*[F.slice("_words", i + 1, count) for i in range(shingle_words)])
    # One top value per bin stands for "empty" unless a smaller hash comes before it.
    tops = F.array(*[F.lit((b << 64 - BIN_BITS) + BELOW_BIN) for b in range(-BINS // 2, BINS // 2)])
    step = step.withColumn("_sorted", F.sort_array(F.concat(F.transform(runs, lambda r: F.xxhash64(r)), tops)))
    bin_of = lambda h: F.shiftright(h, 64 - BIN_BITS)
    least = F.zip_with("_sorted", F.concat(F.array(F.lit(None).cast("long")), F.slice("_sorted", 1, F.size("_sorted") - 1)),
                       lambda h, before: F.when(before.isNull() | (bin_of(h) != bin_of(before)), h))
    step = step.withColumn("_least", F.array_compact(least))
    empty = lambda h: h.bitwiseAND(F.lit(BELOW_BIN)) == BELOW_BIN
    step = step.select("*", F.transform("_least", lambda h: F.when(~empty(h), h)).alias("_bins"),
                       F.filter("_least", lambda h: ~empty(h)).alias("_filled"))

    rng = random.Random(0)
    probes = [F.array(*[F.lit(rng.randrange(BINS)) for _ in range(BINS)]) for _ in range(PROBES)]

    def any_filled(place: Column) -> Column:
        """The filled bin that comes first in this bin's order; its value is left in the low bits."""
        rank = lambda h: F.xxhash64(place, bin_of(h)).bitwiseAND(F.lit(~VALUE)).bitwiseOR(h.bitwiseAND(F.lit(VALUE)))
        return F.array_min(F.transform("_filled", rank))

    def code(own: Column, place: Column) -> Column:
        tried = [F.get("_bins", F.get(p, place)) for p in probes]
        value = F.coalesce(own, *tried, any_filled(place)).bitwiseAND(F.lit(VALUE))
        return F.xxhash64(value, place).bitwiseAND(F.lit(CODE_MASK))  # the place keeps taken-over values from agreeing by one chance

    step = step.withColumn("_codes", F.transform("_bins", code))
    pack = lambda i: F.aggregate(F.slice("_codes", i * PER_LONG + 1, PER_LONG), F.lit(0).cast("long"),
                                 lambda packed, c: F.shiftleft(packed, CODE_BITS).bitwiseOR(c))
    # Written out: inside a lambda the optimizer would put the codes' expression in place and repeat it for each long.
    step = step.withColumn(name, F.array(*map(pack, range(BINS // PER_LONG))))
    return step.drop("_words", "_sorted", "_least", "_bins", "_filled", "_codes")


def similarity(left: Column, right: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Unrelated codes agree by chance once in 2 to the power of ``CODE_BITS``; the estimate is
    corrected for that.
    """
    def unequal(a: Column, b: Column) -> Column:
        apart = a.bitwiseXOR(b)
        folded = reduce(Column.bitwiseOR, [F.shiftrightunsigned(apart, i) for i in range(CODE_BITS)])
        return F.bit_count(folded.bitwiseAND(F.lit(sum(1 << CODE_BITS * i for i in range(PER_LONG)))))

    differ = F.aggregate(F.zip_with(left, right, unequal), F.lit(0), lambda total, n: total + n)
    return F.greatest(1 - differ / F.lit(BINS * (1 - 2.0 ** -CODE_BITS)), F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, one per code."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def next_ids(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every id with the next smaller one (the smallest with the largest), and its text's code points.

    Ids are sorted over the cluster; where a task's ids end, the next is the largest of the task before.
    """
    ids = docs.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(F.length(text)).alias("size"))
    ids = materialize(ids.repartitionByRange("id").withColumn("task", F.spark_partition_id()), "fingerprints")
    ends = ids.groupBy("task").agg(F.max("id").alias("last"))
    ends = ends.select("task", F.lag("last").over(Window.orderBy("task")).alias("before"))
    top = ids.agg(F.max("id").alias("top"))
    inside = F.lag("id").over(Window.partitionBy("task").orderBy("id"))
    return (ids.withColumn("inside", inside).join(ends, "task").join(F.broadcast(top))
            .select("id", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inside", "before", "top").alias("next_id")))


def half_replaced(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents (id, text, next_id, edited) whose later half gives way to the start of the next document.

    The next document has the next smaller id. The last floor(n / 2) code points are replaced by as
    many of its first ones, or by all of them if it is shorter. Without an id, or a next text, the
    first half is left. If an id is repeated, the smallest of its text starts is used.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = texts.where("id IS NOT NULL")  # for both joins, so that they share one shuffle of the texts
    links = materialize(next_ids(docs, doc_id, text), "fingerprints")
    half = F.floor(F.col("size") / 2).cast("int")
    starts = links.select(F.col("id").alias("for_id"), F.col("next_id").alias("id"), half.alias("half")).join(keyed, "id")
    starts = starts.select(F.col("for_id").alias("id"), F.col("id").alias("next_id"), F.substring("text", F.lit(1), F.col("half")).alias("start"))
    starts = starts.groupBy("id", "next_id").agg(F.min("start").alias("start"))
    size = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), size - F.floor(size / 2).cast("int")),
                      F.substring(F.coalesce("start", F.lit("")), F.lit(1), F.floor(size / 2).cast("int")))
    loose = texts.where("id IS NULL").withColumns({"next_id": F.lit(None).cast(texts.schema["id"].dataType), "start": F.lit("")})
    return keyed.join(starts, "id", "left").unionByName(loose).select("id", "text", "next_id", edited.alias("edited"))
