"""URL verdicts by allow and block rules, held in Bloom filter cascades."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavlake.session import materialize

MAX_FILTER_BITS = 1 << 31


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(r"(?s)^([^/?#]*)"), upper, upper.lower()), part(r"(?s)^[^/?#]*([^?#]*)")


def slots(one: np.ndarray, two: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """Bit positions of each key, one column per hash function, from its two 64-bit hashes."""
    turn = np.arange(1, hashes + 1, dtype=np.uint64) + np.uint64(level << 8)
    mixed = one.astype(np.uint64)[:, None] + two.astype(np.uint64)[:, None] * turn
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(bits)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    hashes: int
    bits: int
    level: int

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        at = slots(one, two, self.level, self.hashes, self.bits)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(1)


def bloom_filter(keys: DataFrame, count: int, miss_rate: float, level: int) -> BloomFilter:
    """A filter over the keys (one, two); its words are combined on the cluster before they are fetched."""
    bits = max(64, math.ceil(count * -math.log(miss_rate) / math.log(2) ** 2))
    hashes = max(1, round(-math.log2(miss_rate)))
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"{count} keys need a filter of {bits} bits; judge by several smaller lists in turn")
    places = F.pandas_udf(lambda a, b: pd.Series(list(slots(a.to_numpy(), b.to_numpy(), level, hashes, bits).astype(np.int64))), "array<long>")
    at = keys.select(F.explode(places("one", "two")).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(64)).cast("int"))
    found = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(bits // 64 + 1, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return BloomFilter(words, hashes, bits, level)


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that together tell exactly which keys of the universe are listed.

    The first holds the listed keys, the second the other keys that the first takes for listed, the
    third the listed keys that the second holds, and so on until a level errs on no key. The first
    level's error rate leaves about as many errors as there are listed keys, so all levels together
    take space in proportion to the list and only the logarithm of the universe.
    """
    inside = materialize(listed.select("one", "two").distinct(), "url-filter")
    outside = materialize(universe.select("one", "two").join(inside, ["one", "two"], "left_anti"), "url-filter")
    levels, count, others = [], inside.count(), outside.count()
    while count:
        rate = 0.5 if levels else min(0.5, max(count / max(others, 1), 1e-9))
        level = bloom_filter(inside, count, rate, len(levels))
        levels.append(level)
        taken = F.pandas_udf(lambda a, b, level=level: pd.Series(level.holds(a.to_numpy(), b.to_numpy())), "boolean")
        inside, outside = materialize(outside.where(taken("one", "two")), "url-filter"), inside
        count = inside.count()
    return levels


def is_listed(levels: list[BloomFilter], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Membership of keys of the universe: the first level that lacks a key decides by its parity."""
    depth, going = np.zeros(len(one), int), np.arange(len(one))
    for level in levels:
        going = going[level.holds(one[going], two[going])]
        depth[going] += 1
    return depth % 2 == 1


def judge(pages: DataFrame, url: str, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row, in place of input columns of these names.

    ``rules`` has the columns rule (a host directly followed by the start of a path, as in
    ``example.org/en/``) and verdict. A rule fits its host and all subdomains if the path starts with
    the rule's. The longest fitting rule wins, of equally long ones that with the longer host. Where
    none fits, rule is null and the verdict is ``otherwise``; so it is for a null or malformed URL.

    Every host suffix with every path start of a rule's length is a key. All keys of the pages form
    the universe of one cascade per verdict, so pages are judged without a join.
    """
    lengths = [r[0] for r in rules.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect()]
    host, path = host_and_path(F.col(url))
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in sorted(lengths, reverse=True)]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform("_suffixes", lambda s: F.transform(starts, lambda n: F.concat(s, F.substring("path", F.lit(1), n)))))
    ordered = F.transform(F.array_sort(F.transform("_keys", lambda k: F.struct(-F.length(k), F.instr(k, "/") * -1, k.alias("key")))), lambda s: s["key"])
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_suffixes", suffixes)
    judged = judged.withColumn("_keys", keys).withColumn("_keys", ordered).drop("_suffixes")
    one, two = (lambda key: F.xxhash64(key)), (lambda key: F.xxhash64(key, F.lit(1)))
    universe = judged.select(F.explode("_keys").alias("key")).distinct().select(one(F.col("key")).alias("one"), two(F.col("key")).alias("two"))
    universe = materialize(universe, "url-filter")
    cascades = {}
    for row in rules.select("verdict").distinct().orderBy("verdict").collect():
        listed = rules.where(F.col("verdict") == row.verdict).select(one(F.col("rule")).alias("one"), two(F.col("rule")).alias("two"))
        cascades[row.verdict] = bloom_cascade(listed, universe)
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("at int, verdict string")
    def first_listed(ones: pd.Series, twos: pd.Series) -> pd.DataFrame:
        sizes = ones.map(len).to_numpy()
        a, b = (np.concatenate([np.zeros(0, np.int64), *s]).astype(np.int64) for s in (ones, twos))
        row, place = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.zeros(0, int), *map(np.arange, sizes)])
        found = pd.DataFrame({"at": pd.array([None] * len(sizes), "Int32"), "verdict": otherwise})
        best = np.full(len(sizes), np.iinfo(np.int64).max)
        for verdict, levels in shared.value.items():
            hit = is_listed(levels, a, b)
            least = np.full(len(sizes), np.iinfo(np.int64).max)
            np.minimum.at(least, row[hit], place[hit].astype(np.int64))
            better = least < best
            found.loc[better, "verdict"], best = verdict, np.minimum(best, least)
        known = best < np.iinfo(np.int64).max
        found.loc[known, "at"] = best[known]
        return found

    found = first_listed(F.transform("_keys", one), F.transform("_keys", two))
    return judged.withColumn("_found", found).select(
        *[f"`{c}`" for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", F.get("_keys", F.col("_found.at")).alias("rule"), "_found.verdict")
