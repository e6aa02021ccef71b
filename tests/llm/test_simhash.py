import random

import xxhash
from pyspark.sql import functions as F

from eavlake.llm.components import connected_components
from eavlake.llm.simhash import fingerprint_links, near_duplicates, simhash


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Smallest index reachable from each index, by brute force."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if linked(a, b):
                    root[i] = min(root[i], root[j])
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"Word{i}é" for i in range(40)]
    texts = [None, "", " \n\t", "one", "ONE two", "x " * 70000]
    for _ in range(25):
        words = rng.choices(vocabulary, k=150)
        texts.append(" ".join(words))
        for _ in range(3):
            words = words.copy()
            words[rng.randrange(150)] = "changed"
            texts.append("\t".join(words))
    texts += texts[:9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in near_duplicates(docs, F.col("doc_id"), F.col("text")).collect()}
    prints = [slow_simhash(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert len(set(want)) < len(set(prints))


def test_links_find_every_close_pair(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (0, 1, 1, 2, 3)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    want = {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= 2}
    for blocks in (3, 4, 5):
        assert {tuple(r) for r in fingerprint_links(frame, 2, blocks).collect()} == want


def test_components_of_chains_hubs_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100, 170)]
    hub = [(7, i) for i in range(300, 400)] + [(350, 5), (5, 350), (5, 5)]
    found = connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    assert dict(found) == {i: 100 for i in range(101, 171)} | {i: 5 for i in [7, *range(300, 400)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, F.col("doc_id"), F.col("text")).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == ["(3, 3)", "(3, 3)", "(9, 9)", "(None, 3)"]
    assert near_duplicates(docs.limit(0), F.col("doc_id"), F.col("text")).count() == 0


def test_long_text_in_blocks():
    words = [str(i % 977) for i in range(140000)]
    assert simhash(" ".join(words).encode()) % 2**64 == slow_simhash(" ".join(words))
