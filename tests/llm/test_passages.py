import random

import pyarrow as pa
from pyspark.sql import functions as F

from eavlake.llm import passages
from eavlake.llm.passages import repeated_passages, without_passages

SCHEMA = "doc_id long, text string, text_hash string"


def slow_ranges(texts, size):
    """Words of each text that lie in a run of ``size`` words which an earlier text has."""
    seen, found = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        runs = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
        covered = {w for k, run in enumerate(runs) if run in seen for w in range(k, k + size)}
        if covered:
            found[i] = covered
        seen |= set(runs)
    return found


def made_up_texts(rng):
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 57, 80, 300)]
    texts = {}
    for i in range(120):
        words = []
        for _ in range(rng.randrange(4)):
            words += [word() for _ in range(rng.choice([0, 3, 60]))] + rng.choice(passages)
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: "x " * 500, 203: " ".join(passages[1]), 204: " ".join(passages[0])}
    texts[205] = texts[206] = "\n".join(word() for _ in range(4000))
    return texts


def covered_words(rows):
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    return found


def test_finds_what_brute_force_finds(spark):
    texts = made_up_texts(random.Random(4))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(5)
    rows = repeated_passages(docs, "doc_id", "text").collect()
    assert covered_words(rows) == slow_ranges(texts, 50) and all(r.also_in < r.doc_id for r in rows)


def test_variants_of_a_passage_hide_no_repeat(spark):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(64)]
    texts = {}
    for i in range(150):
        start = rng.randrange(15)
        part = passage[start:start + rng.randrange(43, 58)]
        texts[i] = " ".join([f"a{i}", f"b{i}", *part, f"c{i}", f"d{i}"])
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(5)
    assert covered_words(repeated_passages(docs, "doc_id", "text").collect()) == slow_ranges(texts, 50)


def test_cutting_keeps_the_first_copy(spark):
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(1, f"start\t{passage}\nend é", "a"), (2, f"other {passage}  tail", "b"), (2, f"other {passage}  tail", "b"),
            (3, None, None), (4, "short", "c"), (None, f"{passage}", "d")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = without_passages(docs, repeated_passages(docs, "doc_id", "text"), "doc_id", "text")
    assert cut.columns == docs.columns
    assert sorted(map(str, map(tuple, cut.collect()))) == sorted(map(str, [
        (None, passage, "d"), (1, "start\tend é", "a"), (2, "other tail", "b"), (2, "other tail", "b"), (3, None, None), (4, "short", "c")]))


def test_one_passage_in_most_documents_and_no_documents(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(passage + " own"), "id").alias("text"))
    rows = repeated_passages(docs, "doc_id", "text").collect()
    assert {r.doc_id for r in rows} == set(range(1, 3000)) and len(rows) == 2999
    assert all((r.start_word, r.end_word) == (0, 60) for r in rows)
    assert repeated_passages(docs.limit(0), "doc_id", "text").count() == 0


def test_varied_runs_of_a_key_are_settled_where_they_lie(monkeypatch):
    a, b, c = (x * passages.CODE for x in (b"a", b"b", b"c"))
    rows = [(1, 1, 0, 5, a), (1, 10, 0, 6, a + b + c), (2, 20, 7, 6, a + c + b), (3, 30, 9, 6, c), (3, 30, 0, 7, a)]
    names = ["doc_id", "text_hash", "start_word", "key", "runs"]
    types = [pa.int64()] * 4 + [pa.binary()]
    batches = [pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*part), types)], names=names) for part in (rows[:3], rows[3:])]
    find = lambda: [r for part in passages.shared_suffixes(iter(batches), [*names, "also_in"]) for r in part.to_pylist()]
    assert [(r["doc_id"], r["start_word"], r["runs"], r["also_in"]) for r in find()] == [(2, 7, a + c + b, 1), (3, 9, c, 1)]
    monkeypatch.setattr(passages, "HELD", 1)  # a key in parts finds the same, some of it twice
    assert {(r["doc_id"], r["start_word"], r["runs"], r["also_in"]) for r in find()} == {(2, 7, a + c + b, 1), (3, 9, c, 1)}
