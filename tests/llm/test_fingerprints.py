import hashlib
import random

from pyspark.sql import functions as F

from eavlake.llm.fingerprints import half_replaced, similarity, with_fingerprint
from eavlake.llm.jobs import document_fingerprints


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_common_shingles(spark):
    rng = random.Random(6)
    pairs = []
    for n in [1, 4, 5, 6, 12, 40, 100, 400, 3000] * 12:
        words = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        cut = rng.randrange(n + 1)
        pairs.append((" ".join(words), "\n".join(words[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(n - cut)])))
    pairs += [("Same  Text", " same text"), (None, ""), ("", " \n")]
    docs = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "own long, a string, b string, n string")
    marked = with_fingerprint(with_fingerprint(docs, "a", "fa"), "b", "fb")
    got = dict(marked.select("own", similarity(F.col("fa"), F.col("fb"))).collect())
    errors = []
    for i, (a, b) in enumerate(pairs):
        exact = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        errors.append(got[i] - exact)
    assert max(map(abs, errors)) < 0.2 and sum(map(abs, errors)) / len(errors) < 0.03
    assert got[len(pairs) - 1] == got[len(pairs) - 2] == got[len(pairs) - 3] == 1


def test_half_of_the_text_comes_from_the_next_document(spark):
    texts = {3: "abcdefg", 7: "é😀", 9: None, 12: "xyzuvw" * 3, 20: "q"}
    docs = spark.createDataFrame([*texts.items(), (None, "lost text")], "doc_id long, text string").repartition(3)
    got = {r.id: (r.next_id, r.edited) for r in half_replaced(docs, "doc_id", "text").collect()}
    assert got == {20: (12, "q"), 12: (9, "xyzuvwxyz"), 9: (7, ""), 7: (3, "éa"), 3: (20, "abcdq"), None: (None, "lost ")}


def test_every_document_once(spark, sf_small):
    rows = document_fingerprints(spark, sf_small).collect()
    docs = sorted(spark.read.parquet(f"{sf_small}/documents.parquet").collect(), key=lambda r: -r.doc_id)
    assert len(rows) == len(docs)
    got = {r.doc_id: r for r in rows}
    for doc, after in zip(docs, docs[1:] + docs[:1], strict=True):
        half = len(doc.text) // 2
        edited = doc.text[:len(doc.text) - half] + after.text[:half]
        assert got[doc.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc.doc_id].n_chars == len(doc.text) and len(got[doc.doc_id].fingerprint) == 256
