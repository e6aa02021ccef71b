import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eavlake.llm.packing import Capacity, WordTokenizer, pack, plan_sequences


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_and_capacities(spark, tokenizer_file):
    rng = random.Random(3)
    words = ["Straße", "isn't", "re-use", "a b", "x\x1fy", "<|endoftext|>", "été", "ΣΑΣ", "42nd", "日本語", "ﬁ"]
    texts = [None, "", "  \n", "a\x0bb\x85c d"]
    texts += [" ".join(rng.choices(words, k=rng.choice([1, 3, 20, 90]))) for _ in range(120)] + ["same text"] * 9
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    capacity = Capacity(tokens=64, documents=5, attention=2500)
    with pytest.raises(ValueError, match="exceeds"):
        pack(docs, F.col("text"), ["doc_id"], tokenizer_file, capacity=capacity)
    capacity = Capacity(tokens=64, documents=5, attention=4096)
    rows = pack(docs.repartition(3), F.col("text"), ["doc_id", "n"], tokenizer_file, capacity=capacity).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.start == len(got.setdefault(r.doc_id or 0, [])) and r.length == len(ids)
        got[r.doc_id or 0] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for held in sequences.values():
        assert len(held) <= 5 and sum(n for _, n in held) <= 64 and sum(n * n for _, n in held) <= 4096
        assert [at for at, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]


def test_words_with_any_latin_letter(tokenizer_file):
    ours, tokenizer = WordTokenizer(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    for word in [w for c in letters for w in (c, c + "stanbul", "D" + c + "yar", "kad" + c, c + "stanbul!", "tat" + c + ",", "D" + c + ".b" + c + "?")]:
        assert np.frombuffer(ours.encode(word.encode()), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_packs_close_to_the_lower_bound():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 50000).astype(int) + 1, 4096)
    plan = plan_sequences(np.bincount(lengths, minlength=4097), Capacity())
    used = int((plan.sequence + -(-plan.number // plan.each)).max())
    assert used <= 1.002 * lengths.sum() / 4096 + 1
    assert plan.number.sum() == len(lengths)


def test_exact_fit_and_empty_table(spark, tokenizer_file):
    counts = np.zeros(11, np.int64)
    counts[[7, 6, 4, 3]] = 5
    plan = plan_sequences(counts, Capacity(tokens=10))
    assert plan.sequence.max() + 1 <= 10 and (plan.sequence + -(-plan.number // plan.each)).max() == 10
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, F.col("text"), ["doc_id"], tokenizer_file).count() == 0
    with pytest.raises(ValueError, match="rename"):
        pack(empty.withColumn("offset", F.lit(1)), F.col("text"), ["offset"], tokenizer_file)
