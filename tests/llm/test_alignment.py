import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eavlake.llm import alignment


@pytest.fixture
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, files):
    """Groups of each text by a walk over both tokenizers' bytes, and corpus-wide counts of links."""
    bytewise, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    bytewise.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelt = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    aligned, count = [], Counter()
    for text in texts:
        groups, a, b = [], [], []
        if text:
            first = bytewise.encode(" " + text, add_special_tokens=False).ids
            second = pieces.encode(text)
            bytes_a = [bytes(spelt[c] for c in bytewise.id_to_token(i)) for i in first]
            bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in second]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends_b, at, place = np.cumsum([len(x) for x in bytes_b]).tolist(), 0, 0
                for i, token in zip(first, bytes_a, strict=True):
                    at += len(token)
                    a.append(i)
                    if at in ends_b:
                        stop = ends_b.index(at) + 1
                        b, place = second[place:stop], stop
                        groups.append((a, b))
                        a = []
        aligned.append(groups)
        count.update((a[-1], b[-1]) for a, b in groups)
    return aligned, count


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_equals_a_walk_over_all_bytes(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # 20: most links are joined instead of looked up
    rng = random.Random(8)
    parts = ["the", "Straße", " ", "  ", "\n", "▁", "日本語", "<|endoftext|>", "<s>", "👩‍👩‍👧", "42", "isn't", "unbelievable", "ÀÉ", "résumé"]
    texts = [None, "", " ", "▁", "a", "x▁y"] + [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(120)]
    texts += ["".join(rng.choices(parts, k=9)) for _ in range(80)] + ["many copies of one text"] * 40
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, link string").repartition(3)
    aligned = alignment.aligned_tokens(docs, F.col("text"), ["id", "link"], *files)
    rows = {r.id: r for r in alignment.with_link_support(aligned).collect()}
    want, count = brute_force(texts, files)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert len(rows) == len(texts)
    for i, groups in enumerate(want):
        row, links = rows[i], [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert row.n_groups == row.n_links == len(groups)
        assert row.n_best == sum(count[x] == best[x[1]] for x in links) and row.count_sum == sum(count[x] for x in links)


def test_every_text_of_a_full_batch_has_its_links(spark, files):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(alignment.TEXTS + 5)], "id long, text string").coalesce(1)
    rows = alignment.with_link_support(alignment.aligned_tokens(docs, F.col("text"), ["id"], *files)).collect()
    assert len(rows) == alignment.TEXTS + 5
    assert all(row.n_links == row.n_groups > 0 and row.count_sum >= row.n_links for row in rows)


def test_shared_ends_of_random_sequences():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 40, 300):
        for _ in range(30):
            a, b = (np.unique(np.append(rng.integers(1, 2 * size + 1, size), 2 * size + 1)) for _ in range(2))
            in_a, in_b = alignment.shared_ends(a, b)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_empty_table_and_clashing_names(spark, files):
    empty = spark.createDataFrame([], "id long, text string")
    assert alignment.with_link_support(alignment.aligned_tokens(empty, F.col("text"), ["id"], *files)).collect() == []
    with pytest.raises(ValueError, match="rename"):
        alignment.aligned_tokens(empty.withColumn("groups", F.lit(1)), F.col("text"), ["groups"], *files)
