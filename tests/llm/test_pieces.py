import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eavlake.llm import pieces


@pytest.fixture
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_on_odd_texts(spark, model_file):
    rng = random.Random(5)
    parts = ["the", "Straße", " ", "  ", "\n", "\t", "▁", "▁▁", "x▁y", "日本語", "\x00", "�", "<s>", "</s>", "<0x41>", "é", "👩‍👩‍👧", "42", "isn't", " "]
    texts = [None, "", " ", "   ", "a ", " a", *parts]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(300)] + [" ".join(rng.choices(parts, k=40)) for _ in range(50)]
    texts += ["one very long text " * 20_000, "longword" * 5_000] + ["said twice"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").repartition(3)
    found = pieces.encode(docs, F.col("text"), docs.columns, "pieces", model_file)
    found = pieces.decode(found, F.col("pieces"), found.columns, "back", model_file)
    model = SentencePieceProcessor(model_file=model_file)
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row["ids"]] or "")
        assert row.pieces == ids and row.back == model.decode(ids), row.text


def test_decodes_any_ids_and_null(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    arrays = [[], [1, 28705, 264, 2], [0, 264], [200, 131, 264], [3 + 0xE2, 3 + 0x82], [264, 264, 1]]
    rows = pieces.decode(spark.createDataFrame([(a,) for a in [*arrays, None]], "a array<int>"), F.col("a"), [], "t", model_file).collect()
    assert [r.t for r in rows] == [*[model.decode(a) for a in arrays], ""]


def test_table_starts_anew_when_full(model_file, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_WORDS", 50)
    table, model = pieces.encoder(model_file), SentencePieceProcessor(model_file=model_file)
    for i in range(30):
        text = " ".join(f"w{i * 7 + k}" for k in range(20))
        assert table.encode([text, ""])[0].tolist() == model.encode(text)
        assert len(table) <= 50 + 21


def test_empty_table_and_taken_name(spark, model_file):
    empty = spark.createDataFrame([], "text string")
    assert pieces.encode(empty, F.col("text"), [], "ids", model_file).collect() == []
    with pytest.raises(ValueError, match="another name"):
        pieces.encode(empty, F.col("text"), ["text"], "text", model_file)
