"""SentencePiece encoding against the library itself, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from dayport.llm import pieces

TEXTS = [
    "", " ", "a", " Hello  world ", "line\nbreaks\n\n and\ttabs", "Ärger façade 日本語 𝔘 ​", "word " * 50,
    "x" * 3000, "the literal ▁ sign", "zero\x00byte", "1234567890, 3.14!", "ThE qUiCk BrOwN",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with a model")
    return pieces.read_model(os.path.join(folder, "piece_bpe_32k.model"))


def cut_alone(encoder: pieces.Encoder, texts: list[str], keys) -> list[bytes]:
    """The ids of each text, of all texts encoded together."""
    ids, counts = encoder.encode(texts, np.array(keys, np.int64))
    return [part.tobytes() for part in np.split(ids, np.cumsum(counts))[:-1]] if len(texts) else []


def test_same_ids_without_dropout(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = pieces.Encoder(model, 0.0, 0)
    for text in TEXTS:
        if "▁" not in text:
            assert encoder.encode([text], [0])[0].tolist() == library.encode(text), text


def test_round_trip_with_dropout(spark, model):
    rows = [(i, text) for i, text in enumerate(TEXTS + [None] + TEXTS[:3])]
    docs = spark.createDataFrame(rows, "id long, text string")
    ids = {}
    for seed in (1, 2, 1):
        coded = docs.withColumn("ids", pieces.encode("text", model, 0.3, seed))
        for row in coded.withColumn("back", pieces.decode("ids", model)).collect():
            assert row.back == (row.text or "")
            assert ids.setdefault((seed, row.id), row.ids) == row.ids
    assert ids[1, 6] != ids[2, 6]
    words = [tuple(ids[1, 6][i : i + 3]) for i in range(len(ids[1, 6]))]
    assert len(set(words)) > 3, "the same word is cut in several ways"


def test_every_occurrence_is_cut_afresh(spark, model):
    plain, encoder = pieces.Encoder(model, 0.0, 0), pieces.Encoder(model, 0.1, 7)
    word, count = " international", 4000
    whole = plain.encode([word[1:]], [0])[0].tobytes()
    draw = random.Random(3)
    skips = [{i for i in range(3 * len(word)) if draw.random() < 0.1} for _ in range(count)]
    expected = sum(encoder.pieces.encode_word(word, skip)[0] == whole for skip in skips)
    cuts = cut_alone(encoder, [word[1:]] * count, range(count))
    assert len(set(cuts)) > 20
    # As often whole as when each candidate is skipped by a coin of its own.
    assert abs(sum(cut == whole for cut in cuts) - expected) < 0.05 * count
    assert len(set(cut_alone(encoder, ["x" * 300] * 20, range(20)))) == 20
    # The texts beside it don't change a text's ids.
    assert cuts[-50:] == cut_alone(encoder, [word[1:]] * 50, range(count - 50, count))
    docs = spark.createDataFrame([(i, "international relations " * 5) for i in range(9)], "id long, text string")
    ids = docs.select(pieces.encode("text", model, key="id").alias("ids")).collect()
    assert len({tuple(row.ids) for row in ids}) == 9
    repeated = spark.createDataFrame([(1, "international relations " * 5)] * 3, "id long, text string").coalesce(1)
    ids = repeated.select(pieces.encode("text", model, key="id").alias("ids")).collect()
    assert len({tuple(row.ids) for row in ids}) == 3


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6])
def test_many_words_at_once_as_each_alone(model, dropout):
    draw = random.Random(5)
    letters = "aaeinorst  ,.\n0éß日𝔘▁"
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randrange(400))) for _ in range(60)] + ["a" * 47, "日" * 16, "é " * 99]
    encoder = pieces.Encoder(model, dropout, 2)
    found = cut_alone(encoder, texts, range(len(texts)))
    for key, text in enumerate(texts):
        words = encoder.pieces.words.findall(" " + text) if text else []
        draws = encoder.draws(np.array([key]), np.array([len(words)]))
        skips = [pieces.skipped(d, dropout, 3 * len(w)) if dropout else () for d, w in zip(draws, words)]
        assert found[key] == b"".join(encoder.pieces.encode_word(w, skip)[0] for w, skip in zip(words, skips)), text
    assert cut_alone(encoder, [], []) == [] and cut_alone(encoder, ["", ""], [1, 2]) == [b"", b""]
