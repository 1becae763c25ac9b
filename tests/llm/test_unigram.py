"""Counts against the tokenizer's own segmentation. All texts are made up for the test."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, models, pre_tokenizers

from usagelens.llm.unigram import GAP, PieceCounter, Vocabulary, count_tokens, ranked_vocabulary

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def reference(vocabulary):
    """The tokenizer also has pieces that text can't match, as long as no text has their names."""
    others = [("<unk>", 0.0)] + [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_pieces]
    tokenizer = Tokenizer(models.Unigram(others + vocabulary.pieces, 0, vocabulary.byte_pieces))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(GAP, "always", split=True)
    return lambda text: len(tokenizer.encode(text).ids)


def texts(draw, letters, n):
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("seed", range(4))
def test_ties_and_unknown_characters(seed):
    draw = random.Random(seed)
    # Scores are few and exact, so that many segmentations tie.
    pieces = {"".join(draw.choice("ab" + GAP) for _ in range(draw.randrange(1, 5))) for _ in range(25)}
    vocabulary = Vocabulary([(piece, -draw.choice([1.0, 2.0, 3.0, 4.0])) for piece in sorted(pieces)])
    expected, counter = reference(vocabulary), PieceCounter(vocabulary)
    for text in texts(draw, "aabb cé", 400):
        assert counter.count(text) == expected(text)


def test_real_vocabulary(spark):
    draw = random.Random(8)
    vocabulary = ranked_vocabulary(MODEL)
    expected = reference(vocabulary)
    words = ["the", "house", "straße", "naïve", "日本語", "🙂🙂", "\n", "don't", "1234", "", "xqzt", "\x00"]
    mixed = [" ".join(draw.choice(words) for _ in range(draw.randrange(30))) for _ in range(200)] + ["", " ", "a" * 5000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*mixed, None])], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(df, vocabulary).collect()}
    assert got == {i: expected(t or "") for i, t in enumerate([*mixed, None])}
    assert count_tokens(df.limit(0), vocabulary).count() == 0


def test_names_of_control_and_byte_pieces_are_plain_text():
    vocabulary = ranked_vocabulary(MODEL)
    scores = dict(vocabulary.pieces)
    file = sentencepiece_model_pb2.ModelProto.FromString(MODEL)
    file.trainer_spec.model_type = file.trainer_spec.UNIGRAM
    for piece in file.pieces:
        piece.score = scores.get(piece.piece, 0.0)
    tokenizer = SentencePieceProcessor(model_proto=file.SerializeToString())
    counter = PieceCounter(vocabulary)
    for text in ["<s>", "</s> x", "<unk>", "the <0x41> house", "a<s>b 日本語 🙂", "naïve straße don't"]:
        assert counter.count(text) == len(tokenizer.encode(text))
