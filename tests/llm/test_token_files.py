"""Token-id files: round trips, and ids equal to the tokenizer's own. All texts are made up for the test."""

import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from usagelens.llm import byte_bpe, token_files
from usagelens.llm.byte_bpe import ByteBpe

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["the", "The", "naïve", "日本語", "don't", "x'S", "12,5", "###", " ", "\n", "\r\n", "\t", "", " ", "<|endoftext|>", "\x00", "é"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    odd = ["", " ", "  ", "\n", " a", "a ", "a  b", "a \nb", "a\n b", "x\n \ny", "\n\n a\n"]
    mixed = ["".join(draw.choice(PIECES) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(60))) for _ in range(300)]
    return odd + mixed + ["long text " * 40_000]


def plain(texts):
    tokenizer = Tokenizer.from_file(str(FILE))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("kept", [byte_bpe.KEPT_WORDS, 10])
def test_word_by_word_ids_equal_whole_text_ids(texts, monkeypatch, kept):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", kept)
    encoder = ByteBpe(FILE.read_text())
    for low in (0, 5, 9):
        some = texts[low:] if kept > 10 else texts[low : low + 100]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(some)] == plain(some)


@pytest.mark.parametrize("ids", [[], [7], [5, 5, 5, 9], list(range(70_000)) + [3] * 50, [2**24 + 3, 1, 1]])
def test_pack_round_trip(ids):
    counts = np.array([0, len(ids), 0])
    docs, back_counts, back = token_files.unpack(token_files.pack(np.array([-4, 2**40, 7]), counts, np.array(ids, np.int64)))
    assert (docs.tolist(), back_counts.tolist(), back.tolist()) == ([-4, 2**40, 7], counts.tolist(), ids)


def test_files_hold_all_documents_in_order(spark, texts, scratch_dir, monkeypatch):
    rows = [(3 * i, t, "x") for i, t in enumerate(texts)] + [(1, None, "x"), (None, "no id", "x")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_token_files(df, f"file:{scratch_dir}/tokens", FILE.read_text(), end_id=2)
    got = token_files.read_token_files(spark, f"file:{scratch_dir}/tokens", files).orderBy("doc_id").collect()
    kept = sorted((i, t or "") for i, t, _ in rows if i is not None)
    start = 0
    for row, (doc_id, _), ids in zip(got, kept, plain([t for _, t in kept]), strict=True):
        ids = np.array([*ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(empty, f"{scratch_dir}/none", FILE.read_text(), end_id=2)
    assert files.count() == 0
    assert token_files.read_token_files(spark, f"{scratch_dir}/none", files).count() == 0
