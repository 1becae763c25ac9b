"""Packed sequences hold every token once and waste little."""

import os
import random
from collections import defaultdict
from pathlib import Path

from tokenizers import Tokenizer

from usagelens.llm.packing import best_fit, pack_documents, token_lengths

LENGTHS = (64, 128, 512)


def check_whole(bins, documents):
    found = defaultdict(list)
    for capacity, pieces in bins:
        used = sum(n for _, _, n in pieces)
        assert capacity == min(c for c in LENGTHS if c >= used)
        for doc, start, n in pieces:
            found[doc].append((start, n))
    for doc, n in documents:
        at = 0
        for start, size in sorted(found.pop(doc, [])):
            assert start == at and size > 0
            at += size
        assert at == n
    assert not found


def test_every_token_once_and_little_padding():
    draw = random.Random(1)
    for count in (0, 1, 7, 900):
        documents = [(i, draw.choice([1, 63, 64, 65, 512, 513, 5000, draw.randrange(1, 700)])) for i in range(count)]
        bins = best_fit(documents, LENGTHS)
        check_whole(bins, documents)
    tokens = sum(n for _, n in documents)
    assert sum(c for c, _ in bins) < 1.02 * tokens


def test_table_with_odd_rows(spark):
    rows = [(1, 700), (2, 0), (3, None), (4, 64), (5, 200_000), (6, 1)] + [(i, 40) for i in range(7, 60)]
    df = spark.createDataFrame([(i, n, "x") for i, n in rows], "doc_id long, n_tokens int, used string")
    bins = pack_documents(df, LENGTHS).collect()
    assert len({b.bin_id for b in bins}) == len(bins)
    check_whole([(b.capacity, [tuple(p) for p in b.pieces]) for b in bins], [(i, n or 0) for i, n in rows])
    assert all(b.used == sum(p.n_tokens for p in b.pieces) for b in bins)
    assert pack_documents(df.limit(0), LENGTHS).count() == 0


def test_token_lengths(spark):
    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["One two  three", "", None, "naïve " * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_lengths(df, file.read_text()).collect()}
    tokenizer = Tokenizer.from_file(str(file))
    assert got == {i: len(tokenizer.encode(t or "").ids) + 1 for i, t in enumerate(texts)}
