"""Packing restores every document's tokens, within capacity and with little padding."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from building_analytics.llm import packing

from .rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.mark.parametrize("tails", ["", ".,", packing.PUNCTUATION])
def test_pieces_restore_the_documents(spark, tokenizer_file, tails):
    texts = [*odd_texts(), "<|endoftext|> a<|startoftext|>b", "it's  we'll", "Éİ, DON'T! ŉ... Σς?! İ&&& k\u0308,", *[prose(i, 50 + i * 13) for i in range(120)]]
    rows = packing.pack(documents(spark, texts, extra=("id", "start")), tokenizer_file, capacity=256, tails=tails).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        wanted = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        joined = []
        for start, ids, total in sorted(pieces[i]):
            assert start == len(joined) and total == len(wanted)
            joined += ids
        assert joined == wanted, i
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    used = sum(r["length"] for r in rows)
    assert len(sequences) * 256 - used < 256 * (spark.sparkContext.defaultParallelism + 1)


def test_differencing_gives_near_equal_windows():
    sizes = [8, 7, 6, 5, 4, 3, 3, 2, 2, 1, 1]
    loads = [sum(sizes[i] for i in part) for part in packing.difference(sizes, 3)]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= 1
    assert packing.difference([5, 4], 1) == [[0, 1]]


def test_empty_table(spark, tokenizer_file):
    assert packing.pack(documents(spark, []), tokenizer_file).count() == 0
