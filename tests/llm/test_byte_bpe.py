"""Byte-level BPE against another library with the same ranks. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from orderlens.llm import part_cache
from orderlens.llm.byte_bpe import encoding_digests, load_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def other():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_other_library(other, monkeypatch):
    monkeypatch.setattr(part_cache, "GENERATION", 500)
    draw, bpe = random.Random(2), load_bpe()
    letters = " \t\n\r\x0b\x1c\x1f​　\x00\x85ab1'.,!é日\U0001f600s"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(5000)]
    texts += ["", "word  " * 60_000, "x" * 2000, "<|endoftext|> it's", " \n" * 500]
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        for text, ids in zip(some, bpe.encode(some)):
            assert ids.tolist() == other.encode_ordinary(text)
            assert bpe.decode(ids) == text
    assert len(bpe.parts.recent) + len(bpe.parts.older) < 5000


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in encoding_digests(rows, load_bpe()).collect()) == [0, 0, 2, 2]
