"""Tokenising and packing against public tokenizers."""

import hashlib
import os
import random

import tiktoken
from pyspark.sql import functions as F

from tickerlens.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
MIXED = "ab's 'll\n\t\r  \x85\xa0​　\x1c\x1f éß中🎉12²½Ⅷ٣_-!?<|endoftext|>"


def codec():
    with open(bpe.rank_file(), "rb") as f:
        return bpe.ByteBPE(bpe.read_ranks(f.read()))


def test_remembered_results_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1 << 20)
    known = bpe.Remembered(lambda sentence: " ".join(map(str, sentence.encode())))
    for at in range(0, 4000, 50):
        sentences = {f"{chr(0x4E00 + i)}" * 300 for i in range(at, at + 50)}
        known.learn(sentences - known.keys())
        assert all(known[s].count(" ") == 899 for s in sentences)
        assert sum(len(v) for half in (known, known.older) for v in half.values()) < 2 << 20


def test_prefixes_after_edits():
    own, rng = codec(), random.Random(2)
    some = lambda n: bytes(rng.choice(b"abc the ing") for _ in range(rng.randrange(n)))
    for _ in range(500):
        data, more, new = some(60), some(9), some(9)
        start = rng.randrange(len(data) + 1)
        stop = rng.randrange(start, len(data) + 1)
        prefixes = bpe.Prefixes(own, data)
        prefixes.append(more)
        assert prefixes.ids() == own.merged(data + more)
        prefixes.replace(start, stop, new)
        assert prefixes.ids() == own.merged(data[:start] + new + data[stop:] + more)


def test_digest_of_known_text(spark):
    rows = spark.createDataFrame([(1, "hello world")], "doc_id bigint, text string")
    made = bpe.encode_texts(rows, bpe.rank_file()).select(F.sha2("decoded", 256)).first()[0]
    assert made == hashlib.sha256(b"hello world").hexdigest()
