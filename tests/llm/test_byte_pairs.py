"""Byte-level encoding against the tiktoken library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from barworks.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = byte_pairs.byte_codec(ranks_file).ranks
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: ",".join(map(str, encoding.encode_ordinary(text)))


def test_whole_texts_equal_the_library(spark, ranks_file, library):
    texts = [None, "", " ", "It's 12 o'clock,  isn't it?\n\n  Yes\t", "naïve café 東京 привет 🙂" * 3, "<|endoftext|>", "ab" * 5000, "a b", "a b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("ids", F.lit(1))
    for r in rows.select("text", byte_pairs.encode_bytes(F.col("text"), ranks_file).alias("p"),
                         byte_pairs.byte_digests(F.col("text"), ranks_file).alias("d")).collect():
        assert r.p.ids == library(r.text or "") and r.p.decoded.decode() == (r.text or "")
        assert r.d.n_tokens == len(r.p.ids.split(",")) * bool(r.p.ids)
    assert rows.where("false").select(byte_pairs.encode_bytes(F.col("text"), ranks_file)).count() == 0


def test_any_characters_equal_the_library(ranks_file, library):
    draw = random.Random(3)
    known = [*range(0x600)] * 20 + [*range(0x600, 0xD800), *range(0xE000, 0x32000)] + [32, 10, 39] * 9000
    known += list(map(ord, byte_pairs.unknown_characters()))
    texts = ["".join(map(chr, draw.choices(known, k=50))) for _ in range(2000)]
    codec = byte_pairs.ByteCodec(ranks_file, limit=500)
    for text, (ids, decoded) in zip(texts, codec.encode(texts), strict=True):
        assert ids == library(text) and decoded == text.encode()


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 10_000, dtype=np.uint64)
    numbers = byte_pairs.PerfectHash(keys)
    assert sorted(numbers.find(keys)) == list(range(10_000))
    others = numbers.find(keys + np.uint64(1))
    assert others.min() >= -1 and others.max() < 10_000
