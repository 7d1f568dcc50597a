"""Deduplication, sharding, packing, token files and codecs against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict
from itertools import islice, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barworks.llm import exact_copies, minhash, packing, pieces, sharding, simhash, token_files, tokens
from barworks.session import scratch_path

WORDS = "the a Of und été ñandú rain-coat it's 3.14 x!! $$$ Öl 漢字 don't  <|endoftext|> éa".split(" ")


def texts(n: int = 160) -> list[str | None]:
    """Made-up texts with copies, near copies, empty, null, one-word and long ones."""
    draw = random.Random(5)
    out = [" ".join(draw.choices(WORDS, k=draw.choice([1, 3, 4, 5, 40, 400]))) for _ in range(n)]
    long = " ".join(f"w{i % 977} x{i * 7 % 613}" for i in range(4000))
    return [*out, None, "", " \n ", "a\nb\n\n c  d ", long, long.upper(), long + " end", *out[:9], *["same words here again and again"] * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, row int").repartition(5).cache()


@pytest.fixture(scope="module")
def plain(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_exact_copies_name_the_largest_id(docs, plain, no_docs):
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[hashlib.sha256(t.encode().lower()).hexdigest()].append(i)
    rows = exact_copies.exact_copies(docs).collect()
    assert len(rows) == len(plain)
    for r in rows:
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark, docs, plain):
    kept = exact_copies.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({t.encode().lower() for t in plain.values()})


def test_a_saturated_filter_changes_no_result(docs, plain, monkeypatch):
    monkeypatch.setattr(exact_copies, "repeated_filter", lambda hashes, rows: np.full(8192, 255, np.uint8))
    assert exact_copies.exact_copies(docs).where("kept").count() == len({t.encode().lower() for t in plain.values()})


def slow_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, plain, no_docs):
    prints = {i: slow_simhash(t) for i, t in plain.items()}
    root = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads over links until nothing changes
        after = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if after == root:
            break
        root = after
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in found.items()} == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("chunk", [7, 1000])
def test_fingerprint_links_connect_the_same_groups_in_small_chunks(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(4))}) for c in centres for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()

    def groups(pairs):
        root = {p: p for p in signed}
        for _ in range(64):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    every = [(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 4]
    assert groups([(r.a, r.b) for r in links]) == groups(every)


def test_shards_keep_groups_and_slots_have_no_gaps(docs, plain, no_docs):
    rows = sharding.assign_shards(docs, shards=7).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        text = plain[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert len(rows) == len(plain) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_docs, shards=7).count() == 0


def test_smallest_capacity_is_minimal_and_respected():
    draw = np.random.default_rng(1)
    for _ in range(200):
        sizes, shards = draw.integers(0, 50, draw.integers(1, 12)), int(draw.integers(1, 6))
        if not sizes.sum():
            continue
        best = {0: 0}  # by dynamic programming: the least largest sum with so many groups placed
        for _ in range(shards):
            best = {e: min(max(b, int(sizes[s:e].sum())) for s, b in best.items() if s <= e) for e in range(len(sizes) + 1)}
        capacity = sharding.smallest_capacity(sizes, shards)
        assert capacity == best[len(sizes)]
        cuts = [0, *sharding.cut(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and all(sizes[s:e].sum() <= capacity for s, e in zip(cuts, cuts[1:], strict=False))


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(plain, vocabulary) -> dict[int, list[int]]:
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(vocabulary)
    return {i: whole.encode(t, add_special_tokens=False).ids for i, t in plain.items()}


def test_word_encoder_forgets_without_harm(plain, ids, vocabulary):
    encoder = tokens.WordEncoder(vocabulary, words=3, parts=2)
    assert {i: np.frombuffer(encoder.encode(t), "<u4").tolist() for i, t in plain.items()} == ids


def test_accented_words_skip_the_slow_path(vocabulary):
    encoder = tokens.WordEncoder(vocabulary)
    letters = "".join(map(chr, range(0xC0, 0x100))).replace("×", "").replace("÷", "")
    text = f"Élèves señor STRAßE ÿ {letters} {' '.join(letters)}"
    whole = encoder._words.parts.tokenizer.encode(text, add_special_tokens=False).ids
    encoder._words.parts.tokenizer = None  # only single words may be looked up from here on
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_many_different_words_are_remembered(vocabulary):
    encoder = tokens.WordEncoder(vocabulary)
    text = " ".join(map("".join, islice(product("abcdefghijklmnopqrstuvwxyz", repeat=4), 400_000)))  # made up for the test
    first = encoder.encode(text)
    encoder._words.parts = None  # nothing may be put together anew
    assert encoder.encode(text) == first


def test_packing_places_each_id_once(docs, ids, vocabulary, no_docs):
    pieces_of, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary, end_id=1, capacity=64, open_windows=4).collect():
        pieces_of[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((p for _, p in sorted(found)), []) for i, found in pieces_of.items()} == {i: x + [1] for i, x in ids.items()}
    for found in sequences.values():
        ends = [o + n for o, n in sorted(found)]
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= sum(len(x) + 1 for x in ids.values()) / 64 + 1
    assert packing.pack_documents(no_docs, vocabulary, end_id=1).count() == 0


def test_token_files_round_trip(spark, docs, ids, vocabulary, no_docs):
    path, start = scratch_path(spark, "files"), 0
    token_files.write_token_files(docs, path, vocabulary, end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for i in sorted(ids):
        assert found[i].start == start and np.frombuffer(found[i].ids, "<u4").tolist() == ids[i] + [2]
        start += found[i].n_tokens
    path = scratch_path(spark, "files")
    token_files.write_token_files(no_docs, path, vocabulary, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_code_lengths_respect_the_limit_and_fill_the_code():
    lengths = token_files.code_lengths(np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89]), longest=5)
    assert lengths[0] == 0 and lengths.max() <= 5 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert token_files.code_lengths(np.array([5, 1, 1, 2])).tolist() == [1, 3, 3, 2]


def test_pieces_equal_the_library(docs, plain):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for r in docs.select("doc_id", pieces.encode_pieces(F.col("text"), model, 2).alias("p")).collect():
        want = library.encode(plain[r.doc_id], add_eos=True)
        assert r.p.ids == " ".join(map(str, want)) and r.p.decoded == library.decode(want)
    codec = pieces.piece_codec(model)
    for text in ("▁ a", " ▁▁b ▁", "a▁ ▁b\n▁", "▁"):
        assert codec.encode(text) == (" ".join(map(str, library.encode(text))), library.decode(library.encode(text)))


def test_fingerprints_estimate_shared_shingles():
    words = [b"w%d" % i for i in range(3000)]
    for shared in (0, 1000, 2000, 3000):
        other = words[:shared] + [b"v%d" % i for i in range(3000 - shared)]
        a, b = (np.frombuffer(minhash.sketch(w), np.uint8) for w in (words, other))
        same = sum(np.count_nonzero(x) for x in ((a ^ b) & 15 == 0, (a ^ b) >> 4 == 0)) / minhash.BINS
        assert abs((same - 1 / 16) / (15 / 16) - shared / (6000 - shared)) < 0.1


def test_likeness_of_texts_without_words(spark):
    rows = spark.createDataFrame([("a b", "A  b"), (None, " "), ("", "a"), ("a", "b")], "a string, b string")
    prints = rows.select(minhash.document_fingerprint(F.col("a")).alias("a"), minhash.document_fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in prints.select(minhash.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[:3] == [1, 1, 0] and near[3] < 0.15


def test_unrelated_short_texts_are_not_alike():
    prints = [np.frombuffer(minhash.sketch([b"word%d" % i]), np.uint8) for i in range(400)]
    same = [np.count_nonzero((a ^ b) & 15 == 0) + np.count_nonzero((a ^ b) >> 4 == 0) for a, b in zip(prints, prints[1:], strict=False)]
    assert max((s / minhash.BINS - 1 / 16) / (15 / 16) for s in same) < 0.1
