"""The jobs and the pipeline over stored tables, step by step against plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from barworks.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in jobs.read_table(spark, tables, "documents").collect()}


def fingerprint(text):
    words = WORDS(text.translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id that each id reaches over fingerprints at most four bits apart."""
    ids, values = list(prints), np.array(list(prints.values()), dtype=np.uint64)
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 4) for v in values]
    found = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        left = [start]
        while left:
            if (at := left.pop()) not in found:
                found[at] = ids[start]
                left.extend(near[at])
    return {ids[i]: g for i, g in found.items()}


def test_near_duplicates_of_all_documents(spark, tables, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    want = {i: (f"{prints[i]:016x}", g) for i, g in groups(prints).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.find_near_duplicates(spark, tables).collect()} == want


def test_exact_copies_of_all_documents(spark, tables, texts):
    same = defaultdict(list)
    for i, t in texts.items():
        same[t.translate(LOWER)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in same.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in jobs.find_exact_copies(spark, tables).collect()} == want


def test_pipeline_keeps_and_packs_what_each_stage_leaves(spark, tables, texts):
    good = {r.doc_id for r in jobs.score_quality(spark, tables).collect() if r.predicted}
    newest = {texts[i].translate(LOWER): i for i in sorted(good)}
    component = groups({i: fingerprint(texts[i]) for i in newest.values()})
    found = defaultdict(list)
    for r in corpus_pipeline.run(spark, tables).collect():
        found[r.doc_id].append((r.start, r.length, r.doc_tokens, r.ids_crc32))
    assert len(found) == len(set(component.values())) == len({component[i] for i in found})
    tokenizer = Tokenizer.from_file(jobs.vocabulary(jobs.WORD_VOCABULARY))
    for i, pieces in found.items():
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1], dtype="<u4")
        pieces.sort()
        assert [s for s, *_ in pieces] == [0, *np.cumsum([n for _, n, *_ in pieces])[:-1]] and sum(n for _, n, *_ in pieces) == len(ids)
        assert all(total == len(ids) and crc == zlib.crc32(ids[s:s + n].tobytes()) for s, n, total, crc in pieces)


def test_other_jobs_cover_every_row(spark, tables, texts):
    for job in (jobs.encode_documents, jobs.encode_byte_pairs, jobs.store_token_ids, jobs.shard_documents):
        assert sorted(r.doc_id for r in job(spark, tables).collect()) == sorted(texts)
    pages = jobs.read_table(spark, tables, "pages").count()
    assert jobs.extract_main_text(spark, tables).count() == jobs.filter_urls(spark, tables).count() == pages
