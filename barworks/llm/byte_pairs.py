"""Byte-level BPE: whole words by a minimal perfect hash, all others by merging bytes."""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers, marks and white space; a space belongs to what follows it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Numbers ``n`` keys from 0 to ``n - 1`` without storing them.

    Each level is a row of bits.  A key that has a bit to itself is numbered by the
    set bits before it; keys that share one try again on the next level.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two keys have the same hash")
        levels, self.starts, self.sizes = [], [0], []
        while len(keys):
            size = 2 * len(keys)
            at = self._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            self.sizes.append(size)
            self.starts.append(self.starts[-1] + size)
            keys = keys[~alone[at]]
        self.bits = np.concatenate([*levels, np.zeros(1, dtype=bool)])
        self.ranks = np.cumsum(self.bits) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; for others any number, or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes, strict=False)):
            at = start + self._place(keys[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self.ranks[at[hit]]
            left = left[~hit]
        return found


@lru_cache(maxsize=1)
def unknown_characters() -> str:
    """Letters and digits that are too new for the character tables of the tiktoken library, which takes them for marks."""
    unassigned = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    new = regex.findall(r"[\p{L}\p{N}]", unassigned)
    ranks = {bytes([b]): b for b in range(256)}
    for joined in (first + c.encode() for c in new for first in (b"a", b"1")):
        for end in range(2, len(joined) + 1):
            ranks.setdefault(joined[:end], len(ranks))
    encode = tiktoken.Encoding("characters", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return "".join(c for c in new if len(encode("a" + c)) > 1 and len(encode("1" + c)) > 1)


class Splitter:
    """Cuts a text into the matches of ``PATTERN`` as the tiktoken library does."""

    def __init__(self) -> None:
        self.unknown = frozenset(unknown_characters())
        self.as_marks = dict.fromkeys(map(ord, self.unknown), "\u2020")
        self.matches = regex.compile(PATTERN)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self.unknown.isdisjoint(text):
            return self.matches.findall(text)
        return [text[m.start():m.end()] for m in self.matches.finditer(text.translate(self.as_marks))]


class ByteCodec:
    """Encodes and decodes texts with a file of byte strings and their ranks.

    A word of the vocabulary is found by one perfect hash; any other is merged from its bytes,
    lowest rank first.  Up to ``limit`` words are remembered.
    """

    def __init__(self, path: str, limit: int = 300_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError(f"{path} lacks single bytes")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        keys = self._hashes(self.ranks)
        self.numbers = PerfectHash(keys)
        place = self.numbers.find(keys)
        self.by_number = [b""] * len(keys)
        for at, token in zip(place.tolist(), self.ranks, strict=True):
            self.by_number[at] = token
        self.rank_by_number = np.empty(len(keys), dtype=np.int64)
        self.rank_by_number[place] = list(self.ranks.values())
        self.split = Splitter()
        self.limit = limit
        self.known: dict[str, tuple[str, bytes]] = {}

    @staticmethod
    def _hashes(words: Iterable[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: bytes are linked parts, and a heap holds the joins that the vocabulary has."""
        size = len(word)
        end, before = list(range(1, size + 1)), list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def propose(start: int) -> None:
            middle = end[start]
            if middle < size and (rank := self.ranks.get(word[start:end[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, end[middle]))

        for start in range(size - 1):
            propose(start)
        while heap:
            _, start, middle, last = heapq.heappop(heap)
            if end[start] != middle or end[middle] != last:
                continue  # one of the two has been joined since
            end[start], end[middle], before[last] = last, 0, start
            propose(start)
            if start:
                propose(before[start])
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[word[start:end[start]]])
            start = end[start]
        return ids

    def learn(self, words: list[str]) -> None:
        """Remember ids, joined by commas, and decoded bytes of new words."""
        raw = [w.encode() for w in words]
        numbers = self.numbers.find(self._hashes(raw))
        for word, data, number, rank in zip(words, raw, numbers.tolist(), self.rank_by_number[numbers].tolist(), strict=True):
            ids = [rank] if number >= 0 and self.by_number[number] == data else self.merge(data)
            self.known[word] = ",".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of ids."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[str, bytes]]:
        """For each whole text, its ids as decimal numbers and the bytes they decode to; both empty for an empty or null one."""
        for some in together(texts):
            split = [self.split(t) for t in some]
            new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.known]
            if len(self.known) + len(new) > self.limit:
                self.known.clear()
                new = list(dict.fromkeys(chain.from_iterable(split)))
            self.learn(new)
            for words in split:
                found = [self.known[w] for w in words]
                yield ",".join([ids for ids, _ in found]), b"".join([data for _, data in found])


def together(texts: Iterable[str | None], characters: int = 1 << 20) -> Iterator[list[str]]:
    """Texts in lists of about so many characters; a longer text is alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text or "") > characters:
            yield some
            some, size = [], 0
        some.append(text or "")
        size += len(text or "")
    if some:
        yield some


@lru_cache(maxsize=1)
def byte_codec(path: str) -> ByteCodec:
    """One codec per worker process and vocabulary file."""
    return ByteCodec(path)


def encode_bytes(text: Column, ranks_file: str) -> Column:
    """Encode whole texts and decode them again: a struct of ``ids`` (decimal, joined by commas) and ``decoded``.

    A null or empty text has no ids.  Texts of any length are encoded whole, repeated rows each.
    """
    @F.arrow_udf("ids string, decoded binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = byte_codec(ranks_file)
        for texts in parts:
            rows = list(codec.encode(t.as_py() for t in texts))
            yield pa.StructArray.from_arrays([pa.array([ids for ids, _ in rows], pa.string()),
                                              pa.array([data for _, data in rows], pa.binary())], names=["ids", "decoded"])

    return encode(text)


def byte_digests(text: Column, ranks_file: str) -> Column:
    """Like ``encode_bytes``, with a count and SHA-256 digests in place of the long values.

    Gives a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = byte_codec(ranks_file)
        for texts in parts:
            counts, of_ids, of_text = [], [], []
            for ids, decoded in codec.encode(t.as_py() for t in texts):
                counts.append(ids.count(",") + 1 if ids else 0)
                of_ids.append(hashlib.sha256(ids.encode()).hexdigest())
                of_text.append(hashlib.sha256(decoded).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_text, pa.string())],
                                             names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
