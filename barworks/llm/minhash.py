"""Compact document fingerprints whose likeness estimates how many word shingles two texts share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS_LOG2, BITS = 9, 4
BINS = 1 << BINS_LOG2
#: For each empty bin, the order in which other bins are asked for their value.
PROBES = np.random.default_rng(11).integers(0, BINS, (200, BINS))
BYTE_VALUES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        both = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
        factors = np.repeat(both, 2 * n, axis=1)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``; different values stay different."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """64-bit hashes of all runs of ``shingle`` words; of a shorter text, one of all its words."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(text == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(text)]])
    few = max(0, min(shingle, len(starts)) - 1)
    starts, ends = starts[:len(starts) - few], ends[few:]
    up, down = powers(len(text))
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * up, dtype=np.uint64)])
    return mixed((totals[ends] - totals[starts]) * down[starts])


def sketch(words: list[bytes], shingle: int = 5) -> bytes:
    """A few bits of the least hash in each bin, two bins a byte; no words give no bytes.

    Every shingle is hashed once and falls into one bin.  An empty bin takes
    the value of a bin that its own random sequence finds, the same for all
    texts.  The bits also depend on the bin, so a value in many bins of a
    short text doesn't agree with another's everywhere by chance.
    """
    if not words:
        return b""
    h = np.sort(shingle_hashes(words, shingle))
    bins = np.arange(BINS, dtype=np.uint64)
    least = h[np.minimum(np.searchsorted(h, bins << np.uint64(64 - BINS_LOG2)), len(h) - 1)]
    full = least >> np.uint64(64 - BINS_LOG2) == bins
    source, empty = np.arange(BINS), np.flatnonzero(~full)
    for probe in PROBES:
        if not len(empty):
            break
        found = full[probe[empty]]
        source[empty[found]] = probe[empty[found]]
        empty = empty[~found]
    if len(empty):  # the full bin that a hash of both bins prefers, which is as random as probing on
        some = np.flatnonzero(full)
        source[empty] = some[np.argmin(mixed(empty[:, None].astype(np.uint64) << np.uint64(32) | some.astype(np.uint64)), axis=1)]
    low = (mixed(least[source] ^ mixed(bins)) >> np.uint64(64 - BITS)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes()


def document_fingerprint(text: Column, shingle: int = 5) -> Column:
    """Fingerprint of whole texts: 256 bytes, or none for a text without words (null included).

    A-Z is lower-cased and words are separated by ASCII white space, so equal texts
    have equal fingerprints.
    """
    @F.arrow_udf("binary")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([sketch((t.as_py() or "").encode().lower().split(), shingle) for t in texts], pa.binary())

    return fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1.

    Equal low-order bits by chance are corrected for.  Two texts without words
    are alike; one such text is like no other.
    """
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left))
        for i, (x, y) in enumerate(zip(left.to_pylist(), right.to_pylist(), strict=True)):
            if x == y:
                out[i] = 1
            elif x and y:
                apart = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
                same = (np.count_nonzero(apart & 15 == 0) + np.count_nonzero(apart >> 4 == 0)) / BINS
                out[i] = max(0, (same - 2**-BITS) / (1 - 2**-BITS))
        return pa.array(out)

    return compare(a, b)
