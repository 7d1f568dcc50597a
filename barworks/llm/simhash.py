"""Near-duplicates by SimHash: fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.components import components
from barworks.llm.storage import written

#: A group of fingerprints to compare is cut into chunks of about this size, compared pair by pair.
CHUNK = 1000
#: Planes added between two looks at which blocks can still hold a pair.
PLANES = 8


def fingerprint(words: list[bytes], shingle: int) -> int:
    """64-bit SimHash of the word shingles: a bit is 1 if set in over half of their XXH64 hashes."""
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    text, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(text[s:e], 42) for s, e in
                       zip(starts, (ends[shingle - 1:] - 1).tolist(), strict=True)], dtype="<u8")
    at = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    per_byte = np.bincount(at.ravel(), minlength=2048).reshape(8, 256)
    ones = (per_byte @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: Column, shingle: int = 4) -> Column:
    """Fingerprint of whole texts as a long.

    A-Z is lower-cased, words are separated by ASCII white space.  A text shorter than one
    shingle is hashed whole; an empty or null one gives zero.
    """
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        prints = [fingerprint((t.as_py() or "").encode().lower().split(), shingle) for t in texts]
        return pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return hashed(text)


def key_masks(rows: int, radius: int) -> list[int]:
    """Bit masks, one of which any two fingerprints within ``radius`` agree on.

    The 64 bits are cut into ``radius + k`` blocks, of which ``k`` always
    agree.  ``k`` grows with the number of rows, so that about 64 or fewer
    unrelated fingerprints share the bits of a mask.
    """
    for agree in range(1, 5):
        edges = np.linspace(0, 64, radius + agree + 1).astype(int)
        blocks = [(1 << int(e)) - (1 << int(s)) for s, e in zip(edges, edges[1:], strict=False)]
        masks = [sum(c) for c in combinations(blocks, agree)]
        if rows >> min(m.bit_count() for m in masks) <= 64:
            break
    return masks


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows in one group that differ in at most ``radius`` bits; rows are sorted by group.

    Bit planes are stored vertically, one bit per row.  For each distance
    between rows, the planes are compared with themselves shifted by it, and
    the differing bits go into bitwise counters, eight rows a byte.  Blocks
    of rows in which all counts exceed the radius are abandoned on the way.
    """
    n = len(prints)
    if n < 2:
        return
    first = np.searchsorted(groups, groups, "left")
    size = np.searchsorted(groups, groups, "right") - first
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = [np.packbits(np.pad(bits, ((0, 0), (0, 16 + 7)))[:, s:s + n + 15], axis=1) for s in range(8)]
    counters = radius.bit_length() + 1
    for apart in range(1, int(size.max())):
        same = np.zeros(n, dtype=bool)
        same[:n - apart] = groups[apart:] == groups[:n - apart]
        alive = np.packbits(same)
        blocks = np.flatnonzero(alive)
        alive = alive[blocks]
        there, shifted = blocks + apart // 8, planes[apart % 8]
        count = [np.zeros(len(blocks), dtype=np.uint8) for _ in range(counters)]
        for plane in range(64):
            carry = planes[0][plane, blocks] ^ shifted[plane, there]
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            alive = alive & ~carry  # over the counters' range
            if plane % PLANES == PLANES - 1:
                alive = alive & ~_over(count, radius)
                keep = alive != 0
                if not keep.any():
                    break
                blocks, there, alive = blocks[keep], there[keep], alive[keep]
                count = [c[keep] for c in count]
        else:
            hit = np.unpackbits(alive[:, None], axis=1).astype(bool)
            left = (blocks[:, None] * 8 + np.arange(8))[hit]
            yield left, left + apart


def _over(count: list[np.ndarray], radius: int) -> np.ndarray:
    """Which of the bitwise counters exceed ``radius``."""
    over, equal = np.zeros_like(count[0]), np.full_like(count[0], 255)
    for k in reversed(range(len(count))):
        if radius >> k & 1:
            equal = equal & count[k]
        else:
            over, equal = over | (equal & count[k]), equal & ~count[k]
    return over


def join_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Let linked rows share the smallest row number; ``roots`` points to it."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (``print``) within ``radius`` bits.

    Fingerprints meet under each key mask.  Large groups are cut into chunks
    and every two chunks meet in a task, so no group is too large.  A task
    returns each row's link to the first of its kind, not all pairs.
    """
    masks = key_masks(prints.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed)))
                          .alias("mask", "bits")).withColumn("key", F.xxhash64("mask", "bits")).select("print", "key")
    large = written(keyed.groupBy("key").count().where(F.col("count") > CHUNK)
                    .select("key", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")), "large-groups")
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    met = keyed.join(large, "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))) \
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))) \
        .select("print", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("pair"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        values, pairs = table["print"].to_numpy(), table["pair"].to_numpy()
        order = np.lexsort((values, pairs))
        values, pairs = values[order], pairs[order]
        roots = np.arange(len(values))
        for left, right in near_pairs(values.view(np.uint64), pairs, radius):
            roots = join_pairs(roots, left, right)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch([pa.array(values[linked]), pa.array(values[roots[linked]])], names=["a", "b"])

    return met.repartition("pair").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, its ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links, itself
    included.  Only distinct fingerprints are compared, so copies cost
    nothing.  Null ids count only if a component has no other.  An empty table gives no rows.
    """
    rows = written(docs.select(F.col(id_col), simhash(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    return rows.join(_classes(rows, id_col, radius), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates, all columns as they were (see ``near_duplicates``).

    The one with the smallest id of each group stays, and of rows that share
    it, the one whose text has the smallest hash; rows that are equal in both are one.
    """
    rank = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    rows = written(docs.select(rank.alias("rank"), simhash(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    classes = _classes(rows, "rank", radius)
    stays = written(classes.select(F.col("component_id").alias("rank")).distinct(), "stays")
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    kept = docs.select(rank.alias("rank"), whole).join(stays, "rank", "left_semi")
    return kept.dropDuplicates(["rank"]).select("row.*")


def _classes(rows: DataFrame, rank: str, radius: int) -> DataFrame:
    """Each distinct ``fingerprint`` with the least ``rank`` of its component as ``component_id``."""
    prints = written(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min(rank).alias("least")), "prints")
    roots = components(fingerprint_links(prints.select("print"), radius))
    linked = prints.join(roots.withColumnRenamed("node", "print"), "print")
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    moved = written(linked.join(least, "root").select(F.col("print").alias("fingerprint"), "component_id"), "moved")
    alone = prints.select(F.col("print").alias("fingerprint"), "least")
    return written(alone.join(moved, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")), "classes")
