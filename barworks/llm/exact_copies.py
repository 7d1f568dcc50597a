"""Exact duplicates: only rows whose hash may recur are shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import written

#: Filter bits per row and positions per hash: about one row in 150 is shuffled for nothing.
BITS_PER_ROW, POSITIONS = 16, 3
#: The filter is broadcast, so it never exceeds 256 MB.  Beyond some 130 million
#: rows more rows are shuffled for nothing; the result stays the same.
MAX_BITS = 1 << 31
#: Bits of the filter that one row holds while it is put together.
SEGMENT = 1 << 16


def text_sha256(text: Column) -> Column:
    """SHA-256 in hexadecimal of the UTF-8 text after lower-casing A-Z; null counts as empty."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        folded = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary())
        return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in folded], pa.string())

    return digest(text)


def filter_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Positions of each hash in a filter of ``bits`` (a power of two), one row per position."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(POSITIONS)]).astype(np.int64)


def repeated_filter(hashes: DataFrame, rows: int) -> np.ndarray:
    """First pass: a packed bit array of the positions that were hit at least twice.

    Tasks send the positions they hit once and those they hit more often, so
    a hash that fills a whole task sends no more than a rare one.
    """
    bits = min(MAX_BITS, max(SEGMENT, 1 << (BITS_PER_ROW * max(rows, 1) - 1).bit_length()))
    kind = "segment int, once binary, often binary"

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [filter_positions(b[0].to_numpy(zero_copy_only=False), bits).ravel() for b in batches]
        if not seen:
            return
        at, times = np.unique(np.concatenate(seen), return_counts=True)
        segments, starts = np.unique(at // SEGMENT, return_index=True)
        low, ends = (at % SEGMENT).astype("<u2"), [*starts[1:], len(at)]
        parts = [(low[s:e], times[s:e] > 1) for s, e in zip(starts, ends, strict=True)]
        yield pa.record_batch([pa.array(segments, pa.int32()),
                               pa.array([x[~often].tobytes() for x, often in parts], pa.binary()),
                               pa.array([x[often].tobytes() for x, often in parts], pa.binary())],
                              names=["segment", "once", "often"])

    def join(key: tuple, hits: pa.Table) -> pa.Table:
        times = np.zeros(SEGMENT, dtype=np.int64)
        for weight, name in ((1, "once"), (2, "often")):
            for part in hits[name]:
                times[np.frombuffer(part.as_buffer(), "<u2")] += weight
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(times > 1).tobytes()], pa.binary())})

    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in hashes.mapInArrow(hit, kind).groupBy("segment").applyInArrow(join, "segment int, bits binary") \
            .toLocalIterator():
        found[row["segment"] * SEGMENT // 8: (row["segment"] + 1) * SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def label_copies(rows: DataFrame) -> DataFrame:
    """Second pass: mark one row of each group of equal ``digest`` to stay.

    ``rows`` has ``digest``, ``id`` and anything in ``row``.  Rows that the
    filter clears pass straight through.  The others are stored, grouped and
    joined with their group; the largest id stays, and of rows that share it, one.
    Adds ``keep_id``, ``group_size`` and ``kept``.
    """
    hashes = rows.select(F.xxhash64("digest").alias("hash"))
    repeated = rows.sparkSession.sparkContext.broadcast(repeated_filter(hashes, rows.count()))

    @F.arrow_udf("boolean")
    def may_recur(values: pa.Array) -> pa.Array:
        bits = repeated.value
        at = filter_positions(values.to_numpy(zero_copy_only=False), len(bits) * 8)
        return pa.array(((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))

    checked = rows.withColumn("recurs", may_recur(F.xxhash64("digest")))
    single = checked.where("not recurs").drop("recurs") \
        .withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    several = written(checked.where("recurs").drop("recurs").withColumn("n", F.monotonically_increasing_id()), "copies")
    groups = written(several.groupBy("digest").agg(F.max(F.struct("id", "n")).alias("top"),
                                                   F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return single.unionByName(several.join(groups, "digest").select(
        *rows.columns, F.col("top.id").alias("keep_id"), "group_size", (F.col("n") == F.col("top.n")).alias("kept")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id of the equal text that stays, the group's size and whether this row stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Null ids rank below all others.  An empty table gives no rows.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), text_sha256(F.col(text_col)).alias("digest")), "digests")
    return label_copies(rows).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                     F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns as they were (see ``exact_copies``).

    The rows are stored with their digests, so each text is hashed once and no
    task needs a Python worker for the digests and another for the filter.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), text_sha256(F.col(text_col)).alias("digest"),
                               F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), "digests")
    return label_copies(rows).where("kept").select("row.*")
