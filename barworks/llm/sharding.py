"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.llm.storage import written

#: Equal texts fall into one of so many ordered cells; a cell is never cut.
CELLS = 1 << 16
#: Rows of a shard are numbered in so many lanes, so that no task numbers a whole shard.
LANES = 1024


def fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    """Whether greedy filling places all groups (running totals ``ends``) in the shards."""
    at, before = 0, 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, before + capacity, "right"))
        if at == len(ends):
            return True
        before = int(ends[at - 1]) if at else 0
    return False


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest shard size into which ordered, undivided groups can be cut."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fits(ends, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard but the first; no shard is over the smallest capacity.

    Within that capacity a shard ends nearest to an equal share of what is
    left, so one huge group doesn't leave later shards empty.
    """
    if not len(sizes):
        return [0] * (shards - 1)
    capacity, ends = smallest_capacity(sizes, shards), np.cumsum(sizes)
    total, before, starts = int(ends[-1]), 0, []
    first = [len(ends)]  # from the back: the first group that the last k shards can still take
    for _ in range(shards - 1):
        top = int(ends[first[-1] - 1]) if first[-1] else 0
        first.append(int(np.searchsorted(ends, top - capacity, "left")) + 1 if top > capacity else 0)
    for left in range(shards, 1, -1):
        most = int(np.searchsorted(ends, before + capacity, "right"))
        share = before + (total - before) / left
        near = int(np.searchsorted(ends, share, "left"))
        if near < len(ends) and ends[near] - share <= share - (ends[near - 1] if near else 0):
            near += 1
        at = min(max(near, first[left - 1], starts[-1] if starts else 0), most)
        starts.append(at)
        before = int(ends[at - 1]) if at else 0
    return starts


def assign_shards(docs: DataFrame, shards: int, row_overhead: int = 16,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard and a gapless slot in it, with near-equal bytes per shard.

    A document's size is its UTF-8 bytes plus ``row_overhead``.  Equal texts
    stay in one shard; a null text counts as empty.  Texts are ordered by
    hash in ``CELLS`` cells, whose sizes Spark sums; the smallest capacity
    that holds them in order is found by binary search on those at most
    65,536 numbers.  Repeated or null ids are separate rows with slots of their own.
    An empty table gives no rows.

    Returns the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = written(docs.select(
        F.col(id_col), (F.octet_length(text) + row_overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(LANES)).cast("int").alias("lane")), "shard-sizes")
    sizes = np.zeros(CELLS, dtype=np.int64)
    for row in sized.groupBy("cell").agg(F.sum("size").alias("size")).toLocalIterator():
        sizes[row["cell"]] = row["size"]
    starts = cut(sizes, shards) if sizes.any() else []
    placed = sized.withColumn("shard", sum(((F.col("cell") >= s).cast("int") for s in starts), F.lit(0)))

    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    in_lane = Window.partitionBy("shard", "lane").orderBy(id_col, "text_crc32")
    return placed.withColumn("nth", F.row_number().over(in_lane)) \
        .join(F.broadcast(lanes), ["shard", "lane"]) \
        .select(id_col, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth") - 1).alias("slot"))
