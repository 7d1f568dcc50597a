"""Top-k and newest-first selections.

Per-group limits are written as ``row_number() <= n`` over a partitioned
window, which Spark executes with a group limit on both sides of the shuffle,
so a hot series never ships more than ``n`` rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_per_group(df: DataFrame, keys: Sequence[str], n: int, order: str = "timestamp",
                     tie_breaks: Sequence = (), rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows of each group with the greatest ``order``; ``rank`` 1 = newest."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), *tie_breaks)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def oldest_first_positions(df: DataFrame, keys: Sequence[str], rank_col: str = "rank",
                           position_col: str = "position") -> DataFrame:
    """Turn a newest-first rank into ``position`` 1 = oldest of the kept rows."""
    w = Window.partitionBy(*keys).orderBy(F.col(rank_col).desc())
    return df.withColumn(position_col, F.row_number().over(w)).drop(rank_col)


def latest_bars(bars: DataFrame, n: int = 100, keys: Sequence[str] = ("symbol", "timeframe"),
                order: str = "timestamp") -> DataFrame:
    """Newest ``n`` bars of each series, numbered oldest first by ``position``."""
    top = newest_per_group(bars, keys, n, order)
    return oldest_first_positions(top, keys)


def newest_overall(df: DataFrame, n: int, order: str, tie_breaks: Sequence = (),
                   position_col: str = "position") -> DataFrame:
    """The ``n`` newest rows of the whole table, ``position`` 1 = newest.

    A global top-k: each task keeps its own ``n`` best rows, and only those
    reach the single final task.
    """
    ordering = [F.col(order).desc(), *tie_breaks]
    top = df.orderBy(*ordering).limit(n)
    w = Window.orderBy(*ordering)
    return top.withColumn(position_col, F.row_number().over(w).cast("int"))


def number_in_order(df: DataFrame, ordering: Sequence, name: str, start: int = 1) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` in ``ordering``, without a single-task window.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so partition numbers stay fixed; each task numbers its
    rows locally and adds the row count of the partitions before it (one
    small aggregate of per-partition counts).  ``ordering`` should be a total
    order for the numbers to be reproducible.
    """
    ordered = df.orderBy(*ordering).checkpoint(eager=True)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return ordered.drop("_pid", "_idx").withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    return ordered.withColumn(name, F.lit(start) + F.element_at(offset_map, F.col("_pid")) + F.col("_idx")) \
        .drop("_pid", "_idx")
