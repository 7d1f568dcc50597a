"""One snapshot file per series in place of many overlapping ones.

The bars are sorted over all tasks, and each task writes its stretch of a series as a part, so a
long series is formatted by many tasks at once.  The parts of a series are then copied in
order into its file, piece by piece.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions import keys
from barworks.operators import lake_merge
from barworks.operators.lookup import literal_map
from barworks.schemas import LABEL_TO_INTERVAL, OHLCV, SNAPSHOT_HEADER
from barworks.session import scratch_path, ship_library
from barworks.sources.snapshots import qualified

KEY = ["symbol", "timeframe", "timestamp"]
#: Bytes that are copied at once.
PIECE = 1 << 22


def lake_bars(objects: DataFrame) -> DataFrame:
    """Every bar of the accepted files once: the values of its last write, the key of that file, and how many lines hold it."""
    updates, _ = lake_merge.snapshot_updates(objects)
    last = F.max_by(F.struct(*OHLCV, "file_path"), F.struct(*lake_merge.ORDER)).alias("w")
    return updates.groupBy(*KEY).agg(last, F.count(F.lit(1)).alias("copies")) \
        .select(*KEY, *[f"w.{c}" for c in OHLCV], F.col("w.file_path").alias("source_path"), "copies")


def write_series_files(bars: DataFrame, root: str) -> DataFrame:
    """Write the bars of each series to one headed CSV file under ``root``; returns ``file_path`` and ``parts``.

    A file is named after its series and the newest run among its sources, like any snapshot.  Writing again replaces it by itself.
    """
    spark = bars.sparkSession
    ship_library(spark)
    place, scratch = qualified(spark, root), qualified(spark, scratch_path(spark, "parts"))
    run = bars.groupBy("symbol", "timeframe").agg(F.max(keys.parse_run(keys.key_run_text("source_path"))).alias("run"))
    code = F.coalesce(F.try_element_at(literal_map(LABEL_TO_INTERVAL), F.col("timeframe")), F.col("timeframe"))
    line = F.concat_ws(",", "symbol", F.col("timestamp").cast("string"), code, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in OHLCV])
    named = bars.join(run, ["symbol", "timeframe"]) \
        .select(keys.snapshot_key("symbol", "timeframe", F.coalesce("run", F.lit("1970-01-01").cast("timestamp_ntz"))).alias("file_path"), F.col("timestamp").cast("string").alias("at"), line.alias("line"))

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(scratch)
        files.create_dir(base, recursive=True)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for key, lines in groupby(rows, key=lambda r: r[0]):
            # A new name for each attempt; only parts of finished tasks are listed.
            part, first = f"{base.rstrip('/')}/{uuid.uuid4().hex}", None
            with files.open_output_stream(part) as out:
                for _, at, text in lines:
                    first = at if first is None else first
                    out.write(f"{text}\n".encode())
            yield pa.record_batch([pa.array([key]), pa.array([first]), pa.array([part])], names=["file_path", "first", "part"])

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(place)
        source = pafs.FileSystem.from_uri(scratch)[0]
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for key, parts in groupby(rows, key=lambda r: r[0]):
            path, count = f"{base.rstrip('/')}/{key}", 0
            files.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with files.open_output_stream(path, compression=None) as out:
                out.write((",".join(SNAPSHOT_HEADER) + "\n").encode())
                for _, _, part in parts:
                    count += 1
                    with source.open_input_stream(part, compression=None) as text:
                        while piece := text.read(PIECE):
                            out.write(piece)
            yield pa.record_batch([pa.array([key]), pa.array([count], pa.int64())], names=["file_path", "parts"])

    listed = scratch_path(spark, "part-list")
    named.repartitionByRange("file_path", "at").sortWithinPartitions("file_path", "at") \
        .mapInArrow(write_parts, "file_path string, first string, part string").write.parquet(listed)
    written = scratch_path(spark, "series-files")
    spark.read.parquet(listed).repartition("file_path").sortWithinPartitions("file_path", "first") \
        .mapInArrow(join_parts, "file_path string, parts long").write.parquet(written)
    return spark.read.parquet(written)
