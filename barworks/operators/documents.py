"""The retrieval store: documents from analyses and bars, of which only changed ones are embedded again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.formatting import format_bar_line
from barworks.operators import vectors
from barworks.session import scratch_path
from barworks.sources.store import Store

TABLE = "documents"
KEY = ["source", "source_id"]
SCHEMA = "source STRING, source_id STRING, content STRING, content_hash STRING, embedding ARRAY<FLOAT>"
BUCKETS = 64


def source_documents(analyses: DataFrame, bars: DataFrame) -> DataFrame:
    """``source``, ``source_id`` and ``content``: one document per analysis, and per symbol and month of bars.

    A month is the symbol and a line per bar, oldest first.
    """
    written = analyses.select(F.lit("analysis").alias("source"), F.col("id").cast("string").alias("source_id"), "content")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("timestamp", "id", format_bar_line().alias("line")))), lambda r: r["line"])
    months = bars.groupBy("symbol", F.date_format("timestamp", "yyyy-MM").alias("month")).agg(lines.alias("lines"))
    return written.unionByName(months.select(
        F.lit("bars").alias("source"), F.concat_ws("/", "symbol", "month").alias("source_id"),
        F.concat_ws("\n", "symbol", F.array_join("lines", "\n")).alias("content")))


def update_documents(store: Store, documents: DataFrame,
                     embed: Callable[[DataFrame, str], DataFrame] = vectors.embed_text) -> int:
    """Embed and store the documents that are new or whose content has changed; returns how many.

    Documents are told apart by source and id, contents by their SHA-256.  Only buckets with such a document are rewritten.
    """
    spark, state = store.spark, store.state()
    hashed = documents.withColumn("content_hash", F.sha2("content", 256))
    known = store.read(state, TABLE, SCHEMA).select(*KEY, "content_hash")
    path = scratch_path(spark, "documents")
    embed(hashed.join(known, [*KEY, "content_hash"], "left_anti"), "content").write.parquet(path)
    changed = spark.read.parquet(path).select(*KEY, "content", "content_hash", "embedding")
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")
    touched = changed.groupBy(bucket.alias("bucket")).count().collect()
    if not touched:
        return 0
    kept = store.read(state, TABLE, SCHEMA, [str(r["bucket"]) for r in touched]).join(changed.select(*KEY), KEY, "left_anti")
    rows = kept.unionByName(changed).withColumn("bucket", bucket).repartition("bucket")
    store.commit(state, {TABLE: store.write(rows, "bucket")})
    return sum(r["count"] for r in touched)


def stored_documents(store: Store) -> DataFrame:
    """All documents of the store with their embeddings."""
    return store.read(store.state(), TABLE, SCHEMA).drop("content_hash")
