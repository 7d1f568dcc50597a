"""barworks: market-bar analytics on Apache Spark.

The package turns provider fetches, JSON payloads and lake CSV snapshots into
clean OHLCV bar tables, computes indicators over whole series, merges revisions
in batch or as a stream, answers bar and status queries for many symbols at
once, and runs the retrieval, prompt and model jobs of a market chat assistant.

Layout:

* ``functions``  column expressions (time parsing, text matching, formatting)
* ``operators``  DataFrame -> DataFrame transformations
* ``sources``    readers and writers (tables, lake objects, payloads, sinks)
* ``plans``      runnable jobs ``job(spark, tables_dir)`` over a folder of tables
* ``streaming``  Structured Streaming ingest of lake snapshots
"""

__version__ = "0.1.0"
