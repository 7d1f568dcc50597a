"""The snapshot lake: object listing, reading and header-bound CSV scans.

The lake is handled as a DataFrame of objects ``(path, modification_time,
length, content)``, whether it comes from a stored object table or from files
read with :func:`read_lake_files`.  Snapshot files are small (one series
fetch each), so each file's text is one row; its lines are exploded in the
task that holds it, and each line's fields are bound by the file's own
header, so files with different header columns load side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions import keys
from barworks.functions.times import parse_bar_time, parse_number
from barworks.schemas import INDICATORS, LABELS, OHLCV

NUMERIC = OHLCV + INDICATORS


def read_lake_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Objects of a lake folder as ``(path, modification_time, length, content)``.

    ``path`` is the key relative to ``root``.  Contents are read as UTF-8 text.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(prefix.lstrip("/")), "")
    return df.select(rel.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                     F.col("length"), F.decode(F.col("content"), "UTF-8").alias("content"))


def _regex_escape(s: str) -> str:
    import re
    return re.escape(s)


def list_objects(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Objects whose key starts with ``prefix`` (case-sensitive)."""
    sel = objects if not prefix else objects.where(F.col("path").startswith(prefix))
    return sel.select("path", "length", "modification_time")


def read_objects(objects: DataFrame, wanted: DataFrame) -> DataFrame:
    """Content of the objects whose keys are in ``wanted.path`` (exact match)."""
    return objects.join(wanted.select("path").distinct(), "path", "left_semi").select("path", "content")


def _first_part() -> Column:
    return F.substring_index(F.col("path"), "/", 1)


def lake_inventory(objects: DataFrame) -> DataFrame:
    """Files and bytes per first key part, plus a ``prefix`` NULL row over all objects."""
    per = (objects.where(F.col("path").contains("/"))
           .groupBy(_first_part().alias("prefix"))
           .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))
    total = objects.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")) \
        .select(F.lit(None).cast("string").alias("prefix"), "files", "bytes")
    return per.unionByName(total).select("prefix", F.col("files").cast("long"),
                                         F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"))


def latest_object(objects: DataFrame) -> DataFrame:
    """Most recently modified object per first key part (ties: greatest path)."""
    agg = (objects.where(F.col("path").contains("/"))
           .groupBy(_first_part().alias("prefix"))
           .agg(F.max(F.struct("modification_time", "path")).alias("m")))
    return agg.select("prefix", F.col("m.path").alias("path"), F.col("m.modification_time").alias("modification_time"))


def snapshot_keys(objects: DataFrame) -> DataFrame:
    """Every ``.csv`` key parsed into symbol, label and run, and the canonical key built back."""
    p = F.col("path")
    csv = objects.where(p.endswith(".csv"))
    parsed = csv.select("path", keys.key_symbol(p).alias("symbol"), keys.key_label(p).alias("label"),
                        keys.parse_run(keys.key_run_text(p)).alias("run"))
    return parsed.withColumn("canonical", keys.snapshot_key("symbol", "label", "run"))


def _lines(content: Column) -> Column:
    return F.split(F.regexp_replace(content, "\r", ""), "\n")


def _header(content: Column) -> Column:
    """Column names of a CSV text; reads only up to the first line break."""
    return F.split(F.regexp_replace(F.substring_index(content, "\n", 1), "\r", ""), ",")


def _is_snapshot_csv(path: Column) -> Column:
    return path.endswith(".csv") & path.contains("/")


def snapshot_manifest(objects: DataFrame) -> DataFrame:
    """One record per ``{symbol}/{label}/{run}.csv`` snapshot of a stored timeframe."""
    p = F.col("path")
    sel = objects.where(p.rlike(keys.THREE) & F.regexp_extract(p, keys.THREE, 2).isin(*LABELS))
    lines = _lines(F.coalesce(F.col("content"), F.lit("")))
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))
    rows = F.size(F.filter(body, lambda x: x != ""))
    return sel.select(F.regexp_extract(p, keys.THREE, 1).alias("symbol"),
                      F.regexp_extract(p, keys.THREE, 2).alias("timeframe"),
                      F.col("path").alias("file_path"),
                      F.when(F.size(lines) > 1, rows).otherwise(F.lit(0)).cast("long").alias("row_count"),
                      F.regexp_extract(p, keys.THREE, 3).alias("execution_date"))


def fill_from_path(objects: DataFrame) -> DataFrame:
    """Symbol and stored timeframe of each lake CSV from its key and content.

    ``file_symbol`` is the first non-empty ``symbol`` field of the file;
    ``symbol`` prefers it over the key's symbol.
    """
    p = F.col("path")
    sel = objects.where(_is_snapshot_csv(p))
    lines = _lines(F.coalesce(F.col("content"), F.lit("")))
    idx = F.array_position(_header(F.coalesce(F.col("content"), F.lit(""))), "symbol")
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))
    fields = F.transform(body, lambda ln: F.when(idx > 0, F.try_element_at(F.split(ln, ","), idx.cast("int"))))
    file_symbol = F.try_element_at(F.filter(fields, lambda s: s.isNotNull() & (s != "")), F.lit(1))
    out = sel.select("path", keys.key_symbol(p).alias("path_symbol"), file_symbol.alias("file_symbol"),
                     keys.key_label(p).alias("timeframe"))
    return out.select("path", "path_symbol", "file_symbol",
                      F.coalesce("file_symbol", "path_symbol").alias("symbol"), "timeframe")


def scan_lake(objects: DataFrame, columns: Sequence[str] = NUMERIC) -> DataFrame:
    """One row per data line of every non-empty CSV snapshot, bound by the file's own header.

    Columns a file lacks are NULL; empty fields are NULL.  A line is ``bad``
    when its field count differs from the header's or a number does not
    parse.  ``line`` 1 is the first line after the header.  Also returns
    ``header`` (the file's column names) so merges can tell absent columns
    from NULL values.

    The position of every wanted column in the header is looked up once per
    file; each line then picks its fields by position.
    """
    names = ["symbol", "timestamp", "timeframe", *columns]
    p = F.col("path")
    sel = objects.where(_is_snapshot_csv(p) & (F.col("length") > 0)) \
        .select("path", "content", _header(F.col("content")).alias("header"))
    per_file = sel.select(
        F.col("path").alias("file_path"), "header",
        F.array(*[F.array_position(F.col("header"), n).cast("int") for n in names]).alias("slots"),
        F.posexplode(_lines(F.col("content"))).alias("pos", "text"))
    data = per_file.where((F.col("pos") >= 1) & (F.col("text") != "")) \
        .withColumn("fields", F.split(F.col("text"), ",", -1))
    fields = F.col("fields")
    picked = data.select(
        "file_path", "pos", "header", (F.size(fields) != F.size("header")).alias("_miscount"),
        F.transform("slots", lambda i: F.when(i > 0, F.nullif(F.try_element_at(fields, i), F.lit(""))))
        .alias("vals"))
    nums = F.transform(F.slice("vals", 4, len(columns)), lambda v: parse_number(v))
    staged = picked.select("file_path", "pos", "header", "_miscount", "vals", nums.alias("nums"))
    unparsed = F.exists(F.arrays_zip(F.slice("vals", 4, len(columns)).alias("v"), F.col("nums").alias("n")),
                        lambda z: z["v"].isNotNull() & z["n"].isNull())
    return staged.select(
        "file_path", F.col("pos").cast("int").alias("line"),
        F.col("vals")[0].alias("symbol"), F.col("vals")[1].alias("timestamp"), F.col("vals")[2].alias("timeframe"),
        *[F.col("nums")[i].alias(c) for i, c in enumerate(columns)],
        (F.col("_miscount") | unparsed).alias("bad"), "header")


def read_snapshot(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bar rows of the snapshot files the manifest names; unknown paths give nothing."""
    named = objects.join(manifest.select(F.col("file_path").alias("path")).distinct(), "path", "left_semi")
    rows = scan_lake(named, OHLCV)
    return rows.select("file_path", "line", "symbol", parse_bar_time("timestamp").alias("timestamp"), "timeframe",
                       *OHLCV)


ANALYSIS_FILE_SCHEMA = ("title STRING, timestamp STRING, chat_id STRING, user_question STRING, analysis STRING, "
                        "content STRING, symbols ARRAY<STRING>, time_period STRING")


def read_analyses_json(objects: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` saved analysis files with the greatest names, fields mapped to table names.

    Files write ``analysis`` and ``timestamp`` where the table has ``content``
    and ``created_at``.  Objects that do not parse are skipped before the limit.
    """
    p = F.col("path")
    sel = objects.where(p.startswith("analyses/") & p.endswith(".json"))
    valid = F.from_json(F.col("content"), "map<string,string>").isNotNull()
    parsed = sel.where(valid).select("path", F.substring_index(p, "/", -1).alias("name"),
                                     F.from_json(F.col("content"), ANALYSIS_FILE_SCHEMA).alias("j"))
    top = parsed.orderBy(F.col("name").desc()).limit(limit)
    return top.select("path", F.col("j.title").alias("title"), F.col("j.chat_id").alias("chat_id"),
                      F.coalesce(F.col("j.analysis"), F.col("j.content")).alias("content"),
                      F.col("j.symbols").alias("symbols"))
