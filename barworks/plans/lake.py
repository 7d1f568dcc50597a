"""Jobs over the snapshot lake's objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.functions import keys
from barworks.plans.sqltext import bar_time_sql, number_sql
from barworks.schemas import INDICATORS, OHLCV
from barworks.session import scratch_path
from barworks.sources import lake, mirror
from barworks.sources.tables import read_table


def _objects(spark, tables_dir):
    return read_table(spark, tables_dir, "lake_objects")


def list_objects(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Lake objects under a key prefix (default: all) with size and modification time."""
    return lake.list_objects(_objects(spark, tables_dir), prefix)


def snapshot_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV key parsed into symbol, label and run, with the canonical key."""
    return lake.snapshot_keys(_objects(spark, tables_dir))


def read_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content of the objects stored under the canonical snapshot keys (missing keys give nothing)."""
    objects = _objects(spark, tables_dir)
    wanted = lake.snapshot_keys(objects).where("canonical IS NOT NULL").selectExpr("canonical AS path")
    return lake.read_objects(objects, wanted)


def snapshot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One manifest record per landed snapshot file."""
    return lake.snapshot_manifest(_objects(spark, tables_dir))


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows of every snapshot named by the lake's manifest."""
    objects = _objects(spark, tables_dir)
    return lake.read_snapshot(objects, lake.snapshot_manifest(objects))


def fill_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and stored timeframe of each lake CSV from its key and content."""
    return lake.fill_from_path(_objects(spark, tables_dir))


def scan_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every CSV snapshot, bound by its file's header."""
    return lake.scan_lake(_objects(spark, tables_dir)).drop("header")


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and bytes per first key part, plus the overall total."""
    return lake.lake_inventory(_objects(spark, tables_dir))


def latest_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently modified object per first key part."""
    return lake.latest_object(_objects(spark, tables_dir))


def read_analyses_json(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """The newest saved analysis files by name, fields mapped to the table's names."""
    return lake.read_analyses_json(_objects(spark, tables_dir), limit)


def mirror_lake(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Copy every object byte for byte under ``root``; length and digest of each copy as read back."""
    to = root or scratch_path(spark, "mirror")
    listed = scratch_path(spark, "mirrored-keys")
    mirror.write_raw_objects(_objects(spark, tables_dir), to).write.parquet(listed)
    return mirror.object_digests(spark.read.parquet(listed), to)


# ---------------------------------------------------------------- reference SQL

def _kv(i):
    return f"NULLIF(regexp_extract(path, '{keys.KV}', {i}), '')"


_SYMBOL = f"CASE WHEN regexp_matches(path, '{keys.KV}') THEN {_kv(1)} WHEN contains(path, '/') THEN split_part(path, '/', 1) END"
_LABEL = (f"CASE WHEN regexp_matches(path, '{keys.KV}') THEN {_kv(2)} WHEN regexp_matches(path, '{keys.TWO}') THEN 'daily' "
          f"WHEN contains(path, '/') THEN NULLIF(string_split(path, '/')[2], '') END")
_RUNTEXT = (f"CASE WHEN regexp_matches(path, '{keys.KV}') THEN {_kv(3)} "
            f"WHEN regexp_matches(path, '{keys.THREE}') THEN NULLIF(regexp_extract(path, '{keys.THREE}', 3), '') "
            f"WHEN regexp_matches(path, '{keys.TWO}') THEN NULLIF(regexp_extract(path, '{keys.TWO}', 2), '') END")
_RUN = (f"CASE WHEN regexp_matches({_RUNTEXT}, '{keys.RUN_TEXT}') "
        f"THEN TRY_CAST(regexp_replace({_RUNTEXT}, '{keys.RUN_TEXT}', '\\1 \\2:\\3:\\4') AS TIMESTAMP) END")

SNAPSHOT_KEY_SQL = f"""WITH k AS (SELECT path, {_SYMBOL} AS symbol, {_LABEL} AS label, {_RUN} AS run
  FROM lake_objects WHERE path LIKE '%.csv')
SELECT path, symbol, label, run, symbol || '/' || label || '/' || strftime(run, '%Y-%m-%d_%H-%M-%S') || '.csv' AS canonical
FROM k"""

READ_OBJECTS_SQL = f"""SELECT path, content FROM lake_objects
WHERE path IN (SELECT canonical FROM ({SNAPSHOT_KEY_SQL}) WHERE canonical IS NOT NULL)"""

LIST_OBJECTS_SQL = "SELECT path, length, modification_time FROM lake_objects"

_THREE_OK = (f"regexp_matches(path, '{keys.THREE}') AND "
             f"regexp_extract(path, '{keys.THREE}', 2) IN ('hourly', 'daily', 'weekly', 'monthly')")

SNAPSHOT_MANIFEST_SQL = f"""WITH o AS (SELECT path, string_split(replace(coalesce(content, ''), chr(13), ''), chr(10)) AS lines
  FROM lake_objects WHERE {_THREE_OK})
SELECT regexp_extract(path, '{keys.THREE}', 1) AS symbol, regexp_extract(path, '{keys.THREE}', 2) AS timeframe,
  path AS file_path,
  CAST(CASE WHEN len(lines) > 1 THEN len(list_filter(lines[2:], lambda x: x <> '')) ELSE 0 END AS BIGINT) AS row_count,
  regexp_extract(path, '{keys.THREE}', 3) AS execution_date
FROM o"""

_SYMIDX = "list_position(string_split(lines[1], ','), 'symbol')"

FILL_FROM_PATH_SQL = f"""WITH o AS (SELECT path, string_split(replace(coalesce(content, ''), chr(13), ''), chr(10)) AS lines
  FROM lake_objects WHERE path LIKE '%.csv' AND contains(path, '/')),
f AS (SELECT path, {_SYMBOL} AS path_symbol,
  list_filter(list_transform(lines[2:], lambda ln: CASE WHEN coalesce({_SYMIDX}, 0) > 0
                                                       THEN string_split(ln, ',')[{_SYMIDX}] END),
              lambda s: s IS NOT NULL AND s <> '')[1] AS file_symbol,
  {_LABEL} AS timeframe FROM o)
SELECT path, path_symbol, file_symbol, coalesce(file_symbol, path_symbol) AS symbol, timeframe FROM f"""


def _field_sql(name: str) -> str:
    pos = f"coalesce(list_position(header, '{name}'), 0)"
    return f"NULLIF(CASE WHEN {pos} > 0 THEN f[{pos}] END, '')"


_NUM = OHLCV + INDICATORS
_BAD = " OR ".join([f"({_field_sql(c)} IS NOT NULL AND {number_sql(_field_sql(c))} IS NULL)" for c in _NUM])

_SCAN = f"""o AS (SELECT path, string_split(replace(content, chr(13), ''), chr(10)) AS lines FROM lake_objects
       WHERE path LIKE '%.csv' AND contains(path, '/') AND length > 0),
l AS (SELECT path, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1) AS i, unnest(lines) AS t FROM o),
d AS (SELECT path, header, i - 1 AS line, string_split(t, ',') AS f FROM l WHERE i >= 2 AND t <> ''),
scan AS (SELECT path AS file_path, CAST(line AS INTEGER) AS line, {_field_sql('symbol')} AS symbol,
       {_field_sql('timestamp')} AS timestamp, {_field_sql('timeframe')} AS timeframe,
       {", ".join(f"{number_sql(_field_sql(c))} AS {c}" for c in _NUM)},
       (len(f) <> len(header) OR {_BAD}) AS bad, header
FROM d)"""

SCAN_LAKE_SQL = f"WITH {_SCAN} SELECT * EXCLUDE (header) FROM scan"

READ_SNAPSHOT_SQL = f"""WITH {_SCAN}
SELECT file_path, line, symbol, {bar_time_sql('timestamp')} AS timestamp, timeframe, open, high, low, close, volume
FROM scan WHERE file_path IN (SELECT file_path FROM ({SNAPSHOT_MANIFEST_SQL}))"""

LAKE_INVENTORY_SQL = """SELECT split_part(path, '/', 1) AS prefix, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM lake_objects WHERE contains(path, '/') GROUP BY 1
UNION ALL SELECT NULL, count(*), CAST(coalesce(sum(length), 0) AS BIGINT) FROM lake_objects"""

LATEST_OBJECT_SQL = """SELECT prefix, path, modification_time FROM (
  SELECT split_part(path, '/', 1) AS prefix, path, modification_time,
         row_number() OVER (PARTITION BY split_part(path, '/', 1) ORDER BY modification_time DESC, path DESC) AS rn
  FROM lake_objects WHERE contains(path, '/')) WHERE rn = 1"""

READ_ANALYSES_JSON_SQL = """WITH a AS (SELECT path, content FROM lake_objects
  WHERE starts_with(path, 'analyses/') AND path LIKE '%.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
  ORDER BY split_part(path, '/', -1) DESC LIMIT 5)
SELECT path, json_extract_string(content, '$.title') AS title, json_extract_string(content, '$.chat_id') AS chat_id,
  coalesce(json_extract_string(content, '$.analysis'), json_extract_string(content, '$.content')) AS content,
  CASE WHEN json_type(content, '$.symbols') = 'ARRAY' THEN json_extract_string(content, '$.symbols[*]') END AS symbols
FROM a"""

MIRROR_LAKE_SQL = """SELECT path, CAST(octet_length(encode(content)) AS BIGINT) AS length, sha256(content) AS sha256
FROM lake_objects"""
