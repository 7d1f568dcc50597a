"""Jobs over chat messages, model replies and saved analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions import text
from barworks.operators import analyses as an
from barworks.operators import context
from barworks.session import scratch_path
from barworks.sources import sinks
from barworks.sources.tables import read_table, watch_list_values


def _msgs(spark, d):
    return read_table(spark, d, "chat_messages")


def _watch(spark, d):
    return watch_list_values(read_table(spark, d, "symbols"))


def mentioned_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-list symbols each question mentions, else the first four."""
    w = _watch(spark, tables_dir)
    return context.questions(_msgs(spark, tables_dir)).select(
        "message_id", text.mentioned_symbols("message_text", w).alias("symbols"))


def tag_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-list symbols occurring case-sensitively in each answer."""
    w = _watch(spark, tables_dir)
    return _msgs(spark, tables_dir).where("is_bot").select("message_id", text.tag_symbols("message_text", w)
                                                          .alias("tags"))


def classify_time_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly / daily / short-term label of each answer."""
    return _msgs(spark, tables_dir).where("is_bot").select(
        "message_id", text.classify_time_period("message_text").alias("time_period"))


def extract_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer text of every raw model reply, else the reply unchanged."""
    return read_table(spark, tables_dir, "model_replies").select(
        "reply_id", text.extract_completion("body").alias("text"))


def history_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the transcript of the earlier messages of its chat."""
    return context.history_transcript(_msgs(spark, tables_dir))


def _recent(spark, d):
    w = _watch(spark, d)
    return context.recent_bars(context.questions(_msgs(spark, d)), read_table(spark, d, "legacy_bars"), w)


def recent_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, the 50 newest legacy bars across its mentioned symbols."""
    return _recent(spark, tables_dir).select("message_id", "rank", "symbol", "timestamp", "close")


def top_bars_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question and symbol, the five newest of its recent bars."""
    return context.top_bars_per_symbol(_recent(spark, tables_dir)).select(
        "message_id", "symbol", F.col("rank").cast("int"), "timestamp")


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question and symbol, percent change over its recent bars."""
    return context.period_change(_recent(spark, tables_dir))


def market_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, the text block of its recent bars per symbol."""
    return context.market_context(_recent(spark, tables_dir))


def _has_vectors(spark, d) -> bool:
    return read_table(spark, d, "retrieval_docs").where("embedding IS NOT NULL").limit(1).count() > 0


def choose_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, whether its answer uses vector hits, table bars or no data."""
    qs = context.questions(_msgs(spark, tables_dir))
    return context.choose_context(qs, _has_vectors(spark, tables_dir), _recent(spark, tables_dir))


def analysis_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved-analysis fields of every answered question."""
    return an.analysis_record(_msgs(spark, tables_dir), _watch(spark, tables_dir))


def append_messages(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The question and answer rows each answered reply adds; appended to a message table."""
    rows = an.new_message_rows(_msgs(spark, tables_dir), read_table(spark, tables_dir, "model_replies"))
    path = table_path or scratch_path(spark, "messages")
    sinks.append_table(rows, path)
    return spark.read.parquet(path) if table_path is None else rows


def write_analyses(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                   json_dir: str | None = None) -> DataFrame:
    """One analysis per answered reply, appended to the analysis table and written as JSON."""
    recs = an.analyses_from_replies(_msgs(spark, tables_dir), read_table(spark, tables_dir, "model_replies"),
                                    _watch(spark, tables_dir))
    tp = table_path or scratch_path(spark, "analyses")
    jd = json_dir or scratch_path(spark, "analyses-json")
    sinks.write_analyses(recs, tp, jd)
    return spark.read.parquet(tp) if table_path is None else recs


def recent_analyses(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest saved analyses."""
    return an.recent_analyses(read_table(spark, tables_dir, "analyses"), n)


def search_analyses(spark: SparkSession, tables_dir: str, q: str = "breakout", within: int = 10) -> DataFrame:
    """Case-insensitive search of the newest analyses' content."""
    return an.search_analyses(read_table(spark, tables_dir, "analyses"), q, within)


def analyses_for_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyses tagged with any watch-list symbol."""
    return an.analyses_for_symbols(read_table(spark, tables_dir, "analyses"), _watch(spark, tables_dir))


def write_objects(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Analyses written as text, JSON and CSV objects, read back from the JSON form."""
    df = read_table(spark, tables_dir, "analyses").select("id", "chat_id", "title", "content", "symbols",
                                                          "time_period", "created_at")
    paths = sinks.write_objects(df, root or scratch_path(spark, "objects"))
    return sinks.read_json_objects(spark, paths["json"], df.schema)


def render_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt per question: analyst template over its market context and history, else fallback."""
    qs = context.questions(_msgs(spark, tables_dir)).select("message_id", "message_text")
    ctx = market_context(spark, tables_dir)
    hist = history_transcript(spark, tables_dir)
    j = qs.join(ctx, "message_id", "left").join(hist, "message_id", "left")
    return j.select("message_id", text.render_prompt("context", "history", "message_text").alias("prompt"))


# ---------------------------------------------------------------- reference SQL

_WL = "(SELECT list(symbol ORDER BY watch_rank, symbol) FROM symbols WHERE watch_rank IS NOT NULL)"
_MENTIONED = (f"CASE WHEN len(list_filter({_WL}, lambda s: contains(lower(message_text), lower(s)))) > 0 "
              f"THEN list_filter({_WL}, lambda s: contains(lower(message_text), lower(s))) ELSE {_WL}[1:4] END")

MENTIONED_SYMBOLS_SQL = f"SELECT message_id, {_MENTIONED} AS symbols FROM chat_messages WHERE NOT is_bot"

TAG_SYMBOLS_SQL = f"""SELECT message_id, list_filter({_WL}, lambda s: contains(message_text, s)) AS tags
FROM chat_messages WHERE is_bot"""

_PERIOD = """CASE WHEN contains(lower({x}), 'hourly') THEN 'hourly' WHEN contains(lower({x}), 'daily') THEN 'daily'
  ELSE 'short-term' END"""

CLASSIFY_TIME_PERIOD_SQL = f"""SELECT message_id, {_PERIOD.format(x='message_text')} AS time_period
FROM chat_messages WHERE is_bot"""

_REPLY = "CASE WHEN json_valid(body) THEN json_extract_string(body, '$.candidates[0].content.parts[0].text') END"

EXTRACT_COMPLETION_SQL = f"SELECT reply_id, coalesce({_REPLY}, body) AS text FROM model_replies"

HISTORY_TRANSCRIPT_SQL = """SELECT message_id, coalesce(string_agg(CASE WHEN is_bot THEN 'AI: ' ELSE 'User: ' END || message_text, chr(10))
  OVER (PARTITION BY chat_id ORDER BY turn, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS history
FROM chat_messages"""

_RECENT = f"""qs AS (SELECT message_id, unnest({_MENTIONED}) AS symbol FROM chat_messages WHERE NOT is_bot),
rb AS (SELECT * FROM (SELECT q.message_id, l.symbol, l.timestamp, l.close,
                             row_number() OVER (PARTITION BY q.message_id ORDER BY l.timestamp DESC, l.symbol) AS rank
                      FROM qs q JOIN legacy_bars l ON l.symbol = q.symbol) WHERE rank <= 50)"""

RECENT_BARS_SQL = f"WITH {_RECENT} SELECT message_id, CAST(rank AS INTEGER) AS rank, symbol, timestamp, close FROM rb"

TOP_BARS_PER_SYMBOL_SQL = f"""WITH {_RECENT}
SELECT message_id, symbol, CAST(r AS INTEGER) AS rank, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id, symbol ORDER BY timestamp DESC) AS r FROM rb) WHERE r <= 5"""

PERIOD_CHANGE_SQL = f"""WITH {_RECENT},
g AS (SELECT message_id, symbol, count(*) AS n, arg_min(close, timestamp) AS f, arg_max(close, timestamp) AS l
      FROM rb GROUP BY message_id, symbol)
SELECT message_id, symbol, (l - f) / f * 100 AS change_pct FROM g
WHERE n >= 2 AND f IS NOT NULL AND l IS NOT NULL AND f <> 0"""

CHOOSE_CONTEXT_SQL = f"""WITH {_RECENT},
c AS (SELECT m.message_id,
        CASE WHEN m.embedding IS NOT NULL AND EXISTS (SELECT 1 FROM retrieval_docs WHERE embedding IS NOT NULL) THEN 'vector'
             WHEN m.message_id IN (SELECT message_id FROM rb) THEN 'table' ELSE 'none' END AS context
      FROM chat_messages m WHERE NOT m.is_bot)
SELECT message_id, context, context <> 'none' AS used_crawled_data FROM c"""

ANALYSIS_RECORD_SQL = f"""WITH a AS (SELECT chat_id, turn, arg_min(message_text, message_id) AS answer,
                         arg_min(created_at, message_id) AS answered_at
           FROM chat_messages WHERE is_bot GROUP BY chat_id, turn)
SELECT q.message_id, q.chat_id, 'Stock Analysis - ' || strftime(a.answered_at, '%Y-%m-%d %H:%M') AS title,
       q.message_text AS user_question, a.answer AS content,
       list_filter({_WL}, lambda s: contains(a.answer, s)) AS symbols, {_PERIOD.format(x='a.answer')} AS time_period
FROM chat_messages q JOIN a ON a.chat_id = q.chat_id AND a.turn = q.turn + 1 WHERE NOT q.is_bot"""

APPEND_MESSAGES_SQL = f"""WITH r AS (SELECT message_id, {_REPLY} AS text FROM model_replies),
j AS (SELECT m.chat_id, m.turn, m.user_id, m.message_text, r.text FROM r JOIN chat_messages m USING (message_id)
      WHERE r.text IS NOT NULL)
SELECT chat_id, turn, user_id, false AS is_bot, message_text FROM j
UNION ALL SELECT chat_id, turn + 1, user_id, true, text FROM j"""

WRITE_ANALYSES_SQL = f"""WITH r AS (SELECT reply_id, message_id, received_at, {_REPLY} AS text FROM model_replies)
SELECT r.reply_id, m.chat_id, 'Stock Analysis - ' || strftime(r.received_at, '%Y-%m-%d %H:%M') AS title,
       r.text AS content, list_filter({_WL}, lambda s: contains(r.text, s)) AS symbols,
       {_PERIOD.format(x='r.text')} AS time_period, r.received_at AS created_at
FROM r LEFT JOIN chat_messages m USING (message_id) WHERE r.text IS NOT NULL"""

RECENT_ANALYSES_SQL = """SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
  id, title, created_at FROM analyses ORDER BY created_at DESC, id DESC LIMIT 5"""

SEARCH_ANALYSES_SQL = """SELECT id, created_at, title FROM (
  SELECT * FROM analyses ORDER BY created_at DESC, id DESC LIMIT 10) WHERE contains(lower(content), 'breakout')"""

ANALYSES_FOR_SYMBOLS_SQL = f"""WITH w AS (SELECT {_WL} AS wl)
SELECT id, symbols, created_at FROM analyses, w WHERE coalesce(list_has_any(symbols, w.wl), false)"""

WRITE_OBJECTS_SQL = "SELECT id, chat_id, title, content, symbols, time_period, created_at FROM analyses"
