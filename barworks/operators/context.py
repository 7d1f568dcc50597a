"""Question context: mentioned symbols, recent bars, period change, transcripts.

Questions are rows; every per-question step is a join or a window keyed by
the question, so all questions of a run are answered by one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.formatting import format_bar_line
from barworks.functions.text import mentioned_symbols
from barworks.operators.ranking import newest_per_group


def questions(messages: DataFrame) -> DataFrame:
    """User messages; a message logged twice counts twice."""
    return messages.where(~F.col("is_bot"))


def question_symbols(qs: DataFrame, watch: Sequence[str]) -> DataFrame:
    """One row per (question, mentioned symbol)."""
    return qs.select("message_id", F.explode(mentioned_symbols("message_text", watch)).alias("symbol"))


def recent_bars(qs: DataFrame, legacy: DataFrame, watch: Sequence[str], n: int = 50) -> DataFrame:
    """Per question, the ``n`` newest legacy bars across its mentioned symbols (not ``n`` each).

    Each symbol can contribute at most ``n`` rows, so the legacy side is cut
    to ``n`` rows per watch-list symbol first; that side is then bounded by
    ``n`` times the watch-list size and is broadcast to the questions.
    """
    wl = F.broadcast(legacy.sparkSession.createDataFrame([(s,) for s in watch], "symbol string"))
    per_symbol = newest_per_group(legacy.join(wl, "symbol", "left_semi")
                                  .select("symbol", "timestamp", "open", "high", "low", "close", "volume"),
                                  ["symbol"], n).drop("rank")
    pairs = question_symbols(qs, watch).join(F.broadcast(per_symbol), "symbol")
    w = Window.partitionBy("message_id").orderBy(F.col("timestamp").desc(), F.col("symbol").asc())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_bars_per_symbol(recent: DataFrame, n: int = 5) -> DataFrame:
    """Per question and symbol, the ``n`` newest of its recent bars."""
    return newest_per_group(recent.drop("rank"), ["message_id", "symbol"], n)


def period_change(recent: DataFrame) -> DataFrame:
    """Percent change from oldest to newest close per question and symbol (two or more rows)."""
    agg = recent.groupBy("message_id", "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("close", "timestamp").alias("first_close"),
        F.max_by("close", "timestamp").alias("last_close"))
    ok = (F.col("n") >= 2) & F.col("first_close").isNotNull() & F.col("last_close").isNotNull() \
        & (F.col("first_close") != 0)
    return agg.where(ok).select("message_id", "symbol",
                                ((F.col("last_close") - F.col("first_close")) / F.col("first_close") * 100)
                                .alias("change_pct"))


def market_context(recent: DataFrame, shown: int = 5) -> DataFrame:
    """Per question, a text block: row count, then per symbol its newest bars and period change.

    Symbols appear in order of their newest bar; lines are newest first.
    """
    top = top_bars_per_symbol(recent, shown).withColumn("line", format_bar_line())
    change = period_change(recent)
    first_seen = recent.groupBy("message_id", "symbol").agg(F.min("rank").alias("first_rank"))
    lines = top.groupBy("message_id", "symbol").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))), lambda x: x["line"]),
                     "\n").alias("lines"))
    blocks = (lines.join(first_seen, ["message_id", "symbol"])
              .join(change, ["message_id", "symbol"], "left")
              .withColumn("block", F.concat(
                  F.col("symbol"), F.lit(":\n"), F.col("lines"),
                  F.when(F.col("change_pct").isNotNull(),
                         F.concat(F.lit("\nChange over the period: "),
                                  F.format_string("%.2f", F.col("change_pct")), F.lit("%")))
                  .otherwise(F.lit("")))))
    counts = recent.groupBy("message_id").agg(F.count(F.lit(1)).alias("n_rows"))
    per_q = blocks.groupBy("message_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first_rank", "block"))),
                                 lambda x: x["block"]), "\n\n").alias("body"))
    return per_q.join(counts, "message_id").select(
        "message_id",
        F.concat(F.lit("Recent market data ("), F.col("n_rows").cast("string"), F.lit(" rows):\n\n"),
                 F.col("body")).alias("context"))


def history_transcript(messages: DataFrame) -> DataFrame:
    """Per message, the earlier messages of its chat as ``User: …`` / ``AI: …`` lines."""
    w = (Window.partitionBy("chat_id").orderBy("turn", "message_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    line = F.concat(F.when(F.col("is_bot"), F.lit("AI: ")).otherwise(F.lit("User: ")), F.col("message_text"))
    return messages.select("message_id", F.coalesce(F.array_join(F.collect_list(line).over(w), "\n"), F.lit(""))
                           .alias("history"))


def first_answers(messages: DataFrame) -> DataFrame:
    """The bot message per (chat, turn), the smallest id when it was logged twice."""
    bots = messages.where(F.col("is_bot"))
    agg = bots.groupBy("chat_id", "turn").agg(
        F.min_by(F.struct("message_id", "message_text", "created_at"), F.col("message_id")).alias("a"))
    return agg.select("chat_id", "turn", F.col("a.message_id").alias("answer_id"),
                      F.col("a.message_text").alias("answer_text"), F.col("a.created_at").alias("answered_at"))


def choose_context(qs: DataFrame, has_vectors: bool, recent: DataFrame) -> DataFrame:
    """``vector`` when the question has an embedding and the store has vectors, else ``table``
    when its recent bars are non-empty, else ``none``."""
    with_bars = recent.select("message_id").distinct().withColumn("_bars", F.lit(True))
    j = qs.select("message_id", "embedding").join(with_bars, "message_id", "left")
    ctx = (F.when(F.lit(has_vectors) & F.col("embedding").isNotNull(), "vector")
           .when(F.col("_bars"), "table").otherwise("none"))
    return j.select("message_id", ctx.alias("context")).withColumn("used_crawled_data", F.col("context") != "none")
