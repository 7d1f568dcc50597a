"""Saved analyses: records built from answers, newest-first lists, search and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.text import analysis_title, classify_time_period, reply_text, tag_symbols
from barworks.operators.context import first_answers, questions
from barworks.operators.ranking import newest_overall


def analysis_record(messages: DataFrame, watch: Sequence[str]) -> DataFrame:
    """Saved-analysis fields for every question answered at the next turn of its chat."""
    qs = questions(messages).select("message_id", "chat_id", "turn", F.col("message_text").alias("user_question"))
    ans = first_answers(messages).withColumn("turn", F.col("turn") - 1)
    j = qs.join(ans, ["chat_id", "turn"])
    return j.select("message_id", "chat_id", analysis_title("answered_at").alias("title"), "user_question",
                    F.col("answer_text").alias("content"), tag_symbols("answer_text", watch).alias("symbols"),
                    classify_time_period("answer_text").alias("time_period"))


def answered_replies(replies: DataFrame) -> DataFrame:
    """Model replies whose body holds an answer text, with that text."""
    return replies.withColumn("text", reply_text("body")).where(F.col("text").isNotNull())


def new_message_rows(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Two rows per answered question: the question, then the answer at the next turn."""
    r = answered_replies(replies).select("message_id", "text")
    q = messages.select("message_id", "chat_id", "turn", "user_id", "message_text")
    j = q.join(r, "message_id")
    pair = F.array(
        F.struct(F.col("turn").alias("turn"), F.lit(False).alias("is_bot"), F.col("message_text").alias("message_text")),
        F.struct((F.col("turn") + 1).alias("turn"), F.lit(True).alias("is_bot"), F.col("text").alias("message_text")))
    return j.select("chat_id", "user_id", F.explode(pair).alias("m")).select(
        "chat_id", F.col("m.turn").cast("long").alias("turn"), "user_id", F.col("m.is_bot").alias("is_bot"),
        F.col("m.message_text").alias("message_text"))


def analyses_from_replies(messages: DataFrame, replies: DataFrame, watch: Sequence[str]) -> DataFrame:
    """One analysis record per reply with an answer text, stamped with the reply time."""
    r = answered_replies(replies)
    j = r.join(messages.select("message_id", "chat_id"), "message_id", "left")
    return j.select("reply_id", "chat_id", analysis_title("received_at").alias("title"),
                    F.col("text").alias("content"), tag_symbols("text", watch).alias("symbols"),
                    classify_time_period("text").alias("time_period"), F.col("received_at").alias("created_at"))


def recent_analyses(analyses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest analyses, ties greater id first; ``position`` 1 = newest."""
    return newest_overall(analyses, n, "created_at", [F.col("id").desc()]).select("position", "id", "title",
                                                                                    "created_at")


def search_analyses(analyses: DataFrame, q: str, within: int | None = 10) -> DataFrame:
    """Analyses among the ``within`` newest whose content contains ``q``, ignoring case.

    ``within=None`` searches every analysis.
    """
    cands = analyses if within is None else newest_overall(analyses, within, "created_at", [F.col("id").desc()])
    return cands.where(F.lower(F.col("content")).contains(F.lit(q.lower()))).select("id", "created_at", "title")


def analyses_for_symbols(analyses: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Analyses tagged with at least one of ``symbols`` (exact match)."""
    wanted = F.array(*[F.lit(s) for s in symbols]).cast("array<string>")
    hit = F.coalesce(F.exists(F.col("symbols"), lambda s: F.array_contains(wanted, s)), F.lit(False))
    return analyses.where(hit).select("id", "symbols", "created_at")
