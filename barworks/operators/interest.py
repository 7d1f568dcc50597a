"""Which symbols chat questions name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Everything but letters and digits of any script separates words.
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def symbol_interest(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per symbol and UTC day, the questions that name it as a whole word and their chats.

    Case does not matter.  A question logged twice counts once, on its first
    day.  Questions meet symbols on a shared word, so no question is compared
    with every symbol; a symbol of several words (``BRK.B``) is then looked up
    as a whole.  A symbol without letters or digits is never named.
    """
    asked = messages.where(~F.col("is_bot")).groupBy("chat_id", "turn", "message_text") \
        .agg(F.min("created_at").alias("asked_at"))
    text = F.lower("message_text")
    words = asked.select("chat_id", F.to_date("asked_at").alias("day"), text.alias("text"),
                         F.explode(F.array_distinct(F.split(text, BETWEEN_WORDS))).alias("word"))
    low = F.lower("symbol")
    first_word = F.try_element_at(F.filter(F.split(low, BETWEEN_WORDS), lambda w: w != ""), F.lit(1))
    named = symbols.select("symbol", low.alias("low"), first_word.alias("word")).distinct()
    whole = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), F.col("low"), F.lit(r"\E(?![\p{L}\p{Nd}])"))
    return words.join(named, "word").where((F.col("word") == F.col("low")) | F.rlike("text", whole)) \
        .groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("questions"), F.countDistinct("chat_id").alias("chats"))
