"""Text matching and rendering for questions, answers and prompts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _universe(watch: Sequence[str]) -> Column:
    return F.array(*[F.lit(s) for s in watch]).cast("array<string>")


def mentioned_symbols(text: Column | str, watch: Sequence[str], default_count: int = 4) -> Column:
    """Watch-list symbols occurring in ``text`` as case-insensitive substrings, in list order.

    If none occurs, the first ``default_count`` symbols of the list.  Plain
    substring matching means a one-letter symbol matches inside any word.
    """
    low = F.lower(_col(text))
    hits = F.filter(_universe(watch), lambda s: low.contains(F.lower(s)))
    return F.when(F.size(hits) > 0, hits).otherwise(F.slice(_universe(watch), 1, default_count))


def tag_symbols(text: Column | str, watch: Sequence[str]) -> Column:
    """Watch-list symbols occurring in ``text`` as case-sensitive substrings; may be empty."""
    t = _col(text)
    return F.filter(_universe(watch), lambda s: t.contains(s))


def classify_time_period(text: Column | str) -> Column:
    """``hourly`` if the text mentions it, else ``daily`` if it does, else ``short-term``."""
    low = F.lower(_col(text))
    return F.when(low.contains("hourly"), "hourly").when(low.contains("daily"), "daily").otherwise("short-term")


def json_object(body: Column | str) -> Column:
    """Fields of a JSON object as a map of texts, NULL if the text is anything else.

    Spark's own parser stops after the first value.  Here a marked object follows the text in an
    array; text behind the object makes the array invalid or moves the mark.
    """
    found = F.from_json(F.concat(F.lit("["), _col(body), F.lit(', {"end of text": ""}]')), "array<map<string,string>>")
    return F.when((F.size(found) == 2) & F.map_contains_key(found[1], "end of text"), found[0])


REPLY_TEXT_PATH = "$.candidates[0].content.parts[0].text"


def reply_text(body: Column | str) -> Column:
    """Text of the first part of the first candidate of a model reply, NULL if absent."""
    return F.get_json_object(_col(body), REPLY_TEXT_PATH)


def extract_completion(body: Column | str) -> Column:
    """The reply's answer text when present, else the reply unchanged."""
    return F.coalesce(reply_text(body), _col(body))


def analysis_title(ts: Column | str) -> Column:
    return F.concat(F.lit("Stock Analysis - "), F.date_format(_col(ts), "yyyy-MM-dd HH:mm"))


# Prompt templates.  Inserted text is concatenated, never re-formatted, so
# braces or percent signs in a question cannot expand.
ANALYST_TEMPLATE = (
    "You are a market analyst. Answer the question using the market data below.\n\n",
    "Market data:\n", "{context}", "\n\n",
    "Conversation so far:\n", "{history}", "\n\n",
    "Question: ", "{question}", "\n",
    "Answer with the figures that support your view.",
)
FALLBACK_TEMPLATE = (
    "You are a market analyst. No market data is available for this question, so say so ",
    "and answer from general knowledge.\n\n",
    "Conversation so far:\n", "{history}", "\n\n",
    "Question: ", "{question}", "\n",
)


def _fill(template: Sequence[str], values: dict[str, Column]) -> Column:
    parts = [values[p[1:-1]] if p.startswith("{") and p.endswith("}") else F.lit(p) for p in template]
    return F.concat(*parts)


def render_prompt(context: Column | str, history: Column | str, question: Column | str) -> Column:
    """Analyst prompt when there is context, else the fallback prompt."""
    c, h, q = _col(context), F.coalesce(_col(history), F.lit("")), _col(question)
    return F.when(c.isNotNull() & (c != ""), _fill(ANALYST_TEMPLATE, {"context": c, "history": h, "question": q})) \
        .otherwise(_fill(FALLBACK_TEMPLATE, {"history": h, "question": q}))
