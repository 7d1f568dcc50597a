"""Repairs conversations with the cheapest edits, so that user and assistant take turns.

A conversation is read as a string of symbols, one per row: whose row it is and
what is wrong with it.  Equal neighbours are one run.  The least cost to go
through a row is a small matrix over the states below; the matrix of a run
comes from squared powers that are kept, so a run of any length takes few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barworks.llm.storage import prepare_workers, written

#: What the repaired rows end with: nothing yet, a system, a user or an assistant row.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a row of user or assistant, whichever may follow.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: States in which a conversation may end.
COMPLETE = (START, ASSISTANT)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added for a row that stays although its text is cut off.
CUT_OFF = 1
GONE = "-"
NEVER = 1 << 40
#: Powers of up to 2**12 rows are unrolled from memory.
REMEMBERED = 12

Costs = tuple[int, ...]


def edits(symbol: str, state: int) -> dict[str, tuple[int, int]]:
    """The edits that a row allows in a state: cost and next state of each.

    A symbol is the initial of a role, upper-case for a text that is cut off, or ``GONE`` for a row that must go.
    """
    found = {DELETE: (COSTS[DELETE], state)}
    if symbol != GONE:
        extra = CUT_OFF * symbol.isupper()
        found[REROLE] = COSTS[REROLE] + extra, FOLLOWING[state]
        if state in KEPT.get(symbol.lower(), ()):
            found[KEEP] = COSTS[KEEP] + extra, KEPT[symbol.lower()][state]
    return found


def with_inserts(costs: Costs) -> Costs:
    """Least costs if rows may be inserted first."""
    for _ in STATES:
        costs = tuple(min(c, COSTS[INSERT] + costs[FOLLOWING[s]]) for s, c in enumerate(costs))
    return costs


#: Cost in each state once no row is left.
AT_END = with_inserts(tuple(0 if s in COMPLETE else NEVER for s in STATES))


@lru_cache(maxsize=None)
def power(symbol: str, log2: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other over ``2**log2`` equal rows."""
    if log2 == 0:
        columns = []
        for to in STATES:
            direct = tuple(min([c for c, s in edits(symbol, state).values() if s == to], default=NEVER) for state in STATES)
            columns.append(with_inserts(direct))
        return tuple(zip(*columns, strict=True))
    half = power(symbol, log2 - 1)
    return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)


def before(symbol: str, count: int, after: Costs) -> Costs:
    """Least cost to the end in each state before a run, from those after it."""
    for log2 in range(count.bit_length()):
        if count >> log2 & 1:
            after = tuple(min(c + a for c, a in zip(row, after, strict=True)) for row in power(symbol, log2))
    return after


@lru_cache(maxsize=20_000)
def unroll(symbol: str, log2: int, state: int, after: Costs) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits of ``2**log2`` equal rows, and the state they lead to."""
    if log2:
        half = 1 << log2 - 1
        first, state = unrolled(symbol, half, state, before(symbol, half, after))
        second, state = unrolled(symbol, half, state, after)
        return first + second, state
    total, done = before(symbol, 1, after), ""
    while True:
        left = total[state]
        options = {e: s for e, (c, s) in edits(symbol, state).items() if c + after[s] == left}
        if total[FOLLOWING[state]] + COSTS[INSERT] == left:
            options[INSERT] = FOLLOWING[state]
        edit = min(options)
        done, state = done + edit, options[edit]
        if edit != INSERT:
            return done, state


def unrolled(symbol: str, count: int, state: int, after: Costs) -> tuple[str, int]:
    """``unroll`` for any number of rows.  Only differences of costs matter, so few cases are remembered."""
    parts = []
    while count:
        log2 = min(count.bit_length() - 1, REMEMBERED)
        count -= 1 << log2
        tail = before(symbol, count, after)
        part, state = unroll(symbol, log2, state, tuple(c - min(tail) for c in tail))
        parts.append(part)
    return "".join(parts), state


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost of a repair and its edits in order; of equally cheap ones, the first in the alphabet."""
    after = [AT_END]
    for symbol, count in reversed(runs):
        after.append(before(symbol, count, after[-1]))
    cost, audit, state = after.pop()[START], [], START
    for symbol, count in runs:
        done, state = unrolled(symbol, count, state, after.pop())
        audit.append(done)
    while state not in COMPLETE:
        audit.append(INSERT)
        state = FOLLOWING[state]
    return cost, "".join(audit)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[list]]]:
    """Rows without their first column, grouped by it."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def _judge(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest repair of each conversation; its rows come in order."""
    for conversation, rows in _conversations(batches):
        turns, first, last, illegal, previous = 0, None, None, 0, None
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        runs: list[tuple[str, int]] = []
        for _, turn, initial, fault, copies in rows:
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            repeats = copies - 1
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            illegal += repeats * (initial + initial not in ("su", "ua", "au"))
            previous = initial
            if fault:
                faults[fault] += 1
            faults["blank" if fault == "blank" else "duplicate"] += repeats
            known = initial if initial in KEPT else "x"
            symbol = GONE if fault in ("blank", "duplicate") else known.upper() if fault else known
            for s, n in ((symbol, 1), (GONE, repeats)):
                if n and runs and runs[-1][0] == s:
                    runs[-1] = s, runs[-1][1] + n
                elif n:
                    runs.append((s, n))
        cost, audit = cheapest_edits(runs)
        gaps = last - first + 1 - turns if turns else 0
        values = (conversation, gaps, *faults.values(), illegal, cost, audit)
        yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows of each conversation after its edits, which come first in its rows."""
    out: list[tuple] = []

    def ready() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(schema)
        batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        out.clear()
        return batch

    for conversation, rows in _conversations(batches):
        audit, state = next(rows)[1], START
        for place, edit in enumerate(audit):
            role = text = None
            if edit != INSERT:
                _, _, role, text = next(rows)
            if edit == KEEP:
                state = KEPT[role[0]][state]
            elif edit != DELETE:
                state = FOLLOWING[state]
                role, text = "user" if state == USER else "assistant", text or ""
            out.append((conversation, place, edit, role, text))
            if len(out) >= size:
                yield ready()
    yield ready()


def repair_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation and repair it at the least cost.

    A repaired conversation may begin with a system row; then user and assistant
    take turns, and the assistant has the last word.  Blank rows and repeated
    ones (role and text seen before) are deleted.  Rows count in the order of their
    turn, null first; rows of one turn by role and a hash of their text.  A null role
    or text counts as one space, null ids are one conversation, and an empty table gives empty results.

    Returns two tables.  The first has one row per conversation: its id, ``gaps`` (turns missing between
    the first and the last), the number of ``blank``, ``duplicate`` and ``truncated`` rows and of
    ``illegal`` neighbours, the ``cost``, and the ``audit``: a letter for each edit in order, of
    delete, insert, keep and rerole.  The second has one row per edit, also for deleted rows: id, ``place``, ``edit``, ``role`` and ``text``.  Those of
    a conversation follow each other in order in one partition.
    """
    spark, id_type = messages.sparkSession, messages.schema[id_col].dataType.simpleString()
    prepare_workers(spark)
    rows = messages.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                           *(F.coalesce(c, F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    rows = rows.withColumn("same", F.unhex(F.sha2(F.to_json(F.struct("id", "role", "text")), 256)))
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank") \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    # Equal rows of one turn are counted before any shuffle, and texts stay behind.
    counted = rows.groupBy("id", "turn", "role", "same").agg(F.first(fault).alias("fault"), F.count(F.lit(1)).alias("copies"))
    first = counted.groupBy("same").agg(F.min(F.struct("turn")).alias("first"))
    seen = (F.struct("turn") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    symbols = counted.join(first, "same").withColumn("fault", F.when(seen, "duplicate").otherwise(F.col("fault"))) \
        .repartition("id").sortWithinPartitions("id", "turn", "role", "same") \
        .select("id", "turn", F.substring("role", 1, 1), "fault", "copies")
    kind = f"id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    judged_schema = to_arrow_schema(spark.createDataFrame([], kind).schema)
    judged = written(symbols.mapInArrow(partial(_judge, schema=judged_schema), kind), "conversation-faults")

    texts = rows.select("id", F.lit(True).alias("text_row"), "turn", "role", "same", "text")
    audits = judged.select("id", F.lit(False).alias("text_row"), F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"),
                           F.lit(None).cast("binary").alias("same"), F.lit(None).cast("string").alias("text"))
    kind = f"id {id_type}, place long, edit string, role string, text string"
    repaired = audits.unionByName(texts).repartition("id").sortWithinPartitions("id", "text_row", "turn", "role", "same") \
        .select("id", "role", "role", "text") \
        .mapInArrow(partial(_apply, schema=to_arrow_schema(spark.createDataFrame([], kind).schema)), kind)
    return judged.withColumnRenamed("id", id_col), repaired.withColumnRenamed("id", id_col)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: ``role:text`` of its rows, joined by line feeds.

    Takes the second table of ``repair_conversations`` as it comes.  A conversation is hashed
    row by row, so one of any length fits.
    """
    id_col = repaired.columns[0]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in _conversations(batches):
            total, gap = hashlib.sha256(), ""
            for _, _, edit, role, text in rows:
                if edit != DELETE:
                    total.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
            yield pa.record_batch([pa.array([conversation], id_type), pa.array([total.hexdigest()])], names=[id_col, "repaired_sha256"])

    id_type = to_arrow_schema(repaired.select(id_col).schema)[0].type
    return repaired.mapInArrow(digest, f"`{id_col}` {repaired.schema[id_col].dataType.simpleString()}, repaired_sha256 string")
