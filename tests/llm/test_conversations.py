"""Repairs of small made-up conversations, against a search over all edits."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from barworks.llm import conversations as c


def plain_repair(symbols):
    """Cheapest edits by trying every one at every row."""
    allowed = re.compile("(s?(ua)+)?").fullmatch

    @lru_cache(maxsize=None)
    def best(i, last, any_rows):
        # last: initial of the last row that stays; what may follow depends on nothing else
        options = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        turn = "a" if last == "u" else "u"
        if any_rows < 3:
            options.append(step(2, "I", best(i, turn, any_rows + 1)))
        if i < len(symbols):
            symbol = symbols[i]
            options.append(step(3, "D", best(i + 1, last, 0)))
            if symbol != "-":
                cut = symbol.isupper()
                options.append(step(2 + cut, "R", best(i + 1, turn, 0)))
                if symbol.lower() == turn or symbol.lower() == "s" and last == "":
                    options.append(step(cut, "K", best(i + 1, symbol.lower(), 0)))
        return min(options, default=(1 << 30, ""))

    def step(cost, edit, rest):
        return cost + rest[0], edit + rest[1]

    assert allowed("suaua") and not allowed("s")
    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = np.random.default_rng(4)
    for n in range(400):
        symbols = "".join(draw.choice(list("suaxSUAX-"), n % 12, p=[.05, .3, .3, .05, .03, .1, .1, .02, .05]))
        symbols = "".join(s * int(draw.integers(1, 6)) if draw.random() < .2 else s for s in symbols)
        runs = [(s, len(list(g))) for s, g in groupby(symbols)]
        assert c.cheapest_edits(runs) == plain_repair(symbols), symbols


def test_long_runs_take_few_steps():
    cost, audit = c.cheapest_edits([("s", 1), ("u", 3_000_001), ("a", 1)])
    assert cost == 2 * 1_500_000 and len(audit) == 3_000_003 and audit.count("R") == 1_500_000


def test_rows_are_repaired_in_order(spark):
    # Made-up chats with one fault of each kind.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", " "), (1, 4, "user", "Hi!"), (1, 6, "assistant", "Yes"),
            (1, 6, "assistant", "Yes"), (2, None, "user", "Why?"), (2, None, None, None), (2, 9, "tool", "So."), (None, 1, "assistant", "Bye.")]
    chats = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, id int")
    found, repaired = c.repair_conversations(chats)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (2, 1, 2, 1, 1, 10, "KKDDKD"), 2: (0, 1, 0, 0, 2, 5, "DKR"), None: (0, 0, 0, 0, 0, 2, "IK")}
    stays = repaired.where("edit != 'D'").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("rows"))
    lines = {r.conv_id: "\n".join(f"{x.role}:{x.text}" for x in r.rows) for r in stays.collect()}
    assert lines == {1: "system:Be kind.\nuser:Hi!\nassistant:Yes", 2: "user:Why?\nassistant:So.", None: "user:\nassistant:Bye."}
    want = {r[0]: r[1] for r in spark.createDataFrame(list(lines.items()), "id int, t string").select("id", F.sha2("t", 256)).collect()}
    assert {r[0]: r[1] for r in c.repaired_digests(repaired).collect()} == want


def test_no_conversations(spark):
    found, repaired = c.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == repaired.count() == c.repaired_digests(repaired).count() == 0
