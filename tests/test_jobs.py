"""Jobs without a fixed reference statement: checked against brute force, round trips and tolerances."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from barworks.operators import vectors
from barworks.plans import bars, chat, lake, requests
from barworks.plans import vectors as pv
from barworks.sources.lake import snapshot_manifest
from barworks.sources.tables import read_table
from tests.compare import compare, duck


def _tables(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_similarity_search_matches_brute_force_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    docs = [(i, rng.normal(size=4).astype(float).tolist()) for i in range(40)]
    docs += [(40, [0.0, 0.0, 0.0, 0.0]), (41, None), (42, [1.0, 2.0])]   # zero, missing and short vectors
    docs += [(43, docs[5][1]), (44, docs[5][1])]                          # exact ties
    qs = [(100 + i, rng.normal(size=4).astype(float).tolist()) for i in range(9)] + [(200, docs[5][1])]
    ddf = spark.createDataFrame(docs, "doc_id long, embedding array<float>")
    qdf = spark.createDataFrame(qs, "message_id long, embedding array<float>")
    got = {(r.message_id, r.rank): r.doc_id for r in vectors.similarity_search(qdf, ddf, 5).collect()}
    dvec = {i: np.array(v, dtype=np.float32).astype(float) for i, v in docs if v is not None and len(v) == 4
            and any(v)}
    for qid, v in qs:
        q = np.array(v, dtype=np.float32).astype(float)
        scored = sorted(dvec, key=lambda i: (-float(q @ dvec[i] / (np.linalg.norm(q) * np.linalg.norm(dvec[i]))), i))
        assert [got[(qid, r)] for r in range(1, 6)] == scored[:5]


def test_cosine_and_euclidean_rank_differently(spark):
    ddf = spark.createDataFrame([(1, [10.0, 0.0]), (2, [1.0, 1.0])], "doc_id long, embedding array<float>")
    qdf = spark.createDataFrame([(9, [1.0, 0.0])], "message_id long, embedding array<float>")
    assert vectors.knn(qdf, ddf, 1, "cosine").first().doc_id == 1
    assert vectors.knn(qdf, ddf, 1, "l2").first().doc_id == 2


def test_blocked_search_equals_single_block(spark, data_root, monkeypatch):
    tables = _tables(data_root)
    whole = sorted(tuple(r) for r in pv.similarity_search(spark, tables).collect())
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 37)
    monkeypatch.setattr(vectors, "DOC_BLOCK", 23)
    blocked = sorted(tuple(r) for r in pv.similarity_search(spark, tables).collect())
    assert [r[:3] for r in whole] == [r[:3] for r in blocked]


def _largest_array(left, right, monkeypatch):
    """Most cells of any array of scores while one block of questions meets one of documents."""
    sizes, add = [], vectors._Best.add
    monkeypatch.setattr(vectors._Best, "add", lambda best, rows, ids, docs: (sizes.append(len(rows) * len(ids)), add(best, rows, ids, docs)))
    found = vectors._search(3, "cosine", None)(left, right)
    return max(sizes), found


def test_a_search_task_scores_in_tiles_and_survives_many_copies(monkeypatch):
    rng = np.random.default_rng(5)
    docs = np.vstack([rng.normal(size=(9000, 4)), np.ones((9000, 4))])  # half of them are copies of one vector
    questions = np.vstack([rng.normal(size=(600, 4)), np.ones((1, 4))])
    left, right = (pa.table({"id": np.arange(len(v)), "v": list(v)}) for v in (questions, docs))
    largest, found = _largest_array(left, right, monkeypatch)
    assert largest <= vectors.CHUNK * vectors.TILE
    unit = docs / np.linalg.norm(docs, axis=1)[:, None]
    hits = {}
    for q, d in zip(found["qid"].to_pylist(), found["did"].to_pylist(), strict=True):
        hits.setdefault(q, []).append(d)
    assert hits[600] == [9000, 9001, 9002]
    for q in range(0, 600, 50):
        assert hits[q] == np.lexsort((np.arange(len(docs)), -(unit * questions[q]).sum(axis=1).round(12)))[:3].tolist()


def test_retrieved_texts_are_the_same_from_many_blocks(spark, data_root, monkeypatch):
    tables = _tables(data_root)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 37)
    monkeypatch.setattr(vectors, "DOC_BLOCK", 23)
    monkeypatch.setattr(vectors, "TILE", 7)
    assert not compare(pv.retrieved_context(spark, tables), pv.RETRIEVED_CONTEXT_SQL, tables)


def test_an_index_search_hands_each_question_on_once_per_block(spark, monkeypatch):
    """However many cells a question probes, its row isn't copied for each."""
    rng = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(300)], "doc_id long, embedding array<float>")
    cells, centroids = vectors.ivf_cells(rows, 16, max_iter=5, sample=0.5)
    assert cells.count() == 300
    seen = []
    monkeypatch.setattr(vectors, "_block_ids", lambda n, ids=vectors._block_ids: (seen.append(n), ids(n))[1])
    questions = rows.withColumnRenamed("doc_id", "message_id")
    found = vectors.ivf_search(questions, rows, cells, centroids, 1, nprobe=16).collect()
    assert seen[0] == 1 and all(r.message_id == r.doc_id and r.distance == 0 for r in found) and len(found) == 300


def test_ivf_search_recall_and_true_distances(spark, data_root):
    tables = _tables(data_root, "sf0.1")
    truth = {}
    for mid, _rank, doc, _dist in duck(tables).execute(pv.EXACT_L2_SQL).fetchall():
        truth.setdefault(mid, set()).add(doc)
    got = pv.ivf_search(spark, tables).collect()
    found = {}
    for r in got:
        found.setdefault(r.message_id, set()).add(r.doc_id)
    recall = sum(len(found.get(q, set()) & s) / len(s) for q, s in truth.items()) / len(truth)
    assert recall >= 0.9
    assert max(sum(1 for r in got if r.message_id == q) for q in found) <= 5


def test_ivf_cells_are_a_fixed_point(spark, data_root):
    docs = read_table(spark, _tables(data_root), "retrieval_docs")
    cells, cents = vectors.ivf_cells(docs, 8)
    emb = {r.doc_id: np.array(r.embedding, dtype=float) for r in docs.where("embedding IS NOT NULL").collect()}
    assign = {r.doc_id: r.cell for r in cells.collect()}
    c = np.array(cents)
    for d, v in emb.items():
        assert int(np.argmin(((c - v) ** 2).sum(axis=1))) == assign[d]
    for k in set(assign.values()):
        members = np.array([emb[d] for d, cell in assign.items() if cell == k])
        assert np.allclose(members.mean(axis=0), c[k], atol=1e-6)


def test_bar_service_json_parses_back_to_the_bar_values(spark, data_root):
    tables = _tables(data_root)
    got = requests.bar_query_service(spark, tables)
    expect = duck(tables).execute(requests.BAR_QUERY_SERVICE_ROWS_SQL).fetchall()
    keyed = {(r[0], r[1]): r for r in expect}
    rows = got.collect()
    assert len(rows) == len(expect)
    for r in rows:
        e = keyed[(r.request_id, r.position)]
        assert (r.timeframe_used, r.source, r.timestamp) == (e[2], e[3], e[4])
        j = json.loads(r.json)
        assert list(j) == ["timestamp", "open", "high", "low", "close", "volume"]
        assert j["timestamp"] == e[4].isoformat()
        for k, v in zip(["open", "high", "low", "close", "volume"], e[5:]):
            assert j[k] == v or (j[k] is None and (v is None or math.isnan(v)))


def test_written_objects_read_back_equal(spark, data_root):
    tables = _tables(data_root, "odd")
    back = chat.write_objects(spark, tables)
    assert not compare(back, chat.WRITE_OBJECTS_SQL, tables)


def test_market_context_lists_bar_lines(spark, data_root):
    ctx = chat.market_context(spark, _tables(data_root)).first().context
    assert ctx.startswith("Recent market data (") and ": Open $" in ctx


def test_records_on_a_given_day(spark, data_root):
    from barworks.sources import quotes
    q = quotes.read_quote_snapshots(read_table(spark, _tables(data_root), "quote_objects"))
    day = q.where("last_updated IS NOT NULL").first().last_updated.date()
    got = quotes.records_updated_on(q, day).collect()
    assert got and all(r.last_updated.date() == day for r in got)
    assert quotes.records_updated_on(q, dt.date(1999, 1, 1)).count() == 0


def test_core_plans_stay_in_the_jvm(spark, data_root):
    tables = _tables(data_root)
    for job in (bars.add_indicators, bars.latest_bars, bars.series_counts, lake.scan_lake, requests.bar_query_service):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = bars.latest_bars_with_indicators(spark, _tables(data_root))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timeframe), EqualTo(timeframe,hourly)]" in plan
    assert "sma_20:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fetch_with_a_client_drops_empty_results_and_keeps_failures(spark):
    import pandas as pd

    from barworks.sources import provider

    def client(symbol, interval, lookback):
        # made-up provider replies for the test
        if symbol == "EMPTY":
            return pd.DataFrame()
        if symbol == "DOWN":
            raise ConnectionError("provider unreachable")
        return pd.DataFrame({"Datetime": ["2024-01-02 09:30:00-05:00", "2024-01-02 10:30:00-05:00"],
                             "Open": [1.0, 2.0], "High": [2.0, 3.0], "Low": [0.5, 1.5],
                             "Close": [1.5, 2.5], "Volume": [10, 20]})

    reqs = spark.createDataFrame([("AAA", "1h", "60d"), ("EMPTY", "1h", "60d"), ("DOWN", "1d", "1y")],
                                 "symbol string, interval string, lookback string")
    rows = provider.fetch_bars(reqs, client, partitions=2).collect()
    good = [r for r in rows if r.error is None]
    assert sorted(r.bar_time for r in good) == ["2024-01-02 09:30:00-05:00", "2024-01-02 10:30:00-05:00"]
    assert [(r.symbol, r.error) for r in rows if r.error] == [("DOWN", "provider unreachable")]
    assert not [r for r in rows if r.symbol == "EMPTY"]


def test_caller_encoder_runs_in_arrow_batches(spark):
    import numpy as np

    def encode(texts):
        return np.array([[len(t), t.count(" "), 1.0] for t in texts])

    df = spark.createDataFrame([("a b c",), ("",), (None,)], "t string")
    got = [list(r.e) for r in df.select(vectors.encoder_udf(encode, 3)("t").alias("e")).collect()]
    assert got == [[5.0, 2.0, 1.0], [0.0, 0.0, 1.0], [0.0, 0.0, 1.0]]


def test_offline_embedding_is_unit_length(spark, data_root):
    emb = pv.embed_text(spark, _tables(data_root)).where("source = 'document'").limit(20).collect()
    for r in emb:
        n = float(np.linalg.norm(np.array(r.embedding, dtype=float)))
        assert n == pytest.approx(1.0, abs=1e-5) or n == 0.0


def test_json_rows_parse_back_to_the_stored_values(spark, data_root):
    tables = _tables(data_root, "odd")
    rows = {r.id: r for r in read_table(spark, tables, "warehouse_bars").collect()}
    for r in bars.to_json_rows(spark, tables).collect():
        j = json.loads(r.json)
        src = rows[r.id]
        assert j["timestamp"] == src.timestamp.isoformat()
        for k in ("open", "high", "low", "close", "volume"):
            v = getattr(src, k)
            assert k in j and (j[k] == v or (j[k] is None and v is None) or (isinstance(v, float) and math.isnan(v)))


def test_quarantine_agrees_with_classification(spark, data_root):
    from barworks.plans import provider as pp
    tables = _tables(data_root, "odd")
    status = {r.payload_id: r for r in pp.classify_payloads(spark, tables).collect()}
    quarantined = {r.payload_id: r.reason for r in pp.payload_quarantine(spark, tables).collect()}
    accepted = {r.payload_id for r in pp.payload_ingest(spark, tables).collect()}
    payloads = read_table(spark, tables, "provider_payloads").collect()
    assert set(quarantined) | accepted == {p.payload_id for p in payloads} and not set(quarantined) & accepted
    for pid, reason in quarantined.items():
        s = status[pid].status
        assert reason == s or reason in ("missing_series", "bad_value") or (s == "ok" and reason != "ok")


def test_prompts_carry_the_question_and_its_context(spark, data_root):
    tables = _tables(data_root)
    prompts = {r.message_id: r.prompt for r in chat.render_prompt(spark, tables).collect()}
    ctx = {r.message_id: r.context for r in chat.market_context(spark, tables).collect()}
    msgs = {r.message_id: r.message_text for r in read_table(spark, tables, "chat_messages").where("NOT is_bot")
            .collect()}
    assert set(prompts) == set(msgs)
    for mid, p in prompts.items():
        assert ("Question: " + msgs[mid]) in p
        if mid in ctx:
            assert ctx[mid] in p and p.startswith("You are a market analyst. Answer")
        else:
            assert "No market data is available" in p
