"""Nearest-neighbour search over embedding columns.

Exact search is a blocked nested loop: questions and documents are hashed
into blocks, each question is replicated to every document block and each
document to every question block, and one task scores one (question block,
document block) pair in small tiles, by matrix products, keeping only its ``k`` best per
question.  A final row-number over at most ``k`` rows per block pair picks
the global top ``k``.  No pair list is materialised, no side is collected,
and block sizes bound the memory of a task whatever the table sizes.

Approximate search (IVF) clusters documents into cells with MLlib k-means and
scores each question only against the documents of its ``nprobe`` nearest
cells.  The same blocks are used: which cells a question probes is found where
it is scored, so it isn't copied once per cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from barworks.session import ship_library

QUERY_BLOCK = 32768
DOC_BLOCK = 32768
#: Questions and documents that are scored at once, and pairs that are compared exactly at once.
CHUNK, TILE, PAIRS = 512, 2048, 1 << 16


def vector_norm(c: str):
    return F.sqrt(F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _blocks(n: int, size: int) -> int:
    return max(1, math.ceil(n / size))


def _block_ids(n: int):
    """Block numbers ``0 .. n-1`` as INT, the same type on both sides of the cogroup."""
    return F.sequence(F.lit(0), F.lit(n - 1)).cast("array<int>")


def _vectors(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Length, ids, vectors and cells (if the rows have any) of the rows of each vector length."""
    lengths = pc.list_value_length(table["v"]).to_numpy()
    for dim in np.unique(lengths):
        rows = table.filter(pa.array(lengths == dim))
        flat = pc.list_flatten(rows["v"]).to_numpy().astype(np.float64)
        cells = rows["cell"].to_numpy() if "cell" in rows.column_names else None
        yield int(dim), rows["id"].to_numpy(), flat.reshape(len(rows), dim), cells


def _first_copies(ids: np.ndarray, vecs: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that can't be among ``k`` best: equal vectors score alike, so the ``k`` smallest ids of each do."""
    if vecs.shape[1] == 0:
        return np.arange(len(ids))
    _, group = np.unique(np.ascontiguousarray(vecs).view(f"V{8 * vecs.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.concatenate(([True], np.diff(group[order]) != 0))
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return np.sort(order[place < k])


def _near(vecs: np.ndarray, centroids: np.ndarray, nprobe: int) -> np.ndarray:
    """Whether each vector (row) probes each cell (column): the ``nprobe`` cells with the nearest centroids."""
    gaps = (centroids ** 2).sum(axis=1) - 2 * (vecs @ centroids.T)
    near = np.zeros(gaps.shape, dtype=bool)
    np.put_along_axis(near, np.argpartition(gaps, min(nprobe, len(centroids)) - 1, axis=1)[:, :nprobe], True, axis=1)
    return near


class _Best:
    """The ``k`` best documents so far of each question of a chunk; a greater score is better, then a smaller id."""

    def __init__(self, questions: np.ndarray, k: int, metric: str):
        self.questions, self.k, self.metric = questions, k, metric
        self.scores = np.full((len(questions), k), -np.inf)
        self.ids = np.full((len(questions), k), np.iinfo(np.int64).max)
        self.squares = (questions ** 2).sum(axis=1)

    def exact(self, rows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Scores of single pairs, equal for equal vectors wherever they stand."""
        if self.metric == "cosine":
            return (self.questions[rows] * docs).sum(axis=1)
        return -np.sqrt(((docs - self.questions[rows]) ** 2).sum(axis=1))

    def add(self, rows: np.ndarray, ids: np.ndarray, docs: np.ndarray) -> None:
        """Let a tile of documents compete for the questions ``rows``."""
        scores = self.questions[rows] @ docs.T
        slack = 1e-12
        worst = self.scores[rows, -1]
        if self.metric != "cosine":
            squares = (docs ** 2).sum(axis=1)
            scores = 2 * scores - squares - self.squares[rows, None]
            slack *= max(1.0, squares.max() + self.squares[rows].max())
            worst = -worst ** 2
        if len(ids) > self.k and np.isneginf(worst).any():
            worst = np.maximum(worst, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, doc = np.nonzero(scores >= worst[:, None] - slack)
        for s in range(0, len(row), PAIRS):
            self._keep(rows[row[s:s + PAIRS]], ids[doc[s:s + PAIRS]], docs[doc[s:s + PAIRS]])

    def _keep(self, rows: np.ndarray, ids: np.ndarray, docs: np.ndarray) -> None:
        touched = np.unique(rows)
        all_rows = np.concatenate((rows, np.repeat(touched, self.k)))
        all_ids = np.concatenate((ids, self.ids[touched].ravel()))
        scores = np.concatenate((self.exact(rows, docs), self.scores[touched].ravel()))
        order = np.lexsort((all_ids, -scores, all_rows))
        first = np.searchsorted(all_rows[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[best], all_ids[best]


def _search(k: int, metric: str, probes: tuple[np.ndarray, int] | None):
    """Score one block of questions against one block of documents, tile by tile."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        docs = {dim: rest for dim, *rest in _vectors(right)}
        for dim, qids, questions, _ in _vectors(left):
            if dim not in docs or probes and probes[0].shape[1] != dim:
                continue
            ids, vecs, cells = docs[dim]
            if metric == "cosine":
                norms, lengths = np.linalg.norm(questions, axis=1), np.linalg.norm(vecs, axis=1)
                qids, questions = qids[norms > 0], questions[norms > 0] / norms[norms > 0, None]
                ids, vecs = ids[lengths > 0], vecs[lengths > 0]
            kept = _first_copies(ids, vecs, k)
            ids, vecs = ids[kept], vecs[kept]
            if metric == "cosine":
                vecs = vecs / lengths[lengths > 0][kept, None]
            parts = [(None, 0, len(ids))]
            if probes:
                order = np.argsort(cells[kept], kind="stable")
                ids, vecs = ids[order], vecs[order]
                numbers, starts = np.unique(cells[kept][order], return_index=True)
                parts = list(zip(numbers, starts, [*starts[1:], len(ids)], strict=True))
            for s in range(0, len(qids), CHUNK):
                best = _Best(questions[s:s + CHUNK], k, metric)
                near = _near(best.questions, *probes) if probes else None
                for cell, start, end in parts:
                    rows = np.arange(len(best.questions)) if near is None else np.flatnonzero(near[:, cell])
                    for t in range(start, end if len(rows) else start, TILE):
                        best.add(rows, ids[t:min(t + TILE, end)], vecs[t:min(t + TILE, end)])
                row, place = np.nonzero(np.isfinite(best.scores))
                scores = best.scores[row, place]
                found.append((qids[s:s + CHUNK][row], best.ids[row, place], scores if metric == "cosine" else -scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["qid", "did", "score"])
    return run


def knn(queries: DataFrame, docs: DataFrame, k: int = 5, metric: str = "cosine",
        q_id: str = "message_id", d_id: str = "doc_id", q_vec: str = "embedding", d_vec: str = "embedding",
        probes: tuple[Sequence[Sequence[float]], int] | None = None) -> DataFrame:
    """Top ``k`` documents per query: cosine similarity (greatest first) or L2 distance (smallest first).

    Ties go to the smaller document id.  With ``probes``, the centroids of an
    index and a number of cells, each query meets only documents whose ``cell``
    is among that many nearest ones.  Rows with NULL vectors are skipped, and so are
    zero vectors under cosine; vectors of different length never pair.
    Returns ``(q_id, rank, d_id, score)``.
    """
    spark = queries.sparkSession
    ship_library(spark)
    q = queries.where(F.col(q_vec).isNotNull()).select(F.col(q_id).cast("long").alias("id"), F.col(q_vec).alias("v"))
    d = docs.where(F.col(d_vec).isNotNull()).select(F.col(d_id).cast("long").alias("id"), F.col(d_vec).alias("v"),
                                                    *(["cell"] if probes else []))
    nq, db = q.count(), _blocks(d.count(), DOC_BLOCK)
    # Few documents: smaller blocks of questions, so that every core has some.
    wanted = math.ceil(3 * spark.sparkContext.defaultParallelism / db)
    qb = max(_blocks(nq, QUERY_BLOCK), min(_blocks(nq, max(1, QUERY_BLOCK // 16)), wanted))
    q = q.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(qb)).cast("int")).withColumn("db", F.explode(_block_ids(db)))
    d = d.withColumn("db", F.pmod(F.xxhash64("id"), F.lit(db)).cast("int")).withColumn("qb", F.explode(_block_ids(qb)))
    near = (np.array(probes[0], dtype=np.float64), probes[1]) if probes else None
    partial = q.groupBy("qb", "db").cogroup(d.groupBy("qb", "db")).applyInArrow(
        _search(k, metric, near), "qid long, did long, score double")
    order = F.col("score").desc() if metric == "cosine" else F.col("score").asc()
    w = Window.partitionBy("qid").orderBy(order, F.col("did").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("qid").alias(q_id), "rank", F.col("did").alias(d_id), "score")


def similarity_search(questions: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """Five (``k``) most cosine-similar documents per question embedding."""
    return knn(questions, docs, k, "cosine")


def retrieved_context(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Per question, its hit documents' contents in rank order, separated by blank lines."""
    j = hits.join(docs.select("doc_id", "content"), "doc_id")
    return j.groupBy("message_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "content"))), lambda x: x["content"]),
                     "\n\n").alias("context"))


def ivf_cells(docs: DataFrame, k: int = 16, seed: int = 7, max_iter: int = 300, sample: float | None = None):
    """Cluster document embeddings into ``k`` cells; returns ``(cells, centroids)``.

    Lloyd iterations run until no centroid moves (tolerance 0), so every
    centroid is the mean of its members and every member's nearest centroid
    is its own cell.  With ``sample``, the centroids come from about that share of the
    documents, chosen by a hash of their ids, and may stop short of rest after
    ``max_iter`` iterations; every document still gets the cell of its nearest centroid.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = docs.where(F.col("embedding").isNotNull()).select("doc_id", array_to_vector("embedding").alias("features"))
    fitted = vec if sample is None or sample >= 1 else \
        vec.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(sample * (1 << 20)))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="cell").fit(fitted)
    if sample is None and model.summary.numIter >= max_iter:
        raise RuntimeError(f"centroids still move after {max_iter} iterations")
    cells = model.transform(vec).select("doc_id", F.col("cell").cast("int"))
    centroids = [c.tolist() for c in model.clusterCenters()]
    return cells, centroids


def nearest_cells(questions: DataFrame, centroids: list[list[float]], nprobe: int, vec: str = "embedding") -> DataFrame:
    """The cells (column ``cell``) that are among the ``nprobe`` nearest ones of any question."""
    ship_library(questions.sparkSession)
    middle = np.array(centroids, dtype=np.float64)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(middle), dtype=bool)
        for batch in batches:
            for dim, _, vecs, _ in _vectors(pa.Table.from_batches([batch])):
                for s in range(0, len(vecs) if dim == middle.shape[1] else 0, CHUNK):
                    seen |= _near(vecs[s:s + CHUNK], middle, nprobe).any(axis=0)
        yield pa.record_batch([pa.array(np.flatnonzero(seen), pa.int32())], names=["cell"])

    return questions.where(F.col(vec).isNotNull()).select(F.lit(0).cast("long").alias("id"), F.col(vec).alias("v")) \
        .mapInArrow(probed, "cell int").distinct()


def ivf_search(questions: DataFrame, docs: DataFrame, cells: DataFrame, centroids: list[list[float]],
               k: int = 5, nprobe: int = 4) -> DataFrame:
    """Approximate ``k`` nearest documents by Euclidean distance, scanning ``nprobe`` cells per question."""
    celled = docs.select("doc_id", "embedding").join(cells, "doc_id")
    return knn(questions, celled, k, "l2", probes=(centroids, nprobe)).withColumnRenamed("score", "distance")


def embed_text(df: DataFrame, text_col: str, num_features: int = 64) -> DataFrame:
    """Offline text embedding: hashed term counts, L2-normalised, as ``ARRAY<FLOAT>``.

    A caller's own encoder can be used instead with :func:`encoder_udf`.
    """
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    tok = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"(?U)\W+", minTokenLength=1)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    out = norm.transform(tf.transform(tok.transform(df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))))))
    return out.withColumn("embedding", vector_to_array("_vec", "float32")).drop("_tokens", "_tf", "_vec")


def encoder_udf(encode, dim: int):
    """Wrap ``encode(list[str]) -> array (n, dim)`` as an Arrow-batched iterator UDF."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<float>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vecs = np.asarray(encode(texts.fillna("").tolist()), dtype=np.float32).reshape(-1, dim)
            yield pd.Series(list(vecs))
    return run
