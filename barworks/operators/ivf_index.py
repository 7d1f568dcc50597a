"""A stored index for approximate search: documents saved by cell, read by the cells that questions probe."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators import vectors
from barworks.sources.store import Store

DOCUMENTS, CENTROIDS = "documents", "centroids"
SCHEMA = "doc_id BIGINT, embedding ARRAY<FLOAT>, cell INT"
HITS = "message_id BIGINT, rank INT, doc_id BIGINT, distance DOUBLE"
CENTROID_SCHEMA = "cell INT, centroid ARRAY<DOUBLE>"
#: Documents per cell that the centroids are fitted on, and iterations of that fit.
FITTED_PER_CELL, FIT_ITERATIONS = 100, 20


def build_index(store: Store, docs: DataFrame) -> bool:
    """Index the documents unless the store has an index of the same ones; returns whether it was built.

    The number of cells is the square root of the number of documents, so cells and their number grow alike.
    Centroids are fitted on at most about ``FITTED_PER_CELL`` documents for each cell; all documents are indexed.
    """
    usable = docs.where("embedding is not null").select("doc_id", "embedding")
    count, digest = usable.agg(F.count(F.lit(1)), F.sum(F.xxhash64("doc_id", "embedding").cast("decimal(20,0)"))).first()
    state = store.state()
    mark = f"{count}:{digest}"
    if state["applied"].get("indexed") == mark:
        return False
    if not count:
        store.commit(state, {DOCUMENTS: {}, CENTROIDS: {}}, applied={"indexed": mark})
        return True
    number = max(1, round(math.sqrt(count)))
    cells, centroids = vectors.ivf_cells(usable, number, max_iter=FIT_ITERATIONS, sample=FITTED_PER_CELL * number / count)
    rows = usable.join(cells, "doc_id").withColumn("bucket", F.col("cell")).repartition("cell")
    middle = store.spark.createDataFrame(list(enumerate(centroids)), CENTROID_SCHEMA)
    emptied = {bucket: [] for bucket in state["tables"].get(DOCUMENTS, {})}
    store.commit(state, {DOCUMENTS: {**emptied, **store.write(rows, "bucket")}, CENTROIDS: store.write(middle)}, applied={"indexed": mark})
    return True


def search_index(store: Store, questions: DataFrame, k: int = 5, share: float = 0.25) -> DataFrame:
    """The ``k`` nearest documents by Euclidean distance among the ``share`` of cells nearest to each question."""
    state = store.state()
    centroids = [r.centroid for r in store.read(state, CENTROIDS, CENTROID_SCHEMA).orderBy("cell").collect()]
    if not centroids:
        return store.spark.createDataFrame([], HITS)
    nprobe = math.ceil(share * len(centroids))
    cells = [str(r.cell) for r in vectors.nearest_cells(questions, centroids, nprobe).collect()]
    found = vectors.knn(questions, store.read(state, DOCUMENTS, SCHEMA, cells), k, "l2", probes=(centroids, nprobe))
    return found.withColumnRenamed("score", "distance")
