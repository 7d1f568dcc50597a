"""Jobs over question and document embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators import documents, ivf_index, vectors
from barworks.operators.context import questions
from barworks.session import scratch_path
from barworks.sources.store import Store
from barworks.sources.tables import read_table


def _questions(spark, d):
    return questions(read_table(spark, d, "chat_messages")).select("message_id", "embedding")


def _docs(spark, d):
    return read_table(spark, d, "retrieval_docs")


def similarity_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five nearest documents by cosine similarity for each question embedding."""
    return vectors.similarity_search(_questions(spark, tables_dir), _docs(spark, tables_dir), k)


def retrieved_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, its five nearest documents' texts joined in rank order."""
    docs = _docs(spark, tables_dir)
    hits = vectors.similarity_search(_questions(spark, tables_dir), docs, 5)
    return vectors.retrieved_context(hits, docs)


def ivf_cells(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    """Cell of every document embedding after k-means clustering."""
    return vectors.ivf_cells(_docs(spark, tables_dir), k)[0]


def ivf_search(spark: SparkSession, tables_dir: str, k: int = 5, index_dir: str | None = None) -> DataFrame:
    """Approximate five nearest documents by Euclidean distance, from a stored index.

    The index in ``index_dir`` is built once and used until the documents change.
    """
    index = Store(spark, index_dir or scratch_path(spark, "index"))
    ivf_index.build_index(index, _docs(spark, tables_dir))
    return ivf_index.search_index(index, _questions(spark, tables_dir), k)


def build_document_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fill the retrieval store from saved analyses and stored bars; a repeated run embeds only what has changed."""
    store = Store(spark, store_dir or scratch_path(spark, "document-store"))
    documents.update_documents(store, documents.source_documents(read_table(spark, tables_dir, "analyses"),
                                                                 read_table(spark, tables_dir, "legacy_bars")))
    return documents.stored_documents(store)


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline embedding of every document and question text."""
    docs = _docs(spark, tables_dir).select(F.lit("document").alias("source"), F.col("doc_id").alias("id"),
                                           F.col("content").alias("text"))
    qs = questions(read_table(spark, tables_dir, "chat_messages")).select(
        F.lit("question").alias("source"), F.col("message_id").alias("id"), F.col("message_text").alias("text"))
    return vectors.embed_text(docs.unionByName(qs), "text").select("source", "id", "embedding")


_Q = """q AS (SELECT message_id, CAST(embedding AS DOUBLE[]) AS e FROM chat_messages
       WHERE NOT is_bot AND embedding IS NOT NULL),
d AS (SELECT doc_id, content, CAST(embedding AS DOUBLE[]) AS e FROM retrieval_docs WHERE embedding IS NOT NULL),
s AS (SELECT q.message_id, d.doc_id, d.content,
             list_dot_product(q.e, d.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(d.e, d.e))) AS score
      FROM q JOIN d ON len(q.e) = len(d.e)
      WHERE list_dot_product(q.e, q.e) > 0 AND list_dot_product(d.e, d.e) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY score DESC, doc_id) AS rank FROM s)"""

SIMILARITY_SEARCH_SQL = f"""WITH {_Q}
SELECT message_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM r WHERE rank <= 5"""

RETRIEVED_CONTEXT_SQL = f"""WITH {_Q}
SELECT message_id, string_agg(content, chr(10) || chr(10) ORDER BY rank) AS context FROM r WHERE rank <= 5
GROUP BY message_id"""

# The exact Euclidean top five, against which the approximate search is measured.
EXACT_L2_SQL = """WITH q AS (SELECT message_id, CAST(embedding AS DOUBLE[]) AS e FROM chat_messages
       WHERE NOT is_bot AND embedding IS NOT NULL),
d AS (SELECT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM retrieval_docs WHERE embedding IS NOT NULL),
s AS (SELECT q.message_id, d.doc_id, list_distance(q.e, d.e) AS distance FROM q JOIN d ON len(q.e) = len(d.e)),
r AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY distance, doc_id) AS rank FROM s)
SELECT message_id, CAST(rank AS INTEGER) AS rank, doc_id, distance FROM r WHERE rank <= 5"""
