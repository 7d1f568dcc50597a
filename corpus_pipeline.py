"""From raw documents to packed training sequences, in four stages.

Each stage takes what its predecessor kept, as a table read from Parquet.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.exact_copies import drop_exact_copies
from barworks.llm.jobs import GOOD_ENOUGH, packed_digests
from barworks.llm.quality import quality_score, text_statistics, train_on_documents
from barworks.llm.simhash import drop_near_duplicates
from barworks.llm.storage import prepare_workers, written
from barworks.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    prepare_workers(spark)
    statistics = text_statistics(docs["text"])
    known = written(docs.select("doc_id", statistics.alias("statistics")), "statistics")
    model = train_on_documents(known, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(statistics, model) >= F.lit(GOOD_ENOUGH))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    prepare_workers(spark)
    return drop_exact_copies(docs)


def keep_different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    prepare_workers(spark)
    return drop_near_duplicates(docs, shingle=4, radius=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    prepare_workers(spark)
    return packed_digests(docs)


STAGES = [("quality classifier", keep_good), ("exact dedup", keep_distinct),
          ("near-duplicates", keep_different), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
