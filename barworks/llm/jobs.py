"""Runnable jobs ``job(spark, tables_dir)`` over the tables ``documents``, ``labels`` and ``pages``.

``TOKENIZER_DIR`` names the folder of vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.byte_pairs import byte_digests
from barworks.llm.exact_copies import exact_copies
from barworks.llm.html_text import main_text
from barworks.llm.packing import pack_documents
from barworks.llm.pieces import piece_digests
from barworks.llm.quality import held_out, quality_score, text_statistics, train_on_documents
from barworks.llm.sharding import assign_shards
from barworks.llm.simhash import near_duplicates
from barworks.llm.storage import prepare_workers, written
from barworks.llm.token_files import read_token_files, write_token_files
from barworks.llm.url_trust import judge_urls
from barworks.llm.whitening import whiten_embeddings as whiten
from barworks.session import scratch_path
from barworks.sources import tables

WORD_VOCABULARY, PIECE_VOCABULARY = "word_bpe_49k.json", "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A document is kept at this score or above.
GOOD_ENOUGH = 0.3


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table for an operator whose Python workers need this package."""
    prepare_workers(spark)
    return tables.read_table(spark, tables_dir, name)


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text and length of every web page."""
    return main_text(read_table(spark, tables_dir, "pages")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every web page by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes."""
    return assign_shards(read_table(spark, tables_dir, "documents"), shards=40) \
        .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 token ids."""
    return packed_digests(read_table(spark, tables_dir, "documents"))


def packed_digests(docs: DataFrame) -> DataFrame:
    """Pieces of packed documents with a checksum in place of their ids."""
    return pack_documents(docs, vocabulary(WORD_VOCABULARY), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the SentencePiece vocabulary and decode them again."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", piece_digests(docs["text"], vocabulary(PIECE_VOCABULARY), end_id=2).alias("d")) \
        .select("doc_id", "d.*")


def encode_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode them again."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", byte_digests(docs["text"], vocabulary(BYTE_VOCABULARY)).alias("d")).select("doc_id", "d.*")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group equal texts and name the document of each group that stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learnt from the quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    measured = written(docs.select("doc_id", text_statistics(docs["text"]).alias("statistics")), "statistics")
    model = train_on_documents(measured, read_table(spark, tables_dir, "labels"))
    scored = measured.select("doc_id", (held_out() == 0).alias("held_out"),
                             quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, radius=4) \
        .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary(WORD_VOCABULARY), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project all embeddings on their 32 main components, each scaled to a variance of one."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=32)
