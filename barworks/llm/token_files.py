"""Token ids in compressed files: canonical Huffman codes from the counts of the whole corpus.

A folder holds two Parquet tables.  ``codes`` has the code length of each id,
from which the canonical codes follow.  ``documents`` has one row per
document in ascending order of id: ``data`` is its bit stream and
``checkpoints`` the bit offset of each block of 512 ids, so blocks
decode independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barworks.llm.storage import written
from barworks.llm.tokens import word_encoder

BLOCK = 512
LONGEST_CODE = 16
#: Ids that are coded or decoded together, which bounds a task's memory.
TOGETHER = 1 << 19


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``longest`` bits; ids that never occur get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of over {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    merged, levels = weights[:0], []
    for _ in range(longest):  # package-merge: pair the lightest, then merge the pairs with single ids
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        merged = merged[rank]
        levels.append(rank < len(weights))
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        ids = np.count_nonzero(single[:taken])
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of length, then id."""
    codes, code, before = np.zeros(len(lengths), dtype=np.int64), 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == length)
        code <<= length - before
        codes[ids] = code + np.arange(len(ids))
        code, before = code + len(ids), length
    return codes


def encode_documents(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray,
                     lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Bit stream and checkpoints of each document; ``ids`` holds all of them, ``sizes`` their lengths."""
    length = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(length)])
    last = np.cumsum(sizes)
    first = last - sizes
    size = (ends[last] - ends[first] + 7) // 8
    start = np.concatenate([[0], np.cumsum(size)])
    at = ends[:-1] + np.repeat(start[:-1] * 8 - ends[first], sizes)
    placed = codes[ids] << (64 - length - (at & 31))  # in two 32-bit words from the one where the code begins
    word, words = at >> 5, int(start[-1]) // 4 + 2
    stream = np.bincount(word, (placed >> 32) & 0xFFFFFFFF, words)
    stream += np.bincount(word + 1, placed & 0xFFFFFFFF, words)
    data = stream.astype(np.uint32).astype(">u4").tobytes()
    marks = [(at[f:t:BLOCK] - s * 8).astype("<u4").tobytes() for f, t, s in zip(first, last, start, strict=False)]
    return [data[s:e] for s, e in zip(start, start[1:], strict=False)], marks


class BlockDecoder:
    """Looks codes up in one table; all blocks given at once advance side by side."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        codes = canonical_codes(lengths)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(codes[used] << (self.longest - lengths[used].astype(np.int64)))]
        spans = 1 << (self.longest - lengths[used].astype(np.int64))
        self.ids = np.zeros(1 << self.longest, dtype=np.uint32)
        self.steps = np.ones(1 << self.longest, dtype=np.int64)
        self.ids[:spans.sum()] = np.repeat(used, spans)
        self.steps[:spans.sum()] = np.repeat(lengths[used], spans)

    def decode(self, data: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Ids of all documents, one after the other."""
        stream = np.frombuffer(b"".join(data) + bytes(8), np.uint8).astype(np.uint32)
        words = stream[:-3] << 24 | stream[1:-2] << 16 | stream[2:-1] << 8 | stream[3:]
        blocks = -(-sizes // BLOCK)
        begin = np.concatenate([[0], np.cumsum([len(d) for d in data])])[:-1] * 8
        at = np.frombuffer(b"".join(marks), "<u4") + np.repeat(begin, blocks)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(np.repeat(sizes, blocks) - nth * BLOCK, BLOCK)
        to = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * BLOCK
        order = np.argsort(-left, kind="stable")
        at, left, to = at[order].astype(np.int64), left[order], to[order]
        out, mask = np.empty(int(sizes.sum()), dtype="<u4"), (1 << self.longest) - 1
        for step in range(int(left.max(initial=0))):
            if left[-1] <= step:
                live = np.searchsorted(-left, -step, "left")
                at, left, to = at[:live], left[:live], to[:live]
            code = words[at >> 3] >> (32 - self.longest - (at & 7)).astype(np.uint32) & mask
            out[to + step] = self.ids[code]
            at = at + self.steps[code]
        return out


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of rows with about ``TOGETHER`` ids."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
    yield from (slice(int(s), int(e)) for s, e in zip([0, *cuts], [*cuts, len(sizes)], strict=True) if e > s)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, an end id last, and write the ids to the new folder ``path``.

    A null or empty text is its end id alone.  Rows with a null id come first;
    rows that share an id follow each other.  An empty table gives an empty folder of the same form.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, total = word_encoder(tokenizer_file), end_id.to_bytes(4, "little"), np.zeros(0, dtype=np.int64)
        for b in batches:
            rows = [known.encode(t.as_py()) + end for t in b[1]]
            more = np.bincount(np.frombuffer(b"".join(rows), "<u4"), minlength=len(total))
            more[:len(total)] += total
            total = more
            yield pa.record_batch([b[0], pa.array(rows, pa.binary()), pa.nulls(len(b), pa.binary())],
                                  schema=encoded)
        yield pa.record_batch([pa.nulls(1, encoded[0].type), pa.nulls(1, pa.binary()),
                               pa.array([total.astype("<i8").tobytes()], pa.binary())], schema=encoded)

    kind = docs.select(id_col).schema.add("ids", "binary").add("counts", "binary")
    encoded = to_arrow_schema(kind)
    # Each task ends with a row of its own, which holds how often it saw each id.
    stored = written(docs.select(id_col, text_col).mapInArrow(encode, kind), "token-ids")
    tokens = stored.where("counts is null").select(id_col, "ids")
    totals = np.zeros(0, dtype=np.int64)
    for row in stored.where("counts is not null").select("counts").toLocalIterator():
        counts = np.frombuffer(row["counts"], "<i8")
        totals = np.pad(totals, (0, max(0, len(counts) - len(totals))))
        totals[:len(counts)] += counts
    lengths = code_lengths(totals)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int") \
        .coalesce(1).write.parquet(f"{path}/codes")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [x.as_buffer() for x in b["ids"]]
            sizes = np.array([r.size // 4 for r in rows], dtype=np.int64)
            for part in _groups(sizes):
                data, marks = encode_documents(np.frombuffer(b"".join(rows[part]), "<u4"), sizes[part], codes, lengths)
                yield pa.record_batch([b[0][part], pa.array(sizes[part]), pa.array(data, pa.binary()),
                                       pa.array(marks, pa.binary())], names=[id_col, "n_tokens", "data", "checkpoints"])

    # Stored first, because finding the ranges of ids reads all rows once more.
    coded = written(tokens.mapInArrow(compress, f"`{id_col}` {id_type}, n_tokens long, data binary, checkpoints binary"),
                    "coded-ids")
    ordered = coded.repartitionByRange(id_col).sortWithinPartitions(id_col, "data")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for b in batches:
            ends = before + np.cumsum(b["n_tokens"].to_numpy())
            yield b.append_column("part", pa.array(np.full(len(b), part, dtype=np.int32))) \
                .append_column("start_in_part", pa.array(ends - b["n_tokens"].to_numpy()))
            before = int(ends[-1]) if len(b) else before

    numbered = ordered.select("*", F.lit(0).alias("part"), F.lit(0).cast("long").alias("start_in_part")).schema
    ordered.mapInArrow(number, numbered) \
        .write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/documents")
    id_col = stored.columns[0]
    listed = np.array([tuple(r) for r in spark.read.parquet(f"{path}/codes").collect()], dtype=np.int64).reshape(-1, 2)
    lengths = np.zeros(int(listed[:, 0].max(initial=0)) + 1, dtype=np.uint8)
    lengths[listed[:, 0]] = listed[:, 1]
    kind = stored.select(id_col, "part", "start_in_part", "n_tokens").schema.add("ids", "binary")
    schema = to_arrow_schema(kind)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = BlockDecoder(lengths)
        for b in batches:
            sizes = b["n_tokens"].to_numpy()
            for part in _groups(sizes):
                ids = table.decode(b["data"][part].to_pylist(), b["checkpoints"][part].to_pylist(), sizes[part])
                ends = np.concatenate([[0], np.cumsum(sizes[part])]) * 4
                raw = ids.tobytes()
                yield pa.record_batch([*(b[c][part] for c in schema.names[:-1]),
                                       pa.array([raw[s:e] for s, e in zip(ends, ends[1:], strict=False)], pa.binary())],
                                      schema=schema)

    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.mapInArrow(decode, kind).join(F.broadcast(parts), "part") \
        .select(id_col, (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
