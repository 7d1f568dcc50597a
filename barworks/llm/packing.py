"""Packing of token ids into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from barworks.llm.storage import written
from barworks.llm.tokens import word_encoder

#: Tasks whose leftover windows are merged together.
MERGED_TASKS = 16
#: Numbers the sequences of merged leftovers apart from those of first tasks.
MERGED_FROM = 1 << 30


class Piece(NamedTuple):
    """A run of a document's ids, as little-endian unsigned 32-bit integers."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[: 4 * at]),
                self._replace(start=self.start + at, ids=self.ids[4 * at:]))


class Window:
    """A sequence that is being filled."""

    def __init__(self) -> None:
        self.used, self.pieces = 0, []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def pack_online(pieces: Iterable[Piece], capacity: int, open_windows: int) -> Iterator[tuple[Window, bool]]:
    """Fill windows with at most ``open_windows`` open; yields each with whether it is full.

    A piece goes where it leaves the least room.  If it fits nowhere, the
    fullest window is topped up with the piece's head and emitted, and the
    rest of the piece is placed anew.
    """
    opened: list[Window] = []
    for piece in pieces:
        while piece.length:
            if piece.length >= capacity:
                head, piece = piece.split(capacity)
                full = Window()
                full.add(head)
                yield full, True
                continue
            fitting = [w for w in opened if w.used + piece.length <= capacity]
            if not fitting and len(opened) < open_windows:
                fitting = [Window()]
                opened += fitting
            best = max(fitting or opened, key=lambda w: w.used)
            head, piece = piece.split(min(piece.length, capacity - best.used))
            best.add(head)
            if best.used == capacity:
                opened.remove(best)
                yield best, True
    for window in opened:
        yield window, False


def pour(pieces: Iterable[Piece], capacity: int) -> Iterator[Window]:
    """Fill one window after the other; only the last may stay short."""
    window = Window()
    for piece in pieces:
        while piece.length:
            head, piece = piece.split(min(piece.length, capacity - window.used))
            window.add(head)
            if window.used == capacity:
                yield window
                window = Window()
    if window.used:
        yield window


def _rows(windows: list[tuple[int, Window, bool]], schema: pa.Schema) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in schema]
    for number, window, full in windows:
        offset = 0
        for p in window.pieces:
            for column, value in zip(columns, (p.doc, p.start, p.length, p.ids, p.doc_tokens, number, offset, full),
                                     strict=True):
                column.append(value)
            offset += p.length
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                   open_windows: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's ids and an end id into sequences of at most ``capacity`` ids.

    Each task packs its documents with a fixed number of open windows; what
    is still open at its end is merged over ``MERGED_TASKS`` tasks at a time,
    so about one sequence in that many tasks is short.  A null or empty text is its end
    id alone; repeated rows are packed each; an empty table gives no rows.

    Returns one row per piece: the id, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.
    """
    id_type = docs.schema[id_col].dataType
    kind = f"`{id_col}` {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, " \
           "sequence_id long, offset long, full boolean"
    schema = pa.schema([pa.field(id_col, to_arrow_type(id_type)), pa.field("start", pa.int64()),
                        pa.field("length", pa.int64()), pa.field("ids", pa.binary()),
                        pa.field("doc_tokens", pa.int64()), pa.field("sequence_id", pa.int64()),
                        pa.field("offset", pa.int64()), pa.field("full", pa.bool_())])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = word_encoder(tokenizer_file).encode, TaskContext.get().partitionId() << 32

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                    ids = encode(text.as_py()) + end
                    yield Piece(doc, 0, ids, len(ids) // 4)

        ready = []
        for n, (window, full) in enumerate(pack_online(pieces(), capacity, open_windows)):
            ready.append((first + n, window, full))
            if len(ready) == 1000:
                yield _rows(ready, schema)
                ready = []
        if ready:
            yield _rows(ready, schema)

    def merge(key: tuple, left: pa.Table) -> pa.Table:
        first = (MERGED_FROM + key[0].as_py()) << 32
        left = left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = map(Piece, *(left[c].to_pylist() for c in (id_col, "start", "ids", "doc_tokens")))
        windows = [(first + n, w, True) for n, w in enumerate(pour(pieces, capacity))]
        return pa.Table.from_batches([_rows(windows, schema)])

    packed = written(docs.select(id_col, text_col).mapInArrow(pack, kind), "packed")
    tasks = F.shiftright("sequence_id", 32)
    merged = packed.where("not full").groupBy((tasks / MERGED_TASKS).cast("int").alias("tasks")) \
        .applyInArrow(merge, kind)
    return packed.where("full").unionByName(merged).drop("full")
