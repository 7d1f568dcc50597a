"""SentencePiece encoding and decoding for merge-type vocabularies."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CHUNKS = re.compile(r" *[^ \n]+| +|\n+").findall


class PieceCodec:
    """Encodes text by merging adjacent symbols in the order of their scores.

    Text is cut where no vocabulary entry could join the characters on both sides, so
    each part is merged on its own and remembered; the memory is bounded.
    ``check`` holds every newly learnt part against the sentencepiece library.
    The vocabulary must keep text as written but for the leading space, and
    must have a byte entry for every byte.
    """

    def __init__(self, path: str, limit: int = 500_000):
        self.library = library = SentencePieceProcessor(model_file=path)
        self.limit = limit
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.output: list[bytes] = []
        self.joined: set[str] = set()
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.output.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.output.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
                self.joined.update(map("".join, zip(piece, piece[1:], strict=False)))
        if any(p[1] == SPACE != p[0] or "\n" in p for p in self.joined) or len(self.bytes) < 256 \
                or library.normalize(" Ａ  ﬁ\t\n") != f"{SPACE}{SPACE}Ａ{SPACE}{SPACE}ﬁ\t\n":
            raise ValueError(f"{path} changes text or joins words")
        self.parts: dict[str, list[int]] = {}
        self.chunks: dict[str, tuple[str, str]] = {}
        self.fresh: list[str] = []

    def merge(self, text: str) -> list[int]:
        """Ids of one part: the agenda holds adjacent pairs, best score first, then leftmost."""
        symbols, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (score := self.scores.get(pair := symbols[left] + symbols[right])) is not None:
                heapq.heappush(agenda, (-score, left, right, pair))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair or after[left] != right:
                continue  # one of the two has been merged since
            symbols[left], symbols[right], after[left] = pair, "", after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        ids: list[int] = []
        for s in filter(None, symbols):
            ids += [self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()]
        return ids

    def learn(self, chunk: str) -> tuple[str, str]:
        """Ids of a chunk as decimal text, and what they decode to."""
        text, ids, start = chunk.replace(" ", SPACE), [], 0
        for end in range(1, len(text) + 1):
            if end == len(text) or text[end - 1:end + 1] not in self.joined:
                part = text[start:end]
                if part not in self.parts:
                    if len(self.parts) >= self.limit:
                        self.parts.clear()
                    self.parts[part] = self.merge(part)
                ids += self.parts[part]
                start = end
        if len(self.chunks) >= self.limit:
            self.chunks.clear()
        decoded = self.decode(ids)
        self.chunks[chunk] = out = (" ".join(map(str, ids)), chunk if decoded == chunk else decoded)
        self.fresh.append(chunk)
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids, with the space that encoding puts before the first word."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")

    def encode(self, text: str | None) -> tuple[str, str]:
        """Ids of a whole text as decimal numbers, and their text; both empty for an empty or null one."""
        if not text:
            return "", ""
        known = self.chunks
        found = [known.get(c) or self.learn(c) for c in CHUNKS(" " + text.replace(SPACE, " "))]
        return " ".join([ids for ids, _ in found]), "".join([decoded for _, decoded in found])[1:]

    def check(self) -> None:
        """Compare what was learnt since the last call with the library."""
        fresh, self.fresh = self.fresh, []
        for start in range(0, len(fresh), 10_000):
            some = [c for c in fresh[start:start + 10_000] if c in self.chunks]
            # A line feed joins with nothing, so behind one a chunk is encoded as inside a text.
            for chunk, ids in zip(some, self.library.encode(["\n" + c for c in some]), strict=True):
                if " ".join(map(str, ids[2:])) != self.chunks[chunk][0]:
                    raise ValueError(f"ids of {chunk!r} differ from the library's")


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """One codec per worker process and vocabulary file."""
    return PieceCodec(path)


def encode_pieces(text: Column, model_file: str, end_id: int) -> Column:
    """Encode whole texts, end id last, and decode them again.

    Gives a struct of ``ids`` (decimal, joined by one space) and ``decoded``.
    A null or empty text is its end id alone and decodes to an empty text.  A text of any
    length is encoded whole, and repeated rows each.
    """
    @F.arrow_udf("ids string, decoded string")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model_file)
        for texts in parts:
            rows = [codec.encode(t.as_py()) for t in texts]
            codec.check()
            yield pa.StructArray.from_arrays(
                [pa.array([f"{ids} {end_id}" if ids else str(end_id) for ids, _ in rows], pa.string()),
                 pa.array([decoded for _, decoded in rows], pa.string())], names=["ids", "decoded"])

    return encode(text)


def piece_digests(text: Column, model_file: str, end_id: int) -> Column:
    """Like ``encode_pieces``, with counts and SHA-256 digests in place of the long texts.

    Gives a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model_file)
        for texts in parts:
            counts, of_ids, of_text = [], [], []
            for t in texts:
                ids, decoded = codec.encode(t.as_py())
                ids = f"{ids} {end_id}" if ids else str(end_id)
                counts.append(ids.count(" ") + 1)
                of_ids.append(hashlib.sha256(ids.encode()).hexdigest())
                of_text.append(hashlib.sha256(decoded.encode()).hexdigest())
            codec.check()
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_text, pa.string())],
                                             names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
