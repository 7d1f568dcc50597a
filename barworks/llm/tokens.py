"""Token ids of whole texts, for vocabularies that split words at white space."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Letters whose lower case is one letter, then ASCII marks without the apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
#: Such letters in lower case: nothing to normalise or split.
LOWER_LETTERS = re.compile(r"[a-zß-öø-ÿ]+").fullmatch
PROBE = "It's 12 o'clock, 'Tis  Öl!! a_b (x)...\n<|endoftext|> été $$$ ÀB,c"


class _Parts(dict):
    """Ids of a letter run, a run of marks or any other word, by the tokenizer itself."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        self.tokenizer, self.limit = tokenizer, limit
        self.tokenize = tokenizer.model.tokenize
        # How the vocabulary writes each letter, which the tokenizer would look up for every word.
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda c: [(c, (0, 1))]
        self.written = {ord(c): split(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if LOWER_LETTERS(part):
            ids = [token.id for token in self.tokenize(part if part.isascii() else part.translate(self.written))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self[part] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out


class _Words(dict):
    """Ids of a word as written, put together from its parts."""

    def __init__(self, parts: _Parts, limit: int):
        self.parts, self.limit = parts, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if word.isascii() and word.isalpha():
            out = self.parts[word.lower()]
        elif plain := PLAIN_WORD(word):
            out = self.parts[plain[1].lower()] + (self.parts[plain[2]] if plain[2] else b"")
        else:
            out = self.parts[word]
        self[word] = out
        return out


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    The tokenizer must drop white space, ignore case, and never join letters
    with marks or one word with the next; a probe text checks that.  Ids come
    as little-endian unsigned 32-bit integers.  At most ``words`` and ``parts`` are remembered.
    """

    def __init__(self, path: str, words: int = 1_000_000, parts: int = 1_000_000):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = _Words(_Parts(tokenizer, parts), words)
        if self.encode(PROBE) != np.array(tokenizer.encode(PROBE, add_special_tokens=False).ids, "<u4").tobytes():
            raise ValueError(f"{path} does not tokenize word by word")

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text without special tokens; a null text has none."""
        if not text:
            return b""
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary file."""
    return WordEncoder(path)
