"""Byte-level BPE: exact encoding by backtracking over longest matches.

A text is cut by a split pattern, and each piece becomes the tokens that
merging by rank would give.  Instead of merging, the encoder takes the longest
token that matches at each position and steps back when two neighbours could
not stand side by side in a merged text.  Whether they could is worked out once
for each pair and remembered, so the time grows with the length of the text."""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import text_of
from estatelens.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same cuts for texts of Latin letters only, which the standard library's
# matcher finds faster.  (Letters assigned after Unicode 16 may be cut otherwise
# than by tokenizers with older tables.)
_LETTERS, _NUMBERS, _SPACES = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be", "\t-\r \x85\xa0"
LATIN_PATTERN = (
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_beyond_latin = re.compile("[^\x00-\u024f]").search
_split_latin = re.compile(LATIN_PATTERN).findall
_split_any = regex.compile(SPLIT_PATTERN).findall
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def split_pieces(text: str) -> list[str]:
    """The matches of the split pattern, which together are the whole text."""
    return _split_any(text) if _beyond_latin(text) else _split_latin(text)


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens' bytes by id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(found[i] for i in range(len(found)))


class _Pieces(dict):
    """The packed ids of pieces: looking up an unknown one encodes it.

    Pieces that are tokens themselves stay; at most `memory` others do."""

    def __init__(self, encoder: BytePairEncoder, memory: int):
        super().__init__()
        self.encoder = encoder
        self.memory = memory

    def __missing__(self, piece: str) -> bytes:
        tokens = self.encoder.encode_piece(piece.encode())
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= 64:
            if len(self) >= self.memory + len(self.encoder.tokens):
                single = {piece: ids for piece, ids in self.items() if len(ids) == 4}
                self.clear()
                self.update(single)
            self[piece] = packed
        return packed


class _Fitting(dict):
    """Whether two tokens stay apart when their bytes are merged, worked out at
    the first lookup of the pair."""

    def __init__(self, encoder: BytePairEncoder, memory: int):
        super().__init__()
        self.encoder = encoder
        self.memory = memory

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= self.memory:
            self.clear()
        left, right = pair
        tokens = self.encoder.tokens
        fits = self[pair] = self.encoder.merge(tokens[left] + tokens[right]) == [left, right]
        return fits


class BytePairEncoder:
    """Encodes texts to token ids, packed as little-endian 32-bit integers, and
    decodes them.  `memory` bounds the number of remembered pieces, and that of
    remembered token pairs; at the default both take up to 150 MB."""

    def __init__(self, tokens: tuple[bytes, ...], memory: int = 400_000):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.memory = memory
        self.known = _Pieces(self, memory)
        self.fitting = _Fitting(self, memory)
        self.length = [len(token) for token in tokens]
        # The longest other token that each token begins with, -1 for none.
        self.shorter = [
            next((self.rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.rank), -1) for t in tokens
        ]
        # The automaton takes strings: every byte stands for one Latin-1 letter.
        self.matches = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.matches.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self.matches.make_automaton()

    def merge(self, text: bytes) -> list[int]:
        """Tokens by plain merging, for the few bytes of two neighbours."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            if (lowest := min(ranks)) == len(self.tokens):
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.rank[part] for part in parts]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece of the split pattern."""
        if (whole := self.rank.get(piece)) is not None:
            return [whole]
        fitting, length, shorter = self.fitting, self.length, self.shorter
        end = len(piece)
        longest = [-1] * end  # longer matches come later
        for last, (before, token) in self.matches.iter(piece.decode("latin-1")):
            longest[last - before] = token
        at, taken, previous = 0, [], -1
        dead = bytearray(end + 1)  # places whose choices have run out
        token = longest[0]
        while True:
            after = at + length[token]
            if not dead[after] and (previous < 0 or fitting[previous, token]):
                taken.append(token)
                if after == end:
                    return taken
                at, previous, token = after, token, longest[after]
                continue
            token = shorter[token]
            while token < 0:
                dead[at] = 1
                last = taken.pop()
                at -= length[last]
                token = shorter[last]
                previous = taken[-1] if taken else -1

    def encode(self, text: str) -> bytes:
        """The token ids of a text."""
        return b"".join(map(self.known.__getitem__, split_pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the token ids stand for."""
        return bytes_of(ids, self.tokens)


def bytes_of(ids: bytes, tokens: tuple[bytes, ...]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> BytePairEncoder:
    """The encoder of this Python process; what it remembers serves all tasks."""
    return BytePairEncoder(tokens)


def encode_text(text: Column, tokens: tuple[bytes, ...]) -> Column:
    """The token ids of a text column as packed little-endian integers."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_encoder(tokens).encode)

    return encode(text_of(text))


def decode_ids(ids: Column, tokens: tuple[bytes, ...]) -> Column:
    """The text bytes of a column of packed token ids."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda ids: bytes_of(ids, tokens))

    return decode(ids)


def encode_documents(docs: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """doc_id, ids (packed little-endian 32-bit token ids) and decoded (the
    bytes that the ids stand for) of every row of docs.  A null text is encoded
    as an empty one; other columns are ignored."""
    ship_package(docs.sparkSession)

    # One function for both ways, so that each task needs one Python process only.
    @F.pandas_udf("ids binary, decoded binary")
    def both_ways(texts: pd.Series) -> pd.DataFrame:
        ids = texts.map(_encoder(tokens).encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(lambda packed: bytes_of(packed, tokens))})

    return docs.select("doc_id", both_ways(text_of("text")).alias("found")).select("doc_id", "found.*")
