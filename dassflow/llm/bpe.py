"""Byte-level BPE encoding and decoding with numpy matrices.

Every match of the split pattern is encoded separately. Distinct matches are
grouped by length into padded matrices of token ids; in each round every row
merges its leftmost pair of lowest rank, so a matrix loses one column a round
and rows without a mergeable pair leave it.

Null and empty texts have no ids and decode to empty bytes. Texts are never
cut. Documents with equal texts get equal ids.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dassflow.llm.pieces import PieceIds, gather, id_lists

# Contractions, letters, digits and other signs with one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for texts within Latin-1, whose letters, digits and white
# space can be listed; the standard library's matcher takes half the time.
LETTER, DIGIT, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = rf"""'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"""
split_any, split_latin = regex.compile(SPLIT_PATTERN).findall, re.compile(LATIN_PATTERN).findall

NO_PAIR = np.int32(2**31 - 1)
MATRIX_CELLS = 1 << 20
DECODED_IDS = 1 << 19  # ids that are decoded at a time


def split(text: str) -> list[str]:
    """The matches of the split pattern, which together are the whole text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return split_any(text)
    return split_latin(text)


class PairTable:
    """Open-addressed hash table from two neighbouring token ids to the id of their merge."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = int(2 * len(pairs) + 2).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        slot, left = self._slot(pairs), np.arange(len(pairs))
        while len(left):
            free = self.keys[slot[left]] == -1
            self.keys[slot[left[free]]] = pairs[left[free]]  # of several for one slot, the last stays
            placed = self.keys[slot[left]] == pairs[left]
            self.values[slot[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, ``NO_PAIR`` where the pair doesn't merge (padding included)."""
        keys = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        keys = np.where((left < 0) | (right < 0), np.int64(-2), keys).ravel()
        slot = self._slot(keys)
        out = np.full(len(keys), NO_PAIR, np.int32)
        left_over = np.flatnonzero(keys >= 0)
        while len(left_over):
            found = self.keys[slot[left_over]]
            hit = found == keys[left_over]
            out[left_over[hit]] = self.values[slot[left_over[hit]]]
            left_over = left_over[~hit & (found != -1)]
            slot[left_over] = (slot[left_over] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)


class BytePairs:
    """Encoder and decoder for one rank file, whose ranks are the token ids."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        pairs = [(a, b, rank) for token, rank in self.ranks.items() for k in range(1, len(token)) if (a := self.ranks.get(token[:k])) is not None and (b := self.ranks.get(token[k:])) is not None]
        a, b, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.table = PairTable((a << 32) | b, merged.astype(np.int32))
        self.of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        size = max(self.ranks.values()) + 1
        self.token_bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self.token_size = np.zeros(size, np.int64)
        self.token_size[list(self.ranks.values())] = [len(token) for token in self.ranks]
        self.known = PieceIds(self.encode_pieces)

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix padded with -1 on the right as far as it goes."""
        out = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        pairs = self.table.merge(ids[:, :-1], ids[:, 1:])
        while pairs.shape[1]:
            at = pairs.argmin(1)  # the first of equal ranks: the leftmost pair
            best = pairs[np.arange(len(rows)), at]
            live = best != NO_PAIR
            out[rows[~live], : ids.shape[1]] = ids[~live]
            ids, pairs, rows, at = ids[live], pairs[live], rows[live], at[live]
            n, width = ids.shape
            if not n:
                return out
            every = np.arange(n)
            ids[every, at] = best[live]
            keep = np.ones((n, width), bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[every, at] = False
            pairs = pairs[keep].reshape(n, width - 2)
            for shift in (-1, 0):  # the pairs on both sides of the new token
                ok = np.flatnonzero((at + shift >= 0) & (at + shift < width - 2))
                k = at[ok] + shift
                pairs[ok, k] = self.table.merge(ids[ok, k], ids[ok, k + 1])
        out[rows, : ids.shape[1]] = ids
        return out

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each piece has."""
        raw = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in raw), np.int32, len(raw))
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        start = np.cumsum(length) - length
        data = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        count = np.ones(len(raw), np.int64)
        done = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        bucket = np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64)
        for b in np.unique(bucket[whole < 0]):
            width = 1 << int(b)
            todo = np.flatnonzero((bucket == b) & (whole < 0))
            step = max(1, MATRIX_CELLS // width)
            for rows in (todo[i : i + step] for i in range(0, len(todo), step)):
                column = np.arange(width)
                inside = column < length[rows, None]
                ids = np.where(inside, data[np.where(inside, start[rows, None] + column, 0)], np.int32(-1))
                ids = self.merge_rows(ids)
                count[rows] = (ids >= 0).sum(1)
                done.append((rows, ids))
        flat, first = np.empty(count.sum(), np.int32), np.cumsum(count) - count
        for rows, ids in done:
            inside = np.arange(ids.shape[1]) < count[rows, None]
            flat[(first[rows, None] + np.arange(ids.shape[1]))[inside]] = ids[inside]
        return flat, count

    def encode(self, texts: pa.Array) -> pa.Array:
        return id_lists(texts, split, self.known)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; a null list has none."""
        ids = ids.fill_null([])
        ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        start = np.cumsum(self.token_size) - self.token_size
        parts, sizes = [], [np.zeros(1, np.int64)]
        for k in range(0, len(flat), DECODED_IDS):
            data, size = gather(self.token_bytes, start, self.token_size, flat[k : k + DECODED_IDS])
            parts.append(data.tobytes())
            sizes.append(size.astype(np.int32))
        offsets = np.cumsum(np.concatenate(sizes))[np.concatenate([[0], ends]).astype(np.int64)]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(b"".join(parts))])


@functools.lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """The encoder of one rank file, built once in each Python worker."""
    return BytePairs(rank_file)


def byte_bpe(spark: SparkSession, rank_path: str):
    """Two functions on columns: from text to token ids, and from token ids to bytes.

    ``rank_path`` names a rank file (a base64 token and its rank on each
    line). It is read once here and sent to the executors.
    """
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_pairs(ranks.value)
        yield from map(coder.encode, batches)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_pairs(ranks.value)
        yield from map(coder.decode, batches)

    def encoded(text: Column) -> Column:
        return encode(text)

    def decoded(ids: Column) -> Column:
        return decode(ids)

    # Marked so that Spark keeps each call where it stands instead of encoding once per use.
    encode, decode = encode.asNondeterministic(), decode.asNondeterministic()
    return encoded, decoded
