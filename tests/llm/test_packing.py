"""Packing against exhaustive search, its own laws and the tokenizer library."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dassflow.llm import packing
from dassflow.llm.library_tokens import library_encoder


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way to place the pieces."""
    best = len(lengths)

    def place(k, room):
        nonlocal best
        if len(room) >= best:
            return
        if k == len(lengths):
            best = len(room)
            return
        for i in range(len(room)):
            if room[i] >= lengths[k]:
                room[i] -= lengths[k]
                place(k + 1, room)
                room[i] += lengths[k]
        place(k + 1, [*room, capacity - lengths[k]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    draw = random.Random(2)
    met = 0
    for _ in range(300):
        lengths = np.array([draw.randint(1, 19) for _ in range(draw.randint(1, 8))])
        optimum = fewest(lengths.tolist(), 20)
        bound = packing.lower_bound(*np.unique(lengths, return_counts=True), 20)
        sequence, offset, free = packing.best_fit(lengths, 20)
        assert np.ceil(round(bound, 6)) <= optimum <= len(free)
        met += np.ceil(round(bound, 6)) == len(free)
        for s in range(len(free)):
            own = sequence == s
            spans = sorted(zip(offset[own], lengths[own]))
            assert [at for at, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and lengths[own].sum() == 20 - free[s]
    assert met > 250
    assert packing.lower_bound(*np.zeros((2, 0), np.int64), 20) == 0


def test_partitions_exchange_until_the_bound_is_met(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 100)
    draw = random.Random(4)
    lengths = [draw.choice([1, 2, 3, 50, 30, 64]) for _ in range(3000)]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "piece_id long, length long, part string")
    rows.write.parquet(str(tmp_path / "pieces"))
    found = packing.pack_pieces(spark.read.parquet(str(tmp_path / "pieces")), 64)
    assert found.columns == ["piece_id", "length", "part", "sequence_id", "offset"]
    held = defaultdict(list)
    for row in (rows := found.collect()):
        assert row.length == lengths[row.piece_id] and row.part == "x"
        held[row.sequence_id].append((row.offset, row.length))
    assert len({row.piece_id for row in rows}) == len(rows) == len(lengths)
    for spans in held.values():
        spans.sort()
        assert [at for at, _ in spans] == [0, *itertools.accumulate(n for _, n in spans)][:-1] and sum(spans[-1]) <= 64
    needed = packing.lower_bound(*np.unique(lengths, return_counts=True), 64)
    assert len(held) <= np.ceil(needed) + 1


def test_long_documents_are_cut_and_odd_rows_kept(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = library_encoder(spark, path, end_id=2)
    texts = [None, "", "one two", "a b c " * 30, "one two", "x " * 7, "中 文"]
    docs = spark.createDataFrame([(None if i == 4 else i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    pieces = packing.token_pieces(docs, encode, 8).collect()
    whole = encode(pa.array(texts)).to_pylist()
    assert sum(row.length for row in pieces) == sum(map(len, whole))
    found, at = defaultdict(list), 0
    for row in pieces:
        at = at + 1 if row.piece else 0
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.piece == at and len(ids) == row.length and (row.length == 8 or row.piece == 0)
        if row.piece == 0:
            assert row.start == 0
            found[row.doc_id].append([])
        assert row.start == len(found[row.doc_id][-1])
        found[row.doc_id][-1] += ids
    assert sorted(ids for each in found.values() for ids in each) == sorted(whole)
    empty = packing.token_pieces(docs.where("false"), encode, 8).selectExpr("doc_id as piece_id", "length")
    empty.write.parquet(str(tmp_path / "none"))
    assert packing.pack_pieces(spark.read.parquet(str(tmp_path / "none")), 8).count() == 0


def test_lists_of_whole_sequences_have_no_short_piece():
    lists = pa.array([[1] * 16, [2] * 17, [3]], pa.list_(pa.int32()))
    assert [[(p["start"], p["length"]) for p in doc] for doc in packing.cut_ids(lists, 8).to_pylist()] == [[(0, 8), (8, 8)], [(0, 1), (1, 8), (9, 8)], [(0, 1)]]
    assert packing.cut_ids(lists[:0], 8).to_pylist() == []
