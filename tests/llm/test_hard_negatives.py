"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dassflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"  # the last clashes with a name used inside


def brute_force(rows):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows if i is not None and label is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, vector in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score]
            yield from ((anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:3], 1))


@pytest.mark.parametrize("block_rows", [2, 40, 5000])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    draw = random.Random(9)
    rows = [(i, [draw.gauss(0.3, 0.4) for _ in range(6)], draw.randrange(3), "x") for i in range(200)]
    rows += [(200 + i, [0.5, 0.5, 0.0, 0.0, -0.5, 0.25], i % 3, "x") for i in range(30)]  # ties
    rows += [(300, None, 1, "x"), (305, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (310, [math.nan] * 6, 1, "x"), (315, [math.inf] * 6, 1, "x")]
    rows += [(320, [0.5] * 6, None, "x"), (None, [0.5] * 6, 1, "x"), (325, [0.5], 1, "x"), (330, [0.0] * 6, 1, "x"), (335, [0.5] * 6, 9, "x"), (340, [], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows))


def test_the_search_stops_before_the_end_of_the_lists():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(0, 50, (3000, 4)))
    vectors[:5] = 400
    block = hard_negatives.Block(np.arange(3000), np.zeros(3000), vectors.copy(), np.argsort(vectors, axis=0).T)
    block.vectors[block.depth > 500] = np.nan  # spoils all scores if it is read
    asked = [(-1, 0, np.array([-(2.0**62)]), np.array([2.0**62]))]
    ((anchor, ((ids, scores),)),) = block.best(np.array([[1.0, 1, 1, 1]]), asked, 3, True)
    assert anchor == 0 and ids.tolist() == [0, 1, 2] and scores.tolist() == [1600] * 3


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
