"""Property checks over generated rows: score ranges, decoding row counts, split laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dassflow.models.features import split_side
from dassflow.operators.decoding import decode_demographics
from dassflow.operators.scoring import score_respondents
from dassflow.sources import tables

ITEMS = [f"Q{j}A" for j in range(1, 43)]
TIPI = [f"TIPI{j}" for j in range(1, 11)]
# Answers as stored: valid values plus NULL, 0 and the out-of-range values seen in exports.
ANSWER = st.one_of(st.none(), st.sampled_from([-1, 0, 1, 2, 3, 4, 5, 9]))
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.lists(ANSWER, min_size=52, max_size=52), min_size=1, max_size=30))
def test_scores_are_in_range_or_null(spark, small, rows):
    scoring, _ = tables.specs(spark, small)
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in ITEMS + TIPI))
    out = score_respondents(df, scoring, keep=tuple(ITEMS)).collect()
    for row in out:
        for s in scoring.dass_scales():
            value = row[s.output]
            answers = [row[it.column] for it in s.items]
            if all(a is not None and 1 <= a <= 4 for a in answers):
                assert value == sum(a - 1 for a in answers)
                assert 0 <= value <= 42
            else:
                assert value is None


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-2, 80)), min_size=1, max_size=40))
def test_unique_codebooks_keep_rows(spark, small, codes):
    _, decode = tables.specs(spark, small)
    rows = [tuple(c for _ in range(7)) for c in codes]
    names = ["education", "gender", "engnat", "orientation", "religion", "race", "married"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    assert decode_demographics(df, decode).count() == len(codes)


@SLOW
@given(st.lists(st.integers(0, 2**62), min_size=1, max_size=200), st.integers(0, 1000))
def test_split_is_deterministic_disjoint_and_complete(spark, ids, seed):
    df = spark.createDataFrame([(i,) for i in ids + ids], "response_id long")
    sides = df.select("response_id", split_side(seed, 0.2).alias("split"))
    per_id = sides.groupBy("response_id").agg(F.count_distinct("split").alias("sides")).collect()
    assert {r.response_id for r in per_id} == set(ids)
    assert all(r.sides == 1 for r in per_id)
    again = df.select("response_id", split_side(seed, 0.2).alias("split"))
    assert sorted(sides.collect()) == sorted(again.collect())
