"""The specification check finds every kind of problem, on tables broken for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dassflow.operators.speccheck import SpecificationError, checked_specs, spec_problems
from dassflow.sources.tables import SPEC_TABLES, read_table


def problems(spark, base, **changed):
    found = {name: changed.get(name, lambda t: t)(read_table(spark, base, name)) for name in SPEC_TABLES}
    return {tuple(row) for row in spec_problems(found["codebooks"], found["scale_items"], found["score_bands"]).collect()}


def again(condition):
    return lambda table: table.union(table.where(condition))


def without(condition):
    return lambda table: table.where(f"not ({condition})")


@pytest.mark.parametrize(
    "table, change, expected",
    [
        ("codebooks", again("codebook = 'gender' and code = 1"), ("codebooks", "gender", "1", "repeated_code")),
        ("codebooks", lambda t: t.withColumn("label", F.when(F.col("codebook") == "engnat", "Yes").otherwise(F.col("label"))), ("codebooks", "engnat", "Yes", "repeated_label")),
        ("scale_items", again("item = 'Q3A'"), ("scale_items", "depression", "Q3A", "item_not_once")),
        ("scale_items", without("item = 'Q3A'"), ("scale_items", "DASS", "Q3A", "item_not_once")),
        ("scale_items", without("item = 'Q3A'"), ("scale_items", "depression", "13", "scale_size")),
        ("scale_items", without("scale = 'Extraversion'"), ("scale_items", "Extraversion", "0", "scale_size")),
        ("score_bands", without("scale = 'stress' and position = 0"), ("score_bands", "stress", "Mild", "band_gap")),
    ],
)
def test_each_problem_is_found(spark, small, table, change, expected):
    assert problems(spark, small) == set()
    assert expected in problems(spark, small, **{table: change})


def test_scoring_refuses_a_broken_specification(spark, small, tmp_path):
    for name in SPEC_TABLES:
        table = read_table(spark, small, name)
        (table.where("item != 'Q3A'") if name == "scale_items" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SpecificationError, match="Q3A"):
        checked_specs(spark, str(tmp_path))
