"""Delimited text and Parquet round trips, with a hand-written odd file."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dassflow.sources import tables
from dassflow.sources.files import read_delimited, write_delimited, write_new_table
from tests.compare import assert_same_rows


def test_tab_separated_round_trip(spark, small):
    folder = tempfile.mkdtemp(prefix="dassflow-tsv-")
    # An empty field reads back as NULL, so empty strings are compared as NULL.
    stored = tables.responses(spark, small).drop("submitted_at", "loaded_at")
    original = stored.select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in stored.dtypes
    ])
    path = os.path.join(folder, "responses.csv")
    write_delimited(original, path)
    typed = read_delimited(spark, path, schema=original.schema)
    cols = original.columns
    assert_same_rows(typed.select(*cols).collect(), original.collect(), cols)
    inferred = read_delimited(spark, path)
    back = inferred.select(*[F.col(c).cast(t) for c, t in original.dtypes])
    assert_same_rows(back.collect(), original.collect(), cols)


def test_parquet_sink_refuses_existing_path(spark, small):
    folder = tempfile.mkdtemp(prefix="dassflow-parquet-")
    df = tables.read_table(spark, small, "codebooks")
    target = os.path.join(folder, "books")
    write_new_table(df, target)
    assert sorted(spark.read.parquet(target).collect()) == sorted(df.collect())
    with pytest.raises(FileExistsError):
        write_new_table(df, target)


def test_hand_written_file_keeps_commas_and_rejects_tokens(spark):
    folder = tempfile.mkdtemp(prefix="dassflow-odd-")
    good = os.path.join(folder, "good.csv")
    bad = os.path.join(folder, "bad.csv")
    with open(good, "w") as fh:
        fh.write("age\tmajor\n21\tLaw, Politics\n\t\n")
    with open(bad, "w") as fh:
        fh.write("age\tmajor\ntwenty\tArt\n")
    rows = read_delimited(spark, good, schema="age int, major string", multi_line=True).collect()
    assert [(r.age, r.major) for r in rows] == [(21, "Law, Politics"), (None, None)]
    with pytest.raises(Exception, match="(?i)malformed|parse|cast|FAILFAST"):
        read_delimited(spark, bad, schema="age int, major string").collect()


def test_empty_strings_and_nulls_stay_apart(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="dassflow-empty-"), "table")
    rows = [(1, ""), (2, None), (3, "a")]
    write_delimited(spark.createDataFrame(rows, "id int, text string"), target)
    assert sorted(tuple(row) for row in read_delimited(spark, target, schema="id int, text string", multi_line=True).collect()) == rows
