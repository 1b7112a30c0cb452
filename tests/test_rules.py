"""Scoring, banding and decoding rules on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dassflow.operators.decoding import decode_demographics, with_age_group
from dassflow.operators.reports import codebook_dimension, ordered_means
from dassflow.operators.scoring import severity_label
from dassflow.operators.scoring import score_respondents
from dassflow.specs import as_coded_decode_spec, as_coded_scoring_spec
from dassflow.sources import tables

ITEMS = [f"Q{j}A" for j in range(1, 43)]
TIPI = [f"TIPI{j}" for j in range(1, 11)]
DEPRESSION = {3, 5, 10, 13, 16, 17, 21, 24, 26, 31, 34, 37, 38, 42}
ANXIETY = {2, 4, 7, 9, 15, 19, 20, 23, 25, 28, 30, 36, 40, 41}


@pytest.fixture(scope="module")
def published(spark, small):
    return tables.specs(spark, small)


def answer_rows(spark, rows):
    schema = ", ".join(f"{c} int" for c in ITEMS + TIPI)
    return spark.createDataFrame(rows, schema)


def scores(spark, spec, rows):
    out = score_respondents(answer_rows(spark, rows), spec, keep=())
    return out.select("depression_score", "anxiety_score", "stress_score").collect()


def test_sums_and_single_items(spark, published):
    scoring, _ = published
    ones = [1] * 42 + [4] * 10
    rows = [ones, [4] * 42 + [4] * 10]
    for j in range(1, 43):
        r = list(ones)
        r[j - 1] = 4
        rows.append(r)
    got = scores(spark, scoring, rows)
    assert tuple(got[0]) == (0, 0, 0)
    assert tuple(got[1]) == (42, 42, 42)
    for j, row in enumerate(got[2:], start=1):
        expected = (3, 0, 0) if j in DEPRESSION else (0, 3, 0) if j in ANXIETY else (0, 0, 3)
        assert tuple(row) == expected, j


def test_missing_and_zero_answers(spark, published):
    scoring, _ = published
    base = [1] * 42 + [4] * 10
    with_null = list(base)
    with_null[2] = None
    with_zero = list(base)
    with_zero[2] = 0
    got = scores(spark, scoring, [with_null, with_zero])
    assert tuple(got[0]) == (None, 0, 0)
    assert tuple(got[1]) == (None, 0, 0)
    coded = scores(spark, as_coded_scoring_spec(), [with_zero])
    assert tuple(coded[0]) == (-1, 0, 0)


@pytest.mark.parametrize(
    "scale,edges",
    [
        ("depression", [(0, "Normal"), (9, "Normal"), (10, "Mild"), (13, "Mild"), (14, "Moderate"), (20, "Moderate"),
                        (21, "Severe"), (27, "Severe"), (28, "Extremely Severe"), (42, "Extremely Severe")]),
        ("anxiety", [(0, "Normal"), (7, "Normal"), (8, "Mild"), (9, "Mild"), (10, "Moderate"), (14, "Moderate"),
                     (15, "Severe"), (19, "Severe"), (20, "Extremely Severe"), (42, "Extremely Severe")]),
        ("stress", [(0, "Normal"), (14, "Normal"), (15, "Mild"), (18, "Mild"), (19, "Moderate"), (25, "Moderate"),
                    (26, "Severe"), (32, "Severe"), (33, "Extremely Severe"), (42, "Extremely Severe")]),
    ],
)
def test_band_edges(spark, published, scale, edges):
    scoring, _ = published
    values = [(v,) for v, _ in edges] + [(-1,), (None,)]
    df = spark.createDataFrame(values, f"{scale}_score int")
    got = [r[0] for r in df.select(severity_label(scoring, scale)).collect()]
    assert got == [label for _, label in edges] + [None, None]
    coded = [r[0] for r in df.select(severity_label(as_coded_scoring_spec(), scale)).collect()]
    assert coded == [label for _, label in edges] + ["Extremely Severe", "Extremely Severe"]


def test_age_bands(spark, published):
    scoring, _ = published
    ages = [0, 17, 18, 23, 24, 25, 33, 34, 35, 1998, -1, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    documented = [r.age_group for r in with_age_group(df, scoring).collect()]
    assert documented == ["Below 18", "Below 18", "18-24", "18-24", "18-24", "25-34", "25-34", "25-34",
                          "35 and above", "35 and above", None, None]
    coded = [r.age_group for r in with_age_group(df, as_coded_scoring_spec()).collect()]
    assert coded == ["Below 18", "Below 18", "18-24", "18-24", "35 and above", "25-34", "25-34", "35 and above",
                     "35 and above", "35 and above", "35 and above", "35 and above"]


def test_traits(spark, published):
    scoring, _ = published
    example = [1] * 42 + [5, 3, 6, 7, 1, 2, 4, 1, 2, 6]
    unanswered = [1] * 42 + [0] * 10
    df = answer_rows(spark, [example, unanswered])
    traits = ["Extraversion", "Agreeableness", "Conscientiousness", "Emotional_Stability", "Openness_to_Experiences"]
    got = [tuple(r) for r in score_respondents(df, scoring, keep=()).select(*traits).collect()]
    assert got == [(5.5, 4.5, 6.5, 1.5, 1.5), (None,) * 5]
    coded = [tuple(r) for r in score_respondents(df, as_coded_scoring_spec(), keep=()).select(*traits).collect()]
    assert coded == [(5.5, 4.5, 6.5, 1.5, 5.5), (4.0,) * 5]


def test_reverse_twice_is_identity(spark, published):
    from dassflow.functions.scoring import item_score
    from dassflow.specs import Item, Scale

    item = Item("x", True, 1, 7)
    scale = Scale("t", "TIPI", (item,), "mean", False, "t")
    df = spark.createDataFrame([(v,) for v in range(1, 8)], "x int")
    twice = df.select(item_score(item, scale, col=item_score(item, scale)).alias("y"))
    assert [r.y for r in twice.collect()] == list(range(1, 8))


def test_codebook_fan_out_and_null_group(spark, published):
    scoring, decode = published
    rows = [(0, 1, 40), (1, 1, 30), (2, 1, 20), (3, 1, 10), (3, 1, 14), (4, 1, 2)]
    df = spark.createDataFrame(rows, "education int, gender int, stress_score int")
    documented = decode_demographics(df, decode)
    assert documented.count() == 6
    coded_books = as_coded_decode_spec(decode)
    coded = decode_demographics(df, coded_books)
    assert coded.count() == 8
    by_edu = documented.groupBy("education_type").agg(F.avg("stress_score").alias("m"))
    got = {r.education_type: r.m for r in by_edu.collect()}
    assert got == {None: 40, "< High school": 30, "High school": 20, "University": 12, "Graduate": 2}
    male = coded.where(F.col("gender_type") == "Male").agg(F.avg("stress_score")).first()[0]
    assert male == pytest.approx(140 / 8)


def test_education_report_keeps_null_group_first(spark, published):
    scoring, decode = published
    rows = [(0, 40), (1, 30), (2, 20), (3, 10), (3, 14), (4, 2)]
    df = decode_demographics(spark.createDataFrame(rows, "education int, stress_score int"), decode)
    out = ordered_means(df, codebook_dimension(decode, "education", null_first=True), ["stress_score"]).collect()
    assert [(r.education_type, r.position, r.avg_stress_score) for r in out] == [
        (None, 0, 40.0), ("< High school", 1, 30.0), ("High school", 2, 20.0), ("University", 3, 12.0), ("Graduate", 4, 2.0)
    ]


def test_column_families(spark, small):
    from dassflow.operators.columns import drop_family, select_families

    responses = tables.responses(spark, small)
    picked = select_families(responses, ["TIPI", "Q"], ["country", "age", "TIPI1"])
    assert picked.columns[:10] == TIPI
    assert picked.columns[10:136] == [c for c in responses.columns if c.startswith("Q")]
    assert picked.columns[136:] == ["country", "age"]
    assert not any(c.startswith("Q") for c in drop_family(picked, "Q").columns)
    assert select_families(responses, ["tipi"], []).columns == []
