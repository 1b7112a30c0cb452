"""Jobs without exact SQL, checked against brute-force computations and their laws."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from dassflow.plans import intake, survey
from tests.conftest import duck


def _key(text):
    if text is None:
        return None
    key = " ".join(unicodedata.normalize("NFKC", text).split()).casefold()
    return key or None


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_scores_by_major_matches_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows, _, _ = survey.scored(spark, base)
    local = rows.select("major", "depression_score", "anxiety_score", "stress_score").toPandas()
    local["major_key"] = local["major"].map(_key)
    local = local[local["major_key"].notna()]
    expected = local.groupby("major_key").agg(
        n=("major_key", "size"),
        d=("depression_score", "mean"),
        a=("anxiety_score", "mean"),
        s=("stress_score", "mean"),
    )
    got = {r.major_key: r for r in survey.scores_by_major(spark, base).collect()}
    assert set(got) == set(expected.index)
    for key, e in expected.iterrows():
        g = got[key]
        assert g.n == e.n
        for mine, theirs in ((g.avg_depression_score, e.d), (g.avg_anxiety_score, e.a), (g.avg_stress_score, e.s)):
            assert (mine is None and theirs != theirs) or mine == pytest.approx(theirs)


def _within_rank_bound(values, q, v, slack=0.01):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (q - slack) * n and below <= (q + slack) * n


def test_approx_score_quantiles_bound(spark, medium):
    rows, _, _ = survey.scored(spark, medium)
    for r in survey.approx_score_quantiles(spark, medium).collect():
        values = [x[0] for x in rows.select(f"{r.scale}_score").dropna().collect()]
        assert _within_rank_bound(values, r.q, r.value), r


def test_approx_item_time_medians_bound(spark, medium):
    con = duck(medium)
    for r in intake.approx_item_time_medians(spark, medium).collect():
        values = [x[0] for x in con.sql(f"SELECT {r.item}E FROM responses WHERE {r.item}E IS NOT NULL").fetchall()]
        assert r.n == len(values)
        assert _within_rank_bound(values, 0.5, r.median_ms) and _within_rank_bound(values, 0.9, r.p90_ms)
        assert r.median_ms <= r.p90_ms


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_approx_distinct_countries_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {
        year: n
        for year, n in duck(base).sql(
            "SELECT year(timezone('UTC', submitted_at)), count(DISTINCT country) FROM responses "
            "GROUP BY ROLLUP (1)"
        ).fetchall()
    }
    got = {r.year: r.n_countries for r in survey.approx_distinct_countries(spark, base).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_laws_of_profiles(spark, medium):
    total = spark.read.parquet(f"{medium}/responses.parquet").count()
    hist = survey.trait_histograms(spark, medium).groupBy("trait").agg(F.sum("n").alias("n")).collect()
    assert all(r.n == total for r in hist)
    answers = intake.item_answer_counts(spark, medium).groupBy("item").agg(F.sum("n").alias("n")).collect()
    assert len(answers) == 52 and all(r.n == total for r in answers)
    codes = intake.codebook_coverage(spark, medium).groupBy("codebook").agg(F.sum("n").alias("n")).collect()
    assert len(codes) == 7 and all(r.n == total for r in codes)
    shares = survey.severity_by_demographic(spark, medium).groupBy("dimension", "category", "scale").agg(
        F.sum("share").alias("s")
    )
    assert all(abs(r.s - 1) < 1e-9 for r in shares.collect())
    summary = intake.export_file_summary(spark, medium).collect()
    assert all(r.header_lines + r.blank_lines + r.valid_lines + r.bad_lines == r.lines for r in summary)
