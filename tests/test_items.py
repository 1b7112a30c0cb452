"""Item statistics against plain pandas and numpy over the same rows."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from dassflow.plans import survey
from dassflow.sources import tables


@pytest.fixture(params=["medium", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def item_frame(spark, base):
    """Scored items of all rows; NaN where an answer is missing or out of range."""
    rows = pd.read_parquet(f"{base}/responses.parquet")
    spec, _ = tables.specs(spark, base)
    scored = {}
    for scale in spec.traits() + spec.dass_scales():
        for item in scale.items:
            x = rows[item.column].astype(float)
            x = x.where(x.between(item.min_value, item.max_value))
            x = item.min_value + item.max_value - x if item.reversed else x
            scored[item.column] = x - item.min_value if scale.rebase else x
    return spec, pd.DataFrame(scored)


def test_reliability(spark, base):
    spec, scored = item_frame(spark, base)
    found = {row.item: row for row in survey.scale_reliability(spark, base).collect()}
    assert len(found) == scored.shape[1]
    for scale in spec.traits() + spec.dass_scales():
        columns = [item.column for item in scale.items]
        x = scored[columns].dropna()

        def alpha(part):
            k = part.shape[1]
            return k / (k - 1) * (1 - part.var().sum() / part.sum(axis=1).var())

        for column in columns:
            rest = x.drop(columns=column)
            row = found[column]
            assert (row.scale, row.n) == (scale.name, len(x))
            assert np.allclose([row.mean, row.sd, row.alpha], [x[column].mean(), x[column].std(), alpha(x)])
            assert np.isclose(row.item_rest_r, x[column].corr(rest.sum(axis=1)))
            assert row.alpha_without is None if len(columns) == 2 else np.isclose(row.alpha_without, alpha(rest))


def test_reliability_without_rows(spark, medium):
    spec, _ = tables.specs(spark, medium)
    from dassflow.operators.items import best_three_questions, scale_reliability

    none = tables.responses(spark, medium).where("false")
    found = scale_reliability(none, spec).collect()
    assert len(found) == 52 and all(row.n == 0 and row.alpha is None and row.mean is None for row in found)
    sets = best_three_questions(none, spec)
    assert sets.count() == 34_440 and sets.where("rmse is not null or n > 0").isEmpty()


def test_attention(spark, base):
    expected = {}
    for row in pd.read_parquet(f"{base}/responses.parquet").astype(object).to_dict("records"):
        row = {k: None if pd.isna(v) else v for k, v in row.items()}
        order = sorted(range(1, 43), key=lambda j: (row[f"Q{j}I"] is None, row[f"Q{j}I"] or 0, j))
        answers = [row[f"Q{j}A"] if row[f"Q{j}A"] in (1, 2, 3, 4) else None for j in order]
        runs = [len(list(same)) for answer, same in groupby(answers) if answer is not None]
        times = [int(row[f"Q{j}E"]) for j in order if row[f"Q{j}E"] is not None]
        spent = sum(times) if times else None
        left = None if spent is None else int(row["testelapse"]) * 1000 - spent
        expected[row["response_id"], row["loaded_at"].timestamp()] = (len(answers) - answers.count(None), max(runs, default=0), spent, left)
    found = survey.response_attention(spark, base).selectExpr("*", "cast(loaded_at as double) as at").collect()
    assert len(found) == len(expected)
    assert {(r.response_id, r.at): (r.n_valid, r.longest_run, r.items_ms, r.unexplained_ms) for r in found} == expected


def test_best_three_questions(spark, base):
    spec, scored = item_frame(spark, base)
    x = scored[[item.column for scale in spec.dass_scales() for item in scale.items]].dropna()
    found = survey.best_three_questions(spark, base).toPandas()
    assert len(found) == 34_440 and (found.n == len(x)).all()
    for scale in spec.dass_scales():
        ranked = found[found.scale == scale.name].sort_values("rank")
        assert ranked["rank"].tolist() == list(range(1, 11_481)) and ranked.rmse.is_monotonic_increasing
        y = x[[item.column for item in scale.items]].sum(axis=1)
        for row in ranked.iloc[[0, 1, 5_000, 11_479]].itertuples():
            inputs = np.column_stack([np.ones(len(x)), x[[row.item_1, row.item_2, row.item_3]]])
            off = y - inputs @ np.linalg.lstsq(inputs, y, rcond=None)[0]
            assert np.isclose(row.rmse, np.sqrt((off**2).mean()), atol=2e-6)


def test_effect_sizes(spark, base):
    decoded, spec, _ = survey.decoded(spark, base, age=True)
    rows = decoded.toPandas()
    found = survey.demographic_effect_sizes(spark, base).collect()
    assert len(found) == 24
    for row in found:
        column = row.dimension if row.dimension == "age_group" else f"{row.dimension}_type"
        used = rows[[column, row.score]].dropna().astype({row.score: float})
        means = used.groupby(column)[row.score].mean()
        assert (row.n, row.n_groups) == (len(used), len(means))
        between = ((used[column].map(means) - used[row.score].mean()) ** 2).sum()
        assert np.isclose(row.eta_squared, between / ((used[row.score] - used[row.score].mean()) ** 2).sum())
        assert np.isclose(row.highest_mean, means.max()) and np.isclose(row.lowest_mean, means.min())
        assert np.isclose(means[row.highest_category], means.max()) and np.isclose(means[row.lowest_category], means.min())
