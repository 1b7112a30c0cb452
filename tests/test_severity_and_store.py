"""The ordered logit against known odds, and stored models against fitted ones."""

from __future__ import annotations

import numpy as np
import pytest

from dassflow.models import severity, store
from dassflow.plans import models


def sample(n=6000):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(n, 2))
    total = 1.5 * x[:, 0] - 0.5 * x[:, 1] + draw.logistic(size=n)
    return x, np.searchsorted([-1.0, 0.5, 2.0], total) * 2  # positions 0, 2, 4 and 6


def test_fit_recovers_thresholds_and_weights_in_any_unit(spark, tmp_path):
    x, y = sample()
    predicted = []
    for i, (scale, shift) in enumerate(((1.0, 0.0), (1000.0, -7.0))):
        rows = [(float(a * scale + shift), float(b), float(a * 2), 1.0, int(p)) for (a, b), p in zip(x, y)]
        path = str(tmp_path / f"rows{i}")
        spark.createDataFrame(rows, "a double, b double, twice double, same double, position int").write.parquet(path)
        table = spark.read.parquet(path)
        model = severity.fit_ordered_logit(table, ("a", "b", "twice", "same"), "position")
        weight = model.weights[0] * scale + model.weights[2] * 2  # the first and third say the same
        assert weight == pytest.approx(1.5, abs=0.12) and model.weights[1] == pytest.approx(-0.5, abs=0.12)
        assert np.diff(model.thresholds) == pytest.approx([1.5, 1.5], abs=0.15) and model.positions == (0, 2, 4, 6)
        predicted.append([r.band for r in table.select(model.band().alias("band"), "b").orderBy("b").collect()])
    assert np.mean(np.array(predicted[0]) == predicted[1]) > 0.999


def test_derivatives_equal_differences():
    x, y = sample(50)
    at = np.array([-1.0, 0.3, 1.8, 0.7, -0.2])
    value = lambda p: severity.derivatives(x, y // 2, p[:3], p[3:])
    first, second = value(at)[1:]
    for i, step in enumerate(np.eye(5) * 1e-5):
        up, down = value(at + step), value(at - step)
        assert first[i] == pytest.approx((up[0] - down[0]) / 2e-5, rel=1e-4, abs=1e-5)
        assert second[i] == pytest.approx((up[1] - down[1]) / 2e-5, rel=1e-4, abs=1e-4)


def test_kappa():
    assert severity.weighted_kappa(np.diag([3, 4, 5])) == 1
    assert severity.weighted_kappa([[1, 1], [1, 1]]) == 0
    assert severity.weighted_kappa([[4, 0], [0, 0]]) is None


def test_severity_model_agrees_better_than_chance(spark, medium):
    rows = models.severity_model(spark, medium).collect()
    assert len(rows) == 25 and len({r.kappa for r in rows}) == 1 and rows[0].kappa > 0.3


def test_stored_forest_predicts_the_same_and_refuses_another_specification(spark, small, tmp_path):
    rows = models.saved_model_scoring(spark, small).collect()
    assert rows and all(r.fitted_prediction == r.stored_prediction and r.predicted_band for r in rows)
    path = str(tmp_path / "model")
    models.save_stress_model(spark, small, path)
    with pytest.raises(FileExistsError):
        models.save_stress_model(spark, small, path)
    with pytest.raises(store.OtherSpecification):
        store.load_forest(spark, path, "another")


def test_specification_version_ignores_order_but_no_value(spark, small, tmp_path):
    def version(name, change):
        for table in store.SCORING_TABLES:
            change(spark.read.parquet(f"{small}/{table}.parquet"), table).write.parquet(str(tmp_path / name / f"{table}.parquet"))
        return store.specification_version(spark, str(tmp_path / name))

    stored = store.specification_version(spark, small)
    assert version("sorted", lambda t, name: t.orderBy(t.columns[2]).repartition(2)) == stored
    assert version("changed", lambda t, name: t.na.replace("Normal", "None") if name == "score_bands" else t) != stored
    assert version("repeated", lambda t, name: t.union(t.limit(1)) if name == "scale_items" else t) != stored
