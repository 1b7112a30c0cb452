"""Short-form forest: split laws, indexing rules, errors, importances and predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dassflow.models import features, forest
from dassflow.plans import models
from dassflow.sources import tables


def test_country_index_order_and_shared_slot(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "country string")
    index = {r.country: r.country_index for r in features.country_index(rows).collect()}
    assert index == {"c": 0.0, "a": 1.0, "b": 2.0, None: 3.0}
    new = spark.createDataFrame([("new", 1), (None, 2), ("a", 3)], "country string, k int")
    got = {r.k: r.country_index for r in features.apply_country_index(new, features.country_index(rows)).collect()}
    assert got == {1: 3.0, 2: 3.0, 3: 1.0}


def test_category_limit_folds_rare_codes(spark):
    rows = spark.createDataFrame([(f"c{i:03d}",) for i in range(200)], "country string")
    index = features.country_index(rows, max_categories=149)
    top = index.agg(F.max("country_index")).first()[0]
    assert top == 149.0
    assert index.where(F.col("country_index") == 149.0).count() == 200 - 149 + 1


def test_rmse_formula(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 6.0)], "label int, prediction double")
    rmse = df.select(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    assert rmse == pytest.approx(math.sqrt(3))


def test_split_is_seeded_disjoint_and_complete(spark, small):
    first = models.train_test_split(spark, small)
    second = models.train_test_split(spark, small)
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.groupBy("response_id").count().where("count > 1").count() == 0
    usable = models.model_input(spark, small)
    ids = usable.where(features.usable()).select("response_id").distinct().count()
    assert first.count() == ids


def test_forest_beats_mean_and_explains_itself(spark, small):
    errors = {r.split: r for r in models.stress_forest(spark, small).collect()}
    assert errors["test"].rmse < errors["test"].mean_rmse
    total = models.model_input(spark, small)
    assert errors["train"].n + errors["test"].n == total.where(features.usable()).count()
    weights = models.feature_importances(spark, small).collect()
    assert len(weights) == 27 and all(w.importance >= 0 for w in weights)
    assert sum(w.importance for w in weights) == pytest.approx(1.0, abs=1e-9)
    slots = [(r.idx, r.name) for r in models.feature_slots(spark, small).orderBy("idx").collect()]
    assert [(w.idx, w.name) for w in sorted(weights)] == slots


def test_predictions_stay_within_training_labels(spark, small):
    fitted = models.fitted_forest(spark, small, models.SHORT_FORM)
    lo, hi = fitted.train.agg(F.min("label"), F.max("label")).first()
    preds = models.stress_forest_predictions(spark, small)
    assert preds.count() == fitted.test.count()
    assert preds.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    bands = models.band_error(spark, small).collect()
    assert all(0 <= b.distance <= 4 for b in bands)
    assert sum(b.n for b in bands) == preds.count()


def test_reference_settings_fit_on_small_data(spark, small):
    rows = models.model_input(spark, small)
    fitted = forest.fit_forest(rows, features.ForestSpec())
    assert fitted.model.getNumTrees == 14
    assert fitted.model.getMaxDepth() == 14


def test_split_share_on_the_largest_table(spark):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = models.model_input(spark, base)
    usable = rows.where(features.usable())
    sides = usable.join(models.train_test_split(spark, base), "response_id")
    total = sides.count()
    share = sides.where(F.col("split") == "test").count() / total
    assert total >= 10_000 and abs(share - 0.2) <= 0.02


def test_exports_without_a_full_score_are_predicted(spark, small):
    fitted = models.fitted_forest(spark, small, models.SHORT_FORM)
    rows = models.model_input(spark, small).where(features.usable()).limit(20).withColumn("label", F.lit(None).cast("int"))
    bands = tables.specs(spark, small)[0].band_scheme("stress")
    assert forest.predict_rows(fitted, rows, bands, ["response_id"]).where("prediction is not null").count() == 20


def test_tuning_uses_only_training_rows(spark, medium):
    found = models.forest_tuning(spark, medium).collect()
    train = next(row for row in models.stress_forest(spark, medium).collect() if row.split == "train")
    assert {(row.num_trees, row.max_depth) for row in found} == {(t, d) for t in models.TREE_COUNTS for d in models.DEPTHS}
    assert {row.n_fit + row.n_held_out for row in found} == {train.n}
    (best,) = [row for row in found if row.best]
    assert best.held_out_rmse == min(row.held_out_rmse for row in found) < best.mean_rmse


def test_original_model_accounts_for_every_row(spark, medium):
    row = models.stress_model_as_coded(spark, medium).first()
    assert row.n_train + row.n_test + row.n_left_out == tables.responses(spark, medium).count()
    assert row.train_rmse < row.test_rmse < row.baseline_rmse


def test_rows_keep_their_place_in_growing_trees(spark, small, monkeypatch):
    fitted = models.fitted_forest(spark, small, models.SHORT_FORM)
    assert fitted.model.getCacheNodeIds()
    plain = forest.RandomForestRegressor
    monkeypatch.setattr(forest, "RandomForestRegressor", lambda **settings: plain(**settings | {"cacheNodeIds": False}))
    trees = lambda model: model.toDebugString.split("\n", 1)[1]  # the first line names the model
    assert trees(forest.grow(fitted.train, models.SHORT_FORM)) == trees(fitted.model)


def test_exchanged_histograms_are_bounded():
    assert [forest.partitions_for(rows) for rows in (0, 50_000)] == [1, 6]
    assert forest.partitions_for(5_000_000) == forest.partitions_for(30_000_000) == forest.MOST_PARTITIONS
