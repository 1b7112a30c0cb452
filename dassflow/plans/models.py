"""Short-form model jobs: inputs, split, forests, errors, importances, predictions.

A fitted forest is kept for the life of the session per data folder and
settings, so the error report, predictions, importances and band errors of
one forest share a single fit.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dassflow.functions.scoring import band_position
from dassflow.models import features, forest, severity, store
from dassflow.operators.profiles import stress_baseline
from dassflow.plans import intake, survey
from dassflow.runtime import fresh_path
from dassflow.sources import exports, tables
from dassflow.specs import as_coded_scoring_spec

SHORT_FORM = features.ForestSpec()
EXPORT_KEYS = ("file_name", "line_no", "response_id")

# Settings that ``forest_tuning`` compares.
TREE_COUNTS, DEPTHS = (7, 14), (6, 10, 14)

_FITTED: dict[tuple, forest.FittedForest] = {}


def _model_input(spark: SparkSession, base: str, target: str = "stress_score") -> DataFrame:
    responses, scoring, _ = survey.load(spark, base)
    return features.model_input(responses, scoring, target)


def fitted_forest(spark: SparkSession, base: str, spec: features.ForestSpec) -> forest.FittedForest:
    """The forest for ``spec`` on ``base``, fitted once per session and version of the tables."""
    version = tables.modification_times(spark, base, ("responses", *tables.SPEC_TABLES))
    key = (spark.sparkContext.applicationId, base, version, spec)
    if key not in _FITTED:
        _FITTED[key] = forest.fit_forest(_model_input(spark, base, spec.target), spec)
    return _FITTED[key]


def model_input(spark: SparkSession, base: str) -> DataFrame:
    """The 27 predictors and the stress label of every scored row."""
    return _model_input(spark, base)


def country_index(spark: SparkSession, base: str) -> DataFrame:
    """Stored country codes indexed by frequency, NULL sharing the extra index."""
    return features.country_index(tables.responses(spark, base).select("country"))


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Usable rows with their 27 predictors packed in slot order."""
    rows = _model_input(spark, base)
    return features.feature_vectors(rows, features.country_index(tables.responses(spark, base).select("country")))


def feature_slots(spark: SparkSession, base: str) -> DataFrame:
    """Slots of the feature vector, read from the assembled vector's metadata."""
    rows = _model_input(spark, base)
    index = features.country_index(tables.responses(spark, base).select("country"))
    return features.feature_slots(features.assembled(rows, index))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Side of every response id that has a usable feature row."""
    spec = SHORT_FORM
    rows = _model_input(spark, base)
    ids = rows.where(features.usable()).select("response_id").distinct()
    return ids.select("response_id", features.split_side(spec.seed, spec.test_fraction).alias("split"))


def _forest_errors(target: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return forest.forest_errors(fitted_forest(spark, base, replace(SHORT_FORM, target=target)))

    run.__name__ = target.replace("_score", "_forest")
    run.__doc__ = f"Train and test error of the short-form forest for {target}."
    return run


stress_forest = _forest_errors("stress_score")
depression_forest = _forest_errors("depression_score")
anxiety_forest = _forest_errors("anxiety_score")


def stress_forest_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Test rows of the stress forest with their predictions."""
    return forest.test_predictions(fitted_forest(spark, base, SHORT_FORM))


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of each slot of the stress forest."""
    return forest.importances(fitted_forest(spark, base, SHORT_FORM))


def band_error(spark: SparkSession, base: str) -> DataFrame:
    """How many stress bands the forest's test predictions miss by."""
    fitted = fitted_forest(spark, base, SHORT_FORM)
    scoring, _ = tables.specs(spark, base)
    return forest.band_error(forest.test_predictions(fitted), scoring.band_scheme("stress"))


def short_form_stress_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predict stress score and band for every usable parsed export row."""
    fitted = fitted_forest(spark, base, SHORT_FORM)
    scoring, _ = tables.specs(spark, base)
    return forest.predict_rows(fitted, export_rows(spark, base), scoring.band_scheme("stress"), list(EXPORT_KEYS))


def export_rows(spark: SparkSession, base: str) -> DataFrame:
    """The predictors of every valid export line."""
    scoring, _ = tables.specs(spark, base)
    parsed = exports.typed_rows(intake.parsed_lines(spark, base))
    return features.model_input(exports.wide_rows(parsed), scoring, SHORT_FORM.target, keys=EXPORT_KEYS)


def save_stress_model(spark: SparkSession, base: str, path: str) -> None:
    """Fit the stress forest and store it at ``path`` for later sessions."""
    store.save_forest(fitted_forest(spark, base, SHORT_FORM), SHORT_FORM.target, store.specification_version(spark, base), path)


def score_exports(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Predict stress score and band for every usable export row with the model stored at ``path``, without fitting."""
    stored = store.load_forest(spark, path, store.specification_version(spark, base))
    scoring, _ = tables.specs(spark, base)
    return forest.predict_rows(stored, export_rows(spark, base), scoring.band_scheme("stress"), list(EXPORT_KEYS))


def saved_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Store the stress forest, score the exports from the stored files, and show both models' predictions."""
    path = fresh_path(spark, "stress-model")
    save_stress_model(spark, base, path)
    fitted = short_form_stress_predictions(spark, base).select(*EXPORT_KEYS, F.col("prediction").alias("fitted_prediction"))
    stored = score_exports(spark, base, path).withColumnRenamed("prediction", "stored_prediction")
    return fitted.join(stored.drop("response_id"), ["file_name", "line_no"]).select(*EXPORT_KEYS, "fitted_prediction", "stored_prediction", "predicted_band")


def severity_model(spark: SparkSession, base: str) -> DataFrame:
    """How well an ordered logit of the short form predicts the stress band of the test rows."""
    scoring, _ = tables.specs(spark, base)
    bands = scoring.band_scheme("stress")
    path = fresh_path(spark, "severity-input")
    side = features.split_side(SHORT_FORM.seed, SHORT_FORM.test_fraction)
    _model_input(spark, base).where(features.usable()).withColumns({"split": side, "position": band_position(F.col("label"), bands)}).write.parquet(path)
    rows = spark.read.parquet(path)
    predictors = tuple(c for c in features.PREDICTOR_COLUMNS if c not in features.CATEGORICAL.values())
    model = severity.fit_ordered_logit(rows.where("split = 'train'"), predictors, "position")
    counts = rows.where("split = 'test'").groupBy("position", model.band().alias("predicted")).count().collect()
    labels = {b.position: b.label for b in bands.labels_in_order()}
    number = {position: i for i, position in enumerate(sorted(labels))}
    table = np.zeros((len(labels), len(labels)), int)
    for row in counts:
        table[number[row.position], number[row.predicted]] = row["count"]
    kappa = severity.weighted_kappa(table)
    cells = [(labels[a], labels[b], int(table[i, j]), kappa) for a, i in number.items() for b, j in number.items()]
    return spark.createDataFrame(cells, "actual_band string, predicted_band string, n bigint, kappa double")


def forest_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the stress forest for several tree counts and depths.

    The training rows of ``stress_forest`` are split once more by id; its test
    rows take no part.
    """
    rows = _model_input(spark, base)
    training = rows.where(features.usable() & (features.split_side(SHORT_FORM.seed, SHORT_FORM.test_fraction) == "train"))
    inner = replace(SHORT_FORM, seed=SHORT_FORM.seed + 1)  # another seed: another split
    fitted, found = None, []
    for trees in TREE_COUNTS:
        for depth in DEPTHS:
            spec = replace(inner, num_trees=trees, max_depth=depth)
            fitted = replace(fitted, model=forest.grow(fitted.train, spec)) if fitted else forest.fit_forest(training, spec)
            sides = {row.split: row for row in forest.forest_errors(fitted).collect()}
            fit, held_out = sides["train"], sides["test"]
            found.append((trees, depth, fit.n, held_out.n, fit.rmse, held_out.rmse, held_out.mean_rmse))
    best = min(found, key=lambda row: (row[5], row[0], row[1]))
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "num_trees int, max_depth int, n_fit bigint, n_held_out bigint, fit_rmse double, held_out_rmse double, mean_rmse double, best boolean",
    )


def stress_model_as_coded(spark: SparkSession, base: str) -> DataFrame:
    """The original analysis's stress baseline and forest errors, computed the way its code does.

    Answers aren't checked, rows are split one by one, so that copies may
    part, and countries are indexed over all rows, test rows included.
    """
    responses = tables.responses(spark, base)
    rows = features.model_input(responses, as_coded_scoring_spec(), SHORT_FORM.target)
    index = features.country_index(responses.select("country"))
    codes = responses.agg(F.count_distinct("country")).first()[0]
    spec = replace(SHORT_FORM, max_bins=max(SHORT_FORM.max_bins, codes + 1))
    side = F.when(F.rand(spec.seed) < spec.test_fraction, "test").otherwise("train")
    fitted = forest.fit_forest(rows, spec, side, index)
    sides = {row.split: row for row in forest.forest_errors(fitted).collect()}
    baseline = stress_baseline(rows, "label").withColumnRenamed("rmse", "baseline_rmse")
    return baseline.withColumns({
        "n_left_out": F.lit(fitted.left_out).cast("bigint"),
        "n_train": F.lit(sides["train"].n).cast("bigint"),
        "n_test": F.lit(sides["test"].n).cast("bigint"),
        "train_rmse": F.lit(sides["train"].rmse),
        "test_rmse": F.lit(sides["test"].rmse),
    })
