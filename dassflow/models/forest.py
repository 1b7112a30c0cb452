"""Short-form random forests: fit, evaluate, explain, apply.

MLlib grows the trees: executors build split histograms over the binned
training rows and the driver only keeps the trees themselves. The training
rows are dealt out by their keys into partitions of a fixed size, so histogram
building is spread over the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.functions.scoring import band_label, band_position
from dassflow.models.features import (
    FEATURE_SLOTS,
    ForestSpec,
    apply_country_index,
    assembler,
    country_index,
    has_predictors,
    split_side,
    usable,
)
from dassflow.operators.reports import in_order
from dassflow.runtime import fresh_path
from dassflow.specs import BandScheme

# Training rows in a partition, up to the greatest number of partitions. Trees sample
# rows by partition, so the number of partitions depends on the rows alone and a seed
# gives one model on any cluster. Every partition sends a histogram for each node of
# the trees, so beyond that number partitions get larger, and what is exchanged
# depends on the size of the trees and not on the rows.
PARTITION_ROWS = 10_000
MOST_PARTITIONS = 12


def partitions_for(rows: int) -> int:
    return min(1 + rows // PARTITION_ROWS, MOST_PARTITIONS)


@dataclass
class FittedForest:
    model: RandomForestRegressionModel
    index: DataFrame  # country index fitted on the training rows
    train: DataFrame  # assembled training rows
    test: DataFrame  # assembled test rows
    left_out: int  # model-input rows dropped for a missing predictor or label
    merged_codes: int  # country codes past the forest's categories, which share the index of unseen ones


def fit_forest(rows: DataFrame, spec: ForestSpec, side: Column | None = None, index: DataFrame | None = None) -> FittedForest:
    """Split model-input rows, index countries, fit the forest.

    Rows are split by id and countries indexed on the training side, unless
    ``side`` (``'train'`` or ``'test'``) or ``index`` say otherwise. The narrow
    model input is written once; everything after reads that table.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "forest_input")
    side = split_side(spec.seed, spec.test_fraction) if side is None else side
    rows.withColumns({"split": side, "usable": usable()}).write.parquet(path)
    sided = spark.read.parquet(path)
    left_out = sided.where("not usable").count()
    good = sided.where("usable").drop("usable")
    index_path = fresh_path(spark, "forest_countries")
    index = country_index(good.where(F.col("split") == "train"), spec.max_categories) if index is None else index
    index.write.parquet(index_path)
    index = spark.read.parquet(index_path)
    codes = index.where("country is not null").count()
    assembled = assembler().transform(apply_country_index(good, index))
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    return FittedForest(grow(train, spec), index, train, test, left_out, max(0, codes - spec.max_categories))


def grow(train: DataFrame, spec: ForestSpec) -> RandomForestRegressionModel:
    """Fit the trees on assembled training rows."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=spec.num_trees,
        maxDepth=spec.max_depth,
        maxBins=spec.max_bins,
        seed=spec.seed,
        # Every pass over the rows goes on from the node that a row has reached in each
        # tree; otherwise it would send the row down all trees again from their roots.
        cacheNodeIds=True,
    )
    # Tree growing reads its input several times (split candidates, binning);
    # keep the narrow vectors for the fit and release them afterwards.
    inputs = (
        train.repartition(partitions_for(train.count()), "response_id", "loaded_at")
        .sortWithinPartitions("response_id", "loaded_at")
        .select("features", F.col("label").cast("double"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return forest.fit(inputs)
    finally:
        inputs.unpersist()


def predictions(fitted: FittedForest, side: str = "test") -> DataFrame:
    rows = fitted.test if side == "test" else fitted.train
    return fitted.model.transform(rows)


def forest_errors(fitted: FittedForest) -> DataFrame:
    """Per split: rows, forest RMSE, RMSE of the training mean, population std of labels."""
    both = fitted.model.transform(fitted.train.unionByName(fitted.test))
    train_mean = both.where(F.col("split") == "train").agg(F.avg("label").alias("m"))
    mean_value = train_mean.first()["m"]
    label = F.col("label").cast("double")
    errors = both.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((label - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((label - F.lit(mean_value)) ** 2)).alias("mean_rmse"),
        F.stddev_pop(label).alias("label_std"),
    )
    return in_order(errors, F.col("split").desc())


def test_predictions(fitted: FittedForest) -> DataFrame:
    return predictions(fitted, "test").select(
        "response_id", "loaded_at", F.col("label").cast("int").alias("label"), "prediction"
    )


def importances(fitted: FittedForest) -> DataFrame:
    """Impurity importance of each slot, normalised to sum to 1 (27 model-summary values)."""
    weights = fitted.model.featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    rows = [(i, name, float(w) / total) for i, (name, w) in enumerate(zip(FEATURE_SLOTS, weights))]
    spark = fitted.train.sparkSession
    return spark.createDataFrame(rows, "idx int, name string, importance double")


def band_error(preds: DataFrame, bands: BandScheme) -> DataFrame:
    """Rows per distance between the band of the label and the band of the prediction."""
    dist = F.abs(
        band_position(F.col("label").cast("double"), bands) - band_position(F.col("prediction"), bands)
    ).cast("int")
    counts = preds.groupBy(dist.alias("distance")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return in_order(counts.select("distance", "n", (F.col("n") / total).alias("share")), "distance")


def predict_rows(fitted: FittedForest, rows: DataFrame, bands: BandScheme, keys: list[str]) -> DataFrame:
    """Predict the score and its band for new model-input rows with usable predictors."""
    indexed = apply_country_index(rows.where(has_predictors()), fitted.index)
    out = fitted.model.transform(assembler().transform(indexed))
    return out.select(*keys, "prediction", band_label(F.col("prediction"), bands).alias("predicted_band"))
