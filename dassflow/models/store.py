"""Store a fitted forest with what it needs, and score with it in later sessions.

A stored model is a folder with the trees, the country index they were fitted
with, and one row that names the target and the version of the scoring
specification. A model is only read for the specification it was made for:
answers scored by another key would give it other inputs than it has learned.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from dassflow.models.forest import FittedForest
from dassflow.runtime import path_exists
from dassflow.sources import tables

SCORING_TABLES = ("scale_items", "score_bands")


class OtherSpecification(ValueError):
    """The stored model was made for another version of the scoring specification."""


@dataclass(frozen=True)
class StoredForest:
    model: RandomForestRegressionModel
    index: DataFrame
    target: str


def specification_version(spark: SparkSession, base: str) -> str:
    """A digest of the rows of the scoring tables, in whatever order they are stored."""
    digest = hashlib.sha256()
    for name in SCORING_TABLES:
        table = tables.read_table(spark, base, name)
        columns = sorted(table.columns)
        rows = sorted(json.dumps([row[c] for c in columns]) for row in table.collect())  # a few dozen rows by design
        digest.update(json.dumps([name, columns, rows]).encode())
    return digest.hexdigest()


def save_forest(fitted: FittedForest, target: str, version: str, path: str) -> None:
    """Write a fitted forest to a new folder at ``path``; the description comes last, so that a broken write is no model."""
    spark = fitted.index.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    fitted.model.save(f"{path}/trees")
    fitted.index.write.parquet(f"{path}/countries")
    spark.createDataFrame([(target, version)], "target string, specification string").write.parquet(f"{path}/description")


def load_forest(spark: SparkSession, path: str, version: str) -> StoredForest:
    """Read the model at ``path``; refuse it if it was made for another specification."""
    described = spark.read.parquet(f"{path}/description").first()
    if described.specification != version:
        raise OtherSpecification(f"the model at {path} was made for specification {described.specification[:12]}, not {version[:12]}")
    return StoredForest(RandomForestRegressionModel.load(f"{path}/trees"), spark.read.parquet(f"{path}/countries"), described.target)
