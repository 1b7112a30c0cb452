"""Model inputs for the short-form forests: predictors, country index, split, vectors.

The short form predicts a full 14-item scale score from three answers plus
background data and the personality traits. Everything here is a column
projection, a narrow aggregate, or a join with a lookup table whose size is
checked before it is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.operators.scoring import rebased_items, score_respondents
from dassflow.runtime import small_side
from dassflow.specs import ScoringSpec

# The 27 predictor slots of the feature vector, in order. ``country_index``
# is the only categorical slot; every code enters as a number.
FEATURE_SLOTS = (
    "Q1A", "Q2A", "Q3A", "country_index", "source", "introelapse", "testelapse", "surveyelapse",
    "Agreeableness", "Conscientiousness", "Emotional_Stability", "Extraversion", "Openness_to_Experiences",
    "education", "urban", "gender", "engnat", "age", "screensize", "uniquenetworklocation", "hand",
    "religion", "orientation", "race", "voted", "married", "familysize",
)
SHORT_FORM_ITEMS = ("Q1A", "Q2A", "Q3A")
CATEGORICAL = {"country_index": "country"}
PREDICTOR_COLUMNS = tuple(CATEGORICAL.get(s, s) for s in FEATURE_SLOTS)


@dataclass(frozen=True)
class ForestSpec:
    """Settings of a short-form forest.

    The defaults are the original analysis's settings (14 trees, depth 14,
    150 bins) with a fixed seed.
    """

    target: str = "stress_score"
    num_trees: int = 14
    max_depth: int = 14
    max_bins: int = 150
    seed: int = 42
    test_fraction: float = 0.2

    @property
    def max_categories(self) -> int:
        # One bin is kept for NULL and unseen codes.
        return self.max_bins - 1


def model_input(responses: DataFrame, spec: ScoringSpec, target: str = "stress_score", keys=("response_id", "loaded_at")) -> DataFrame:
    """The 27 predictors (country as stored) and ``label`` = ``target``, one row per scored row."""
    background = [c for c in PREDICTOR_COLUMNS if c not in SHORT_FORM_ITEMS and c not in spec.trait_columns()]
    items = rebased_items(spec, list(SHORT_FORM_ITEMS))
    keep = tuple(keys) + tuple(background)
    scored = score_respondents(responses.withColumns({f"_item_{k}": v for k, v in items.items()}), spec,
                               keep=keep + tuple(f"_item_{k}" for k in items))
    return scored.select(
        *keys,
        *[F.col(f"_item_{k}").alias(k) for k in SHORT_FORM_ITEMS],
        "country", "source", "introelapse", "testelapse", "surveyelapse",
        *sorted(spec.trait_columns()),
        *[c for c in background if c not in {"country", "source", "introelapse", "testelapse", "surveyelapse"}],
        F.col(target).alias("label"),
    )


def has_predictors() -> Column:
    """True when every predictor but the country is present."""
    needed = [c for c in PREDICTOR_COLUMNS if c not in CATEGORICAL.values()]
    return reduce(and_, (F.col(c).isNotNull() for c in needed))


def usable() -> Column:
    """True for rows to learn from: those that have the label and the predictors."""
    return F.col("label").isNotNull() & has_predictors()


def country_index(rows: DataFrame, max_categories: int | None = None) -> DataFrame:
    """Index stored country codes by frequency (ties by code); NULL gets the shared extra index.

    Columns ``country, n, country_index``. With ``max_categories``, codes
    ranked past the limit share the extra index too. The ranking window runs
    over one aggregated row per distinct code.
    """
    spark = rows.sparkSession
    observed = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    # The NULL entry exists even when no row lacks a country.
    null_entry = spark.createDataFrame([(None, 0)], "country string, n bigint")
    counts = observed.unionByName(null_entry).groupBy("country").agg(F.sum("n").cast("bigint").alias("n"))
    order = Window.orderBy(F.col("country").isNull(), F.col("n").desc(), F.col("country").asc())
    distinct = F.count("country").over(Window.partitionBy())
    extra = distinct if max_categories is None else F.least(distinct, F.lit(max_categories))
    rank = F.row_number().over(order) - 1
    index = F.when(F.col("country").isNotNull() & (rank < extra), rank).otherwise(extra)
    return counts.select("country", "n", index.cast("double").alias("country_index"))


def apply_country_index(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``country_index``; NULL and codes missing from ``index`` take its extra index."""
    extra = index.where(F.col("country").isNull()).select("country_index").first()
    extra_value = float(extra[0]) if extra is not None else 0.0
    known = small_side(index.where(F.col("country").isNotNull() & (F.col("country_index") < extra_value)).select("country", "country_index"))
    return df.join(known, "country", "left").withColumn(
        "country_index", F.coalesce(F.col("country_index"), F.lit(extra_value))
    ).withColumn("country_index", _nominal(F.col("country_index"), int(extra_value) + 1))


def _nominal(col: Column, num_values: int) -> Column:
    return col.alias("country_index", metadata={"ml_attr": {"type": "nominal", "name": "country_index", "num_vals": num_values}})


def split_side(seed: int, test_fraction: float, key: str = "response_id") -> Column:
    """``'test'`` or ``'train'`` from a seeded hash of the key, so all rows of an id agree."""
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    return F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURE_SLOTS), outputCol="features", handleInvalid="error")


def feature_vectors(rows: DataFrame, index: DataFrame, keys=("response_id", "loaded_at")) -> DataFrame:
    """Usable rows with their 27 predictors packed into ``features`` (array of doubles)."""
    vectors = assembled(rows, index)
    return vectors.select(*keys, vector_to_array("features").alias("features"), F.col("label").cast("int"))


def assembled(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Usable rows with the ``features`` vector and its slot metadata."""
    return assembler().transform(apply_country_index(rows.where(usable()), index))


def feature_slots(vectors: DataFrame, column: str = "features") -> DataFrame:
    """The slots of an assembled vector column: index, name and kind, read from its metadata."""
    attrs = vectors.schema[column].metadata.get("ml_attr", {}).get("attrs", {})
    rows = sorted(
        (int(a["idx"]), a.get("name", f"slot_{a['idx']}"), kind)
        for kind, entries in attrs.items()
        for a in entries
    )
    return vectors.sparkSession.createDataFrame(rows, "idx int, name string, kind string")
