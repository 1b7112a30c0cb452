"""Check the specification tables before anything is scored.

The checks run as Spark jobs over the three small specification tables and
return one row per problem; scoring refuses to start while any is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dassflow.sources import tables
from dassflow.specs import SCALE_ORDER, TRAIT_ORDER, DecodeSpec, ScoringSpec

# Items each DASS scale must hold, and the expected item count per instrument.
DASS_ITEMS = [f"Q{j}A" for j in range(1, 43)]
# Items of every distress scale and every trait.
SCALE_SIZES = {**dict.fromkeys(SCALE_ORDER, 14), **dict.fromkeys(TRAIT_ORDER, 2)}

PROBLEM_SCHEMA = "table string, name string, detail string, problem string"


def _problem(df: DataFrame, table: str, name, detail, problem: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table"),
        F.col(name).cast("string").alias("name") if isinstance(name, str) else name.cast("string").alias("name"),
        detail.cast("string").alias("detail"),
        F.lit(problem).alias("problem"),
    )


def codebook_problems(codebooks: DataFrame) -> DataFrame:
    books = codebooks.select("codebook", "code", "label")
    codes = books.groupBy("codebook", "code").count().where("count > 1")
    labels = books.groupBy("codebook", "label").agg(F.count_distinct("code").alias("n")).where("n > 1")
    return _problem(codes, "codebooks", "codebook", F.col("code"), "repeated_code").unionByName(
        _problem(labels, "codebooks", "codebook", F.col("label"), "repeated_label")
    )


def item_problems(scale_items: DataFrame) -> DataFrame:
    """Items that no distress scale has, or that stand in the key more than once, and scales of a wrong size.

    A missing item is reported under its instrument, since no scale names it.
    """
    spark = scale_items.sparkSession
    times = F.count(F.lit(1)).over(Window.partitionBy("item"))
    repeated = scale_items.select("scale", "item", times.alias("times")).where("times > 1").distinct()
    expected = spark.createDataFrame([(i,) for i in DASS_ITEMS], "item string")
    missing = expected.join(scale_items.where(F.col("scale").isin(*SCALE_ORDER)), "item", "left_anti")
    sizes = spark.createDataFrame(list(SCALE_SIZES.items()), "scale string, size int")
    held = scale_items.groupBy("scale").agg(F.count_distinct("item").alias("n"))
    wrong = sizes.join(held, "scale", "left").withColumn("n", F.coalesce("n", F.lit(0))).where("n != size")
    return (
        _problem(repeated, "scale_items", "scale", F.col("item"), "item_not_once")
        .unionByName(_problem(missing, "scale_items", F.lit("DASS"), F.col("item"), "item_not_once"))
        .unionByName(_problem(wrong, "scale_items", "scale", F.col("n"), "scale_size"))
    )


def band_problems(score_bands: DataFrame) -> DataFrame:
    bands = score_bands.select("scale", "band", "position", "lo", "hi").distinct()
    w = Window.partitionBy("scale").orderBy("position")
    ordered = bands.select(
        "*",
        F.lag("hi").over(w).alias("prev_hi"),
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("scale")).alias("n"),
    )
    gap = (
        ((F.col("rn") == 1) & (F.col("lo") != 0))
        | ((F.col("rn") > 1) & ~F.col("lo").eqNullSafe(F.col("prev_hi")))
        | ((F.col("rn") < F.col("n")) & F.col("hi").isNull())
    )
    return _problem(ordered.where(gap), "score_bands", "scale", F.col("band"), "band_gap")


def spec_problems(codebooks: DataFrame, scale_items: DataFrame, score_bands: DataFrame) -> DataFrame:
    """One row per problem found in the specification tables; empty when clean."""
    return (
        codebook_problems(codebooks)
        .unionByName(item_problems(scale_items))
        .unionByName(band_problems(score_bands))
    )


def spec_check(spark: SparkSession, base: str) -> DataFrame:
    return spec_problems(
        tables.read_table(spark, base, "codebooks"),
        tables.read_table(spark, base, "scale_items"),
        tables.read_table(spark, base, "score_bands"),
    )


class SpecificationError(ValueError):
    pass


_CHECKED: set[tuple] = set()


def checked_specs(spark: SparkSession, base: str) -> tuple[ScoringSpec, DecodeSpec]:
    """The specifications of ``base``, refused while their tables have a problem."""
    require_clean_specs(spark, base)
    return tables.specs(spark, base)


def require_clean_specs(spark: SparkSession, base: str) -> None:
    """Raise ``SpecificationError`` when the specification tables have a problem.

    A clean version of the tables is remembered, so repeated jobs in one
    session check it once.
    """
    version = tables.spec_version(spark, base)
    if version in _CHECKED:
        return
    found = spec_check(spark, base).collect()
    if not found:
        _CHECKED.add(version)
    else:
        listed = "; ".join(f"{r['table']}/{r['name']}/{r['detail']}: {r['problem']}" for r in found)
        raise SpecificationError(f"specification problems: {listed}")
