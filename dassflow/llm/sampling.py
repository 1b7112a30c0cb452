"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_003


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``key``.

    Labels with fewer rows are kept whole. The same rows are chosen whatever
    the partitioning. Rows whose label is null are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.ceil(F.lit(BUCKETS * per_label) / F.count("*")).alias("_upto"))
    joined = rows.join(F.broadcast(counts) if counts.limit(10_001).count() <= 10_000 else counts, F.col(label) == F.col("_label"))
    return joined.where(F.pmod(F.xxhash64(key), F.lit(BUCKETS)) < F.col("_upto")).select(*rows.columns)
