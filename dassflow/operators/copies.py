"""Compare two copies of a table as multisets of rows.

Rows are compared by 128 bits of hashes, so that only keys and hashes are shuffled.
Equal tables should cost little, so the hashes are first added up over ranges of
keys, and single rows are paired only in ranges that differ. Neither the order of
rows nor their partitions matter, and repeated rows count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.runtime import fresh_path, small_side

RANGE_IDS = 10_000  # values of the first key column in a range
KEYS_TO_BROADCAST = 2_000_000  # keys are a few numbers each, and the rows they pick are wide


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row, the second of the columns in reverse."""
    missing = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))  # hashes skip NULL
    return [F.xxhash64(missing, *columns).alias("_one"), F.xxhash64(missing, *columns[::-1]).alias("_two")]


def row_digest(columns: list[str]) -> list[Column]:
    """A row count and the sums of both hashes of the rows."""
    one, two = (F.sum(h.cast("decimal(38,0)")) for h in row_hashes(columns))
    return [F.count(F.lit(1)).alias("rows"), one.alias("one"), two.alias("two")]


def differing(first: DataFrame, second: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The ``keys`` whose rows have different digests in the two tables."""
    digests = [side.groupBy(*keys).agg(*row_digest(columns)).select(*keys, F.struct("rows", "one", "two").alias(name)) for side, name in ((first, "a"), (second, "b"))]
    same = reduce(Column.__and__, (F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}")) for k in keys))
    joined = digests[0].alias("x").join(digests[1].alias("y"), same, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    return joined.select(*(F.coalesce(f"x.{k}", f"y.{k}").alias(k) for k in keys))


def written(keys: DataFrame) -> DataFrame:
    """Keys stored once, so that the tasks which read the tables can pick rows by them before any shuffle."""
    path = fresh_path(keys.sparkSession, "differing-keys")
    keys.write.parquet(path)
    return small_side(keys.sparkSession.read.parquet(path), KEYS_TO_BROADCAST)


def only_those(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    same = reduce(Column.__and__, (rows[k].eqNullSafe(wanted[k]) for k in wanted.columns))
    return rows.join(wanted, same, "left_semi")


def compare_copies(first: DataFrame, second: DataFrame, keys: list[str], range_ids: int = RANGE_IDS) -> DataFrame:
    """Per key with unpaired rows their number in either table: ``only_first`` and ``only_second``.

    Each row pairs with at most one equal row of the other table. ``keys`` starts
    with a whole-number column. Both tables are read once, and again if they differ.
    """
    columns = first.columns
    if sorted(columns) != sorted(second.columns):
        raise ValueError("the tables have different columns")
    common = first.select(*columns).union(second.select(*columns)).schema  # the hash of a number depends on its type
    alike = [F.col(field.name).cast(field.dataType).alias(field.name) for field in common]
    ranged = [side.select(*alike, F.floor(F.col(keys[0]) / range_ids).alias("_range")) for side in (first, second)]
    ranges = written(differing(*ranged, ["_range"], columns))
    rows = [only_those(side, ranges).select(*keys, *row_hashes(columns), F.lit(sign).alias("_sign")) for side, sign in zip(ranged, (1, -1))]
    unpaired = rows[0].union(rows[1]).groupBy(*keys, "_one", "_two").agg(F.sum("_sign").alias("_left")).where("_left != 0")
    return unpaired.groupBy(*keys).agg(
        F.sum(F.greatest("_left", F.lit(0))).alias("only_first"), F.sum(F.greatest(-F.col("_left"), F.lit(0))).alias("only_second")
    )
