"""Data-quality profiles of the stored answers.

Cell-level checks expand each row into only its offending cells (a
``filter`` over an array of candidate cells), so the shuffle carries the
problems, not the table. Column profiles expand rows into ``(column, value)``
pairs inside the scan stage and aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dassflow.functions.lookups import code_labels, is_listed
from dassflow.specs import DecodeSpec, ScoringSpec

ITEM_COUNT = 42


def validate_responses(responses: DataFrame, scoring: ScoringSpec, decode: DecodeSpec) -> DataFrame:
    """One row per missing or invalid checked cell; identical copies report once."""
    cells = []
    for it in scoring.all_items():
        ok = F.col(it.column).between(it.min_value, it.max_value)
        cells.append((it.column, ok))
    for book in decode.codebooks:
        cells.append((book.name, is_listed(F.col(book.name), book)))
    entries = F.array(*[
        F.struct(
            F.lit(name).alias("column"),
            F.col(name).cast("int").alias("value"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
        )
        for name, ok in cells
    ])
    bad = F.filter(entries, lambda c: ~c["ok"])
    return (
        responses.select("response_id", "loaded_at", F.inline(bad))
        .select(
            "response_id", "loaded_at", "column", "value",
            F.when(F.col("value").isNull() | (F.col("value") == 0), F.lit("missing"))
            .otherwise(F.lit("out_of_range")).alias("problem"),
        )
        .distinct()
    )


def item_answer_counts(responses: DataFrame, scoring: ScoringSpec) -> DataFrame:
    """Rows per item and stored value (NULL is a value), with validity."""
    items = scoring.all_items()
    entries = F.array(*[
        F.struct(
            F.lit(it.column).alias("item"),
            F.col(it.column).cast("int").alias("value"),
            F.coalesce(F.col(it.column).between(it.min_value, it.max_value), F.lit(False)).alias("valid"),
        )
        for it in items
    ])
    return (
        responses.select(F.inline(entries))
        .groupBy("item", "value", "valid")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("item", "value", "n", "valid")
    )


def codebook_coverage(responses: DataFrame, decode: DecodeSpec) -> DataFrame:
    """Rows per coded column and stored code, with the code's label (NULL if unlisted)."""
    entries = F.array(*[
        F.struct(F.lit(b.name).alias("codebook"), F.col(b.name).cast("int").alias("code"))
        for b in decode.codebooks
    ])
    counts = responses.select(F.inline(entries)).groupBy("codebook", "code").agg(F.count(F.lit(1)).alias("n"))
    label = None
    for b in decode.codebooks:
        this = F.array_join(code_labels(F.col("code"), b), ", ")
        label = F.when(F.col("codebook") == b.name, this) if label is None else label.when(F.col("codebook") == b.name, this)
    return counts.select("codebook", "code", label.alias("label"), "n")


def item_time_stats(responses: DataFrame) -> DataFrame:
    """Count, mean, min and max of each item's time and its mean position, in one pass."""
    aggs = []
    for j in range(1, ITEM_COUNT + 1):
        e, i = F.col(f"Q{j}E"), F.col(f"Q{j}I")
        aggs += [
            F.count(e).alias(f"n{j}"), F.avg(e).alias(f"mean{j}"), F.min(e).alias(f"min{j}"),
            F.max(e).alias(f"max{j}"), F.avg(i).alias(f"pos{j}"),
        ]
    one = responses.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f"Q{j}").alias("item"), F.col(f"n{j}").alias("n"), F.col(f"mean{j}").alias("mean_ms"),
            F.col(f"min{j}").cast("int").alias("min_ms"), F.col(f"max{j}").cast("int").alias("max_ms"),
            F.col(f"pos{j}").alias("mean_position"),
        )
        for j in range(1, ITEM_COUNT + 1)
    ])
    return one.select(F.inline(rows))


def approx_item_time_medians(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count plus approximate median and 90th percentile of each item's time."""
    aggs = []
    for j in range(1, ITEM_COUNT + 1):
        e = F.col(f"Q{j}E")
        aggs += [F.count(e).alias(f"n{j}"), F.percentile_approx(e, [0.5, 0.9], accuracy).alias(f"p{j}")]
    one = responses.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f"Q{j}").alias("item"), F.col(f"n{j}").alias("n"),
            F.col(f"p{j}")[0].cast("int").alias("median_ms"), F.col(f"p{j}")[1].cast("int").alias("p90_ms"),
        )
        for j in range(1, ITEM_COUNT + 1)
    ])
    return one.select(F.inline(rows))
