"""Grouped reports in a caller-given category order.

A report groups rows by a category column and orders the groups by a
position taken from a specification (band order, codebook order). The
position is a literal-map lookup on the category, so each report is one
partial/final aggregation over a handful of groups and a sort of those few
result rows; there is no join with an order table.

Several reports can be computed in one pass: every row is expanded into one
``(dimension, category, position)`` entry per report before the map-side
partial aggregation, which keeps the shuffle at one row per group per task.

A report has as many rows as its categories (a few dozen at most), so the
aggregated rows are sent to one partition and sorted there (``in_order``)
instead of range-partitioning them, which would cost a sampling job. The
aggregation itself stays spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.functions.scoring import label_position
from dassflow.operators.decoding import type_column
from dassflow.operators.scoring import severity_column
from dassflow.specs import CODED_COLUMNS, DecodeSpec, ScoringSpec

# Background columns averaged next to the scores and traits in the reports.
BACKGROUND_MEANS = (
    "age", "familysize", "introelapse", "testelapse", "surveyelapse",
    "hand", "source", "urban", "uniquenetworklocation", "screensize", "voted",
)

# Report order of the demographic dimensions.
DEMOGRAPHIC_DIMENSIONS = ("gender", "engnat", "orientation", "religion", "race", "married", "age_group", "education")


@dataclass(frozen=True)
class Dimension:
    """A report's category column and the position of each category.

    ``null_position`` keeps the NULL category at that position; without it
    NULL rows are left out. Categories missing from ``positions`` are always
    left out.
    """

    name: str
    column: str
    positions: dict[str, int] = field(default_factory=dict)
    null_position: int | None = None

    def position(self) -> Column:
        pos = label_position(F.col(self.column), self.positions)
        if self.null_position is not None:
            pos = F.when(F.col(self.column).isNull(), F.lit(self.null_position)).otherwise(pos)
        return pos


def report_columns(spec: ScoringSpec, background: bool = True) -> list[str]:
    cols = spec.score_columns() + spec.trait_columns()
    return cols + list(BACKGROUND_MEANS) if background else cols


def severity_dimension(spec: ScoringSpec, scale: str) -> Dimension:
    scheme = spec.band_scheme(scale)
    return Dimension(scale, severity_column(scale), {b.label: b.position for b in scheme.labels_in_order()})


def age_dimension(spec: ScoringSpec) -> Dimension:
    scheme = spec.band_scheme(spec.age_scale)
    return Dimension("age_group", "age_group", {b.label: b.position for b in scheme.labels_in_order()})


def codebook_dimension(decode: DecodeSpec, name: str, null_first: bool = False) -> Dimension:
    """A codebook's labels in codebook order; ``null_first`` puts unlabelled rows first."""
    positions = decode.codebook(name).label_positions()
    if null_first:
        return Dimension(name, type_column(name), {k: v + 1 for k, v in positions.items()}, null_position=0)
    return Dimension(name, type_column(name), positions)


def demographic_dimensions(spec: ScoringSpec, decode: DecodeSpec, education_null_first: bool = True) -> list[Dimension]:
    dims = {name: codebook_dimension(decode, name) for name in CODED_COLUMNS}
    dims["education"] = codebook_dimension(decode, "education", null_first=education_null_first)
    dims["age_group"] = age_dimension(spec)
    return [dims[d] for d in DEMOGRAPHIC_DIMENSIONS]


def in_order(aggregated: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort a report's few aggregated rows in a single partition."""
    return aggregated.repartition(1).sortWithinPartitions(*keys)


def ordered_counts(df: DataFrame, dim: Dimension, count_name: str = "count") -> DataFrame:
    """Rows per category, in position order: ``<column>, <count_name>, position``."""
    pos = dim.position()
    return (
        df.where(pos.isNotNull())
        .groupBy(F.col(dim.column), pos.alias("position"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(dim.column, count_name, "position")
        .transform(in_order, "position")
    )


def ordered_means(df: DataFrame, dim: Dimension, columns: list[str]) -> DataFrame:
    """Mean of each column per category, in position order: ``<column>, position, avg_<c>...``."""
    pos = dim.position()
    return (
        df.where(pos.isNotNull())
        .groupBy(F.col(dim.column), pos.alias("position"))
        .agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])
        .transform(in_order, "position")
    )


def long_report(
    df: DataFrame,
    dims: list[Dimension],
    columns: list[str],
    dimension_name: str = "dimension",
) -> DataFrame:
    """Several ordered reports in one aggregation, as one long table.

    Columns: ``<dimension_name>, category, position, n, avg_<c>...``, ordered
    by the dimensions' order and then position.
    """
    entries = F.array(*[
        F.struct(
            F.lit(d.name).alias(dimension_name),
            F.lit(i).alias("dim_order"),
            F.col(d.column).cast("string").alias("category"),
            d.position().alias("position"),
        )
        for i, d in enumerate(dims)
    ])
    values = [F.col(c) for c in columns]
    expanded = df.select(F.inline(entries), *values).where(F.col("position").isNotNull())
    return (
        expanded.groupBy(dimension_name, "dim_order", "category", "position")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"avg_{c}") for c in columns])
        .transform(in_order, "dim_order", "position")
        .drop("dim_order")
    )


# Labels of the traffic source code, in report order.
SOURCE_LABELS = {0: "other", 1: "front page", 2: "search engine"}


def means_by_source(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Counts and mean scores and traits per traffic source, in code order.

    Unlisted codes form no group; the label is a literal-map lookup.
    """
    pairs = [x for code, label in SOURCE_LABELS.items() for x in (F.lit(code), F.lit(label))]
    label = F.try_element_at(F.create_map(*pairs), F.col("source"))
    cols = report_columns(spec, background=False)
    return (
        scored.where(label.isNotNull())
        .groupBy(F.col("source").alias("position"), label.alias("source_label"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"avg_{c}") for c in cols])
        .select("source_label", F.col("position").cast("int"), "n", *[f"avg_{c}" for c in cols])
        .transform(in_order, "position")
    )


def severity_distribution(scored: DataFrame, spec: ScoringSpec, scale: str) -> DataFrame:
    """Rows per severity band of ``scale``, in band order."""
    return ordered_counts(scored, severity_dimension(spec, scale))


def means_by_severity(decoded: DataFrame, spec: ScoringSpec, scale: str) -> DataFrame:
    return ordered_means(decoded, severity_dimension(spec, scale), report_columns(spec))


def means_by_codebook(decoded: DataFrame, spec: ScoringSpec, decode: DecodeSpec, name: str, null_first: bool = False) -> DataFrame:
    return ordered_means(decoded, codebook_dimension(decode, name, null_first), report_columns(spec))


def means_by_age_group(decoded_with_age: DataFrame, spec: ScoringSpec) -> DataFrame:
    return ordered_means(decoded_with_age, age_dimension(spec), report_columns(spec))


def all_demographic_reports(decoded_with_age: DataFrame, spec: ScoringSpec, decode: DecodeSpec) -> DataFrame:
    """Counts and mean scores and traits for all eight demographic dimensions in one pass."""
    dims = demographic_dimensions(spec, decode)
    return long_report(decoded_with_age, dims, report_columns(spec, background=False))


def published_reports(
    scored: DataFrame, decoded_with_age: DataFrame, spec: ScoringSpec, decode: DecodeSpec, education_null_first: bool = False
) -> DataFrame:
    """The fourteen reports of the original analysis as one long table.

    Distribution reports count the undecoded rows; all others use the decoded
    rows. Groups with a NULL label are left out, but for those without an
    education if ``education_null_first`` is set.
    """
    cols = report_columns(spec, background=False)
    scales = [s.name for s in spec.dass_scales()]
    dist = long_report(
        scored,
        [_renamed(severity_dimension(spec, s), f"dist_{s}") for s in scales],
        cols,
        dimension_name="report",
    )
    means_dims = [_renamed(severity_dimension(spec, s), f"traits_by_{s}") for s in scales]
    for d in demographic_dimensions(spec, decode, education_null_first):
        means_dims.append(_renamed(d, f"report_{d.name}"))
    means = long_report(decoded_with_age, means_dims, cols, dimension_name="report")
    return dist.unionByName(means)


def _renamed(dim: Dimension, name: str) -> Dimension:
    return Dimension(name, dim.column, dim.positions, dim.null_position)
