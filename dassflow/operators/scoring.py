"""Score responses: traits, distress scales and severity bands.

Scoring is one projection over the wide response table. Every output is a
native expression of the stored answers, so the plan is a single scan and
project with no shuffle, and Parquet reads only the item columns a caller
actually uses downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.functions.scoring import band_label, band_position, item_score, scale_score
from dassflow.runtime import per_context
from dassflow.specs import BACKGROUND_COLUMNS, ScoringSpec

KEY_COLUMNS = ("response_id", "submitted_at", "loaded_at")


def severity_column(scale: str) -> str:
    return f"{scale}_severity"


def score_domain(spec: ScoringSpec, scale: str) -> tuple[int, int] | None:
    """Every integer a scale score can take, when the items are range-checked."""
    return spec.scale(scale).sum_range() if spec.range_check else None


@per_context
def severity_label(spec: ScoringSpec, scale: str) -> Column:
    """The severity label of a scored row's ``<scale>_score``."""
    s = spec.scale(scale)
    return band_label(F.col(s.output), spec.band_scheme(scale), score_domain(spec, scale))


@per_context
def severity_position(spec: ScoringSpec, scale: str) -> Column:
    """The report position of a scored row's severity band."""
    s = spec.scale(scale)
    return band_position(F.col(s.output), spec.band_scheme(scale), score_domain(spec, scale))


def score_respondents(responses: DataFrame, spec: ScoringSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One scored row per input row: keys, background columns, traits, scores, bands.

    Copies stay copies. ``keep`` replaces the default pass-through columns.
    """
    if keep is None:
        keep = tuple(c for c in KEY_COLUMNS + BACKGROUND_COLUMNS if c in responses.columns)
    sums, bands = score_expressions(spec)
    # Bands read the score columns of the first projection; Catalyst collapses
    # the two projections into one.
    return responses.select(*keep, *sums).withColumns(bands)


@per_context
def score_expressions(spec: ScoringSpec) -> tuple[list[Column], dict[str, Column]]:
    """Named trait and scale expressions, and the severity label of each scale."""
    sums = [scale_score(s, spec.range_check).alias(s.output) for s in spec.traits() + spec.dass_scales()]
    bands = {severity_column(s.name): severity_label(spec, s.name) for s in spec.dass_scales()}
    return sums, bands


def rebased_items(spec: ScoringSpec, columns: list[str]) -> dict[str, Column]:
    """Score single DASS items as the scales do (range check, then answer - min)."""
    out = {}
    for s in spec.dass_scales():
        for it in s.items:
            if it.column in columns:
                out[it.column] = item_score(it, s, spec.range_check)
    return out
