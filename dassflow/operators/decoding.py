"""Turn coded background answers into labels and ages into age bands.

Lookups are literal maps evaluated in the scan's projection, so decoding
adds no join and no shuffle. A codebook that repeats a code (the original
analysis's education book) fans rows out with ``explode_outer`` instead of a
join; that path is opt-in through the codebook's ``allow_repeated_codes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dassflow.functions.lookups import code_label, code_labels
from dassflow.functions.scoring import band_label
from dassflow.runtime import per_context
from dassflow.specs import Codebook, DecodeSpec, ScoringSpec


def type_column(name: str) -> str:
    return f"{name}_type"


def decode_demographics(scored: DataFrame, spec: DecodeSpec) -> DataFrame:
    """Replace each coded column named by a codebook with ``<name>_type`` labels."""
    books = [b for b in spec.codebooks if b.name in scored.columns]
    for b in books:
        if b.has_repeated_codes() and not b.allow_repeated_codes:
            raise ValueError(f"codebook {b.name} repeats a code")
    coded = {b.name for b in books}
    kept = [c for c in scored.columns if c not in coded]
    labels = []
    fanned = []
    for b in books:
        labels.append(label_expression(b))
        if b.has_repeated_codes():
            fanned.append(type_column(b.name))
    out = scored.select(*kept, *labels)
    for name in fanned:
        out = out.withColumn(name, F.explode_outer(name))
    return out


@per_context
def label_expression(book: Codebook):
    """``<name>_type``: the label (or, for a book that repeats codes, all labels) of the code."""
    lookup = code_labels if book.has_repeated_codes() else code_label
    return lookup(F.col(book.name), book).alias(type_column(book.name))


@per_context
def age_band(spec: ScoringSpec):
    return band_label(F.col("age"), spec.band_scheme(spec.age_scale))


def with_age_group(df: DataFrame, spec: ScoringSpec, column: str = "age") -> DataFrame:
    """Add ``age_group``: the age band of ``column``."""
    if column == "age":
        return df.withColumn("age_group", age_band(spec))
    return df.withColumn("age_group", band_label(F.col(column), spec.band_scheme(spec.age_scale)))
