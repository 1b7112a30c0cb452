"""Column expressions for item scores, scale scores and bands.

All of these are plain Catalyst expressions (``CASE WHEN``, arithmetic,
``abs``), so they stay inside whole-stage code generation and let the
optimizer prune every column a query does not reach.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from dassflow.specs import BandScheme, Item, Scale


def valid_answer(item: Item, col: Column | None = None) -> Column:
    """The answer when it lies in the item's range, else NULL."""
    c = F.col(item.column) if col is None else col
    return F.when(c.between(item.min_value, item.max_value), c)


def item_score(item: Item, scale: Scale, range_check: bool = True, col: Column | None = None) -> Column:
    """Score one answer: range check, reverse (``|x - (min + max)|``), rebase."""
    c = F.col(item.column) if col is None else col
    if range_check:
        c = valid_answer(item, c)
    if item.reversed:
        c = F.abs(c - F.lit(item.min_value + item.max_value))
    if scale.rebase:
        c = c - F.lit(item.min_value)
    return c


def scale_score(scale: Scale, range_check: bool = True) -> Column:
    """Sum (integer) or mean (double) of the scale's item scores; NULL if any is NULL."""
    terms = [item_score(it, scale, range_check) for it in scale.items]
    total = reduce(add, terms)
    if scale.aggregate == "mean":
        return (total / F.lit(len(terms))).cast("double")
    return total.cast("int")


def band_label(value: Column, scheme: BandScheme, domain: tuple[int, int] | None = None) -> Column:
    """Label of the band with ``lo <= value < hi``; the fallback (or NULL) elsewhere.

    With an integer ``domain`` (least and greatest value possible) the band
    is one lookup in a literal map, so ``value`` is evaluated once however
    many bands there are; otherwise it is a ``CASE`` over the ranges.
    """
    if domain is not None:
        return _band_lookup(value, scheme, domain, lambda b: b.label, "string")
    return _band_case(value, scheme, lambda b: F.lit(b.label), "string")


def band_position(value: Column, scheme: BandScheme, domain: tuple[int, int] | None = None) -> Column:
    """Report position of the band that ``value`` falls into."""
    if domain is not None:
        return _band_lookup(value, scheme, domain, lambda b: b.position, "int")
    return _band_case(value, scheme, lambda b: F.lit(b.position), "int")


def _band_lookup(value: Column, scheme: BandScheme, domain: tuple[int, int], out, dtype: str) -> Column:
    pairs = []
    for v in range(domain[0], domain[1] + 1):
        band = scheme.band_for(v)
        if band is not None:
            pairs += [F.lit(v), F.lit(out(band))]
    found = F.try_element_at(F.create_map(*pairs), value) if pairs else F.lit(None)
    if scheme.fallback is not None:
        found = F.coalesce(found, F.lit(out(scheme.fallback)))
    return found.cast(dtype)


def _band_case(value: Column, scheme: BandScheme, out, dtype: str) -> Column:
    expr = None
    for b in scheme.bands:
        cond = value >= F.lit(b.lo)
        if b.hi is not None:
            cond = cond & (value < F.lit(b.hi))
        expr = F.when(cond, out(b)) if expr is None else expr.when(cond, out(b))
    fallback = out(scheme.fallback) if scheme.fallback is not None else F.lit(None)
    return expr.otherwise(fallback).cast(dtype)


def label_position(label: Column, positions: dict[str, int]) -> Column:
    """Look a label's report position up in a literal map (NULL when unlisted)."""
    if not positions:
        return F.lit(None).cast("int")
    pairs = []
    for name, pos in positions.items():
        pairs += [F.lit(name), F.lit(pos)]
    return F.try_element_at(F.create_map(*pairs), label).cast("int")
