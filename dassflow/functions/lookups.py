"""Code-to-label lookups compiled into literal maps.

A codebook has a handful of entries, so it becomes a ``map`` literal that
ships inside the task: no join, no shuffle, no broadcast exchange.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dassflow.specs import Codebook


def code_label(code: Column, book: Codebook) -> Column:
    """The label for ``code``; NULL for a NULL or unlisted code."""
    if book.has_repeated_codes():
        raise ValueError(f"codebook {book.name} repeats a code; use code_labels")
    pairs = []
    for c, label, _ in book.entries:
        pairs += [F.lit(c), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), code)


def code_labels(code: Column, book: Codebook) -> Column:
    """All labels of ``code`` as an array (NULL when none); for books that repeat a code."""
    by_code: dict[int, list[str]] = {}
    for c, label, _ in book.entries:
        by_code.setdefault(c, []).append(label)
    pairs = []
    for c, labels in by_code.items():
        pairs += [F.lit(c), F.array(*[F.lit(x) for x in labels])]
    return F.try_element_at(F.create_map(*pairs), code)


def is_listed(code: Column, book: Codebook) -> Column:
    """True when ``code`` is one of the book's codes (NULL stays NULL)."""
    return code.isin(sorted({c for c, _, _ in book.entries}))
