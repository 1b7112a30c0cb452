"""Select and drop column families by name prefix.

Wide response tables group their columns into families by prefix (``TIPI``
for the personality items, ``Q`` for the distress items with suffixes
``A``, ``I`` and ``E``). These helpers resolve a family against the schema on
the driver and project by name, so Parquet still reads only the kept
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def family(df: DataFrame, prefix: str) -> list[str]:
    """Columns whose name starts with ``prefix`` (case-sensitive), in schema order."""
    return [c for c in df.columns if c.startswith(prefix)]


def select_families(df: DataFrame, prefixes: list[str], names: list[str]) -> DataFrame:
    """Keep each prefix family in the given order, then the named columns; no column twice."""
    kept: list[str] = []
    for prefix in prefixes:
        kept += [c for c in family(df, prefix) if c not in kept]
    kept += [c for c in names if c not in kept]
    return df.select(*kept)


def drop_family(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``."""
    return df.drop(*family(df, prefix))
