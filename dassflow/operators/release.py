"""Publish a table of counts with its totals, without giving away small counts.

Small counts are hidden, totals too. As a hidden count could often be worked out
from the totals, further ones are hidden until every small count has at least
two possible values. The search starts with everything hidden and shows one
count after the other, the largest first, wherever all small counts stay
uncertain without it; so none is hidden in vain.

A small count is uncertain if the hidden counts can change along a closed path
through rows and columns: one up, the next in the same row down, the next in that
column up, and so on, and no count below 0. Columns are few, so it is enough to
follow the paths from column to column, for all rows at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL = 10


def uncertain(counts: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Which hidden counts have several possible values, given all that are shown.

    ``counts`` has the totals in its last row and column.
    """
    rows, columns = counts.shape
    sign = np.ones((rows, columns), bool)
    sign[-1] ^= True
    sign[:, -1] ^= True  # a total falls where its parts' sum does, so it counts against them
    up, down = hidden, hidden & (counts > 0)
    out = np.where(sign, up, down)  # a step from the row to the column
    back = np.where(sign, down, up)  # and from the column to the row
    hops = back[:, :, None] & out[:, None, :] & ~np.eye(columns, dtype=bool)
    others = hops.sum(0) - hops > 0  # column to column through any other row
    reach = others | np.eye(columns, dtype=bool)
    for _ in range(int(columns).bit_length()):
        reach = reach | (reach.astype(np.int32) @ reach.astype(np.int32) > 0)
    apart = ~np.eye(columns, dtype=bool)
    # Out through this count and back into its row by another column, or the other way round.
    leaving = out & ((reach & apart & back[:, None, :]).any(2))
    entering = back & ((reach.transpose(0, 2, 1) & apart & out[:, None, :]).any(2))
    return leaving | entering


def hide(counts: np.ndarray, small: int = SMALL) -> np.ndarray:
    """Which counts of a table with totals to hide."""
    secret = (counts > 0) & (counts < small)
    hidden = np.ones(counts.shape, bool) if secret.any() else secret.copy()
    for at in np.argsort(-counts, axis=None, kind="stable"):
        place = np.unravel_index(at, counts.shape)
        if hidden[place] and not secret[place]:
            hidden[place] = False
            hidden[place] = not uncertain(counts, hidden)[secret].all()
    return hidden


def release_counts(rows: DataFrame, group: str, band: str) -> DataFrame:
    """Counts of ``rows`` by two columns with all totals; ``n`` is NULL where it is hidden.

    The driver holds one number for each pair, so ``group`` has to be a code
    with some thousand values at most. NULL is a value like any other.
    """
    found = {(row[group], row[band]): row["count"] for row in rows.groupBy(group, band).count().collect()}
    order = lambda value: (value is None, value)
    groups, bands = (sorted({key[i] for key in found}, key=order) for i in (0, 1))
    counts = np.array([[found.get((g, b), 0) for b in bands] for g in groups], np.int64).reshape(len(groups), len(bands))
    counts = np.vstack([counts, counts.sum(0)])
    counts = np.hstack([counts, counts.sum(1, keepdims=True)])
    hidden = hide(counts)
    out = [
        (g, total_g, b, total_b, None if hidden[i, j] else int(counts[i, j]))
        for i, (g, total_g) in enumerate([*((g, False) for g in groups), (None, True)])
        for j, (b, total_b) in enumerate([*((b, False) for b in bands), (None, True)])
    ]
    kinds = dict(rows.dtypes)
    schema = f"`{group}` {kinds[group]}, all_groups boolean, `{band}` {kinds[band]}, all_bands boolean, n bigint"
    return rows.sparkSession.createDataFrame(out, schema)
