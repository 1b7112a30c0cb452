"""Group means with the other groupings held equal.

A score is fitted as a constant plus one term for each category of every
dimension. Rows are counted by their combination of categories first, so the
least-squares system is summed up from a table whose size doesn't depend on the
number of rows, and only its few hundred entries reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINGULAR = 1e-9


def category_sums(rows: DataFrame, dimensions: dict[str, str], scores: list[str]) -> DataFrame:
    """Per score and pair of categories: ``n`` rows and their ``total`` score, from rows where nothing is missing.

    ``dimensions`` names the column of each dimension. A category paired with itself has its own figures.
    """
    columns = list(dimensions.values())
    measured = F.inline(F.array(*(F.struct(F.lit(s).alias("score"), F.col(s).cast("long").alias("value")) for s in scores)))
    combined = rows.dropna(subset=columns).select(*columns, measured).where("value is not null").groupBy("score", *columns).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")
    )
    category = [F.struct(F.lit(i).alias("dimension"), F.col(c).alias("category")) for i, c in enumerate(columns)]
    pairs = F.array(*(F.struct(a.alias("a"), b.alias("b")) for i, a in enumerate(category) for b in category[i:]))
    return combined.select("score", "n", "total", F.inline(pairs)).groupBy("score", "a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def adjusted_means(rows: DataFrame, dimensions: dict[str, str], scores: list[str]) -> DataFrame:
    """``score, dimension, category, n, mean`` and ``adjusted_mean`` of every category.

    The adjusted mean is what the fit gives on average if all rows had this
    category and kept their others; NULL where the data leave it open.
    """
    sums: dict[str, dict] = {}
    for row in category_sums(rows, dimensions, scores).collect():
        sums.setdefault(row.score, {})[tuple(row.a), tuple(row.b)] = (row.n, row.total)
    out = []
    for score, found in sums.items():
        categories = sorted(a for a, b in found if a == b)
        own = np.array([found[c, c] for c in categories], float)
        first = np.array([c[0] == 0 for c in categories])
        n, total = own[first].sum(0)  # every row has one category of the first dimension
        at = {c: i + 1 for i, c in enumerate(categories)}
        gram = np.zeros((len(at) + 1, len(at) + 1))
        gram[0] = gram[:, 0] = [n, *own[:, 0]]
        for (a, b), (count, _) in found.items():
            gram[at[a], at[b]] = gram[at[b], at[a]] = count
        inverse = np.linalg.pinv(gram / n, rcond=SINGULAR, hermitian=True)
        terms = inverse @ (np.array([total, *own[:, 1]]) / n)
        share = np.array([1.0, *(own[:, 0] / n)])
        names = list(dimensions)
        for (dimension, category), (count, sum_) in zip(categories, own.tolist()):
            asked = np.where([False, *(c[0] == dimension for c in categories)], 0.0, share)
            asked[at[dimension, category]] = 1.0
            settled = np.allclose(asked @ inverse @ (gram / n), asked, atol=1e-6)
            out.append((score, names[dimension], category, int(count), sum_ / count, float(asked @ terms) if settled else None))
    return rows.sparkSession.createDataFrame(out, "score string, dimension string, category string, n bigint, mean double, adjusted_mean double")
