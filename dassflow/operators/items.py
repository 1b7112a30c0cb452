"""Statistics of single questionnaire items: reliability, attention, and the best short forms."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.functions.scoring import item_score
from dassflow.operators.versions import ITEM_COUNT
from dassflow.specs import ScoringSpec


def scale_reliability(responses: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Cronbach's alpha of every scale, and each item's mean, spread and part in it.

    A scale's figures are taken over the rows where all its items are valid.
    Each row becomes one entry per item before the map-side aggregation; all
    sums are exact integers, and the rest follows from one row per item. An
    item without such rows has ``n`` 0, and a figure without a divisor is NULL.
    """
    scales = spec.traits() + spec.dass_scales()
    entries = F.array(*[
        F.struct(
            F.array(*[F.lit(it.column) for it in s.items]).alias("items"),
            F.array(*[item_score(it, s).cast("long") for it in s.items]).alias("scores"),
            reduce(add, [item_score(it, s) for it in s.items]).cast("long").alias("total"),
        )
        for s in scales
    ])
    x, t = F.col("x"), F.col("total")
    sums = (
        responses.select(F.inline(entries))
        .where("total is not null")
        .select("total", F.inline(F.arrays_zip(F.col("items").alias("item"), F.col("scores").alias("x"))).alias("item", "x"))
        .groupBy("item")
        .agg(F.count("x").alias("n"), *[F.sum(c).cast("decimal(19,0)").alias(name) for name, c in
             {"sx": x, "st": t, "sxx": x * x, "stt": t * t, "sxt": x * t}.items()])
    )
    items = responses.sparkSession.createDataFrame(
        [(s.name, it.column, len(s.items)) for s in scales for it in s.items], "scale string, item string, k int"
    )

    def covariance(product: str, one: str, two: str) -> Column:
        n = F.col("n").cast("decimal(18,0)")
        return F.try_divide((n * F.col(product) - F.col(one) * F.col(two)).cast("double"), (F.col("n") * (F.col("n") - 1)).cast("double"))

    # The aggregate has one row for each item of the specification.
    found = items.join(F.broadcast(sums), "item", "left").withColumns({
        "n": F.coalesce("n", F.lit(0)),
        "var_x": covariance("sxx", "sx", "sx"),
        "var_t": covariance("stt", "st", "st"),
        "cov": covariance("sxt", "sx", "st"),
    })
    item_variances = F.sum("var_x").over(Window.partitionBy("scale"))
    rest = F.col("var_t") + F.col("var_x") - 2 * F.col("cov")  # variance of the sum of the other items
    found = found.withColumns({"sum_var": item_variances, "var_rest": F.when(rest > 1e-12, rest)})
    k = F.col("k")
    return found.select(
        "scale", "item", "n",
        F.try_divide(F.col("sx").cast("double"), F.col("n")).alias("mean"),
        F.sqrt("var_x").alias("sd"),
        F.try_divide(F.col("cov") - F.col("var_x"), F.sqrt(F.col("var_x") * F.col("var_rest"))).alias("item_rest_r"),
        (F.try_divide(k, k - 1) * (1 - F.try_divide("sum_var", "var_t"))).alias("alpha"),
        F.when(k > 2, F.try_divide(k - 1, k - 2) * (1 - F.try_divide(F.col("sum_var") - F.col("var_x"), F.col("var_rest")))).alias("alpha_without"),
    )


def response_attention(responses: DataFrame) -> DataFrame:
    """How attentively each submission answered: valid answers, longest run of one answer, and time.

    Items are taken in the order they were shown, those without a position
    last. Invalid and missing answers end a run. ``unexplained_ms`` is the
    test's time outside the items. Identical copies of a version count once.
    """
    numbers = range(1, ITEM_COUNT + 1)
    shown = F.array_sort(F.array(*[
        F.struct(
            F.col(f"Q{j}I").isNull().alias("unplaced"),
            F.coalesce(f"Q{j}I", F.lit(0)).alias("place"),
            F.lit(j).alias("number"),
            F.when(F.col(f"Q{j}A").between(1, 4), F.col(f"Q{j}A").cast("string")).otherwise("-").alias("answer"),
        )
        for j in numbers
    ]))
    times = [F.col(f"Q{j}E").cast("long") for j in numbers]
    measured = responses.select(
        "response_id", "loaded_at", "testelapse",
        F.array_join(F.transform(shown, lambda x: x["answer"]), "").alias("answers"),
        F.when(F.coalesce(*times).isNotNull(), reduce(add, [F.coalesce(t, F.lit(0)) for t in times])).alias("items_ms"),
    )
    runs = F.regexp_extract_all("answers", F.lit(r"([1-4])\1*"), F.lit(0))
    return measured.select(
        "response_id", "loaded_at",
        F.length(F.regexp_replace("answers", "-", "")).alias("n_valid"),
        F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).alias("longest_run"),
        "items_ms",
        (F.col("testelapse").cast("long") * 1000 - F.col("items_ms")).alias("unexplained_ms"),
    ).dropDuplicates(["response_id", "loaded_at"])


def item_products(scores: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows, and exact sums of products of all pairs of columns, a leading constant 1 included.

    Each task adds up its rows in one small matrix; the driver reads one row
    for each pair of columns.
    """
    width = len(scores.columns) + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width), np.int64)
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch.to_numpy(np.float64)])
            total += (x.T @ x).astype(np.int64)  # small whole numbers: exact in doubles
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    products = np.zeros((width, width), object)
    for row in scores.mapInPandas(add_up, "i int, j int, s long").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        products[row.i, row.j] = row.s
    return int(products[0, 0]), products


def best_three_questions(responses: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Error of the best linear prediction of every distress score from every three distress items.

    Takes the rows whose distress answers are all valid. One pass over them
    gives the covariances of all items, from which every regression follows.
    """
    scales = spec.dass_scales()
    items = sorted(((it.column, s, it) for s in scales for it in s.items), key=lambda x: int(x[0][1:-1]))
    names = [name for name, _, _ in items]
    n, products = item_products(responses.select(*[item_score(it, s).alias(name) for name, s, it in items]).dropna())
    covariance = (n * products - np.outer(products[0], products[0]))[1:, 1:].astype(float) / max(1, n) ** 2
    threes = np.array(list(combinations(range(len(names)), 3)))
    inverse = np.linalg.pinv(covariance[threes[:, :, None], threes[:, None, :]], rcond=1e-10, hermitian=True)
    found = []
    for scale in scales:
        own = np.isin(names, [it.column for it in scale.items])
        shared = covariance[:, own].sum(1)[threes]
        explained = np.einsum("ni,nij,nj->n", shared, inverse, shared)
        rmse = np.sqrt(np.maximum(0, covariance[np.ix_(own, own)].sum() - explained)).round(6)
        order = np.argsort(rmse, kind="stable")
        rank = np.empty(len(order), int)
        rank[order] = np.arange(1, len(order) + 1)
        found += [
            (scale.name, *(names[i] for i in three), n, error if n else None, place)
            for three, error, place in zip(threes.tolist(), rmse.tolist(), rank.tolist())
        ]
    return responses.sparkSession.createDataFrame(
        found, "scale string, item_1 string, item_2 string, item_3 string, n bigint, rmse double, rank int"
    )
