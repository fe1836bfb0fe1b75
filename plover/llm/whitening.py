"""Whitening of embedding vectors: uncorrelated components of unit variance.

Means and covariances are summed up in the tasks that hold the vectors.  Only a
matrix of one number per pair of dimensions reaches the driver, which finds the
components and sends them back to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.spectrum import eigen
from plover.tables import stored


def fixed_point(vector: Column, scale: int = 64, zero: int = 1_000_000) -> Column:
    """floor(scale * x) + zero of each component as long, the form in which vectors are stored without a sign.

    Null for a null vector, or one with a null, infinite or NaN component.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + zero))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` (an array of any shape) over blocks of all ``vectors``.

    Each task hands on one array; these are added up in two steps, so that no
    task gets more than about the square root of their number.
    """

    def added(column: str, part: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                if len(batch):
                    own = part(np.stack(batch[column].to_numpy())).ravel()
                    total = own if total is None else total + own
            if total is not None:
                yield pd.DataFrame({"total": [total]})

        return add

    again = added("total", lambda totals: totals.sum(axis=0))
    totals = vectors.select("vector").mapInPandas(added("vector", part), f"total array<{kind}>")
    for tasks in (ceil(sqrt(vectors.rdd.getNumPartitions())), 1):
        totals = totals.repartition(tasks).mapInPandas(again, totals.schema)
    return np.array(totals.first()["total"])


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Every vector in terms of the ``most`` strongest components: one row per vector and component.

    ``vectors`` has vec_id and vector, an array of integers; rows with a null
    vector or a null in it take no part, nor do vectors of another length than
    the most frequent one.  The components are fitted to the distinct vectors,
    so copies carry no weight; they are numbered from 1 by falling variance.
    Directions in which the vectors don't vary are no components: one distinct
    vector gives no rows.  Repeated rows are returned as often as they occur.

    Returned are vec_id, component, n (distinct vectors), deviation (n^2 times
    the squared distance from the mean, exact; null if it exceeds a long),
    whitened (the component's value, of unit variance), explained (its share of
    all variance) and identity_error (how far the covariance of the whitened
    distinct vectors is from the identity, at most).
    """
    usable = vectors.select("vec_id", "vector").where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = "vec_id {}, n long, deviation long, whitened array<double>".format(vectors.schema["vec_id"].dataType.simpleString())
    if length is None:
        return _rows(usable.sparkSession.createDataFrame([], result), np.zeros(0), 0.0)
    usable = usable.where(F.size("vector") == length["length"])
    fitted = stored(usable.select("vector").distinct())
    n = fitted.count()
    sums = _summed(fitted, lambda x: x.sum(axis=0), "long")

    centred = lambda x: (n * x - sums) / n
    covariance = _summed(fitted, lambda x: centred(x).T @ centred(x), "double").reshape(len(sums), -1) / n
    variances, directions = eigen(covariance)
    strong = np.flatnonzero(variances > len(sums) * np.finfo(float).eps * max(variances[0], 0))[:most]
    weights = directions[:, strong] / np.sqrt(variances[strong])
    error = 0.0
    if len(strong):
        after = _summed(fitted, lambda x: (centred(x) @ weights).T @ (centred(x) @ weights), "double") / n
        error = float(np.abs(after.reshape(len(strong), -1) - np.eye(len(strong))).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"].to_numpy())
                away = n * x - sums
                fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pd.Series(np.square(away).sum(axis=1), dtype="Int64").where(fits)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "n": n, "deviation": deviation, "whitened": list(away / n @ weights)})

    return _rows(usable.mapInPandas(project, result), variances[strong] / np.trace(covariance), error)


def _rows(whitened: DataFrame, explained: np.ndarray, error: float) -> DataFrame:
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return (whitened.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
