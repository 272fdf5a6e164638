"""Whitening of vectors: uncorrelated components of variance one.

Equal vectors are grouped first. The covariance is fitted on the distinct vectors, each
weighted with its number of copies or with one, and every distinct vector is whitened
once; its copies then take over the result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import Workspace


class Fit(NamedTuple):
    """What the whitening learned.

    ``n`` is the summed weight of all vectors and ``sums`` their weighted sum per
    dimension, exact for integer vectors. ``variances`` fall from component to component,
    ``shares`` are their parts of the total variance. ``identity_error`` is the largest
    absolute entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: list
    variances: list[float]
    shares: list[float]
    identity_error: float


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector of finite entries, as long as most of these are."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = vectors.where(F.col("vector").isNotNull() & ~bad & (F.size("vector") > 0))
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (usual["size"] if usual else 0))


def _weighted_sums(distinct: DataFrame, column: str) -> list:
    sums = distinct.select("weight", F.posexplode(column)).groupBy("pos").agg(F.sum(F.col("col") * F.col("weight")).alias("s"))
    return [r["s"] for r in sums.orderBy("pos").collect()]


def _covariance(distinct: DataFrame, column: str, mean: np.ndarray, n: float) -> np.ndarray:
    """Weighted covariance about ``mean``. Every task multiplies its centred vectors and
    hands on one matrix, and Spark adds the matrices up entry by entry."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch[column].to_list()).astype(np.float64) - mean
                total += (centred * batch["weight"].to_numpy(np.float64)[:, None]).T @ centred
        yield pd.DataFrame({"entries": [total.ravel()]})

    parts = distinct.select(column, "weight").mapInPandas(products, "entries array<double>")
    sums = parts.select(F.posexplode("entries")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    return np.array([r["s"] for r in sums]).reshape(len(mean), len(mean)) / n


def whiten_vectors(
    vectors: DataFrame, components: int, work: Workspace, weight_by_copies: bool = True
) -> tuple[DataFrame, Fit]:
    """Whiten ``vectors`` (vec_id, vector) along their first principal components.

    Returns the rows (vec_id, vector, whitened) and what was fitted. Null vectors, those
    with null or non-finite entries, and those of an unusual length are left out; so are
    components in which the vectors do not differ. Without usable vectors there are no
    rows. ``weight_by_copies`` counts every copy in the fit, otherwise equal vectors
    count once. Other columns are ignored.

    The driver holds one square matrix of the vectors' dimensions, whatever their number.
    """
    usable = work.save(_usable(vectors.select("vec_id", "vector")))
    weight = F.count("*") if weight_by_copies else F.lit(1).cast("long")
    distinct = work.save(usable.groupBy("vector").agg(weight.alias("weight")))
    n = distinct.agg(F.sum("weight")).first()[0]
    if not n:
        return usable.withColumn("whitened", F.array().cast("array<double>")), Fit(0, [], [], [], 0.0)

    sums = _weighted_sums(distinct, "vector")
    mean = np.array([float(s) for s in sums]) / n
    covariance = _covariance(distinct, "vector", mean, n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = int(min(components, (variances > max(variances[0], 0) * len(mean) * np.finfo(float).eps).sum()))
    variances, axes = variances[:kept], axes[:, :kept]
    shares = variances / np.trace(covariance) if kept else variances

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["vector"].to_list()).astype(np.float64) - mean
                yield batch.assign(whitened=list(centred @ axes / np.sqrt(variances)))

    kind = distinct.schema["vector"].dataType.simpleString()
    white = work.save(distinct.mapInPandas(project, f"vector {kind}, weight long, whitened array<double>"))
    error = 0.0
    if kept:
        centre = np.array(_weighted_sums(white, "whitened")) / n
        error = float(np.abs(_covariance(white, "whitened", centre, n) - np.eye(kept)).max())
    rows = usable.join(white.drop("weight"), "vector").select("vec_id", "vector", "whitened")
    return rows, Fit(int(n), sums, variances.tolist(), shares.tolist(), error)
