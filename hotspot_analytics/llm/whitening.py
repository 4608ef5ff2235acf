"""Embeddings whitened by the covariance of their distinct vectors.

Entries are rounded down to whole steps, so equal vectors can be grouped.  The mean and the covariance
come from the distinct vectors alone, each weighted by one or by its rows: every task multiplies its own
centred vectors, and the small matrices are added up by rows.  Each distinct vector is whitened
once and joined back to its rows.

Vectors of different lengths lie in different spaces; each length has a fit of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize

#: Steps that an entry of 1 is divided into.
STEPS = 256
COMPONENTS = 4
#: Entries beyond this many steps are held there; embeddings stay far below.
LARGEST = (1 << 31) - 1
#: A vector with more than one in so many rows is joined to them apart from the others.
HOT_SHARE = 1000


class Fit(NamedTuple):
    """What one length of vectors is whitened with: ``weight`` vectors summing to ``sums``, axes and their variances."""

    weight: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of unit variance on each axis; NaN on axes that the vectors don't vary along."""
        scale = np.where(self.variances > 0, self.variances, np.nan) ** -0.5
        return (x - (self.sums / self.weight).astype(float)) @ self.axes * scale

    def deviation(self, x: np.ndarray) -> list[int]:
        """The squared distance of ``weight * x`` from ``sums``, exactly."""
        largest = self.weight * max(int(np.abs(x).max(initial=0)), 1) * 2
        kind = np.int64 if largest ** 2 * x.shape[1] < 1 << 62 else object
        away = self.weight * x.astype(kind) - self.sums.astype(kind)
        return (away * away).sum(1).tolist()


def quantized(embeddings: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(vec_id, vector, x): whole steps as 32-bit numbers, and their hash; rows without a finite vector are dropped."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            steps = np.floor(column.flatten().to_numpy(zero_copy_only=False) * STEPS)
            x = np.clip(steps, -LARGEST, LARGEST).astype("<i4").tobytes()
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)) * 4
            parts = [x[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.binary())], names=["vec_id", "x"])

    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = embeddings.where(F.col(vector).isNotNull() & finite).select(F.col(vector_id).cast("long").alias("vec_id"), entries.alias("v"))
    return rows.mapInArrow(work, "vec_id long, x binary").select("vec_id", F.md5("x").alias("vector"), "x")


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch's rows of one length, and their vectors as numbers."""
    for batch in batches:
        x = batch.column("x")
        lengths = np.array([len(v) // 4 for v in x.to_pylist()], np.int64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            yield rows, np.frombuffer(b"".join(rows.column("x").to_pylist()), "<i4").reshape(-1, length).astype(np.int64)


def _added_up(distinct: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum over all distinct vectors of ``part`` (vectors, weights), a matrix, for each length.

    Every task adds up its own; the lines of the matrices are then summed by key, so that no more than
    one matrix for each length reaches the driver.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows, x in _vectors(batches):
            found = part(x, rows.column("weight").to_numpy())
            sums[x.shape[1]] = sums[x.shape[1]] + found if x.shape[1] in sums else found
        for length, matrix in sums.items():
            lines, width = matrix.shape
            whole = np.issubdtype(matrix.dtype, np.integer)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(matrix.size, length, np.int32)), pa.array(np.repeat(np.arange(lines, dtype=np.int32), width)),
                 pa.array(np.tile(np.arange(width, dtype=np.int32), lines)),
                 pa.nulls(matrix.size, pa.float64()) if whole else pa.array(matrix.ravel()),
                 pa.array(matrix.ravel() if whole else np.zeros(matrix.size, np.int64))],
                names=["length", "line", "place", "value", "whole"])

    rows = distinct.select("x", "weight").mapInArrow(work, "length int, line int, place int, value double, whole long").groupBy(
        "length", "line", "place").agg(F.sum("value").alias("value"), F.sum(F.col("whole").cast("decimal(38,0)")).alias("whole")).toPandas()
    found = {}
    for length, cells in rows.groupby("length"):
        values = np.empty((cells.line.max() + 1, cells.place.max() + 1), float if cells.value.notna().any() else object)
        values[cells.line, cells.place] = cells.value if cells.value.notna().any() else cells.whole.map(int)
        found[length] = values
    return found


def fit(distinct: DataFrame, components: int) -> dict[int, Fit]:
    """A :class:`Fit` for each length of the vectors of ``distinct`` (x, weight)."""
    sums = _added_up(distinct, lambda x, weight: np.r_[weight @ x, weight.sum()][None])
    weights, totals = ({length: found[0, at] for length, found in sums.items()} for at in (-1, slice(None, -1)))
    means = {length: (totals[length] / weights[length]).astype(float) for length in sums}

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - means[x.shape[1]]
        return (centred * weight[:, None]).T @ centred

    fits = {}
    for length, matrix in _added_up(distinct, product).items():
        variances, axes = np.linalg.eigh((matrix + matrix.T) / 2 / weights[length])
        variances, axes = variances[::-1], axes[:, ::-1]
        trace = variances.sum()
        # What rounding leaves of a variance of zero is none.
        variances = np.where(variances > 1e-12 * max(trace, 1e-300) * length, variances, 0.0)
        fits[length] = Fit(int(weights[length]), totals[length], axes[:, :components], variances[:components],
                           variances[:components] / trace if trace > 0 else np.full(min(components, length), np.nan))
    return fits


def whiten(embeddings: DataFrame, weights: str = "one", components: int = COMPONENTS, vector_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    ``x`` is the vector in whole steps.  ``weights`` says what a distinct ``x`` counts in the fit: "one", or
    the "rows" it has.  ``component`` counts from 1 by falling variance; vectors shorter than
    ``components`` have fewer.  ``n`` is the sum of the weights, ``deviation`` the exact squared distance
    of n * x from the weighted sum of all x, ``whitened`` the coordinate scaled to variance 1,
    ``explained`` the component's share of all variance and ``identity_error`` how far the covariance of
    the whitened vectors is from the identity.

    Rows whose vector is null, empty or holds a null or non-finite entry are dropped.  Repeated rows each
    give theirs.  Where vectors don't vary along a component, as when there is but one, ``whitened`` is null.
    """
    rows = materialize(quantized(embeddings, vector_id, vector).where("octet_length(x) > 0"))
    weight = F.lit(1).cast("long") if weights == "one" else F.count("*")
    distinct = materialize(rows.groupBy("vector").agg(F.first("x").alias("x"), weight.alias("weight"), F.count("*").alias("rows")))
    fits = fit(distinct, components)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, x in _vectors(batches):
            model = fits[x.shape[1]]
            white = model.whiten(x)
            values = pa.array(white.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [found.column("vector"), pa.array(np.full(len(x), x.shape[1], np.int32)), pa.array(np.full(len(x), model.weight)),
                 pa.array([str(d) for d in model.deviation(x)], pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]), values),
                 found.column("weight"), found.column("rows")],
                names=["vector", "length", "n", "deviation", "whitened", "weight", "rows"])

    white = materialize(distinct.mapInArrow(
        work, "vector string, length int, n long, deviation string, whitened array<double>, weight long, rows long"))
    facts = _facts(white, fits)
    white = white.join(F.broadcast(facts), "length").withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
    # Vectors with very many rows, at most HOT_SHARE of them, reach their rows by broadcast.
    total = distinct.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    hot = F.col("rows") * HOT_SHARE > total
    ids, often = rows.select("vec_id", "vector"), F.broadcast(white.where(hot))
    joined = ids.join(often, "vector").unionByName(ids.join(often.select("vector"), "vector", "left_anti").join(white.where(~hot), "vector"))
    return joined.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error")


def _facts(white: DataFrame, fits: dict[int, Fit]) -> DataFrame:
    """(length, explained, identity_error) of each fit, a row for each length of the vectors."""
    width = max((len(model.variances) for model in fits.values()), default=0)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    at = [F.get("whitened", F.lit(i)) for i in range(width)]
    mass = F.col("weight").cast("double")
    means = [F.sum(mass * c) / F.sum(mass) for c in at]
    centred = white.join(F.broadcast(white.groupBy("length").agg(F.array(*means).alias("means"))), "length") if width else white
    away = [c - F.get("means", F.lit(i)) for i, c in enumerate(at)]
    errors = [F.abs(F.sum(mass * away[i] * away[j]) / F.sum(mass) - int(i == j)) for i, j in pairs]
    found = {r.length: max((e for e in r.errors if e is not None), default=None)
             for r in centred.groupBy("length").agg(F.array(*errors).alias("errors")).collect()} if width else {}
    rows = [(length, [None if np.isnan(e) else float(e) for e in model.explained], found.get(length)) for length, model in fits.items()]
    return white.sparkSession.createDataFrame(rows, "length int, explained array<double>, identity_error double")
