"""Whitening of embeddings by an incremental eigendecomposition.

Every partition keeps the spectrum of the scatter of its vectors. A block of vectors is centred and
reduced to as many vectors as there are dimensions; each of these is a rank-one update, which solves a
secular equation after deflation. Spectra of partitions are combined by updating one with the eigenpairs
of the other. The result is a nearly exact basis, in which one distributed Rayleigh-Ritz step finds the
components to double precision.

Vectors are fixed-point numbers (longs), so that counts, sums and deviations are exact whatever the order
of the rows, and a common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Spectra of partitions are combined in this many groups first, then into one.
_GROUPS = 256
_SPECTRUM = "part int, n long, sums array<long>, eigenvalues array<double>, basis array<double>"
_LINES = "line int, terms array<double>"


def _roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of the secular equation 1 + sum(z^2 / (d - x)) = 0, and their distances from every pole.

    ``d`` ascends strictly and no ``z`` is zero, so one root follows each pole. A root is measured from
    the nearer of its two poles, which keeps its distance exact to the last bits; ``distance[i, j]`` is
    root j minus pole i.
    """
    squares, k = z**2, len(d)
    gap = np.append(np.diff(d), squares.sum())
    middle = 1 + (squares[:, None] / (d[:, None] - d - gap / 2)).sum(axis=0)
    near_next = (middle < 0) & (np.arange(k) < k - 1)
    origin = np.where(near_next, np.append(d[1:], d[-1]), d)
    sign = np.where(near_next, -1.0, 1.0)
    from_origin = d[:, None] - origin
    high = np.where(np.arange(k) < k - 1, gap / 2, gap)
    low = high * 1e-40
    for _ in range(60):  # halves the logarithm of the range
        t = np.sqrt(low * high)
        below = sign * (1 + (squares[:, None] / (from_origin - sign * t)).sum(axis=0)) < 0
        low, high = np.where(below, t, low), np.where(below, high, t)
    t = sign * np.sqrt(low * high)
    return origin + t, t - from_origin


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``basis @ diag(values) @ basis.T + outer(vector, vector)``; eigenvalues ascend."""
    z, values, basis = basis.T @ vector, values.copy(), basis.copy()
    size = max(values[-1], z @ z)
    if size <= 0:
        return values, basis
    # Deflation: a pair whose share of the vector is negligible stays; of two equal eigenvalues, a rotation leaves one to update.
    tiny = np.finfo(float).eps * size
    active = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
    for i, j in zip(active[:-1], active[1:]):
        if values[j] - values[i] <= tiny:
            r = np.hypot(z[i], z[j])
            c, s = z[j] / r, z[i] / r
            basis[:, i], basis[:, j] = c * basis[:, i] - s * basis[:, j], s * basis[:, i] + c * basis[:, j]
            z[i], z[j] = 0, r
    active = active[np.abs(z[active]) > 0]
    if not len(active):
        return values, basis
    d, z = values[active], z[active]
    roots, distance = _roots(d, z)
    # The vector for which these roots are exact; with it the new eigenvectors are orthogonal.
    poles = d - d[:, None]
    np.fill_diagonal(poles, 1)
    exact = np.sqrt(np.abs(np.prod(distance / poles, axis=1)))
    turn = np.copysign(exact, z)[:, None] / distance
    values[active], basis[:, active] = roots, basis[:, active] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(values)
    return values[order], basis[:, order]


class Spectrum:
    """Count, exact sums and eigenpairs of the centred scatter of the vectors seen."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, basis: np.ndarray):
        self.n, self.sums, self.values, self.basis = n, sums, values, basis

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=object), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, updates: np.ndarray) -> None:
        """Takes in ``n`` vectors with these sums whose centred scatter is ``updates.T @ updates``."""
        if self.n:
            # Exact integers until the last division: (n * own sums - own n * sums) / (n * own n) is the shift of the means.
            shift = (n * self.sums - self.n * sums).astype(float) / (self.n * n)
            updates = np.vstack([updates, shift * np.sqrt(self.n * n / (self.n + n))])
        for vector in updates:
            self.values, self.basis = rank_one_update(self.values, self.basis, vector)
        self.values = np.maximum(self.values, 0)
        self.n, self.sums = self.n + n, self.sums + sums

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "sums": [[int(s) for s in self.sums]],
                             "eigenvalues": [self.values], "basis": [self.basis.ravel()]})


def _partition_spectrum(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, part = Spectrum.empty(size), 0
        for batch in batches:
            if len(batch):
                part = int(batch["part"].iloc[0])
                x = np.stack(batch["vector"])
                sums = x.sum(axis=0)
                centred = (len(x) * x - sums) / len(x)
                found.add(len(x), sums.astype(object), np.linalg.qr(centred, mode="r"))
        if found.n:
            yield found.row(part)
    return run


def _combined(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(spectra: pd.DataFrame) -> pd.DataFrame:
        found = Spectrum.empty(size)
        for s in spectra.sort_values("part").itertuples():
            basis = np.reshape(s.basis, (size, size))
            found.add(s.n, np.array([int(v) for v in s.sums], dtype=object), (basis * np.sqrt(s.eigenvalues)).T)
        return found.row(int(spectra["part"].min()))
    return run


def _scatter(rows: DataFrame, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the outer product of the projected vector with itself; partitions add theirs first."""
    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                y = project(np.stack(batch["vector"]))
                total += y.T @ y
        yield pd.DataFrame({"line": np.arange(size), "terms": list(total)})

    def added(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "terms": [np.sum(np.stack(lines["terms"]), axis=0)]})

    lines = rows.select("vector").mapInPandas(own, _LINES).groupBy("line").applyInPandas(added, _LINES).orderBy("line").toPandas()
    return np.stack(lines["terms"])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector in the leading principal components, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs, all of one length; where lengths differ, those
    of the most frequent length count, the smaller one at a tie). Null vectors and vectors with a null entry
    take no part; rows that repeat an id count like any others. Returns one row per vector and component,
    numbered from 1 by falling variance: ``vec_id, component, n`` (vectors), ``deviation`` (sum over the
    dimensions of (n * x - sum of x)^2, exact; null where a long can't hold it), ``whitened``, ``explained``
    (share of the total variance) and ``identity_error`` (how far the covariance of all whitened values is
    from the identity). Components without variance are left out, so fewer vectors may give fewer components.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.where("vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    rows = stored(usable.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")), "vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    rows = rows.where(F.size("vector") == size)

    spectra = rows.select(F.spark_partition_id().alias("part"), "vector").mapInPandas(_partition_spectrum(size), _SPECTRUM)
    for group in (F.col("part") % _GROUPS, F.lit(0)):
        spectra = spectra.groupBy(group.alias("group")).applyInPandas(_combined(size), _SPECTRUM)
    whole = spectra.first()
    n, sums = whole["n"], np.array(whole["sums"], dtype=np.int64)
    basis, _ = np.linalg.qr(np.reshape(whole["basis"], (size, size)))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    ritz, turn = np.linalg.eigh(_scatter(rows, lambda x: centred(x) @ basis, size) / n)
    variances, directions = ritz[::-1], (basis @ turn)[:, ::-1]
    total = variances.sum()
    kept = min(components, int((variances > total * size * np.finfo(float).eps).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled, explained = directions[:, :kept] / np.sqrt(variances[:kept]), variances[:kept] / total
    error = float(np.abs(_scatter(rows, lambda x: centred(x) @ scaled, kept) / n - np.eye(kept)).max())

    def measured(x: pd.Series) -> pd.DataFrame:
        x = np.stack(x) if len(x) else np.empty((0, size), dtype=np.int64)
        off = n * x - sums
        fits = (off.astype(float) ** 2).sum(axis=1) < 2**62
        deviation = pd.Series((off**2).sum(axis=1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "values": list(off / n @ scaled)})

    found = rows.select("vec_id", F.pandas_udf(measured, "deviation long, values array<double>")("vector").alias("m"))
    shares = F.array(*map(F.lit, explained.tolist()))
    return found.select("vec_id", "m.deviation", F.posexplode("m.values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
