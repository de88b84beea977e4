"""Document quality: random Fourier features, ridge regression and isotonic calibration.

A document is described by a few statistics of its whole text. Random cosine features of them
approximate a Gaussian kernel; every partition sums its share of the normal equations, and the
small sums give the ridge weights. An isotonic fit over a fixed grid of raw scores turns a score
into the probability of good quality.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Documents with this probability of good quality or more are kept.
KEEP_FROM = 0.3
_GRID = np.linspace(-0.5, 1.5, 2001)


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: size, shares of kinds of characters and words, repetition, lines."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 20
    n, chars = len(words), len(text)
    letters = [w.strip(".,;:?!\"'()") for w in words]
    counts = Counter(letters)
    pairs = len(set(zip(words, words[1:])))
    lines = text.split("\n")
    lengths = np.fromiter(map(len, words), dtype=np.float64, count=n)
    marks = {m: text.count(m) / n for m in ".,!?|#$%&*"}
    plain = sum(c for w, c in counts.items() if w.isalpha())
    upper = sum(c for w, c in counts.items() if len(w) > 1 and w.isupper())
    short = sum(c for w, c in counts.items() if len(w) <= 3)
    digits = sum(c for w, c in counts.items() if any(map(str.isdigit, w)))
    return [
        np.log1p(n), lengths.mean(), lengths.std(), plain / n, upper / n, short / n, digits / n,
        marks["."], marks[","], marks["!"], marks["?"], marks["|"],
        marks["#"] + marks["$"] + marks["%"] + marks["&"] + marks["*"],
        len(counts) / n**0.8, counts.most_common(1)[0][1] / n, 1 - pairs / max(1, n - 1),
        1 - len(set(lines)) / len(lines), np.log1p(chars / len(lines)),
        sum(w[0].isupper() for w in words) / n, chars / (lengths.sum() + n),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scores texts between 0 and 1; without any labelled text to learn from, every score is 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(z), 1)), waves])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, _GRID[0], _GRID[-1])

    def scores(self, texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        raw = self.raw(np.array([text_statistics(t) for t in texts]))
        return pd.Series(np.interp(raw, _GRID, self.calibration))

    def score(self, text: Column) -> Column:
        return F.pandas_udf(self.scores, "double")(text)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, waves: int = 400, width: float = 6.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learns ``labels.quality`` (0 or 1) from the texts of ``docs``, using all labelled rows.

    ``waves`` is the number of Fourier features, ``width`` that of the Gaussian kernel over
    standardised statistics. Labels with a null or unknown document are ignored; a document with
    several labels counts once for each.
    """
    measured = docs.select(F.col("doc_id"), F.pandas_udf(lambda t: pd.Series(map(text_statistics, t)), "array<double>")("text").alias("x"))
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = stored(measured.join(known, "doc_id").select("x", "y"), "statistics")
    size = len(text_statistics(None))
    sums = rows.agg(F.count("y"), *(F.struct(F.avg(F.col("x")[i]), F.stddev_pop(F.col("x")[i])) for i in range(size))).first()
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(0, 1 / width, (size, waves)), rng.uniform(0, 2 * np.pi, waves)
    if not sums[0]:
        return QualityModel(np.zeros(size), np.ones(size), directions, phases, np.zeros(waves + 1), np.full(len(_GRID), 0.5))
    mean, scale = (np.array([s[i] for s in sums[1:]]) for i in (0, 1))
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), directions, phases, np.zeros(waves + 1), np.zeros(len(_GRID)))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            if len(batch):
                f = model.features(np.stack(batch["x"]))
                total += f.T @ np.column_stack([f, batch["y"]])
        yield pd.DataFrame({"line": np.arange(waves + 1), "terms": list(total)})

    def added(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "terms": [np.sum(np.stack(lines["terms"]), axis=0)]})

    kind = "line int, terms array<double>"
    total = rows.mapInPandas(equations, kind).groupBy("line").applyInPandas(added, kind).orderBy("line").toPandas()
    total = np.stack(total["terms"])
    weights = np.linalg.solve(total[:, :-1] + ridge * sums[0] / waves * np.eye(waves + 1), total[:, -1])
    model = QualityModel(model.mean, model.scale, directions, phases, weights, model.calibration)

    place = F.pandas_udf(lambda x: pd.Series(np.rint((model.raw(np.stack(x)) - _GRID[0]) / (_GRID[1] - _GRID[0])).astype(int)), "int")
    grid = rows.groupBy(place("x").alias("place")).agg(F.avg("y").alias("y"), F.count("y").alias("n")).orderBy("place").toPandas()
    fitted = isotonic(grid["y"].to_numpy(), grid["n"].to_numpy(dtype=float))
    calibration = np.interp(_GRID, _GRID[grid["place"]], fitted)
    return QualityModel(model.mean, model.scale, directions, phases, weights, calibration)
