"""Approximate nearest neighbours by binary codes and their substrings.

Vectors become binary codes: the signs after several learned rotations. A code is split into
substrings of sixteen bits, each with an index of its own from value to rows. If two codes differ
in at most r bits, the pigeonhole principle gives a substring in which they differ in no more than
its share of r. Looking up all values that near to the query's therefore finds every code within
the radius. Those that are within it in full are ranked by the cosine of their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Vectors at most from which the rotations and the radius are learned.
SAMPLE_ROWS = 4000
#: Query vectors that are broadcast at once; more are searched in several passes.
BLOCK_QUERIES = 20_000
#: Rows at least that share an index, unless a task has fewer; a probe costs the same however many there are.
BLOCK_ROWS = 50_000
_AT_ONCE = 256
_VALUES = np.arange(1 << 16)
_ONES = np.bitwise_count(_VALUES)


@dataclass(frozen=True)
class Codes:
    """Learned rotations, side by side, and the Hamming radius within which neighbours lie."""

    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of unit vectors, eight bits in a byte."""
        return np.packbits(vectors @ self.rotations > 0, axis=1)


def learn_rotation(vectors: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation after which vectors lie near the corners of a cube (iterative quantisation)."""
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        turned = vectors @ rotation
        left, _, right = np.linalg.svd(vectors.T @ np.where(turned > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def _words(codes: np.ndarray, kind: type) -> np.ndarray:
    """Codes as whole words of ``kind``, filled up with zero bytes."""
    missing = -codes.shape[1] % np.dtype(kind).itemsize
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, missing)))).view(kind)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between every code of ``a`` and every code of ``b``."""
    a, b = _words(a, np.uint64), _words(b, np.uint64)
    return sum(np.bitwise_count(a[:, w, None] ^ b[None, :, w]).astype(np.int16) for w in range(a.shape[1]))


def learn_codes(vectors: np.ndarray, neighbours: int, bits: int = 256, found: float = 0.99, seed: int = 3) -> Codes:
    """Codes of about ``bits`` bits for unit ``vectors``, and the radius that holds the share ``found`` of neighbours.

    Neighbours are nearer among all vectors than among a sample of them, so the radius errs on the safe side.
    """
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    rotations = np.hstack([learn_rotation(vectors, rng) for _ in range(max(1, round(bits / size)))])
    codes = Codes(rotations, 0).encode(vectors)
    few = slice(0, 500)
    cosines = vectors[few] @ vectors.T
    cosines[np.arange(len(cosines)), np.arange(len(cosines))] = -2
    nearest = np.argsort(-cosines, axis=1)[:, :neighbours]
    apart = np.take_along_axis(distances(codes[few], codes), nearest, axis=1)
    return Codes(rotations, int(np.quantile(apart, found)))


class SubstringIndex:
    """Rows by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = _words(codes, np.uint16)
        self.rows = [np.argsort(column, kind="stable") for column in values.T]
        self.starts = [np.searchsorted(column[rows], np.arange(len(_VALUES) + 1)) for column, rows in zip(values.T, self.rows)]

    def _postings(self, table: int, values: np.ndarray) -> np.ndarray:
        """Rows whose substring number ``table`` has one of ``values``."""
        first = self.starts[table][values]
        sizes = self.starts[table][values + 1] - first
        held = sizes > 0
        first, sizes = first[held], sizes[held]
        before = np.cumsum(sizes) - sizes
        return self.rows[table][np.repeat(first - before, sizes) + np.arange(sizes.sum())]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, row) pairs whose codes differ in at most ``radius`` bits."""
        apart = distances(queries, self.codes)
        if radius >= 8 * self.codes.shape[1]:
            return np.nonzero(apart <= radius)
        met = np.zeros(apart.shape, dtype=bool)
        share, over = divmod(radius, len(self.rows))
        for table, wanted in enumerate(_words(queries, np.uint16).T.astype(np.int64)):
            near = _VALUES[_ONES <= share - (table > over)]  # the first tables bear the rest of the division
            for query, value in enumerate(wanted):
                met[query, self._postings(table, value ^ near)] = True
        return np.nonzero(met & (apart <= radius))


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has a direction: finite components, not all zero, and ``size`` of them if given."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    right = F.size(vector) == size if size else F.lit(True)
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0) & right, F.lit(False))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries in blocks of at most ``BLOCK_QUERIES``."""
    rows = queries.toLocalIterator()
    while block := list(islice(rows, BLOCK_QUERIES)):
        yield np.array([r["vec_id"] for r in block]), np.array([r["embedding"] for r in block], dtype=np.float64)


def _row_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a task's rows, in blocks of ``BLOCK_ROWS`` and less than one batch more."""
    ids, rows, held = [], [], 0
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        rows.append(_matrix(batch.column(1), size))
        held += len(batch)
        if held >= BLOCK_ROWS:
            yield np.concatenate(ids), np.concatenate(rows)
            ids, rows, held = [], [], 0
    if held:
        yield np.concatenate(ids), np.concatenate(rows)


def _search(vectors: DataFrame, queries: Broadcast, codes: Codes, radius: int, neighbours: int) -> DataFrame:
    """The best rows of every task for each query: ``query_id, vec_id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = queries.value
        lengths, query_codes = np.linalg.norm(wanted, axis=1), codes.encode(_unit(wanted))
        best = np.empty(0, dtype=[("query", "i8"), ("vec_id", "i8"), ("score", "f8")])
        for ids, rows in _row_blocks(batches, wanted.shape[1]):
            index, row_lengths = SubstringIndex(codes.encode(_unit(rows))), np.linalg.norm(rows, axis=1)
            for at in range(0, len(wanted), _AT_ONCE):
                query, row = index.within(query_codes[at: at + _AT_ONCE], radius)
                query += at
                other = query_ids[query] != ids[row]
                query, row = query[other], row[other]
                found = np.empty(len(query), dtype=best.dtype)
                found["query"], found["vec_id"] = query, ids[row]
                found["score"] = np.einsum("ij,ij->i", wanted[query], rows[row]) / (lengths[query] * row_lengths[row])
                best = np.concatenate([best, _first(found, neighbours)])
            best = _first(best, neighbours)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best["query"]]), pa.array(best["vec_id"]), pa.array(best["score"])], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score double")


def _first(found: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest rows of each query; ties go to the smaller id."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["query"]))]
    starts = np.searchsorted(found["query"], found["query"])
    return found[np.arange(len(found)) - starts < neighbours]


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 5) -> DataFrame:
    """The nearest rows found for each query among all rows but its own, by cosine in double precision.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries. Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller id. Rows without an id or a direction take no part, nor do vectors
    of another length than the most frequent one. Rows that share an id are one query, and none of them
    is its neighbour. A query with fewer rows in the radius than asked for is compared with all rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow().column(0).combine_chunks()
    codes = learn_codes(_unit(_matrix(sample, common["size"])), neighbours)

    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def search(wanted: DataFrame, radius: int) -> DataFrame:
        found = spark.createDataFrame([], "query_id long, vec_id long, score double")
        for ids, block in _blocks(wanted):
            best = _search(rows, spark.sparkContext.broadcast((ids, block)), codes, radius, neighbours)
            found = found.union(stored(best, "nearest"))
        return found

    found = search(queries, codes.radius)
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= neighbours)
    lonely = queries.join(enough, "vec_id", "left_anti")
    rest = search(lonely, codes.rotations.shape[1])
    found = found.join(enough.select(F.col("vec_id").alias("query_id")), "query_id").union(rest)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)
