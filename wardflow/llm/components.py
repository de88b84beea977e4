"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Links that one task joins at the end.
TASK_LINKS = 1 << 20


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect the same nodes as the links (a, b), at most one per node."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        np.minimum.at(lower, right, root[left])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def connect(pairs: Iterable[tuple[np.ndarray, np.ndarray]], at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """``spanning_links`` of all ``pairs``, reduced on the way so that memory follows the nodes, not the pairs."""
    a, b, held = [], [], 0
    for left, right in pairs:
        a.append(left)
        b.append(right)
        held += len(left)
        if held > at_once:
            left, right = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, held = [left], [right], 0
    return spanning_links(np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64),) * 2


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Class of each linked node. ``links``: ``a, b`` of type long. Returns ``node, component``.

    Every round draws a random order of the nodes and merges each node into the first of its
    neighbours and itself, so the graph shrinks by a constant factor whatever its shape; a node with very
    many links is only ever aggregated or joined, where partial aggregation and skew splitting apply.
    Once ``task_links`` links or fewer are left, a few megabytes whatever the input, one task joins them.
    ``component`` is one node of the class.
    """

    def connected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, root = connect((x["a"].to_numpy(), x["b"].to_numpy()) for x in batches)
        yield pd.DataFrame({"node": node, "component": root})

    edges, merges = links.where("a <> b").select("a", "b"), []
    while edges.count() > task_links:
        order = F.lit(len(merges))
        ranked = lambda c: F.struct(F.xxhash64(F.col(c), order).alias("rank"), F.col(c).alias("node"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("other"))
        merge = stored(first.select(F.col("a").alias("node"), F.least(ranked("a"), "other")["node"].alias("head")), "merge")
        left = merge.select(F.col("node").alias("a"), F.col("head").alias("x"))
        right = merge.select(F.col("node").alias("b"), F.col("head").alias("y"))
        joined = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = stored(joined.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        merges.append(merge)
    classes = edges.repartition(1).mapInPandas(connected, "node long, component long")
    for merge in reversed(merges):
        later = classes.withColumnRenamed("node", "head")
        classes = merge.join(later, "head", "left").select("node", F.coalesce("component", "head").alias("component"))
    return classes
