"""The quality classifier: held-out accuracy on made-up texts, and defined results for odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm.quality import fit_quality, isotonic


def test_isotonic_is_the_nearest_rising_sequence():
    rng = np.random.default_rng(0)
    values, weights = rng.random(40) + np.arange(40) / 80, rng.integers(1, 9, 40).astype(float)
    fitted = isotonic(values, weights)
    assert (np.diff(fitted) >= 0).all()
    best = ((fitted - values) ** 2 * weights).sum()
    for _ in range(300):  # no other rising sequence is nearer
        other = np.maximum.accumulate(fitted + rng.normal(0, 0.02, 40))
        assert ((other - values) ** 2 * weights).sum() >= best - 1e-12


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(20, 90)))
    bad = lambda: " ".join(word().upper() + "!!" if rng.random() < 0.5 else word() + "$$$" for _ in range(rng.randint(20, 90)))
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (601, ""), (602, "x" * 300_000), (5, "again")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bool(i % 3))) for i in range(400)] + [(None, 1), (7, None), (999, 1)], "doc_id long, quality int")
    scored = docs.select("*", fit_quality(docs, labels).score(F.col("text")).alias("score")).collect()
    assert len(scored) == len(rows) + 4 and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.doc_id and 400 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == bool(r.doc_id % 3) for r in unseen) >= 0.95 * len(unseen)
    assert {r.score for r in docs.select(fit_quality(docs, labels.limit(0)).score(F.col("text")).alias("score")).collect()} == {0.5}
    assert docs.limit(0).select(fit_quality(docs.limit(0), labels).score(F.col("text"))).count() == 0
