"""Shards by size against a search over all group sizes."""

import random
from collections import Counter, defaultdict

import pytest

from wardflow.llm import sharding


def needed(sizes, capacity):
    shards, left = 1, capacity
    for size in sizes:
        if size > left:
            shards, left = shards + 1, capacity
        left -= size
    return shards


@pytest.mark.parametrize("seed, shards", [(1, 5), (2, 24), (3, 7)])
def test_capacity_is_minimal(spark, seed, shards):
    rng = random.Random(seed)
    digests = sorted({rng.randrange(2**60) if i % 3 else rng.randrange(2**20) for i in range(900)})
    sizes = [rng.choice([1, 9, 10, 250]) for _ in digests]
    starts = sharding.shard_starts(spark.createDataFrame(list(zip(digests, sizes)), "digest long, size long"), shards)
    largest = Counter()
    for digest, size in zip(digests, sizes):
        largest[sum(digest >= s for s in starts)] += size
    capacity = max(sizes)
    while needed(sizes, capacity) > shards:
        capacity += 1
    assert max(largest.values()) == capacity and len(largest) <= shards


def test_borders_need_few_jobs_however_many_partitions(spark):
    groups = spark.range(20_000).selectExpr("shiftrightunsigned(xxhash64(id), 4) as digest", "id % 50 + 9 as size")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    spark.sparkContext.setJobGroup("borders", "borders of shards")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert len(sharding.shard_starts(groups, 24)) == 23
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("borders")) <= 12
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)


def test_odd_rows_copies_and_slots(spark):
    rng = random.Random(4)
    rows = [(i, "w" * rng.randint(0, 50)) for i in range(600)] + [(None, "copy" * 20)] * 300 + [(7, None), (7, None), (8, "é" * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as size", "2 as shard").repartition(5)
    got = sharding.assign_shards(docs, 6).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").encode()) + 8) for i, t in rows)
    slots, places = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    small = Counter()
    for r in got:
        if r.size < 80:
            small[r.shard] += r.size
    assert max(small.values()) < 1.5 * min(small.values())
    assert sharding.assign_shards(docs.limit(0), 6).count() == 0
    assert [(r.shard, r.slot) for r in sharding.assign_shards(docs.limit(1), 6).collect()] == [(0, 0)]
