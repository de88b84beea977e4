"""Sharding by size: contiguous shards whose largest is as small as possible.

Equal texts form a group that stays whole. In the order of their digests, the groups are cut into
contiguous shards; the smallest feasible capacity is found by binary search, and a greedy pass
checks each capacity. The driver works on sums over ranges of digests, never on all groups: only
ranges in which a border may fall are split further, until every border is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Digests run from 0 to below 2 ** DIGEST_BITS.
DIGEST_BITS = 60
#: The first pass sums 2 ** FIRST_BITS ranges; each later one splits a range into 2 ** NEXT_BITS. Only a few
#: ranges for each border are split, so the driver never gets more than some ten thousand sums for each shard.
FIRST_BITS, NEXT_BITS = 12, 12


def greedy_borders(sums: list[int], divisible: list[bool], capacity: int, most: int) -> list[int]:
    """Where shards end, as running sizes, if each takes all that fits; at most ``most`` borders.

    ``sums`` are the running sizes before each range and after the last. A border falls between ranges, or
    anywhere inside a divisible one. A range above the capacity that can't be cut stops the pass.
    """
    borders, at = [], 0
    while sums[-1] - at > capacity and len(borders) < most:
        end = at + capacity
        place = bisect_right(sums, end) - 1
        at = end if divisible[place] else sums[place]
        borders.append(at)
    return borders


def smallest_capacity(sums: list[int], divisible: list[bool], shards: int, least: int) -> int:
    """The least capacity, from ``least``, at which the greedy pass needs at most ``shards`` shards."""
    low, high = max(least, -(-sums[-1] // shards)), sums[-1]
    while low < high:
        middle = (low + high) // 2
        borders = greedy_borders(sums, divisible, middle, shards)
        if len(borders) < shards and (not borders or sums[-1] - borders[-1] <= middle):
            high = middle
        else:
            low = middle + 1
    return low


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The first digest of every shard but the first, at most ``shards - 1`` of them.

    ``groups`` has ``digest`` and ``size``, one row per group. A capacity at which ranges stay whole is
    enough; one at which they can be cut anywhere is the least thinkable. Every border lies between
    those that these two lead to, so only ranges of several groups there are split in the next pass.
    """
    ranges: dict[int, tuple[int, int]] = {}  # first digest: size, groups
    width, split, least = DIGEST_BITS - FIRST_BITS, None, 0
    while True:
        inside = groups if split is None else groups.where(F.shiftright("digest", width + NEXT_BITS).isin(split))
        first = F.shiftleft(F.shiftright("digest", width), width).alias("first")
        for r in inside.groupBy(first).agg(F.sum("size"), F.count("*"), F.max("size")).collect():
            ranges[r[0]] = (r[1], r[2])
            least = max(least, r[3])
        order = sorted(ranges)
        sums = [0, *accumulate(ranges[first][0] for first in order)]
        whole, several = [False] * len(sums), [ranges[first][1] > 1 for first in order] + [False]
        enough = smallest_capacity(sums, whole, shards, least)
        low = greedy_borders(sums, whole, smallest_capacity(sums, several, shards, least), shards - 1)
        high = greedy_borders(sums, several, enough, shards - 1)
        low += [low[-1] if low else 0] * (len(high) - len(low))
        high += [sums[-1]] * (len(low) - len(high))
        open_ranges = set()
        for a, b in zip(low, high):
            places = range(bisect_right(sums, a) - 1, min(bisect_right(sums, b), len(order)))
            open_ranges |= {order[i] for i in places if several[i]}
        if not open_ranges:
            return [order[sums.index(at)] for at in greedy_borders(sums, whole, enough, shards - 1)]
        for first in open_ranges:
            del ranges[first]
        split, width = [first >> width for first in open_ranges], width - NEXT_BITS


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Puts every row of ``docs`` (``doc_id, text``) into a shard, so that the shards' sizes are nearly equal.

    A row's ``size`` is its text's UTF-8 bytes plus 8; null counts as an empty text. Rows with equal texts
    share a shard. A group larger than an even share of the rest has a shard of its own; the other
    groups are cut into contiguous shards of the smallest feasible capacity. Returns one row per row:
    ``doc_id, size, text_crc32, shard`` (from 0) and ``slot``, a gapless number from 0 within the shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - DIGEST_BITS).alias("digest"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
    ), "sizes")
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("size")), "groups")
    rest, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    for group in groups.orderBy(F.desc("size"), "digest").limit(shards - 1).collect():
        if group["size"] * (shards - len(alone)) <= rest:
            break
        alone.append(group["digest"])
        rest -= group["size"]
    starts = shard_starts(groups.where(~F.col("digest").isin(alone)), shards - len(alone))
    shard = F.lit(len(alone)) + sum((F.col("digest") >= start).cast("int") for start in starts)
    for number, digest in enumerate(alone):
        shard = F.when(F.col("digest") == digest, number).otherwise(shard)
    placed = rows.withColumn("shard", shard)
    # Rows are numbered within what one task had written, then moved behind the earlier tasks' rows.
    before = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return placed.withColumn("own", own).join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own")).alias("slot"))
