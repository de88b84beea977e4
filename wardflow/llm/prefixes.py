"""Prefix trie of conversations, built from vertical bitmaps.

Conversations are dealt into shards of neighbouring ids. A shard indexes every (position, turn) to the
bitset of its conversations with that turn there. Depth first, the bitset of a node is intersected with
postings of the next position, which yields its children; popcounts and end lists follow from the bitsets.
Shards meet by a digest of the prefix. A node belongs to its smallest conversation, so it is told by that id
and its depth, and what a subtree holds is the sum over the nodes that each shard owns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: A shard also ends after this many turns.
SHARD_TURNS = 65_536
_NODES = ("shard long, place int, parent int, prefix binary, depth int, words long, convs long, smallest long, "
          "ended long, ends string")
_PARTS = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_ENDS = "conv_id long, depth int, ends_sha256 string"


def ordered_turns(rows: DataFrame) -> DataFrame:
    """Each conversation with its turns in order: ``conv_id, turns`` (array of ``digest, words``).

    ``rows`` has ``conv_id, turn, role, text``. A null role or text counts as empty. A null turn number comes
    first; turns with one number are ordered by role and text, and repeated rows are turns of their own.
    The digest tells turns apart by role and text; ``words`` counts those of the text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turns = rows.select("conv_id", place.alias("place"), digest.alias("digest"), words.alias("words"))
    listed = F.array_sort(F.collect_list(F.struct("place", "digest", "words")))
    return turns.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


def _ones(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], turns: list[list]) -> list[tuple]:
    """Nodes of the trie over some conversations, in depth-first order; columns as in ``_NODES``.

    ``ids`` ascend, and ``turns`` holds (digest, words) of every turn of each conversation.
    """
    postings: dict[tuple, int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for at, own in enumerate(turns):
        ended[len(own)] |= 1 << at
        for depth, (digest, _) in enumerate(own):
            postings[depth, digest] |= 1 << at
    nodes, open_ = [], [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while open_:
        members, depth, parent, prefix, words = open_.pop()
        ends = members & ended.get(depth, 0)
        first = (members & -members).bit_length() - 1
        nodes.append((ids[0], len(nodes), parent, prefix, depth, words, members.bit_count(), ids[first],
                      ends.bit_count(), ",".join(str(ids[i]) for i in _ones(ends)) if ends else None))
        place, rest = len(nodes) - 1, members ^ ends
        while rest:
            digest, words = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, digest]
            open_.append((child, depth + 1, place, xxhash.xxh3_128_digest(prefix + digest), words))
            rest ^= child
    return nodes


def _tries(shard_size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    names = [column.split()[0] for column in _NODES.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, turns, size = [], [], 0
        for batch in batches:
            for conv_id, own in zip(batch["conv_id"], batch["turns"]):
                ids.append(int(conv_id))
                turns.append([(bytes(t["digest"]), t["words"]) for t in own])
                size += len(own)
                if len(ids) >= shard_size or size >= SHARD_TURNS:
                    yield pd.DataFrame(shard_nodes(ids, turns), columns=names)
                    ids, turns, size = [], [], 0
        if ids:
            yield pd.DataFrame(shard_nodes(ids, turns), columns=names)
    return run


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to each of its nodes; a node counts where its smallest conversation is."""
    nodes = nodes.sort_values("place")
    parent, owner = nodes["parent"].tolist(), nodes["conv_id"].tolist()
    owned = nodes["smallest"] == nodes["conv_id"]
    leaves = (owned & (nodes["all_ended"] == nodes["n_convs"])).astype(int).tolist()
    saved = (owned * (nodes["n_convs"] - 1) * nodes["words"]).tolist()
    children, own = [0] * len(nodes), owned.astype(int).tolist()
    for place in range(len(nodes) - 1, 0, -1):  # children come after their parent
        above = parent[place]
        leaves[above] += leaves[place]
        saved[above] += saved[place]
        children[above] += own[place]
    return pd.DataFrame({
        "conv_id": owner, "depth": nodes["depth"].tolist(), "n_convs": nodes["n_convs"].tolist(),
        "parent_conv_id": pd.array([None if p < 0 else owner[p] for p in parent], dtype="Int64"),
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the end lists of each node; rows come sorted by node and shard."""
    node, digest, done = None, None, []
    for batch in batches:
        for conv_id, depth, ends in zip(batch["conv_id"], batch["depth"], batch["ends"]):
            if (conv_id, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        done = []
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def prefix_trie(conversations: DataFrame, shard_size: int = 4096) -> DataFrame:
    """Every distinct beginning of the conversations, with what it would save to compute it once.

    ``conversations`` has ``conv_id`` (no value twice, never null) and ``turns`` as ``ordered_turns`` gives them,
    null or empty for a conversation without turns; ``shard_size`` of them share bitsets. Returns one row per node, from the root without turns on:
    ``conv_id`` (the smallest that begins so), ``depth`` (turns), ``parent_conv_id`` (null at the root),
    ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included), ``saved_tokens`` (over its subtree: conversations but one, times the words of
    the last turn) and ``ends_sha256`` (of the ids that end there, ascending, joined by commas). Without
    conversations there is no node.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    listed = stored(conversations.select("conv_id", turns.alias("turns")), "turns")
    shards = listed.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    nodes = stored(shards.mapInPandas(_tries(shard_size), _NODES), "tries")

    alike = Window.partitionBy("depth", "prefix")
    owned = nodes.select(
        "shard", "place", "parent", "depth", "words", "smallest", F.min("smallest").over(alike).alias("conv_id"),
        F.sum("convs").over(alike).alias("n_convs"), F.sum("ended").over(alike).alias("all_ended"))
    owned = stored(owned, "owners")
    sums = owned.groupBy("shard").applyInPandas(_subtree_sums, _PARTS).groupBy("conv_id", "depth").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))

    # End lists are long and few nodes have one, so they stay out of the window and join afterwards.
    ends = nodes.where("ends is not null").select("shard", "place", "ends")
    ends = ends.join(owned.select("shard", "place", "conv_id", "depth"), ["shard", "place"])
    ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    digests = ends.select("conv_id", "depth", "ends").mapInPandas(_digests, _ENDS)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return sums.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
