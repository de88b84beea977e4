"""The prefix trie against a brute-force one over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from wardflow.llm.prefixes import ordered_turns, prefix_trie

ROW = "conv_id long, turn int, role string, text string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = defaultdict(list)
    for c, own in sorted(whole.items()):
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = [n for n in below if all(len(whole[c]) == len(n) for c in members[n])]
        ends = ",".join(str(c) for c in own if len(whole[c]) == len(node))
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                 len(leaf), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [3, 4096])
def test_nodes_equal_brute_force(spark, shard):
    rng = random.Random(shard)
    texts = ["hello", "hello there you", "  ", None, "中 b"]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts[:1 + t % 5])) for c in range(80) for t in range(rng.randint(1, 6))]
    rows += [(-7, None, "user", "hello"), (-7, 0, "a", "b c"), (-7, 0, "a", "b"), (-7, 0, "a", "b"), (500, 1, "ab", "c"), (501, 1, "a", "bc")]
    rows += [(600 + i, t, "user", f"turn {t}") for i in range(20) for t in range(30)]
    frame = spark.createDataFrame(rows, ROW).selectExpr("*", "1 as depth").repartition(5)
    found = {tuple(r) for r in prefix_trie(ordered_turns(frame), shard).collect()}
    assert found == plain_trie(rows)


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], ROW)
    assert prefix_trie(ordered_turns(empty)).count() == 0
    none = spark.createDataFrame([(5, None), (4, [])], "conv_id long, turns array<struct<digest:binary,words:int>>")
    root, = prefix_trie(none).collect()
    assert tuple(root) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())
