"""SimHash near-duplicates against a comparison of all pairs."""

import numpy as np
import pytest

from wardflow.llm import simhash
from wardflow.llm.components import connected_components


def components(prints):
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_keys_meet_for_every_error_pattern():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a = int(rng.integers(0, 2**63)) * 2 + int(rng.integers(0, 2))
        b = a
        for bit in rng.choice(64, 4, replace=False):
            b ^= 1 << int(bit)
        keys, places = simhash.fuzzy_keys(np.array([a, b], dtype=np.uint64))
        assert set(keys[places == 0]) & set(keys[places == 1])


@pytest.mark.parametrize("group_rows", [4096, 3])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(2)
    prints = [0]
    for _ in range(60):  # chains and stars of close fingerprints, and far ones
        value = prints[int(rng.integers(len(prints)))]
        for bit in rng.choice(64, int(rng.choice([1, 3, 4, 5, 30])), replace=False):
            value ^= 1 << int(bit)
        prints.append(value)
    prints = sorted(set(prints))
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long").coalesce(1))
    got = {r.node: r.component for r in connected_components(links, task_links=group_rows).collect()}
    want = components(prints)
    for i, a in enumerate(signed):
        for j, b in enumerate(signed):
            assert (got.get(a, a) == got.get(b, b)) == (want[i] == want[j])


def test_documents_with_nulls_and_repeats(spark):
    rows = [(3, "A b c d e"), (1, "a B  c\td e"), (2, None), (5, " "), (None, "one two three"), (7, "one two three"),
            (7, "one two three"), (9, "quite other words stand here today"), (None, "nobody else says this at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as version", "2 as fingerprint", "3 as row")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(3, 1), (1, 1), (2, 2), (5, 2), (None, 7), (7, 7), (9, 9), (None, None)}
    kept = simhash.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "nobody else says this at all"), (1, "a B  c\td e"), (2, ""), (7, "one two three"), (9, "quite other words stand here today")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one_per_class(docs.limit(0)).count() == 0
