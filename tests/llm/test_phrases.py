"""Benchmark phrases found through the index against a scan of every document."""

import random

import pytest

from wardflow.llm import phrases


def scan(text, items, length):
    words, hit, found = phrases.phrase_words(text), set(), set()
    for item_id, item in items:
        own = phrases.phrase_words(item)
        for at in range(max(1, len(own) - length + 1)) if own else ():
            phrase = own[at: at + length]
            for i in range(len(words) - len(phrase) + 1):
                if words[i: i + len(phrase)] == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("segment_words, block_words", [(500_000, 200_000), (60, 12)])
def test_matches_equal_a_scan(spark, monkeypatch, segment_words, block_words):
    monkeypatch.setattr(phrases, "SEGMENT_WORDS", segment_words)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["a", "B", "c", "über", "d9", "e-f", "中"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 3, 5, 9]))) for i in range(12)] + [(None, "a b"), (20, None), (21, " .. "), (1, "c c c")]
    docs = [(i, text(rng.choice([0, 1, 4, 30, 80]))) for i in range(40)] + [(None, "A, b!"), (5, None), (5, "a b"), (5, "a b")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as version", "2 as segment")
    got = phrases.contamination(docs_df.repartition(3), spark.createDataFrame(items, "item_id long, text string"), length=4).collect()
    want = [(i, *scan(t, items, 4)) for i, t in docs]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in got), key=key) == sorted(want, key=key)
    clean = phrases.clean_documents(docs_df, spark.createDataFrame(items, "item_id long, text string"), length=4)
    assert clean.columns == docs_df.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in clean.collect()) == sorted((i or -1, t or "") for i, t in docs if not scan(t, items, 4)[1])


def test_proximity_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the quick very brown fox"), (2, "fox brown quick the")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "quick brown fox")], "item_id long, text string")
    index = phrases.build_index(docs)
    assert phrases.search_index(index, items, length=3).count() == 0
    assert [r.doc_id for r in phrases.search_index(index, items, length=3, slack=1).collect()] == [1]
    assert phrases.contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in phrases.contamination(docs, items.limit(0)).collect()] == [0, 0]
