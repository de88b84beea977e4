"""Removal of repeated passages: long ones leave all but their first place, other text stays."""

import random

from pyspark.sql import functions as F

from wardflow.llm.repeats import chunk_ends, remove_repeats


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_chunks_cover_the_text_and_resist_insertions():
    rng = random.Random(1)
    text = words(rng, 3000)
    ends, counts = chunk_ends(text.encode())
    assert ends[-1] == len(text) and counts.sum() == 3000 and (ends[1:] > ends[:-1]).all()
    chunks = {text[i:j].strip() for i, j in zip([0, *ends[:-1]], ends)}
    moved = text[:8000] + " inserted words " + text[8000:]
    ends, _ = chunk_ends(moved.encode())
    assert len({moved[i:j].strip() for i, j in zip([0, *ends[:-1]], ends)} - chunks) <= 4
    for odd in (b"", b" ", b"\n\n", b"x", b" x", b"x "):
        ends, counts = chunk_ends(odd)
        assert list(ends) == [len(odd)] * bool(odd) and counts.sum() == len(odd.split())


def test_passages_stay_in_their_first_document(spark):
    rng = random.Random(2)
    passages = [words(rng, 55) for _ in range(30)]
    own = [[words(rng, 40), words(rng, 40)] for _ in range(90)]
    rows = [(i, f"{a} {passages[i % 30]}\n{b}") for i, (a, b) in enumerate(own)]
    short = words(rng, 9)
    rows += [(200 + i, f"{words(rng, 30)} {short} {words(rng, 30)}") for i in range(5)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "é中 " * 30_000), (303, "other"), (None, rows[3][1]), (400, rows[92][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("x").alias("digest"), F.lit(1).alias("row"))
    found = remove_repeats(docs).select("row.*", F.col("text").alias("new"), "removed_passages").collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None or r.doc_id == 400:
            assert not r.new.strip()
        elif 30 <= r.doc_id < 90:
            a, b = own[r.doc_id]
            assert r.removed_passages and a in r.new and b in r.new and len(r.new.split()) < 80 + 26
        else:
            assert r.new == r.text and not r.removed_passages
    assert remove_repeats(docs.limit(0)).count() == 0


def test_passages_repeated_inside_a_document_stay_once(spark):
    rng = random.Random(3)
    passage, *own = [words(rng, n) for n in (60, 40, 40, 40)]
    rows = [(1, f"{own[0]} {passage} {own[1]} {passage} {own[2]} {passage}"), (2, words(rng, 200)), (2, words(rng, 50) + " " + passage)]
    found = {(r.row.doc_id, r.row.text): r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    once = found[rows[0]]
    assert once.text.startswith(f"{own[0]} {passage} {own[1]}") and own[2] in once.text
    assert len(once.removed_passages) == 2 and len(once.text.split()) < 180 + 2 * 26
    assert found[rows[1]].text == rows[1][1] and len(found[rows[2]].text.split()) < 50 + 26


def test_common_phrases_of_several_documents_are_no_passage(spark):
    rng = random.Random(4)
    starts = [words(rng, 7) for _ in range(40)]

    def phrases(last):
        return [f"{s} {last}" for s in starts]

    def cut_after_each(last):
        text = " ".join(phrases(last))
        return {len(" ".join(phrases(last)[: i + 1])) for i in range(40)} <= set(chunk_ends(text.encode())[0].tolist())

    last = next(w for w in ("".join(rng.choice("abcdefghijklmnop") for _ in range(20)) for _ in range(20_000)) if cut_after_each(w))
    common, own = phrases(last)[:10], phrases(last)[10:]
    rows = [(i, " ".join([own[3 * i], own[3 * i + 1], common[i], own[3 * i + 2]])) for i in range(10)]
    rows += [(10, " ".join(common)), (11, "é中 " * 30_000), (12, "é中 " * 30_000)]
    found = {r.row.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].text == text and not found[i].removed_passages for i, text in rows[:12])
    assert not found[12].text.strip()
