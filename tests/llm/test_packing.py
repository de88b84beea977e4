"""Packing: every token lands in exactly one piece, and all limits hold at once."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wardflow.llm.packing import Limits, pack, pack_documents, pack_examples
from wardflow.llm.tokens import context_totals, length_histogram, vocabulary_path


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 70), max_size=80), st.integers(4, 20))
def test_cut_examples_fill_sequences(sizes, tokens):
    pieces = list(pack(iter([(n, n) for n in sizes]), Limits(tokens, tokens, tokens), cut=True))
    covered = {}
    for number, start, length, _, _ in sorted(pieces):
        assert start == covered.get(number, 0) and length > 0
        covered[number] = start + length
    assert [covered.get(i, 0) for i in range(len(sizes))] == sizes
    filled = {}
    for *_, length, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == tokens or n & (n - 1) == 0 for n in filled.values())
    assert all(n == tokens for n in list(filled.values())[: sum(sizes) // tokens])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=60))
def test_whole_examples_keep_all_limits(sizes):
    needs = [(max(a, b), b) for a, b in sizes]
    pieces = list(pack(iter(needs), Limits(12, 3, 14), cut=False))
    assert sorted((n, length) for n, _, length, _, _ in pieces) == [(i, t) for i, (t, _) in enumerate(needs) if t]
    for sequence in {p[3] for p in pieces}:
        own = [needs[p[0]] for p in pieces if p[3] == sequence]
        assert sum(t for t, _ in own) <= 12 and len(own) <= 3 and sum(x for _, x in own) <= 14


def test_documents_and_token_totals(spark):
    rng = random.Random(3)
    texts = [None, "", "a <|endoftext|> b", "  x\n\n y  ", "é中" * 40] + ["".join(rng.choice("ab c,\n") for _ in range(n)) for n in (3, 900, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "again"), (1, "")], "doc_id long, text string").selectExpr("*", "1 as length")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    pieces = pack_documents(docs.coalesce(1), vocabulary_path(), Limits(64, 64, 64)).collect()
    for number, own in enumerate(ids):
        parts = sorted((p.start, bytes(p.token_ids)) for p in pieces if p.doc_id == number)
        if number != 1:
            assert b"".join(x for _, x in parts) == b"".join(i.to_bytes(4, "little") for i in own)
    assert pack_documents(docs.limit(0), vocabulary_path()).count() == 0
    lengths = [len(i) - 1 for i in ids] + [len(tokenizer.encode("again").ids), 0]
    rows = context_totals(length_histogram(docs, vocabulary_path())).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_total == sum(min(n, r.context_limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.documents_over == sum(n > r.context_limit for n in lengths)
        assert abs(r.quantile - sum(n <= r.context_limit for n in lengths) / len(lengths)) < 1e-9
    assert context_totals(length_histogram(docs.limit(0), vocabulary_path())).count() == 0


def test_examples_without_cuts(spark):
    rows = [(1, 5, 2), (2, 7, None), (3, None, None), (None, 3, 3), (1, 5, 2)]
    frame = spark.createDataFrame(rows, "example_id long, tokens int, loss_tokens int")
    assert sorted((r.example_id or 0) for r in pack_examples(frame, Limits(8, 2, 8)).collect()) == [0, 1, 1, 2]
    with pytest.raises(Exception, match="exceeds the limits"):
        pack_examples(frame, Limits(6, 2, 8)).collect()
