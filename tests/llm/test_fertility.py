"""Fertility rules: counts against plain Python, measures against whole-text encodings, bands on made-up prose."""

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import sentencepiece

from wardflow.llm.fertility import VOCABULARIES, judge_fertility, measure

SYLLABLES = "the an re in on er ti ing ed ha to of and st en".split()


def prose(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_counts_and_measures_equal_plain_ones():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b a b a b", "x x x x", "no break 　 wide\x1cfs \x85", "né 中文 😀 <#>|\n\nnow\nnow \nnow",
             *(prose(rng, n) + "\n" + prose(rng, 3) * 2 for n in (1, 3, 40, 900)), "lone " * 5000]
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, v) for v in VOCABULARIES]
    found = measure(pa.array(texts, pa.string()), paths).to_pylist()
    model = sentencepiece.SentencePieceProcessor(model_file=paths[0])
    for text, row in zip(texts, found, strict=True):
        assert tuple(list(row.values())[:5]) == plain_counts(text)
        tokens = Counter(t for w in (text or "").encode().split() for t in model.encode(w.decode()))
        n = sum(tokens.values())
        want = [0, 0, 0] if not n else [
            row["word_chars"] / n, sum(k for t, k in tokens.items() if model.is_byte(t)) / n, -sum(k / n * math.log2(k / n) for k in tokens.values())]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(row["fertility"][:3], want, strict=True))


def test_rejects_what_leaves_the_bands(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 200), "x") for i in range(150)]
    rows += [(1000 + i, " ".join(f"{rng.getrandbits(40):x}" for _ in range(200)), "x") for i in range(8)]  # made-up junk
    rows += [(2000, None, "x"), (2001, prose(rng, 49), "x"), (2002, "one two three " * 60, None), (None, prose(rng, 200), None), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as kept", "2 as n_words")
    found = judge_fertility(docs).collect()
    assert len(found) == len(rows)
    kept = [r.doc_id for r in found if r.kept]
    assert len([d for d in kept if d is not None and d < 150]) >= 148 and not [d for d in kept if d is not None and d >= 1000]
    assert None in kept and {r.doc_id for r in found if r.base_failed} == {2000, 2001, 2002}
    assert judge_fertility(docs.limit(0)).count() == 0
