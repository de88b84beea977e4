"""Quality rules from tokeniser fertility: how public vocabularies cut the words of a text.

Text in a living language yields nearly as many characters per token as other texts of its language, and
tokens spread over the vocabulary alike. Garbled, listed or padded text does not. Each vocabulary measures
characters per token, the share of tokens that fall back to bytes, and the entropy of the tokens. A text is
rejected where a measure leaves the band of its language and length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: The vocabularies in their folder, each a SentencePiece model with byte fallback or a file of byte-level ranks.
VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
#: Half the width of a band in standard deviations, estimated from the quartiles.
WIDTH = 3.5
#: Least standard deviation of each measure: relative for characters per token and entropy, absolute for the share of bytes.
LEAST_SPREAD = (0.015, 0.01, 0.015)
#: Texts are measured in slices of about this many bytes.
_SLICE = 1 << 21
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE = b" \t\n\r\x0b\x0c"


class Vocabulary:
    """Token ids of single words, and which tokens are bytes rather than characters."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = model.encode
            self.is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
        else:
            from wardflow.llm.tokens import encoder
            words = encoder(path)
            self.encode = lambda texts: [words.encode_ordinary(f" {t}") for t in texts]
            self.is_byte = np.array([b"\xef\xbf\xbd" in words.decode([i]).encode() for i in range(words.max_token_value)])

    def measures(self, distinct: list[str], codes: np.ndarray, owner: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Characters per token, share of byte tokens and entropy of each text.

        ``codes`` are the words of all texts, as places in ``distinct``; ``owner`` is each word's text,
        ascending, and ``chars`` the characters in the words of each text.
        """
        encoded = self.encode(distinct)
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        tokens = np.fromiter((t for word in encoded for t in word), np.int64, length.sum())
        start = np.cumsum(length) - length
        n = length[codes]
        place = np.repeat(start[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        used, times = np.unique(np.repeat(owner, n) * len(self.is_byte) + tokens[place], return_counts=True)
        text, token = np.divmod(used, len(self.is_byte))
        total = np.maximum(np.bincount(text, times, len(chars)), 1)
        share = times / total[text]
        return np.stack([
            chars / total,
            np.bincount(text, times * self.is_byte[token], len(chars)) / total,
            np.bincount(text, -share * np.log2(share), len(chars)),
        ], axis=1)


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three which the text has at least twice."""
    if len(codes) < 4:
        return 0
    _, own = np.unique(codes, return_inverse=True)
    _, pair = np.unique(own[:-1] * len(codes) + own[1:], return_inverse=True)
    _, window, times = np.unique(pair[:-1] * len(codes) + own[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    hit = np.zeros(len(codes), dtype=bool)
    for step in range(3):
        hit[step: len(codes) - 2 + step] |= again
    return int(hit.sum())


def _counts(data: bytes, codes: np.ndarray) -> list[int]:
    letters = np.frombuffer(data.translate(None, _SPACE), dtype=np.uint8)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        len(codes), int(((letters & 0xC0) != 0x80).sum()), len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)), _repeated_words(codes),
    ]


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(part[-1])
        if size >= _SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def measure(texts: pa.Array, paths: list[str]) -> pa.Array:
    """Counts of every text and, for each vocabulary, its three measures one after the other."""
    counts, fertility = [np.empty((0, len(_COUNTS)), np.int64)], [np.empty((0, 3 * len(paths)))]
    for part in _slices(texts):
        words = [data.split() for data in part]
        n = np.array([len(w) for w in words])
        codes, distinct = pd.factorize(np.array([w for own in words for w in own] + [b""], dtype=object)[:-1])
        bounds = np.cumsum(n)
        counts.append(np.array([_counts(d, codes[end - k: end]) for d, end, k in zip(part, bounds, n)]))
        distinct = [w.decode() for w in distinct]
        owner = np.repeat(np.arange(len(part)), n)
        fertility.append(np.hstack([vocabulary(p).measures(distinct, codes, owner, counts[-1][:, 1]) for p in paths]))
    columns = [pa.array(c) for c in np.concatenate(counts).T]
    values = np.concatenate(fertility)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * 3 * len(paths), pa.int32()), pa.array(values.ravel()))
    return pa.StructArray.from_arrays([*columns, lists], [*_COUNTS, "fertility"])


def fails_base_rules() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _band(i: int, width: float) -> Column:
    """Bounds of measure ``i`` in a group: the median and a robust width around it."""
    low, middle, high = (F.percentile_approx(F.col("fertility")[i], q) for q in (0.25, 0.5, 0.75))
    least = F.lit(LEAST_SPREAD[i % 3]) * (F.lit(1.0) if i % 3 == 1 else middle)
    reach = width * F.greatest((high - low) / 1.349, least)
    return F.struct((middle - reach).alias("low"), (middle + reach).alias("high"))


def judge_fertility(docs: DataFrame, folder: str | None = None, width: float = WIDTH) -> DataFrame:
    """Counts of every document and whether the rules keep it.

    ``docs`` has ``doc_id, text, lang``; ``lang`` may name a language or a script, null being one of its own.
    ``folder`` holds the vocabularies (default: TOKENIZER_DIR). Bands come from all documents that pass the
    base rules, by language and doubling of the number of words; equal measures count once, so that many
    copies don't set a band. Returns one row per document: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, fertility`` (characters per token, share of bytes and entropy for each
    vocabulary), ``base_failed, kept``. A null text has no words and fails; rows that repeat an id are judged
    each on its own.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in VOCABULARIES]
    kind = "struct<" + ",".join(f"{c}:bigint" for c in _COUNTS) + ",fertility:array<double>>"
    measured = docs.select("doc_id", "lang", F.arrow_udf(lambda texts: measure(texts, paths), kind)("text").alias("m"))
    rows = stored(measured.select("doc_id", "lang", "m.*"), "fertility").withColumn("base_failed", fails_base_rules())
    rows = rows.withColumn("length_class", F.when(~F.col("base_failed"), F.floor(F.log2("n_words"))))
    group = ["lang", "length_class"]
    bands = rows.where(~F.col("base_failed")).select(*group, "fertility").distinct().groupBy(*group).agg(
        F.array(*(_band(i, width) for i in range(3 * len(paths)))).alias("bands"))
    own = rows["lang"].eqNullSafe(bands["lang"]) & (rows["length_class"] == bands["length_class"])
    fits = F.forall(F.zip_with("fertility", "bands", lambda x, b: (x >= b["low"]) & (x <= b["high"])), lambda ok: ok)
    return rows.join(bands, own, "left").select(
        "doc_id", *_COUNTS, "fertility", "base_failed", F.coalesce(~F.col("base_failed") & fits, F.lit(False)).alias("kept"))
