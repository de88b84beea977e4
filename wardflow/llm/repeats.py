"""Removal of passages that repeat across documents or inside one, found by content-defined chunks.

A rolling gear hash over the bytes of a text marks chunk borders: a text is cut after the words
whose hash is the smallest among their neighbours. Borders depend only on nearby text, so a passage
is cut alike wherever it stands, and an insertion shifts no chunk but those it touches. Pairs of
neighbouring chunks are matched by digest; a run of pairs that also stand earlier, in the same
document or another, is a repeated passage. Single chunks are not enough: common phrases of several
documents could line up to a passage that stands nowhere else.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import keyed_rows, same_row, stored, text_version

#: Runs of repeated chunks with fewer words stay. A run lacks about twelve words of its passage, since the
#: chunks at either end differ; this value finds 99 of 100 passages of 51 words and nearly all longer ones.
LEAST_WORDS = 24
#: A border has the smallest hash among this many words on either side.
REACH = 3
_WINDOW_DOUBLINGS = 4  # the rolling hash covers 2 ** 4 bytes
_PAIRING = np.uint64(0x9E3779B97F4A7C15)  # makes the digest of a pair depend on its order
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


@cache
def _gear() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)


def chunk_ends(data: bytes, reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks of ``data`` in bytes, and the number of words in each chunk."""
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _SPACES[codes]
    last = np.flatnonzero(~space & np.append(space[1:], True))  # last byte of each word
    if not len(last):
        return np.array([len(data)] * bool(data), dtype=np.int64), np.array([0] * bool(data), dtype=np.int64)
    rolling = _gear()[codes]
    for step in (1 << k for k in range(_WINDOW_DOUBLINGS)):
        if step < len(rolling):
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint64(step))
    hashes = rolling[last]
    border = np.ones(len(last), dtype=bool)
    for step in range(1, reach + 1):
        border[:-step] &= hashes[:-step] < hashes[step:]
        border[step:] &= hashes[step:] <= hashes[:-step]
    border[-1] = True
    words = np.flatnonzero(border)
    ends = last[words] + 1
    ends[-1] = len(data)
    return ends, np.diff(words, prepend=-1)


def _pair_lists(texts: pa.Array, least_words: int) -> pa.Array:
    """Pairs of neighbouring chunks of each text, and by itself each chunk with at least ``least_words`` words.

    ``digest`` is that of the chunks' bytes, ``start`` and ``end`` are in UTF-8 bytes, ``words`` and ``more``
    count the words of the first and the second chunk.
    """
    offsets, digests, parts = [0], [np.empty(0, np.uint64)], [np.empty((4, 0), np.int32)]
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "replace")
        ends, words = chunk_ends(data)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        one = np.array([xxhash.xxh3_64_intdigest(data[i:j].strip()) for i, j in zip(starts.tolist(), ends.tolist())], dtype=np.uint64)
        long_ = words >= least_words
        digests += [one[:-1] * _PAIRING + one[1:], one[long_]]
        parts.append(np.stack([starts[:-1], ends[1:], words[:-1], words[1:]]).astype(np.int32))
        parts.append(np.stack([starts[long_], ends[long_], words[long_], np.zeros_like(words[long_])]).astype(np.int32))
        offsets.append(offsets[-1] + len(digests[-2]) + len(digests[-1]))
    values = [pa.array(np.concatenate(digests).view(np.int64)), *(pa.array(x, pa.int32()) for x in np.concatenate(parts, axis=1))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["digest", "start", "end", "words", "more"]))


def _passages(found: pa.Array, least_words: int) -> pa.Array:
    """Runs of pairs that share a chunk, with at least ``least_words`` words."""
    out = []
    for pairs in found.to_pylist():
        runs: list[dict] = []
        for p in pairs:
            if runs and p["start"] < runs[-1]["end"]:
                runs[-1] = {"start": runs[-1]["start"], "end": max(p["end"], runs[-1]["end"]), "words": runs[-1]["words"] + p["more"]}
            else:
                runs.append({"start": p["start"], "end": p["end"], "words": p["words"] + p["more"]})
        out.append([{"start": r["start"], "end": r["end"]} for r in runs if r["words"] >= least_words])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that also stand earlier: in a document with a smaller id, or further up in the same one.

    ``docs`` has ``doc_id, text``. Returns one row per document that has any: ``doc_id, version,
    passages`` (array of ``start, end`` in UTF-8 bytes). A run of repeated pairs counts from
    ``least_words`` words. The first copy of every chunk stays. Rows without an id come last; rows that
    share an id but not a text are ordered by ``version``, and rows that share both count as one.
    One to three words over and over have no border between them and count as one chunk.
    """
    pairs = F.arrow_udf(lambda texts: _pair_lists(texts, least_words), "array<struct<digest:long,start:int,end:int,words:int,more:int>>")
    rows = docs.select("doc_id", text_version(F.col("text")).alias("version"), F.explode(pairs("text")).alias("pair"))
    rows = rows.select("doc_id", "version", "pair.*")
    place = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("owner"), "version", "start")
    first = rows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first < final")
    again = rows.join(first.select("digest", "first"), "digest").where(place > F.col("first"))
    runs = again.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end", "words", "more"))).alias("pairs"))
    joined = F.arrow_udf(lambda found: _passages(found, least_words), "array<struct<start:int,end:int>>")
    return runs.select("doc_id", "version", joined("pairs").alias("passages"))


def without(text: str | None, passages: list | None) -> str | None:
    """``text`` without the given passages; what stood around one is joined by its own white space."""
    if text is None or passages is None:
        return text
    data, at, kept = text.encode("utf-8", "replace"), 0, []
    for p in passages:
        kept.append(data[at: p["start"]])
        at = p["end"]
    return b"".join([*kept, data[at:]]).decode("utf-8")


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each row of ``docs`` with every repeated passage left only where it stands first.

    Returns ``row`` (the columns of ``docs`` as they were), the new ``text``, and the
    ``removed_passages`` (array of ``start, end`` in UTF-8 bytes of the old text; empty where nothing
    changed). A null text stays null. Rows that repeat an id and its text change alike.
    """
    # Stored, the passages are done before texts are cut, so a task never needs Python workers for both.
    rows, found = keyed_rows(docs), stored(repeated_passages(docs, least_words), "passages")
    # Called non-deterministic, since a filter on the new text would otherwise cut every text a second time.
    cut = F.pandas_udf(lambda text, passages: pd.Series([without(t, p) for t, p in zip(text, passages)]), "string").asNondeterministic()
    joined = rows.join(found, same_row(rows, found), "left").select("row", "passages")
    changed = F.size("passages") > 0
    text = F.when(changed, cut(F.when(changed, F.col("row.text")), "passages")).otherwise(F.col("row.text"))
    return joined.select("row", text.alias("text"), F.when(changed, F.col("passages")).otherwise(F.array()).alias("removed_passages"))
