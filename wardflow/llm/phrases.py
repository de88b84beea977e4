"""Benchmark decontamination with a distributed positional inverted index.

The documents are indexed in segments. A segment is one row that holds, for some documents, the
sorted terms, the places of each term (its posting list) and where each document begins. Benchmark
texts are cut into phrases of consecutive words. A phrase is looked up by intersecting the lists of
its terms, each shifted by the term's offset in the phrase, from the rarest term of the segment to
the most frequent. With a slack of zero the matches are exact phrases; with a larger one every term
may stand that many words from its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardflow.llm.common import ASCII_LOWER, keyed_rows, same_row, stored, text_version

#: Words of one segment; a longer document has a segment of its own.
SEGMENT_WORDS = 200_000
#: Benchmark words that are broadcast at once; a larger benchmark is searched in several passes.
BLOCK_WORDS = 200_000
#: Other bytes than digits, letters and those of non-ASCII characters part words.
_WORD_BYTES = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in ASCII_LOWER)

_SEGMENT = "segment long, doc_ids array<long>, versions array<int>, begins array<int>, terms binary, lists binary, places binary"
_FOUND = "segment long, doc int, doc_id long, version int, item_id long, spans array<struct<start:int,end:int>>"
_MATCH = pa.schema([
    ("segment", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("version", pa.int32()), ("item_id", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def phrase_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _terms(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word."""
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    return np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], dtype=np.uint64).view(np.int64)[codes]


def _segment(number: int, rows: list[tuple], words: list[bytes]) -> pa.RecordBatch:
    ids, versions, lengths = zip(*rows)
    terms = _terms(words)
    places = np.argsort(terms, kind="stable").astype(np.int32)
    distinct, lists = np.unique(terms[places], return_index=True)
    columns = [pa.array(ids, pa.int64()), pa.array(versions, pa.int32()), pa.array(np.cumsum([0, *lengths]), pa.int32())]
    packed = [pa.array([x.tobytes()], pa.binary()) for x in (distinct, np.append(lists, len(words)).astype(np.int32), places)]
    names = ["segment", "doc_ids", "versions", "begins", "terms", "lists", "places"]
    lines = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lines, *packed], names)


def build_index(docs: DataFrame) -> DataFrame:
    """Positional inverted index of ``docs`` (``doc_id, text``), stored in the shared folder.

    Every row is indexed, also one with a null id, a null text (it has no words) or a repeat.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, words, number = [], [], TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, version, text in zip(*batch.columns):
                own = phrase_words(text.as_py())
                if words and len(words) + len(own) > SEGMENT_WORDS:
                    yield _segment(number, rows, words)
                    rows, words, number = [], [], number + 1
                rows.append((doc_id.as_py(), version.as_py(), len(own)))
                words += own
        if rows:
            yield _segment(number, rows, words)

    source = docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")), "text")
    return stored(source.mapInArrow(build, _SEGMENT), "index")


def _phrases(items: list[Row], length: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Item ids; then item number, terms (padded with 0) and number of words of each phrase."""
    owners, phrases = [], []
    for number, item in enumerate(items):
        terms = _terms(phrase_words(item["text"]))
        for at in range(max(1, len(terms) - length + 1)) if len(terms) else ():
            owners.append(number)
            phrases.append(terms[at: at + length])
    table = np.zeros((len(phrases), length), dtype=np.int64)
    for line, terms in zip(table, phrases):
        line[: len(terms)] = terms
    return [i["item_id"] for i in items], np.array(owners, dtype=np.int64), table, np.array([len(p) for p in phrases], dtype=np.int64)


def find_phrases(terms: np.ndarray, lists: np.ndarray, places: np.ndarray, table: np.ndarray, sizes: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first place of each match in one segment."""
    number = np.searchsorted(terms, table)
    known = (number < len(terms)) & (terms[np.minimum(number, len(terms) - 1)] == table)
    used = np.arange(table.shape[1]) < sizes[:, None]
    live = np.flatnonzero((known | ~used).all(axis=1))
    number, used, offsets = number[live], used[live], np.arange(table.shape[1])
    sizes_of_lists = np.diff(lists).astype(np.int64)
    many = np.where(used, sizes_of_lists[np.where(used, number, 0)], np.iinfo(np.int64).max)
    order = np.argsort(many, axis=1, kind="stable")
    # Every posting as one ordered number: the term above, the place below.
    postings = np.repeat(np.arange(len(terms), dtype=np.int64), sizes_of_lists) << 32 | places
    rarest = number[np.arange(len(live)), order[:, 0]]
    count = sizes_of_lists[rarest]
    phrase = np.repeat(np.arange(len(live)), count)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    start = places[np.repeat(lists[rarest], count) + within].astype(np.int64) - offsets[order[phrase, 0]]
    for rank in range(1, table.shape[1]):
        offset = order[phrase, rank]
        open_ = used[phrase, offset]
        low = np.maximum(start + offset - slack, 0)
        at = np.searchsorted(postings, number[phrase, offset] << 32 | low)
        near = postings[np.minimum(at, len(postings) - 1)] <= (number[phrase, offset] << 32 | np.maximum(start + offset + slack, 0))
        kept = ~open_ | near & (at < len(postings))
        phrase, start = phrase[kept], start[kept]
    return live[phrase], start


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """The spans ``[start, end)``, merged where they touch; starts ascend."""
    reach = np.maximum.accumulate(ends)
    apart = starts[1:] > reach[:-1]
    return [{"start": int(i), "end": int(j)} for i, j in zip(starts[np.append(True, apart)], reach[np.append(apart, True)])]


def _matches(segment: dict, phrases: tuple, slack: int) -> Iterator[dict]:
    """One record for each document of the segment and each item with phrases in it."""
    ids, owners, table, sizes = phrases
    begins = np.array(segment["begins"])
    terms = np.frombuffer(segment["terms"], dtype=np.int64)
    if not len(terms) or not len(table):
        return
    lists, places = (np.frombuffer(segment[n], dtype=np.int32) for n in ("lists", "places"))
    phrase, start = find_phrases(terms, lists, places, table, sizes, slack)
    doc = np.searchsorted(begins, np.maximum(start, 0), side="right") - 1
    end = start + sizes[phrase]
    whole = (start >= begins[doc]) & (end <= begins[doc + 1])
    found = pd.DataFrame({"doc": doc, "item": owners[phrase], "start": start - begins[doc], "end": end - begins[doc]})[whole]
    for (number, item), spans in found.sort_values("start").groupby(["doc", "item"]):
        yield {
            "segment": segment["segment"], "doc": number, "doc_id": segment["doc_ids"][number],
            "version": segment["versions"][number], "item_id": ids[item],
            "spans": merged_spans(spans["start"].to_numpy(), spans["end"].to_numpy()),
        }


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in lists of at most ``BLOCK_WORDS`` words, or a single longer item; without items, one empty list."""
    block, words = [], 0
    for item in items.toLocalIterator():
        size = len(phrase_words(item["text"]))
        if block and words + size > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append(item)
        words += size
    yield block


def search_index(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Benchmark phrases in the indexed documents.

    ``items`` has ``item_id, text``. A phrase is every run of ``length`` words of an item; an item with
    fewer words is one phrase, and one without words has none. Returns one row per indexed document
    and item with matches: ``segment, doc`` (the document's place in the index), ``doc_id, version,
    item_id`` and ``spans``, the matched words ``[start, end)``, merged where they touch. Matches lie
    inside one document. The items are broadcast in blocks of bounded size, one search for each.
    """
    found = []
    for block in _blocks(items.select(F.col("item_id").cast("long"), "text")):
        phrases = index.sparkSession.sparkContext.broadcast(_phrases(block, length))

        def search(batches: Iterator[pa.RecordBatch], phrases: Broadcast = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    segment = batch.slice(row, 1).to_pylist()[0]
                    yield pa.RecordBatch.from_pylist(list(_matches(segment, phrases.value, slack)), schema=_MATCH)

        found.append(index.mapInArrow(search, _FOUND))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns one row per row of ``docs``: ``doc_id, version, n_words, n_hit`` (words inside any match) and
    ``item_ids``, the distinct ids of the items found (items without an id count as hits only).
    """
    index = build_index(docs)
    numbers = F.sequence(F.lit(0), F.size("doc_ids") - 1)
    fields = F.transform(numbers, lambda i: F.struct(
        i.alias("doc"), F.get("doc_ids", i).alias("doc_id"), F.get("versions", i).alias("version"),
        (F.get("begins", i + 1) - F.get("begins", i)).cast("long").alias("n_words"),
    ))
    rows = index.select("segment", F.explode(fields).alias("d")).select("segment", "d.*")

    @F.pandas_udf("long")
    def covered(spans: pd.Series) -> pd.Series:
        ordered = (np.array([(s["start"], s["end"]) for s in doc]) for doc in spans)
        return pd.Series([sum(s["end"] - s["start"] for s in merged_spans(*x.T)) for x in ordered], dtype="int64")

    found = search_index(index, items, length, slack).groupBy("segment", "doc").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.collect_set("item_id").alias("item_ids"))
    found = found.select("segment", "doc", covered("spans").alias("n_hit"), "item_ids")
    return rows.join(found, ["segment", "doc"], "left").select(
        "doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def clean_documents(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """The rows of ``docs`` in which no phrase of an item occurs."""
    # Stored, the keys have a known size: while they are few, they go to the documents instead of all texts to them.
    found = stored(search_index(build_index(docs), items, length, slack).select("doc_id", "version").distinct(), "found")
    rows = keyed_rows(docs)
    return rows.join(found, same_row(rows, found), "left_anti").select("row.*")
