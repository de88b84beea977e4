"""SimHash near-duplicate detection with fuzzy keys from the binary Golay code.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in at most four
bits are linked without comparing all pairs. The 64 bits are cut into three segments; by the
pigeonhole principle two of them hold at most two of the four errors. Each segment is decoded
with the perfect (23, 12) Golay code: two words at distance two or less always share a codeword
within distance four, and each word has only one or six such codewords. The codeword indices of
two segments make one key, so linked fingerprints meet under at least one key; a comparison of all
64 bits then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import ASCII_LOWER, keyed_rows, same_row, stored, text_version
from wardflow.llm.components import connect, connected_components

#: Generator polynomial of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
#: Lowest bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: The most bits in which linked fingerprints may differ; the keys guarantee no more.
MOST_BITS = 4
#: Fingerprints of one key that a task compares at once.
GROUP_ROWS = 4096
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int = 4) -> int:
    """64-bit SimHash over shingles of ``width`` words; 0 for null and for a text without words.

    A-Z is lower-cased and words are split at ASCII white space; a text with fewer words is one
    shingle. A bit is set if it is set in more than half of the shingles' XXH64 values (seed 42).
    """
    words = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(width, len(words)) - 1:].tolist()
    first = starts[: len(last)].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), _SHINGLES_AT_ONCE):
        spans = zip(first[at: at + _SHINGLES_AT_ONCE], last[at: at + _SHINGLES_AT_ONCE])
        hashes = np.array(list(map(xxhash.xxh64_intdigest, [joined[i:j] for i, j in spans], repeat(42))), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity of each 12-bit message; error patterns of weight four or less by syndrome, -1 where fewer than six."""
    parity = np.zeros(4096, dtype=np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY_POLYNOMIAL << (bit - 11)
        parity[message] = rest
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[(error & 2047) ^ int(parity[error >> 11])].append(error)
    return parity, np.array([e + [-1] * (6 - len(e)) for e in errors], dtype=np.int64)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint and the place of its fingerprint in ``prints``."""
    parity, errors = _golay_tables()
    indices = []
    for low, width in SEGMENTS:
        word = (prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
        error = errors[(word & 2047) ^ parity[word >> 11]]
        indices.append(np.where(error < 0, -1, (word[:, None] ^ error) >> 11))
    keys, places = [], []
    for number, (a, b) in enumerate(combinations(indices, 2)):
        place, i, j = np.nonzero((a >= 0)[:, :, None] & (b >= 0)[:, None, :])
        keys.append(number << 24 | a[place, i] << 12 | b[place, j])
        places.append(place)
    return np.concatenate(keys), np.concatenate(places)


def _close_pairs(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal keys and close fingerprints; rows of a key lie together."""
    rows = np.arange(len(keys))
    for step in range(1, len(keys)):
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most_bits]
        yield prints[near], prints[near + step]


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that connect every two fingerprints of ``prints`` at ``most_bits`` or fewer differing bits.

    Each task returns a spanning set of the links it finds, not all pairs. A key with more than
    ``GROUP_ROWS`` fingerprints is cut into blocks, and every two blocks meet in a task of their
    own, so no task holds a whole hot group and no link is lost.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be between 0 and {MOST_BITS}")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for at in range(0, len(values), 5000):
                part = values[at: at + 5000]
                keys, places = fuzzy_keys(part.view(np.uint64))
                yield pd.DataFrame({"key": keys.astype(np.int32), "fingerprint": part[places]})

    def block_links(keys: np.ndarray, values: np.ndarray, block: int, more: bool) -> Iterator[pd.DataFrame]:
        """Links within the rows; if their first key has several blocks, its rows follow with their key and block."""
        a, b = connect(_close_pairs(keys, values.view(np.uint64), most_bits))
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64), "key": np.int32(-1), "block": np.int32(-1)})
        if block or more:
            rows = values[: np.searchsorted(keys, keys[0], side="right")]
            yield pd.DataFrame({"a": rows, "b": np.int64(0), "key": keys[0], "block": np.int32(block)})

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values, block = np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64), 0
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            if last := int(np.searchsorted(keys, keys[-1])) if len(keys) else 0:
                yield from block_links(keys[:last], values[:last], block, False)
                keys, values, block = keys[last:], values[last:], 0
            while len(keys) > GROUP_ROWS:
                yield from block_links(keys[:GROUP_ROWS], values[:GROUP_ROWS], block, True)
                keys, values, block = keys[GROUP_ROWS:], values[GROUP_ROWS:], block + 1
        if len(keys):
            yield from block_links(keys, values, block, False)

    def between(group: pd.DataFrame) -> pd.DataFrame:
        left = group.loc[group["side"] == 0, "a"].to_numpy().view(np.uint64)
        right = group.loc[group["side"] == 1, "a"].to_numpy().view(np.uint64)
        near = (np.nonzero(np.bitwise_count(x ^ right) <= most_bits)[0] for x in left)
        a, b = connect((np.repeat(x, len(n)), right[n]) for x, n in zip(left, near))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    keys = prints.select("fingerprint").distinct().mapInPandas(expand, "key int, fingerprint long")
    grouped = keys.repartition("key").sortWithinPartitions("key", "fingerprint")
    result = stored(grouped.mapInPandas(within, "a long, b long, key int, block int"), "near")
    links = result.where("key < 0").select("a", "b")
    large = result.where("key >= 0").select("key", "block", "a")
    if large.isEmpty():
        return links
    blocks = large.groupBy("key").agg(F.max("block").alias("last"))
    met = large.join(blocks, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last")))).where("other <> block")
    met = met.select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "a",
    )
    return links.union(met.groupBy("key", "i", "j").applyInPandas(between, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Class of every document under links of close fingerprints.

    ``docs`` has ``doc_id, text``; other columns are ignored. Returns one row per input row:
    ``doc_id, version, fingerprint`` (long) and ``component_id``, the smallest id that is reachable
    over links (null if all ids of the class are null). Null and blank texts have fingerprint 0 and
    are linked like any other.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    rows = docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), hashed("text").alias("fingerprint"))
    prints = stored(rows, "fingerprints")
    classes = stored(connected_components(fingerprint_links(prints, most_bits)), "classes")
    named = prints.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "doc_id", "version", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component").select("doc_id", "version", "fingerprint", "component_id")


def keep_one_per_class(docs: DataFrame, width: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near copies: of each class the row with the smallest id stays.

    Rows that repeat an id and its text count once. Where all ids of a class are null, one row stays.
    """
    found = near_duplicates(docs, width, most_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "version")
    by_class = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    kept = found.groupBy(by_class.alias("class")).agg(F.min(order).alias("first")).select("first.doc_id", "first.version")
    rows = keyed_rows(docs)
    joined = rows.join(kept, same_row(rows, kept)).select(rows["row"], rows["doc_id"], rows["version"])
    return joined.dropDuplicates(["doc_id", "version"]).select("row.*")
