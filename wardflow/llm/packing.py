"""Vector bin packing of training examples into sequences of a fixed length.

A sequence has limits on three things at once: its tokens, its segments (pieces of examples) and
its loss-bearing tokens. It is filled with the example that fits and whose needs point most in the
direction of what is left, measured by their dot product. Each task packs its own examples from a
small pool, so nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tokens import token_ids

#: Examples among which a sequence chooses.
POOL = 256


@dataclass(frozen=True)
class Limits:
    """The most that one sequence may hold."""

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.int64)


def pack(needs: Iterator[tuple[int, int]], limits: Limits, cut: bool) -> Iterator[tuple[int, int, int, int, int]]:
    """Places examples, given as (tokens, loss-bearing tokens), the latter at the example's end.

    Yields (example, start, length, sequence, offset) for each piece. With ``cut``, an example longer than
    a sequence is cut, and so is one that closes a gap into which no example fits, so sequences come out
    full; the last tokens go to sequences whose lengths are powers of two. Without it, an example stays
    whole, and one that can never fit is an error.
    """
    most = limits.vector()
    examples = ((number, *need) for number, need in enumerate(needs) if need[0])
    pool = np.zeros((POOL, 3))  # tokens, segments, loss-bearing tokens; no tokens: a free line
    source = np.zeros((POOL, 2), dtype=np.int64)  # example and first token
    sequence, open_pieces, left = 0, [], most.astype(float)

    def load(line: int) -> bool:
        """Takes the next example into a free line, if there is one."""
        number, tokens, loss = next(examples, (-1, 0, 0))
        pool[line], source[line] = (tokens, tokens > 0, loss), (number, 0)
        if not cut and (pool[line] > most).any():
            raise ValueError(f"an example of {tokens} tokens, {loss} of them loss-bearing, exceeds the limits of a sequence")
        return number >= 0

    def place(line: int, length: int) -> None:
        number, start = source[line].tolist()
        tokens, _, loss = pool[line].tolist()
        used = max(0, length - tokens + loss)
        open_pieces.append((number, start, length, sequence, int(most[0] - left[0])))
        left[:] -= (length, 1, used)
        source[line, 1] += length
        pool[line] = (tokens - length, tokens > length, loss - used)

    held = sum(load(line) for line in range(POOL))
    while held:
        value = pool @ (left / most**2)
        value[(pool > left).any(axis=1) | (pool[:, 0] == 0)] = -1
        line = int(value.argmax())
        fits = value[line] >= 0
        if fits:
            place(line, int(pool[line, 0]))
            held -= not load(line)
        elif cut and left.min() > 0:
            line = int((pool @ (left / most**2)).argmax())
            tokens, _, loss = pool[line]
            place(line, int(min(left[0], tokens - loss + left[2])))
        if not left.min() or not cut and not fits:
            yield from open_pieces
            sequence, open_pieces, left = sequence + 1, [], most.astype(float)
    yield from _powers_of_two(open_pieces, sequence) if cut else open_pieces


def _powers_of_two(pieces: list[tuple], sequence: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The pieces of one unfilled sequence dealt to sequences of falling powers of two."""
    total = sum(p[2] for p in pieces)
    room, offset = 1 << total.bit_length() >> 1, 0
    for number, start, length, _, _ in pieces:
        while length:
            part = min(length, room - offset)
            yield number, start, part, sequence, offset
            start, length, total, offset = start + part, length - part, total - part, offset + part
            if offset == room:
                sequence, room, offset = sequence + 1, 1 << total.bit_length() >> 1, 0


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), separator: int = 0) -> DataFrame:
    """All tokens of all documents, packed into sequences without padding.

    ``docs`` has ``doc_id, text``; other columns are ignored. Each document is its token ids and one
    ``separator``, all loss-bearing; null and empty texts are the separator alone. Returns one row per piece:
    ``doc_id, start`` (tokens of the document before it), ``length, token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset`` (tokens of the sequence before it). Sequences hold ``limits.tokens``
    tokens; the last few of each task are shorter powers of two.
    """
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int | None, np.ndarray, int]] = {}

        def examples() -> Iterator[tuple[int, int]]:
            number = 0
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(token_ids(text.as_py(), vocabulary), separator).astype("<u4")
                    held[number] = (doc_id, ids, len(ids))
                    number += 1
                    yield len(ids), len(ids)

        first, rows = TaskContext.get().partitionId() << 40, []
        for number, start, length, sequence, offset in pack(examples(), limits, cut=True):
            doc_id, ids, rest = held[number]
            rows.append((doc_id, start, length, ids[start: start + length].tobytes(), len(ids), first + sequence, offset))
            if rest == length:
                del held[number]
            else:
                held[number] = (doc_id, ids, rest - length)
            if len(rows) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    kind = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, kind)


def pack_examples(examples: DataFrame, limits: Limits) -> DataFrame:
    """Whole instruction examples placed in sequences under all three limits.

    ``examples`` has ``example_id, tokens, loss_tokens`` (null counts as 0; an example without tokens is left
    out). Returns ``example_id, sequence_id, offset``. An example that no sequence can hold is an error.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []

        def needs() -> Iterator[tuple[int, int]]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    ids.append(row.example_id)
                    yield int(row.tokens), int(row.loss_tokens)

        first = TaskContext.get().partitionId() << 40
        placed = [(ids[number], first + sequence, offset) for number, _, _, sequence, offset in pack(needs(), limits, cut=False)]
        yield pd.DataFrame(placed, columns=["example_id", "sequence_id", "offset"])

    rows = examples.select("example_id", *(F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("tokens", "loss_tokens")))
    return rows.mapInPandas(packed, "example_id long, sequence_id long, offset long")
