"""Token ids of whole texts, and exact token counts for every context limit."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before it merges bytes, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of a whole text; null has none. A special token's string in a text becomes that token."""
    return encoder(path).encode_to_numpy(text or "", allowed_special="all")


def length_histogram(docs: DataFrame, path: str) -> DataFrame:
    """Documents of each encoded length: ``length, documents``. ``docs`` has ``text``; null has length 0."""
    length = F.pandas_udf(lambda texts: pd.Series([len(token_ids(t, path)) for t in texts], dtype="int64"), "long")
    return docs.select(length("text").alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, from suffix sums over an exact length histogram.

    One row for each length that occurs, taken as the limit: ``context_limit, documents`` (of just that
    length), ``documents_over`` (longer ones, which the limit truncates), ``tokens_over`` (all tokens of
    those), ``truncated_total`` (tokens left if every document is cut at the limit), ``total_tokens`` and
    ``quantile`` (share of documents up to the limit). A limit between two rows follows from the next
    lower row: its ``documents_over`` times the difference comes on top of ``truncated_total``. The
    window runs over one row per length, whatever the number of documents.
    """
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    sums = histogram.select(
        F.col("length").alias("context_limit"), "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_over"),
        F.sum(tokens).over(everything).alias("total_tokens"),
        F.sum("documents").over(everything).alias("all_documents"),
    )
    kept = F.col("total_tokens") - F.col("tokens_over") + F.col("documents_over") * F.col("context_limit")
    return sums.select(
        "context_limit", "documents", "documents_over", "tokens_over", kept.alias("truncated_total"), "total_tokens",
        (1 - F.col("documents_over") / F.col("all_documents")).alias("quantile"),
    )
