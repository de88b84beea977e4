"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, tables_dir)``; it gets
what its predecessor kept, and all but the last return the columns of ``documents``. ``run`` applies
them, writing every stage to the shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import packing, phrases, quality, repeats, simhash, tokens
from wardflow.llm.common import read_table, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts and parts of an index are long rows, and executors hold several batches at once.
MOST_BATCH_ROWS = 1000
MOST_BATCH_BYTES = 4 << 20


def _in_small_batches(stage: Stage) -> Stage:
    """``stage`` with Python workers getting at most ``MOST_BATCH_ROWS`` rows and about ``MOST_BATCH_BYTES`` at a time, for the rest of the session."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        rows = int(spark.conf.get(_BATCH_ROWS))
        if not 0 < rows <= MOST_BATCH_ROWS:
            spark.conf.set(_BATCH_ROWS, MOST_BATCH_ROWS)
        spark.conf.set(_BATCH_BYTES, MOST_BATCH_BYTES)
        return stage(spark, docs, tables_dir)
    return run_stage


@_in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= quality.KEEP_FROM)


@_in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return simhash.keep_one_per_class(docs)


@_in_small_batches
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves each repeated passage only where it stands first; a document that consists of them goes."""
    found = repeats.remove_repeats(docs).where("size(removed_passages) = 0 or text rlike '\\\\S'")
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return found.select(row.alias("row")).select("row.*")


@_in_small_batches
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    return phrases.clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of 1,024 tokens, one row per piece."""
    return packing.pack_documents(docs, tokens.vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
