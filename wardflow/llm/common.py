"""Helpers shared by the corpus operators: tables, stored intermediate results, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import new_work_dir

#: Lower-cases A-Z in UTF-8 bytes and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps neither repeat the work nor depend on the executors that did it. The files stay in
    the shared folder; they can go once no job uses the result.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_version(text: Column) -> Column:
    """An int that tells apart rows that share an id but not a text; null counts as an empty text."""
    return (F.coalesce(F.crc32(text.cast("binary")), F.lit(0)) - 2**31).cast("int")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row packed as ``row`` beside its key ``doc_id, version``, so that no column name can clash."""
    return docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
        F.col("doc_id"),
        text_version(F.col("text")).alias("version"),
    )


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Joins two frames on ``doc_id, version``; null ids are equal."""
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])
