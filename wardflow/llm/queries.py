"""One query per corpus operator, each a function of ``(spark, tables_dir)`` over whole tables.

The operators keep their general interfaces and real outputs (texts, spans, token ids); these
functions set production parameters and derive counts, digests and printable ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import fertility, neighbours, packing, pages, phrases, quality, repeats, sharding, simhash, tokens, warc
from wardflow.llm.common import read_table
from wardflow.session import new_work_dir


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality for every document; a fifth of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id it is linked to by near copies."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with a place for each."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, neighbours=5)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier, there or in another document, and what was removed."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "removed_passages")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word phrases of benchmark items, and those items."""
    found = phrases.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), length=10)
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; each piece with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokens.vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back from them."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts of the corpus for every context limit."""
    return tokens.context_totals(tokens.length_histogram(read_table(spark, tables_dir, "documents"), tokens.vocabulary_path()))


def fertility_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the rules on tokeniser fertility keep it."""
    return fertility.judge_fertility(read_table(spark, tables_dir, "documents")).drop("fertility")
