"""Python workers take much of an executor's memory, so the steps over whole texts need one for each task."""

import re

import corpus_pipeline
from wardflow.llm import phrases


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_removal_of_repeats_cuts_texts_once_in_a_task_of_its_own(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, tables)
    assert len(re.findall("EvalPython|InArrow|InPandas", plan(kept))) == 1


def test_phrase_search_starts_workers_for_the_index_only(spark):
    docs = spark.createDataFrame([(1, "the quick brown fox")], "doc_id long, text string")
    index = phrases.build_index(docs)
    for items in ([(7, "quick brown")], []):
        found = phrases.search_index(index, spark.createDataFrame(items, "item_id long, text string"))
        assert "ExistingRDD" not in plan(found) and plan(found).count("MapInArrow") == 1
        assert found.count() == len(items)
