"""The corpus pipeline over a small corpus: each stage drops what it is for, and every kept token is packed once."""

import corpus_pipeline
from wardflow.llm.common import stored
from wardflow.llm.tokens import token_ids, vocabulary_path


def test_stages_keep_clean_documents_and_pack_them(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept, columns = [docs], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], tables), "test-stage"))
    assert all(k.columns == columns for k in kept[:-1])
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:])) and ids[-1]

    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    good = [d for d in ids[0] if labels.get(d) == 1]
    assert sum(d in ids[1] for d in good) > 0.95 * len(good)
    assert sum(labels.get(d) == 0 for d in ids[1]) < 0.1 * sum(q == 0 for q in labels.values())
    texts = [r.text for r in kept[2].select("text").collect()]
    assert len(set(texts)) == len(texts)

    last = {r.doc_id: r.text for r in kept[4].collect()}
    pieces = kept[5].collect()
    assert sum(p.length for p in pieces) == sum(len(token_ids(t, vocabulary_path())) + 1 for t in last.values())
    assert {p.doc_id for p in pieces} == set(last)
    used = {}
    for p in pieces:
        used[p.sequence_id] = used.get(p.sequence_id, 0) + p.length
    assert max(used.values()) <= 1024
