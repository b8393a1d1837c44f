import os

import corpus_pipeline
from farelens.llm.rows import stored
from farelens.sources.tables import read_table

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stages_keep_clean_documents_once(spark):
    docs = read_table(spark, BASE, "documents")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "123 456", "en", "s", 7)], docs.schema)
    texts = dict(docs.select("doc_id", "text").collect())
    kept = [docs.union(odd)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stored(stage(spark, kept[-1], BASE), f"test-{name}"))
        assert kept[-1].columns == docs.columns
    ids = [[r.doc_id for r in k.select("doc_id").collect()] for k in kept]
    assert sorted(ids[1]) == sorted(texts)
    assert len(ids[3]) == len({texts[i] for i in ids[3]}) == len({*ids[3]}) and {texts[i] for i in ids[3]} <= {texts[i] for i in ids[2]}
    toxic = {r.doc_id for r in read_table(spark, BASE, "labels").filter("toxic = 1").collect()}
    gone = {*ids[1]} - {*ids[2]}
    assert len(gone & toxic) >= 0.6 * len(toxic)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept[-1], BASE)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*ids[3]}
