"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline
from trafficlens.llm.tables import read_documents, stage_table


def test_each_stage_keeps_what_it_should(spark, small_dir):
    docs = read_documents(spark, small_dir)
    columns, texts = docs.columns, docs.count()
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    clean = {r["doc_id"] for r in labels.where("toxic = 0").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_table(stage(spark, docs, small_dir), name)
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert docs.columns == columns
    assert len(kept["toxicity"]) > 0.8 * texts and len(clean - set(kept["toxicity"])) <= 2
    assert 0.5 * texts < len(kept["near_duplicates"]) <= len(kept["toxicity"])
    # The later stages change texts, not which documents there are.
    for name in ("repeated_passages", "personal_data", "packing"):
        assert set(kept[name]) == set(kept["near_duplicates"])
