import os

import pytest

import corpus_pipeline
from rows import documents


def test_stages_keep_clean_documents(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    docs = documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {row["doc_id"] for row in docs.collect()}
    assert kept["language identification"] == {*range(12), 20, 21, 30, 31, 43, 44}
    assert kept["near-duplicates"] == kept["language identification"] - {20, 21}
    assert kept["repeated passages"] == kept["near-duplicates"]
    assert corpus_pipeline.run(spark, scratch).where("size(ids) = 0").count() == 0
