from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_clean_documents_and_columns(spark, odd_documents):
    docs = odd_documents.select("doc_id", "text", "lang", "source", F.col("n_chars"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").persist()
        kept[name] = docs.count()
        if name != "packing":
            assert docs.columns == before.columns
        if name == "near duplicates":
            # The twelve edits of one text and its copy leave one document.
            assert docs.filter("doc_id between 19 and 30 or doc_id = 32").count() == 1
    assert kept["near duplicates"] == kept["personal data"] > 5
    assert kept["packing"] >= kept["source mixing"] > 0


def test_only_copies_go_when_ids_repeat(spark):
    # Made-up rows: one id with two texts, of which one is a copy, and copies that share an id.
    a, b, c = (prose(seed, 80) for seed in (1, 2, 3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).persist()
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text or "" for r in kept)) == sorted([a, b, c, "", ""])
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
