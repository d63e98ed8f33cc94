import re
from collections import Counter
from math import floor, log

import pytest
from pyspark.sql import functions as F

from starboard.llm.lexical_search import rank_documents
from starboard.llm.queries import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))


def best_by_hand(docs, items, k=10):
    """Scores of all pairs, by plain Python numbers."""
    held = [(i, terms(t)) for i, t in docs]
    n_docs = sum(bool(t) for _, t in held)
    length = sum(sum(t.values()) for _, t in held)
    df = Counter(w for _, t in held for w in t)
    out = set()
    for item, text in items:
        scored = []
        for doc, t in held:
            m = 25 + 75 * sum(t.values()) * n_docs // max(length, 1)
            score = sum(
                times * floor(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                for w, times in terms(text).items() if w in t
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def rows(df):
    return {tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()}


@pytest.mark.parametrize("width,blocks", [(2048, 2048), (4, 3)])
def test_best_documents_equal_those_of_all_scores(spark, odd_documents, width, blocks):
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    items = [(i, t[:300]) for i, t in enumerate(dict.fromkeys(t for _, t in docs if t))] + [(900, None), (901, "")]
    found = rank_documents(
        odd_documents, spark.createDataFrame(items, "item_id bigint, text string"), width=width, item_block=blocks
    )
    assert rows(found) == best_by_hand(docs, items)


def test_without_documents_nothing_is_found(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "any word")], "item_id bigint, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_benchmark_items_find_their_documents(spark, smallest):
    found = ranked_documents(spark, smallest)
    docs = [tuple(r) for r in spark.read.parquet(f"{smallest}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{smallest}/benchmark.parquet").select("item_id", "text").collect()]
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == best_by_hand(docs, items)
    assert found.filter(F.col("rank") == 1).count() == len(items)
