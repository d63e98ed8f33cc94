import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starboard.llm.quality_model import score_quality, train_quality
from starboard.llm.suffix_tree import contexts, count_corpus, learn_tree, score_texts
from starboard.llm.words import scan_words, text_blocks
from tests.llm.conftest import WORDS


def test_quality_is_learned(spark, odd_documents):
    """Made-up texts: the bad ones carry signs after their words."""
    r, rows = random.Random(1), []
    for i in range(600):
        good = r.random() < 0.7
        rows.append((i, " ".join(w + ("" if good else r.choice(["!!", "***"])) for w in r.choices(WORDS, k=60)), int(good)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = train_quality(docs.drop("label"), docs.filter("doc_id < 400").select("doc_id", "label"))
    held = score_quality(docs.filter("doc_id >= 400"), model).collect()
    assert sum((x["score"] > 0.5) == x["label"] for x in held) / len(held) > 0.95
    out = score_quality(odd_documents, model)
    assert out.filter("score between 0 and 1").count() == odd_documents.count()
    nothing = train_quality(docs, docs.select("doc_id", "label").limit(0))
    assert score_quality(docs, nothing).filter("score = 0.5").count() == 600


def test_base_scores_equal_plain_counts(spark, documents):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    space = str.maketrans("\t\n\x0b\x0c\r", "     ")
    tokens = {i: [w for w in t.translate(lower).translate(space).split(" ") if w] + [None] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total, unit = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    for common in (1 << 19, 20):
        for r in score_texts(documents, F.col("doc_id") % 4 != 0, common_words=common).collect():
            own = tokens[r["doc_id"]]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in seen for w in own), total)
            assert abs(r["base_score"] - sum(log10((seen[w] + 0.1) / unit) for w in own)) < 1e-6 * len(own)
            assert r["trained"] == (r["doc_id"] % 4 != 0) and r["score"] < 0


def test_next_symbols_add_up_to_one(spark, documents):
    tree = learn_tree(count_corpus(documents, 3), 3, 4.0, 5.0)
    assert len(tree.states) == 4 and len(tree.states[2][0]) > 10
    for text in ("su", "sun1 moo", "zz", ""):
        (block,) = next(text_blocks(pa.array([text])))
        last = contexts(block, scan_words(block), 3)[1][-1]
        following = (last & np.uint64(0xFFFFFF)) << np.uint64(8) | np.arange(256, dtype=np.uint64)
        assert abs(tree.probability(following).sum() - 1) < 1e-9


def test_odd_rows(odd_documents):
    assert score_texts(odd_documents, F.lit(True)).filter("score < 0").count() == odd_documents.count()
    assert score_texts(odd_documents, F.lit(False)).filter("n_known = 0").count() == odd_documents.count()
    assert score_texts(odd_documents.limit(0), F.lit(True)).count() == 0
