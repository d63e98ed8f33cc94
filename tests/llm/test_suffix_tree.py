from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from starboard.llm.suffix_tree import count_corpus, learn_tree, score_texts
from tests.llm.conftest import prose

DEPTH, PRIOR, GAIN = 3, 4.0, 20.0


def symbols(text):
    words = (text or "").encode().lower().split()
    return b"".join(w + b" " for w in words) + b"\n"


def tree_by_hand(texts):
    """Contexts and their next symbols' counts, tested from short to long."""
    follows = defaultdict(Counter)
    for s in map(symbols, texts):
        padded = b"\0" * DEPTH + s
        for i in range(DEPTH, len(padded)):
            for k in range(DEPTH + 1):
                follows[padded[i - k : i]][padded[i]] += 1
    kept = {b"": follows[b""]}

    def chance(context, c):
        p = 1 / 256
        for k in range(len(context) + 1):
            if (n := kept.get(context[len(context) - k :])) is not None:
                p = (n[c] + PRIOR * p) / (n.total() + PRIOR)
        return p

    for k in range(1, DEPTH + 1):
        level = {x: n for x, n in follows.items() if len(x) == k}
        gains = {x: sum(m * log2(m / n.total() / chance(x[1:], c)) for c, m in n.items()) for x, n in level.items()}
        kept |= {x: level[x] for x, gain in gains.items() if gain >= GAIN}
    return kept


def learned(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return learn_tree(count_corpus(docs, DEPTH), DEPTH, PRIOR, GAIN)


def test_states_are_those_of_plain_counts(spark):
    texts = [prose(s, 60) for s in range(12)] + ["qu qu Qx qu", None, ""]
    tree, want = learned(spark, texts), tree_by_hand(texts)
    for k, (states, totals) in enumerate(tree.states):
        got = {int(x).to_bytes(DEPTH, "big")[DEPTH - k :]: n for x, n in zip(states, totals)}
        assert got == {x: n.total() for x, n in want.items() if len(x) == k}


def test_contexts_stay_however_much_other_text_there_is(spark):
    few = ["zqzqzq zqzqzq zqzqzqzq"] * 4
    alone = learned(spark, few)
    among = learned(spark, few + [prose(s, 400) for s in range(40)])
    context = int.from_bytes(b"z", "big")
    assert context in alone.states[1][0] and context in among.states[1][0]
    more = learned(spark, [prose(s, 60) for s in range(6)] * 10)
    once = learned(spark, [prose(s, 60) for s in range(6)])
    assert all(np.isin(a, b).all() for (a, _), (b, _) in zip(once.states, more.states))


def test_without_training_texts_all_symbols_are_equally_likely(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id bigint, text string")
    score = score_texts(docs, F.lit(False)).first()["score"]
    assert score == pytest.approx(4 * np.log10(1 / 256))
