import random
import time

import numpy as np

from starboard.llm.topk import _products, top_products


def test_equals_brute_force(spark):
    r = random.Random(4)
    vectors = {i: [float(r.randrange(-3, 4)) for _ in range(6)] for i in range(300)}
    vectors |= {1000 + i: [1.0] * 6 for i in range(60)}
    vectors |= {2000: [], 2001: [5.0], 2002: [2.0], 2003: [2.0**60] * 6, 2010: [float(2**53 - 1)] * 6}
    rows = [*vectors.items(), (3000, None), (3010, [1.0, None]), (3020, [float("nan")] * 6), (None, [1.0] * 6)]
    rows = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").repartition(5)
    found = top_products(rows.filter("vec_id % 10 = 0"), rows, k=10, query_block=20, tile=64, merge_ways=4)
    got = {}
    for x in found.orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["rank"], x["vec_id"], x["score"]))
    want = {}
    for q, v in vectors.items():
        if q % 10 == 0:
            scores = [(-max(min(sum(int(a) * int(b) for a, b in zip(v, w)), 2**63 - 1), 2 - 2**63), i) for i, w in vectors.items() if i != q and len(w) == len(v)]
            if scores:
                want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:10])]
    assert got == want


def test_empty_and_repeated(spark):
    rows = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id bigint, vector array<double>")
    assert [r["vec_id"] for r in top_products(rows.filter("vec_id = 0"), rows).collect()] == [1, 1]
    assert top_products(rows.limit(0), rows).count() == 0 and top_products(rows, rows.limit(0)).count() == 0


def test_one_extreme_vector_costs_little():
    r = np.random.default_rng(5)
    queries, rows = r.integers(-999, 999, (1000, 64)).astype(float), r.integers(-999, 999, (4000, 64)).astype(float)
    rows[7], rows[8], queries[3] = 2.0**50 + 4, 1e300, 2.0**49 + 1
    began = time.monotonic()
    scores = _products(queries, rows)
    assert time.monotonic() - began < 10
    for q, x in [(0, 7), (1, 8), (3, 7), (3, 8), (3, 11), (5, 6)]:
        exact = sum(int(a) * int(b) for a, b in zip(queries[q], rows[x]))
        assert scores[q, x] == max(min(exact, 2**63 - 1), 2 - 2**63)


def test_queries_reach_the_tasks_one_block_at_a_time(spark, monkeypatch):
    """No more than one block of queries is alive, however many queries there are."""
    alive, most, context = set(), [], type(spark.sparkContext)
    broadcast = context.broadcast

    def counted(self, value):
        sent = broadcast(self, value)
        destroy = sent.destroy
        sent.destroy = lambda: (alive.discard(id(sent)), destroy())
        alive.add(id(sent))
        most.append((len(alive), sum(len(ids) for ids, _ in value.values())))
        return sent

    monkeypatch.setattr(context, "broadcast", counted)
    rows = spark.range(400).selectExpr("id as vec_id", "array(double(id % 7), double(id % 11)) as vector")
    assert top_products(rows, rows, k=2, query_block=100).count() == 800
    assert len(most) == 4 and max(n for n, _ in most) == 1 and max(size for _, size in most) < 150
