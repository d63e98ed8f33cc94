import random
import re

from starboard.llm import ngram_join
from starboard.llm.components import connected_components
from starboard.llm.ngram_join import ngram_components
from tests.llm.conftest import edited, prose


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, p, q):
    """Component of every id by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in rows}
    head = {i: i for i in sets}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and q * len(sets[i] & sets[j]) >= p * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                head[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(spark, rows, size, similarity, p, q):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_components(docs, size, similarity).collect()}
    assert got == brute_force(rows, size, p, q)


def test_components_equal_all_pairs(spark, documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()]
    check(spark, rows, 3, 0.9, 9, 10)


def test_chains_of_edits_are_followed(spark):
    """Each text is close to the one before it, so that the ends only link through others."""
    rows, text = [], prose(5, 120)
    for i in range(40):
        rows.append((1000 - i, text))
        text = edited(text, 1 + i % 4, i)
    rows += [(i, edited(rows[0][1], 1, i)) for i in range(30)]
    check(spark, rows, 3, 0.9, 9, 10)
    check(spark, rows, 5, 0.8, 4, 5)


def test_near_copies_are_not_compared_pairwise(spark, monkeypatch):
    """Copies with more edits have lower ids, so the first of them is close to few others."""
    tables, text, stored = {}, prose(3, 120), ngram_join.stored
    rows = [(i, edited(text, 3 - i // 60, i)) for i in range(180)]

    def kept(df, name):
        tables[name] = stored(df, name)
        return tables[name]

    monkeypatch.setattr(ngram_join, "stored", kept)
    check(spark, rows, 5, 0.8, 4, 5)
    assert tables["remaining-pairs"].count() < 2 * len(rows)


def test_texts_of_unrelated_documents_are_not_moved(spark, monkeypatch):
    """Made-up texts of common words, and one rare word for each two of them."""
    tables, stored = {}, ngram_join.stored
    rows = [(i, " ".join([f"rare{i // 2}", *(f"w{n}" for n in random.Random(i).sample(range(600), 200))])) for i in range(60)]

    def kept(df, name):
        tables.setdefault(name, []).append(stored(df, name))
        return tables[name][-1]

    monkeypatch.setattr(ngram_join, "stored", kept)
    check(spark, rows, 1, 0.9, 9, 10)
    assert tables["leader-pairs"][0].count() >= 30
    assert sum(t.count() for t in tables["paired-texts"]) == 0


def test_documents_that_only_share_their_rarest_words_with_the_first(spark):
    """The last two are near copies; the first has the same rarest words and size, but is no copy."""
    rare, one, two = ([f"{kind}{i}" for i in range(n)] for kind, n in (("rare", 11), ("one", 89), ("two", 90)))
    texts = [rare + one, rare + two[:-1], rare + two[1:]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    # Made-up texts that make the other words common.
    rows += [(10 + i, " ".join(one + two)) for i in range(8)]
    check(spark, rows, 1, 0.9, 9, 10)


def test_short_texts(spark):
    r = [" ".join(w) for w in [("a",), ("a", "b"), ("b", "a"), ("a", "b", "c"), ("A", "B", "C", "d"), ("a", "b", "c", "d")]]
    check(spark, list(enumerate(r * 2)), 3, 0.9, 9, 10)
    check(spark, list(enumerate(r * 2)), 2, 0.5, 1, 2)


def test_odd_rows_and_empty_table(spark, odd_documents):
    out = ngram_components(odd_documents, 3, 0.9)
    assert out.count() == odd_documents.count()
    assert out.filter("doc_id is null and component_id is not null").count() == 0
    assert ngram_components(odd_documents.limit(0)).count() == 0


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (60, 40), (60, 70), (80, 80)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    got = {(r["node"], r["component"]) for r in found.collect()}
    assert got == {(i, 0) for i in range(31)} | {(i, 40) for i in (40, 50, 60, 70)}
