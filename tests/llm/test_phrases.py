import re
from collections import Counter, defaultdict

from starboard.llm.phrases import find_phrases
from starboard.llm.queries import common_phrases
from tests.llm.conftest import prose


def phrases_by_hand(rows, least=10, top=2000):
    """All counts in plain dictionaries, all scores in whole numbers."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in candidates.items():
            if len(p) == 3:
                inside |= {q for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


def rows(df):
    found = [tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_phrases_equal_those_of_plain_counts(spark, odd_documents):
    texts = [(r.lang, r.text) for r in odd_documents.collect()]
    texts += [(lang, "New York City, new york\tcity; new York. " * 3 + prose(s, 60)) for s in range(20) for lang in ("en", None, "fr")]
    texts += [("de", "été en straße! " * (s % 3)) for s in range(30)]
    docs = spark.createDataFrame(texts, "lang string, text string")
    expected = phrases_by_hand(texts)
    assert {"new york city"} < {p for _, _, p, *_ in expected}
    assert rows(find_phrases(docs)) == expected
    assert rows(find_phrases(docs, top=3)) == phrases_by_hand(texts, top=3)


def test_rare_phrases_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([("en", "one two three")] * 9, "lang string, text string")
    assert find_phrases(docs).count() == 0
    assert find_phrases(docs.limit(0)).count() == 0


def test_corpus_phrases(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet").select("lang", "text")
    assert rows(common_phrases(spark, smallest)) == phrases_by_hand([tuple(r) for r in docs.collect()])
