"""The corpus queries over the smallest tables, compared with plain Python over the same rows."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starboard.llm import queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(smallest):
    rows = pq.read_table(f"{smallest}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def part(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


def assert_columns(found, want):
    """Every row of ``want``, in the columns that it names."""
    assert found.keys() == want.keys()
    for i, row in want.items():
        assert {c: found[i][c] for c in row} == row, i


def test_near_duplicates(spark, smallest, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted([top(a), top(b)])
                group[high] = low
    want = {i: {"n_shingles": len(sets[i]), "component_id": top(i)} for i in ids}
    assert len({w["component_id"] for w in want.values()}) < len(ids)
    assert_columns(by_id(queries.near_duplicates(spark, smallest)), want)


def test_repetition_verdicts(spark, smallest, texts):
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[i] = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
        }
    found = by_id(queries.repetition_verdicts(spark, smallest))
    assert_columns(found, want)
    assert not any(r["kept"] for r in found.values() if r["base_failed"]) and any(r["kept"] for r in found.values())


def test_license_labels(spark, smallest, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        want[i] = {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted({label for _, label in places})),
        }
    found = by_id(queries.license_labels(spark, smallest))
    assert_columns(found, want)
    for r in found.values():
        labels = r["labels"].split(",")
        assert labels == sorted(set(labels)) and set(r["base_labels"].split(",")) - {""} <= set(labels) and 0 <= r["score"] <= 1


def strict_spans(text):
    """(kind, start, end) of personal data in strict formats."""
    def luhn(digits):
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    def digits(s):
        return re.sub(r"[^0-9]", "", s)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    spans = [(m.start(), n, kind, m.end()) for n, (kind, p, good) in enumerate(kinds) for m in re.finditer(p, text) if good(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_personal_data_spans(spark, smallest, texts):
    want = {}
    for i, text in texts.items():
        spans = strict_spans(text)
        counts = collections.Counter(kind for kind, _, _ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        want[i] = {f"n_{kind}": counts[kind] for kind in ("email", "ip", "card", "phone")}
        want[i]["base_sha256"] = hashlib.sha256(joined.encode()).hexdigest()
    found = by_id(queries.personal_data_spans(spark, smallest))
    assert_columns(found, want)
    for i, text in texts.items():
        assert {":".join(map(str, s)) for s in strict_spans(text)} <= set(found[i]["spans"].split(","))


def test_nearest_vectors(spark, smallest):
    rows = pq.read_table(f"{smallest}/embeddings.parquet").to_pylist()
    vectors = {r["vec_id"]: [math.floor(1024 * float(x)) for x in r["embedding"]] for r in rows}
    want = []
    for q in sorted(v for v in vectors if v % 100 == 0):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    found = queries.nearest_vectors(spark, smallest).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == want


def test_packed_sequences(spark, smallest, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    ids = {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for i, text in texts.items()}
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in queries.packed_sequences(spark, smallest).collect():
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(piece) == r["length"] > 0 and zlib.crc32(piece.tobytes()) == r["ids_crc32"]
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        documents[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces, size in [(documents[i], len(ids[i])) for i in ids] + [(p, None) for p in sequences.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == size if size else end <= 4096


def test_quality_scores(spark, smallest, texts):
    found = by_id(queries.quality_scores(spark, smallest))
    assert_columns(found, {i: {"held_out": part(i, 4) == 2, "predicted": int(found[i]["score"] >= 0.7)} for i in texts})
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_text_likelihoods(spark, smallest, texts):
    tokens = {i: [*WORD.findall(text.translate(LOWER)), None] for i, text in texts.items()}
    counts = collections.Counter(t for i, words in tokens.items() if part(i, 10) for t in words)
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(queries.text_likelihoods(spark, smallest))
    assert_columns(found, {
        i: {"held_out": part(i, 10) == 0, "n_tokens": len(words), "n_known": sum(t in counts for t in words), "train_tokens": total}
        for i, words in tokens.items()
    })
    for i, words in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in words)
        assert found[i]["base_score"] == pytest.approx(base, rel=1e-9) and found[i]["score"] < 0
