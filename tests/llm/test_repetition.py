import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starboard.llm.repetition import repeated_spans, repetition_rules


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_figures_and_verdicts(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for r in repetition_rules(documents).select("doc_id", "repetition.*").collect():
        want = plain_figures(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_odd_rows(odd_documents):
    out = repetition_rules(odd_documents)
    assert out.count() == odd_documents.count() and out.columns == [*odd_documents.columns, "repetition"]
    assert repetition_rules(odd_documents.limit(0)).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 5))
def test_suffix_array_finds_all_repeats(words, least):
    n, covered, longest = len(words), set(), 0
    for i in range(n):
        for j in range(i):
            k = 0
            while i + k < n and words[i + k] == words[j + k]:
                k += 1
            if k >= least:
                longest = max(longest, k)
                covered |= set(range(i, i + k)) | set(range(j, j + k))
    assert repeated_spans(np.array(words, np.uint64), least) == (len(covered), longest)
