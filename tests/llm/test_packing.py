import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starboard.llm.packing import pack, pack_documents, sequence_sizes

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("sizes", [[1], [5, 5, 5], [40, 3, 3, 2], [16] * 4, [100, 1, 1, 7, 9, 15, 15, 15], list(range(1, 60)), []])
def test_every_token_has_one_place(sizes):
    pieces = pack(np.array(sizes, np.int64), 16, 4.0)
    docs = sorted((d, s, n) for d, s, n, _, _ in pieces)
    for d, size in enumerate(sizes):
        at = 0
        for _, start, n in [p for p in docs if p[0] == d]:
            assert start == at and n > 0
            at += n
        assert at == size
    used = {}
    for _, _, n, sequence, offset in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert used.get(sequence, 0) == offset
        used[sequence] = offset + n
    assert sorted(used.values()) == sorted(sequence_sizes(sum(sizes), 16))


def test_documents_stay_whole_while_a_sequence_has_room():
    """As many are cut as when the cheapest fitting sequence is sought one by one."""
    sizes = np.random.default_rng(1).lognormal(6, 1.2, 3000).astype(np.int64).clip(1, 4095)
    room, cost, cut = sequence_sizes(int(sizes.sum()), 4096), {}, 0
    for n in sorted(sizes.tolist(), reverse=True):
        fitting = [s for s in range(len(room)) if room[s] >= n]
        if fitting:
            s = min(fitting, key=lambda s: (cost.get(s, 0), s))
            room[s] -= n
            cost[s] = cost.get(s, 0) + 4096 * n + n * n
        else:
            cut += 1
    pieces = Counter(doc for doc, *_ in pack(sizes, 4096, 4096.0))
    assert sum(n > 1 for n in pieces.values()) <= cut


def test_ids_are_the_tokenizers(odd_documents):
    out = pack_documents(odd_documents.filter("doc_id is not null").dropDuplicates(["doc_id"]), FILE, end_id=2).collect()
    tokenizer = Tokenizer.from_file(FILE)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    found = {}
    for r in sorted(out, key=lambda r: (r["doc_id"], r["start"])):
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + bytes(r["ids"])
    assert found.keys() == {k for k in texts if k is not None}
    for doc, ids in found.items():
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 2]


def test_odd_words_and_rows(spark, odd_documents):
    odd = ["a.b'S 's x'.'re \x01 q", "<|startoftext|>ab<|endoftext|>c.d", "e\u0301.\u0301 =\u0338 \u2026. 12a3.4 K\u212a\u0130 \u00a0x \x1cy\x85w", "don't'll,'d.'s"]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id int, text string")
    tokenizer = Tokenizer.from_file(FILE)
    total = {r["doc_id"]: r["doc_tokens"] for r in pack_documents(docs, FILE, 2).collect()}
    assert total == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(odd)}
    assert pack_documents(odd_documents, FILE, 2).filter("start = 0").count() == odd_documents.count()
    assert pack_documents(odd_documents.limit(0), FILE, 2).count() == 0
