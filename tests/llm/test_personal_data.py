import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from starboard.llm.boosted_trees import BoostedTrees
from starboard.llm.personal_data import KINDS, SpanModel, find_personal_data, redact_personal_data, strict_spans, train_spans

# All persons, numbers and addresses here are made up for the tests.
TEXTS = [
    "Write to jo.doe+x@mail.example.com, or a@b.", "host 10.0.0.255 not 10.0.0.256, 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "call +1 (906) 555-7738 now", "+49 30 1234567 x@y.z@w.v 0001.2.3.4",
    None, "", "nothing here", "@" * 500 + "a" * 20_000 + "1" * 20_000,
]


def plain_spans(text):
    """The same formats as plain regular expressions."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), n, m.end(), kind) for n, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
    return [(s, e, kind) for s, _, e, kind in sorted(found)]


@settings(deadline=None, max_examples=500)
@given(st.text(alphabet="0123456789a.@+- ()%é", max_size=60))
def test_strict_spans(text):
    assert strict_spans(text) == plain_spans(text)


def test_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, spans string")
    model = train_spans(docs)
    out = {r["doc_id"]: r["spans"] for r in find_personal_data(docs, model).collect()}
    for i, text in enumerate(TEXTS[:8]):
        strict = [(s["start"], s["end"], s["kind"]) for s in out[i] if s["strict"]]
        assert strict == plain_spans(text or "")
    assert out[7] == [] and out[8] == []
    clean = {r["doc_id"]: r["text"] for r in redact_personal_data(docs, model).collect()}
    assert clean[0] == "Write to [EMAIL], or a@b." and clean[3] == "call [PHONE] now"
    assert clean[5] is None and clean[7] == TEXTS[7]


def test_local_numbers_and_spelled_addresses_are_found(spark):
    """Made-up texts: few in a wider form among many strict ones and other numbers, all in a large corpus."""
    r, texts = random.Random(1), []
    for i in range(3000):
        area, a, b = r.randrange(200, 999), r.randrange(200, 999), r.randrange(1000, 9999)
        texts.append(f"please call +1 ({area}) {a}-{b} today" if i % 10 else f"please call ({area}) {a}-{b} today")
        texts.append(f"write to jo{i}@mail{a}.com now" if i % 10 else f"write to jo{i} (at) mail{a} (dot) com now")
        texts.append(f"part {r.randrange(10**8, 10**9)} of {r.randrange(1900, 2030)}-{r.randrange(10, 13)}-{r.randrange(10, 29)} was built")
    docs = spark.createDataFrame(list(enumerate(texts + ["nothing here"] * 20_000)), "doc_id bigint, text string")
    model = train_spans(docs, max_texts=1000)
    asked = ["please call (906) 555-7738 today", "write to jo (at) example (dot) com now", "part 123456789 of 2019-11-12 was built"]
    found = [[(t[s:e], kind) for s, e, kind in spans] for t, spans in zip(asked, model.judge(asked))]
    assert found == [[("(906) 555-7738", "phone")], [("jo (at) example (dot) com", "email")], []]


def test_odd_rows(odd_documents):
    model = train_spans(odd_documents)
    assert find_personal_data(odd_documents, model).count() == odd_documents.count()
    assert redact_personal_data(odd_documents, model).columns == odd_documents.columns
    empty = odd_documents.limit(0)
    assert find_personal_data(empty, train_spans(empty)).count() == 0


def test_a_long_text_takes_time_by_its_length():
    # Made-up addresses, and numbers that may be personal data between them.
    text = " ".join(f"10.0.{i % 256}.{i // 256 % 256} (030) 555-{i % 10_000:04}" for i in range(100_000))
    model = SpanModel(BoostedTrees(0), dict.fromkeys(KINDS, 0.0))
    started = time.process_time()
    (found,) = model.judge([text])
    assert sum(kind == "ip" for _, _, kind in found) >= 100_000
    assert time.process_time() - started < 60
