"""Personal data in running text: e-mail and IP addresses, card and phone numbers.

Strict formats with their checks are always found.  A wider search proposes
further spans, and boosted trees decide on them by format and context.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.boosted_trees import VALUES, BoostedTrees, fit_trees
from starboard.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
MASKS = {k: f"[{k.upper()}]" for k in KINDS}

# The part of an address from its @ on; what stands before is found by hand, as
# a search for it would take quadratic time on long words.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Wider proposals: numbers of seven digits or more in any writing, and spelled-out addresses.
NUMBER = re.compile(r"[+(]?[0-9](?:[ ().,/-]{0,3}[0-9]){6,}+")
SPELLED = re.compile(r"[\[(]at[\])]", re.IGNORECASE)
AROUND_AT = re.compile(r"([A-Za-z0-9._%+-]{1,64}) ?$")
AFTER_AT = re.compile(r" ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+", re.IGNORECASE)
# Forms in which phone and card numbers are personal data though not strict: local phone numbers with an area
# code, and cards in groups of four with any separators.
LOCAL_PHONE = re.compile(
    r"\([0-9]{2,5}\) ?[0-9]{3,4}[ .-]?[0-9]{3,5}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}[ /-][0-9]{3,8}(?:[ -][0-9]{2,5})*"
)
CARD_GROUPS = re.compile(r"[0-9]{4}(?:[ .,/-]{1,3}[0-9]{4}){3}")
HINTS = {
    "email": re.compile(r"mail|contact|write to", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|address", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|payment", re.IGNORECASE),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.IGNORECASE),
}
CONTEXT_CHARS = 24

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _octets(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def strict_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything in a strict format that passes its check."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            local = at - free - len(text[free:at].rstrip(LOCAL))
            if local:
                spans.append((at - local, domain.end(), "email"))
                free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", free)
    spans += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if _octets(m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), m.end(), "card"))
    spans += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


class Cover:
    """The parts of a text that spans cover, in order and apart from each other."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def leaves_free(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[1])
        return before == 0 or self.ends[before - 1] <= span[0]

    def add(self, span: Span) -> None:
        """Cover a span that was free."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[1])


def proposals(text: str) -> list[Span]:
    """Spans that could be personal data; they may overlap."""
    spans = []
    for m in NUMBER.finditer(text):
        spans += [(m.start(), m.end(), kind) for kind in ("ip", "card", "phone")]
    for m in SPELLED.finditer(text):
        before = AROUND_AT.search(text, max(0, m.start() - 66), m.start())
        after = AFTER_AT.match(text, m.end())
        if before and after:
            spans.append((before.start(), after.end(), "email"))
    return spans


def describe(text: str, span: Span) -> list[int]:
    """Format and context of a span as small numbers."""
    start, end, kind = span
    inside, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)] or [0]
    digits = re.sub(r"[^0-9]", "", inside)

    def side(c: str) -> int:
        return 0 if not c or c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3 if c in "=_/\\#" else 4

    values = [
        KINDS.index(kind),
        sum(groups),
        len(groups),
        max(groups),
        min(groups),
        groups[0],
        groups[-1],
        *(inside.count(c) for c in " .-(,/"),
        inside[:1] == "+",
        12 <= len(digits) <= 19 and passes_luhn(digits),
        len(groups) == 4 and _octets(re.findall(r"[0-9]+", inside)),
        side(before[-1:]),
        side(text[end : end + 1]),
        *(HINTS[k].search(before) is not None for k in KINDS),
    ]
    return [min(int(v), VALUES - 1) for v in values]


def may_be_personal(text: str, span: Span) -> bool:
    """Whether a proposal has the form of personal data that isn't written strictly."""
    start, end, kind = span
    inside = text[start:end]
    if kind == "phone":
        return LOCAL_PHONE.fullmatch(inside) is not None
    if kind == "card":
        return CARD_GROUPS.fullmatch(inside) is not None and passes_luhn(re.sub(r"[^0-9]", "", inside))
    return kind == "email"


def examples(text: str) -> list[tuple[list[int], int]]:
    """Described spans and whether they are personal data.

    Strict spans are, and so are phone numbers written without their country
    code, cards with other separators and spelled-out addresses, which are made from them.  Proposals
    that touch no strict span aren't, nor is a strict span under another kind.  Proposals in one of
    the made forms may be either, and are no examples.
    """
    strict = strict_spans(text)
    out = []
    for start, end, kind in strict:
        inside = text[start:end]
        if kind == "phone":
            other = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", inside)
        elif kind == "card":
            digits = re.sub(r"[^0-9]", "", inside)
            other = ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
        else:
            other = inside.replace("@", " (at) ").replace(".", " (dot) ") if kind == "email" else inside
        changed = text[max(0, start - CONTEXT_CHARS) : start] + other + text[end : end + 1]
        at = min(start, CONTEXT_CHARS)
        out += [(describe(text, (start, end, kind)), 1), (describe(changed, (at, at + len(other), kind)), 1)]
        out += [(describe(text, (start, end, k)), 0) for k in KINDS if k != kind and k != "email"]
    covered = Cover(strict)
    for span in proposals(text):
        if not may_be_personal(text, span) and covered.leaves_free(span):
            out.append((describe(text, span), 0))
    return out


def groups_of(text: str) -> list[str]:
    """What a text can teach: the kinds of its strict spans, and whether it has other numbers."""
    found = {kind for _, _, kind in strict_spans(text)}
    return sorted(found | {"number"} if NUMBER.search(text) else found)


@dataclass
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def judge(self, texts: list[str]) -> list[list[Span]]:
        """All spans of each text: the strict ones, and proposals over their kind's threshold."""
        strict = [strict_spans(t) for t in texts]
        covered = [Cover(s) for s in strict]
        asked = [(i, span) for i, text in enumerate(texts) for span in proposals(text) if covered[i].leaves_free(span)]
        if asked:
            found = self.trees.probability(np.array([describe(texts[i], span) for i, span in asked]))
            for p, (i, span) in sorted(zip(found.tolist(), asked), key=lambda x: -x[0]):
                if p >= self.thresholds[span[2]] and covered[i].leaves_free(span):
                    covered[i].add(span)
                    strict[i].append(span)
        return [sorted(s, key=lambda s: (s[0], KINDS.index(s[2]))) for s in strict]


def train_spans(docs: DataFrame, max_texts: int = 5_000, max_examples: int = 50_000, precision: float = 0.995) -> SpanModel:
    """Fit the trees and their thresholds.

    Examples come from at most ``max_texts`` whole texts for each kind of strict
    span, and as many with long numbers, chosen by a hash of their ids; so a rare
    kind has examples too.  Each kind has ``max_examples`` / 4 at most.  A quarter of
    them is held back: a kind's threshold is the lowest at which its accepted
    spans there are right with the given ``precision``.  A kind without such a
    threshold, or without examples, accepts strict spans alone.
    """

    @F.pandas_udf("array<string>")
    def taught(texts: pd.Series) -> pd.Series:
        return pd.Series([groups_of(t or "") for t in texts], dtype=object)

    @F.pandas_udf("array<array<int>>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([[x + [y] for x, y in examples(t or "")] for t in texts])

    ids = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("turn"), F.explode(taught("text")).alias("group"))
    ids = stored(ids.distinct(), "taught-kinds")
    chosen = [ids.filter(F.col("group") == g).orderBy("turn", "doc_id").limit(max_texts) for g in (*KINDS, "number")]
    chosen = reduce(DataFrame.union, chosen).select("doc_id", "turn").distinct()
    rows = docs.join(F.broadcast(chosen), "doc_id").select("turn", F.posexplode(described("text")).alias("place", "x"))
    rows = stored(rows, "span-examples")
    found = []
    for k in range(len(KINDS)):
        found += rows.filter(F.col("x")[0] == k).orderBy("turn", "place", "x").limit(max_examples // len(KINDS)).collect()
    if not found:
        return SpanModel(BoostedTrees(0), dict.fromkeys(KINDS, 2.0))
    data = np.array([r["x"] for r in found], np.int64)
    # Strict and made spans alternate, so every fourth would be of one sort only.
    held = np.random.default_rng(0).permutation(len(data)) % 4 == 3
    x, y = data[:, :-1], data[:, -1]
    trees = fit_trees(x[~held], y[~held])
    p, thresholds = trees.probability(x), {}
    for k, kind in enumerate(KINDS):
        own = held & (x[:, 0] == k)
        order = np.argsort(-p[own], kind="stable")
        score, right = p[own][order], np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        last = np.append(score[1:] < score[:-1], True)[: len(score)]
        good = np.flatnonzero(last & (right >= precision))
        # When all may be accepted, nothing speaks for a threshold over even chances.
        everything = len(good) and good[-1] == len(score) - 1
        thresholds[kind] = 0.5 if everything else max(float(score[good[-1]]), 0.5) if len(good) else 2.0
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel, column: str = "spans") -> DataFrame:
    """All rows of ``docs`` with an array of (kind, start, end, strict) in code points.

    Spans are ordered by start, then kind.  ``strict`` marks those in a strict
    format.  Null and empty texts have none, repeated rows have the same, and the
    time for a text grows with its length.  Only ``text`` is read; a column
    already called ``spans`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        own = [t or "" for t in texts]
        found = shared.value.judge(own)
        strict = [set(strict_spans(t)) if s else () for t, s in zip(own, found)]
        return pd.Series([[(k, s, e, (s, e, k) in w) for s, e, k in f] for f, w in zip(found, strict)])

    return docs.withColumn(column, spans("text"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Of overlapping spans the first gives the name, and all are covered.  Null
    texts stay null, and other columns and all rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, shared.value.judge([t or "" for t in texts])):
            parts, done = [], 0
            for start, end, kind in found:
                if start >= done:
                    parts += [text[done:start], MASKS[kind]]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if found else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", redacted("text"))
