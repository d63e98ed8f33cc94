"""Which language a text is in: first its family, then the language within it.

Texts are read as byte n-grams of their letters.  Languages with similar n-grams
form a family.  Linear support vector machines, one for every two families and
one for every two languages of a family, decide by vote.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.words import TextBlock, text_blocks

UNKNOWN = "und"
# Each length of n-gram has 2^15 weights.
GRAM_BITS = 15
GRAM_SIZES = (1, 2, 3, 4)
WEIGHTS = len(GRAM_SIZES) << GRAM_BITS
# Anything but letters counts as a blank; bytes beyond ASCII are parts of letters.
LETTER = np.full(256, 32, np.uint8)
LETTER[97:123] = LETTER[65:91] = np.arange(97, 123)
LETTER[128:] = np.arange(128, 256)
BLOCK_BYTES = 1 << 20
# A machine's penalty for examples on the wrong side, and its passes over them.
PENALTY, PASSES = 10.0, 12


def grams(block: TextBlock) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row limits, and for each n-gram length the weight number at every letter or blank."""
    text = LETTER[block.data]
    blank = text == 32
    keep = np.ones(len(text), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    ends = np.concatenate([[0], np.cumsum(keep)])[block.offsets]
    text = text[keep]
    starts = ends[:-1][ends[:-1] < ends[1:]]
    code, before, found = text.astype(np.uint32), text, []
    for size in GRAM_SIZES:
        if size > 1:
            before = np.concatenate([[np.uint8(32)], before[:-1]])[: len(text)]
            before[starts] = 32
            code = code | before.astype(np.uint32) << np.uint32(8 * (size - 1))
        spread = (code ^ code >> np.uint32(15)) * np.uint32(0x9E3779B1)
        found.append((spread >> np.uint32(32 - GRAM_BITS)) + np.uint32((size - 1) << GRAM_BITS))
    return ends, found


@dataclass
class Ballot:
    """Machines for every two of ``sides``; ``duels`` has their numbers, positive for the first."""

    sides: list[int]
    duels: list[tuple[int, int]]
    weights: np.ndarray

    def decide(self, mean) -> tuple[np.ndarray, np.ndarray]:
        """The side with the most votes for each row, then the widest margins, and its weakest margin."""
        margins = [mean(w) for w in self.weights]
        n = len(margins[0]) if margins else 0
        votes, weakest = np.zeros((len(self.sides), n)), np.full((len(self.sides), n), np.inf)
        for (a, b), margin in zip(self.duels, margins):
            for side, own in ((a, margin), (b, -margin)):
                votes[side] += (own > 0) + 1e-3 * np.tanh(own)
                weakest[side] = np.minimum(weakest[side], own)
        best = votes.argmax(axis=0)
        return np.array(self.sides)[best], weakest[best, np.arange(n)]


@dataclass
class LanguageModel:
    languages: list[str]
    families: Ballot | None
    members: list[Ballot | int]

    def predict(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(number of the language, score) of each row."""
        ends, found = grams(block)
        size = np.maximum(np.diff(ends), 1)

        def mean(weights: np.ndarray) -> np.ndarray:
            value = weights[found[0]]
            for g in found[1:]:
                value += weights[g]
            total = np.concatenate([[0.0], np.cumsum(value, dtype=float)])
            return (total[ends[1:]] - total[ends[:-1]]) / size

        margin = np.full(block.rows, np.inf)
        family = np.zeros(block.rows, np.int64)
        if self.families:
            family, margin = self.families.decide(mean)
        language = np.zeros(block.rows, np.int64)
        for number, inside in enumerate(self.members):
            own = family == number
            if isinstance(inside, int):
                language[own] = inside
            elif own.any():
                best, weakest = inside.decide(mean)
                language[own], margin[own] = best[own], np.minimum(margin, weakest)[own]
        return language, 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def find_families(profiles: np.ndarray) -> list[list[int]]:
    """Join the most similar languages until about the square root of their number is left."""
    unit = profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
    alike = unit @ unit.T
    families = [[i] for i in range(len(profiles))]
    while len(families) > np.ceil(np.sqrt(len(profiles))):
        a, b = max(combinations(families, 2), key=lambda p: alike[np.ix_(*p)].mean())
        families = [f for f in families if f not in (a, b)] + [sorted(a + b)]
    return sorted(families)


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], first: np.ndarray) -> np.ndarray:
    """Weights of the widest margin between the rows where ``first`` is true and the others.

    Solved by coordinate steps in the dual, one example at a time.  Rows have
    length 1 and each side counts as much as the other.
    """
    w, alpha, sign = np.zeros(WEIGHTS), np.zeros(len(rows)), np.where(first, 1.0, -1.0)
    limit = PENALTY * np.where(first, 0.5 / max(first.mean(), 1e-9), 0.5 / max(1 - first.mean(), 1e-9))
    order = np.random.default_rng(1)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            index, value = rows[i]
            after = min(max(alpha[i] + 1 - sign[i] * (w[index] @ value), 0.0), limit[i])
            w[index] += (after - alpha[i]) * sign[i] * value
            alpha[i] = after
    return w


def fit_languages(rows: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fit all machines to (language, weight numbers, their shares of the text)."""
    languages = sorted({r[0] for r in rows})
    language = np.array([languages.index(r[0]) for r in rows])
    profiles = np.zeros((len(languages), WEIGHTS))
    for number, (_, index, share) in zip(language, rows):
        profiles[number, index] += share
    profiles /= np.bincount(language)[:, None]
    # Rare n-grams vary less, so a difference in them says more.
    scale = 1 / np.sqrt(profiles.mean(axis=0) + 1e-5)
    scaled = [(index, share * scale[index]) for _, index, share in rows]
    scaled = [(index, value / np.linalg.norm(value)) for index, value in scaled]

    def ballot(sides: list[int], groups: list[list[int]]) -> Ballot:
        duels, weights = list(combinations(range(len(groups)), 2)), []
        for a, b in duels:
            own = np.flatnonzero(np.isin(language, groups[a] + groups[b]))
            w = fit_machine([scaled[i] for i in own], np.isin(language[own], groups[a])) * scale
            # The usual margin is 3, a chance of 95 %.
            usual = np.median([abs(w[rows[i][1]] @ rows[i][2]) for i in own])
            weights.append(w * 3 / max(usual, 1e-12))
        return Ballot(sides, duels, np.array(weights, np.float32))

    families = find_families(profiles * scale)
    return LanguageModel(
        languages,
        ballot(list(range(len(families))), families) if len(families) > 1 else None,
        [ballot(f, [[i] for i in f]) if len(f) > 1 else f[0] for f in families],
    )


def train_languages(docs: DataFrame, per_language: int = 600, max_languages: int = 500) -> LanguageModel:
    """Learn languages from rows with ``doc_id``, ``text`` and ``lang``.

    About ``per_language`` texts of each language are used, chosen by a hash of
    their ids and read whole; one task fits the machines.  Rows with a null id or
    language and texts without a letter are left out.  Repeated rows are chosen
    together.  The ``max_languages`` with the most rows are learned.  Without any row
    the model knows no language.
    """
    usable = docs.select("doc_id", "text", "lang").filter(
        F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(max_languages)
    shares = F.broadcast(sizes.select("lang", (F.lit(float(per_language)) / F.col("n")).alias("share")))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    chosen = usable.join(shares, "lang").filter(turn < F.col("share")).select("doc_id", "lang", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (block,) in text_blocks(batch.column(2), max_bytes=BLOCK_BYTES):
                ends, found = grams(block)
                for i, (lo, hi) in enumerate(zip(ends[:-1], ends[1:])):
                    index, n = np.unique(np.concatenate([g[lo:hi] for g in found]), return_counts=True)
                    own = batch.slice(block.first + i, 1)
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0).cast(pa.string()), own.column(1), pa.array([index.astype(np.int32)]),
                         pa.array([(n / (hi - lo)).astype(np.float32)])],
                        ["turn", "lang", "grams", "shares"],
                    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for i in range(batch.num_rows):
                turn, lang, index, share = (batch.column(c)[i] for c in range(4))
                rows.append((turn.as_py(), lang.as_py(), index.values.to_numpy(), share.values.to_numpy()))
        rows.sort(key=lambda r: r[:2])
        if rows:
            model = fit_languages([r[1:] for r in rows])
            ballots = [model.families, *model.members]
            yield pa.RecordBatch.from_pylist([{
                "languages": model.languages,
                "sides": [b.sides if isinstance(b, Ballot) else [b] if b is not None else [] for b in ballots],
                "weights": [b.weights.tobytes() if isinstance(b, Ballot) else b"" for b in ballots],
            }])

    fitted = (
        chosen.mapInArrow(read, "turn string, lang string, grams array<int>, shares array<float>")
        .repartition(1).mapInArrow(fit, "languages array<string>, sides array<array<bigint>>, weights array<binary>").first()
    )
    if fitted is None:
        return LanguageModel([], None, [])

    def ballot(sides: list[int], weights: bytes) -> Ballot | int | None:
        if len(sides) < 2:
            return sides[0] if sides else None
        return Ballot(sides, list(combinations(range(len(sides)), 2)), np.frombuffer(weights, np.float32).reshape(-1, WEIGHTS))

    families, *members = [ballot(s, bytes(w)) for s, w in zip(fitted["sides"], fitted["weights"])]
    return LanguageModel(fitted["languages"], families, members)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows of ``docs`` with ``lang_pred`` and ``score`` (0 to 1, higher: surer).

    Only ``text`` is read, whole.  Null texts, texts without a letter, and all texts
    if the model knows no language get ``und`` and 0.  Columns already called
    ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language int, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = [shared.value.predict(b) for (b,) in text_blocks(column, max_bytes=BLOCK_BYTES)]
        language, score = (np.concatenate([[], *p]) for p in zip(*parts)) if parts else ([], [])
        return pd.DataFrame({"language": pd.Series(language, dtype="int32"), "score": pd.Series(score, dtype=float)})

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    names = F.array(*[F.lit(name) for name in model.languages])
    judged = docs.withColumn("score", judge("text"))
    return judged.withColumns({
        "lang_pred": F.when(known, F.get(names, F.col("score.language"))).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score.score")).otherwise(0.0),
    })
