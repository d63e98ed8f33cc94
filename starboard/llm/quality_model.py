"""Document quality from hashed word n-grams and logistic regression."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.words import TextBlock, distinct, row_keys, scan_words, split_keys, text_blocks, windows

# Weights of the model: 2^20 numbers.
WEIGHT_BITS = 20
# Learning rate, its offset, and the two penalties of the leader's updates.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.3, 0.5


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(row, weight index) of the distinct words and word pairs of each row."""
    words = scan_words(block)
    first, pairs = windows(words, 2)
    keys = np.concatenate([row_keys(words.row, words.hash), row_keys(words.row[first], pairs)])
    shift = np.uint64(52 - WEIGHT_BITS)
    row, index = split_keys(distinct(keys >> shift << shift))
    return row, (index >> shift).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, block: TextBlock) -> np.ndarray:
        row, index = features(block)
        n = np.bincount(row, minlength=block.rows)
        total = np.bincount(row, self.weights[index], minlength=block.rows)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.sqrt(np.maximum(n, 1)), -30, 30)))


def follow_leader(examples: list[tuple[np.ndarray, int]], passes: int) -> QualityModel:
    """Fit by follow-the-regularised-leader updates, one example at a time."""
    size = (1 << WEIGHT_BITS) + 1  # the last weight is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        return np.where(np.abs(z[i]) <= L1, 0.0, -(z[i] - np.sign(z[i]) * L1) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(passes):
        for index, label in examples:
            i = np.append(index, size - 1)
            x = np.full(len(i), 1 / np.sqrt(max(len(index), 1)))
            x[-1] = 1.0
            w = weights(i)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            after = n[i] + slope * slope
            z[i] += slope - (np.sqrt(after) - np.sqrt(n[i])) / ALPHA * w
            n[i] = after
    w = weights(np.arange(size))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, passes: int = 3) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` of 0 or 1) which texts are good.

    At most ``max_examples`` labelled documents are used, chosen and ordered by
    a hash of their ids; their whole texts count.  One task fits the model.
    Null ids and labels are left out.  Without any example the model scores 0.5.
    """
    chosen = (
        labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
        .withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(max_examples)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (block,) in text_blocks(batch.column(2)):
                row, index = features(block)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=block.rows))]).astype(np.int32)
                own = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.ListArray.from_arrays(ends, index)], ["turn", "label", "features"]
                )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (turn, index.values.to_numpy(), label)
            for batch in batches
            for turn, label, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))
        ]
        rows.sort(key=lambda r: r[0])
        model = follow_leader([(index, label) for _, index, label in rows], passes)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"]
        )

    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("turn", "label", "text")
    fitted = (
        examples.mapInArrow(read, "turn bigint, label int, features array<int>")
        .repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    )
    if fitted is None:
        return QualityModel(np.zeros(1 << WEIGHT_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """All rows of ``docs`` with the model's probability that the text is good.

    Only ``text`` is read.  Null and empty texts get the score of a text without
    words.  A column already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        return pd.Series(np.concatenate([[], *(shared.value.score(b) for (b,) in text_blocks(column))]))

    return docs.withColumn(score, judge("text"))
