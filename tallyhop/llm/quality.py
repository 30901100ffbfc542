"""Document quality: counted rules and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed words and character
3-grams, fitted on a bounded sample of labelled documents and calibrated on
labelled documents it was not fitted on (Platt scaling). Documents are scored
in Arrow batches and judged against fixed thresholds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm import linear
from tallyhop.llm.hashing import distinct_grams, window_hashes, word_hashes
from tallyhop.llm.keys import carried

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.3
SAMPLE_ROWS = 5000
FEATURE_BITS = 16

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


@dataclass(frozen=True)
class QualityModel:
    """Feature weights with their bias, and the calibration's slope and offset."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, features: np.ndarray) -> float:
        margin = float(self.weights[features].sum()) + self.bias
        return float(linear.sigmoid(self.slope * margin + self.offset))


def features(text: str, words: np.ndarray) -> np.ndarray:
    """Distinct feature numbers: character 3-grams, then hashed words."""
    grams = distinct_grams(text, (3,), FEATURE_BITS)
    hashed = np.unique(words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return np.concatenate([grams, hashed + (1 << FEATURE_BITS)])


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    windows = window_hashes(words, window)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(window):
        covered[repeated + k] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, labels = [], []
    for batch in batches:
        rows += [features(t, word_hashes(t.encode("utf-8", "surrogatepass"))) for t in batch["text"]]
        labels += batch["label"].tolist()
    if len(set(labels)) < 2:
        return
    y = np.array(labels, dtype=float)
    held = np.arange(len(y)) % 4 == 0
    size = 2 << FEATURE_BITS
    train = linear.Rows([r for r, h in zip(rows, held, strict=True) if not h], size)
    weights, bias = linear.fit(train, y[~held], np.ones(size), np.ones(len(train.lengths)), steps=40)
    margins = linear.Rows([r for r, h in zip(rows, held, strict=True) if h], size).sums(weights) + bias
    slope, offset = linear.calibrate(margins, y[held])
    yield pd.DataFrame({"model": [pickle.dumps(QualityModel(weights.astype(np.float32), bias, slope, offset))]})


def train(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier on about ``most_rows`` labelled documents (label: quality).

    Without labels of both classes it has nothing to learn and rates every
    document 1.
    """
    sample = linear.labelled_sample(docs, labels, "quality", most_rows)
    fitted = sample.mapInPandas(_fit, "model binary").collect()
    if not fitted:
        return QualityModel(np.zeros(2 << FEATURE_BITS, np.float32), 35.0)
    return pickle.loads(fitted[0]["model"])


def rate(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the measures of every text and the column ``kept``.

    Words are runs without ASCII white space. A document fails the base rules
    with fewer than 50 words or when over half of its words lie in repeated
    3-word windows; else it is kept if its calibrated probability of good
    quality is at least 0.3. A null or empty text has no words and fails.
    Columns of ``docs`` named like a measure are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_MEASURES)
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        for batch in texts:
            rows = []
            for text in batch:
                words = word_hashes(text.encode("utf-8", "surrogatepass"))
                rows.append((
                    len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
                    repeated_lines(text), repeated_words(words), shared.value.probability(features(text, words)),
                ))
            yield pd.DataFrame(rows, columns=names)

    measured = docs.withColumn("_measures", measure(F.coalesce("text", F.lit(""))))
    names = [part.split()[0] for part in _MEASURES.split(", ")]
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.withColumns({name: F.col(f"_measures.{name}") for name in names}).drop("_measures")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))
    )


def _model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    return train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rate(docs.select("doc_id", "text"), _model(spark, docs, data_dir)).drop("text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    return rate(carried(docs), _model(spark, docs, data_dir)).where("kept").select("row.*")
