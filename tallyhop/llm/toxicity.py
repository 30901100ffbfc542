"""Toxicity: a linear classifier on character n-grams scaled by log-count ratios.

Each character 6-gram's value is its naive Bayes log-count ratio (how much
likelier a toxic document holds it than a clean one), and a logistic
regression is fitted on these values. Its scores are calibrated on a quarter of
the labelled documents, which a first fit leaves out: toxic documents are few,
and without this most of them would score below 0.5. It learns from a bounded
sample of labelled documents, never from those held out for measuring it.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm import linear
from tallyhop.llm.hashing import distinct_grams

GRAM_SIZES = (6,)
FEATURE_BITS = 19
# Rarer n-grams tell single documents apart, not toxic from clean ones.
MIN_DOCUMENTS = 4
SAMPLE_ROWS = 6000
SMOOTHING = 1.0

_BETWEEN_WORDS = re.compile(r"[\W_]+")


def features(text: str) -> np.ndarray:
    """Distinct n-grams of the lower-cased words; signs between words count as one space."""
    return distinct_grams(_BETWEEN_WORDS.sub(" ", text.lower()).strip(), GRAM_SIZES, FEATURE_BITS)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id's decimal text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def log_count_ratios(rows: linear.Rows, labels: np.ndarray) -> np.ndarray:
    """Per feature: log of its smoothed share of toxic rows over that of clean rows; 0 if rare."""
    toxic = (SMOOTHING + rows.spread(labels)) / (2 * SMOOTHING + labels.sum())
    clean = (SMOOTHING + rows.spread(1 - labels)) / (2 * SMOOTHING + (1 - labels).sum())
    common = rows.spread(np.ones(len(labels))) >= MIN_DOCUMENTS
    return np.where(common, np.log(toxic / clean), 0.0)


def _weights(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    sparse = linear.Rows(rows, 1 << FEATURE_BITS)
    return linear.fit(sparse, labels, log_count_ratios(sparse, labels), np.ones(len(labels)), steps=40)


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, labels = [], []
    for batch in batches:
        rows += [features(text) for text in batch["text"]]
        labels += batch["label"].tolist()
    if len(set(labels)) < 2:
        return
    y = np.array(labels, dtype=float)
    kept_back = np.arange(len(y)) % 4 == 0
    weights, bias = _weights([r for r, k in zip(rows, kept_back, strict=True) if not k], y[~kept_back])
    margins = linear.Rows([r for r, k in zip(rows, kept_back, strict=True) if k], len(weights)).sums(weights) + bias
    slope, offset = linear.calibrate(margins, y[kept_back])
    weights, bias = _weights(rows, y)
    weights, bias = slope * weights, slope * bias + offset
    yield pd.DataFrame({"model": [pickle.dumps((weights.astype(np.float32), bias))]})


def train(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Weights and bias, fitted on about ``most_rows`` labelled documents that are not held out.

    Without labels of both classes it scores every document 0.
    """
    sample = linear.labelled_sample(docs, labels.where(~is_held_out(F.col("doc_id"))), "toxic", most_rows)
    fitted = sample.mapInPandas(_fit, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else (np.zeros(1 << FEATURE_BITS, np.float32), -35.0)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) of every document.

    Only the text is scored; a null text counts as empty and gets the score of
    a text without n-grams. Other columns are ignored, repeated rows are
    scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for batch in texts:
            yield linear.sigmoid(batch.map(lambda text: float(weights[features(text)].sum())) + bias)

    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        probability(F.coalesce("text", F.lit(""))).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the table ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
