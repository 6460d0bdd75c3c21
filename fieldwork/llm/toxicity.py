"""Toxicity from document labels: sentences are scored, and a document is toxic if any of its sentences is.

The labels say only which documents are toxic. A sentence's chance comes from
the weights of its words; the chances are combined by noisy-or, so training
finds by itself which sentences carry the label.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.columns import col, labelled_sample
from fieldwork.tables import load_table

SAMPLE_ROWS = 3_000
BUCKETS = 1 << 18
STEPS = 120
PREFIXES = (3, 4, 5, 6)  # word beginnings that also count as features, for inflected and compound words
LEAST_DOCUMENTS = 3  # a feature in fewer sampled documents gets no weight
PENALTY = 1e-5
CACHED_WORDS = 300_000

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
SCHEMA = "score double, offending array<struct<start: int, end: int, score: double>>"


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its beginnings."""
    parts = [f"{word}$", *(word[:size] for size in PREFIXES if len(word) >= size)]
    return [zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS for part in parts]


class WordWeights(dict):
    """Weight of each word, worked out when it is first met. Emptied when full, so memory stays bounded."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = float(self.weights[word_features(word)].sum())
        return value


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Word weights and sentence bias, learned from at most ``sample_rows`` labelled documents.

    Only hashed word features of the sample reach the driver. Without labels of
    both kinds no word has a weight and every score is near 0.
    """
    @F.pandas_udf("struct<features: binary, sizes: binary>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        rows, known = [], {}
        for text in texts:
            features, sizes = [], []
            for sentence in SENTENCE.findall((text or "").lower()):
                before = len(features)
                for word in set(WORD.findall(sentence)):
                    if word not in known:
                        known[word] = word_features(word)
                    features += known[word]
                sizes.append(len(features) - before)
            rows.append((np.array(features, np.int32).tobytes(), np.array(sizes, np.int32).tobytes()))
        return pd.DataFrame(rows, columns=["features", "sizes"])

    chosen = labelled_sample(labels, label, sample_rows)
    rows = (docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "weight", hashed("text").alias("bag"))
            .dropDuplicates(["doc_id"]).select("doc_id", "label", "weight", "bag.*").orderBy("doc_id").toPandas())
    if rows["label"].nunique() < 2:
        return np.zeros(BUCKETS), -12.0
    sizes = [np.frombuffer(x, np.int32) for x in rows.pop("sizes")]
    features = np.frombuffer(b"".join(rows.pop("features")), np.int32)
    return noisy_or_weights(features, np.concatenate(sizes), np.array([len(x) for x in sizes]),
                            rows["label"].to_numpy(float), rows["weight"].to_numpy(float))


def noisy_or_weights(features: np.ndarray, sizes: np.ndarray, sentences: np.ndarray, labels: np.ndarray,
                     weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit sentence weights so that P(toxic) = 1 - product over sentences of (1 - p).

    ``features`` holds all sentences' features in a row, ``sizes`` how many each
    sentence has, ``sentences`` how many sentences each document has. With
    p = sigmoid(z), the sum of softplus(z) over a document is -log P(not toxic),
    which gives the gradient below; the steps are Adam's.
    """
    document = np.repeat(np.arange(len(labels)), sentences)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    pairs = np.unique(document[sentence] * np.int64(BUCKETS) + features)
    frequent = np.bincount(pairs % BUCKETS, minlength=BUCKETS) >= LEAST_DOCUMENTS
    used = frequent[features]
    names, features = np.unique(features[used], return_inverse=True)
    sentence = sentence[used]
    values = np.zeros(len(names) + 1)  # the last one is the bias
    values[-1] = -np.log(max(1.0, sentences.mean())) - 3.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        z = values[-1] + np.bincount(sentence, values[features], len(sizes))
        clean = np.bincount(document, np.logaddexp(0, z), len(labels))
        pull = np.where(labels == 1, -1.0 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0) * weights
        slope = pull[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(features, slope[sentence], len(names)), slope.sum()) / weights.sum()
        gradient[:-1] += PENALTY * values[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        values[:-1] = np.maximum(values[:-1], 0)  # words only add suspicion, or long sentences would hide it
    out = np.zeros(BUCKETS)
    out[names] = values[:-1]
    return out, float(values[-1])


def toxicity(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """A struct with a document's toxicity from 0 to 1 and its offending sentences.

    A sentence offends if its own chance is 0.5 or more; ``start`` and ``end``
    count characters of the text, the end excluded. Empty and null texts have no
    sentences and score 0.
    """
    weights, bias = model

    @F.pandas_udf(SCHEMA)
    def score(texts: pd.Series) -> pd.DataFrame:
        known, scores, found = WordWeights(weights), [], []
        for text in texts:
            text = text or ""
            spans = [(m.start(), m.end()) for m in SENTENCE.finditer(text)]
            z = bias + np.array([sum(map(known.__getitem__, dict.fromkeys(WORD.findall(text[a:b].lower()))))
                                 for a, b in spans])  # a repeated word counts once, as in training
            scores.append(-np.expm1(-np.logaddexp(0, z).sum()) if spans else 0.0)
            found.append([{"start": spans[k][0], "end": spans[k][1], "score": float(1 / (1 + np.exp(-z[k])))}
                          for k in np.flatnonzero(z >= 0)] if spans else [])
        return pd.DataFrame({"score": np.array(scores, dtype=float), "offending": found})

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by id, is held out of training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, load_table(spark, data_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.offending"))
