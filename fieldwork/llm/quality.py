"""Quality rules: fixed limits on a document's words, then boosted trees over its statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.columns import col, labelled_sample, unused_name
from fieldwork.llm.trees import Trees, fit_trees
from fieldwork.tables import load_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SAMPLE_ROWS = 20_000

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the trees see, and whether quality may only fall (-1) as the feature rises.
FEATURES = {"log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
            "capital_share": -1, "exclamations_per_word": -1, "digits_per_word": 0, "words_per_line": 0}
SCHEMA = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, quality double, kept boolean"


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more in ``words``."""
    if len(words) <= width:
        return 0
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    count = len(codes) - width + 1
    windows, size = codes[:count], len(numbers)
    for k in range(1, width):
        if size * len(numbers) >= 2**62:  # number the distinct values anew before they outgrow 64 bits
            windows = np.unique(windows, return_inverse=True)[1]
            size = int(windows.max()) + 1
        windows = windows * len(numbers) + codes[k:k + count]
        size *= len(numbers)
    _, inverse, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[inverse] > 1
    covered = np.zeros(len(codes), dtype=bool)
    for k in range(width):
        covered[k:k + count] |= again
    return int(covered.sum())


def statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts of one document and the features that the trees see. No text counts as an empty one."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    n_words = len(words)
    word_chars = len(text.translate(None, SPACES + CONTINUATION))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat = repeated_words(words)
    per_word, chars = max(n_words, 1), max(word_chars, 1)
    features = [float(np.log1p(n_words)), word_chars / per_word, n_symbols / per_word,
                n_dup_lines / max(len(lines), 1), n_repeat / per_word,
                (len(text) - len(text.translate(None, CAPITALS))) / chars, text.count(b"!") / per_word,
                (len(text) - len(text.translate(None, DIGITS))) / per_word, n_words / max(len(lines), 1)]
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat], features


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn the trees from at most ``sample_rows`` labelled documents (1: good).

    Only their statistics reach the driver. Without labels of both kinds the
    model is a constant that rejects nothing on its own.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text)[1] for text in texts])

    chosen = labelled_sample(labels, label, sample_rows)
    texts = docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col).cast("binary").alias("text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", "weight", features("text").alias("features"))
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas())
    if rows["label"].nunique() < 2:
        return fit_trees(np.zeros((1, len(FEATURES))), np.ones(1), list(FEATURES.values()))
    return fit_trees(np.stack(rows["features"].to_list()), rows["label"].to_numpy(), list(FEATURES.values()),
                     weights=rows["weight"].to_numpy())


def assess(text: Column, model: Trees) -> Column:
    """A struct with a document's counts, the fixed rules' answer, the trees' score and the verdict.

    Fixed rules reject fewer than ten words, or more than a fifth of the words in
    repeated five-word windows. Of the rest, documents stay if the trees give them
    an even chance or better of being good. A null text counts as an empty one.
    """
    @F.pandas_udf(SCHEMA)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        found = [statistics(text) for text in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=list(COUNTS), dtype="int64")
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        out["quality"] = model.probability(np.array([features for _, features in found]).reshape(-1, len(FEATURES)))
        out["kept"] = ~out["base_failed"] & (out["quality"] >= 0.5)
        return out

    return verdict(text.cast("binary"))


def keep_good(docs: DataFrame, model: Trees, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns."""
    verdict = unused_name(docs, "verdict")
    judged = docs.withColumn(verdict, assess(col(text_col), model))
    return judged.filter(F.col(verdict)["kept"]).select(*[col(name) for name in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with trees learned from the labelled ones."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_quality(docs, load_table(spark, data_dir, "labels"))
    return docs.select("doc_id", assess(F.col("text"), model).alias("verdict")).select("doc_id", "verdict.*")
