"""Benchmark items in a corpus, word for word or reworded, by latent semantic search.

Items are cut into passages that fit in a window. The passages' TF-IDF vectors
span a latent space, found by a randomised SVD whose products are summed over
the cluster. Windows of each document are folded into that space; those near a
passage are compared with its whole item word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.columns import col, unused_name
from fieldwork.tables import load_table

WORD = re.compile(r"\w+")
RANK = 256
POWER_STEPS = 3
STRIDE = 16  # words from one window to the next; a window has two strides
LEAST_COSINE = 0.45
LEAST_WEIGHT = 0.4  # of the lightest passage's squared length, for a window worth comparing
LEAST_WORDS = 4  # a shorter item is an everyday phrase and proves nothing
CERTAIN = 0.8  # share of an item's words found in order that needs no more proof
REWORDED = 0.6  # share that counts if the answer is there too
BLOCK_BYTES = 8 << 20  # benchmark text compared at a time
SLICE_CHARS = 1 << 20
BATCH = 256  # stretches folded in at a time, few enough to stay in the processor's cache
FOUND = "array<struct<item_id: long, overlap: double, first_word: int>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def passages(words: list[str]) -> list[list[str]]:
    """``words`` cut evenly into as few pieces as fit in a window each."""
    pieces = -(-len(words) // (2 * STRIDE))
    return [words[len(words) * k // pieces:len(words) * (k + 1) // pieces] for k in range(pieces)]


def common_words(masks: dict[str, int], size: int, words: Iterable[str]) -> int:
    """Length of the longest common subsequence of ``words`` and a sequence of ``size`` words.

    ``masks`` has the places of each of the sequence's words as bits, so a step
    works on a whole row of the usual table.
    """
    full = (1 << size) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            row = ((row + (row & mask)) | (row & ~mask)) & full
    return size - row.bit_count()


def masks_of(words: list[str]) -> dict[str, int]:
    masks: dict[str, int] = {}
    for place, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


@dataclass(frozen=True)
class Index:
    """What a task needs to search documents for a block of benchmark items."""

    numbers: dict[str, int]  # of the items' words; the last row of the arrays below stands for all others
    weights: np.ndarray  # squared length that each word adds to a window
    directions: np.ndarray  # each word's weighted place in the latent space
    passages: np.ndarray  # the items' passages in it, scaled so that a window's product with one estimates the full one
    lengths: np.ndarray  # of the passages' full vectors
    firsts: list[int]  # each item's first passage
    ids: list[int]
    texts: list[list[str]]
    answers: list[list[str]]
    least_weight: float


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: set[str]) -> tuple[Counter, int]:
    """In how many documents each word of ``vocabulary`` occurs, and the number of documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": [None, *found], "documents": [rows, *found.values()]},
                                         pa.schema([("word", pa.string()), ("documents", pa.int64())]))

    counts = (docs.select(col(text_col).cast("string")).mapInArrow(count, "word string, documents long")
              .groupBy("word").agg(F.sum("documents")).collect())  # a row for each word of the vocabulary at most
    found = Counter(dict(tuple(row) for row in counts))
    return found, found.pop(None, 0)


def latent_basis(items: DataFrame, numbers: dict[str, int], idf: np.ndarray, rank: int) -> np.ndarray:
    """Main directions of the passages' TF-IDF vectors, one column each, by a randomised SVD.

    Each step multiplies a thin matrix by the passages' vectors and back. The tasks
    hold the vectors; only sums of the size of the thin matrix leave them.
    """
    def product(basis: np.ndarray) -> np.ndarray:
        def partial(rows: Iterable) -> Iterator[np.ndarray]:
            total = np.zeros_like(basis)
            for row in rows:
                words = words_of(row[0])
                for passage in passages(words) if len(words) >= LEAST_WORDS else ():
                    counts = Counter(numbers[word] for word in passage)
                    places, times = np.array(list(counts)), np.array(list(counts.values()))
                    vector = times * idf[places]
                    vector /= np.linalg.norm(vector)
                    total[places] += np.outer(vector, vector @ basis[places])
            yield total

        return items.select("text").rdd.mapPartitions(partial).treeReduce(np.add)

    basis = np.random.default_rng(0).standard_normal((len(idf), rank))
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(product(basis))[0]
    return basis


def build_index(docs: DataFrame, items: DataFrame, *, text_col: str = "text", rank: int = RANK) -> Index | None:
    """Index a block of ``items`` (``item_id``, ``text``, ``answer``) for a search of ``docs``; None if all are too short."""
    rows = [row for row in items.orderBy("item_id", "text").collect() if len(words_of(row["text"])) >= LEAST_WORDS]
    if not rows:
        return None
    texts = [words_of(row["text"]) for row in rows]
    answers = [words_of(row["answer"]) or words[-max(1, len(words) // 4):]
               for row, words in zip(rows, texts, strict=True)]
    numbers = {word: k for k, word in enumerate(sorted({word for words in texts for word in words}))}
    frequency, documents = document_frequencies(docs, text_col, set(numbers))
    idf = np.array([np.log1p((documents + 1) / (frequency[word] + 1)) for word in numbers])
    cut = [passages(words) for words in texts]
    places = [np.array([numbers[word] for word in passage]) for pieces in cut for passage in pieces]
    basis = latent_basis(items, numbers, idf, min(rank, len(places), len(numbers)))
    directions = np.vstack([basis * idf[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
    weights = np.append(idf**2, 0.0).astype(np.float32)
    vectors = np.array([directions[k].sum(axis=0) for k in places])
    # Dividing by the share of a passage that the space keeps makes up for what it loses.
    lengths = np.sqrt([weights[k].sum() for k in places])
    vectors *= (lengths / np.maximum((vectors**2).sum(axis=1), 1e-9))[:, None]
    firsts = np.cumsum([0, *map(len, cut[:-1])]).tolist()
    return Index(numbers, weights, directions, vectors, lengths, firsts, [row["item_id"] for row in rows], texts,
                 answers, LEAST_WEIGHT * float(min(lengths)**2))


def search(texts: list[list[str]], index: Index, masks: list[tuple[dict[str, int], dict[str, int]]]) -> list[list[dict]]:
    """The items found in each text, with the share of their words in order and where the place begins."""
    other = len(index.numbers)
    blocks = [-(-len(words) // STRIDE) for words in texts]
    starts = np.cumsum([0, *blocks])
    codes = np.full((starts[-1], STRIDE), other)
    for words, start, end in zip(texts, starts[:-1], starts[1:], strict=True):
        codes[start:end].reshape(-1)[:len(words)] = list(map(index.numbers.get, words, repeat(other)))
    owner = np.repeat(np.arange(len(texts)), blocks)
    follows = np.append(owner[1:] == owner[:-1], False)[:len(owner)]  # the next block is of the same text

    weights = index.weights[codes].sum(axis=1)
    weights[:-1] += np.where(follows[:-1], weights[1:], 0)
    heavy = weights >= index.least_weight
    needed = np.flatnonzero(heavy | np.append(False, (heavy & follows)[:-1]))
    folded = np.zeros((len(codes), index.directions.shape[1]), dtype=np.float32)
    for some in np.array_split(needed, -(-len(needed) // BATCH) or 1):
        folded[some] = index.directions[codes[some]].sum(axis=1)
    found: list[dict[int, dict]] = [{} for _ in texts]
    heavy = np.flatnonzero(heavy)
    for some in np.array_split(heavy, -(-len(heavy) // BATCH) or 1):
        vectors = folded[some]
        vectors[follows[some]] += folded[some[follows[some]] + 1]
        # Against the lighter of the two, so that other words around a short item do not hide it.
        near = vectors @ index.passages.T >= LEAST_COSINE * np.minimum(np.sqrt(weights[some])[:, None], index.lengths)
        for row, item in zip(*np.nonzero(np.logical_or.reduceat(near, index.firsts, axis=1)), strict=True):
            text, size = owner[some[row]], len(index.texts[item])
            begin = max(0, int(some[row] - starts[text]) * STRIDE - size)
            region = texts[text][begin:begin + 2 * size + 2 * STRIDE]
            overlap = common_words(masks[item][0], size, region) / size
            if overlap >= REWORDED and size < STRIDE:  # the region has room for so few words to lie far apart
                overlap, begin = max((common_words(masks[item][0], size, texts[text][k:k + 2 * size]) / size, k)
                                     for k in range(begin, begin + len(region), max(1, size // 4)))
                region = texts[text][begin:begin + 2 * size]
            best = found[text].get(item, {"overlap": 0.0})["overlap"]
            if overlap <= max(best, REWORDED - 1e-9):
                continue
            answer = index.answers[item]
            if overlap >= CERTAIN or common_words(masks[item][1], len(answer), region) >= CERTAIN * len(answer):
                found[text][item] = {"item_id": index.ids[item], "overlap": overlap, "first_word": begin}
    return [[items[k] for k in sorted(items)] for items in found]


def leaked_items(text: Column, index: Index) -> Column:
    """The benchmark items that a text contains. A null text contains none."""
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        masks = [(masks_of(item), masks_of(answer)) for item, answer in zip(index.texts, index.answers, strict=True)]
        found, held, chars = [], [], 0
        for text in texts:
            held.append(words_of(text))
            chars += len(text or "")
            if chars >= SLICE_CHARS:
                found += search(held, index, masks)
                held, chars = [], 0
        return pd.Series(found + search(held, index, masks) if held else found, dtype=object)

    return find(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str, *, text_col: str = "text",
               answer_col: str | None = None) -> DataFrame:
    """Add a column ``name`` with the benchmark items that each document contains.

    An item counts if four fifths of its words occur in order in one place, or
    three fifths if most of its answer is there too. Without ``answer_col`` the
    last quarter of an item stands for its answer. Items of fewer than
    ``LEAST_WORDS`` words are never found. The benchmark is searched for in blocks of
    a few megabytes, each with an index of its own. Counting words takes one pass
    over the documents for each block, and one more pass searches for all blocks.
    """
    answer = col(answer_col) if answer_col else F.lit(None)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"),
                             answer.cast("string").alias("answer"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-size // BLOCK_BYTES), []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        if index := build_index(docs, part, text_col=text_col):
            found.append(leaked_items(col(text_col).cast("string"), index))
    return docs.withColumn(name, F.concat(*found) if found else F.array().cast(FOUND))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with their own columns."""
    name = unused_name(docs, "leaks")
    return with_leaks(docs, benchmark, name, text_col=text_col).filter(F.size(name) == 0).select(
        *[col(one) for one in docs.columns])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, load_table(spark, data_dir, "benchmark"), "leaks")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
