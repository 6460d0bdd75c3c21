"""Fingerprints of documents that add up over their paragraphs.

A paragraph (the text between two line breaks) hashes to a wide vector of
integers, and a document's fingerprint is the sum of its paragraphs' vectors,
each lane modulo a power of two. So the order of paragraphs does not matter, and
a paragraph is added or taken out by adding or subtracting its vector.

The first lanes, modulo 2**64, hash the whole paragraph and tell texts apart. The
others, modulo 2**16, count the paragraph's three-word sequences with random
signs; products of two such vectors estimate how many sequences they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WHOLE_LANES, COUNT_LANES = 8, 256
WHOLE, COUNTS = np.dtype("<u8"), np.dtype("<u2")
WHOLE_BYTES = WHOLE_LANES * WHOLE.itemsize
# Odd multipliers that spread bits over a 64-bit word.
SPREAD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

Vector = tuple[np.ndarray, np.ndarray]


def sequence_counts(words: list[bytes], paragraphs: np.ndarray) -> np.ndarray:
    """Signed counts of every word with the two after it, as far as they are in the same paragraph."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    mixed = hashes * SPREAD[0]
    for step in (1, 2):
        together = paragraphs[step:] == paragraphs[:-step]
        mixed[:-step] += np.where(together, hashes[step:] * SPREAD[step], np.uint64(0))
    mixed = (mixed ^ mixed >> np.uint64(32)) * SPREAD[0]
    signs = 1 - 2 * (mixed >> np.uint64(63)).astype(np.int64)
    lanes = (mixed >> np.uint64(32)).astype(np.int64) % COUNT_LANES
    return np.bincount(lanes, signs, COUNT_LANES).astype(np.int64).astype(COUNTS)


def vector_of(text: bytes) -> Vector:
    """The sum of the vectors of all paragraphs of a text."""
    paragraphs = text.split(b"\n")
    whole = np.frombuffer(b"".join(hashlib.blake2b(one).digest() for one in paragraphs), WHOLE)
    split = [one.split() for one in paragraphs]
    words = [word for one in split for word in one]
    return (whole.reshape(-1, WHOLE_LANES).sum(axis=0, dtype=WHOLE),
            sequence_counts(words, np.repeat(np.arange(len(split)), list(map(len, split)))))


def to_text(vector: Vector) -> str:
    return base64.b64encode(vector[0].tobytes() + vector[1].tobytes()).decode()


def from_text(fingerprint: str) -> Vector:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data[:WHOLE_BYTES], WHOLE), np.frombuffer(data[WHOLE_BYTES:], COUNTS)


def fingerprints_of(texts: Iterable[bytes | None]) -> list[str]:
    """The fingerprint of each text, as base64; equal texts are hashed once. A null text is an empty one."""
    texts, known = [text or b"" for text in texts], {}
    for text in texts:
        if text not in known:
            known[text] = to_text(vector_of(text))
    return [known[text] for text in texts]


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprints_of(texts), dtype=object)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    return _fingerprint(text.cast("binary"))


@F.pandas_udf(StringType())
def _edited(fingerprints: pd.Series, added: pd.Series, removed: pd.Series) -> pd.Series:
    results = []
    for old, new, gone in zip(fingerprints, added, removed, strict=True):
        vector = from_text(old)
        for change, paragraphs in ((np.add, new), (np.subtract, gone)):
            for paragraph in paragraphs if paragraphs is not None else ():
                vector = tuple(map(change, vector, vector_of((paragraph or "").encode())))
        results.append(to_text(vector))
    return pd.Series(results, dtype=object)


def edited_fingerprint(fingerprint: Column, added: Column, removed: Column) -> Column:
    """The fingerprint after paragraphs were added and removed, given as arrays of texts; null arrays change nothing."""
    return _edited(fingerprint, added, removed)


def shared_part(one: Sequence[str], other: Sequence[str]) -> np.ndarray:
    """How alike pairs of fingerprinted texts are, see :func:`likeness`."""
    if not len(one):
        return np.zeros(0)
    left, right = (np.stack([from_text(x)[1].view("<i2") for x in side]).astype(float) for side in (one, other))
    sizes = (left * left).sum(axis=1) + (right * right).sum(axis=1)
    shared = 2 * (left * right).sum(axis=1) / np.maximum(sizes, 1)
    return np.where(np.array(one, object) == np.array(other, object), 1.0, shared.clip(0, 1))


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """How alike two fingerprinted texts are, from 0 to 1: the estimated share of three-word sequences in common.

    Equal fingerprints give 1. The estimate's standard error is about 0.06 at most.
    """
    return pd.Series(shared_part(one.tolist(), other.tolist()))


def compare_texts(batches: Iterable[pa.RecordBatch], text: str, others: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Replace text columns by their fingerprints, and add how alike each of ``others`` is to ``text``.

    For ``mapInArrow``, alone or after a step that makes the texts in the same
    task, so that these never leave it. The new columns come last: ``fingerprint``,
    then ``<other>_fingerprint`` and ``near_<other>`` for each other text.
    """
    for batch in batches:
        names, rows = [text, *others], batch.num_rows
        every = fingerprints_of(x and x.encode() for name in names for x in batch.column(name).to_pylist())
        found = {name: every[k * rows:(k + 1) * rows] for k, name in enumerate(names)}
        columns = {name: batch.column(name) for name in batch.schema.names if name not in found}
        columns["fingerprint"] = pa.array(found[text], pa.string())
        for name in others:
            columns[f"{name}_fingerprint"] = pa.array(found[name], pa.string())
            columns[f"near_{name}"] = pa.array(shared_part(found[text], found[name]), pa.float64())
        yield pa.RecordBatch.from_pydict(columns)
