"""Fingerprints add up over paragraphs, and their likeness follows the share of common text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fieldwork.llm import text_fingerprints as prints

RANDOM = np.random.default_rng(9)


def words(count: int) -> str:
    return " ".join("".join(chr(97 + int(c)) for c in RANDOM.integers(0, 26, 5)) for _ in range(count))


def test_order_and_changes_of_paragraphs(spark):
    parts = [words(30), "", "two words", words(200), "é", words(30)]
    changed = [parts[3], parts[0], "new one", parts[5], None]
    df = spark.createDataFrame([("\n".join(parts), "\n".join(reversed(parts)), "\n".join(x or "" for x in changed),
                                 ["new one", None], [parts[1], parts[2], parts[4]])],
                               "a string, b string, c string, added array<string>, removed array<string>")
    one = prints.fingerprint(F.col("a"))
    row = df.select(one, prints.fingerprint(F.col("b")), prints.fingerprint(F.col("c")),
                    prints.edited_fingerprint(one, F.col("added"), F.col("removed")),
                    prints.edited_fingerprint(one, F.lit(None).cast("array<string>"), F.array())).first()
    assert row[0] == row[1] == row[4]
    assert row[2] == row[3] != row[0]


def test_likeness_follows_the_common_part(spark):
    rows = []
    for k in range(200):
        share, text = k % 5 / 4, words(400).split()
        kept = int(400 * share)
        rows.append((share, " ".join(text), " ".join(text[:kept] + words(400 - kept).split())))
    df = spark.createDataFrame(rows, "share double, a string, b string")
    got = df.select("share", prints.likeness(prints.fingerprint(F.col("a")), prints.fingerprint(F.col("b")))).collect()
    assert all(abs(value - share) < 0.25 for share, value in got)
    assert np.sqrt(np.mean([(value - share) ** 2 for share, value in got])) < 0.07


def test_odd_texts(spark):
    texts = [None, "", " \t\n ", "word", "word " * 50_000, "word"]
    df = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string").coalesce(1)
    got = [row[0] for row in df.orderBy("k").select(prints.fingerprint(F.col("text"))).collect()]
    assert got[0] == got[1] and got[3] == got[5] and len(set(got)) == 4
    assert df.filter("k < 0").select(prints.likeness(prints.fingerprint(F.col("text")), F.lit("x"))).count() == 0


def test_comparison_within_a_task(spark):
    df = spark.createDataFrame([(1, "a b c d", "a b c d", None), (2, None, "x", "")], "k long, text string, b string, c string")
    schema = "k long, fingerprint string, b_fingerprint string, near_b double, c_fingerprint string, near_c double"
    rows = df.mapInArrow(lambda batches: prints.compare_texts(batches, "text", ["b", "c"]), schema).collect()
    assert [(row["k"], row["near_b"], row["near_c"]) for row in sorted(rows)] == [(1, 1.0, 0.0), (2, 0.0, 1.0)]
    whole = df.select("k", prints.fingerprint(F.col("text"))).collect()
    assert sorted(map(tuple, whole)) == sorted((row["k"], row["fingerprint"]) for row in rows)
