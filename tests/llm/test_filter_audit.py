"""The filter audit against a plain-Python walk through every order, on rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from fieldwork.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text: str, number: int | None, first: dict[str, int]) -> str:
    words = WORD.findall(text)
    checks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
              100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text),
              number is not None and first[text] < number]
    return "".join(letter for letter, check in zip("ABCDE", checks, strict=True) if check)


def expected_audit(rows: list[tuple], good: set, toxic: set) -> dict[tuple, list[int]]:
    first: dict[str, int] = {}
    for number, text, _ in rows:
        if number is not None:
            first[text or ""] = min(first.get(text or "", number), number)
    found, removals = {}, Counter()
    fails = [(number, part or "", failed(text or "", number, first)) for number, text, part in rows]
    for order in map("".join, permutations("ABCDE")):
        for number, part, letters in fails:
            gone = False
            for step, letter in enumerate(order, 1):
                counts = found.setdefault((part, order, step), [0] * 6)
                now = letter in letters and not gone
                gone = gone or now
                counts[0] += not gone
                counts[1] += now
                counts[2] += letter in letters and not now
                counts[3] += letters == letter
                counts[4] += now and number in good
                counts[5] += now and number in toxic
                removals[part, letter] += now
    return {key: [*counts, removals[key[0], key[1][key[2] - 1]]] for key, counts in found.items()}


def test_audit_equals_a_walk_through_every_order(spark):
    random = np.random.default_rng(8)
    vocabulary = ["alpha", "beta", "Gamma", "DELTA", "x|y", "été", "zeta"] + [f"w{k}" for k in range(90)]
    texts = [" ".join(vocabulary[k] for k in random.integers(0, 97, random.integers(0, 90))) for _ in range(60)]
    rows = [(k, texts[int(random.integers(0, 60))], ["x", "y", None, ""][k % 4]) for k in range(200)]
    rows += [(None, texts[0], "x"), (None, None, None), (500, None, "x"), (501, "", "y"), (500, None, "x"),
             (502, "Long " * 20_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mask", F.lit("own"))
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(0, 200, 3)] + [(None, 1, 1), (4, None, None)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {k for k in range(0, 200, 3) if k % 2}, set(range(0, 200, 3))
    got = filter_audit.audit(filter_audit.failed_filters(docs.repartition(5)), labels).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in got} == expected_audit(rows, good, toxic)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failed_filters(docs), labels).count() == 0


def test_sketch_clears_most_single_texts_and_no_copies(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                      F.greatest("id", F.lit(500)).cast("string").alias("text"))
    facts = docs.select("doc_id", F.lit("s").alias("part"), F.lit(0).alias("mask"),
                        F.unhex(F.sha2("text", 256)).alias("digest"))
    possible = facts.filter(filter_audit.may_repeat(F.col("digest"), filter_audit.repeat_sketch(facts)))
    found = {row[0] for row in possible.select("doc_id").collect()}
    assert found >= set(range(501))
    assert len(found) < 501 + 400
