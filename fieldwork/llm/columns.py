"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def col(name: str) -> Column:
    """A column by its literal name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that no column of ``df`` has, ignoring case."""
    taken = {name.lower() for name in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id`` and a 0/1 ``label`` for at most ``rows`` labelled documents, half of each class at most.

    The choice depends on the ids alone, so reruns agree. Rows without an id or
    a label are ignored; an id with several labels counts as 1 if any of them is.
    ``weight`` makes up for the class that was sampled more thinly.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), col(label).cast("int").alias("label"))
             .dropna().groupBy("doc_id").agg(F.max("label").alias("label")))
    totals = known.groupBy("label").agg(F.count("*").alias("total"))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    return (chosen.join(F.broadcast(totals), "label")
            .select("doc_id", "label", F.greatest(F.lit(1.0), F.col("total") / F.lit(rows // 2)).alias("weight")))
