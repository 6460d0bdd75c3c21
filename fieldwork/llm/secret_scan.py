"""Secrets in texts: known forms, and strings that pass tests for randomness.

Everything is a column expression. Strings in the alphabet of an encoding are
tested for even use of its characters, for runs above and below its middle, and
for correlation between neighbours. How high a string has to score is worked out
per encoding and length, so that few of the reported strings are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.columns import col
from fieldwork.session import checkpoint_root
from fieldwork.tables import load_table

# Kind, pattern, the group that must be long, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Long strings of encoding characters, but for words in lower case after their first letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-](?=[a-z]*[A-Z0-9+/_-])[A-Za-z0-9+/_-]{19,}"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = {"hex": "0123456789abcdef", "base32": f"{CAPITALS}234567",
             "base64": f"{CAPITALS}{CAPITALS.lower()}0123456789+/"}
FALSE_SHARE = 0.05
STEPS = 20  # thresholds to choose from, between 0 and 1
FEW = 10  # strings above one half; with fewer, a band's own counts do not tell how many random ones it has
MATCH_BLOCK = 64
SPANS = "array<struct<start: int, end: int, value: string>>"


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap: start, end (excluded) and the text of ``group``.

    The text between matches gives their places, counted in characters. Matches
    are placed in blocks, then the blocks, so the time grows with their number.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def shift(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value"))

    def follow(state: Column, block: Column) -> Column:
        placed = F.transform(block["found"], lambda span: shift(span, state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(placed)).alias("found"))

    def placed(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(MATCH_BLOCK)),
                             lambda k: F.aggregate(F.slice(pieces, k, MATCH_BLOCK), start, add))
        return F.aggregate(blocks, first, follow, lambda state: F.flatten(state["found"]))

    found = F.transform(F.array(pieces), placed)[0]  # the array is made once and named by the function
    found = F.filter(found, lambda span: span["value"].isNotNull())  # the gap after the last match
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, each with its ``kind`` and that kind's ``rank``."""
    def of_kind(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(spans(text, pattern, group), lambda span: F.length(span["value"]) >= least)
        return F.transform(long_enough, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
            F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*(of_kind(rank, *form) for rank, form in enumerate(KNOWN_FORMS))))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column, alphabet: str) -> Column:
    """Chance that an evenly random string over ``alphabet`` looks less random than ``value`` does.

    The smallest of three tests' chances, adjusted for taking the smallest: near 0
    for ordinary text, evenly spread between 0 and 1 for random strings.
    """
    size, n = len(alphabet), F.length(value).cast("double")
    squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda total, letter: total + F.pow(
        n - F.length(F.replace(value, letter, F.lit(""))), F.lit(2)))
    uniform = upper_tail((size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n)))

    halves = F.translate(value, alphabet, "0" * (size // 2) + "1" * (size // 2))
    runs = F.length(F.regexp_replace(halves, r"0+|1+", "x"))
    high = F.length(F.replace(halves, F.lit("0"), F.lit("")))
    expected = 1 + 2 * high * (n - high) / n
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    runs = 2 * upper_tail(F.abs(runs - expected) / spread)

    codes = F.transform(F.split(value, ""), lambda letter: F.instr(F.lit(alphabet), letter) - (size + 1) / 2)
    sums = F.aggregate(codes, F.struct(*(F.lit(0.0).alias(name) for name in ("last", "product", "square"))),
                       lambda state, code: F.struct(
                           code.cast("double").alias("last"), (state["product"] + state["last"] * code).alias("product"),
                           (state["square"] + code * code).alias("square")))
    serial = F.transform(F.array(sums), lambda s: 2 * upper_tail(
        F.abs(s["product"] / F.greatest(s["square"], F.lit(1e-9))) * F.sqrt(n)))[0]
    return 1 - F.pow(1 - F.least(uniform, runs, serial, F.lit(1.0)), F.lit(3))


def random_strings(text: Column) -> Column:
    """Candidate strings with a hash, their encoding, a length band (doubling every two bands) and their randomness."""
    def judged(span: Column) -> Column:
        value = F.translate(span["value"], "-_", "+/")
        encoding = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(
            value.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")
        chance = F.when(encoding == "hex", randomness(F.lower(value), ALPHABETS["hex"])).when(
            encoding == "base32", randomness(value, ALPHABETS["base32"])).otherwise(
            randomness(value, ALPHABETS["base64"]))
        band = F.floor(2 * F.log2(F.length(value).cast("double"))).cast("int")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.xxhash64(value).alias("hash"),
                        encoding.alias("encoding"), band.alias("band"), chance.alias("chance"))

    return F.transform(spans(text, CANDIDATE), judged)


def thresholds(candidates: DataFrame, false_share: float = FALSE_SHARE) -> dict[tuple[str, int], float]:
    """The least randomness to report, for each encoding and length band.

    Random strings spread evenly over 0 to 1 and ordinary text stays near 0, so
    the strings above one half tell how many random ones there are. What exceeds
    their even share above a threshold is ordinary text; the lowest threshold
    where that is at most ``false_share`` of the strings is taken. Bands without
    such a threshold report nothing. Copies of a string count once. A band with
    few strings above one half may have up to ``FEW`` random ones, and starts from
    the threshold of the nearest length of its encoding that has more. Only counts
    reach the driver: at most ``STEPS`` for each encoding and band.
    """
    steps = F.least(F.floor(F.col("one.chance") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts: dict[tuple[str, int], list[int]] = {}
    for row in (candidates.select(F.explode("candidates").alias("one"))
                .select("one.encoding", "one.band", "one.hash", steps.alias("step")).distinct()
                .groupBy("encoding", "band", "step").count().collect()):
        counts.setdefault((row["encoding"], row["band"]), [0] * STEPS)[row["step"]] = row["count"]

    def lowest(tally: list[int], random: int, first: int = 1) -> int | None:
        for step in range(first, STEPS // 2 + 1):
            above = sum(tally[step:])
            if above and above - random * (1 - step / STEPS) <= false_share * above:
                return step
        return None

    high = {stratum: sum(tally[STEPS // 2:]) for stratum, tally in counts.items()}
    chosen = {stratum: lowest(tally, 2 * high[stratum]) for stratum, tally in counts.items() if high[stratum] >= FEW}
    known = list(chosen.items())
    for (encoding, band), tally in counts.items():
        if high[encoding, band] < FEW:
            near = [(abs(other - band), step) for (name, other), step in known if name == encoding]
            chosen[encoding, band] = lowest(tally, max(FEW, 2 * high[encoding, band]), min(near)[1] if near else 1)
    return {stratum: step / STEPS for stratum, step in chosen.items() if step}


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` of each row: spans with ``start``, ``end`` (excluded) and ``kind``, by start.

    Known forms always count. A random string is added unless it overlaps one of
    them. A null text counts as an empty one. Spans are kept in the checkpoint
    folder between the two steps, so texts are read once.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(col(text_col).cast("string"), F.lit(""))
    found = docs.select(col(id_col).alias("doc_id"), known_secrets(text).alias("known"),
                        random_strings(text).alias("candidates")).checkpoint()
    least = [F.struct(F.lit(encoding).alias("encoding"), F.lit(band).alias("band"), F.lit(value).alias("least"))
             for (encoding, band), value in sorted(thresholds(found).items())]
    if not least:
        return found.select("doc_id", F.col("known").alias("secrets"))
    random = F.filter("candidates", lambda one: F.exists(F.array(*least), lambda stratum: (
        (one["encoding"] == stratum["encoding"]) & (one["band"] == stratum["band"])
        & (one["chance"] >= stratum["least"]))))
    apart = F.filter(random, lambda one: ~F.exists("known", lambda span: (
        (span["start"] < one["end"]) & (one["start"] < span["end"]))))
    added = F.transform(apart, lambda one: F.struct(one["start"].alias("start"), F.lit(len(KNOWN_FORMS)).alias("rank"),
                                                    one["end"].alias("end"), F.lit("random").alias("kind")))
    return found.select("doc_id", F.array_sort(F.concat("known", added)).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    found = find_secrets(load_table(spark, data_dir, "documents"))

    def places(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda span: span["kind"] != "random")
    return found.select("doc_id", *(count(kind) for kind, *_ in KNOWN_FORMS),
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
