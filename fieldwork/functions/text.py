"""Text expressions used by the cleaning and parsing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_item(text: Column, separator: str, index: int) -> Column:
    """Item ``index`` (from 0) of ``text`` split on a literal separator; null when absent."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.get(F.split(text, pattern), index)


def before_first(text: Column, separator: str) -> Column:
    """Text before the first ``separator``; the whole text when there is none."""
    pos = F.instr(text, separator)
    return F.when(pos > 0, F.substr(text, F.lit(1), pos - 1)).otherwise(text)


def after_first(text: Column, separator: str) -> Column:
    """Text after the first ``separator``; null when there is none."""
    pos = F.instr(text, separator)
    return F.when(pos > 0, F.substr(text, pos + len(separator)))


def remove_pattern(text: Column, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(text, pattern, "")


def starts_with_pattern(text: Column, pattern: str) -> Column:
    """True when the regex matches at the start of the text (like Python's ``re.match``)."""
    return text.rlike(f"^(?:{pattern})")


def row_to_text(columns: list[str], separator: str = ",") -> Column:
    """Render columns as one line; nulls become empty fields."""
    return F.array_join(F.array(*[F.col(c).cast("string") for c in columns]), separator, "")


def is_ascii_digits(text: Column, length: int | None = None) -> Column:
    """True when the text is made only of ASCII digits (exactly ``length`` of them if given)."""
    count = "+" if length is None else "{%d}" % length
    return F.coalesce(text.rlike(rf"^[0-9]{count}\z"), F.lit(False))


def explode_tokens(df: DataFrame, column: str, separator: str, out: str = "token") -> DataFrame:
    """One row per token of a delimited text column, with its 0-based position."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return df.select("*", F.posexplode(F.split(F.col(column), pattern, -1)).alias(f"{out}_pos", out))


def nested_path(column: Column, path: list[str | int]) -> Column:
    """Follow struct fields (names) and array positions (0-based ints); null where a step is missing."""
    for step in path:
        column = F.get(column, step) if isinstance(step, int) else column.getField(step)
    return column


def array_range(df: DataFrame, column: str, start: int, stop: int | None = None, out: str = "item") -> DataFrame:
    """One row per array element with index in ``[start, stop)`` (to the end when ``stop`` is None)."""
    length = F.greatest(F.lit(0), F.size(column) - start) if stop is None else F.lit(stop - start)
    items = F.slice(F.col(column), start + 1, length)
    return df.select("*", F.posexplode(items).alias(f"{out}_pos", out)).withColumn(
        f"{out}_pos", F.col(f"{out}_pos") + F.lit(start))
