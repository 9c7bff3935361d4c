"""Text expressions and table reading shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Lower-casing
touches A to Z only, so offsets and lengths never change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, with the columns its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def count_words(text: Column) -> Column:
    """Number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, empty for NULL."""
    return [b"" if value is None else value for value in column.cast(pa.binary()).to_pylist()]


def uniform(key: Column, seed: int) -> Column:
    """A repeatable number strictly between 0 and 1 for each key."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))


def slices(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items whose lengths add up to about ``most``; a longer item stands alone."""
    start, total = 0, 0
    for i, length in enumerate(lengths.tolist()):
        if i > start and total + length > most:
            yield start, i
            start, total = i, 0
        total += length
    if start < len(lengths):
        yield start, len(lengths)


def bounded_sample(docs: DataFrame, most: int, by: str | None = None, key: str = "doc_id", seed: int = 42) -> DataFrame:
    """About ``most`` rows at most (of each value of ``by``), chosen by a hash of their key.

    For fitting classifiers on labelled rows only: the same rows at every run, all
    rows of a small table, and the same number however large the table grows.
    """
    names = [by] if by else []
    sizes = F.broadcast(docs.groupBy(*names).agg(F.count("*").alias("_rows")))
    joined = docs.join(sizes, by) if by else docs.crossJoin(sizes)  # without ``by``, one row of totals
    return joined.where(uniform(F.col(key), seed) * F.col("_rows") < most).select(docs.columns)
