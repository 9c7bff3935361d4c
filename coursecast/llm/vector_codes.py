"""Compressing embedding vectors to short codes with per-dimension value dictionaries.

Vectors become integers and are cut into equal parts; each part is replaced by the
number of the nearest entry of that part's codebook. Integer components repeat
often, so each dimension of a batch is stored as a dictionary of its distinct
values. The squared differences of every distinct value to all entries are worked
out once, and the distance of a part is a sum of looked-up table rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 1 << 20  # of vectors worked on at once


def is_complete(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def scaled_integers(vectors: pa.Array, scale: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are complete vectors of ``length``, and their components as floor(scale * x)."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
    floats = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    incomplete, ends = np.concatenate([[0], np.cumsum(~np.isfinite(floats))]), np.cumsum(lengths)
    good = (lengths == length) & (incomplete[ends] == incomplete[ends - lengths])
    return good, np.floor(floats[np.repeat(good, lengths)] * scale).astype(np.int64).reshape(-1, length)


def nearest_entries(matrix: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the nearest codebook entry (ties: the first) and its squared distance.

    ``books`` has the axes part, entry, position within the part.
    """
    parts, entries, width = books.shape
    codes, distances = np.zeros((len(matrix), parts), np.uint8), np.zeros((len(matrix), parts), np.int64)
    for part in range(parts):
        total = np.zeros((len(matrix), entries), np.int64)
        for position in range(width):
            column = pa.array(matrix[:, part * width + position]).dictionary_encode()
            differences = (column.dictionary.to_numpy()[:, None] - books[part, :, position]) ** 2
            total += differences[column.indices.to_numpy()]
        codes[:, part], distances[:, part] = total.argmin(1), total.min(1)
    return codes, distances


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, COMPONENTS // length)
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _improved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with every entry moved to the rounded-down mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def sums(batches):
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for piece in _pieces(batches, parts * width):
            matrix = scaled_integers(piece.column(0), scale, parts * width)[1]
            codes = nearest_entries(matrix, books)[0]
            for part in range(parts):
                own = matrix[:, part * width : (part + 1) * width]
                count[part] += np.bincount(codes[:, part], minlength=entries)
                for entry in np.unique(codes[:, part]):
                    total[part, entry] += own[codes[:, part] == entry].sum(0)
        used = np.flatnonzero(count)
        columns = [pa.array(used), pa.array(count.ravel()[used]), pa.array(list(total.reshape(-1, width)[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "n", "total"])

    partial = vectors.select("vector").mapInArrow(sums, "entry long, n long, total array<long>")
    total = F.array(*(F.sum(F.col("total")[position]) for position in range(width)))
    new = books.copy().reshape(-1, width)
    for entry, n, sums_of_parts in partial.groupBy("entry").agg(F.sum("n"), total).collect():  # a row for each codebook entry
        new[entry] = [value // n for value in sums_of_parts]
    return new.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks (part, entry, position) from columns ``id`` and ``vector``.

    They start as the parts of the complete vectors with the smallest ids (equal ids
    in the order of their vectors, NULL last), and improve over all vectors in each
    round. An entry that no part is nearest to stays. Fewer vectors than ``entries``
    give as many entries as there are vectors; without any, the codebooks are empty.
    """
    first = vectors.where(is_complete(F.col("vector"))).orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = pa.array([row["vector"] for row in first], pa.list_(pa.float64()))
    books = scaled_integers(start, scale, length)[1].reshape(-1, parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _improved(vectors, books, scale)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 4096) -> DataFrame:
    """(``id``, ``label``, ``code``, ``error``) of the complete vectors of columns ``id``, ``label`` and ``vector``.

    ``code`` has one byte for each part; ``error`` is the squared distance between
    the vector's integers and the entries it is coded as. NULL and empty vectors,
    those with a NULL, NaN or infinite component and those of another length than
    the codebooks are left out. Repeated rows give repeated rows. Components are
    exact up to about a hundred million once scaled.
    """
    parts, entries, width = books.shape
    kind = {field.name: field.dataType.simpleString() for field in vectors.schema}
    schema = f"id {kind['id']}, label {kind['label']}, code binary, error long"
    if not entries:
        return vectors.sparkSession.createDataFrame([], schema)

    def coded(batches):
        for piece in _pieces(batches, parts * width):
            good, matrix = scaled_integers(piece.column(2), scale, parts * width)
            codes, distances = nearest_entries(matrix, books)
            own = piece.filter(pa.array(good))
            values = pa.array([code.tobytes() for code in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), values, pa.array(distances.sum(1))], ["id", "label", "code", "error"])

    return vectors.select("id", "label", "vector").mapInArrow(coded, schema)
