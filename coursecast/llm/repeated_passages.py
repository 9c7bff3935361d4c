"""Removing passages that repeat across documents, word by word.

A window is a number of consecutive words. Of all windows with the same words only
the first one stays. Most windows stand once, so they are not worth a shuffle:

1. Each task counts sequences of a few words in a count-min sketch. The sketches
   of all tasks are merged. Counts can be too high there, never too low.
2. Every window has one such sequence that represents it: the one with the smallest
   hash. If it was counted once, the window stands once too. All other windows are
   grouped by their exact words, and the first of each group is found.
3. Each text loses the words of its grouped windows that are not the first ones.

Neighbouring windows mostly share their representative, so they travel together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.common import slices, text_bytes
from coursecast.plans.outputs import materialize

SEQUENCE = 8  # words that represent a window
PIECE = 1 << 20  # bytes of text worked on at once
SEGMENT = 20  # bits: cells of the sketch that are merged together
LEAST_CELLS, MOST_CELLS = 20, 29  # bits, for each of the sketch's two rows
BYTES_A_CELL = 16  # of text
RUN = 63  # windows that travel together at most
HELD = 1 << 21  # cells that a task holds
SEEN = 1 << 17  # runs that a task remembers
COMMON = 10_000  # runs with one representative; beyond that their windows travel alone
GAP = re.compile(rb"[\x20\x09-\x0D]")
ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in pieces, so that a very long text needs little memory."""
    at = 0
    while len(text) - at > PIECE:
        gap = GAP.search(text, at + PIECE)
        if not gap:
            break
        yield text[at : gap.start()].split()
        at = gap.end()
    yield (text[at:] if at else text).split()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts, one text after the other, and how many words each has."""
    hashes, counts = [np.zeros(0, np.uint64)], []
    for text in texts:
        parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in words_of(text)]
        hashes += parts
        counts.append(sum(map(len, parts)))
    return np.concatenate(hashes), np.array(counts, np.int64)


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` (a minimum or maximum) over each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = join(values[: max(0, len(values) - step)], values[step:])
        have += step
    return values


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of each ``width`` neighbouring words, made from those of its halves."""
    known = {1: hashes}

    def of(size: int) -> np.ndarray:
        if size not in known:
            left, count = size // 2, max(0, len(hashes) - size + 1)
            power = np.uint64(pow(int(ODD), size - left, 1 << 64))
            known[size] = of(left)[:count] * power + of(size - left)[left : left + count]
        return known[size]

    return _scrambled(of(width))


@dataclass(frozen=True)
class Windows:
    """The windows of some texts: where they start, their hashes and representatives."""

    counts: np.ndarray  # words of each text
    text: np.ndarray  # of each window
    start: np.ndarray  # of each window, in words over all texts
    hashes: np.ndarray
    keys: np.ndarray  # hash of the representative sequence
    selected: np.ndarray  # hash of every place that represents some window


def find_windows(texts: list[bytes], width: int) -> Windows:
    """All windows of ``width`` words that lie within one text."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rooms = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(texts)), rooms)
    start = np.arange(rooms.sum()) - np.repeat(np.cumsum(rooms) - rooms, rooms) + np.repeat(ends - counts, rooms)
    if not len(start):
        empty = np.zeros(0, np.uint64)
        return Windows(counts, text, start, empty, empty, empty)
    size = min(SEQUENCE, width)
    sequences = sequence_hashes(hashes, size)
    reach = width - size + 1
    least = _over(sequences, reach, np.minimum)
    keys = np.zeros(len(sequences) + reach - 1, np.uint64)
    keys[start + reach - 1] = least[start]
    most = _over(keys, reach, np.maximum)  # of the windows that a sequence lies in
    return Windows(counts, text, start, sequence_hashes(hashes, width)[start], least[start], sequences[most == sequences])


@dataclass(frozen=True)
class Sketch:
    """Which cells were hit more than once, for two rows of 2 ** ``bits`` cells."""

    bits: int
    repeated: np.ndarray  # one bit a cell

    @staticmethod
    def cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The cells of some keys: one in each row."""
        other = _scrambled(keys * ODD) >> np.uint64(64 - bits)
        return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), other.astype(np.int64) + (1 << bits)

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that were counted once at most."""
        hit = lambda cell: self.repeated[cell >> 3] >> (cell & 7).astype(np.uint8) & 1
        first, second = self.cells(keys, self.bits)
        return (hit(first) & hit(second)).astype(bool)


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    for first, stop in slices(lengths, PIECE):
        yield first, stop, text_bytes(column[first:stop])


def count_sequences(docs: DataFrame, width: int) -> Sketch:
    """The merged sketch of a table with a column ``text``; two rows of at most 64 MB each.

    It has a cell for every 16 bytes of text. Beyond 8 GB it stays at its largest size:
    then more windows than necessary are grouped, with the same result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_CELLS, max(LEAST_CELLS, (size // BYTES_A_CELL).bit_length()))

    def hits(batches):
        def packed():
            cells = np.sort(np.concatenate(held))
            third = np.ones(len(cells), bool)  # two hits say as much as more
            third[2:] = cells[2:] != cells[:-2]
            cells = cells[third]
            segments, at = np.unique(cells >> SEGMENT, return_index=True)
            parts = np.split((cells & (1 << SEGMENT) - 1).astype("<u4"), at[1:])
            return pa.RecordBatch.from_arrays([pa.array(segments), pa.array([x.tobytes() for x in parts], pa.binary())], ["segment", "cells"])

        held, count = [], 0
        for batch in batches:
            for _, _, texts in _pieces(batch.column(0)):
                held += Sketch.cells(find_windows(texts, width).selected, bits)
                count += len(held[-1])
                if count > HELD:
                    yield packed()
                    held, count = [], 0
        if count:
            yield packed()

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << SEGMENT, np.uint8)
        for cells in group.cells:  # each task has a cell twice at most
            cells = np.frombuffer(cells, "<u4")
            again = cells[1:][cells[1:] == cells[:-1]]
            counts[again] = 2
            counts[cells] = np.minimum(counts[cells] + 1, 2)
        return pd.DataFrame({"segment": [group.segment.iloc[0]], "repeated": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    found = docs.select("text").mapInArrow(hits, "segment long, cells binary").groupBy("segment").applyInPandas(merged, "segment long, repeated binary")
    repeated = np.zeros(2 << max(bits, SEGMENT) >> 3, np.uint8)
    for segment, part in found.collect():  # 128 MB at most
        at = segment << SEGMENT >> 3
        repeated[at : at + len(part)] = np.frombuffer(part, np.uint8)
    return Sketch(bits, repeated)


def _runs(windows: Windows, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run of neighbours with one representative."""
    at = np.flatnonzero(wanted)
    if not len(at):
        return at, at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(windows.start[at]) != 1) | (windows.keys[at[1:]] != windows.keys[at[:-1]]) | (np.diff(windows.text[at]) != 0)
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % RUN == 0
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at)))


RUN_SCHEMA = "key long, doc_id long, version long, start long, hashes binary"


def first_places(docs: DataFrame, sketch, width: int) -> DataFrame:
    """(``doc_id``, ``version``, ``start``, ``firsts``): runs of windows, with a bit for each that no equal one precedes.

    ``sketch`` is a broadcast sketch. A task sends a run again only if it stands
    earlier than before, so a passage of many documents makes few rows.
    """

    def runs(batches):
        seen: dict[bytes, tuple] = {}
        for batch in batches:
            ids, versions = batch.column(0), batch.column(1).to_numpy()
            for at, _, texts in _pieces(batch.column(2)):
                windows = find_windows(texts, width)
                first, length = _runs(windows, sketch.value.may_repeat(windows.keys))
                begins = np.cumsum(windows.counts) - windows.counts
                row = windows.text[first] + at
                starts = windows.start[first] - begins[windows.text[first]]
                data, rows = windows.hashes.astype("<u8").tobytes(), []
                places = zip(first.tolist(), length.tolist(), row.tolist(), starts.tolist(), windows.keys[first].view(np.int64).tolist())
                for window, count, number, start, key in places:
                    hashes, doc_id = data[8 * window : 8 * (window + count)], ids[number].as_py()
                    place = (doc_id is None, doc_id or 0, int(versions[number]), start)
                    if hashes not in seen or place < seen[hashes]:
                        seen[hashes] = place
                        rows.append((key, doc_id, place[2], start, hashes))
                if len(seen) > SEEN:
                    seen.clear()
                if rows:
                    columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (*[pa.int64()] * 4, pa.binary()))], ["key", "doc_id", "version", "start", "hashes"])

    def firsts(batches):
        held = None
        for batch in batches:  # in order of the key, then of the place; the last key may go on in the next batch
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = table["key"].to_numpy()
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = table.slice(done)
            if done:
                yield _mark_firsts(table.slice(0, done))
        if held is not None and held.num_rows:
            yield _mark_firsts(held)

    def single(batches):
        for batch in batches:  # each window is its own representative
            values = batch.column(4)
            hashes = np.frombuffer(b"".join(values.to_pylist()), "<i8")
            sizes = pc.binary_length(values).to_numpy().astype(np.int64) // 8
            row = np.repeat(np.arange(len(sizes)), sizes)
            starts = batch.column(3).to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids, versions = (batch.column(i).take(pa.array(row)) for i in (1, 2))
            alone = pa.array([x.tobytes() for x in hashes], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(hashes), ids, versions, pa.array(starts), alone], batch.schema.names)

    found = materialize(docs.sparkSession, docs.select("doc_id", "version", "text").mapInArrow(runs, RUN_SCHEMA), "runs")
    common = materialize(docs.sparkSession, found.groupBy("key").count().where(F.col("count") > COMMON).select("key"), "common_keys")
    if not common.isEmpty():
        alone = found.join(common, "key", "left_semi").select(found.columns).mapInArrow(single, RUN_SCHEMA)
        found = found.join(common, "key", "left_anti").select(found.columns).union(alone)
    ordered = found.repartition("key").sortWithinPartitions("key", F.col("doc_id").asc_nulls_last(), "version", "start")
    return ordered.mapInArrow(firsts, "doc_id long, version long, start long, firsts long")


def _mark_firsts(runs: pa.Table) -> pa.RecordBatch:
    """Which windows of each run are the first with their hash and key, in the order of the rows."""
    runs = runs.combine_chunks()
    keys = runs["key"].to_numpy()
    values = runs["hashes"].combine_chunks()
    lengths = pc.binary_length(values).to_numpy().astype(np.int64) // 8
    hashes = np.frombuffer(b"".join(values.to_pylist()), "<u8")
    owner = np.repeat(np.arange(len(keys)), lengths)
    order = np.lexsort((hashes, keys[owner]))  # stable: equal ones stay in the order of their places
    first = np.ones(len(order), bool)
    first[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (keys[owner[order[1:]]] != keys[owner[order[:-1]]])
    place = np.arange(len(order)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    bits = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(bits, owner[order[first]], np.int64(1) << place[order[first]])
    return pa.RecordBatch.from_arrays([*(runs[name].combine_chunks() for name in ("doc_id", "version", "start")), pa.array(bits)], ["doc_id", "version", "start", "firsts"])


def _kept_words(windows: Windows, sketch: Sketch, places: pa.Array, begins: np.ndarray, width: int) -> np.ndarray:
    """For each word of some texts whether it stays; ``places`` lists the first windows of each text."""
    words = int(windows.counts.sum())
    sizes = pc.fill_null(pc.list_value_length(places), 0).to_numpy().astype(np.int64)
    runs = places.flatten()
    start = runs.field("start").to_numpy() + np.repeat(begins, sizes)
    bits = np.unpackbits(runs.field("firsts").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    run, bit = np.nonzero(bits)
    first = np.zeros(words, bool)
    first[start[run] + bit] = True
    gone = windows.start[sketch.may_repeat(windows.keys)]
    gone = gone[~first[gone]]
    covered = np.bincount(gone, minlength=words + 1) - np.bincount(gone + width, minlength=words + 1)
    return np.cumsum(covered[:words]) == 0


def _chosen_words(text: bytes, kept: np.ndarray) -> bytes:
    """The words of a text that stay, one space apart."""
    found, at = [], 0
    for words in words_of(text):
        found += compress(words, kept[at : at + len(words)].tolist())
        at += len(words)
    return b" ".join(found)


def remove_repeats(spark: SparkSession, docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``text``) of every document, its text without repeated passages.

    A word goes if it lies in a window of ``width`` words that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Windows are judged on the
    input, not on what is left. Words are parted by ASCII white space and come out one
    space apart. NULL and empty texts have no words. Documents without an id come after
    all others. Rows that share an id are one document if their texts are equal, and then
    each has the same result; else one of the texts comes before the other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    sketch = spark.sparkContext.broadcast(count_sequences(rows, width))
    marked = materialize(spark, first_places(rows, sketch, width), "first_places").where("firsts != 0")
    places = marked.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "firsts")).alias("places"))
    places = places.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "places")
    joined = rows.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")

    def shortened(batches):
        for batch in batches:
            for at, stop, texts in _pieces(batch.column(2)):
                windows = find_windows(texts, width)
                begins = np.cumsum(windows.counts) - windows.counts
                kept = _kept_words(windows, sketch.value, batch.column(1)[at:stop], begins, width)
                removed = np.diff(np.concatenate([[0], np.cumsum(~kept)])[np.append(begins, len(kept))])
                left = [_chosen_words(text, kept[begin : begin + count]) for text, begin, count in zip(texts, begins, windows.counts)]
                columns = [batch.column(0)[at:stop], pa.array(windows.counts), pa.array(removed), pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return joined.select("doc_id", "places", "text").mapInArrow(shortened, "doc_id long, n_words long, n_removed long, text string")
