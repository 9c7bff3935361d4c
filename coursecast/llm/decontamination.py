"""Benchmark passages in documents, also when they were edited.

The random walk of Chakraborty, Goldenberg and Koucky reads a string with random
pauses that depend on the characters read. Two strings a few edits apart fall back
into step, so their walks agree in most places: edit distance becomes Hamming
distance. Windows of half to seven tenths of an item's length are read by such walks, in
the items and in the documents. Some places of a walk, chosen at random, make a key;
windows that share a key are compared by their exact edit distance.

Keys are sampled again and again until the wanted share of edited passages is found,
measured on edited copies of the items themselves. Documents are only walked where
enough short byte sequences of the benchmark stand close together; the copies set that
number too.
"""

from __future__ import annotations

import random
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.common import slices, text_bytes

LEAST_ITEM = 24  # bytes; shorter items are looked for word for word
SIZES = [int(LEAST_ITEM * 2 ** (i / 2)) for i in range(10)]  # bytes of the windows, up to 543
STRIDE = 3  # bytes from one window of a document to the next
SHORT = 48  # bytes of windows; edits leave only shorter sequences whole in them
FILTER_BITS, KEY_BITS = 23, 20
SAMPLINGS = 8  # keys from each walk
TRIALS = 400
MOST_WALKS = 64
PIECE = 2 << 20
WINDOWS = 1 << 15  # walked at once
PAIRS = 1 << 20  # of a window and an item, held at once


def normalized(text: bytes) -> bytes:
    """A to Z in lower case, words one space apart."""
    return b" ".join(text.lower().split())


def least_edits(item: bytes, text: bytes) -> int:
    """Fewest insertions, deletions and changes that turn ``item`` into some part of ``text``."""
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    places: dict[int, int] = {}
    for i, byte in enumerate(item):
        places[byte] = places.get(byte, 0) | 1 << i
    up, down, edits = full, 0, len(item)
    best = edits
    for byte in text:  # one column of the distance table at a time, kept as bits
        same = places.get(byte, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = (down | ~(across | up)) & full, up & across
        edits += bool(rise & top) - bool(fall & top)
        best = min(best, edits)
        rise, same = rise << 1 & full, same | down
        up, down = ((fall << 1) | ~(same | rise)) & full, rise & same
    return best


def may_match(item: bytes, text: bytes, edits: int) -> bool:
    """False if more than ``edits`` are needed for sure: each edit breaks at most five sequences of five bytes."""
    there = {text[i : i + 5] for i in range(len(text) - 4)}
    return len({item[i : i + 5] for i in range(len(item) - 4)} - there) <= 5 * edits


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the sequence of ``length`` bytes (8 to 16) that starts at each byte."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    eight = np.zeros(len(data) - 7, np.uint64)
    for shift in range(8):
        part = data[shift : shift + (len(data) - shift) // 8 * 8].view("<u8")
        eight[shift::8] = part[: len(eight[shift::8])]
    with np.errstate(over="ignore"):
        return (eight[:count] ^ (eight[length - 8 :] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)


def _slots(hashes: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def walk_keys(data: np.ndarray, starts: np.ndarray, size: int, samples: int, walk: int) -> np.ndarray:
    """One row of keys for each sampling of a walk through the windows of ``size`` bytes at ``starts``."""
    random_numbers = np.random.default_rng([size, walk])
    steps = size * 3 // 2  # a walk moves on at every second step or so
    moves = random_numbers.integers(0, 2, (steps, 256), np.int64)
    sampled = np.array([random_numbers.choice(steps, samples, replace=False) for _ in range(SAMPLINGS)])
    padded = np.concatenate([data, np.zeros(steps, np.uint8)])
    keys = np.repeat(np.arange(1, SAMPLINGS + 1, dtype=np.uint64)[:, None], len(starts), axis=1)
    at = starts.astype(np.int64)
    for step in range(sampled.max() + 1):
        byte = padded[at]
        for sampling in np.flatnonzero((sampled == step).any(axis=1)):
            with np.errstate(over="ignore"):
                keys[sampling] = (keys[sampling] ^ (byte + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
            keys[sampling] ^= keys[sampling] >> np.uint64(29)
        at += moves[step][byte]
    return keys


@dataclass(frozen=True)
class WindowTable:
    """The keys of one walk through all windows of the items of one size."""

    walk: int
    keys: np.ndarray  # sorted
    items: np.ndarray
    offsets: np.ndarray  # of the windows in their items
    known: np.ndarray  # filter of the keys

    def meet(self, own: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """(window start, item, start of the item) for windows that share a key with an item."""
        sampling, window = np.nonzero(self.known[_slots(own, KEY_BITS)])
        own = own[sampling, window]
        left = np.searchsorted(self.keys, own)
        count = np.searchsorted(self.keys, own, "right") - left
        for first, stop in slices(count, PAIRS):
            n = count[first:stop]
            places = np.arange(n.sum()) + np.repeat(left[first:stop] - np.cumsum(n) + n, n)
            start = np.repeat(starts[window[first:stop]], n)
            yield np.stack([start, self.items[places], start - self.offsets[places]], axis=1)


@dataclass(frozen=True)
class SizeIndex:
    """The items whose windows have one size."""

    size: int
    samples: int
    least: int  # known sequences that a window needs
    tables: list[WindowTable]

    def meet(self, data: np.ndarray, there: np.ndarray) -> Iterator[np.ndarray]:
        """What the tables meet in ``data``, given the number of known sequences before each byte."""
        starts = np.arange(0, len(data), STRIDE)
        starts = starts[_within(there, starts, self.size) >= self.least]
        for at in range(0, len(starts), WINDOWS):
            some = starts[at : at + WINDOWS]
            for table in self.tables:
                yield from table.meet(walk_keys(data, some, self.size, self.samples, table.walk), some)


def _within(there: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    last = len(there) - 1
    return there[np.minimum(starts + size, last)] - there[np.minimum(starts, last)]


@dataclass(frozen=True)
class BenchmarkIndex:
    """A block of benchmark items ready to be looked for."""

    ids: list[int]
    texts: list[bytes]
    most_edits: float
    gram: int
    known: np.ndarray  # filter of the items' sequences of ``gram`` bytes
    sizes: list[SizeIndex]
    short: ahocorasick.Automaton | None  # of the items too short for windows

    def candidates(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """(text, item, start) where an item may stand, in texts that begin at ``begins``."""
        there = _known_before(data, self.gram, self.known)
        found = [np.zeros((0, 3), np.int64)]
        for size in self.sizes:
            for met in size.meet(data, there):
                met[:, 0] = np.searchsorted(begins, met[:, 0], "right") - 1
                found.append(np.unique(met, axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """(text number, item number, edits) of the items found in normalized texts."""
        edits = dict.fromkeys(self._word_for_word(texts), 0)
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        met = self.candidates(data, begins)
        rooms = np.array([int(self.most_edits * len(text)) for text in self.texts])
        apart = (np.diff(met[:, :2], axis=0) != 0).any(axis=1) | (np.diff(met[:, 2]) > rooms[met[1:, 1]])
        firsts = np.flatnonzero(np.concatenate([[len(met) > 0], apart]))  # starts close together are one place
        lasts = np.concatenate([firsts[1:], [len(met)]])[: len(firsts)] - 1
        for (number, item, low), high in zip(met[firsts].tolist(), met[lasts, 2].tolist()):
            if edits.get((number, item)) == 0:
                continue
            wanted, begin, room = self.texts[item], int(begins[number]), int(rooms[item])
            window = texts[number][max(0, low - begin - room) : max(0, high - begin + len(wanted) + 2 * room)]
            if wanted in window:
                count = 0
            elif may_match(wanted, window, room):
                count = least_edits(wanted, window)
            else:
                continue
            if count <= room:
                edits[number, item] = min(count, edits.get((number, item), count))
        return [(number, item, count) for (number, item), count in edits.items()]

    def _word_for_word(self, texts: list[bytes]) -> Iterator[tuple[int, int]]:
        """(text number, item number) of short items with no ASCII letter or digit right before or after them."""
        for number, text in enumerate(texts if self.short else []):
            for last, items in self.short.iter(text.decode("latin-1")):
                around = text[max(0, last - len(self.texts[items[0]])) : last - len(self.texts[items[0]]) + 1] + text[last + 1 : last + 2]
                if not any(chr(byte).isalnum() and byte < 128 for byte in around):
                    yield from ((number, item) for item in items)


def _known_before(data: np.ndarray, gram: int, known: np.ndarray) -> np.ndarray:
    """How many known sequences start before each byte."""
    return np.concatenate([[0], np.cumsum(known[_slots(_grams(data, gram))], dtype=np.int32)])


def edited(text: bytes, edits: int, rng: random.Random) -> bytes:
    """``text`` after random changes, insertions and deletions of single bytes."""
    copy = bytearray(text)
    for _ in range(edits):
        at, width = rng.randrange(len(copy)), rng.randrange(2)
        copy[at : at + width] = bytes([rng.choice(text)] * rng.randrange(1 - width, 2))
    return bytes(copy)


def index_size(size: int, numbers: list[int], texts: list[bytes], gram: int, known: np.ndarray, most_edits: float, recall: float) -> SizeIndex:
    """An index of the items ``numbers``, with as many walks as edited copies of them need to be found."""
    data = np.frombuffer(b"".join(texts[number] for number in numbers), np.uint8)
    lengths = np.array([len(texts[number]) for number in numbers])
    windows = lengths - size + 1
    owners = np.repeat(np.array(numbers, np.int32), windows)
    offsets = (np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)).astype(np.int32)
    starts = np.repeat(np.cumsum(lengths) - lengths, windows) + offsets
    samples = 5 + int(np.log(len(starts)) / np.log(12))  # few windows share a key by chance

    rng = random.Random(size)
    wanted = np.array(rng.choices(numbers, k=TRIALS))
    copies = [edited(texts[item], int(most_edits * len(texts[item])), rng) for item in wanted.tolist()]
    begins = np.cumsum([0, *(len(copy) + size for copy in copies)])
    trials = np.frombuffer(b"".join(bytes(size) + copy for copy in copies) + bytes(size), np.uint8)
    there = _known_before(trials, gram, known)
    middles = np.array([begin + size + max(0, len(copy) - size) // 2 for begin, copy in zip(begins.tolist(), copies)])
    least = int(np.quantile(_within(there, middles, size), (1 - recall) / 4))

    index, missed = SizeIndex(size, samples, least, []), np.ones(TRIALS, bool)
    for walk in range(MOST_WALKS):
        keys = walk_keys(data, starts, size, samples, walk)
        order = np.argsort(keys, axis=None, kind="stable")
        window, filled = order % len(starts), np.zeros(1 << KEY_BITS, bool)
        filled[_slots(keys, KEY_BITS)] = True
        table = WindowTable(walk, keys.ravel()[order], owners[window], offsets[window], filled)
        index.tables.append(table)
        for met in SizeIndex(size, samples, least, [table]).meet(trials, there):
            trial = np.searchsorted(begins, met[:, 0], "right") - 1
            missed[trial[wanted[trial] == met[:, 1]]] = False
        if missed.mean() <= 1 - recall:
            return index
    warnings.warn(f"only {1 - missed.mean():.0%} of the edited benchmark passages of about {size} bytes will be found", stacklevel=2)
    return index


def build_index(items: list[tuple[int, str]], most_edits: float = 0.1, recall: float = 0.97) -> BenchmarkIndex:
    """An index of (id, text) items that finds a share of ``recall`` of the passages with ``most_edits`` of their bytes edited."""
    texts = [normalized((text or "").encode()) for _, text in items]
    by_size: dict[int, list[int]] = {}
    short = ahocorasick.Automaton()
    for number, text in enumerate(texts):
        if len(text) >= LEAST_ITEM:
            by_size.setdefault(max(size for size in SIZES if size <= max(LEAST_ITEM, 0.7 * len(text))), []).append(number)
        elif text:
            word = text.decode("latin-1")
            short.add_word(word, [*short.get(word, []), number])
    short.make_automaton()
    gram = 8 if min(by_size, default=0) < SHORT else 10
    known = np.zeros(1 << FILTER_BITS, bool)
    for numbers in by_size.values():
        for number in numbers:
            known[_slots(_grams(np.frombuffer(texts[number], np.uint8), gram))] = True
    sizes = [index_size(size, numbers, texts, gram, known, most_edits, recall) for size, numbers in sorted(by_size.items())]
    return BenchmarkIndex([i for i, _ in items], texts, most_edits, gram, known, sizes, short if len(short) else None)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.1, block: int = 5_000, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """(``doc_id``, ``item_id``, ``edits``) for every document and benchmark item that stands in it.

    An item may differ in ``most_edits`` of its bytes. The benchmark is the query set:
    it is sent to the tasks in blocks of ``block`` items, and every block is compared
    with all documents. Of the passages with ``most_edits``, about 97% are found; of those
    with fewer edits, nearly all. Items shorter than 24 bytes are found word for word,
    NULL and empty ones never.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema, found = "doc_id long, item_id long, edits long", None
    for index in _indexes(benchmark, most_edits, block, item_id, text_col):

        def search(batches, index=index):
            for batch in batches:
                yield _search_batch(batch, index.value)

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _indexes(benchmark: DataFrame, most_edits: float, block: int, item_id: str, text_col: str) -> Iterator[Broadcast]:
    """Indexes of the benchmark's items for the tasks, ``block`` items at a time."""
    wanted = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    blocks = wanted.count() // block + 1
    for number in range(blocks):
        items = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id", "text")
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([tuple(row) for row in items.collect()], most_edits))


def _search_batch(batch: pa.RecordBatch, index: BenchmarkIndex) -> pa.RecordBatch:
    lengths, rows = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), []
    for first, stop in slices(lengths, PIECE):
        found = index.search([normalized(text) for text in text_bytes(batch.column(1)[first:stop])])
        rows += [(batch.column(0)[first + number].as_py(), index.ids[item], edits) for number, item, edits in found]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["doc_id", "item_id", "edits"])


def _has_item(index: Broadcast, text: Column) -> Column:
    """Whether an item of the index stands in a text."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        numbers = pa.array(np.arange(len(texts)))
        leaks = _search_batch(pa.RecordBatch.from_arrays([numbers, texts], ["doc_id", "text"]), index.value)
        return pc.is_in(numbers, leaks.column(0))

    return found(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.1, block: int = 5_000) -> DataFrame:
    """The documents in which no benchmark item stands, told by their texts alone."""
    for index in _indexes(benchmark, most_edits, block, "item_id", "text"):
        docs = docs.where(~_has_item(index, F.col("text")))
    return docs
