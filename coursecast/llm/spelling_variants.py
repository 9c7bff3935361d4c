"""Grouping spelling variants: words of a vocabulary that are one edit apart.

An edit changes one half of a word at most, so the other half stands in both words.
Words are dealt to tasks by either half, and each task indexes its words with an
FM-index: one over the words read backwards, one over the words as they are. The
first finds words by their first half and goes on to the right, the second by their
last half and goes on to the left; on the way one error is allowed. What remains at
each step is a range of suffix ranks, not a list of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.common import slices, text_bytes
from coursecast.plans.outputs import materialize

PIECE = 2 << 20  # bytes of text read at once
COUNTED_WORDS = 300_000  # distinct words that a task counts before it passes them on
GROUP_WORDS = 50_000  # words that share the exact part; larger groups are split by more of it
TASK_WORDS = 100_000
BRANCHES = 1 << 20  # followed at once


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """(``word``, ``n``): runs of letters (A to Z and U+00C0 to U+00FF), A to Z in lower case, and how often they occur.

    Only words of at least ``least_length`` letters that occur ``least_count`` times. A
    NULL text has none.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def counts(batches):
        found: Counter[str] = Counter()
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            for first, stop in slices(lengths, PIECE):
                found.update(pattern.findall(b"\n".join(text_bytes(batch.column(0)[first:stop])).lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    words = docs.select(text_col).mapInArrow(counts, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class SuffixRanks:
    """An FM-index of delimited words: ranges of suffix ranks, narrowed by one more letter on the left.

    ``letters`` holds all words, each followed by a zero.
    """

    def __init__(self, letters: np.ndarray):
        self.size, self.kinds = len(letters), int(letters.max(initial=0)) + 1
        order = suffix_order(letters)
        self.before = letters[order - 1]  # the letter on the left of each suffix
        self.rows = np.argsort(self.before, kind="stable")
        self.steps = self.before[self.rows] * (self.size + 1) + self.rows
        self.words = (np.cumsum(letters == 0) - (letters == 0))[order]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the suffixes that start with ``letter`` and go on with those of the given ranges."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range number, letter) for the distinct letters on the left of each range; no delimiters."""
        owner, row = _spread(low, high - low)
        found = np.unique(owner * self.kinds + self.before[row])
        found = found[found % self.kinds > 0]
        return found // self.kinds, found % self.kinds

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range number, word number) where a range holds a word from its very start."""
        first, stop = self.extend(np.zeros(len(low), np.int64), low, high)
        there = np.flatnonzero(stop > first)
        return there, self.words[self.rows[first[there]]]


def _spread(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, number) for the ``sizes`` numbers from ``first`` on of each owner."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (first - np.cumsum(sizes) + sizes)[owner]


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """Places of a text of delimited words in the order of what follows up to the delimiter; equal ones in text order."""
    ends = np.flatnonzero(letters == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(letters))  # letters up to the delimiter
    bits = int(letters.max(initial=1)).bit_length()
    key, width = np.zeros(len(letters), np.int64), 62 // bits
    for ahead in range(width):
        inside = np.flatnonzero(left > ahead)
        key[inside] |= letters[inside + ahead] << bits * (width - 1 - ahead)
    order = np.argsort(key, kind="stable")
    while width < left.max(initial=0):  # twice the letters in each round
        ordered = key[order]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        more, inside = np.zeros_like(key), np.flatnonzero(left > width)
        more[inside] = rank[inside + width]
        key = rank * (len(letters) + 1) + more
        order, width = np.argsort(key, kind="stable"), 2 * width
    return order


def one_edit_pairs(words: list[str], asked: np.ndarray, first: np.ndarray, last: np.ndarray, leftwards: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(entry of ``asked``, word number) for words that come from an asked word by one change or insertion.

    ``asked`` are word numbers. The edit lies at a letter from ``first`` up to ``last``,
    counted in reading direction: from the right end when reading ``leftwards``. An
    insertion that could stand at several places counts at the rightmost one.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    known = np.zeros(int(points.max(initial=0)) + 1, np.int64)
    known[points] = 1
    points = np.cumsum(known)[points]  # numbered from 1
    forward = np.zeros(len(points) + len(words), np.int64)  # in reading direction, each with a zero after it
    begins = np.cumsum(lengths + 1) - lengths - 1
    owner, place = _spread(begins, lengths)
    mirrored = begins[owner] + lengths[owner] - 1 - (place - begins[owner])
    backward = forward.copy()
    forward[mirrored if leftwards else place] = points
    backward[place if leftwards else mirrored] = points
    index = SuffixRanks(backward)
    starts, lengths = begins[asked], lengths[asked]

    def finish(entry, low, high, at):
        while len(entry):  # the rest of each word stands as it is
            done = lengths[entry] == at
            found, word = index.whole_words(low[done], high[done])
            yield entry[done][found], word
            entry, low, high = entry[~done], low[~done], high[~done]
            low, high = index.extend(forward[starts[entry] + at], low, high)
            there = low < high
            entry, low, high, at = entry[there], low[there], high[there], at + 1

    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(words))
    going, at = np.arange(len(asked)), 0
    while len(going):
        trying = going[(at >= first[going]) & ((at < last[going]) | (at == lengths[going]))]
        # words with the same range so far share what can follow
        ranges, shared = np.unique(low[trying] * (index.size + 1) + high[trying], return_inverse=True)
        owner, letter = index.letters_before(*np.divmod(ranges, index.size + 1))
        child_low, child_high = index.extend(letter, *(x[owner] for x in np.divmod(ranges, index.size + 1)))
        children = np.bincount(owner, minlength=len(ranges))
        child_first = np.cumsum(children) - children
        for some, stop in slices(children[shared], BRANCHES):
            own, child = _spread(child_first[shared[some:stop]], children[shared[some:stop]])
            entry = trying[some:stop][own]
            ahead = forward[starts[entry] + at]  # zero at the end of the word
            changed = (ahead > 0) & (ahead != letter[child])
            right = forward[starts[entry] + at - 1] if leftwards else ahead
            inserted = (right != letter[child]) & ((at > first[entry]) | (not leftwards))
            yield from finish(entry[changed], child_low[child[changed]], child_high[child[changed]], at + 1)
            yield from finish(entry[inserted], child_low[child[inserted]], child_high[child[inserted]], at)
        going = going[(at < lengths[going]) & (at < last[going])]
        low[going], high[going] = index.extend(forward[starts[going] + at], low[going], high[going])
        going, at = going[low[going] < high[going]], at + 1


def _near_in_task(words: np.ndarray, counts: np.ndarray, group: np.ndarray, shorter: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """For each word of a task's groups the number of words near it, and the most frequent one."""
    names, number = np.unique(words, return_inverse=True)  # in code-point order
    n = np.zeros(len(names), np.int64)
    n[number] = counts
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    _, own, size = np.unique(group, return_inverse=True, return_counts=True)
    pairs = []
    for leftwards in (False, True):
        side = (size[own] > 1) & (((first == 0) & (last < shorter)) == leftwards)
        there, among = np.unique(number[side], return_inverse=True)
        ask = np.flatnonzero(lengths[side] == shorter[side])
        low, high = first[side][ask], last[side][ask]
        if leftwards:
            low, high = lengths[side][ask] - high, lengths[side][ask] - low
        for entry, found in one_edit_pairs(names[there].tolist(), among[ask], low, high, leftwards):
            asked, found = there[among[ask[entry]]], there[found]
            longer = np.fromiter(map(len, names[found]), np.int64, len(found)) > np.fromiter(map(len, names[asked]), np.int64, len(found))
            pairs += [(asked, found), (found[longer], asked[longer])]
    word, near = (np.concatenate([pair[i] for pair in pairs]) if pairs else np.zeros(0, np.int64) for i in (0, 1))
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    own, at, found = np.unique(word, return_index=True, return_counts=True)
    best = near[at]
    return pa.RecordBatch.from_arrays([pa.array(names[own], pa.string()), pa.array(found), pa.array(n[best]), pa.array(names[best], pa.string())], ["word", "n_near", "near_n", "near"])


def _with_group(parts: DataFrame) -> DataFrame:
    """Adds ``group``: a hash of what words with an edit between ``first`` and ``last`` have in common."""
    kept = F.substring("word", F.lit(1), F.col("first")), F.expr("right(word, shorter - last)")
    return parts.withColumn("group", F.xxhash64("shorter", "first", "last", *kept))


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(``word``, ``n_near``, ``near``, ``near_n``) of the words that have others one edit away.

    ``words`` has distinct words and their counts ``n``. An edit is one letter inserted,
    deleted or changed; ``near`` is the most frequent such word, of equally frequent ones
    the first in code-point order. Words are grouped by the length of the shorter word of
    a pair and one of its halves. A group of over 50,000 words is split by which half of
    the other half is the same too, and so on, so that no task gets a large one.
    """
    length = F.char_length("word")
    parts = words.where(length > 0).withColumn("shorter", F.explode(F.array(length, length - 1))).where("shorter > 0")
    half = F.floor(F.col("shorter") / 2).cast("int")
    ranges = F.array(F.struct(F.lit(0).alias("first"), half.alias("last")), F.struct(half.alias("first"), F.col("shorter").alias("last")))
    parts = parts.withColumn("range", F.explode(ranges)).select("word", "n", "shorter", "range.first", "range.last").where("first < last")
    while True:
        parts = materialize(spark, _with_group(parts), "word_parts")
        large = parts.where("last - first > 1").groupBy("group").count().where(F.col("count") > GROUP_WORDS).select("group")
        if large.isEmpty():
            break
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        ranges = F.array(F.struct("first", middle.alias("last")), F.struct(middle.alias("first"), "last"))
        split = parts.join(large, "group", "left_semi").withColumn("range", F.explode(ranges))
        columns = ("word", "n", "shorter")
        parts = parts.join(large, "group", "left_anti").select(*columns, "first", "last").union(split.select(*columns, "range.first", "range.last"))

    def near(batches):
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            words = np.array(table["word"].to_pylist(), object)
            yield _near_in_task(words, *(table[name].to_numpy() for name in ("n", "group", "shorter", "first", "last")))

    tasks = parts.count() // TASK_WORDS + 1
    found = parts.repartition(tasks, "group").mapInArrow(near, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def group_variants(spark: SparkSession, words: DataFrame, times: int = 10) -> DataFrame:
    """(``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) of every word of a vocabulary with counts ``n``.

    A word is a variant of its most frequent near word if that one is at least ``times``
    as frequent; that is its ``form``, else NULL. ``root`` is where following the forms
    ends, the word itself if it has none. An empty vocabulary gives no rows.
    """
    words = materialize(spark, words.select("word", "n"), "vocabulary")
    near = words.join(near_words(spark, words), "word", "left")
    is_variant = F.coalesce(F.col("near_n") >= times * F.col("n"), F.lit(False))
    judged = near.select(
        "word", F.when(is_variant, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_variant, F.col("near_n")).alias("form_n")
    )
    judged = materialize(spark, judged, "variants")
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round follows twice as many forms; each form is ``times`` as frequent, so there are few
        roots = materialize(spark, roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root")
        if moved.isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
