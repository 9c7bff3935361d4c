"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts up to three bytes long holds how often
each byte followed. A byte that a context has not seen escapes to the next shorter
context. With the counts frozen, the exact code length of a text under each
language is a sum of table entries, and the shortest one names the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.common import bounded_sample

UNKNOWN = "und"
PIECE = 1 << 18  # bytes scored at once
BEFORE = b"\n\n\n"  # what a text's first bytes follow


def _codes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the three before it as one number, and the byte; texts don't see each other."""
    padded = np.concatenate([np.zeros(3, data.dtype), data]).astype(np.int64)
    third, second, last = padded[:-3].copy(), padded[1:-2].copy(), padded[2:-1].copy()
    for part, reach in ((last, 1), (second, 2), (third, 3)):
        for ahead in range(reach):
            at = starts + ahead
            part[at[at < len(data)]] = 0
    return (third * size + second) * size + last, padded[3:]


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths: ``bits[context, byte, language]``, with contexts found by their last three bytes."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # byte -> symbol; 0: a line feed or no byte, last: never seen
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits of each text under each language; ``ends`` are where the texts end in ``data``."""
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        totals, size = np.zeros((len(ends), len(self.languages))), self.bits.shape[1]
        lengths = self.bits.reshape(-1, len(self.languages))
        filled = np.flatnonzero(ends > starts)
        for at in range(0, len(data), PIECE):
            stop = min(at + PIECE, len(data))
            lead = min(at, 3)  # a piece sees the bytes before it
            own = filled[(starts[filled] < stop) & (ends[filled] > at)]
            inside = starts[own][starts[own] >= at - lead] - (at - lead)
            context, symbol = _codes(self.symbols[data[at - lead : stop]], inside, size)
            cost = lengths[self.context[context[lead:]] * size + symbol[lead:]]
            totals[own] += np.add.reduceat(cost, np.maximum(starts[own] - at, 0), axis=0)
        return totals


def count_contexts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(``lang``, ``gram``, ``n``): how often each byte follows each three, packed in one number."""

    def grams(batches):
        for batch in batches:
            found = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                data = np.frombuffer(BEFORE + text, np.uint8).astype(np.int64)
                gram, n = np.unique((data[:-3] << 24) + (data[1:-2] << 16) + (data[2:-1] << 8) + data[3:], return_counts=True)
                found.append(pd.DataFrame({"lang": lang, "gram": gram, "n": n}))
            if found:
                counts = pd.concat(found).groupby(["lang", "gram"], as_index=False).n.sum()
                yield from pa.Table.from_pandas(counts, preserve_index=False).to_batches()

    rows = docs.where(F.col(text_col) != "").select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(counts: pd.DataFrame, most_contexts: int = 16_384) -> ContextTrees:
    """Code lengths from n-gram counts; longer contexts that are too rare are left to their shorter ones."""
    languages = tuple(sorted(counts.lang.unique()))
    seen = np.zeros(256, bool)
    seen[[10, *(counts.gram & 255).unique()]] = True
    symbols = np.full(256, seen.sum(), np.int64)
    order = np.concatenate([[10], np.flatnonzero(seen & (np.arange(256) != 10))])
    symbols[order] = np.arange(len(order))
    size, langs = len(order) + 1, len(languages)
    grams = counts.gram.to_numpy()
    third, second, last, byte = (symbols[grams >> shift & 255] for shift in (24, 16, 8, 0))
    lang, n = np.searchsorted(languages, counts.lang.to_numpy(str)), counts.n.to_numpy()
    context, tables = np.zeros(size**3, np.int32), []

    def code(key: np.ndarray, contexts: np.ndarray, shorter: np.ndarray) -> None:
        """Add the tables of ``contexts``; ``shorter`` has the code lengths of the next shorter ones."""
        where = np.searchsorted(contexts, key)
        ours = np.isin(key, contexts)
        follow = np.zeros((len(contexts), size, langs))
        np.add.at(follow, (where[ours], byte[ours], lang[ours]), n[ours])
        total, kinds = follow.sum(1, keepdims=True), (follow > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            seen_cost = np.log2(total + kinds) - np.log2(follow)
            escape = np.log2(total + kinds) - np.log2(kinds)
        cost = np.where(follow > 0, seen_cost, np.where(total > 0, escape, 0) + shorter)
        tables.append(cost.astype(np.float32))

    code(np.zeros_like(last), np.zeros(1, np.int64), np.full((1, size, langs), 8.0))
    used = 1
    room = most_contexts - size
    for key, width, share in ((last, 1, size), (second * size + last, 2, room // 4), ((third * size + second) * size + last, 3, room - room // 4)):
        keys, inverse = np.unique(key, return_inverse=True)
        often = np.argsort(-np.bincount(inverse, n), kind="stable")[: max(share, 0)]
        keys = np.sort(keys[often])
        below = np.concatenate(tables)[context[keys % size ** (width - 1) if width > 1 else keys * 0]]
        code(key, keys, below)
        for i, own in enumerate(keys.tolist()):
            context[own :: size**width] = used + i
        used += len(keys)
    return ContextTrees(languages, symbols, context, np.concatenate(tables))


def fit_languages(docs: DataFrame, most_documents: int = 1_000, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> ContextTrees:
    """Context trees from at most about ``most_documents`` labelled documents of each language; none from an empty table."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where("lang IS NOT NULL AND text != ''")
    counts = count_contexts(bounded_sample(labelled, most_documents, "lang", "id")).toPandas()
    if counts.empty:
        return ContextTrees((), np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    return build_trees(counts)


def language_of(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> Column:
    """A struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each text of ``docs``.

    ``score`` is the probability of the predicted language if all are equally likely
    beforehand. A NULL text, or one without letters, is ``und`` with score 0; so is any
    text if no language was learned. Equally short codes go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def judge(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        trees = model.value
        names = np.array([*trees.languages, UNKNOWN])
        # the texts lie one after the other in the batch, and are scored there without a copy
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        joined = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        unknown = ~has_letters.to_numpy(zero_copy_only=False)
        if trees.languages:
            bits = trees.code_lengths(joined, offsets[1:] - offsets[0])
        else:
            bits, unknown = 8.0 * np.diff(offsets)[:, None], np.ones(len(texts), bool)
        best, least = bits.argmin(1), bits.min(1)
        chance = 1 / np.exp2(np.minimum(least[:, None] - bits, 0)).sum(1)
        best[unknown], chance[unknown] = len(trees.languages), 0
        columns = [pa.array(names[best], pa.string()), pa.array(chance), pa.array(least / np.maximum(np.diff(offsets), 1))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])

    return judge(F.col(text_col), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``bits_per_byte`` to the documents' other columns than the text."""
    others = [c for c in docs.columns if c != text_col]
    return docs.select(*others, language_of(docs, trees, text_col).alias("_judged")).select(*others, "_judged.*")
