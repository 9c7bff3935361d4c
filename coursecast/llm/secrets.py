"""Secrets in texts: credential patterns, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers and words, are trained from labelled samples. A long token is reported
if its log-likelihood ratio says random. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.common import bounded_sample, text_bytes

# all characters are ASCII, so the patterns work on UTF-8 bytes as on characters
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
SYMBOLS = np.full(256, len(ALPHABET), np.int64)
SYMBOLS[np.frombuffer(ALPHABET, np.uint8)] = np.arange(len(ALPHABET))
SIZE = len(ALPHABET) + 1
RANDOM_SETS = (b"0123456789abcdef", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ALPHABET[:62], ALPHABET[:64])


def _pairs(value: bytes) -> np.ndarray:
    symbols = SYMBOLS[np.frombuffer(value, np.uint8)]
    return symbols[:-1] * SIZE + symbols[1:]


def pattern_spans(text: bytes) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) in bytes, leftmost and without overlap for each kind."""
    found = [(*m.span(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [(*m.span(), "access", m.start()) for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex", m.start()) for m in HEX.finditer(text)]


@dataclass(frozen=True)
class RandomStrings:
    """``ratio``: for each pair of characters, how much likelier it is in random strings (natural logarithm)."""

    ratio: np.ndarray
    least: float

    def is_random(self, token: bytes) -> bool:
        return float(self.ratio[_pairs(token)].sum()) > self.least


def fit_random_strings(docs: DataFrame, most_documents: int = 10_000, odds: float = 1e6, id_col: str = "doc_id", text_col: str = "text") -> RandomStrings:
    """Character models from a sample of at most about ``most_documents`` documents.

    The patterns label the samples: the secrets they find are random strings, all
    other runs of letters and digits are ordinary. Uniform strings over the usual
    alphabets of keys stand in for kinds of secrets that the sample lacks. A token
    is random if the ratio outweighs ``odds`` to one against it.
    """

    def count(batches):
        for batch in batches:
            counts = np.zeros((2, SIZE * SIZE), np.int64)
            for text in text_bytes(batch.column(0)):
                spans = sorted((begin, end) for _, end, _, begin in pattern_spans(text))
                at = 0
                for begin, end in [*spans, (len(text), len(text))]:
                    counts[0] += np.bincount(_pairs(text[at:begin]), minlength=SIZE * SIZE) if begin - at > 1 else 0
                    counts[1] += np.bincount(_pairs(text[begin:end]), minlength=SIZE * SIZE) if end - begin > 1 else 0
                    at = max(at, end)
            kind, pair = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(counts[kind, pair])], ["kind", "pair", "n"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    sample = bounded_sample(texts, most_documents).select("text")
    counts: pd.DataFrame = sample.mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros((2, SIZE, SIZE))
    pairs.reshape(2, -1)[counts.kind.to_numpy(int), counts.pair.to_numpy(int)] = counts.n
    pairs[:, -1], pairs[:, :, -1] = 0, 0  # pairs within a token only
    for letters in RANDOM_SETS:
        own = SYMBOLS[np.frombuffer(letters, np.uint8)]
        pairs[1][np.ix_(own, own)] += 4000 / len(letters) ** 2
    followers = pairs.sum(1, keepdims=True) + 0.5  # a character hardly seen is followed like any other
    pairs += 3 * followers / followers.sum(2, keepdims=True)
    chances = pairs / pairs.sum(2, keepdims=True)
    return RandomStrings(np.log(chances[1] / chances[0]).ravel(), float(np.log(odds)))


def find_secrets(docs: DataFrame, model: RandomStrings, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``spans``): an array of ``kind``, ``start`` and ``end`` for every document.

    Spans are ordered by start, then kind. A random token that a pattern's span
    touches is not reported again. NULL and empty texts have no spans; every row
    gives one row.
    """

    def spans_of(text: bytes) -> list[dict]:
        found = [span[:3] for span in pattern_spans(text)]
        known = list(found)
        for match in TOKEN.finditer(text):
            if model.is_random(match[0]) and not any(a < match.end() and match.start() < b for a, b, _ in known):
                found.append((*match.span(), "random"))
        found.sort(key=lambda span: (span[0], KINDS.index(span[2])))
        spans, chars, at = [], 0, 0
        for start, end, kind in found:
            chars, at = chars + len(text[at:start].decode()), start
            spans.append({"kind": kind, "start": chars, "end": chars + end - start})
        return spans

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            found = pa.array([spans_of(text) for text in text_bytes(batch.column(1))], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
