"""Document quality from a text classifier and the record of the site it comes from.

A classifier gives each document the chance that it is bad (low quality or toxic).
Sites are judged at two levels, host and part of the host, by the mean chance of
their documents, shrunk towards the level above: a part with few documents takes
after its host, a small host after the whole corpus. The document's own evidence is
then combined with the record of its site by Bayes' rule.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.common import bounded_sample, text_bytes
from coursecast.llm.rates import shrunken_rates
from coursecast.plans.outputs import materialize

EDGES = b".,;:!?\"'()"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#*$%&|<>!{}[]=~^\\"
STYLES = 7


def _words(text: bytes) -> list[bytes]:
    return [word.strip(EDGES) for word in text.lower().split()]


def _styles(text: bytes, words: list[bytes]) -> list[float]:
    """How a text is written: shares of capitals, marks, digits, repeated words and lines, and its length."""
    size, lines = max(len(text), 1), [line for line in text.split(b"\n") if line.strip()]
    return [
        1 - len(text.translate(None, UPPER)) / size,
        min(1.0, 10 * (1 - len(text.translate(None, MARKS)) / size)),
        1 - len(text.translate(None, b"0123456789")) / size,
        sum(map(eq, words, words[1:])) / max(len(words), 1),
        1 - len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1) if len(words) > 3 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1),
        1 / (1 + len(words) / 20),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Logistic models over style measures and the presence of telling words, one for each fault."""

    words: dict[bytes, int]
    weights: np.ndarray  # fault x (1 + styles + words)

    def features(self, text: bytes) -> tuple[list[float], list[int]]:
        words = _words(text)
        return _styles(text, words), [self.words[word] for word in self.words.keys() & set(words)]

    def chance_bad(self, text: bytes) -> float:
        """The chance of any fault."""
        styles, words = self.features(text)
        score = self.weights[:, 0] + self.weights[:, 1 : 1 + STYLES] @ np.array(styles) + self.weights[:, [1 + STYLES + w for w in words]].sum(1)
        return float(1 - np.prod(1 / (1 + np.exp(np.clip(score, -30, 30)))))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the first column is the intercept."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - y) + ridge * weights
        step = np.linalg.solve((x.T * (chance * (1 - chance) + 1e-9)) @ x + np.diag(ridge), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 6_000, most_words: int = 400) -> QualityModel:
    """Learn from at most about ``most_documents`` labelled documents.

    ``labels`` has ``doc_id``, ``quality`` (0: low) and ``toxic`` (1: toxic). The words
    kept are those whose presence differs most between labels, at most ``most_words``
    for each fault. A table without labels gives a model that finds no fault.
    """
    faults = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0).cast("int")).alias("low"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    ).na.drop()
    chosen = bounded_sample(faults, most_documents)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "low", "toxic")
    sample = materialize(docs.sparkSession, sample, "labelled_texts")

    def presence(batches):
        for batch in batches:
            counts: Counter = Counter()
            for text, *found in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts.update((word, *found) for word in set(_words(text)))
                counts[None, *found] += 1
            if counts:
                word, low, toxic = zip(*counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word, pa.binary()), pa.array(low, pa.int64()), pa.array(toxic, pa.int64()), pa.array(counts.values(), pa.int64())],
                    ["word", "low", "toxic", "n"],
                )

    counted = sample.mapInArrow(presence, "word binary, low long, toxic long, n long")
    counted = counted.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("low")).alias("low"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    counts = counted.where("n >= 5").toPandas()
    total = counts[counts.word.isna()]
    if total.empty:
        return QualityModel({}, np.array([[-30.0] + [0.0] * STYLES]))
    counts, total = counts[counts.word.notna()], total.iloc[0]
    telling: set[bytes] = set()
    for fault in ("low", "toxic"):
        share = total[fault] / total.n
        apart = (counts[fault] - share * counts.n).abs() / np.sqrt(share * (1 - share) * counts.n + 0.5)
        telling.update(bytes(word) for word in counts.word[apart.sort_values(ascending=False, kind="stable").index[:most_words]] if word)
    model = QualityModel({word: i for i, word in enumerate(sorted(telling))}, np.zeros((2, 0)))

    def measure(batches):
        for batch in batches:
            styles, words = zip(*map(model.features, text_bytes(batch.column(0))))
            yield pa.RecordBatch.from_arrays([pa.array(styles), pa.array(words, pa.list_(pa.int64())), *batch.columns[1:]], ["styles", "words", "low", "toxic"])

    rows: pd.DataFrame = sample.mapInArrow(measure, "styles array<double>, words array<long>, low int, toxic int").toPandas()
    x = np.zeros((len(rows), 1 + STYLES + len(model.words)))
    x[:, 0], x[:, 1 : 1 + STYLES] = 1, np.stack(rows.styles)
    for i, words in enumerate(rows.words):
        x[i, 1 + STYLES + np.asarray(words, int)] = 1
    return QualityModel(model.words, np.stack([_logistic(x, rows[fault].to_numpy(float)) for fault in ("low", "toxic")]))


def _logit(chance: Column) -> Column:
    inside = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(inside / (1 - inside))


def judge_quality(spark: SparkSession, docs: DataFrame, model: QualityModel, host: str = "source", part: str = "lang", worst: float = 0.5) -> DataFrame:
    """(``doc_id``, ``evidence``, ``host_rate``, ``part_rate``, ``chance_bad``, ``kept``) of every document.

    ``host`` and ``part`` name the columns of the site and of its part (for web
    pages the host and the first folder of the path). NULL is a site of its own.
    NULL and empty texts are judged as texts without words. Every row gives one row.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            chances = pa.array([shared.value.chance_bad(text) for text in text_bytes(batch.column(3))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], chances], ["doc_id", "host", "part", "evidence"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), F.col(part).cast("string").alias("part"), "text")
    scored = materialize(spark, rows.mapInArrow(score, "doc_id long, host string, part string, evidence double"), "evidence")
    count, bad = F.count("*").alias("n"), F.sum("evidence").alias("bad")
    parts = scored.groupBy("host", "part").agg(count, bad)
    hosts = shrunken_rates(parts.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    hosts = hosts.select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    parts = shrunken_rates(parts.join(hosts, F.col("host").eqNullSafe(F.col("_host"))), "host_rate")
    parts = parts.select("_host", F.col("part").alias("_part"), "host_rate", F.col("rate").alias("part_rate"))
    overall = F.broadcast(scored.agg(F.avg("evidence").alias("_overall")))  # one row
    judged = scored.join(parts, F.col("host").eqNullSafe(F.col("_host")) & F.col("part").eqNullSafe(F.col("_part"))).crossJoin(overall)
    odds = _logit(F.col("evidence")) + _logit(F.col("part_rate")) - _logit(F.col("_overall"))
    chance = 1 / (1 + F.exp(-odds))
    return judged.select("doc_id", "evidence", "host_rate", "part_rate", chance.alias("chance_bad"), (chance <= worst).alias("kept"))
