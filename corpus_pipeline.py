"""The corpus pipeline: from raw documents to a mixed, tokenized training set.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame;
between stages the documents are stored as Parquet in the shared folder, so a lost
executor repeats one stage at most. All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm import decontamination, language_id, mixing, near_duplicates, queries
from coursecast.llm.common import table
from coursecast.plans.outputs import materialize


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach.

    Texts without letters go, and texts that every known language describes worse
    than plain bytes, eight bits each.
    """
    trees = language_id.fit_languages(docs)
    judged = docs.select(F.struct("*").alias("document"), language_id.language_of(docs, trees).alias("judged"))
    return judged.where((F.col("judged.lang_pred") != language_id.UNKNOWN) & (F.col("judged.bits_per_byte") < 8)).select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(spark, docs, shingle_words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return decontamination.without_leaks(docs, table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of all sources by target weight, each as often as the mix takes it."""
    return mixing.repeat_by_mix(spark, docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token store of the mix, listed document by document."""
    return queries.store_tokens(spark, docs)


STAGES = [
    ("language identification", with_known_language),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token store", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the listing of the token store."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
