"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm import (
    decontamination,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    token_store,
    url_filter,
    vector_codes,
)
from coursecast.llm.common import table
from coursecast.plans.outputs import materialize
from coursecast.session import fresh_path

TOKENIZER, END_ID = "word_bpe_49k.json", 2
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(spark, table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    found = near_duplicates.near_duplicates(spark, table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    rated = quality_rules.quality_rules(spark, table(spark, data_dir, "documents"))
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return rated.select(*first, "failure_rate")


def store_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of the documents to a new store and list its documents as read back."""
    path = fresh_path(spark, "tokens")
    token_store.write_store(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    stored = token_store.read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = token_store.with_global_start(materialize(spark, stored, "stored_documents"))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32", "shard", "position")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the written token store."""
    return store_tokens(spark, table(spark, data_dir, "documents"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), trees)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license phrases and notices."""
    found = licenses.license_spans(table(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda span: span["exact"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    starts = F.transform(phrases, lambda span: span["first"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts and a checksum of those found by pattern, and all spans."""
    docs = table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit_random_strings(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being low in quality or toxic, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    model = quality_classifier.fit_quality(docs, table(spark, data_dir, "labels"))
    return quality_classifier.judge_quality(spark, docs, model)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding's code, its error, that of all with its label, and a checksum of the codebooks."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.col("label").alias("label"), F.col("embedding").alias("vector"))
    books = vector_codes.fit_codebooks(vectors)
    coded = materialize(spark, vector_codes.encode_vectors(vectors, books), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, how many of them repeat an earlier passage, and a checksum of the others."""
    left = repeated_passages.remove_repeats(spark, table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
