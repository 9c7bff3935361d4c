"""Data-quality jobs over the purchase feed and the proposal form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators import audit as AU
from coursecast.operators import quality as Q
from coursecast.operators import profiling as P
from coursecast.operators import summary as S
from coursecast.operators.reports import filter_courses
from coursecast.plans.outputs import materialize, run_folder, write_table
from coursecast.sources.tables import load_tables, read_table


def validate_purchases(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flag every purchase row and store valid rows apart from a quarantine with reasons.

    One write, partitioned by ``is_valid``: ``is_valid=true`` holds the valid
    purchases and ``is_valid=false`` the quarantine. Returns the flagged rows as
    read back from the stored table.
    """
    folder = run_folder(spark, "validate_purchases", output)
    flagged = Q.validate_purchases(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "courses"))
    path = os.path.join(folder, "purchases_checked")
    flagged.write.mode("overwrite").partitionBy("is_valid").parquet(path)
    stored = spark.read.schema(flagged.schema).parquet(path)  # an empty feed leaves no file to infer from
    return stored.select(*Q.PURCHASE_FIELDS, F.col("is_valid").cast("boolean").alias("is_valid"), "reason")


def dedupe_purchases(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per transaction id, its latest delivery; written as a table."""
    folder = run_folder(spark, "dedupe_purchases", output)
    deduped = Q.dedupe_purchases(read_table(spark, data_dir, "purchases"))
    return write_table(spark, deduped, folder, "purchases_deduped")


def validate_proposals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flag proposals that break the form's limits; write the rejected ones."""
    folder = run_folder(spark, "validate_proposals", output)
    proposals = read_table(spark, data_dir, "proposals")
    flagged = write_table(spark, Q.validate_proposals(proposals), folder, "proposals_checked")
    rejected = flagged.where(~F.col("is_valid")).join(proposals, "proposal_id")
    write_table(spark, rejected, folder, "proposals_rejected")
    return flagged


def master_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with course, instructor and learner attributes."""
    t = load_tables(spark, data_dir)
    return Q.master_transactions(t["purchases"], t["courses"], t["instructors"], t["learners"])


def merge_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and null cells of the purchase join and both summaries."""
    t = load_tables(spark, data_dir)
    attributes = [("course_id", t["courses"]), ("teacher_id", t["instructors"]), ("user_id", t["learners"])]
    summary = materialize(spark, S.course_summary(t["courses"], t["purchases"], t["instructors"]), "course_summary")
    category = S.category_summary(filter_courses(summary)).drop("rank")
    shapes = P.joined_shape(t["purchases"], attributes, "master_transactions"), P.table_shape(summary, "course_summary"), P.table_shape(category, "category_summary")
    return shapes[0].unionByName(shapes[1]).unionByName(shapes[2])


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per payment method, spelling variants folded together."""
    return AU.payment_method_mix(read_table(spark, data_dir, "purchases"))


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and status: how purchase amounts relate to the list price and standard discounts."""
    return AU.discount_audit(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "courses"))


def learner_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue of the learner sheet: affected rows and learner ids."""
    return AU.learner_quality(read_table(spark, data_dir, "learners"))
