"""Summary jobs: each reads a table folder and returns one result DataFrame.

These are the entry points a scheduler or notebook calls with a SparkSession and
the folder holding the platform tables (``courses.parquet``, ``purchases.parquet``,
``instructors.parquet``, ``learners.parquet`` ...).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import summary as S
from coursecast.plans.outputs import run_folder
from coursecast.sources.tables import read_table


def load_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course summary built from the folder's tables."""
    return S.course_summary(
        read_table(spark, data_dir, "courses"),
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "instructors"),
    )


def build_course_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one row per catalogue course with enrollments, revenue and primary instructor.

    The table goes to ``output``, which must not exist yet, or to a new folder for
    this run, so a refresh leaves the table of the last one whole.
    """
    path = output or os.path.join(run_folder(spark, "build_course_summary"), "course_summary")
    load_course_summary(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def build_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: courses, enrollments, revenue and per-course means, ranked by revenue."""
    return S.category_summary(load_course_summary(spark, data_dir))


def course_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course id of the purchase feed: enrollments, revenue, mean amount, distinct learners."""
    return S.course_metrics(read_table(spark, data_dir, "purchases"))


def primary_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course id of the purchase feed: the instructor credited most often."""
    return S.primary_teacher(read_table(spark, data_dir, "purchases"))


def category_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: mean revenue, enrollments and price over all its courses."""
    return S.category_benchmarks(load_course_summary(spark, data_dir))


def category_enrollment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by total enrollments."""
    return S.category_enrollment_ranking(load_course_summary(spark, data_dir))


def unsold_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: courses that never sold, and how many of them are paid."""
    return S.unsold_courses(read_table(spark, data_dir, "courses"), read_table(spark, data_dir, "purchases"))


def instructor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor: credited sales and revenue, courses sold and courses led, ranked by revenue."""
    return S.instructor_summary(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "courses"),
        read_table(spark, data_dir, "instructors"),
    )
