"""Dashboard jobs: filters, headline figures, rankings, previews and chart views.

Filter parameters follow one rule everywhere: a list of exact values per field
(``None`` for no filter, an empty list passes nothing) and an inclusive price
range (``None`` for unbounded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import reports as R
from coursecast.plans.summaries import load_course_summary
from coursecast.sources.tables import load_tables, read_table


def dashboard_kpis(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Total revenue, enrollments, mean price and course count of the filtered courses."""
    return R.kpis(R.filter_courses(load_course_summary(spark, data_dir), **filters))


def dashboard_category_totals(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Revenue and enrollments per category of the filtered courses, ranked by revenue."""
    return R.dashboard_category_totals(R.filter_courses(load_course_summary(spark, data_dir), **filters))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories, levels and types, and the price range, for the filter widgets."""
    return R.filter_domains(read_table(spark, data_dir, "courses"))


def filter_courses(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """The course summary rows a filter selects."""
    return R.filter_courses(load_course_summary(spark, data_dir), **filters).select(
        "course_id",
        "course_category",
        "course_type",
        "course_level",
        "course_price",
        "enrollment_count",
        "total_revenue",
    )


def top_courses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-revenue courses."""
    return R.top_courses(load_course_summary(spark, data_dir), k)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n rows by key of each platform table, as text."""
    return R.preview_tables(load_tables(spark, data_dir), n)


def experience_revenue_view(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Instructor experience against revenue, per course."""
    return R.relationship_view(load_course_summary(spark, data_dir), "experience_revenue", **filters)


def price_enrollment_view(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Price against enrollments, per course."""
    return R.relationship_view(load_course_summary(spark, data_dir), "price_enrollment", **filters)


def duration_enrollment_view(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Duration against enrollments, per course."""
    return R.relationship_view(load_course_summary(spark, data_dir), "duration_enrollment", **filters)


def rating_revenue_view(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Course rating against revenue, per course."""
    return R.relationship_view(load_course_summary(spark, data_dir), "rating_revenue", **filters)
