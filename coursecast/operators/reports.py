"""Dashboard reports over the course summary: filters, headline figures, rankings and views.

All of these run on the course summary (one row per course), never on the
purchase feed, so their cost does not grow with the number of purchases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.operators.summary import category_totals


def filter_condition(
    categories: Sequence[str] | None = None,
    levels: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
    price_low: float | None = None,
    price_high: float | None = None,
) -> Column:
    """The dashboard filter as one predicate.

    ``None`` means no filter on that field; an empty list passes nothing; NULL
    values are in no list; the price range is inclusive and a NULL price fails
    any given bound.
    """
    cond = F.lit(True)
    for column, values in (("course_category", categories), ("course_level", levels), ("course_type", types)):
        if values is None:
            continue
        values = list(values)
        cond = cond & (F.col(column).isin(values) if values else F.lit(False))
    if price_low is not None:
        cond = cond & (F.col("course_price") >= F.lit(float(price_low)))
    if price_high is not None:
        cond = cond & (F.col("course_price") <= F.lit(float(price_high)))
    # NULL comparisons drop the row, as the filter requires
    return F.coalesce(cond, F.lit(False))


def filter_courses(summary: DataFrame, **filters) -> DataFrame:
    """The course summary rows the dashboard filter selects."""
    return summary.where(filter_condition(**filters))


def filter_domains(courses: DataFrame) -> DataFrame:
    """The values a dashboard offers: distinct categories, levels, types; the price range."""
    fields = ("course_category", "course_level", "course_type")
    pairs = courses.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    )
    values = (
        pairs.where(F.col("value").isNotNull())
        .distinct()
        .select("field", "value", F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"))
    )
    price = courses.agg(
        F.lit("course_price").alias("field"),
        F.lit(None).cast("string").alias("value"),
        F.min("course_price").alias("low"),
        F.max("course_price").alias("high"),
    )
    return values.unionByName(price)


def kpis(filtered: DataFrame) -> DataFrame:
    """One row of headline figures; 0 where nothing passes or no price is known."""
    return filtered.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("enrollment_count"), F.lit(0)).cast("long").alias("total_enrollments"),
        F.coalesce(F.avg("course_price"), F.lit(0.0)).alias("avg_price"),
        F.count(F.lit(1)).alias("courses"),
    )


def dashboard_category_totals(filtered: DataFrame) -> DataFrame:
    """Revenue and enrollments per category among the filtered courses, by revenue."""
    return category_totals(filtered, by="total_revenue").select(
        "course_category", "total_revenue", "total_enrollments", "rank"
    )


def top_courses(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k courses with the highest revenue, ties to the smaller id.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only k rows, so nothing large reaches one task.
    """
    order = [F.col("total_revenue").desc(), F.col("course_id").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        "course_id",
        "course_name",
        "course_category",
        "course_type",
        "course_price",
        "teacher_name",
        "enrollment_count",
        "total_revenue",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def preview(df: DataFrame, table_name: str, order: Sequence[Column], key: str, n: int = 3) -> DataFrame:
    """The first n rows of a table by key, each as tab-joined text (nulls as ``null``)."""
    text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns])
    head = df.orderBy(*order).limit(n)
    return head.select(
        F.lit(table_name).alias("table_name"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col(key).cast("string").alias("first_key"),
        text.alias("row_text"),
    )


def preview_tables(tables: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """Previews of the four platform tables, unioned."""
    spec = {
        "learners": ("user_id", [F.col("user_id").asc()]),
        "instructors": ("teacher_id", [F.col("teacher_id").asc()]),
        "courses": ("course_id", [F.col("course_id").asc()]),
        "purchases": ("transaction_id", [F.col("transaction_id").asc_nulls_last(), F.col("recorded_at").asc()]),
    }
    parts = [preview(tables[name], name, order, key, n) for name, (key, order) in spec.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Per-course views for relationship charts: id plus the compared columns.
VIEW_COLUMNS = {
    "experience_revenue": (
        "course_id",
        "years_of_experience",
        "total_revenue",
        "teacher_name",
        "course_name",
        "course_type",
        "enrollment_count",
    ),
    "price_enrollment": ("course_id", "course_price", "enrollment_count", "course_level", "course_type"),
    "duration_enrollment": ("course_id", "course_duration", "enrollment_count"),
    "rating_revenue": ("course_id", "course_rating", "total_revenue", "years_of_experience", "course_type"),
}


def relationship_view(summary: DataFrame, name: str, **filters) -> DataFrame:
    """Per-course data for one of the relationship charts, after an optional filter."""
    return filter_courses(summary, **filters).select(*VIEW_COLUMNS[name])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports; ``{summary}`` is the course summary statement.

FILTER_DOMAINS_SQL = """
SELECT field, value, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS high FROM (
    SELECT DISTINCT 'course_category' AS field, course_category AS value FROM courses WHERE course_category IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'course_level', course_level FROM courses WHERE course_level IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'course_type', course_type FROM courses WHERE course_type IS NOT NULL)
UNION ALL
SELECT 'course_price', NULL, min(course_price), max(course_price) FROM courses
"""

KPIS_SQL = """
WITH summary AS ({summary})
SELECT coalesce(sum(total_revenue), 0.0) AS total_revenue,
       CAST(coalesce(sum(enrollment_count), 0) AS BIGINT) AS total_enrollments,
       coalesce(avg(course_price), 0.0) AS avg_price,
       count(*) AS courses
FROM summary
"""

DASHBOARD_CATEGORY_TOTALS_SQL = """
WITH summary AS ({summary}),
grouped AS (
    SELECT course_category, sum(total_revenue) AS total_revenue,
           CAST(sum(enrollment_count) AS BIGINT) AS total_enrollments
    FROM summary WHERE course_category IS NOT NULL GROUP BY course_category)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, course_category) AS INTEGER) AS rank
FROM grouped
"""

FILTER_COURSES_SQL = """
WITH summary AS ({summary})
SELECT course_id, course_category, course_type, course_level, course_price, enrollment_count, total_revenue
FROM summary
"""

TOP_COURSES_SQL = """
WITH summary AS ({summary})
SELECT course_id, course_name, course_category, course_type, course_price, teacher_name,
       enrollment_count, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, course_id) AS INTEGER) AS rank
FROM summary
ORDER BY total_revenue DESC, course_id
LIMIT 5
"""

VIEW_SQL = """
WITH summary AS ({summary})
SELECT {columns} FROM summary
"""
