"""Keeping stored tables current: catalogue edits, spellings and monthly purchase batches.

Edits and batches are upserts written as new versions of a Parquet table. The winning edit per
course and the per-course batch totals come out of grouped aggregations (with
map-side partial results), never out of a sort of the whole table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursecast.functions.expressions import EDGE_WHITESPACE, LEVEL_CODES, strip_lower
from coursecast.sources.tables import COURSE_COLUMNS

COURSE_VALUE_FIELDS = tuple(COURSE_COLUMNS.fieldNames())


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Per course id: the edit with the latest revised_at, ties to the greatest revision_id."""
    row = F.struct("revision_id", "revised_at", "is_deleted", *COURSE_VALUE_FIELDS)
    winner = F.max_by(row, F.struct("revised_at", "revision_id"))
    grouped = revisions.groupBy("course_id").agg(winner.alias("_w"))
    return grouped.select(
        "course_id", *[F.col("_w").getField(c).alias(c) for c in ("revision_id", "revised_at", "is_deleted",
                                                                  *COURSE_VALUE_FIELDS)]
    )


def apply_course_revisions(courses: DataFrame, revisions: DataFrame) -> DataFrame:
    """The course table after the winning edits: replaced, inserted or removed.

    Courses without edits keep their values and a NULL ``revised_at``.
    """
    wins = winning_revisions(revisions)
    untouched = courses.join(wins.select("course_id"), "course_id", "left_anti").select(
        "course_id", *COURSE_VALUE_FIELDS, F.lit(None).cast("timestamp_ntz").alias("revised_at")
    )
    edited = wins.where(~F.col("is_deleted")).select("course_id", *COURSE_VALUE_FIELDS, "revised_at")
    return untouched.unionByName(edited)


COURSE_TYPES = ("Free", "Paid")


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode NFC form, which Spark has no function for; NULL stays NULL."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def _known_spelling(column: str, names: tuple[str, ...]) -> Column:
    """The listed name a text spells up to case and outer white space, else the text itself."""
    spelled = F.col(column)
    for name in names:
        spelled = F.when(strip_lower(column) == name.lower(), F.lit(name)).otherwise(spelled)
    return spelled


def category_spellings(courses: DataFrame) -> DataFrame:
    """For each category text its standard spelling: the most frequent among those alike.

    Texts are alike when their NFC forms without outer white space are equal in
    lower case. Only distinct texts with their counts are normalised and compared.
    """
    texts = courses.where(F.col("course_category").isNotNull()).groupBy("course_category").count()
    forms = texts.select("course_category", "count", composed("course_category").alias("_nfc")).select(
        "course_category", "count", F.regexp_replace("_nfc", EDGE_WHITESPACE, "").alias("_form")
    )
    totals = forms.groupBy("_form").agg(F.sum("count").alias("_n"))
    alike = Window.partitionBy(F.lower("_form")).orderBy(F.col("_n").desc(), "_form")
    standard = totals.select("_form", F.first("_form").over(alike).alias("standard_category"))
    return forms.join(standard, "_form").select("course_category", "standard_category")


def standardize_catalogue(courses: DataFrame) -> DataFrame:
    """The courses with one spelling per category, type and level, and ``is_changed``.

    Types and levels other than the known ones stay as they are, and so does NULL.
    """
    spellings = category_spellings(courses).withColumnRenamed("course_category", "_text")
    standard = {
        "course_category": F.col("standard_category"),
        "course_type": _known_spelling("course_type", COURSE_TYPES),
        "course_level": _known_spelling("course_level", tuple(LEVEL_CODES)),
    }
    changed = F.lit(False)
    for column, value in standard.items():
        changed = changed | ~F.col(column).eqNullSafe(value)
    joined = courses.join(spellings, courses["course_category"] == spellings["_text"], "left")
    return joined.withColumn("is_changed", changed).withColumns(standard).drop("_text", "standard_category")


def month_key(ts: str = "recorded_at"):
    """The calendar month of a timestamp as text, e.g. 2024-03."""
    return F.date_format(F.col(ts), "yyyy-MM")


def batch_totals(batch: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per course id (and any ``by`` columns) of a batch: enrollments, revenue, latest record.

    ``batches`` starts at 1: the batch counts once for every course it touches.
    """
    return (
        batch.where(F.col("course_id").isNotNull())
        .groupBy(*by, "course_id")
        .agg(
            F.count("transaction_id").alias("enrollment_count"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .withColumn("batches", F.lit(1).cast("long"))
    )


def merge_totals(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Adds one batch's per-course totals to the stored ones, inserting new courses.

    A union followed by one grouped sum: a single shuffle with map-side partial
    sums, where a full outer join would shuffle and sort both sides.
    """
    columns = ("course_id", "enrollment_count", "total_revenue", "last_recorded_at", "batches")
    both = batch.select(*columns) if stored is None else stored.select(*columns).unionByName(batch.select(*columns))
    return both.groupBy("course_id").agg(
        F.sum("enrollment_count").cast("long").alias("enrollment_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.max("last_recorded_at").alias("last_recorded_at"),
        F.sum("batches").cast("long").alias("batches"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

APPLY_COURSE_REVISIONS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY revised_at DESC, revision_id DESC) AS pos
    FROM course_revisions),
wins AS (SELECT * FROM ranked WHERE pos = 1)
SELECT c.course_id, c.course_name, c.course_category, c.course_type, c.course_level, c.course_price,
       c.course_duration, c.course_rating, CAST(NULL AS TIMESTAMP) AS revised_at
FROM courses c WHERE c.course_id NOT IN (SELECT course_id FROM wins)
UNION ALL
SELECT course_id, course_name, course_category, course_type, course_level, course_price, course_duration,
       course_rating, revised_at
FROM wins WHERE NOT is_deleted
"""

STANDARDIZE_CATALOGUE_SQL = r"""
WITH forms AS (
    SELECT course_id, regexp_replace(nfc_normalize(course_category),
                                     '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') AS form,
           lower(regexp_replace(course_type, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')) AS t,
           lower(regexp_replace(course_level, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')) AS l
    FROM courses),
best AS (
    SELECT lower(form) AS key, form FROM forms WHERE form IS NOT NULL GROUP BY form
    QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY count(*) DESC, form) = 1),
done AS (
    SELECT c.course_id, b.form AS course_category,
           CASE t WHEN 'free' THEN 'Free' WHEN 'paid' THEN 'Paid' ELSE c.course_type END AS course_type,
           CASE l WHEN 'beginner' THEN 'Beginner' WHEN 'intermediate' THEN 'Intermediate'
                  WHEN 'advanced' THEN 'Advanced' ELSE c.course_level END AS course_level
    FROM courses c JOIN forms f USING (course_id) LEFT JOIN best b ON lower(f.form) = b.key)
SELECT d.*, d.course_category IS DISTINCT FROM c.course_category OR d.course_type IS DISTINCT FROM c.course_type
            OR d.course_level IS DISTINCT FROM c.course_level AS is_changed
FROM done d JOIN courses c USING (course_id)
"""

INCREMENTAL_SUMMARY_SQL = """
SELECT course_id, count(transaction_id) AS enrollment_count, coalesce(sum(amount), 0.0) AS total_revenue,
       max(recorded_at) AS last_recorded_at, count(DISTINCT strftime(recorded_at, '%Y-%m')) AS batches
FROM purchases WHERE course_id IS NOT NULL GROUP BY course_id
"""

APPROX_UNIQUE_LEARNERS_EXACT_SQL = """
SELECT course_id, count(DISTINCT user_id) AS unique_users
FROM purchases WHERE course_id IS NOT NULL GROUP BY course_id
"""

STREAM_COURSE_TOTALS_SQL = """
SELECT course_id, count(transaction_id) AS enrollment_count, coalesce(sum(amount), 0.0) AS total_revenue
FROM purchases WHERE course_id IS NOT NULL GROUP BY course_id
"""

FIRST_DELIVERIES_SQL = """
SELECT transaction_id, user_id, course_id, transaction_date, amount, payment_method, teacher_id, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY recorded_at NULLS FIRST, user_id NULLS FIRST, course_id NULLS FIRST,
                                            transaction_date NULLS FIRST, amount NULLS FIRST,
                                            payment_method NULLS FIRST, teacher_id NULLS FIRST) AS pos
      FROM purchases WHERE transaction_id IS NOT NULL)
WHERE pos = 1
"""

DAILY_CATEGORY_REVENUE_SQL = """
WITH rows AS (
    SELECT p.*, c.course_category,
           p.recorded_at > CAST(p.transaction_date AS TIMESTAMP) + INTERVAL 7 DAY AS late
    FROM purchases p JOIN courses c ON p.course_id = c.course_id
    WHERE p.transaction_date IS NOT NULL)
SELECT transaction_date, course_category,
       count(transaction_id) FILTER (WHERE NOT late) AS purchases,
       coalesce(sum(amount) FILTER (WHERE NOT late), 0.0) AS revenue,
       count(*) FILTER (WHERE late) AS late_rows
FROM rows GROUP BY transaction_date, course_category
"""
