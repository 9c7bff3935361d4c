"""Per-course and per-category summaries: the hub tables of every report and model.

The purchase feed is the only large table. It is aggregated before any join, and
the per-course counts, revenue and the primary-instructor vote come out of one
shuffle keyed by (course, instructor): map-side partial aggregation folds even a
course holding a third of all purchases into one row per instructor and task
before anything crosses the network. Everything after that works on one row per
course or fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COURSE_FIELDS = (
    "course_id",
    "course_name",
    "course_category",
    "course_type",
    "course_level",
    "course_price",
    "course_duration",
    "course_rating",
)

INSTRUCTOR_FIELDS = (
    "teacher_name",
    "teacher_age",
    "teacher_gender",
    "expertise",
    "years_of_experience",
    "teacher_rating",
)

SUMMARY_FIELDS = (*COURSE_FIELDS, "enrollment_count", "total_revenue", "teacher_id", *INSTRUCTOR_FIELDS)


def course_metrics(purchases: DataFrame, distinct_learners: bool = True) -> DataFrame:
    """Per course id in the feed: enrollments, revenue, mean amount, distinct learners.

    Every row counts, repeats included. Enrollments count non-null transaction
    ids; revenue sums non-null amounts (0.0 when there are none).
    """
    aggs = [
        F.count("transaction_id").alias("enrollment_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"),
        F.avg("amount").alias("avg_transaction_amount"),
    ]
    if distinct_learners:
        # one distinct aggregate: Spark first groups by (course, learner) with
        # partial aggregation, so a hot course is pre-reduced before its shuffle
        aggs.append(F.count_distinct("user_id").alias("unique_users"))
    return purchases.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(*aggs)


def course_teacher_counts(purchases: DataFrame) -> DataFrame:
    """(course, instructor) pairs with rows, enrollments and revenue.

    The one shuffle of the purchase feed that both the course metrics and the
    primary-instructor vote are rolled up from.
    """
    return (
        purchases.where(F.col("course_id").isNotNull())
        .groupBy("course_id", "teacher_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("transaction_id").alias("enrollments"),
            F.sum("amount").alias("revenue"),
        )
    )


def _vote(pairs: DataFrame) -> list:
    """Aggregates choosing the most frequent non-null instructor, ties to the smallest id."""
    # order key: non-null ids first, then most rows, then smallest id
    order = F.struct(F.col("teacher_id").isNull(), -F.col("rows"), F.col("teacher_id"))
    winner = F.min_by(F.struct("teacher_id", "rows"), order)
    return [
        winner.getField("teacher_id").alias("teacher_id"),
        F.when(winner.getField("teacher_id").isNull(), F.lit(0))
        .otherwise(winner.getField("rows"))
        .cast("long")
        .alias("sales"),
    ]


def primary_teacher(purchases: DataFrame) -> DataFrame:
    """Per course id in the feed: the instructor credited with most of its rows.

    Ties go to the smallest id; NULL (with 0 sales) when every row lacks one.
    """
    pairs = course_teacher_counts(purchases)
    return pairs.groupBy("course_id").agg(*_vote(pairs))


def course_rollup(purchases: DataFrame) -> DataFrame:
    """Per course id: enrollments, revenue and primary instructor in one pass."""
    pairs = course_teacher_counts(purchases)
    vote = _vote(pairs)
    return pairs.groupBy("course_id").agg(
        F.sum("enrollments").alias("enrollment_count"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        vote[0],
    )


def attach_instructor(df: DataFrame, instructors: DataFrame) -> DataFrame:
    """Left join of instructor attributes on ``teacher_id``, names made unambiguous."""
    dim = instructors.select(
        F.col("teacher_id").alias("_tid"),
        "teacher_name",
        F.col("age").alias("teacher_age"),
        F.col("gender").alias("teacher_gender"),
        "expertise",
        "years_of_experience",
        "teacher_rating",
    )
    return df.join(dim, df["teacher_id"] == dim["_tid"], "left").drop("_tid")


def fill_unsold(df: DataFrame) -> DataFrame:
    """Courses without sales get 0 enrollments and 0.0 revenue; other columns stay NULL."""
    return df.withColumns(
        {
            "enrollment_count": F.coalesce(F.col("enrollment_count"), F.lit(0)).cast("long"),
            "total_revenue": F.coalesce(F.col("total_revenue"), F.lit(0.0)),
        }
    )


def course_summary(courses: DataFrame, purchases: DataFrame, instructors: DataFrame) -> DataFrame:
    """One row per catalogue course with its sales and primary instructor.

    Purchases of unknown courses drop out at the join; courses that never sold
    keep 0 enrollments, 0.0 revenue and no instructor.
    """
    rolled = course_rollup(purchases)
    joined = courses.select(*COURSE_FIELDS).join(rolled, "course_id", "left")
    return attach_instructor(fill_unsold(joined), instructors).select(*SUMMARY_FIELDS)


def _ranked(df: DataFrame, by: str, key: str = "course_category") -> DataFrame:
    """Rank rows of a small result (one per category) by ``by`` descending, key ascending."""
    w = Window.orderBy(F.col(by).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def category_summary(summary: DataFrame) -> DataFrame:
    """Per exact category: courses, enrollments, revenue and per-course means."""
    grouped = (
        summary.where(F.col("course_category").isNotNull())
        .groupBy("course_category")
        .agg(
            F.count(F.lit(1)).alias("total_courses"),
            F.sum("enrollment_count").cast("long").alias("total_enrollments"),
            F.sum("total_revenue").alias("total_revenue"),
            F.avg("course_price").alias("avg_course_price"),
            F.avg("course_rating").alias("avg_course_rating"),
            F.avg("years_of_experience").alias("avg_teacher_experience"),
        )
    )
    return _ranked(grouped, "total_revenue")


def category_benchmarks(summary: DataFrame) -> DataFrame:
    """Per exact category: mean revenue, enrollments and price over all its courses."""
    return (
        summary.where(F.col("course_category").isNotNull())
        .groupBy("course_category")
        .agg(
            F.avg("total_revenue").alias("avg_revenue"),
            F.avg("enrollment_count").alias("avg_enrollment"),
            F.avg("course_price").alias("avg_price"),
        )
    )


def category_totals(summary: DataFrame, by: str = "total_revenue") -> DataFrame:
    """Per exact category: revenue and enrollment sums, ranked by ``by``."""
    grouped = (
        summary.where(F.col("course_category").isNotNull())
        .groupBy("course_category")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("enrollment_count").cast("long").alias("total_enrollments"),
        )
    )
    return _ranked(grouped, by)


def category_enrollment_ranking(summary: DataFrame) -> DataFrame:
    """Categories ranked by total enrollments, with their revenue."""
    return category_totals(summary, by="total_enrollments").select(
        "course_category", "total_enrollments", "total_revenue", "rank"
    )


def unsold_courses(courses: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category (NULL its own group): courses without any enrollment, and the paid ones."""
    # distinct ids first: partial aggregation shrinks the feed to one row per
    # course and task before the shuffle, so the anti join sees a small side
    sold = (
        purchases.where(F.col("transaction_id").isNotNull() & F.col("course_id").isNotNull())
        .select("course_id")
        .distinct()
    )
    unsold = courses.join(sold, "course_id", "left_anti")
    return unsold.groupBy("course_category").agg(
        F.count(F.lit(1)).alias("unsold"),
        F.count_if(F.col("course_type").eqNullSafe(F.lit("Paid"))).alias("unsold_paid"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the summaries return, used by the tests.
# Tables are visible as views under their own names.

COURSE_SUMMARY_SQL = """
WITH metrics AS (
    SELECT course_id,
           count(transaction_id) AS enrollment_count,
           coalesce(sum(amount), 0.0) AS total_revenue
    FROM purchases WHERE course_id IS NOT NULL GROUP BY course_id
), votes AS (
    SELECT course_id, teacher_id, count(*) AS n
    FROM purchases WHERE course_id IS NOT NULL AND teacher_id IS NOT NULL
    GROUP BY course_id, teacher_id
), primary_vote AS (
    SELECT course_id, teacher_id FROM (
        SELECT course_id, teacher_id,
               row_number() OVER (PARTITION BY course_id ORDER BY n DESC, teacher_id) AS pos
        FROM votes) WHERE pos = 1
)
SELECT c.course_id, c.course_name, c.course_category, c.course_type, c.course_level,
       c.course_price, c.course_duration, c.course_rating,
       CAST(coalesce(m.enrollment_count, 0) AS BIGINT) AS enrollment_count,
       coalesce(m.total_revenue, 0.0) AS total_revenue,
       v.teacher_id, i.teacher_name, i.age AS teacher_age, i.gender AS teacher_gender,
       i.expertise, i.years_of_experience, i.teacher_rating
FROM courses c
LEFT JOIN metrics m ON c.course_id = m.course_id
LEFT JOIN primary_vote v ON c.course_id = v.course_id
LEFT JOIN instructors i ON v.teacher_id = i.teacher_id
"""

CATEGORY_SUMMARY_SQL = f"""
WITH summary AS ({COURSE_SUMMARY_SQL}),
grouped AS (
    SELECT course_category,
           count(*) AS total_courses,
           CAST(sum(enrollment_count) AS BIGINT) AS total_enrollments,
           sum(total_revenue) AS total_revenue,
           avg(course_price) AS avg_course_price,
           avg(course_rating) AS avg_course_rating,
           avg(years_of_experience) AS avg_teacher_experience
    FROM summary WHERE course_category IS NOT NULL GROUP BY course_category
)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, course_category) AS INTEGER) AS rank
FROM grouped
"""

COURSE_METRICS_SQL = """
SELECT course_id,
       count(transaction_id) AS enrollment_count,
       coalesce(sum(amount), 0.0) AS total_revenue,
       avg(amount) AS avg_transaction_amount,
       count(DISTINCT user_id) AS unique_users
FROM purchases WHERE course_id IS NOT NULL GROUP BY course_id
"""

PRIMARY_TEACHER_SQL = """
WITH ids AS (SELECT DISTINCT course_id FROM purchases WHERE course_id IS NOT NULL),
votes AS (
    SELECT course_id, teacher_id, count(*) AS n
    FROM purchases WHERE course_id IS NOT NULL AND teacher_id IS NOT NULL
    GROUP BY course_id, teacher_id
), best AS (
    SELECT course_id, teacher_id, n FROM (
        SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY n DESC, teacher_id) AS pos
        FROM votes) WHERE pos = 1
)
SELECT ids.course_id, best.teacher_id, coalesce(best.n, 0) AS sales
FROM ids LEFT JOIN best ON ids.course_id = best.course_id
"""

CATEGORY_BENCHMARKS_SQL = f"""
WITH summary AS ({COURSE_SUMMARY_SQL})
SELECT course_category, avg(total_revenue) AS avg_revenue, avg(enrollment_count) AS avg_enrollment,
       avg(course_price) AS avg_price
FROM summary WHERE course_category IS NOT NULL GROUP BY course_category
"""

CATEGORY_ENROLLMENT_RANKING_SQL = f"""
WITH summary AS ({COURSE_SUMMARY_SQL}),
grouped AS (
    SELECT course_category, CAST(sum(enrollment_count) AS BIGINT) AS total_enrollments,
           sum(total_revenue) AS total_revenue
    FROM summary WHERE course_category IS NOT NULL GROUP BY course_category
)
SELECT *, CAST(row_number() OVER (ORDER BY total_enrollments DESC, course_category) AS INTEGER) AS rank
FROM grouped
"""

UNSOLD_COURSES_SQL = """
SELECT course_category, count(*) AS unsold,
       count(*) FILTER (WHERE course_type = 'Paid') AS unsold_paid
FROM courses c
WHERE NOT EXISTS (SELECT 1 FROM purchases p
                  WHERE p.course_id = c.course_id AND p.transaction_id IS NOT NULL)
GROUP BY course_category
"""


def instructor_summary(purchases: DataFrame, courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Per instructor: sales and revenue credited to them, and the courses they lead.

    ``credited_*`` count purchase rows with a course id that name the
    instructor; ``primary_courses`` counts catalogue courses whose most frequent
    instructor they are. Both are roll-ups of (course, instructor) counts, each a
    partially aggregated pass over the feed; NULL instructors drop out at the
    joins to the instructor sheet. Every instructor row appears, with zeros when
    idle. Ranked by credited revenue, ties by id.
    """
    pairs = course_teacher_counts(purchases)
    credited = (
        pairs.groupBy("teacher_id")
        .agg(
            F.sum("enrollments").alias("credited_sales"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("credited_revenue"),
            F.count(F.lit(1)).alias("courses_sold"),
        )
    )
    leads = (
        course_summary(courses, purchases, instructors)
        .groupBy("teacher_id")
        .agg(F.count(F.lit(1)).alias("primary_courses"))
    )
    base = instructors.select("teacher_id", "teacher_name", "expertise", "years_of_experience", "teacher_rating")
    out = base.join(credited, "teacher_id", "left").join(leads, "teacher_id", "left").select(
        "teacher_id",
        "teacher_name",
        "expertise",
        "years_of_experience",
        "teacher_rating",
        F.coalesce("primary_courses", F.lit(0)).cast("long").alias("primary_courses"),
        F.coalesce("credited_sales", F.lit(0)).cast("long").alias("credited_sales"),
        F.coalesce("credited_revenue", F.lit(0.0)).alias("credited_revenue"),
        F.coalesce("courses_sold", F.lit(0)).cast("long").alias("courses_sold"),
    )
    w = Window.orderBy(F.col("credited_revenue").desc(), F.col("teacher_id").asc())
    # one row per instructor: the ranking window runs over the instructor sheet only
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


INSTRUCTOR_SUMMARY_SQL = f"""
WITH summary AS ({COURSE_SUMMARY_SQL}),
credited AS (
    SELECT teacher_id, count(transaction_id) AS credited_sales, coalesce(sum(amount), 0.0) AS credited_revenue,
           count(DISTINCT course_id) AS courses_sold
    FROM purchases WHERE teacher_id IS NOT NULL AND course_id IS NOT NULL GROUP BY teacher_id),
leads AS (SELECT teacher_id, count(*) AS primary_courses FROM summary WHERE teacher_id IS NOT NULL
          GROUP BY teacher_id),
joined AS (
    SELECT i.teacher_id, i.teacher_name, i.expertise, i.years_of_experience, i.teacher_rating,
           coalesce(l.primary_courses, 0) AS primary_courses, coalesce(c.credited_sales, 0) AS credited_sales,
           coalesce(c.credited_revenue, 0.0) AS credited_revenue, coalesce(c.courses_sold, 0) AS courses_sold
    FROM instructors i LEFT JOIN credited c ON i.teacher_id = c.teacher_id
    LEFT JOIN leads l ON i.teacher_id = l.teacher_id)
SELECT *, CAST(row_number() OVER (ORDER BY credited_revenue DESC, teacher_id) AS INTEGER) AS rank FROM joined
"""
