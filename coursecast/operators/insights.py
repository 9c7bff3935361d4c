"""Decision reports for course planners: which prices earn most, what an instructor's
credentials bring, and who could teach a planned course.

The first two summarise the enriched course summary (one row per course). The
instructor search keeps the few best instructors of each field before it joins
the proposals, so its output is at most k rows per proposal however many
instructors share a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions import expressions as X


def category_price_response(enriched: DataFrame) -> DataFrame:
    """Per category and price band: courses, mean price, enrollments and revenue.

    ``enrollment_index`` compares the band's mean enrollments with the category's
    (NULL when that is 0); ``is_best`` marks the band with the highest mean revenue,
    ties to the cheaper band. Courses without a category or price are left out.
    """
    bands = (
        enriched.where(F.col("course_category").isNotNull() & F.col("course_price").isNotNull())
        .groupBy("course_category", "price_band")
        .agg(
            F.count(F.lit(1)).alias("courses"),
            F.avg("course_price").alias("avg_price"),
            F.avg("enrollment_count").alias("avg_enrollment"),
            F.avg("total_revenue").alias("avg_revenue"),
            F.sum("enrollment_count").alias("_enrollments"),
        )
    )
    # at most one row per price band in each window
    category = Window.partitionBy("course_category")
    band = F.array_position(F.array(*[F.lit(b) for b in X.PRICE_BANDS]), F.col("price_band"))
    mean = F.sum("_enrollments").over(category) / F.sum("courses").over(category)
    return bands.select(
        "course_category",
        "price_band",
        "courses",
        "avg_price",
        "avg_enrollment",
        "avg_revenue",
        F.when(mean != 0, F.col("avg_enrollment") / mean).alias("enrollment_index"),
        (F.row_number().over(category.orderBy(F.col("avg_revenue").desc(), band)) == 1).alias("is_best"),
    )


def instructor_match_impact(enriched: DataFrame) -> DataFrame:
    """Ratings, enrollments and revenue of courses by domain match and instructor experience.

    Every course counts once. Courses whose expertise, category or years are unknown
    are left out; the two rating measures look at rated courses only.
    """
    known = F.col("expertise").isNotNull() & F.col("course_category").isNotNull() & F.col("years_of_experience").isNotNull()
    rated = F.col("course_rating").isNotNull()
    top = rated & (F.col("rating_tier") == X.RATING_TIERS[-1])
    return (
        enriched.where(known)
        .groupBy("expertise_match", "experience_bucket")
        .agg(
            F.count(F.lit(1)).alias("courses"),
            F.avg("course_rating").alias("avg_course_rating"),
            F.avg(F.when(rated, top.cast("double"))).alias("top_rated_share"),
            F.avg("enrollment_count").alias("avg_enrollment"),
            F.avg("total_revenue").alias("avg_revenue"),
        )
    )


def recommend_instructors(proposals: DataFrame, instructors: DataFrame, k: int = 3) -> DataFrame:
    """The k best instructors for each proposal whose expertise names its category.

    Best means the highest instructor quality, ties to the smallest id; instructors
    without a quality are left out, and a proposal nobody fits has no row.
    """
    rated = instructors.select(
        X.strip_lower("expertise").alias("_field"),
        "teacher_id",
        "teacher_name",
        X.instructor_quality("teacher_rating", "years_of_experience").alias("instructor_quality"),
    ).where(F.col("_field").isNotNull() & F.col("instructor_quality").isNotNull())
    # Spark keeps only each task's first k rows of a field before the shuffle
    best_first = Window.partitionBy("_field").orderBy(F.col("instructor_quality").desc(), "teacher_id")
    best = rated.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= k)
    wanted = proposals.select("proposal_id", X.strip_lower("course_category").alias("_field"))
    return wanted.join(best, "_field").select("proposal_id", "rank", "teacher_id", "teacher_name", "instructor_quality")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); ``{summary}`` is the course summary, ``{features}`` the feature table.

CATEGORY_PRICE_RESPONSE_SQL = """
WITH courses_in AS (
    SELECT s.*, f.price_band FROM ({summary}) s JOIN ({features}) f USING (course_id)
    WHERE s.course_category IS NOT NULL AND s.course_price IS NOT NULL),
bands AS (
    SELECT course_category, price_band, count(*) AS courses, avg(course_price) AS avg_price,
           avg(enrollment_count) AS avg_enrollment, avg(total_revenue) AS avg_revenue
    FROM courses_in GROUP BY ALL),
means AS (SELECT course_category, avg(enrollment_count) AS mean FROM courses_in GROUP BY ALL)
SELECT b.*, CASE WHEN m.mean <> 0 THEN b.avg_enrollment / m.mean END AS enrollment_index,
       row_number() OVER (PARTITION BY b.course_category ORDER BY b.avg_revenue DESC,
                          list_position(['Free', 'Budget', 'Mid-Tier', 'Premium'], b.price_band)) = 1 AS is_best
FROM bands b JOIN means m USING (course_category)
"""

INSTRUCTOR_MATCH_IMPACT_SQL = """
SELECT f.expertise_match, f.experience_bucket, count(*) AS courses, avg(s.course_rating) AS avg_course_rating,
       count(*) FILTER (WHERE s.course_rating IS NOT NULL AND f.rating_tier = 'Top Rated')
           / nullif(count(s.course_rating), 0) AS top_rated_share,
       avg(s.enrollment_count) AS avg_enrollment, avg(s.total_revenue) AS avg_revenue
FROM ({summary}) s JOIN ({features}) f USING (course_id)
WHERE s.expertise IS NOT NULL AND s.course_category IS NOT NULL AND s.years_of_experience IS NOT NULL
GROUP BY ALL
"""

RECOMMEND_INSTRUCTORS_SQL = r"""
WITH fits AS (
    SELECT p.proposal_id, i.teacher_id, i.teacher_name,
           round_even(i.teacher_rating * ln(1 + i.years_of_experience) * 100, 0) / 100 AS instructor_quality
    FROM proposals p JOIN instructors i
      ON lower(regexp_replace(p.course_category, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'))
       = lower(regexp_replace(i.expertise, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g'))
    WHERE i.teacher_rating IS NOT NULL AND i.years_of_experience IS NOT NULL)
SELECT proposal_id, teacher_id, teacher_name, instructor_quality,
       row_number() OVER (PARTITION BY proposal_id ORDER BY instructor_quality DESC, teacher_id) AS rank
FROM fits QUALIFY rank <= 3
"""
