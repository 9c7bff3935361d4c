"""Row-level checks, repeat removal and the purchase-level join.

Each check is a native ``when`` chain evaluated in the scan's code-generated
stage. The only shuffles are a join against the set of known course ids and a
group by transaction id (whose partial aggregation folds exact repeats before the
shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.config import DEFAULTS, FormLimits
from coursecast.sources.tables import PURCHASES

PURCHASE_FIELDS = tuple(PURCHASES.fieldNames())


def purchase_reason(known_course: Column) -> Column:
    """The first reason a purchase row cannot be used, else NULL."""
    return (
        F.when(F.col("transaction_id").isNull(), "null_transaction_id")
        .when(F.col("course_id").isNull(), "null_course")
        .when(~known_course, "unknown_course")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("amount") < 0, "negative_amount")
        .when(F.col("transaction_date").isNull(), "null_date")
    )


def validate_purchases(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """Every purchase row with ``is_valid`` and the first failing ``reason``.

    Unknown instructors or learners do not quarantine a row. The course ids are
    de-duplicated before the join, so the join's other side is one row per course.
    """
    known = courses.where(F.col("course_id").isNotNull()).select(
        F.col("course_id").alias("_known_id")
    ).distinct()
    joined = purchases.join(known, purchases["course_id"] == known["_known_id"], "left")
    reason = purchase_reason(F.col("_known_id").isNotNull())
    return joined.select(*PURCHASE_FIELDS, reason.isNull().alias("is_valid"), reason.alias("reason"))


def delivery_order() -> Column:
    """Deliveries ordered by recorded_at, ties broken by the remaining values.

    Struct ordering compares field by field with NULL first, so the earliest
    (or latest) delivery of an id is the same whatever the batching or row order.
    """
    rest = [c for c in PURCHASE_FIELDS if c != "recorded_at"]
    return F.struct("recorded_at", *rest)


def unpack_delivery(struct_col: str) -> list[Column]:
    """The purchase columns out of a delivery struct."""
    return [F.col(struct_col).getField(c).alias(c) for c in PURCHASE_FIELDS]


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per non-null transaction id: its latest recorded delivery.

    ``deliveries`` counts every input row of that id, exact repeats included.
    A grouped ``max`` over the delivery order keeps this one aggregation with
    map-side partial results rather than a window over the whole feed.
    """
    grouped = (
        purchases.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(delivery_order()).alias("_row"), F.count(F.lit(1)).alias("deliveries"))
    )
    return grouped.select(*unpack_delivery("_row"), "deliveries")


def latest_sales(purchases: DataFrame, ties: tuple[str, ...] = ("amount", "course_id", "teacher_id")) -> DataFrame:
    """One sale per non-null transaction id: its latest recorded row, with the columns ``ties``.

    Of rows recorded at the same time the one with the greatest ``ties`` counts, column by
    column; NULL is below any value.
    """
    latest = F.max(F.struct("recorded_at", *ties)).alias("_row")
    grouped = purchases.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(latest)
    return grouped.select("transaction_id", "_row.*")


def proposal_reason(limits: FormLimits = DEFAULTS.form) -> Column:
    """The first form limit a proposal breaks, else NULL; a NULL value fails its check."""

    def outside(column: str, low, high) -> Column:
        return F.coalesce(~F.col(column).between(F.lit(low), F.lit(high)), F.lit(True))

    return (
        F.when(outside("course_price", limits.price_low, limits.price_high), "price")
        .when(outside("course_duration", limits.duration_low, limits.duration_high), "duration")
        .when(outside("course_rating", limits.rating_low, limits.rating_high), "course_rating")
        .when(outside("years_of_experience", limits.experience_low, limits.experience_high), "experience")
        .when(outside("teacher_rating", limits.rating_low, limits.rating_high), "teacher_rating")
        .when(F.coalesce(~F.col("course_level").isin(list(limits.levels)), F.lit(True)), "level")
        .when(F.col("course_category").isNull(), "category")
        .when(F.col("domain_match").isNull(), "domain_match")
    )


def validate_proposals(proposals: DataFrame, limits: FormLimits = DEFAULTS.form) -> DataFrame:
    """Each proposal with ``is_valid`` and its first failing check."""
    reason = proposal_reason(limits)
    return proposals.select("proposal_id", reason.isNull().alias("is_valid"), reason.alias("reason"))


def master_transactions(
    purchases: DataFrame, courses: DataFrame, instructors: DataFrame, learners: DataFrame
) -> DataFrame:
    """Every purchase with its course, instructor and learner attributes (left joins).

    Repeated learner ids multiply rows, one per match. Spark chooses broadcast or
    sort-merge for each join from the measured size of the dimension; adaptive
    execution splits the partitions of very active learners or a hot course. The
    largest dimension comes first, so that purchases are shuffled while they are
    narrow and the long texts of courses and instructors are attached afterwards.
    """
    c = courses.select(
        F.col("course_id").alias("_cid"),
        "course_name",
        "course_category",
        "course_type",
        "course_level",
        "course_price",
        "course_duration",
        "course_rating",
    )
    t = instructors.select(
        F.col("teacher_id").alias("_tid"),
        "teacher_name",
        F.col("age").alias("teacher_age"),
        F.col("gender").alias("teacher_gender"),
        "expertise",
        "years_of_experience",
        "teacher_rating",
    )
    u = learners.select(
        F.col("user_id").alias("_uid"), F.col("age").alias("user_age"), F.col("gender").alias("user_gender"), "email"
    )
    out = (
        purchases.join(u, purchases["user_id"] == u["_uid"], "left")
        .join(c, F.col("course_id") == c["_cid"], "left")
        .join(t, F.col("teacher_id") == t["_tid"], "left")
    )
    return out.select(*PURCHASE_FIELDS, *c.columns[1:], *t.columns[1:], *u.columns[1:])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

VALIDATE_PURCHASES_SQL = """
SELECT *, reason IS NULL AS is_valid FROM (
    SELECT p.*,
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
                WHEN p.course_id IS NULL THEN 'null_course'
                WHEN k.course_id IS NULL THEN 'unknown_course'
                WHEN amount IS NULL THEN 'null_amount'
                WHEN amount < 0 THEN 'negative_amount'
                WHEN transaction_date IS NULL THEN 'null_date' END AS reason
    FROM purchases p
    LEFT JOIN (SELECT DISTINCT course_id FROM courses) k ON p.course_id = k.course_id)
"""

VALIDATE_PROPOSALS_SQL = """
SELECT proposal_id,
       CASE WHEN coalesce(NOT course_price BETWEEN 0 AND 1000, true) THEN 'price'
            WHEN coalesce(NOT course_duration BETWEEN 1 AND 100, true) THEN 'duration'
            WHEN coalesce(NOT course_rating BETWEEN 1 AND 5, true) THEN 'course_rating'
            WHEN coalesce(NOT years_of_experience BETWEEN 1 AND 30, true) THEN 'experience'
            WHEN coalesce(NOT teacher_rating BETWEEN 1 AND 5, true) THEN 'teacher_rating'
            WHEN coalesce(course_level NOT IN ('Beginner', 'Intermediate', 'Advanced'), true) THEN 'level'
            WHEN course_category IS NULL THEN 'category'
            WHEN domain_match IS NULL THEN 'domain_match' END AS reason,
       reason IS NULL AS is_valid
FROM proposals
"""

MASTER_TRANSACTIONS_SQL = """
SELECT p.*, c.course_name, c.course_category, c.course_type, c.course_level, c.course_price,
       c.course_duration, c.course_rating,
       t.teacher_name, t.age AS teacher_age, t.gender AS teacher_gender, t.expertise,
       t.years_of_experience, t.teacher_rating,
       u.age AS user_age, u.gender AS user_gender, u.email
FROM purchases p
LEFT JOIN courses c ON p.course_id = c.course_id
LEFT JOIN instructors t ON p.teacher_id = t.teacher_id
LEFT JOIN learners u ON p.user_id = u.user_id
"""

DEDUPE_PURCHASES_SQL = """
SELECT transaction_id, user_id, course_id, transaction_date, amount, payment_method, teacher_id, recorded_at,
       deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS deliveries,
             row_number() OVER (PARTITION BY transaction_id
                                ORDER BY recorded_at DESC NULLS LAST, user_id DESC NULLS LAST,
                                         course_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                                         amount DESC NULLS LAST, payment_method DESC NULLS LAST,
                                         teacher_id DESC NULLS LAST) AS pos
      FROM purchases WHERE transaction_id IS NOT NULL)
WHERE pos = 1
"""
