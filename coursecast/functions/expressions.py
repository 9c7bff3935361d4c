"""Column expressions shared by reports, training and scoring.

Each rule is defined once here and used both when courses are summarised for
training and when proposals are scored, so the two can never drift apart. All
are native Spark expressions: they stay inside whole-stage code generation and
need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, from the lowest band to the last one; the last label also takes NULL.
PRICE_BANDS = ("Free", "Budget", "Mid-Tier", "Premium")
DURATION_BUCKETS = ("Short (<15h)", "Medium (15-30h)", "Long (30-45h)", "Extensive (45h+)")
RATING_TIERS = ("Below Average", "Average", "Good", "Top Rated")
EXPERIENCE_BUCKETS = ("Junior (1-4y)", "Mid-Level (5-8y)", "Senior (9y+)")

# Course level codes; any other level (or NULL) gets the default code.
LEVEL_CODES = {"Beginner": 1, "Intermediate": 2, "Advanced": 3}
DEFAULT_LEVEL_CODE = 1

# Unicode white space at either end of a string (Java's \s with UNICODE_CHARACTER_CLASS).
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    """A column from its name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the binary double half to even, as NumPy does: 1.015 -> 1.01.

    Spark's ``round`` and ``bround`` work on the decimal text and give 1.02.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def strip_lower(c: str | Column) -> Column:
    """Lower-case after removing Unicode white space at both ends."""
    return F.lower(F.regexp_replace(col(c), EDGE_WHITESPACE, ""))


def price_band(price: str | Column) -> Column:
    """Free (= 0), Budget (<= 100), Mid-Tier (<= 300), else Premium."""
    p = col(price)
    return (
        F.when(p == 0, PRICE_BANDS[0])
        .when(p <= 100, PRICE_BANDS[1])
        .when(p <= 300, PRICE_BANDS[2])
        .otherwise(PRICE_BANDS[3])
    )


def duration_bucket(hours: str | Column) -> Column:
    """Short (< 15 h), Medium (< 30 h), Long (< 45 h), else Extensive."""
    h = col(hours)
    return (
        F.when(h < 15, DURATION_BUCKETS[0])
        .when(h < 30, DURATION_BUCKETS[1])
        .when(h < 45, DURATION_BUCKETS[2])
        .otherwise(DURATION_BUCKETS[3])
    )


def rating_tier(rating: str | Column) -> Column:
    """Below Average (< 2.5), Average (< 3.5), Good (< 4.5), else Top Rated."""
    r = col(rating)
    return (
        F.when(r < 2.5, RATING_TIERS[0])
        .when(r < 3.5, RATING_TIERS[1])
        .when(r < 4.5, RATING_TIERS[2])
        .otherwise(RATING_TIERS[3])
    )


def experience_bucket(years: str | Column) -> Column:
    """Junior (<= 4 years), Mid-Level (<= 8), else Senior."""
    y = col(years)
    return (
        F.when(y <= 4, EXPERIENCE_BUCKETS[0])
        .when(y <= 8, EXPERIENCE_BUCKETS[1])
        .otherwise(EXPERIENCE_BUCKETS[2])
    )


def level_code(level: str | Column) -> Column:
    """Beginner 1, Intermediate 2, Advanced 3 (exact text), anything else the default."""
    lv = col(level)
    expr = F.when(F.lit(False), F.lit(0))
    for name, code in LEVEL_CODES.items():
        expr = expr.when(lv == name, F.lit(code))
    return expr.otherwise(F.lit(DEFAULT_LEVEL_CODE)).cast("int")


def is_paid_type(course_type: str | Column) -> Column:
    """1 when the course type is exactly ``Paid``; NULL and variants give 0."""
    return col(course_type).eqNullSafe(F.lit("Paid")).cast("int")


def is_paid_price(price: str | Column) -> Column:
    """1 when the price is above 0 (how a proposal tells paid from free)."""
    return F.coalesce(col(price) > 0, F.lit(False)).cast("int")


def instructor_quality(rating: str | Column, years: str | Column) -> Column:
    """Instructor rating x ln(1 + years), 2 decimals half to even."""
    return round_half_even(col(rating) * F.log1p(col(years).cast("double")), 2)


def expertise_match(expertise: str | Column, category: str | Column) -> Column:
    """1 when expertise names the category up to edge white space and case."""
    return F.coalesce((strip_lower(expertise) == strip_lower(category)).cast("int"), F.lit(0))


def past_enrollment_count(enrollments: str | Column) -> Column:
    """A plain copy of the enrollment count under the name reports use (not a lag)."""
    return col(enrollments).cast("long")


def revenue_per_enrollment(revenue: str | Column, enrollments: str | Column) -> Column:
    """Revenue over (enrollments + 0.00001), 2 decimals half to even."""
    return round_half_even(col(revenue) / (col(enrollments) + F.lit(1e-5)), 2)
