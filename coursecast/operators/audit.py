"""Audits of the purchase feed against itself and the catalogue.

* payment method mix: the feed spells one payment method many ways (case,
  spaces, tabs, no-break spaces); folding them shows the true mix and how many
  spellings each method arrives in;
* discount audit: every amount should be the course's list price less a
  standard discount; purchases that fit no discount point at a mismatch between
  the payment feed and the catalogue.

Both are one join against the course table at most, then a grouped aggregation
with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Payment methods the platform accepts, keyed by their spelling without case or white space.
PAYMENT_METHODS = {
    "creditcard": "Credit Card",
    "debitcard": "Debit Card",
    "upi": "UPI",
    "netbanking": "Net Banking",
    "wallet": "Wallet",
    "paypal": "PayPal",
}

# Standard discounts off the list price, as fractions, and the status each gives.
DISCOUNTS = {0.0: "list_price", 0.1: "discount_10", 0.2: "discount_20", 0.5: "discount_50"}

# amounts are whole cents, so half a cent (and a little float slack) separates prices
CENT_TOLERANCE = 0.0051


def canonical_payment_method(c: Column) -> Column:
    """The accepted method a spelling stands for; unknown spellings are kept, cleaned."""
    compact = F.lower(F.regexp_replace(c, r"(?U)\s+", ""))
    cleaned = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    known = F.create_map(*[x for k, v in PAYMENT_METHODS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(known[compact], cleaned)


def payment_method_mix(purchases: DataFrame) -> DataFrame:
    """Per folded payment method (NULL its own group): purchases, revenue, spellings, rank by revenue."""
    grouped = (
        purchases.withColumn("method", canonical_payment_method(F.col("payment_method")))
        .groupBy("method")
        .agg(
            F.count("transaction_id").alias("purchases"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
            F.count_distinct("payment_method").alias("spellings"),
        )
    )
    # one row per method: a small, bounded window
    w = Window.orderBy(F.col("revenue").desc(), F.col("method").asc_nulls_last())
    return grouped.select(
        F.col("method").alias("payment_method"), "purchases", "revenue", "spellings",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def discount_status(amount: Column, price: Column, known: Column) -> Column:
    """Which standard discount explains an amount, else why none does."""
    status = (
        F.when(~known, F.lit("unknown_course"))
        .when(amount.isNull(), F.lit("null_amount"))
        .when(amount < 0, F.lit("refund"))
        .when(price.isNull(), F.lit("no_list_price"))
    )
    for fraction, label in DISCOUNTS.items():
        status = status.when(F.abs(amount - price * F.lit(1.0 - fraction)) <= F.lit(CENT_TOLERANCE), F.lit(label))
    return status.otherwise(F.lit("mismatch"))


def discount_audit(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course id of the feed and status: purchase rows and their amounts."""
    prices = courses.select(F.col("course_id").alias("_cid"), F.col("course_price").alias("_price"))
    joined = purchases.where(F.col("course_id").isNotNull()).join(
        prices, F.col("course_id") == F.col("_cid"), "left"
    )
    status = discount_status(F.col("amount"), F.col("_price"), F.col("_cid").isNotNull())
    return (
        joined.withColumn("status", status)
        .groupBy("course_id", "status")
        .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_WS = r"[\s\x{000B}\x{0085}\p{Z}]"

PAYMENT_METHOD_MIX_SQL = (
    """
WITH folded AS (
    SELECT *, CASE lower(regexp_replace(payment_method, '{ws}+', '', 'g'))
                  WHEN 'creditcard' THEN 'Credit Card' WHEN 'debitcard' THEN 'Debit Card' WHEN 'upi' THEN 'UPI'
                  WHEN 'netbanking' THEN 'Net Banking' WHEN 'wallet' THEN 'Wallet' WHEN 'paypal' THEN 'PayPal'
                  ELSE regexp_replace(regexp_replace(payment_method, '^{ws}+|{ws}+$', '', 'g'), '{ws}+', ' ', 'g')
              END AS method
    FROM purchases),
grouped AS (
    SELECT method AS payment_method, count(transaction_id) AS purchases, coalesce(sum(amount), 0.0) AS revenue,
           count(DISTINCT payment_method) AS spellings
    FROM folded GROUP BY method)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, payment_method NULLS LAST) AS INTEGER) AS rank
FROM grouped
"""
    .replace("{ws}", _WS)
)

DISCOUNT_AUDIT_SQL = """
WITH j AS (
    SELECT p.course_id, p.amount, c.course_id AS cid, c.course_price AS price
    FROM purchases p LEFT JOIN courses c ON p.course_id = c.course_id
    WHERE p.course_id IS NOT NULL),
s AS (
    SELECT *, CASE WHEN cid IS NULL THEN 'unknown_course'
                   WHEN amount IS NULL THEN 'null_amount'
                   WHEN amount < 0 THEN 'refund'
                   WHEN price IS NULL THEN 'no_list_price'
                   WHEN abs(amount - price * 1.0) <= 0.0051 THEN 'list_price'
                   WHEN abs(amount - price * 0.9) <= 0.0051 THEN 'discount_10'
                   WHEN abs(amount - price * 0.8) <= 0.0051 THEN 'discount_20'
                   WHEN abs(amount - price * 0.5) <= 0.0051 THEN 'discount_50'
                   ELSE 'mismatch' END AS status
    FROM j)
SELECT course_id, status, count(*) AS rows, coalesce(sum(amount), 0.0) AS amount FROM s GROUP BY course_id, status
"""


# ---------------------------------------------------------------------------
# Learner sheet

# Gender values the sheet should hold, keyed by their spelling without case or edge white space.
GENDERS = {
    "male": "Male",
    "m": "Male",
    "female": "Female",
    "f": "Female",
    "non-binary": "Non-binary",
    "prefer not to say": "Prefer not to say",
}
CANONICAL_GENDERS = ("Male", "Female", "Non-binary", "Prefer not to say")
LEARNER_AGE_RANGE = (10, 100)
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def clean_email(c: Column) -> Column:
    """Trimmed, lower-cased, with a spelled-out ' at ' turned into '@'."""
    trimmed = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.regexp_replace(trimmed, r"(?U)\s+at\s+", "@")


def clean_gender(c: Column) -> Column:
    """The sheet's gender value a spelling stands for, else NULL."""
    key = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    known = F.create_map(*[x for k, v in GENDERS.items() for x in (F.lit(k), F.lit(v))])
    return known[key]


def learner_issues(learners: DataFrame, age_range: tuple[int, int] = LEARNER_AGE_RANGE) -> DataFrame:
    """Every learner row with its cleaned gender and e-mail and the list of issues found.

    An address is shared when, after cleaning, it belongs to more than one
    learner id; finding that is one aggregation over the cleaned addresses.
    """
    rows = learners.withColumns({"clean_gender": clean_gender(F.col("gender")), "clean_email": clean_email(F.col("email"))})
    owners = (
        rows.where(F.col("clean_email").isNotNull())
        .groupBy("clean_email")
        .agg(F.count_distinct("user_id").alias("_owners"))
    )
    ids = rows.groupBy("user_id").agg(F.count_distinct(F.struct("age", "gender", "email")).alias("_versions"))
    joined = rows.join(owners, "clean_email", "left").join(ids, "user_id", "left")
    low, high = age_range
    checks = [
        (F.col("_versions") > 1, "repeated_id"),
        (F.col("age").isNull(), "age_missing"),
        (~F.col("age").between(low, high), "age_out_of_range"),
        (F.col("gender").isNull(), "gender_missing"),
        (F.col("clean_gender").isNotNull() & ~F.col("gender").isin(list(CANONICAL_GENDERS)), "gender_variant"),
        (F.col("gender").isNotNull() & F.col("clean_gender").isNull(), "gender_unknown"),
        (F.col("email").isNull(), "email_missing"),
        ((F.col("email") != F.col("clean_email")) & F.col("clean_email").rlike(EMAIL_PATTERN), "email_variant"),
        (~F.col("clean_email").rlike(EMAIL_PATTERN), "email_invalid"),
        (F.col("_owners") > 1, "email_shared"),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]))
    return joined.select("user_id", "age", "gender", "email", "clean_gender", "clean_email", issues.alias("issues"))


def learner_quality(learners: DataFrame) -> DataFrame:
    """Per issue: learner rows and distinct learner ids affected; repeated rows counted as an issue too."""
    copies = learners.groupBy(*learners.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = copies.where(F.col("_n") > 1).agg(
        F.lit("repeated_row").alias("issue"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("rows"),
        F.count_distinct("user_id").alias("learners"),
    )
    found = learner_issues(learners).select("user_id", F.explode("issues").alias("issue"))
    per_issue = found.groupBy("issue").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("learners")
    )
    return per_issue.unionByName(repeats.where(F.col("rows") > 0))


LEARNER_QUALITY_SQL = r"""
WITH rows AS (
    SELECT *,
           CASE lower(regexp_replace(gender, '^{ws}+|{ws}+$', '', 'g'))
               WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female'
               WHEN 'non-binary' THEN 'Non-binary' WHEN 'prefer not to say' THEN 'Prefer not to say' END
               AS clean_gender,
           regexp_replace(lower(regexp_replace(email, '^{ws}+|{ws}+$', '', 'g')), '{ws}+at{ws}+', '@', 'g')
               AS clean_email
    FROM learners),
owners AS (SELECT clean_email, count(DISTINCT user_id) AS n FROM rows WHERE clean_email IS NOT NULL
           GROUP BY clean_email),
versions AS (SELECT user_id, count(DISTINCT (age, gender, email)) AS v FROM learners GROUP BY user_id),
j AS (SELECT rows.*, owners.n AS owners, versions.v AS versions FROM rows
      LEFT JOIN owners ON rows.clean_email = owners.clean_email
      LEFT JOIN versions ON rows.user_id IS NOT DISTINCT FROM versions.user_id),
issues AS (
    SELECT user_id, 'repeated_id' AS issue FROM j WHERE versions > 1
    UNION ALL SELECT user_id, 'age_missing' FROM j WHERE age IS NULL
    UNION ALL SELECT user_id, 'age_out_of_range' FROM j WHERE NOT age BETWEEN 10 AND 100
    UNION ALL SELECT user_id, 'gender_missing' FROM j WHERE gender IS NULL
    UNION ALL SELECT user_id, 'gender_variant' FROM j
        WHERE clean_gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Non-binary', 'Prefer not to say')
    UNION ALL SELECT user_id, 'gender_unknown' FROM j WHERE gender IS NOT NULL AND clean_gender IS NULL
    UNION ALL SELECT user_id, 'email_missing' FROM j WHERE email IS NULL
    UNION ALL SELECT user_id, 'email_variant' FROM j
        WHERE email <> clean_email AND regexp_matches(clean_email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
    UNION ALL SELECT user_id, 'email_invalid' FROM j WHERE NOT regexp_matches(clean_email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
    UNION ALL SELECT user_id, 'email_shared' FROM j WHERE owners > 1),
copies AS (SELECT user_id, count(*) AS n FROM learners GROUP BY user_id, age, gender, email)
SELECT issue, count(*) AS rows, count(DISTINCT user_id) AS learners FROM issues GROUP BY issue
UNION ALL
SELECT 'repeated_row', CAST(sum(n - 1) AS BIGINT), count(DISTINCT user_id) FROM copies WHERE n > 1 HAVING sum(n - 1) > 0
""".replace("{ws}", _WS)
