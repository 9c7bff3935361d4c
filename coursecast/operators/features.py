"""Course features, the design matrix, the train/test split and scaling statistics.

Feature rules come from :mod:`coursecast.functions.expressions` and are shared
with proposal scoring. The one-hot vocabulary is the only thing collected to the
driver: one short list of distinct values per categorical column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions import expressions as X

# Numeric predictors copied as they are, in matrix order.
NUMERIC_FEATURES = (
    "course_price",
    "course_duration",
    "course_rating",
    "years_of_experience",
    "teacher_rating",
    "category_avg_revenue",
    "category_avg_enrollment",
    "category_avg_price",
    "instructor_quality",
    "teacher_age",
    "is_paid",
    "expertise_match",
    "level_code",
)

# The nine predictors centred and scaled with training statistics.
SCALED_FEATURES = NUMERIC_FEATURES[:9]

# Categorical predictors one-hot encoded, first value (by code point) dropped.
CATEGORICAL_FEATURES = (
    "course_category",
    "price_band",
    "duration_bucket",
    "rating_tier",
    "experience_bucket",
    "course_type",
)

TARGETS = {"demand": "enrollment_count", "revenue": "total_revenue"}


def with_benchmarks(summary: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Adds the category means to every course (NULL for a NULL or unknown category).

    The benchmark side has one row per category; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    b = benchmarks.select(
        F.col("course_category").alias("_bcat"),
        F.col("avg_revenue").alias("category_avg_revenue"),
        F.col("avg_enrollment").alias("category_avg_enrollment"),
        F.col("avg_price").alias("category_avg_price"),
    )
    return summary.join(b, summary["course_category"] == b["_bcat"], "left").drop("_bcat")


def feature_columns(df: DataFrame) -> DataFrame:
    """The derived course features, added to a summary that already has benchmarks."""
    return df.withColumns(
        {
            "is_paid": X.is_paid_type("course_type"),
            "instructor_quality": X.instructor_quality("teacher_rating", "years_of_experience"),
            "expertise_match": X.expertise_match("expertise", "course_category"),
            "level_code": X.level_code("course_level"),
            "price_band": X.price_band("course_price"),
            "duration_bucket": X.duration_bucket("course_duration"),
            "rating_tier": X.rating_tier("course_rating"),
            "experience_bucket": X.experience_bucket("years_of_experience"),
            "revenue_per_enrollment": X.revenue_per_enrollment("total_revenue", "enrollment_count"),
            "past_enrollment_count": X.past_enrollment_count("enrollment_count"),
        }
    )


def enriched_summary(summary: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """The course summary with benchmarks and every derived feature."""
    return feature_columns(with_benchmarks(summary, benchmarks))


FEATURE_TABLE_COLUMNS = (
    "course_id",
    "category_avg_revenue",
    "category_avg_enrollment",
    "category_avg_price",
    "is_paid",
    "instructor_quality",
    "expertise_match",
    "level_code",
    "price_band",
    "duration_bucket",
    "rating_tier",
    "experience_bucket",
    "revenue_per_enrollment",
)


def course_features(summary: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """The per-course feature table."""
    return enriched_summary(summary, benchmarks).select(*FEATURE_TABLE_COLUMNS)


BAND_FEATURES = ("price_band", "duration_bucket", "rating_tier", "experience_bucket", "expertise_match")


def feature_band_counts(features: DataFrame) -> DataFrame:
    """Courses per band value of each feature, ranked within the feature."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in BAND_FEATURES]
    counts = (
        features.select(F.inline(F.array(*entries)))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# The design matrix


@dataclass(frozen=True)
class Vocabulary:
    """Kept one-hot values per categorical column, in matrix order (baseline dropped)."""

    levels: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        for column, values in self.levels:
            names.extend(f"{column}_{v}" for v in values)
        return names

    def as_rows(self) -> list[tuple[str, str, int]]:
        return [(column, v, i) for column, values in self.levels for i, v in enumerate(values)]

    @staticmethod
    def from_rows(rows) -> Vocabulary:
        grouped: dict[str, list[tuple[int, str]]] = {c: [] for c in CATEGORICAL_FEATURES}
        for column, value, pos in rows:
            grouped[column].append((pos, value))
        return Vocabulary(tuple((c, tuple(v for _, v in sorted(grouped[c]))) for c in CATEGORICAL_FEATURES))


def fit_vocabulary(enriched: DataFrame) -> Vocabulary:
    """Distinct non-null values of each categorical column, code-point order, first dropped.

    One aggregation; the collected result holds only the distinct values.
    """
    row = enriched.agg(
        *[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in CATEGORICAL_FEATURES]
    ).collect()[0]
    levels = []
    for c in CATEGORICAL_FEATURES:
        # Spark sorts strings by their UTF-8 bytes, which is code-point order
        values = list(row[c] or [])
        levels.append((c, tuple(values[1:])))
    return Vocabulary(tuple(levels))


def one_hot_columns(vocab: Vocabulary) -> list[Column]:
    """0/1 indicator columns in vocabulary order; NULL matches nothing."""
    cols = []
    for column, values in vocab.levels:
        for v in values:
            cols.append(F.col(column).eqNullSafe(F.lit(v)).cast("double"))
    return cols


def one_hot_arrays(vocab: Vocabulary) -> list[Column]:
    """The same indicators as one array per categorical column.

    One expression per column instead of one per value keeps the generated code
    small enough for the JVM to compile, which matters when many rows are scored.
    """
    return [
        F.transform(F.array(*[F.lit(v) for v in values]), lambda v: v.eqNullSafe(F.col(column)).cast("double"))
        for column, values in vocab.levels
        if values
    ]


def design_values(vocab: Vocabulary) -> list[Column]:
    """All predictor values in matrix order, as doubles (numeric ones may be NULL)."""
    return [F.col(c).cast("double") for c in NUMERIC_FEATURES] + one_hot_columns(vocab)


def design_matrix_long(enriched: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per course and predictor: course_id, feature, value."""
    entries = [
        F.struct(F.lit(name).alias("feature"), value.alias("value"))
        for name, value in zip(vocab.feature_names, design_values(vocab))
    ]
    return enriched.select("course_id", F.inline(F.array(*entries)))


def complete_predictors() -> Column:
    """True when no numeric predictor is NULL (indicator columns never are)."""
    cond = F.lit(True)
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_rows(enriched: DataFrame) -> DataFrame:
    """Sold courses with every predictor known: the rows models are fitted on."""
    return enriched.where((F.col("enrollment_count") > 0) & complete_predictors())


# ---------------------------------------------------------------------------
# The split


def test_size(n: int, fraction: float) -> int:
    """ceil(fraction x n), computed on the decimal value of the fraction."""
    return math.ceil(Fraction(str(fraction)) * n)


def split_order(seed: int, key: str) -> Column:
    """A seeded pseudo-random order key: the MD5 of "seed:key" as 32 hex digits."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def split_train_test(rows: DataFrame, fraction: float = 0.2, seed: int = 42, key: str = "course_id",
                     buckets_bits: int = 16) -> DataFrame:
    """Adds ``is_test``: exactly ceil(fraction x n) rows, chosen by a seeded hash of the key.

    Rows are ordered by MD5("seed:key") (then key) and the first ones are the
    test rows. The order depends only on the seed and the key, never on
    partitioning or row order, and any SQL engine with MD5 can reproduce it.
    Instead of one global sort, rows are counted per hash bucket (the first
    ``buckets_bits`` bits; a uniform hash keeps buckets small), the bucket
    holding the cut is found from those counts, and rows are ranked only inside
    their bucket.
    """
    h = split_order(seed, key)
    digits = buckets_bits // 4
    bucket = F.conv(F.substring(h, 1, digits), 16, 10).cast("long")
    hashed = rows.withColumns({"_h": h, "_b": bucket})
    counts = hashed.groupBy("_b").count().orderBy("_b").collect()
    n = sum(r["count"] for r in counts)
    k = test_size(n, fraction)
    cut_bucket, remaining, seen = None, 0, 0
    for r in counts:
        if seen + r["count"] >= k:
            cut_bucket, remaining = r["_b"], k - seen
            break
        seen += r["count"]
    if cut_bucket is None:
        # no rows, so no test rows
        return hashed.drop("_h", "_b").withColumn("is_test", F.lit(False))
    w = Window.partitionBy("_b").orderBy("_h", key)
    ranked = hashed.withColumn("_r", F.row_number().over(w))
    is_test = (F.col("_b") < F.lit(cut_bucket)) | ((F.col("_b") == F.lit(cut_bucket)) & (F.col("_r") <= remaining))
    return ranked.withColumn("is_test", is_test).drop("_h", "_b", "_r")


def assign_folds(rows: DataFrame, folds: int = 5, seed: int = 42, key: str = "course_id", buckets: int = 1 << 16) -> DataFrame:
    """Adds ``fold``, 0 to folds - 1: the position in the seeded order, modulo the number of folds.

    Sizes differ by at most one. The position is the number of rows in earlier hash
    buckets plus the rank in the row's own, so no task sorts more than a bucket.
    """
    hashed = rows.withColumn("_h", split_order(seed, key))
    hashed = hashed.withColumn("_b", F.conv(F.substring("_h", 1, 8), 16, 10).cast("long") % buckets)
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # at most ``buckets`` rows in this window
    before = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    fold = ((F.col("_before") + rank - 1) % folds).cast("int")
    return hashed.join(F.broadcast(before), "_b").withColumn("fold", fold).drop("_h", "_b", "_before")


# ---------------------------------------------------------------------------
# Scaling


def scaling_statistics(train: DataFrame, columns=SCALED_FEATURES) -> DataFrame:
    """Per scaled column: training mean and population deviation (1 where it is 0)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("scale"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*entries)))


def scaled_matrix(df: DataFrame, vocab: Vocabulary, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Adds ``features``: the predictor vector with the nine columns centred and scaled."""
    values = []
    for name, value in zip(vocab.feature_names, design_values(vocab)):
        if name in stats:
            mean, scale = stats[name]
            value = (value - F.lit(mean)) / F.lit(scale)
        values.append(value)
    return df.withColumn("features", array_to_vector(F.array(*values)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); ``{summary}`` is the course summary statement.

# Unicode white space at either end, in RE2 syntax
EDGE_WHITESPACE_RE2 = r"^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$"

COURSE_FEATURES_SQL = """
WITH summary AS ({summary}),
bench AS (
    SELECT course_category, avg(total_revenue) AS r, avg(enrollment_count) AS e, avg(course_price) AS p
    FROM summary WHERE course_category IS NOT NULL GROUP BY course_category)
SELECT s.course_id,
       b.r AS category_avg_revenue, b.e AS category_avg_enrollment, b.p AS category_avg_price,
       CASE WHEN s.course_type = 'Paid' THEN 1 ELSE 0 END AS is_paid,
       round_even(s.teacher_rating * ln(1 + s.years_of_experience) * 100, 0) / 100 AS instructor_quality,
       CASE WHEN lower(regexp_replace(s.expertise, '{edge_ws}', '', 'g'))
               = lower(regexp_replace(s.course_category, '{edge_ws}', '', 'g')) THEN 1 ELSE 0 END
           AS expertise_match,
       CASE s.course_level WHEN 'Beginner' THEN 1 WHEN 'Intermediate' THEN 2 WHEN 'Advanced' THEN 3 ELSE 1 END
           AS level_code,
       CASE WHEN s.course_price = 0 THEN 'Free' WHEN s.course_price <= 100 THEN 'Budget'
            WHEN s.course_price <= 300 THEN 'Mid-Tier' ELSE 'Premium' END AS price_band,
       CASE WHEN s.course_duration < 15 THEN 'Short (<15h)' WHEN s.course_duration < 30 THEN 'Medium (15-30h)'
            WHEN s.course_duration < 45 THEN 'Long (30-45h)' ELSE 'Extensive (45h+)' END AS duration_bucket,
       CASE WHEN s.course_rating < 2.5 THEN 'Below Average' WHEN s.course_rating < 3.5 THEN 'Average'
            WHEN s.course_rating < 4.5 THEN 'Good' ELSE 'Top Rated' END AS rating_tier,
       CASE WHEN s.years_of_experience <= 4 THEN 'Junior (1-4y)' WHEN s.years_of_experience <= 8
            THEN 'Mid-Level (5-8y)' ELSE 'Senior (9y+)' END AS experience_bucket,
       round_even(s.total_revenue / (s.enrollment_count + 0.00001) * 100, 0) / 100 AS revenue_per_enrollment
FROM summary s LEFT JOIN bench b ON s.course_category = b.course_category
""".replace("{edge_ws}", EDGE_WHITESPACE_RE2.replace("{", "{{").replace("}", "}}"))

FEATURE_BAND_COUNTS_SQL = (
    "WITH f AS ("
    + COURSE_FEATURES_SQL.replace("WITH summary AS ({summary}),", "WITH summary AS ({summary}),", 1)
    + """),
long AS (
    SELECT 'price_band' AS feature, price_band AS value FROM f
    UNION ALL SELECT 'duration_bucket', duration_bucket FROM f
    UNION ALL SELECT 'rating_tier', rating_tier FROM f
    UNION ALL SELECT 'experience_bucket', experience_bucket FROM f
    UNION ALL SELECT 'expertise_match', CAST(expertise_match AS VARCHAR) FROM f),
counted AS (SELECT feature, value, count(*) AS count FROM long GROUP BY feature, value)
SELECT *, CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value) AS INTEGER) AS rank FROM counted
"""
)


def _design_matrix_sql() -> str:
    numeric = "\n    UNION ALL ".join(
        f"SELECT course_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM f" for c in NUMERIC_FEATURES
    )
    vocab = "\n    UNION ALL ".join(
        f"SELECT '{c}' AS col, v, row_number() OVER (ORDER BY v) AS pos "
        f"FROM (SELECT DISTINCT {c} AS v FROM f WHERE {c} IS NOT NULL)"
        for c in CATEGORICAL_FEATURES
    )
    onehot = "\n    UNION ALL ".join(
        f"SELECT f.course_id, vocab.col || '_' || vocab.v AS feature, "
        f"CASE WHEN f.{c} = vocab.v THEN 1.0 ELSE 0.0 END AS value "
        f"FROM f JOIN vocab ON vocab.col = '{c}' AND vocab.pos > 1"
        for c in CATEGORICAL_FEATURES
    )
    return (
        "WITH summary AS ({summary}),\n"
        "feat AS (" + COURSE_FEATURES_SQL.replace("WITH summary AS ({summary}),", "WITH summary AS ({summary}),", 1)
        + "),\n"
        "f AS (SELECT s.course_id, s.course_price, s.course_duration, s.course_rating, s.years_of_experience,\n"
        "             s.teacher_rating, feat.category_avg_revenue, feat.category_avg_enrollment,\n"
        "             feat.category_avg_price, feat.instructor_quality, s.teacher_age, feat.is_paid,\n"
        "             feat.expertise_match, feat.level_code, s.course_category, feat.price_band,\n"
        "             feat.duration_bucket, feat.rating_tier, feat.experience_bucket, s.course_type\n"
        "      FROM summary s JOIN feat ON s.course_id = feat.course_id),\n"
        "vocab AS (" + vocab + ")\n"
        + numeric + "\nUNION ALL " + onehot
    )


DESIGN_MATRIX_SQL = _design_matrix_sql()


def _training_rows_sql() -> str:
    complete = " AND ".join(f"f.{c} IS NOT NULL" for c in NUMERIC_FEATURES)
    return DESIGN_MATRIX_SQL.split("\nvocab AS (")[0] + (
        f"\nrows AS (SELECT f.* FROM f JOIN summary s ON f.course_id = s.course_id "
        f"WHERE s.enrollment_count > 0 AND {complete}),\n"
        "ranked AS (SELECT rows.*, row_number() OVER (ORDER BY md5(concat('42', ':', CAST(course_id AS VARCHAR))), "
        "course_id) AS pos, count(*) OVER () AS n FROM rows),\n"
        "split AS (SELECT *, pos <= ceil(n * 0.2) AS is_test FROM ranked)\n"
    )


SPLIT_TRAIN_TEST_SQL = _training_rows_sql() + "SELECT course_id, is_test FROM split"

STANDARDIZE_FEATURES_SQL = _training_rows_sql() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM split WHERE NOT is_test"
    for c in SCALED_FEATURES
)
