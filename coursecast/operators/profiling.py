"""Data-quality profiling: table shape, null cells, repeated rows, column profiles,
numeric descriptions and frequency tables.

Every figure of a table comes out of one aggregation over it. Repeated rows are
found by grouping on all columns (nulls compare equal there), with map-side
partial counts, so a group of copies holding a third of the table is folded
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.expressions import round_half_even
from coursecast.operators.quantiles import exact_quantiles

# Numeric measures described for each source table.
NUMERIC_MEASURES = {
    "courses": ("course_price", "course_duration", "course_rating"),
    "instructors": ("years_of_experience", "teacher_rating", "age"),
    "purchases": ("amount",),
}

# Columns whose value frequencies are reported, as (table, column).
COUNTED_COLUMNS = (
    ("courses", "course_category"),
    ("courses", "course_type"),
    ("courses", "course_level"),
    ("purchases", "payment_method"),
)


def _null_cells(columns: Sequence[str]):
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("long")
    return total


def table_quality(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, columns, null cells and rows repeating an earlier row."""
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(columns)).cast("int").alias("columns"),
        F.coalesce(F.sum(F.col("_n") * _null_cells(columns)), F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, columns and null cells (no repeat search)."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.coalesce(F.sum(_null_cells(df.columns)), F.lit(0)).cast("long").alias("missing_cells"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark type name, null count, null percentage, distinct non-null values.

    Each column is grouped on its own, so a task reads and holds the values of one column only.
    """
    parts = []
    for field in df.schema.fields:
        values = df.groupBy(F.col(field.name).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(values.agg(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).alias("missing"),
            F.count("_value").alias("distinct_values"),
        ))
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(
        round_half_even(F.col("missing") * F.lit(100.0) / F.col("_rows"), 2)
    )
    return reduce(DataFrame.unionByName, parts).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("missing").cast("long").alias("missing"),
        pct.alias("missing_pct"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def measures_long(tables: dict[str, DataFrame], measures=NUMERIC_MEASURES) -> DataFrame:
    """(table_name, column_name, value) for every listed measure, nulls dropped."""
    parts = []
    for table, cols in measures.items():
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def _describe(values: DataFrame, quartiles: DataFrame | None, rounding: bool, measures, approx=None) -> DataFrame:
    aggs = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approx is not None:
        aggs.append(approx.alias("_q"))
    listed = [(table, column) for table, columns in measures.items() for column in columns]
    stats = values.sparkSession.createDataFrame(listed, "table_name string, column_name string").join(
        values.groupBy("table_name", "column_name").agg(*aggs), ["table_name", "column_name"], "left"
    )  # a measure without values has a row too
    stats = stats.withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
    if quartiles is not None:
        # one row per measure on both sides
        stats = stats.join(quartiles.select("table_name", "column_name", "_q"), ["table_name", "column_name"], "left")
    cols = {
        "mean": F.col("mean"),
        "std": F.when(F.col("count") >= 2, F.col("std")),
        "min": F.col("min"),
        "p25": F.col("_q")[0],
        "p50": F.col("_q")[1],
        "p75": F.col("_q")[2],
        "max": F.col("max"),
    }
    if rounding:
        cols = {k: round_half_even(v, 2) for k, v in cols.items()}
    return stats.select("table_name", "column_name", "count", *[v.alias(k) for k, v in cols.items()])


def describe_numeric(tables: dict[str, DataFrame], measures=NUMERIC_MEASURES) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max, 2 decimals.

    Quartiles come from :func:`coursecast.operators.quantiles.exact_quantiles`,
    which never gathers a whole measure into one task.
    """
    values = measures_long(tables, measures)
    quartiles = exact_quantiles(values, ["table_name", "column_name"], "value", [0.25, 0.5, 0.75], alias="_q")
    return _describe(values, quartiles, True, measures)


def approx_describe_numeric(
    tables: dict[str, DataFrame], measures=NUMERIC_MEASURES, accuracy: int = 10000
) -> DataFrame:
    """As :func:`describe_numeric` with sketch quartiles, unrounded, in a single pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per task; with
    ``accuracy`` 10000 each quartile is an input value whose rank is within
    count / 10000 of the exact one.
    """
    quartiles = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    return _describe(measures_long(tables, measures), None, False, measures, quartiles)


def value_counts(tables: dict[str, DataFrame], columns=COUNTED_COLUMNS) -> DataFrame:
    """Per column and exact value: count, and rank by count then value."""
    parts = []
    for table, column in columns:
        parts.append(
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # the window runs over distinct values only, partitioned by column
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def joined_shape(facts: DataFrame, dimensions: list[tuple[str, DataFrame]], table_name: str) -> DataFrame:
    """What ``table_shape`` gives for ``facts`` left-joined with the dimensions on (key, table), without joining them.

    Each dimension becomes one row per key: how many rows match, and their null cells.
    Facts are folded to one row per combination of keys, with their number and nulls.
    """
    keys = [key for key, _ in dimensions]
    nulls = sum((F.col(c).isNull().cast("long") for c in facts.columns), F.lit(0).cast("long"))
    rows = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(nulls).alias("_nulls"))
    width = len(facts.columns)
    for key, table in dimensions:
        own = [c for c in table.columns if c != key]
        width += len(own)
        missing = sum((F.col(c).isNull().cast("long") for c in own), F.lit(0).cast("long"))
        found = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_matches"), F.sum(missing).alias("_missing"))
        matches = F.coalesce("_matches", F.lit(1))
        joined = rows.join(found, key, "left")
        # every match repeats the row; a row without one gets a null for each attribute
        nulls = F.col("_nulls") * matches + F.col("_rows") * F.coalesce("_missing", F.lit(len(own)))
        rows = joined.select(*keys, (F.col("_rows") * matches).alias("_rows"), nulls.alias("_nulls"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.agg(F.lit(table_name).alias("table_name"), total("_rows").alias("rows"), F.lit(width).cast("int").alias("columns"), total("_nulls").alias("missing_cells"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


PLATFORM_COLUMNS = {
    "learners": ("user_id", "age", "gender", "email"),
    "instructors": (
        "teacher_id",
        "teacher_name",
        "age",
        "gender",
        "expertise",
        "years_of_experience",
        "teacher_rating",
    ),
    "courses": (
        "course_id",
        "course_name",
        "course_category",
        "course_type",
        "course_level",
        "course_price",
        "course_duration",
        "course_rating",
    ),
    "purchases": (
        "transaction_id",
        "user_id",
        "course_id",
        "transaction_date",
        "amount",
        "payment_method",
        "teacher_id",
        "recorded_at",
    ),
}


def _table_quality_sql(table: str, columns: Sequence[str]) -> str:
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in columns)
    group = ", ".join(columns)
    return (
        f"SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
        f"CAST({len(columns)} AS INTEGER) AS columns, "
        f"CAST(coalesce(sum(n * nulls), 0) AS BIGINT) AS missing_cells, "
        f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows "
        f"FROM (SELECT count(*) AS n, any_value({nulls}) AS nulls FROM {table} GROUP BY {group})"
    )


TABLE_QUALITY_SQL = "\nUNION ALL\n".join(_table_quality_sql(t, c) for t, c in PLATFORM_COLUMNS.items())


def _column_profile_sql(table: str, columns: Sequence[str], types: dict[str, str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{types[c]}' AS data_type, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS missing, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) "
            f"* 100 / count(*) * 100, 0) / 100 END AS missing_pct, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


SPARK_TYPE_NAMES = {
    "learners": {"user_id": "bigint", "age": "int", "gender": "string", "email": "string"},
    "instructors": {
        "teacher_id": "bigint",
        "teacher_name": "string",
        "age": "int",
        "gender": "string",
        "expertise": "string",
        "years_of_experience": "int",
        "teacher_rating": "double",
    },
    "courses": {
        "course_id": "bigint",
        "course_name": "string",
        "course_category": "string",
        "course_type": "string",
        "course_level": "string",
        "course_price": "double",
        "course_duration": "double",
        "course_rating": "double",
    },
    "purchases": {
        "transaction_id": "bigint",
        "user_id": "bigint",
        "course_id": "bigint",
        "transaction_date": "date",
        "amount": "double",
        "payment_method": "string",
        "teacher_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile_sql(t, c, SPARK_TYPE_NAMES[t]) for t, c in PLATFORM_COLUMNS.items()
)


def _describe_sql(table: str, column: str) -> str:
    def r(x: str) -> str:
        return f"round_even(({x}) * 100, 0) / 100"

    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS count, "
        f"{r(f'avg({column})')} AS mean, {r(f'stddev_samp({column})')} AS std, "
        f"{r(f'min({column})')} AS min, "
        f"{r(f'quantile_cont({column}, 0.25)')} AS p25, {r(f'quantile_cont({column}, 0.5)')} AS p50, "
        f"{r(f'quantile_cont({column}, 0.75)')} AS p75, {r(f'max({column})')} AS max FROM {table}"
    )


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    _describe_sql(t, c) for t, cols in NUMERIC_MEASURES.items() for c in cols
)

VALUE_COUNTS_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank "
    "FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}.{c}' AS column_name, {c} AS value, count(*) AS count FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, c in COUNTED_COLUMNS
    )
    + ")"
)


def _shape_sql(name: str, statement: str, columns: Sequence[str]) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in columns)
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, CAST({len(columns)} AS INTEGER) AS columns, "
            f"CAST({nulls} AS BIGINT) AS missing_cells FROM ({statement})")


MASTER_COLUMNS = (
    *PLATFORM_COLUMNS["purchases"],
    "course_name", "course_category", "course_type", "course_level", "course_price", "course_duration",
    "course_rating", "teacher_name", "teacher_age", "teacher_gender", "expertise", "years_of_experience",
    "teacher_rating", "user_age", "user_gender", "email",
)
SUMMARY_COLUMNS = (
    *PLATFORM_COLUMNS["courses"], "enrollment_count", "total_revenue", "teacher_id", "teacher_name", "teacher_age",
    "teacher_gender", "expertise", "years_of_experience", "teacher_rating",
)
CATEGORY_COLUMNS = (
    "course_category", "total_courses", "total_enrollments", "total_revenue", "avg_course_price",
    "avg_course_rating", "avg_teacher_experience",
)


def merge_integrity_sql(master_sql: str, summary_sql: str, category_sql: str) -> str:
    """Reference SQL for the shapes of the three joined tables, given their statements."""
    return "\nUNION ALL\n".join(
        [
            _shape_sql("master_transactions", master_sql, MASTER_COLUMNS),
            _shape_sql("course_summary", summary_sql, SUMMARY_COLUMNS),
            _shape_sql("category_summary", category_sql, CATEGORY_COLUMNS),
        ]
    )


INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, "
    f"CAST({len(c)} AS INTEGER) AS columns FROM {t}"
    for t, c in PLATFORM_COLUMNS.items()
)
