"""Declared schemas of the platform tables and typed loading.

Every table is read with its declared schema, so nothing is inferred and a
missing input fails before any work starts. Floating NaN is turned into SQL NULL
on load: the rest of the package treats a missing measure as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from coursecast.session import path_exists


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("transaction_id", LongType()),
    ("user_id", LongType()),
    ("course_id", LongType()),
    ("transaction_date", DateType()),
    ("amount", DoubleType()),
    ("payment_method", StringType()),
    ("teacher_id", LongType()),
    ("recorded_at", TimestampNTZType()),
)

LEARNERS = _schema(
    ("user_id", LongType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("email", StringType()),
)

INSTRUCTORS = _schema(
    ("teacher_id", LongType()),
    ("teacher_name", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("expertise", StringType()),
    ("years_of_experience", IntegerType()),
    ("teacher_rating", DoubleType()),
)

COURSE_COLUMNS = _schema(
    ("course_name", StringType()),
    ("course_category", StringType()),
    ("course_type", StringType()),
    ("course_level", StringType()),
    ("course_price", DoubleType()),
    ("course_duration", DoubleType()),
    ("course_rating", DoubleType()),
)

COURSES = StructType([StructField("course_id", LongType(), True), *COURSE_COLUMNS.fields])

COURSE_REVISIONS = StructType(
    [
        StructField("revision_id", LongType(), True),
        StructField("course_id", LongType(), True),
        StructField("revised_at", TimestampNTZType(), True),
        StructField("is_deleted", BooleanType(), True),
        *COURSE_COLUMNS.fields,
    ]
)

PROPOSALS = _schema(
    ("proposal_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("course_category", StringType()),
    ("course_level", StringType()),
    ("course_price", DoubleType()),
    ("course_duration", DoubleType()),
    ("course_rating", DoubleType()),
    ("years_of_experience", IntegerType()),
    ("teacher_rating", DoubleType()),
    ("domain_match", BooleanType()),
    ("teacher_age", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "learners": LEARNERS,
    "instructors": INSTRUCTORS,
    "courses": COURSES,
    "purchases": PURCHASES,
    "course_revisions": COURSE_REVISIONS,
    "proposals": PROPOSALS,
}

# the four source sheets of the platform, in their usual order
PLATFORM_TABLES = ("learners", "instructors", "courses", "purchases")


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a table folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL; other columns pass through untouched."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast(DoubleType())).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema; a missing file is an error.

    Paths are resolved by Hadoop, so a folder on the cluster's default file
    system needs no scheme.
    """
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table {name!r} not found at {path}")
    schema = schema or SCHEMAS[name]
    return nan_to_null(spark.read.schema(schema).parquet(path))


def load_tables(spark: SparkSession, data_dir: str, names=PLATFORM_TABLES) -> dict[str, DataFrame]:
    """Load several tables at once; every one must exist."""
    missing = [n for n in names if not path_exists(spark, table_path(data_dir, n))]
    if missing:
        raise FileNotFoundError(f"input tables missing from {data_dir}: {', '.join(missing)}")
    return {name: read_table(spark, data_dir, name) for name in names}
