"""Profiling jobs over the four platform tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import profiling as P
from coursecast.plans.outputs import run_folder, write_table
from coursecast.sources.tables import PLATFORM_TABLES, load_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every column of the platform tables."""
    tables = load_tables(spark, data_dir)
    return _union([P.column_profile(tables[name], name) for name in PLATFORM_TABLES])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric description with exact quartiles of course, instructor and purchase measures."""
    return P.describe_numeric(load_tables(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric description with sketch-based quartiles, for very large tables."""
    return P.approx_describe_numeric(load_tables(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of category, type, level and payment method."""
    return P.value_counts(load_tables(spark, data_dir))


def profile_platform_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows, columns, null cells and repeated rows per table.

    Writes the column profile, numeric description and value counts beside it.
    The four outputs are independent, so they are written from four driver
    threads and Spark runs their jobs side by side.
    """
    folder = run_folder(spark, "profile_platform_tables", output)
    tables = load_tables(spark, data_dir)
    outputs = {
        "column_profile": lambda: _union([P.column_profile(tables[n], n) for n in PLATFORM_TABLES]),
        "describe_numeric": lambda: P.describe_numeric(tables),
        "value_counts": lambda: P.value_counts(tables),
        "table_quality": lambda: _union([P.table_quality(tables[n], n) for n in PLATFORM_TABLES]),
    }
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {name: pool.submit(lambda n=name, build=build: write_table(spark, build(), folder, n))
                   for name, build in outputs.items()}
        written = {name: f.result() for name, f in futures.items()}
    return written["table_quality"]
