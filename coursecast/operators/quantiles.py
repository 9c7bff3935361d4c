"""Exact interpolated quantiles without holding a whole group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer, so a group of a billion distinct values lands whole in one task. Here the
distinct values with their counts are sorted over many tasks instead: each range
of values knows how many lie in the ranges before it, so every task finds the
ranks of its own values, and the few wanted ones are picked out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.session import checkpoint_dir


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    alias: str = "quantiles") -> DataFrame:
    """Per group: ``count`` and an array of quantiles at ``probs``.

    Each quantile interpolates linearly between the order statistics around
    position p x (count - 1), counting from 0, as Spark's ``percentile`` does.
    NULL values are ignored; groups without values are absent.
    """
    checkpoint_dir(df.sparkSession)
    groups = list(groups)
    values = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    counts = values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_k"))
    # the checkpoint fixes which range a value lies in, also when an executor is lost
    placed = counts.repartitionByRange(*groups, "_v").withColumn("_range", F.spark_partition_id()).checkpoint()
    # one row per range in these windows
    group = Window.partitionBy(*groups)
    sizes = placed.groupBy(*groups, "_range").agg(F.sum("_k").alias("_size")).select(
        *groups,
        "_range",
        (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("_n"),
    )
    in_range = Window.partitionBy(*groups, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.withColumn("_upto", F.sum("_k").over(in_range)).join(sizes, [*groups, "_range"])
    end = F.col("_before") + F.col("_upto")

    def value_at(position):
        return F.max(F.when((end - F.col("_k") <= position) & (position < end), F.col("_v")))

    wanted = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        wanted += [value_at(F.floor(position)).alias(f"_low{i}"), value_at(F.ceil(position)).alias(f"_high{i}")]
    found = ranked.groupBy(*groups, F.col("_n").alias("count")).agg(*wanted)

    def quantile(i, p):
        position = F.lit(float(p)) * (F.col("count") - 1)
        share = position - F.floor(position)
        between = (1 - share) * F.col(f"_low{i}") + share * F.col(f"_high{i}")
        return F.when(share == 0, F.col(f"_low{i}")).otherwise(between)

    return found.select(*groups, "count", F.array(*[quantile(i, p) for i, p in enumerate(probs)]).alias(alias))
