"""Failure rates of groups, shrunk towards a prior by how much the groups really differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shrunken_rates(groups: DataFrame, parent: str | None = None) -> DataFrame:
    """Adds ``rate`` to groups with ``n`` rows and ``bad`` (a count or a sum of chances).

    The rate is the posterior mean under a beta prior whose mean is the overall
    rate, or the column ``parent``, and whose strength is fitted to all groups by
    the method of moments: the more the groups differ beyond chance, the weaker it
    is. A group with few rows stays near its prior.
    """
    total = groups.agg(
        F.sum("n").alias("_n"), F.sum("bad").alias("_bad"), F.count("*").alias("_groups"), (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("_nn")
    )
    mean = F.col(parent) if parent else (F.col("_bad") + 0.5) / (F.col("_n") + 1)
    all_groups = groups.crossJoin(F.broadcast(total)).withColumn("_mean", mean)  # one row of totals
    noise = F.col("_mean") * (1 - F.col("_mean"))
    apart = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("_mean"), 2))
    spread = all_groups.agg(apart.alias("_apart"), F.avg(noise).alias("_noise"))
    all_groups = all_groups.crossJoin(F.broadcast(spread))
    between = (F.col("_apart") - (F.col("_groups") - 1) * F.col("_noise")) / F.greatest(F.col("_n") - F.col("_nn"), F.lit(1.0))
    strength = F.greatest(F.col("_noise") / F.greatest(between, F.col("_noise") / 1e6, F.lit(1e-12)) - 1, F.lit(1.0))
    rate = (F.col("bad") + strength * F.col("_mean")) / (F.col("n") + strength)
    return all_groups.select(*groups.columns, rate.alias("rate"))
