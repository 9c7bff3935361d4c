"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target number of words. A source that must give more than it
has gives whole copies of all its documents first; the rest is a sample without
replacement, drawn by ranking documents on random odds divided by the odds of
their inclusion, and taken in that order until the words wanted are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.llm.common import count_words, uniform
from coursecast.plans.outputs import materialize

BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(``source``, ``source_no``, ``source_size``, ``target``) from documents' ``source`` and ``size``.

    Sources in code-point order (NULL last) take the weights in turn and share
    ``share`` times all words. No target is above ``most`` times what the source
    has; what it can't give goes to the others by weight. One row per source, so
    the windows without partitions below stay small.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(names)).withColumn("weight", weight)
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # water filling: sources reach their limits in the order of limit / weight
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.least(F.sum("source_size").over(everything) * F.lit(float(share)), F.sum("limit").over(everything))
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (wanted - full) / open_weight)
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    target = F.least("limit", F.coalesce(F.max(below).over(everything) * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def pareto_rank(chance: Column, key: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, infinity) to (0, 1); the smallest are taken first."""
    u = uniform(key, seed)
    odds = u / (1 - u) * (1 - chance) / chance
    return odds / (1 + odds)


def pareto_sample(spark: SparkSession, items: DataFrame, seed: int = 42) -> DataFrame:
    """Adds ``copies`` to items with ``group`` (not NULL), ``id``, ``size`` and ``expected`` copies.

    All items get the whole part of ``expected``. The fraction left is the chance
    of one more copy: items are taken in Pareto order until their sizes reach the
    expected sum of the group, to the nearest item. The place where a group's
    order is cut is found by summing sizes in 4,096 bins, twice, so that only the
    items of one narrow bin are ever sorted together, however large the group is.
    Items of equal id and size share one random number. Columns other than these
    four are kept; ``id`` may be NULL.
    """
    whole = F.floor("expected")
    chance = F.col("expected") - whole
    ranked = items.withColumns({"_chance": chance, "_rank": F.when(chance > 0, pareto_rank(chance, F.col("id"), seed))})
    scaled = F.col("_rank") * BINS
    ranked = materialize(spark, ranked.withColumns({"_bin": F.floor(scaled), "_part": F.floor((scaled - F.floor(scaled)) * BINS)}), "ranked")
    sampled = ranked.where("_rank IS NOT NULL")
    left = sampled.groupBy("group").agg(F.sum(F.col("_chance") * F.col("size")).alias("_left"))
    cut = None
    for digit, keys in (("_bin", []), ("_part", ["_bin"])):
        among = sampled if cut is None else sampled.join(cut, ["group", *keys])
        sums = among.groupBy("group", *keys, digit).agg(F.sum("size").alias("_sum"))
        before = F.sum("_sum").over(Window.partitionBy("group").orderBy(digit)) - F.col("_sum")
        sums = sums.join(left, "group").withColumn("_before", before).where("_before <= _left")
        last = F.max_by(F.struct(digit, "_before"), digit)
        cut = sums.groupBy("group", *keys).agg(last.alias("_last"), F.first("_left").alias("_left"))
        left = cut.select("group", (F.col("_left") - F.col("_last._before")).alias("_left"))
        cut = cut.select("group", *keys, F.col(f"_last.{digit}").alias(digit))
    cut = materialize(spark, cut.join(left, "group").select("group", F.col("_bin").alias("_cut_bin"), F.col("_part").alias("_cut_part"), "_left"), "cuts")
    placed = ranked.join(cut, "group", "left")
    place = F.struct("_bin", "_part")
    edge = F.struct(F.col("_cut_bin").alias("_bin"), F.col("_cut_part").alias("_part"))
    at_edge = F.coalesce(F.col("_rank").isNotNull() & (place == edge), F.lit(False))
    order = Window.partitionBy("group").orderBy("_rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge_rows = placed.where(at_edge).withColumn("_sum", F.sum("size").over(order) - F.col("size") / 2)
    other_rows = placed.where(~at_edge).withColumn("_sum", F.when(place < edge, F.lit(float("-inf"))))
    more = (F.col("_rank").isNotNull() & F.coalesce(F.col("_sum") <= F.col("_left"), F.lit(False))).cast("long")
    own = [c for c in ranked.columns if c not in ("_chance", "_rank", "_bin", "_part")]
    return edge_rows.unionByName(other_rows).select(*own, (F.floor("expected") + more).alias("copies"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are words; NULL and empty texts have size 0. Every source's ``taken``
    comes to its target but for part of one document. A NULL source is a source
    of its own. The same table and seed give the same mix. An empty table gives
    no rows.
    """
    sizes = materialize(spark, docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    targets = materialize(spark, source_targets(sizes, weights, share, most), "targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    items = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("doc_id").alias("id"), "source", "size", "source_size", "target", F.col("source_no").alias("group"), expected.alias("expected")
    )
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return pareto_sample(spark, items, seed).select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", taken, "copies")


def repeat_by_mix(spark: SparkSession, docs: DataFrame, seed: int = 42, **settings) -> DataFrame:
    """The documents of the mix, each row as often as it is taken; ids may be NULL or repeated.

    The sample is drawn without the texts. What it comes to is one number for each
    source: documents up to that place in the Pareto order are taken once more. So the
    texts are read and repeated where they are. Equal rows are taken equally often.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.struct("*")).alias("doc_id"))
    mixed = mix_sources(spark, keyed.select("doc_id", "row.source", "row.text"), seed=seed, **settings)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    mixed = mixed.select("doc_id", "source", "copies", expected.alias("expected")).withColumn("whole", F.floor("expected"))
    chance = F.col("expected") - F.col("whole")
    rank = F.when(chance > 0, pareto_rank(chance, F.col("doc_id"), seed))
    last = F.max(F.when(F.col("copies") > F.col("whole"), rank)).alias("last")
    cuts = materialize(spark, mixed.groupBy(F.col("source").alias("_source")).agg(F.first("expected").alias("expected"), F.first("whole").alias("whole"), last), "mix")
    placed = keyed.join(cuts, F.col("row.source").eqNullSafe(F.col("_source")))
    copies = F.col("whole") + F.coalesce(rank <= F.col("last"), F.lit(False)).cast("long")
    return placed.select("row", copies.alias("copies")).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
