"""Distribution and relationship statistics of the course measures.

These return the numbers behind the usual charts: histograms, kernel density
curves, a trend line with a bootstrap band, correlations, standard scores and
box-plot statistics. All of them work on the course summary (one row per course).

Scale notes:

* per-measure statistics are a handful of scalars; they are computed in one
  aggregation and folded into later expressions as literals, so no join is
  needed to bring them back to the rows;
* the density curve and the bootstrap band multiply rows by grid points and
  replicates, but through ``explode`` into an aggregation with map-side partial
  sums: the shuffle carries at most one row per grid point or replicate and task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.operators.quantiles import exact_quantiles

# The seven course measures, in report order.
MEASURES = (
    "course_price",
    "course_duration",
    "course_rating",
    "years_of_experience",
    "teacher_rating",
    "enrollment_count",
    "total_revenue",
)


def long_values(df: DataFrame, measures: Sequence[str], key: str | None = None) -> DataFrame:
    """(key, measure, value) rows for the given measures; NULL values kept."""
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    cols = [key] if key else []
    return df.select(*cols, F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# Histograms


def histograms(summary: DataFrame, measures=("enrollment_count", "total_revenue"), bins: int = 15) -> DataFrame:
    """Equal-width bins from min to max per measure, last bin closed, empty bins kept."""
    values = long_values(summary, measures).where(F.col("value").isNotNull())
    rng = values.groupBy("measure").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select(
        "measure",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # one row per measure: a bounded side, joined by measure name
    joined = values.join(F.broadcast(rng), "measure")

    def low(b: Column) -> Column:
        return F.col("lo") + (b - 1) * F.col("w")

    guess = (F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1).cast("int")
    adjusted = (
        F.when(F.col("value") < low(guess), guess - 1)
        .when(F.col("value") >= low(guess + 1), guess + 1)
        .otherwise(guess)
    )
    binned = joined.withColumn("bin", F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("measure", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        "measure",
        "bin",
        low(F.col("bin")).alias("low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("high"),
    )
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int").alias("bin"), "low", "high",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


# ---------------------------------------------------------------------------
# Kernel density

# exp(-z^2 / 2) is exactly 0.0 in double precision beyond |z| = 38.6, so grid
# points further than this many bandwidths from a value receive nothing from it.
KERNEL_REACH = 40.0


def density_curves(summary: DataFrame, measures=("enrollment_count", "total_revenue"), points: int = 200,
                   bins: int = 15) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth.

    Equal values are counted once with a weight first; each distinct value then
    contributes to the grid points within reach of its kernel.
    """
    values = long_values(summary, measures).where(F.col("value").isNotNull())
    stats = values.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("mn"),
        F.max("value").alias("mx"),
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "measure",
        "n",
        "mn",
        "mx",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        ((F.col("mx") - F.col("mn")) / F.lit(float(points - 1))).alias("step"),
    )
    weighted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("k"))
    joined = weighted.join(F.broadcast(stats), "measure")
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("mn")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("value") + reach - F.col("mn")) / F.col("step")).cast("int"))
    spread = joined.where(first <= last).select(
        "measure", "value", "k", "h", "mn", "step", F.explode(F.sequence(first, last)).alias("point")
    )
    x = F.col("mn") + F.col("point") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    sums = spread.groupBy("measure", "point").agg(F.sum(F.col("k") * F.exp(-z * z / 2)).alias("_kernel"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, ["measure", "point"], "left")
    density = F.coalesce(F.col("_kernel"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        "measure",
        F.col("point").cast("int").alias("point"),
        (F.col("mn") + F.col("point") * F.col("step")).alias("x"),
        density.alias("density"),
        (density * F.col("n") * (F.col("mx") - F.col("mn")) / F.lit(float(bins))).alias("scaled_count"),
    )


# ---------------------------------------------------------------------------
# Trend line and bootstrap band


def trend_line(df: DataFrame, x: str = "course_duration", y: str = "enrollment_count") -> DataFrame:
    """Least-squares line of y on x over rows with both known; NULL slope for a constant x."""
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(F.col(x).cast("double")).alias("_vx"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("_cxy"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y).cast("double")).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.col("n").cast("long").alias("n"),
    )


def poisson_one(u: Column, kmax: int = 12) -> Column:
    """A Poisson(1) draw from a uniform u in [0, 1), by inverting its distribution function."""
    expr = None
    cdf = 0.0
    term = math.exp(-1.0)
    for k in range(kmax):
        cdf += term
        expr = F.when(u < F.lit(cdf), F.lit(k)) if expr is None else expr.when(u < F.lit(cdf), F.lit(k))
        term /= k + 1
    return expr.otherwise(F.lit(kmax))


def bootstrap_weights(df: DataFrame, key: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Every row once per replicate it is drawn in, with its Poisson(1) weight ``wt`` (> 0).

    The weight of a row in replicate r depends only on (seed, r, key), so a
    replicate is the same however the rows are partitioned or ordered.
    """
    rep = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("rep"))
    h = F.xxhash64(F.lit(seed), F.col("rep"), F.col(key))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return rep.withColumn("wt", poisson_one(u)).where(F.col("wt") > 0)


def trend_band(df: DataFrame, x: str = "course_duration", y: str = "enrollment_count", key: str = "course_id",
               replicates: int = 1000, points: int = 100, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Bootstrap confidence band of the least-squares line at evenly spaced x values.

    Poisson bootstrap: every row gets an independent Poisson(1) weight in each
    replicate, derived from a seeded hash of (replicate, key), so no resampled
    copy of the data is ever built. Per replicate only five weighted sums are
    kept; the shuffle carries one partial row per replicate and task.
    """
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(key), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    weighted = bootstrap_weights(used, key, replicates, seed)
    sums = weighted.groupBy("rep").agg(
        F.sum("wt").alias("sw"),
        F.sum(F.col("wt") * F.col("x")).alias("sx"),
        F.sum(F.col("wt") * F.col("y")).alias("sy"),
        F.sum(F.col("wt") * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("wt") * F.col("x") * F.col("y")).alias("sxy"),
    )
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")
    slope = sxy_c / sxx_c
    fits = sums.where(sxx_c > 1e-12 * F.col("sxx")).select(
        "rep", slope.alias("b"), (F.col("sy") / F.col("sw") - slope * F.col("sx") / F.col("sw")).alias("a")
    )
    # the fitted line and the x range: five scalars
    line = trend_line(used, "x", "y").collect()[0]
    rng = used.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).collect()[0]
    spark = df.sparkSession
    if rng["mn"] is None:
        return spark.createDataFrame([], "point int, x double, fit double, low double, high double")
    mn, mx = float(rng["mn"]), float(rng["mx"])
    step = (mx - mn) / (points - 1) if points > 1 else 0.0

    def gx(point: Column) -> Column:
        return F.lit(mn) + point.cast("double") * F.lit(step)

    tail = (1.0 - level) / 2.0
    # each replicate's line at every grid point: replicates x points rows
    curves = fits.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).select(
        "point", (F.col("a") + F.col("b") * gx(F.col("point"))).alias("v")
    )
    band = curves.groupBy("point").agg(F.percentile("v", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_q"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    fit = F.lit(None).cast("double")
    if line["slope"] is not None:
        fit = F.lit(float(line["intercept"])) + F.lit(float(line["slope"])) * gx(F.col("point"))
    return grid.join(band, "point", "left").select(
        "point",
        gx(F.col("point")).alias("x"),
        fit.alias("fit"),
        F.col("_q")[0].alias("low"),
        F.col("_q")[1].alias("high"),
    )


# ---------------------------------------------------------------------------
# Correlations, standard scores, box plots


def correlation_matrix(summary: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are known.

    Each row gives its pairs of known values, which are folded into four sums per pair
    before the shuffle. A pair that no row knows has n = 0, also in an empty table.
    """
    values = {m: F.col(m).cast("double") for m in measures}
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    entries = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), values[a].alias("x"), values[b].alias("y")) for a, b in pairs))
    nothing = summary.sparkSession.range(1).select(*(F.lit(None).cast("double").alias(m) for m in measures))
    sums = summary.select(F.inline(entries)).union(nothing.select(F.inline(entries))).groupBy("a", "b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("xx"), F.regr_syy("y", "x").alias("yy"), F.regr_sxy("y", "x").alias("xy")
    )
    known = (F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0)
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))))
    found = sums.select("a", "b", F.when(known, r).alias("r"), F.col("n").cast("long").alias("n"))
    mirrored = F.array(F.struct("a", "b", "r", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "r", "n"))
    return found.select(F.inline(F.when(F.col("a") == F.col("b"), F.slice(mirrored, 1, 1)).otherwise(mirrored)))


def measure_moments(summary: DataFrame, measures: Sequence[str] = MEASURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each measure: fourteen scalars."""
    aggs = []
    for m in measures:
        aggs += [F.avg(F.col(m).cast("double")).alias(f"{m}__m"), F.stddev_pop(F.col(m).cast("double")).alias(f"{m}__s")]
    row = summary.agg(*aggs).collect()[0]
    return {m: (row[f"{m}__m"], row[f"{m}__s"]) for m in measures}


def zscores(summary: DataFrame, measures: Sequence[str] = MEASURES, key: str = "course_id") -> DataFrame:
    """(key, measure, z) for every course and measure; NULL for a NULL value or zero deviation."""
    moments = measure_moments(summary, measures)
    return long_values(summary, measures, key=key).select(
        key, "measure", _standardise(F.col("value"), moments).alias("z")
    )


def _standardise(x: Column, moments: dict[str, tuple[float, float]]) -> Column:
    """z of a value of the row's measure, by the measure's mean and deviation (literals)."""
    out = None
    for m, (mean, sd) in moments.items():
        if mean is None or sd is None or sd == 0:
            continue
        z = (x - F.lit(mean)) / F.lit(sd)
        out = F.when(F.col("measure") == m, z) if out is None else out.when(F.col("measure") == m, z)
    return F.lit(None).cast("double") if out is None else out


def box_fences(summary: DataFrame, measures: Sequence[str] = MEASURES) -> tuple[DataFrame, dict]:
    """Per measure with a non-zero deviation: quartiles and 1.5 IQR fences of its values.

    Standard scores are an increasing linear map of the values, so quartiles,
    fences and the inside/outside test are taken on the values themselves and
    mapped to scores at the end: the test then has no rounding from the map.
    """
    moments = measure_moments(summary, measures)
    kept = [m for m in measures if moments[m][1] not in (None, 0)]
    if not kept:
        schema = "measure string, x1 double, x2 double, x3 double, fence_low double, fence_high double"
        return summary.sparkSession.createDataFrame([], schema), moments
    values = long_values(summary, kept, key=None).where(F.col("value").isNotNull())
    q = exact_quantiles(values, ["measure"], "value", [0.25, 0.5, 0.75], alias="_q")
    q = q.select("measure", F.col("_q")[0].alias("x1"), F.col("_q")[1].alias("x2"), F.col("_q")[2].alias("x3"))
    iqr = F.col("x3") - F.col("x1")
    fences = q.withColumns({"fence_low": F.col("x1") - 1.5 * iqr, "fence_high": F.col("x3") + 1.5 * iqr})
    return fences, moments


def box_stats(summary: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Quartiles, whiskers (furthest scores inside the fences) and outlier counts per measure."""
    fences, moments = box_fences(summary, measures)
    kept = [m for m in measures if moments[m][1] not in (None, 0)]
    if not kept:
        return summary.sparkSession.createDataFrame(
            [], "measure string, q1 double, median double, q3 double, whisker_low double, whisker_high double, "
                "outliers bigint")
    values = long_values(summary, kept).where(F.col("value").isNotNull())
    # one row per measure: a bounded side
    joined = values.join(F.broadcast(fences), "measure")
    inside_low = F.col("value") >= F.col("fence_low")
    inside_high = F.col("value") <= F.col("fence_high")
    grouped = joined.groupBy("measure", "x1", "x2", "x3").agg(
        F.min(F.when(inside_low, F.col("value"))).alias("w_low"),
        F.max(F.when(inside_high, F.col("value"))).alias("w_high"),
        F.count_if(~(inside_low & inside_high)).alias("outliers"),
    )
    return grouped.select(
        "measure",
        _standardise(F.col("x1"), moments).alias("q1"),
        _standardise(F.col("x2"), moments).alias("median"),
        _standardise(F.col("x3"), moments).alias("q3"),
        _standardise(F.col("w_low"), moments).alias("whisker_low"),
        _standardise(F.col("w_high"), moments).alias("whisker_high"),
        "outliers",
    )


def outlier_rows(summary: DataFrame, measures: Sequence[str] = MEASURES, key: str = "course_id") -> DataFrame:
    """Rows whose score lies beyond the fences of its measure, with the side."""
    fences, moments = box_fences(summary, measures)
    kept = [m for m in measures if moments[m][1] not in (None, 0)]
    if not kept:
        key_type = summary.schema[key].dataType.simpleString()
        return summary.sparkSession.createDataFrame([], f"{key} {key_type}, measure string, z double, side string")
    values = long_values(summary, kept, key=key).where(F.col("value").isNotNull())
    joined = values.join(F.broadcast(fences), "measure")
    side = F.when(F.col("value") < F.col("fence_low"), "low").when(F.col("value") > F.col("fence_high"), "high")
    return joined.select(key, "measure", _standardise(F.col("value"), moments).alias("z"), side.alias("side")).where(
        F.col("side").isNotNull()
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); ``{summary}`` is the course summary statement.

HISTOGRAMS_SQL = """
WITH summary AS ({summary}),
vals AS (
    SELECT 'enrollment_count' AS measure, CAST(enrollment_count AS DOUBLE) AS v FROM summary
    UNION ALL SELECT 'total_revenue', total_revenue FROM summary),
rng AS (
    SELECT measure,
           CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals WHERE v IS NOT NULL GROUP BY measure),
bins AS (
    SELECT measure, b AS bin, lo + (b - 1) * ((hi - lo) / 15) AS low, lo + b * ((hi - lo) / 15) AS high, hi
    FROM rng, range(1, 16) t(b))
SELECT bins.measure, CAST(bin AS INTEGER) AS bin, low, high,
       count(v) FILTER (WHERE v >= low AND (v < high OR (bin = 15 AND v <= hi))) AS count
FROM bins LEFT JOIN vals ON bins.measure = vals.measure
GROUP BY bins.measure, bin, low, high
"""

DENSITY_CURVES_SQL = """
WITH summary AS ({summary}),
vals AS (
    SELECT 'enrollment_count' AS measure, CAST(enrollment_count AS DOUBLE) AS v FROM summary
    UNION ALL SELECT 'total_revenue', total_revenue FROM summary),
st AS (
    SELECT measure, count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS mn, max(v) AS mx
    FROM vals WHERE v IS NOT NULL GROUP BY measure HAVING count(v) >= 2 AND stddev_samp(v) > 0),
grid AS (SELECT st.*, i AS point, mn + i * ((mx - mn) / 199) AS x FROM st, range(0, 200) t(i)),
dens AS (
    SELECT grid.measure, point, x, n, mn, mx,
           sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
    FROM grid JOIN vals ON grid.measure = vals.measure AND vals.v IS NOT NULL
    GROUP BY grid.measure, point, x, n, h, mn, mx)
SELECT measure, CAST(point AS INTEGER) AS point, x, density, density * n * (mx - mn) / 15 AS scaled_count FROM dens
"""

TREND_LINE_SQL = """
WITH summary AS ({summary}),
used AS (SELECT CAST(course_duration AS DOUBLE) AS x, CAST(enrollment_count AS DOUBLE) AS y
         FROM summary WHERE course_duration IS NOT NULL AND enrollment_count IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       count(*) AS n
FROM used
"""

_MEASURE_LIST = ", ".join(f"'{m}'" for m in MEASURES)

_LONG_SQL = "\n        UNION ALL ".join(
    f"SELECT course_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM summary" for m in MEASURES
)

CORRELATION_MATRIX_SQL = (
    """
WITH summary AS ({summary}),
long AS ("""
    + _LONG_SQL
    + """),
pairs AS (
    SELECT a.measure AS a, b.measure AS b, a.value AS x, b.value AS y
    FROM long a JOIN long b ON a.course_id = b.course_id
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL)
SELECT a, b,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN CASE WHEN a = b THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(y, x))) END END AS r,
       count(*) AS n
FROM pairs GROUP BY a, b
"""
)

ZSCORES_SQL = (
    """
WITH summary AS ({summary}),
long AS ("""
    + _LONG_SQL
    + """),
st AS (SELECT measure, avg(value) AS m, stddev_pop(value) AS s FROM long GROUP BY measure)
SELECT course_id, long.measure, CASE WHEN s > 0 THEN (value - m) / s END AS z
FROM long JOIN st ON long.measure = st.measure
"""
)

_VALUE_FENCES_SQL = (
    """
WITH summary AS ({summary}),
long AS ("""
    + _LONG_SQL
    + """),
st AS (SELECT measure, avg(value) AS m, stddev_pop(value) AS s FROM long GROUP BY measure),
v AS (SELECT long.course_id, long.measure, long.value, m, s FROM long JOIN st ON long.measure = st.measure
      WHERE long.value IS NOT NULL AND s > 0),
q AS (SELECT measure, quantile_cont(value, 0.25) AS x1, quantile_cont(value, 0.5) AS x2,
             quantile_cont(value, 0.75) AS x3
      FROM v GROUP BY measure),
f AS (SELECT *, x1 - 1.5 * (x3 - x1) AS lo, x3 + 1.5 * (x3 - x1) AS hi FROM q)"""
)

BOX_STATS_SQL = (
    _VALUE_FENCES_SQL
    + """
SELECT f.measure, (x1 - any_value(m)) / any_value(s) AS q1, (x2 - any_value(m)) / any_value(s) AS median,
       (x3 - any_value(m)) / any_value(s) AS q3,
       (min(value) FILTER (WHERE value >= lo) - any_value(m)) / any_value(s) AS whisker_low,
       (max(value) FILTER (WHERE value <= hi) - any_value(m)) / any_value(s) AS whisker_high,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM v JOIN f ON v.measure = f.measure
GROUP BY f.measure, x1, x2, x3
"""
)

OUTLIER_ROWS_SQL = (
    _VALUE_FENCES_SQL
    + """
SELECT course_id, v.measure, (value - m) / s AS z, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side
FROM v JOIN f ON v.measure = f.measure
WHERE value < lo OR value > hi
"""
)
