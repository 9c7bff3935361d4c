import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecast.operators import features as FT
from coursecast.operators import statistics as ST
from coursecast.operators import summary as S
from coursecast.plans import analysis as A
from conftest import assert_matches_sql

SUMMARY = S.COURSE_SUMMARY_SQL


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.course_features, FT.COURSE_FEATURES_SQL),
        (A.feature_band_counts, FT.FEATURE_BAND_COUNTS_SQL),
        (A.design_matrix, FT.DESIGN_MATRIX_SQL),
        (A.split_train_test, FT.SPLIT_TRAIN_TEST_SQL),
        (A.standardize_features, FT.STANDARDIZE_FEATURES_SQL),
        (A.enrollment_revenue_histograms, ST.HISTOGRAMS_SQL),
        (A.density_curves, ST.DENSITY_CURVES_SQL),
        (A.duration_trend_line, ST.TREND_LINE_SQL),
        (A.correlation_matrix, ST.CORRELATION_MATRIX_SQL),
        (A.zscores, ST.ZSCORES_SQL),
        (A.box_stats, ST.BOX_STATS_SQL),
        (A.outlier_rows, ST.OUTLIER_ROWS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_analysis_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql.format(summary=SUMMARY), data_dir, rel=1e-7)


def test_band_edges(spark):
    df = spark.createDataFrame(
        [(-1.0, 14.99, 2.49, 0), (0.0, 15.0, 2.5, 4), (100.0, 30.0, 3.5, 5), (100.01, 45.0, 4.5, 8),
         (300.0, None, None, 9), (300.01, None, None, None), (None, None, None, None)],
        "p double, d double, r double, e int")
    from coursecast.functions import expressions as X
    out = df.select(X.price_band("p").alias("p"), X.duration_bucket("d").alias("d"), X.rating_tier("r").alias("r"),
                    X.experience_bucket("e").alias("e")).collect()
    assert [r.p for r in out] == ["Budget", "Free", "Budget", "Mid-Tier", "Mid-Tier", "Premium", "Premium"]
    assert [r.d for r in out][:5] == ["Short (<15h)", "Medium (15-30h)", "Long (30-45h)", "Extensive (45h+)",
                                      "Extensive (45h+)"]
    assert [r.r for r in out][:5] == ["Below Average", "Average", "Good", "Top Rated", "Top Rated"]
    assert [r.e for r in out] == ["Junior (1-4y)", "Junior (1-4y)", "Mid-Level (5-8y)", "Mid-Level (5-8y)",
                                  "Senior (9y+)", "Senior (9y+)", "Senior (9y+)"]


def test_small_rules(spark):
    from coursecast.functions import expressions as X
    df = spark.createDataFrame([(4.5, 8, "\tDESIGN ", "Design", "Advanced", "Paid", 1.015),
                                (4.5, 0, None, None, "advanced", "paid", 300.0),
                                (None, 3, "x", "y", None, None, 0.0)],
                               "r double, y int, ex string, cat string, lv string, t string, v double")
    out = df.select(X.instructor_quality("r", "y").alias("q"), X.expertise_match("ex", "cat").alias("m"),
                    X.level_code("lv").alias("l"), X.is_paid_type("t").alias("p"),
                    X.round_half_even("v").alias("v")).collect()
    assert [r.q for r in out] == [9.89, 0.0, None]
    assert [r.m for r in out] == [1, 0, 0]
    assert [r.l for r in out] == [3, 1, 1]
    assert [r.p for r in out] == [1, 0, 0]
    assert out[0].v == 1.01


def test_split_is_exact_and_stable(spark):
    for n in (0, 1, 11, 237, 5000):
        df = spark.range(n).withColumnRenamed("id", "course_id")
        a = FT.split_train_test(df)
        got = {r.course_id for r in a.where("is_test").collect()}
        assert len(got) == math.ceil(0.2 * n) if n else len(got) == 0
        b = FT.split_train_test(df.repartition(7).orderBy(F.rand(3)))
        assert {r.course_id for r in b.where("is_test").collect()} == got


def test_scaling_statistics_population(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "course_price double")
    row = FT.scaling_statistics(df, ["course_price"]).collect()[0]
    assert (row.mean, row.scale) == (2.0, 1.0)
    const = spark.createDataFrame([(5.0,), (5.0,)], "course_price double")
    assert FT.scaling_statistics(const, ["course_price"]).collect()[0].scale == 1.0


def test_vocabulary_drops_first_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "course_category string")
    for c in FT.CATEGORICAL_FEATURES[1:]:
        df = df.withColumn(c, F.lit("z"))
    vocab = FT.fit_vocabulary(df)
    assert dict(vocab.levels)["course_category"] == ("b", "c")
    assert dict(vocab.levels)["price_band"] == ()


def test_trend_band_brackets_line(spark, sf_dir):
    band = A.duration_trend_band(spark, sf_dir).toPandas()
    assert len(band) == 100
    assert (band["low"] <= band["fit"] + 1e-9).mean() > 0.95
    assert (band["high"] >= band["fit"] - 1e-9).mean() > 0.95


def test_density_matches_brute_force(spark):
    # made-up values with repeats, a constant measure and an outlier
    rows = [(i, float(v), 5.0) for i, v in enumerate([1, 1, 2, 3, 3, 3, 10, 40, 2, 7])]
    df = spark.createDataFrame(rows, "course_id long, enrollment_count double, total_revenue double")
    got = ST.density_curves(df).toPandas().sort_values("point")
    assert set(got["measure"]) == {"enrollment_count"}
    v = np.array([r[1] for r in rows])
    n, h = len(v), v.std(ddof=1) * len(v) ** -0.2
    x = np.linspace(v.min(), v.max(), 200)
    want = np.exp(-(((x[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"], x)
    assert np.allclose(got["density"], want, rtol=1e-9, atol=1e-300)
    assert np.allclose(got["scaled_count"], want * n * (v.max() - v.min()) / 15)


def test_design_matrix_shape(spark, sf_dir):
    dm = A.design_matrix(spark, sf_dir)
    features = {r.feature for r in dm.select("feature").distinct().collect()}
    assert set(FT.NUMERIC_FEATURES) <= features
    assert not any(f.startswith("course_level") for f in features)
    per_course = dm.groupBy("course_id").count().select("count").distinct().collect()
    assert len(per_course) == 1


@pytest.mark.parametrize("coalesce", ["true", "false"])
@pytest.mark.parametrize("n", [1, 2, 3, 5, 40, 3000])
def test_exact_quantiles_match_percentile(spark, n, coalesce):
    from coursecast.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(n)
    # made-up values with ties (a third of them one value) and two groups
    v = np.round(rng.normal(size=n), 2)
    v[::3] = 0.0
    df = spark.createDataFrame([(i % 2, float(x)) for i, x in enumerate(v)] + [(5, None)], "g int, v double")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesce)  # "false" spreads each group over several ranges
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    spark.conf.set(setting, "true")
    want = {r.g: r.q for r in df.where("v is not null").groupBy("g").agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).collect()}
    assert set(got) == set(want)
    for g in want:
        assert np.allclose(got[g], want[g], rtol=0, atol=1e-12)


def test_trend_band_matches_brute_force(spark):
    # made-up courses: a noisy line with repeated durations
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(1, 60, size=40) * 2) / 2
    y = np.round(100 + 0.8 * x + rng.normal(scale=10, size=40))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "course_id long, course_duration double, enrollment_count double")
    band = ST.trend_band(df, replicates=200, points=11).toPandas().sort_values("point")
    weights = ST.bootstrap_weights(df.selectExpr("course_id", "course_duration AS x", "enrollment_count AS y"),
                                   "course_id", replicates=200).toPandas()
    grid = np.linspace(x.min(), x.max(), 11)
    curves = []
    for _, g in weights.groupby("rep"):
        w, gx_, gy = g["wt"].to_numpy(float), g["x"].to_numpy(), g["y"].to_numpy()
        mx, my = np.average(gx_, weights=w), np.average(gy, weights=w)
        sxx = np.sum(w * (gx_ - mx) ** 2)
        if sxx <= 1e-12 * np.sum(w * gx_ * gx_):
            continue
        b = np.sum(w * (gx_ - mx) * (gy - my)) / sxx
        curves.append(my - b * mx + b * grid)
    curves = np.array(curves)
    assert np.allclose(band["low"], np.percentile(curves, 2.5, axis=0), rtol=1e-9)
    assert np.allclose(band["high"], np.percentile(curves, 97.5, axis=0), rtol=1e-9)
    slope, intercept = np.polyfit(x, y, 1)
    assert np.allclose(band["fit"], intercept + slope * grid, rtol=1e-9)
    # the weights average about one draw per row and replicate
    assert 0.9 < weights["wt"].sum() / (40 * 200) < 1.1
