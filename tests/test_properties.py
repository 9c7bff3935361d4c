"""Laws the jobs must keep, on the dirty tables, and rule properties on generated values."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursecast.functions import expressions as X
from coursecast.plans import analysis as A
from coursecast.plans import quality as Q
from coursecast.plans import reports as R
from coursecast.plans import summaries as S
from conftest import duck


def test_revenue_is_conserved(spark, odd_dir):
    total = S.build_course_summary(spark, odd_dir).agg(F.sum("total_revenue")).collect()[0][0]
    want = duck(odd_dir).sql(
        "SELECT sum(amount) FROM purchases WHERE course_id IN (SELECT course_id FROM courses)").fetchall()[0][0]
    assert math.isclose(total, want, rel_tol=1e-9)


def test_enrollments_add_up(spark, odd_dir):
    got = S.course_metrics(spark, odd_dir).agg(F.sum("enrollment_count")).collect()[0][0]
    want = duck(odd_dir).sql(
        "SELECT count(transaction_id) FROM purchases WHERE course_id IS NOT NULL").fetchall()[0][0]
    assert got == want


def test_one_summary_row_per_course(spark, odd_dir):
    summary = S.build_course_summary(spark, odd_dir)
    assert summary.count() == summary.select("course_id").distinct().count() == duck(odd_dir).sql(
        "SELECT count(*) FROM courses").fetchall()[0][0]


def test_histogram_and_band_counts_cover_all_courses(spark, odd_dir):
    courses = duck(odd_dir).sql("SELECT count(*) FROM courses").fetchall()[0][0]
    hist = A.enrollment_revenue_histograms(spark, odd_dir).groupBy("measure").agg(F.sum("count").alias("n"))
    assert {r.n for r in hist.collect()} == {courses}
    bands = A.feature_band_counts(spark, odd_dir).groupBy("feature").agg(F.sum("count").alias("n"))
    assert {r.n for r in bands.collect()} == {courses}


def test_category_totals_agree_with_kpis(spark, odd_dir):
    filters = dict(levels=["Beginner", "Advanced"], price_low=10.0, price_high=400.0)
    kpi = R.dashboard_kpis(spark, odd_dir, **filters).collect()[0]
    cats = R.dashboard_category_totals(spark, odd_dir, **filters).agg(
        F.sum("total_revenue").alias("r"), F.sum("total_enrollments").alias("e")).collect()[0]
    nulls = R.filter_courses(spark, odd_dir, **filters).where(F.col("course_category").isNull()).agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("r"),
        F.coalesce(F.sum("enrollment_count"), F.lit(0)).alias("e")).collect()[0]
    assert math.isclose(cats.r + nulls.r, kpi.total_revenue, rel_tol=1e-9)
    assert cats.e + nulls.e == kpi.total_enrollments


def test_master_rows_follow_learner_repeats(spark, odd_dir):
    got = Q.master_transactions(spark, odd_dir).count()
    want = duck(odd_dir).sql(
        "SELECT count(*) + coalesce(sum(greatest(m - 1, 0)), 0) FROM purchases p LEFT JOIN "
        "(SELECT user_id, count(*) AS m FROM learners GROUP BY user_id) l ON p.user_id = l.user_id").fetchall()[0][0]
    assert got == want


def test_correlations_are_symmetric(spark, odd_dir):
    r = {(x.a, x.b): x.r for x in A.correlation_matrix(spark, odd_dir).collect()}
    assert len(r) == 49
    for (a, b), v in r.items():
        assert (v is None and r[(b, a)] is None) or math.isclose(v, r[(b, a)], abs_tol=1e-12)
        if v is not None:
            assert -1.0 <= v <= 1.0
        if a == b:
            assert v in (1.0, None)


def test_zscores_have_unit_deviation(spark, odd_dir):
    z = A.zscores(spark, odd_dir).toPandas().dropna()
    for _, g in z.groupby("measure"):
        assert abs(g["z"].mean()) < 1e-9 and math.isclose(np.std(g["z"]), 1.0, rel_tol=1e-9)


def _py_price_band(p):
    if p is None:
        return "Premium"
    if p == 0:
        return "Free"
    if p <= 100:
        return "Budget"
    if p <= 300:
        return "Mid-Tier"
    return "Premium"


def _py_duration(d):
    if d is None:
        return "Extensive (45h+)"
    if d < 15:
        return "Short (<15h)"
    if d < 30:
        return "Medium (15-30h)"
    if d < 45:
        return "Long (30-45h)"
    return "Extensive (45h+)"


values = st.one_of(st.none(), st.floats(min_value=-50, max_value=1500, allow_nan=False),
                   st.sampled_from([0.0, 15.0, 30.0, 45.0, 100.0, 100.01, 300.0, 300.01]))


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=60))
def test_bands_match_plain_rules(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = df.select(X.price_band("v").alias("p"), X.duration_bucket("v").alias("d")).collect()
    assert [r.p for r in got] == [_py_price_band(x) for x in xs]
    assert [r.d for r in got] == [_py_duration(x) for x in xs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_rounding_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = [r.v for r in df.select(X.round_half_even("v").alias("v")).collect()]
    assert got == [float(np.round(x, 2)) for x in xs]
