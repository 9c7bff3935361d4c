"""Planner reports, previews and the cleaned catalogue: against SQL and hand-worked rows."""

import pytest

from coursecast.operators import catalog as C
from coursecast.operators import features as FT
from coursecast.operators.quality import latest_sales
from coursecast.operators.summary import COURSE_SUMMARY_SQL
from coursecast.plans import analysis as AN
from coursecast.plans.summaries import load_course_summary

FEATURES = FT.COURSE_FEATURES_SQL.format(summary=COURSE_SUMMARY_SQL)


def _courses(spark, rows):
    return spark.createDataFrame(rows, "course_id long, course_category string, course_type string, course_level string")


def test_spellings_are_unified(spark):
    courses = _courses(spark, [
        (1, "Café", "Paid", "Beginner"), (2, "Café ", "paid", "BEGINNER "), (3, "café", "Trial", "Expert"),
        (4, "b", None, None), (5, "B", "FREE", "advanced"), (6, None, "Free", "Advanced"), (7, "Cafe", "Free", "Advanced"),
    ])
    once = C.standardize_catalogue(courses)
    assert {r.course_id: tuple(r)[1:] for r in once.collect()} == {
        1: ("Café", "Paid", "Beginner", False), 2: ("Café", "Paid", "Beginner", True),
        3: ("Café", "Trial", "Expert", True), 4: ("B", None, None, True), 5: ("B", "Free", "Advanced", True),
        6: (None, "Free", "Advanced", False), 7: ("Cafe", "Free", "Advanced", False)}
    again = C.standardize_catalogue(once.drop("is_changed"))
    assert again.where("is_changed").count() == 0


def test_latest_sales_break_ties_by_value(spark):
    feed = spark.createDataFrame(
        [(1, "2024-01-01", 5.0, 1, 1), (1, "2024-01-02", None, 9, 9), (1, "2024-01-02", 2.0, 3, None),
         (1, "2024-01-02", 2.0, 3, 4), (None, "2024-01-03", 1.0, 1, 1)],
        "transaction_id long, recorded_at string, amount double, course_id long, teacher_id long")
    assert [(r.amount, r.course_id, r.teacher_id) for r in latest_sales(feed).collect()] == [(2.0, 3, 4)]


def test_feature_preview_copies_the_enrollment_count(spark, sf_dir):
    rows = AN.preview_course_features(spark, sf_dir).collect()
    sold = {r.course_id: r.enrollment_count for r in load_course_summary(spark, sf_dir).collect()}
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert [r.course_id for r in rows] == sorted(sold)[:5]
    assert all(r.past_enrollment_count == sold[r.course_id] for r in rows)


def test_matrix_preview_is_scaled(spark, sf_dir):
    rows = AN.preview_training_matrix(spark, sf_dir, n=10**6).collect()
    assert all(r.value is not None for r in rows)
    for name in FT.SCALED_FEATURES:
        values = [r.value for r in rows if r.feature == name]
        assert abs(sum(values) / len(values)) < 1e-9
        assert abs(sum(v * v for v in values) / len(values) - 1) < 1e-9
