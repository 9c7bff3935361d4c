import os

import pytest
from pyspark.sql import Row

from coursecast.operators import summary as S
from coursecast.plans import summaries as P
from conftest import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.build_course_summary, S.COURSE_SUMMARY_SQL),
        (P.build_category_summary, S.CATEGORY_SUMMARY_SQL),
        (P.course_metrics, S.COURSE_METRICS_SQL),
        (P.primary_teacher, S.PRIMARY_TEACHER_SQL),
        (P.category_benchmarks, S.CATEGORY_BENCHMARKS_SQL),
        (P.category_enrollment_ranking, S.CATEGORY_ENROLLMENT_RANKING_SQL),
        (P.unsold_courses, S.UNSOLD_COURSES_SQL),
        (P.instructor_summary, S.INSTRUCTOR_SUMMARY_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_summaries_match_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_enrollments_skip_null_ids_and_revenue_counts_all(spark):
    rows = [Row(transaction_id=1, course_id=7, teacher_id=10, amount=5.0, user_id=1),
            Row(transaction_id=None, course_id=7, teacher_id=10, amount=3.0, user_id=1),
            Row(transaction_id=2, course_id=7, teacher_id=9, amount=None, user_id=None)]
    out = S.course_metrics(spark.createDataFrame(rows)).collect()
    assert out == [Row(course_id=7, enrollment_count=2, total_revenue=8.0, avg_transaction_amount=4.0,
                       unique_users=1)]


def test_primary_teacher_ties_go_to_smallest_id(spark):
    rows = [(7, 10), (7, 9), (7, 10), (7, 9), (8, None), (9, None), (9, 4)]
    df = spark.createDataFrame(rows, "course_id long, teacher_id long").selectExpr(
        "course_id", "teacher_id", "1 as transaction_id", "1.0 as amount")
    got = {r.course_id: (r.teacher_id, r.sales) for r in S.primary_teacher(df).collect()}
    assert got == {7: (9, 2), 8: (None, 0), 9: (4, 1)}


def test_unsold_course_keeps_zero_metrics(spark):
    courses = spark.createDataFrame([(1, "A"), (2, "A")], "course_id long, course_category string")
    for c in ["course_name", "course_type", "course_level"]:
        courses = courses.selectExpr("*", f"cast(null as string) as {c}")
    for c in ["course_price", "course_duration", "course_rating"]:
        courses = courses.selectExpr("*", f"cast(null as double) as {c}")
    purchases = spark.createDataFrame([(1, 1, 5, 10.0), (2, 99, 5, 7.0)],
                                      "transaction_id long, course_id long, teacher_id long, amount double")
    instructors = spark.createDataFrame([(5, "T", 40, "F", "A", 3, 4.0)],
                                        "teacher_id long, teacher_name string, age int, gender string, "
                                        "expertise string, years_of_experience int, teacher_rating double")
    out = {r.course_id: r for r in S.course_summary(courses, purchases, instructors).collect()}
    assert (out[2].enrollment_count, out[2].total_revenue, out[2].teacher_id) == (0, 0.0, None)
    assert (out[1].enrollment_count, out[1].total_revenue, out[1].teacher_name) == (1, 10.0, "T")


def test_primary_teacher_with_text_ids(spark):
    # ids as text compare as text: "10" sorts before "9", so it wins the tie
    rows = [("7", "10"), ("7", "9"), ("7", "10"), ("7", "9")]
    df = spark.createDataFrame(rows, "course_id string, teacher_id string").selectExpr(
        "course_id", "teacher_id", "1 as transaction_id", "1.0 as amount")
    got = [(r.teacher_id, r.sales) for r in S.primary_teacher(df).collect()]
    assert got == [("10", 2)]


def test_course_summary_of_each_folder_is_its_own(spark, sf_dir, odd_dir, tmp_path):
    stored = str(tmp_path / "summary")
    count = P.build_course_summary(spark, sf_dir, output=stored).count()
    assert P.build_course_summary(spark, odd_dir).count() == spark.read.parquet(os.path.join(odd_dir, "courses.parquet")).count()
    with pytest.raises(Exception, match="(?i)exists"):  # a stored table is never overwritten
        P.build_course_summary(spark, odd_dir, output=stored)
    assert spark.read.parquet(stored).count() == count
