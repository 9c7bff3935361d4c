import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Row

from coursecast.operators import profiling as PO
from coursecast.operators import quality as QO
from coursecast.operators import reports as RO
from coursecast.operators.summary import COURSE_SUMMARY_SQL
from coursecast.plans import profiling as PP
from coursecast.plans import quality as QP
from coursecast.plans import reports as RP
from conftest import assert_matches_sql, duck

S = COURSE_SUMMARY_SQL


@pytest.mark.parametrize(
    "job, sql",
    [
        (RP.dashboard_kpis, RO.KPIS_SQL.format(summary=S)),
        (RP.dashboard_category_totals, RO.DASHBOARD_CATEGORY_TOTALS_SQL.format(summary=S)),
        (RP.filter_domains, RO.FILTER_DOMAINS_SQL),
        (RP.filter_courses, RO.FILTER_COURSES_SQL.format(summary=S)),
        (RP.top_courses, RO.TOP_COURSES_SQL.format(summary=S)),
        (QP.validate_purchases, QO.VALIDATE_PURCHASES_SQL),
        (QP.validate_proposals, QO.VALIDATE_PROPOSALS_SQL),
        (QP.master_transactions, QO.MASTER_TRANSACTIONS_SQL),
        (PP.column_profile, PO.COLUMN_PROFILE_SQL),
        (PP.describe_numeric, PO.DESCRIBE_NUMERIC_SQL),
        (PP.value_counts, PO.VALUE_COUNTS_SQL),
        (PP.profile_platform_tables, PO.TABLE_QUALITY_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", sorted(RO.VIEW_COLUMNS))
def test_views_match_sql(spark, sf_dir, name):
    job = getattr(RP, f"{name}_view")
    sql = RO.VIEW_SQL.format(summary=S, columns=", ".join(RO.VIEW_COLUMNS[name]))
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_filter_rules(spark):
    rows = [Row(course_id=1, course_category="A", course_level="Beginner", course_type="Paid", course_price=10.0,
                enrollment_count=3, total_revenue=30.0),
            Row(course_id=2, course_category="B", course_level="Beginner", course_type="Paid", course_price=None,
                enrollment_count=1, total_revenue=5.0),
            Row(course_id=3, course_category=None, course_level="Beginner", course_type="Free", course_price=0.0,
                enrollment_count=0, total_revenue=0.0)]
    df = spark.createDataFrame(rows)

    def ids(**f):
        return sorted(r.course_id for r in RO.filter_courses(df, **f).collect())

    assert ids() == [1, 2, 3]
    assert ids(categories=[]) == []
    assert ids(categories=["A", "B"]) == [1, 2]
    assert ids(price_low=0) == [1, 3]
    assert ids(price_low=10, price_high=10) == [1]
    empty = RO.kpis(RO.filter_courses(df, categories=[])).collect()[0]
    assert tuple(empty) == (0.0, 0, 0.0, 0)
    none_priced = RO.kpis(RO.filter_courses(df, categories=["B"])).collect()[0]
    assert tuple(none_priced) == (5.0, 1, 0.0, 1)


def test_dedupe_keeps_latest_delivery(spark, odd_dir):
    out = QP.dedupe_purchases(spark, odd_dir)
    want = duck(odd_dir).sql(
        "SELECT count(DISTINCT transaction_id) AS n, count(transaction_id) AS rows FROM purchases").fetchall()[0]
    assert out.count() == want[0]
    assert out.agg({"deliveries": "sum"}).collect()[0][0] == want[1]
    latest = duck(odd_dir).sql(
        "SELECT transaction_id, max(recorded_at) AS r FROM purchases WHERE transaction_id IS NOT NULL "
        "GROUP BY transaction_id").df()
    got = out.select("transaction_id", "recorded_at").toPandas()
    merged = got.merge(latest, on="transaction_id")
    assert (merged["recorded_at"] == merged["r"]).all()


def test_table_quality_counts_copies_and_null_cells(spark):
    # three identical rows, each with one null cell
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a long, b string")
    row = PO.table_quality(df, "t").collect()[0]
    assert (row.rows, row.columns, row.missing_cells, row.duplicate_rows) == (4, 2, 3, 2)


def test_merge_integrity_shapes(spark, sf_dir):
    got = {r.table_name: r for r in QP.merge_integrity(spark, sf_dir).collect()}
    con = duck(sf_dir)
    assert got["master_transactions"].rows == con.sql(f"SELECT count(*) FROM ({QO.MASTER_TRANSACTIONS_SQL})").fetchall()[0][0]
    assert got["course_summary"].rows == con.sql("SELECT count(*) FROM courses").fetchall()[0][0]
    assert got["course_summary"].columns == 17
    assert got["category_summary"].columns == 7


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_dedupe_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QP.dedupe_purchases(spark, data_dir), QO.DEDUPE_PURCHASES_SQL, data_dir)


@pytest.mark.parametrize("name", ["payment_method_mix", "discount_audit"])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_audits_match_sql(spark, request, name, folder):
    from coursecast.operators import audit
    data_dir = request.getfixturevalue(folder)
    sql = {"payment_method_mix": audit.PAYMENT_METHOD_MIX_SQL, "discount_audit": audit.DISCOUNT_AUDIT_SQL}[name]
    assert_matches_sql(getattr(QP, name)(spark, data_dir), sql, data_dir)


def test_payment_spellings_fold(spark):
    from coursecast.operators.audit import canonical_payment_method
    # made-up spellings of the same methods
    df = spark.createDataFrame([("\tcredit CARD ",), ("Credit Card",), ("PAYPAL",), (" Gift  Voucher ",), (None,)],
                               "m string")
    got = [r.c for r in df.select(canonical_payment_method(F.col("m")).alias("c")).collect()]
    assert got == ["Credit Card", "Credit Card", "PayPal", "Gift Voucher", None]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_learner_quality_matches_sql(spark, request, folder):
    from coursecast.operators import audit
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QP.learner_quality(spark, data_dir), audit.LEARNER_QUALITY_SQL, data_dir)


def test_learner_cleaning(spark):
    from coursecast.operators.audit import learner_issues
    # made-up learner rows with the usual sheet problems
    rows = [(1, 0, " male", "ANA@EXAMPLE.ORG "), (2, 30, "F", "ana at example.org"), (3, 40, "Robot", None),
            (4, None, None, "not-an-address"), (4, 25, "Female", "x@example.net")]
    df = spark.createDataFrame(rows, "user_id long, age int, gender string, email string")
    got = {r.user_id: (r.clean_gender, r.clean_email, set(r.issues)) for r in learner_issues(df).collect()
           if r.user_id != 4}
    assert got[1] == ("Male", "ana@example.org", {"age_out_of_range", "gender_variant", "email_variant",
                                                  "email_shared"})
    assert got[2] == ("Female", "ana@example.org", {"gender_variant", "email_variant", "email_shared"})
    assert got[3] == (None, None, {"gender_unknown", "email_missing"})
    four = [set(r.issues) for r in learner_issues(df).where("user_id = 4").collect()]
    assert all("repeated_id" in s for s in four)


def test_merge_integrity_matches_sql(spark, odd_dir):
    from coursecast.operators.summary import CATEGORY_SUMMARY_SQL
    sql = PO.merge_integrity_sql(QO.MASTER_TRANSACTIONS_SQL, S, CATEGORY_SUMMARY_SQL)
    assert_matches_sql(QP.merge_integrity(spark, odd_dir), sql, odd_dir)


def test_approx_describe_quartiles_within_rank_bounds(spark, odd_dir):
    got = {(r.table_name, r.column_name): r for r in PP.approx_describe_numeric(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for (table, column), r in got.items():
        values = sorted(v for (v,) in con.sql(f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL").fetchall())
        n = len(values)
        assert r["count"] == n and r.min == values[0] and r.max == values[-1]
        assert math.isclose(r.mean, sum(values) / n, rel_tol=1e-9)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            # some copy of v sits within 1% of n of the target rank
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_preview_rows_are_first_by_key(spark, odd_dir):
    rows = RP.preview_rows(spark, odd_dir, n=3).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"learners", "instructors", "courses", "purchases"}
    con = duck(odd_dir)
    for table, key in (("learners", "user_id"), ("instructors", "teacher_id"), ("courses", "course_id")):
        got = sorted(by_table[table], key=lambda r: r.position)
        assert [r.position for r in got] == [1, 2, 3]
        want = [str(k) for (k,) in con.sql(f"SELECT {key} FROM {table} ORDER BY {key} LIMIT 3").fetchall()]
        assert [r.first_key for r in got] == want
        assert all(len(r.row_text.split("\t")) == len(con.sql(f"SELECT * FROM {table} LIMIT 1").columns) for r in got)


def test_empty_tables_describe_every_measure(spark, sf_dir, tmp_path):
    for name in ("purchases", "courses", "instructors", "learners"):
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (PP.describe_numeric, PP.approx_describe_numeric):
        rows = job(spark, str(tmp_path)).collect()
        assert len(rows) == 7 and all(r["count"] == 0 and r["mean"] is None and r["p50"] is None for r in rows)
    assert QP.validate_purchases(spark, str(tmp_path)).count() == 0


def test_purchases_meet_the_largest_dimension_first(spark, sf_dir):
    plan = QP.master_transactions(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 3 and "user_id" in joins[-1]


def test_column_profile_holds_one_column_at_a_time(spark, sf_dir):
    plan = PP.column_profile(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan  # rows repeated for each column, all of whose values one task would hold
