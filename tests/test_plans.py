"""Physical plans: no Python in the hot path, pruned and filtered scans, partial aggregation."""

import pytest

from coursecast.plans import analysis as A
from coursecast.plans import quality as Q
from coursecast.plans import reports as R
from coursecast.plans import summaries as S


def plan_of(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


LAZY_JOBS = [
    S.load_course_summary, S.build_category_summary, S.course_metrics, S.primary_teacher, S.unsold_courses,
    R.dashboard_kpis, R.top_courses, R.filter_domains, Q.master_transactions, A.feature_band_counts,
    A.enrollment_revenue_histograms, A.density_curves, A.correlation_matrix, Q.payment_method_mix,
    Q.discount_audit,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    plan = plan_of(spark, job(spark, sf_dir))
    for marker in ("EvalPython", "PythonUDF", "InPandas", "MapInArrow"):
        assert marker not in plan, marker
    # no pairing of all rows with all rows
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_feed_scan_is_pruned_and_filtered(spark, sf_dir):
    plan = plan_of(spark, S.course_metrics(spark, sf_dir))
    blocks = [b for b in plan.split("\n\n") if b.lstrip().startswith("(") and "Scan parquet" in b]
    assert len(blocks) == 1
    scan = blocks[0]
    assert "PushedFilters: [IsNotNull(course_id)]" in scan
    assert "payment_method" not in scan and "recorded_at" not in scan and "teacher_id" not in scan


def test_feed_is_aggregated_before_its_shuffle(spark, sf_dir):
    plan = plan_of(spark, S.load_course_summary(spark, sf_dir))
    first_partial = plan.index("partial_count")
    first_exchange = plan.index("Exchange")
    # formatted plans list nodes bottom-up in their details, so the partial aggregate is described
    # before the exchange that carries its result
    assert "Keys [2]: [course_id" in plan and first_partial < plan.index("hashpartitioning(course_id")
    assert first_exchange > 0


def test_category_means_reach_courses_without_a_window(spark, sf_dir):
    plan = plan_of(spark, A.feature_band_counts(spark, sf_dir))
    # the only window is the per-feature ranking of a handful of band counts
    assert plan.count("Window (") <= 1
