from coursecast import cli


def test_cli_runs_a_job(spark, sf_dir, tmp_path):
    out = tmp_path / "categories"
    assert cli.main(["run", "build_category_summary", sf_dir, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_cli_parameters(spark, sf_dir, tmp_path):
    assert cli.parse_params(['categories=["A", "B"]', "k=3", "source=lasso"]) == {
        "categories": ["A", "B"], "k": 3, "source": "lasso"}
    out = tmp_path / "kpis"
    assert cli.main(["run", "dashboard_kpis", sf_dir, "--param", "categories=[]", "--output", str(out)]) == 0
    row = spark.read.parquet(str(out)).collect()[0]
    assert row.courses == 0 and row.total_revenue == 0.0


def test_cluster_settings_scale_with_the_feed():
    from coursecast.session import cluster_settings
    small = cluster_settings(10 << 20, cores=16)
    big = cluster_settings(100 << 40, cores=16000)
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20) + 1
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
