import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector


def _frame(spark, X, y):
    rows = [(float(t), [float(v) for v in x]) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "label double, f array<double>")
    return df.select("label", array_to_vector("f").alias("features")).cache()


@pytest.fixture(scope="module")
def planted(spark):
    # made-up data: a linear signal with noise in four predictors
    rng = np.random.default_rng(7)
    X = rng.normal(size=(400, 4))
    y = 3.0 + X @ np.array([2.0, -1.0, 0.5, 0.0]) + rng.normal(scale=0.3, size=400)
    return X, y, _frame(spark, X, y)


def _lasso_kkt(X, y, w, b, alpha=1.0, tol=1e-3):
    n = len(y)
    r = y - X @ w - b
    g = X.T @ r / n
    for j in range(X.shape[1]):
        if abs(w[j]) > 1e-9:
            assert abs(g[j] - alpha * np.sign(w[j])) <= tol * max(1.0, alpha), (j, g[j], w[j])
        else:
            assert abs(g[j]) <= alpha * (1 + tol), (j, g[j])


def test_scaling_applies_train_statistics(spark):
    from coursecast.operators import features as FT
    train = spark.createDataFrame([(1.0,), (3.0,)], "course_price double")
    stats = {r.feature: (r.mean, r.scale) for r in FT.scaling_statistics(train, ["course_price"]).collect()}
    mean, scale = stats["course_price"]
    assert [(x - mean) / scale for x in (1.0, 3.0, 5.0)] == [-1.0, 1.0, 3.0]


def test_folds_are_even_and_repeatable(spark):
    from coursecast.operators import features as FT

    ids = spark.range(1003).withColumnRenamed("id", "course_id")
    folds = {r.course_id: r.fold for r in FT.assign_folds(ids, buckets=16).collect()}
    assert sorted(list(folds.values()).count(f) for f in range(5)) == [200, 200, 201, 201, 201]
    again = FT.assign_folds(ids.repartition(7), buckets=16).collect()
    assert folds == {r.course_id: r.fold for r in again}
