import pytest

from tablewright.plans import models


def test_lab_regression_properties(spark, sf001, out_dir):
    rows = models.lab_regression(spark, sf001, model_dir=out_dir).collect()
    assert {(r["model"], r["split"]) for r in rows} == {(m, s) for m in ["least_squares", "ridge", "lasso",
                                                                          "boosted_trees"] for s in ["train", "test"]}
    for r in rows:
        assert r["rmse"] >= r["mae"] >= 0


def test_rental_models_properties(spark, sf001):
    rows = models.rental_models(spark, sf001).collect()
    assert len(rows) == 20
    ls = [r["r2"] for r in rows if r["model"] == "least_squares"]
    assert max(ls) - min(ls) < 1e-6
    for r in rows:
        assert r["rmse"] >= r["mae"] >= 0


def test_rental_penalty_cv_properties(spark, sf001):
    rows = {r["model"]: r for r in models.rental_penalty_cv(spark, sf001).collect()}
    assert set(rows) == {"ridge", "lasso", "elastic_net", "rbf_kernel_huber"}
    for name in ("ridge", "lasso", "elastic_net"):
        assert rows[name]["penalty"] in models.PENALTY_GRID and rows[name]["cv_rmse"] > 0
    for r in rows.values():
        assert r["rmse"] >= r["mae"] >= 0


def test_fourier_features_approximate_rbf_kernel(spark):
    import numpy as np
    from pyspark.sql import functions as F
    f = models._fourier_features(3, 4000, 0.5, 1)
    x = np.array([[0.0, 0.0, 0.0], [0.5, -0.5, 1.0]])
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(2)], "i int, x array<double>")
    z = {r["i"]: np.array(r["z"]) for r in df.select("i", f(F.col("x")).alias("z")).collect()}
    want = np.exp(-0.5 * np.sum((x[0] - x[1]) ** 2))
    assert float(z[0] @ z[1]) == pytest.approx(want, abs=0.05)
