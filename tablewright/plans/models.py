"""Learned models over the prepared tables: lab turnaround and rental price
regressions.  Every fit uses MLlib estimators on training rows only; encoders
and scalers are fitted on the same rows and persisted with the model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.modeling import apply_scaler, fit_scaler, hash_split, regression_rows, training_frame
from tablewright.plans import lab, rental

LAB_SEED = 31
RENTAL_SEED = 37


def _regressors():
    from pyspark.ml.regression import GBTRegressor, LinearRegression
    return {
        "least_squares": LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="auto"),
        "ridge": LinearRegression(featuresCol="features", labelCol="label", regParam=1.0, elasticNetParam=0.0,
                                  standardization=False, solver="auto"),
        "lasso": LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=1.0,
                                  standardization=False, maxIter=50),
        "elastic_net": LinearRegression(featuresCol="features", labelCol="label", regParam=0.05,
                                        elasticNetParam=0.5, standardization=False, maxIter=50),
        "boosted_trees": GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4,
                                      stepSize=0.15, seed=7),
    }


def lab_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = lab.trimmed_protocols(spark, data_dir)
    t = t.select("Protocol_number", "Product", *lab.COMPONENTS, "load", F.month("start").alias("month"),
                 F.weekday("start").alias("weekday"), F.col("days").cast("double").alias("label"))
    return hash_split(t, ["Protocol_number"], LAB_SEED, 0.2)


def _lab_pipeline(estimator):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    return Pipeline(stages=[
        StringIndexer(inputCol="Product", outputCol="product_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="product_ix", outputCol="product_oh", handleInvalid="keep"),
        Imputer(inputCols=["load"], outputCols=["load_f"], strategy="mean"),
        VectorAssembler(inputCols=["product_oh", *lab.COMPONENTS, "load_f", "month", "weekday"],
                        outputCol="features"),
        estimator])


def lab_regression(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Turnaround-days regressions (least squares, ridge, lasso, boosted trees)
    trained on an 80% hash split of the trimmed protocols, scored on both splits."""
    from pyspark.ml import PipelineModel
    from tablewright.session import run_dir
    model_dir = model_dir or run_dir(spark, "lab-regression")
    data, _ = training_frame(lab_model_table(spark, data_dir).withColumn("load", F.col("load").cast("double")))
    train = data.where(F.col("split") == "train")
    rows = []
    regs = _regressors()
    for name in ["least_squares", "ridge", "lasso", "boosted_trees"]:
        model = _lab_pipeline(regs[name]).fit(train)
        path = f"{model_dir}/lab_{name}"
        model.write().save(path)
        model = PipelineModel.load(path)
        pred = model.transform(data)
        for split in ("train", "test"):
            m = regression_rows(pred.where(F.col("split") == split), "label")
            rows.append((name, split, m["rows"], m["mae"], m["rmse"], m["r2"], m["mape"]))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, split string, rows bigint, mae double, rmse double, "
                                       "r2 double, mape double")


RENTAL_NUMERIC = ["latitude", "longitude", "minimum_nights", "number_of_reviews", "reviews_per_month",
                  "calculated_host_listings_count", "availability_365", "complaints_5km", "neighbourhood_count"]
RENTAL_SCALERS = ["none", "standard", "minmax", "robust"]


def rental_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model and scaler pair predicting nightly price, scored on the
    test split.  Indicator columns come from encoders fitted on training rows;
    scalers are fitted on training rows and applied to both splits."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    ft = rental.feature_table(spark, data_dir)
    data = hash_split(ft, ["id"], RENTAL_SEED, 0.2).withColumn("label", F.col("price").cast("double"))
    data = data.select("id", "split", "label", "neighbourhood_group", "room_type",
                       *[F.col(c).cast("double").alias(c) for c in RENTAL_NUMERIC]).cache()
    train = data.where(F.col("split") == "train")
    enc = Pipeline(stages=[
        StringIndexer(inputCols=["neighbourhood_group", "room_type"], outputCols=["ng_ix", "rt_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["ng_ix", "rt_ix"], outputCols=["ng_oh", "rt_oh"], dropLast=True,
                      handleInvalid="keep")]).fit(train)
    rows = []
    regs = _regressors()
    for scaler in RENTAL_SCALERS:
        params = fit_scaler(train, RENTAL_NUMERIC, scaler)
        scaled = apply_scaler(enc.transform(data), params)
        assembled = VectorAssembler(inputCols=[*RENTAL_NUMERIC, "ng_oh", "rt_oh"], outputCol="features") \
            .transform(scaled).select("split", "label", "features")
        assembled, _ = training_frame(assembled)
        tr = assembled.where(F.col("split") == "train")
        te = assembled.where(F.col("split") == "test")
        for name, est in regs.items():
            m = regression_rows(est.fit(tr).transform(te), "label")
            rows.append((name, scaler, m["mae"], m["rmse"], m["r2"]))
        assembled.unpersist()
    data.unpersist()
    return spark.createDataFrame(rows, "model string, scaler string, mae double, rmse double, r2 double")


PENALTY_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]


def _fourier_features(dim: int, width: int, gamma: float, seed: int):
    """A vectorised map of a feature array to ``width`` random Fourier features
    of the RBF kernel exp(-gamma |x - y|^2) (Rahimi and Recht, 2007).  The
    random matrix is fixed by the seed and travels with the function."""
    from pyspark.sql.functions import pandas_udf
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, width))
    b = rng.uniform(0.0, 2.0 * np.pi, size=width)
    scale = np.sqrt(2.0 / width)

    @pandas_udf("array<double>")
    def features(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy()) if len(x) else np.zeros((0, dim))
        z = scale * np.cos(m @ w + b)
        return pd.Series(list(z))

    return features


def rental_penalty_cv(spark: SparkSession, data_dir: str, folds: int = 3, width: int = 200,
                      seed: int = RENTAL_SEED) -> DataFrame:
    """Nightly price models with a cross-validated penalty: ridge, lasso and
    elastic net each pick ``regParam`` from a grid by k-fold CV on the
    training rows (folds from a seeded hash), and an RBF kernel regression
    fits a Huber-loss linear model on random Fourier features of the
    standardised numbers.  One row per model: chosen penalty, mean CV rmse and
    test mae, rmse, r2."""
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    from tablewright.operators.modeling import hash_uniform
    ft = rental.feature_table(spark, data_dir)
    data = hash_split(ft, ["id"], RENTAL_SEED, 0.2).withColumn("label", F.col("price").cast("double"))
    data = data.select("id", "split", "label", "neighbourhood_group", "room_type",
                       *[F.col(c).cast("double").alias(c) for c in RENTAL_NUMERIC])
    data, _ = training_frame(data.withColumn(
        "fold", F.least(F.floor(hash_uniform(["id"], seed + 1) * folds), F.lit(folds - 1)).cast("int")))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    params = fit_scaler(train, RENTAL_NUMERIC, "standard")
    prep = Pipeline(stages=[
        StringIndexer(inputCols=["neighbourhood_group", "room_type"], outputCols=["ng_ix", "rt_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["ng_ix", "rt_ix"], outputCols=["ng_oh", "rt_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*RENTAL_NUMERIC, "ng_oh", "rt_oh"], outputCol="features")]).fit(train)
    tr = prep.transform(apply_scaler(train, params))
    te = prep.transform(apply_scaler(test, params))
    ev = RegressionEvaluator(labelCol="label", metricName="rmse")
    rows = []
    for name, mix in (("ridge", 0.0), ("lasso", 1.0), ("elastic_net", 0.5)):
        lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=mix, maxIter=100,
                              standardization=False)
        cv = CrossValidator(estimator=lr, estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, PENALTY_GRID)
                            .build(), evaluator=ev, foldCol="fold", parallelism=4).fit(tr)
        best = int(np.argmin(cv.avgMetrics))
        m = regression_rows(cv.bestModel.transform(te), "label")
        rows.append((name, PENALTY_GRID[best], float(cv.avgMetrics[best]), m["mae"], m["rmse"], m["r2"]))
    gamma = 1.0 / len(RENTAL_NUMERIC)
    rff = _fourier_features(len(RENTAL_NUMERIC), width, gamma, seed)
    as_rff = lambda df: df.withColumn("rff", array_to_vector(rff(F.array(*RENTAL_NUMERIC))))
    huber = LinearRegression(featuresCol="rff", labelCol="label", loss="huber", regParam=0.01, maxIter=100)
    kern = huber.fit(as_rff(tr))
    m = regression_rows(kern.transform(as_rff(te)), "label")
    rows.append(("rbf_kernel_huber", 0.01, None, m["mae"], m["rmse"], m["r2"]))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, penalty double, cv_rmse double, mae double, rmse double, "
                                       "r2 double")
