"""Kernel novelty: how similar a row is, on average, to all normal rows.

``k(x, y) = exp(-gamma |x - y|^2)`` is the expected product of random Fourier
features of x and y, so the mean similarity to any number of rows is one product
with their mean features.  That mean is summed partition by partition over all
normal rows; its size doesn't depend on the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


class MeanKernel:
    def __init__(self, gamma: float, features: int = 2048, seed: int = 11):
        self.gamma, self.size, self.seed = gamma, features, seed
        self.mean = None

    def features(self, x: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(self.seed)
        weights = draw.normal(size=(x.shape[1], self.size)) * np.sqrt(2 * self.gamma)
        return np.cos(x @ weights + draw.uniform(0, 2 * np.pi, self.size)) * np.sqrt(2 / self.size)

    def fit(self, df: DataFrame, cols: list[str]) -> "MeanKernel":
        def sums(batches):
            total, n = np.zeros(self.size), 0
            for pdf in batches:
                for at in range(0, len(pdf), 1024):
                    total += self.features(pdf[cols].iloc[at:at + 1024].to_numpy(dtype=float)).sum(axis=0)
                n += len(pdf)
            yield pd.DataFrame({"i": np.arange(self.size), "total": total, "n": n})

        parts = df.select(*cols).mapInPandas(sums, "i long, total double, n long")
        mean = parts.groupBy("i").agg((F.sum("total") / F.greatest(F.sum("n"), F.lit(1))).alias("m")).toPandas()
        self.mean = mean.sort_values("i")["m"].to_numpy()
        return self

    def score(self, df: DataFrame, cols: list[str], out: str = "similarity") -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self)
        schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType())])

        def run(batches):
            kernel = shared.value
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                parts = [kernel.features(x[at:at + 1024]) @ kernel.mean for at in range(0, len(x), 1024)]
                pdf[out] = np.concatenate(parts) if parts else np.empty(0)
                yield pdf

        return df.mapInPandas(run, schema)
