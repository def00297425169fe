"""Text quality scores: kernel ridge regression over document statistics, calibrated.

Random Fourier features turn a few statistics of a text into inputs whose products
approximate a Gaussian kernel, so ridge regression on them is a kernel method whose cost
is linear in the documents. Each partition sums its part of the normal equations, of
fixed size. Isotonic regression then turns raw scores into the share of good texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import documents, is_held_out, map_arrow, saved
from tablewright.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-3
#: Raw scores are calibrated at this many places, which bounds what the fit gathers.
CALIBRATION_STEPS = 1000
GOOD_FROM = 0.3
_LETTER, _UPPER, _DIGIT, _SPACE, _LINE, _STOP, _OTHER = range(7)


def _classes() -> np.ndarray:
    """The class of each code point; above the first plane all count as other marks."""
    table = np.full(0x10000, _OTHER, dtype=np.uint8)
    for code in range(0x10000):
        c = chr(code)
        if c.isalpha():
            table[code] = _UPPER if c.isupper() else _LETTER
        elif c.isdigit():
            table[code] = _DIGIT
        elif c.isspace():
            table[code] = _LINE if c == "\n" else _SPACE
        elif c in ".,;:'\"()-!?":
            table[code] = _STOP
    return table


def text_statistics(text: str | None, classes: np.ndarray) -> list[float]:
    """Statistics that don't depend on the language: length, kinds of characters, words,
    lines and how much of each repeats. All are 0 for a text without characters."""
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = max(1, len(points))
    kinds = np.bincount(classes[np.minimum(points, 0xFFFF)], minlength=7)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    many, rows = max(1, len(words)), max(1, len(lines))
    letters = max(1, kinds[_LETTER] + kinds[_UPPER])
    return [
        np.log1p(len(points)), np.log1p(len(words)), *(kinds / n), kinds[_UPPER] / letters, sum(map(len, words)) / many,
        len(set(words)) / many, len(set(lines)) / rows, np.log1p(len(points) / rows), kinds[_OTHER] / many, kinds[_STOP] / many,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and `stats`, an array of the statistics of each row's whole `text`."""

    def start():
        classes = _classes()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            stats = [text_statistics(t, classes) for t in batch["text"].to_pylist()]
            return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

        return work

    return map_arrow(docs.select("doc_id", "text"), "doc_id long, stats array<double>", start)


class KernelFeatures:
    """Random Fourier features of standardised statistics, and a constant."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, size: int = FEATURES, seed: int = 17):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.where(deviation > 0, deviation, 1)
        self.weights = draw.normal(size=(len(mean), size)) / np.sqrt(len(mean))
        self.shift = draw.uniform(0, 2 * np.pi, size)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        away = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(away @ self.weights + self.shift) * np.sqrt(2 / len(self.shift))
        return np.hstack([waves, np.ones((len(stats), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_ridge(rows: DataFrame, features: KernelFeatures, ridge: float = RIDGE) -> np.ndarray:
    """Coefficients of the ridge regression of `label` on the features of `stats`.

    Every task adds up its rows' share of the normal equations. The shares are summed
    matrix row by matrix row, so no task and no group holds more than one of them or a
    row of each."""

    def sums(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = features(_matrix(batch["stats"]))
                total = total + x.T @ np.hstack([x, batch["label"].to_numpy(zero_copy_only=False)[:, None]])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["at", "line"])

    def add(group: pa.Table) -> pa.Table:
        line = _matrix(group["line"].combine_chunks()).sum(axis=0)
        return pa.table({"at": group["at"][:1], "line": pa.array([line], pa.list_(pa.float64()))})

    parts = rows.select("stats", F.col("label").cast("double").alias("label")).mapInArrow(sums, "at int, line array<double>")
    lines = parts.groupBy("at").applyInArrow(add, "at int, line array<double>").toPandas().sort_values("at")
    total = np.stack(lines["line"].to_numpy())
    n = total[-1, -2]
    return np.linalg.solve(total[:, :-1] + ridge * n * np.eye(len(total)), total[:, -1])


def _predict(rows: DataFrame, features: KernelFeatures, weights: np.ndarray, steps: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """`rows` with `score`: raw, or calibrated by the given places and values."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = features(_matrix(batch["stats"])) @ weights if batch.num_rows else np.empty(0)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.interp(raw, *steps) if steps else raw)], [*batch.schema.names, "score"])

    return map_arrow(rows, rows.withColumn("score", F.lit(0.0)).schema, lambda: work)


def score_quality(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """`stats` with `score`, from 0 to 1: how likely a text is good.

    `labels` has `doc_id` and `label`, 0 or 1; null labels are left out. A fifth of the
    labelled rows calibrates the scores of a model that learns from the others. Without
    both labels among either, every score is the share of label 1, or 0.5 without labels."""
    known = stats.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    known = saved(known.select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")), "quality-labels")
    seen = known.groupBy("calibrates").agg(F.min("label"), F.max("label")).collect()
    if len(seen) < 2 or any(r[1] == r[2] for r in seen):
        share = known.agg(F.avg("label")).first()[0]
        return stats.withColumn("score", F.lit(0.5 if share is None else float(share)))
    width = len(known.first()["stats"])
    moments = known.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    features = KernelFeatures(np.array(moments[:width]), np.array(moments[width:]))
    weights = fit_ridge(known.where("not calibrates"), features)

    raw = _predict(known.where("calibrates"), features, weights).withColumn("at", F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) * CALIBRATION_STEPS) / CALIBRATION_STEPS)
    steps = raw.groupBy("at").agg(F.avg(F.col("label").cast("double")).alias("label"), F.count("*").cast("double").alias("n"))
    model = IsotonicRegression(featuresCol="at", weightCol="n").fit(steps)
    return _predict(stats, features, weights, (model.boundaries.toArray(), model.predictions.toArray()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels that aren't held out."""
    stats = saved(document_statistics(documents(spark, data_dir)), "quality-statistics")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(stats, labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
