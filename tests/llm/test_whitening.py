import math

import numpy as np
import pytest

from tablewright.llm.whitening import embedding_components, whiten

SCHEMA = "vec_id long, embedding array<float>"


def check(got, rows, components=4, weigh_copies=False):
    """Compare with the same whitening by numpy over all vectors at once."""
    usable = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = [x for _, x in usable] if weigh_copies else [list(x) for x in {tuple(x) for _, x in usable}]
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    x = np.array(fit, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(x.T @ x / n)
    share, found = values[::-1] / values.sum(), {}
    for r in got:
        found.setdefault((r.vec_id, r.component), []).append(r)
    assert len(got) == len(usable) * components
    for k in range(components):
        axis, sign = axes[:, -1 - k] / math.sqrt(values[-1 - k]), None
        for i, vector in usable:
            r = found[i, k + 1][0]
            assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(vector, sums, strict=True))
            want = (np.array(vector) - np.array(sums) / n) @ axis
            sign = sign or (1 if want * r.whitened > 0 else -1)
            assert r.whitened == pytest.approx(sign * want, abs=1e-8)
            assert r.explained == pytest.approx(share[k]) and r.identity_error < 1e-8


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 6)) * [5, 1, 3, 2, 0.5, 0.1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[i % 3].tolist()) for i in range(90)]
    rows += [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [math.nan] * 6), (304, [math.inf] * 6), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "'x' as key", "0 as vector").repartition(5)
    check(whiten(table).collect(), rows)
    check(whiten(table, count_copies=True).collect(), rows, weigh_copies=True)


def test_few_and_huge_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whiten(table([(1, None)])).count() == 0
    one = whiten(table([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0])])).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.identity_error) for r in one] == [(1, 1, 1, 0, None, None), (1, 2, 1, 0, None, None)] * 2
    far = whiten(table([(1, [1e12, 0.0]), (2, [0.0, 1e12]), (3, [0.0, 0.0])])).collect()
    assert {r.deviation for r in far} == {None} and max(r.identity_error for r in far) < 1e-6


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(embedding_components(spark, sf0001).collect(), rows)
