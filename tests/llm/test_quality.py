import numpy as np

from tablewright.llm.quality import KernelFeatures, document_quality, document_statistics, fit_ridge, score_quality


def test_held_out_accuracy(spark, sf001):
    scored = document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert scored.count() == 1000 and len(rows) > 50
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_ridge_equals_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    stats, label = draw.normal(size=(300, 3)), draw.integers(0, 2, 300)
    features = KernelFeatures(stats.mean(axis=0), stats.std(axis=0), 20)
    rows = spark.createDataFrame([(s.tolist(), int(y)) for s, y in zip(stats, label, strict=True)], "stats array<double>, label int").repartition(7)
    x = features(stats)
    want = np.linalg.solve(x.T @ x + 0.01 * 300 * np.eye(21), x.T @ label)
    assert np.allclose(fit_ridge(rows, features, 0.01), want)


def test_odd_rows(spark, docs_of):
    texts = [None, "", "\n", "x " * 50_000, "A plain sentence stands here.", "A plain sentence stands here."]
    stats = document_statistics(docs_of(texts))
    none = spark.createDataFrame([(1, None)], "doc_id long, label int")
    assert {r.score for r in score_quality(stats, none).collect()} == {0.5}
    one = spark.createDataFrame([(1, 1), (4, 1), (9, 0)], "doc_id long, label int")
    assert {r.score for r in score_quality(stats, one).collect()} == {1.0}
    rows = [(i % 6, i % 2) for i in range(60)]
    many = spark.createDataFrame([(i, ("Good words stand here in order. " if i % 2 else "#### $$$$ %%%% ") * (1 + i % 7)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in score_quality(document_statistics(many), labels).collect()}
    assert rows and min(scores[i] for i in range(1, 60, 2)) > max(scores[i] for i in range(0, 60, 2))
