import math

from pyspark.sql import functions as F

from tablewright.plans import profile, rental
from tests.oracle import assert_same


def test_profiles_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(rental.describe(spark, d), rental.DESCRIBE_SQL, d)
        assert_same(rental.host_audit(spark, d), rental.HOST_AUDIT_SQL, d)
        assert_same(rental.neighbourhood_profile(spark, d), rental.NEIGHBOURHOOD_PROFILE_SQL, d)
        assert_same(rental.price_summary(spark, d), rental.PRICE_SUMMARY_SQL, d)
        assert_same(rental.offence_counts(spark, d), rental.OFFENCE_COUNTS_SQL, d)
        assert_same(rental.price_box_stats(spark, d), rental.PRICE_BOX_SQL, d)
        assert_same(rental.reviews_fill_effect(spark, d), rental.REVIEWS_FILL_SQL, d)


def test_complaint_counts_match_brute_force(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(rental.complaint_counts(spark, d), rental.COMPLAINT_COUNTS_SQL, d)


def test_feature_table_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(rental.feature_table(spark, d), rental.FEATURE_TABLE_SQL, d)


def test_write_feature_table(spark, sf001, out_dir):
    paths = rental.write_feature_table(spark, sf001, out_dir)
    state = spark.read.parquet(paths["state"])
    assert state.count() == 1 + len(rental.TRIM_ORDER)
    assert spark.read.parquet(paths["features"]).count() == rental.feature_table(spark, sf001).count()


def _brute_dbscan(rows, eps, min_pts):
    def dist(a, b):
        dy = (a[1] - b[1]) * 111.085
        dx = (a[2] - b[2]) * 85.395
        return math.sqrt(dx * dx + dy * dy)
    nb = {a[0]: [b for b in rows if dist(a, b) <= eps] for a in rows}
    core = {k for k, v in nb.items() if len(v) >= min_pts}
    label = {k: k for k in core}
    changed = True
    while changed:
        changed = False
        for k in core:
            for b in nb[k]:
                if b[0] in core and label[b[0]] < label[k]:
                    label[k] = label[b[0]]
                    changed = True
    out = {}
    byid = {r[0]: r for r in rows}
    for r in rows:
        if r[0] in core:
            out[r[0]] = (label[r[0]], True)
        else:
            cands = [(dist(r, byid[b[0]]), label[b[0]]) for b in nb[r[0]] if b[0] in core]
            out[r[0]] = (min(cands)[1] if cands else None, False)
    return out


def test_dbscan_matches_brute_force(spark):
    # made-up points: two dense blobs, a chain, a shared spot and scattered noise
    pts = []
    i = 0
    for cx, cy, n in [(45.50, -73.60, 14), (45.52, -73.62, 12)]:
        for j in range(n):
            pts.append((i, cx + (j % 4) * 0.0004, cy + (j // 4) * 0.0005))
            i += 1
    for j in range(12):
        pts.append((i, 45.40, -73.50))
        i += 1
    for j in range(8):
        pts.append((i, 45.60 + j * 0.01, -73.80))
        i += 1
    pts.append((i, 45.5009, -73.6031))
    df = spark.createDataFrame(pts, "id long, latitude double, longitude double")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in rental.dbscan(df, "id", "latitude", "longitude", 0.3, 10).collect()}
    want = _brute_dbscan(pts, 0.3, 10)
    assert got == want


def test_location_clusters_and_profile(spark, sf001):
    c = rental.location_clusters(spark, sf001)
    n = spark.read.parquet(f"{sf001}/listings.parquet").count()
    assert c.count() == n and c.select("id").distinct().count() == n
    p = rental.cluster_profile(spark, sf001).collect()
    alls = [r for r in p if r["scope"] == "all"]
    assert len(alls) == 1 and alls[0]["size"] == n
    assert sum(r["size"] for r in p if r["scope"] != "all") == n


def test_pca_properties(spark, sf001):
    df = rental.listing_pca(spark, sf001)
    rows = df.collect()
    assert len(rows) == rental.feature_table(spark, sf001).count()
    ex = rows[0]["explained"]
    assert len(ex) == 3 and ex[0] >= ex[1] >= ex[2] > 0 and sum(ex) <= 1 + 1e-9
    # component scores are centred
    for i in range(3):
        assert abs(sum(r["pcs"][i] for r in rows) / len(rows)) < 1e-6


def test_null_profile_matches_counts(spark, odd):
    p = profile.table_null_profile(spark, odd)
    r = p.where((F.col("table") == "listings") & (F.col("column") == "reviews_per_month")).first()
    want = spark.read.parquet(f"{odd}/listings.parquet").where("reviews_per_month is null").count()
    assert r["nulls"] == want and r["type"] == "double"
    assert p.where(F.col("nulls") + F.col("blanks") > F.col("rows")).count() == 0


def test_range_audit_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(rental.range_audit(spark, d), rental.RANGE_AUDIT_SQL, d)


def test_kmeans_chooses_the_best_silhouette(spark, sf001):
    rows = sorted(rental.kmeans_select(spark, sf001).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(2, 9))
    assert all(-1 <= s <= 1 for r in rows for s in (r["silhouette"], r["bisect_silhouette"]))
    assert all(b["cost"] <= 1.05 * a["cost"] for a, b in zip(rows, rows[1:], strict=False))
    best = max(r["silhouette"] for r in rows)
    assert [r["k"] for r in rows if r["chosen"]] == [min(r["k"] for r in rows if r["silhouette"] == best)]
    total = rental.feature_table(spark, sf001).count() * len(rental.PCA_COLUMNS)
    assert 0 < rows[-1]["cost"] < rows[0]["cost"] < total
