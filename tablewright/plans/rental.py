"""Short-stay rental jobs.

Listings are profiled, joined to geocoded complaints by distance, cleaned of
extreme values and turned into a model-ready feature table; location clusters
and principal components describe the city's structure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import strip_ws
from tablewright.operators.clean import iqr_trim, scalar
from tablewright.operators.components import connected_components
from tablewright.operators.spatial import radius_count, radius_pairs, touching_cells
from tablewright.operators.stats import pearson
from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import read_table, write_parquet

DESCRIBE_COLUMNS = ["price", "minimum_nights", "number_of_reviews", "reviews_per_month", "availability_365"]
TRIM_ORDER = [("price", 3), ("minimum_nights", 7), ("number_of_reviews", 3), ("reviews_per_month", 3),
              ("calculated_host_listings_count", 7), ("availability_365", 3), ("complaints_5km", 3)]
FEATURE_COLUMNS = ["id", "price", "latitude", "longitude", "minimum_nights", "number_of_reviews",
                   "reviews_per_month", "calculated_host_listings_count", "availability_365",
                   "complaints_5km", "neighbourhood_count", "neighbourhood_group", "room_type"]
PCA_COLUMNS = ["price", "minimum_nights", "number_of_reviews", "reviews_per_month",
               "calculated_host_listings_count", "availability_365", "complaints_5km", "latitude", "longitude"]
COMPLAINT_RADIUS_KM = 5.0
DBSCAN_EPS_KM = 0.3
DBSCAN_MIN_POINTS = 10


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the listing
    numbers, per room type and over the whole table (room_type null).  One
    rollup over the long form computes both levels in a single shuffle."""
    long = listings(spark, data_dir).select("room_type", *DESCRIBE_COLUMNS) \
        .unpivot("room_type", DESCRIBE_COLUMNS, "column", "v") \
        .withColumn("v", F.col("v").cast("double"))
    agg = long.rollup("column", "room_type").agg(
        F.grouping("column").alias("_gc"),
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.percentile("v", 0.25).alias("q25"), F.percentile("v", 0.5).alias("q50"),
        F.percentile("v", 0.75).alias("q75"), F.max("v").alias("max"))
    return agg.where(F.col("_gc") == 0).select("room_type", "column", "count", "mean", "sd", "min", "q25",
                                                "q50", "q75", "max")


def host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's reported listing count against the listings present."""
    return listings(spark, data_dir).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("calculated_host_listings_count").alias("reported_min"),
        F.max("calculated_host_listings_count").alias("reported_max"),
        F.count_distinct(strip_ws("host_name")).alias("names"),
    ).withColumn("mismatch", (F.col("reported_min") != F.col("listings")) | (F.col("reported_max") != F.col("listings"))) \
        .select("host_id", "listings", "reported_min", "reported_max", "mismatch", "names")


def neighbourhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbourhoods and room types per neighbourhood group."""
    return listings(spark, data_dir).groupBy("neighbourhood_group").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("neighbourhood")).alias("neighbourhoods"),
        F.array_sort(F.collect_set("room_type")).alias("room_types"),
    ).select("neighbourhood_group", "listings", F.size("neighbourhoods").cast("bigint").alias("n_neighbourhoods"),
             "neighbourhoods", "room_types")


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, size and distinct hosts per neighbourhood group and room type."""
    return listings(spark, data_dir).groupBy("neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
        F.count_distinct("host_id").alias("hosts"), F.count_distinct("neighbourhood").alias("neighbourhoods"),
        F.avg("reviews_per_month").alias("mean_reviews"))


def offence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, percentage and rank of each offence description.  The window
    runs over the distinct descriptions only."""
    c = read_table(spark, data_dir, "complaints").groupBy("OFNS_DESC").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return c.select("OFNS_DESC", "count", (F.lit(100.0) * F.col("count") / total).alias("pct"),
                    F.row_number().over(Window.orderBy(F.desc("count"), F.asc("OFNS_DESC"))).alias("rank"))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of price per room type and the share an upper fence keeps."""
    l = listings(spark, data_dir).select("room_type", "price")
    q = l.groupBy("room_type").agg(F.count(F.lit(1)).alias("n"), F.percentile("price", 0.25).alias("q1"),
                                   F.percentile("price", 0.5).alias("median"), F.percentile("price", 0.75).alias("q3")) \
        .withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr")) \
        .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr"))
    j = l.join(q.select("room_type", "lower_fence", "upper_fence"), "room_type")
    w = j.groupBy("room_type").agg(
        F.min(F.when(F.col("price") >= F.col("lower_fence"), F.col("price"))).alias("whisker_low"),
        F.max(F.when(F.col("price") <= F.col("upper_fence"), F.col("price"))).alias("whisker_high"),
        F.count_if((F.col("price") < F.col("lower_fence")) | (F.col("price") > F.col("upper_fence"))).alias("outliers"),
        F.count_if(F.col("price") <= F.col("upper_fence")).alias("kept"))
    return q.join(w, "room_type").select(
        "room_type", "n", "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high",
        "outliers", (F.col("kept") / F.col("n")).alias("kept_share"))


def reviews_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of reviews per month with price before and after mean filling."""
    l = listings(spark, data_dir).select("price", "reviews_per_month")
    mean = scalar(l, F.avg("reviews_per_month"))
    filled = F.coalesce(F.col("reviews_per_month"), mean)
    return l.agg(F.count_if(F.col("reviews_per_month").isNull()).alias("filled"),
                 pearson(F.col("reviews_per_month"), F.col("price").cast("double")).alias("before"),
                 pearson(filled, F.col("price").cast("double")).alias("after"))


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing, complaints strictly within 5 km (planar distance)."""
    l = listings(spark, data_dir).select("id", "latitude", "longitude")
    c = read_table(spark, data_dir, "complaints").select("Latitude", "Longitude")
    return radius_count(l, "latitude", "longitude", c, "Latitude", "Longitude",
                        COMPLAINT_RADIUS_KM, out="complaints_5km").select("id", "complaints_5km")


def _untrimmed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    l = listings(spark, data_dir)
    fill = scalar(l, F.avg("reviews_per_month"))
    counts = complaint_counts(spark, data_dir)
    return l.withColumn("reviews_per_month", F.coalesce(F.col("reviews_per_month"), fill)) \
        .join(l.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("neighbourhood_count")), "neighbourhood") \
        .join(counts, "id", "left")


def feature_table(spark: SparkSession, data_dir: str, fitted: list | None = None) -> DataFrame:
    """Model-ready listings: filled reviews, complaint counts, neighbourhood size,
    upper outliers trimmed column by column (k = 7 for minimum nights and host
    listing counts, else 3)."""
    ensure_checkpoint_dir(spark)
    return iqr_trim(_untrimmed_features(spark, data_dir).checkpoint(), TRIM_ORDER, fitted=fitted).select(*FEATURE_COLUMNS)


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the feature table and its fitted state: the fill value and the fences."""
    fitted: list = []
    ft = feature_table(spark, data_dir, fitted=fitted)
    paths = {"features": f"{out_dir}/rental_features", "state": f"{out_dir}/rental_state"}
    write_parquet(ft, paths["features"])
    l = listings(spark, data_dir)
    fill = l.agg(F.lit("reviews_per_month_fill").alias("column"), F.lit(None).cast("double").alias("k"),
                 F.lit(None).cast("double").alias("q1"), F.lit(None).cast("double").alias("q3"),
                 F.avg("reviews_per_month").alias("upper"))
    state = fill
    for f in fitted:
        state = state.unionByName(f)
    write_parquet(state.withColumnRenamed("upper", "value"), paths["state"])
    return paths


# --- density clusters ---------------------------------------------------------

def dbscan(points: DataFrame, key: str, lat: str, lon: str, eps_km: float, min_points: int) -> DataFrame:
    """DBSCAN over planar coordinates: ``(key, cluster, is_core)``.

    Points sharing a coordinate have the same neighbourhood, so the work runs on
    distinct coordinates ("sites"); a site's id is the least key at it.  Core sites
    have at least ``min_points`` points within ``eps_km`` (itself included).  Clusters
    are connected components of core sites, labelled by their least key; small cells
    of sites that all belong together are connected, not pairs of sites.  A non-core
    site within eps of a core site joins the cluster of its nearest core site (ties to
    the smaller label).
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, lat, lon)
    ensure_checkpoint_dir(points.sparkSession)
    sites = pts.groupBy(F.col(lat).alias("slat"), F.col(lon).alias("slon")).agg(F.min(key).alias("site"))
    sites = radius_count(sites, "slat", "slon", pts, lat, lon, eps_km, out="n", inclusive=True).checkpoint()
    core = sites.where(F.col("n") >= min_points)
    placed, links = touching_cells(core, "site", "slat", "slon", eps_km)
    cells = connected_components(placed.select(F.col("cell").alias("id")), links)
    comp = placed.join(cells, F.col("cell") == F.col("id")).select(F.col("key").alias("site"), F.col("component").alias("cluster")).checkpoint()
    border = radius_pairs(sites.where(F.col("n") < min_points), "site", "slat", "slon", core, "slat", "slon", eps_km, inclusive=True) \
        .join(core.select(F.col("slat").alias("_plat"), F.col("slon").alias("_plon"), F.col("site").alias("other")), ["_plat", "_plon"]) \
        .join(comp.withColumnRenamed("site", "other"), "other") \
        .groupBy("site").agg(F.min(F.struct("_d", "cluster")).alias("m")) \
        .select("site", F.col("m.cluster").alias("cluster"))
    labelled = comp.withColumn("is_core", F.lit(True)) \
        .unionByName(border.withColumn("is_core", F.lit(False)))
    out = pts.join(sites, (pts[lat] == sites["slat"]) & (pts[lon] == sites["slon"])) \
        .select(key, "site").join(labelled, "site", "left")
    return out.select(key, F.col("cluster").cast("bigint").alias("cluster"),
                      F.coalesce(F.col("is_core"), F.lit(False)).alias("is_core"))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of listing locations (eps 0.3 km, 10 points), noise null."""
    return dbscan(listings(spark, data_dir), "id", "latitude", "longitude", DBSCAN_EPS_KM, DBSCAN_MIN_POINTS)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each location cluster, the noise group and
    the whole table."""
    l = listings(spark, data_dir).select("id", "price", "minimum_nights", "availability_365")
    c = location_clusters(spark, data_dir).join(l, "id")
    overall = scalar(l, F.avg("price"))
    total = scalar(l, F.count(F.lit(1)))
    aggs = [F.count(F.lit(1)).alias("size"), F.avg("price").alias("mean_price"),
            F.avg("minimum_nights").alias("mean_minimum_nights"), F.avg("availability_365").alias("mean_availability")]
    per = c.groupBy("cluster").agg(*aggs).withColumn(
        "scope", F.when(F.col("cluster").isNull(), "noise").otherwise("cluster"))
    whole = l.agg(*aggs).select(F.lit("all").alias("scope"), F.lit(None).cast("bigint").alias("cluster"), "*")
    both = per.unionByName(whole)
    return both.select("scope", "cluster", "size", (F.col("size") / total).alias("share"), "mean_price",
                       "mean_minimum_nights", "mean_availability", (F.col("mean_price") / overall).alias("price_ratio"))


# --- principal components ------------------------------------------------------

def standardised(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(x - mean) / population deviation``; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out = out.withColumn(c, F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def principal_components(df: DataFrame, key: str, cols: list[str], k: int) -> DataFrame:
    """Project standardised columns onto the top-k eigenvectors of their
    population covariance.  The covariance is one aggregate of all column
    products (a d x d matrix, d small), decomposed on the driver."""
    z = standardised(df, cols)
    d = len(cols)
    prods = [F.avg(F.col(cols[i]) * F.col(cols[j])).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    row = z.agg(*prods, *means).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"] - row[f"m{i}"] * row[f"m{j}"]
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    total = float(vals.sum()) or 1.0
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    explained = [float(vals[i]) / total for i in order]
    pcs = [sum((F.col(c) * F.lit(float(v[i])) for i, c in enumerate(cols)), F.lit(0.0)) for v in comps]
    return z.select(key, F.array(*pcs).alias("pcs"), F.array(*[F.lit(e) for e in explained]).alias("explained"))


def listing_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three principal components of the standardised rental features."""
    ft = feature_table(spark, data_dir)
    return principal_components(ft, "id", PCA_COLUMNS, 3)


def kmeans_select(spark: SparkSession, data_dir: str, ks=range(2, 9), seed: int = 7) -> DataFrame:
    """k-means and bisecting k-means for each k; silhouette, cost, chosen k."""
    from pyspark.ml.clustering import BisectingKMeans, KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler
    ft = feature_table(spark, data_dir)
    z = standardised(ft, PCA_COLUMNS)
    data = VectorAssembler(inputCols=PCA_COLUMNS, outputCol="features").transform(z).select("features").cache()
    ev = ClusteringEvaluator(featuresCol="features", predictionCol="prediction", distanceMeasure="squaredEuclidean")
    rows = []
    for k in ks:
        km = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(data)
        sil = ev.evaluate(km.transform(data))
        bk = BisectingKMeans(k=k, seed=seed, featuresCol="features").fit(data)
        bsil = ev.evaluate(bk.transform(data))
        rows.append((int(k), float(sil), float(km.summary.trainingCost), float(bsil)))
    data.unpersist()
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(k, s, c, b, k == best) for k, s, c, b in rows],
                                 "k int, silhouette double, cost double, bisect_silhouette double, chosen boolean")


AUDIT_COLUMNS = ["latitude", "longitude", "price", "minimum_nights", "number_of_reviews", "reviews_per_month",
                 "calculated_host_listings_count", "availability_365"]


def range_audit(spark: SparkSession, data_dir: str, limit: float = 1.0) -> DataFrame:
    """Smallest and largest value of every listing number, marking the columns
    whose maximum exceeds ``limit`` (the ones a model sees unscaled)."""
    from tablewright.operators.stats import range_audit as audit
    return audit(listings(spark, data_dir), AUDIT_COLUMNS, limit)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the raw tables.

DESCRIBE_SQL = """WITH long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT room_type, '{c}' AS \"column\", {c}::DOUBLE AS v FROM listings" for c in DESCRIBE_COLUMNS) + """
), g AS (
  SELECT room_type, "column", v FROM long
  UNION ALL SELECT NULL, "column", v FROM long
)
SELECT room_type, "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM g GROUP BY room_type, "column\""""

HOST_AUDIT_SQL = """SELECT host_id, count(*)::BIGINT AS listings,
  min(calculated_host_listings_count) AS reported_min, max(calculated_host_listings_count) AS reported_max,
  (min(calculated_host_listings_count) <> count(*) OR max(calculated_host_listings_count) <> count(*)) AS mismatch,
  count(DISTINCT trim(host_name))::BIGINT AS names
FROM listings GROUP BY host_id"""

NEIGHBOURHOOD_PROFILE_SQL = """SELECT neighbourhood_group, count(*)::BIGINT AS listings,
  count(DISTINCT neighbourhood)::BIGINT AS n_neighbourhoods,
  list_sort(list(DISTINCT neighbourhood)) AS neighbourhoods, list_sort(list(DISTINCT room_type)) AS room_types
FROM listings GROUP BY neighbourhood_group"""

PRICE_SUMMARY_SQL = """SELECT neighbourhood_group, room_type, count(*)::BIGINT AS listings, avg(price) AS mean_price,
  count(DISTINCT host_id)::BIGINT AS hosts, count(DISTINCT neighbourhood)::BIGINT AS neighbourhoods,
  avg(reviews_per_month) AS mean_reviews
FROM listings GROUP BY neighbourhood_group, room_type"""

OFFENCE_COUNTS_SQL = """WITH c AS (SELECT OFNS_DESC, count(*)::BIGINT AS count FROM complaints GROUP BY OFNS_DESC)
SELECT OFNS_DESC, count, 100.0 * count / sum(count) OVER () AS pct,
  row_number() OVER (ORDER BY count DESC, OFNS_DESC ASC)::INTEGER AS rank FROM c"""

PRICE_BOX_SQL = """WITH q AS (
  SELECT room_type, count(*)::BIGINT AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
    quantile_cont(price, 0.75) AS q3 FROM listings GROUP BY room_type
), f AS (SELECT *, q3 + 1.5 * (q3 - q1) AS upper_fence, q1 - 1.5 * (q3 - q1) AS lower_fence FROM q)
SELECT f.room_type, n, q1, median, q3, lower_fence, upper_fence,
  min(price) FILTER (WHERE price >= lower_fence) AS whisker_low,
  max(price) FILTER (WHERE price <= upper_fence) AS whisker_high,
  count_if(price < lower_fence OR price > upper_fence)::BIGINT AS outliers,
  count_if(price <= upper_fence) / n AS kept_share
FROM f JOIN listings l ON l.room_type = f.room_type
GROUP BY f.room_type, n, q1, median, q3, lower_fence, upper_fence"""

REVIEWS_FILL_SQL = """WITH m AS (SELECT avg(reviews_per_month) AS fill FROM listings)
SELECT count_if(reviews_per_month IS NULL)::BIGINT AS filled,
  CASE WHEN stddev_pop(reviews_per_month) > 0 AND stddev_pop(price) FILTER (WHERE reviews_per_month IS NOT NULL) > 0
       THEN corr(reviews_per_month, price::DOUBLE) END AS before,
  CASE WHEN stddev_pop(coalesce(reviews_per_month, fill)) > 0 AND stddev_pop(price) > 0
       THEN corr(coalesce(reviews_per_month, fill), price::DOUBLE) END AS after
FROM listings, m"""

_COUNTS_CTE = """counts AS (
  SELECT l.id, count(c.Latitude)::BIGINT AS complaints_5km
  FROM listings l LEFT JOIN complaints c
    ON sqrt(((l.longitude - c.Longitude) * 85.395) * ((l.longitude - c.Longitude) * 85.395)
          + ((l.latitude - c.Latitude) * 111.085) * ((l.latitude - c.Latitude) * 111.085)) < 5.0
  GROUP BY l.id
)"""

COMPLAINT_COUNTS_SQL = f"WITH {_COUNTS_CTE} SELECT id, complaints_5km FROM counts"


def _trim_steps() -> str:
    parts, prev = [], "t0"
    for i, (c, k) in enumerate(TRIM_ORDER, start=1):
        parts.append(
            f"t{i} AS (SELECT * FROM {prev} WHERE {c} <= (SELECT quantile_cont({c}, 0.75) + {k} * "
            f"(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) FROM {prev}))")
        prev = f"t{i}"
    return ",\n".join(parts)


FEATURE_TABLE_SQL = f"""WITH {_COUNTS_CTE},
t0 AS (
  SELECT l.id, l.price, l.latitude, l.longitude, l.minimum_nights, l.number_of_reviews,
    coalesce(l.reviews_per_month, (SELECT avg(reviews_per_month) FROM listings)) AS reviews_per_month,
    l.calculated_host_listings_count, l.availability_365, counts.complaints_5km,
    (count(*) OVER (PARTITION BY l.neighbourhood))::BIGINT AS neighbourhood_count,
    l.neighbourhood_group, l.room_type
  FROM listings l JOIN counts USING (id)
),
{_trim_steps()}
SELECT * FROM t{len(TRIM_ORDER)}"""

RANGE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, "
    f"coalesce(max({c})::DOUBLE > 1.0, false) AS over_limit FROM listings" for c in AUDIT_COLUMNS)
