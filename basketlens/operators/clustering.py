"""Feature scaling, k-means and cluster quality metrics.

Features travel as ``array<double>`` so every metric below is a plain
aggregate plus higher-order array functions, evaluated in the JVM.  Vectors
are made only at the MLlib boundary.

Cluster metrics use per-cluster sufficient statistics (count, vector sum,
sum of squared norms): a few numbers per cluster, gathered by one partial
aggregate and sent back to the tasks as literals, so WCSS and the
silhouette cost one pass of O(n * k) instead of the O(n^2) of pairwise
distances.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]


def complete_rows(df: DataFrame, cols: list[str] = RFM_COLUMNS) -> DataFrame:
    """Rows with no null among ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def scale_features(df: DataFrame, cols: list[str] = RFM_COLUMNS, key: str = "CustomerID", keep: list[str] | None = None) -> DataFrame:
    """``features`` = each column divided by its sample standard deviation, no centring.

    Rows with a null in ``cols`` are left out of the statistics and of the
    output; a column with zero (or undefined) deviation gives 0.
    """
    rows = complete_rows(df, cols)
    stats = rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)])
    scaled = [
        F.when(F.col(f"_s{i}") > 0, F.col(c).cast("double") / F.col(f"_s{i}")).otherwise(F.lit(0.0))
        for i, c in enumerate(cols)
    ]
    extra = keep if keep is not None else [c for c in df.columns if c != key]
    return rows.crossJoin(F.broadcast(stats)).select(key, *extra, F.array(*scaled).alias("features"))


def _squared_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cluster_stats(assigned: DataFrame, segment: str, features: str = "features") -> DataFrame:
    """Per cluster: n, the vector sum ``s`` and the sum of squared norms ``q``."""
    exploded = assigned.select(segment, F.posexplode(features).alias("_pos", "_x"))
    sums = exploded.groupBy(segment, "_pos").agg(F.sum("_x").alias("_sx"))
    vectors = sums.groupBy(segment).agg(F.sort_array(F.collect_list(F.struct("_pos", "_sx"))).alias("_parts"))
    norms = assigned.groupBy(segment).agg(F.count(F.lit(1)).alias("n"), F.sum(_squared_norm(F.col(features))).alias("q"))
    return norms.join(vectors.select(segment, F.transform("_parts", lambda p: p["_sx"]).alias("s")), segment)


def cluster_scores(assigned: DataFrame, segment: str, features: str = "features") -> DataFrame:
    """One row: WCSS and mean silhouette (squared Euclidean) of an assignment.

    Two passes: per-cluster statistics, then one aggregate over the points.

    WCSS is the sum of squared distances from each vector to its cluster
    mean.  For the silhouette, the mean squared distance from a point x to
    cluster C's members is ``|x|^2 - 2 x.s_C / n_C + q_C / n_C``; for its own
    cluster the point itself is excluded (a = n/(n-1) times that), and b is
    the least mean over the other clusters.  A point alone in its cluster,
    or with a = b = 0, scores 0; the silhouette is null with fewer than two
    clusters.
    """
    # One row with a few numbers per cluster: every point is compared with every cluster.
    stats = cluster_stats(assigned, segment, features).agg(F.collect_list(F.struct(F.col(segment).alias("c"), "n", "s", "q")).alias("_clusters"))
    clusters = F.col("_clusters")
    x = F.col(features)
    xx = _squared_norm(x)

    def mean_sq(c: Column) -> Column:
        return xx - 2.0 * _dot(x, c["s"]) / c["n"] + c["q"] / c["n"]

    own = F.filter(clusters, lambda c: c["c"] == F.col(segment))[0]
    others = F.transform(F.filter(clusters, lambda c: c["c"] != F.col(segment)), mean_sq)
    a = own["n"] * mean_sq(own) / (own["n"] - 1)
    b = F.array_min(others)
    score = (
        F.when(own["n"] <= 1, F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    to_mean = F.aggregate(
        F.zip_with(x, own["s"], lambda v, total: (v - total / own["n"]) * (v - total / own["n"])),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    scored = assigned.crossJoin(F.broadcast(stats)).select(score.alias("_score"), to_mean.alias("_sq"), F.size("_clusters").alias("_k"))
    silhouette = F.when(F.max("_k") >= 2, F.avg("_score"))
    return scored.agg(F.coalesce(F.sum("_sq"), F.lit(0.0)).alias("wcss"), silhouette.cast("double").alias("silhouette"))


def cluster_wcss(assigned: DataFrame, segment: str, features: str = "features") -> DataFrame:
    """One row: sum of squared distances from each vector to its cluster mean."""
    return cluster_scores(assigned, segment, features).select("wcss")


def cluster_silhouette(assigned: DataFrame, segment: str, features: str = "features") -> DataFrame:
    """One row: mean silhouette on squared Euclidean distance; null if < 2 clusters."""
    return cluster_scores(assigned, segment, features).select("silhouette")


def stable_layout(df: DataFrame, key: str = "CustomerID", rows_per_partition: int = 200_000) -> DataFrame:
    """Hash-partition by key into a size-derived count and sort within partitions.

    Seeded MLlib steps (k-means initialisation, bagging) sample per
    partition, so their results depend on the input layout; this makes the
    layout a function of the data alone.
    """
    n = max(1, -(-df.count() // rows_per_partition))
    return df.repartition(n, key).sortWithinPartitions(key)


def with_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def fit_kmeans(vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 20, tol: float = 1e-4, features: str = "vec") -> KMeansModel:
    """Euclidean k-means with parallel (k-means||) initialisation."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features, predictionCol="_raw_segment", initSteps=2)
    return km.fit(vectors)


def assign_clusters(model: KMeansModel, vectors: DataFrame, out: str = "Customer_Segment") -> DataFrame:
    """Nearest centre per row, renumbered by centre order so numbers are stable."""
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    renumber = {old: new for new, old in enumerate(order)}
    mapping = F.array(*[F.lit(renumber[i]) for i in range(len(centers))])
    predicted = model.transform(vectors)
    return predicted.withColumn(out, F.element_at(mapping, F.col("_raw_segment") + 1).cast("int")).drop("_raw_segment")


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def elbow_point(curves: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per curve: the x farthest from the chord joining its first and last points.

    Distance is unsigned; the first maximum (smallest x) wins.  Curves with
    fewer than three points are left out.  Per-curve work uses grouping, not
    a window over all points.
    """
    ends = curves.groupBy(*keys).agg(
        F.min(x).alias("_x0"),
        F.max(x).alias("_x1"),
        F.min_by(y, x).alias("_y0"),
        F.max_by(y, x).alias("_y1"),
        F.count(F.lit(1)).alias("_points"),
    ).filter(F.col("_points") >= 3)
    dx = F.col("_x1") - F.col("_x0")
    dy = F.col("_y1") - F.col("_y0")
    distance = F.abs(dx * (F.col(y) - F.col("_y0")) - dy * (F.col(x) - F.col("_x0"))) / F.sqrt(dx * dx + dy * dy)
    scored = curves.join(ends, keys).withColumn("distance", distance.cast("double"))
    best = scored.groupBy(*keys).agg(F.max_by(F.struct(F.col(x).alias("k"), "distance"), F.struct("distance", (-F.col(x)).alias("_neg"))).alias("_best"))
    return best.select(*keys, "_best.k", "_best.distance")


def elbow_of_points(points: list[tuple[float, float]]) -> tuple[float, float]:
    """(x, distance) of the elbow of one small curve already in memory.

    The same rule as ``elbow_point``: unsigned distance to the chord from the
    first to the last point (by x), first maximum (smallest x) wins.  Used
    for the handful of points a k sweep produces on the driver.
    """
    pts = sorted((float(x), float(y)) for x, y in points if y is not None and y == y)
    if len(pts) < 3:
        raise ValueError("a curve needs at least three points to have an elbow")
    (x0, y0), (x1, y1) = pts[0], pts[-1]
    dx, dy = x1 - x0, y1 - y0
    norm = (dx * dx + dy * dy) ** 0.5
    best = max(pts, key=lambda p: (abs(dx * (p[1] - y0) - dy * (p[0] - x0)) / norm, -p[0]))
    return best[0], abs(dx * (best[1] - y0) - dy * (best[0] - x0)) / norm
