"""K-means clustering of pickup coordinates: fitting, assignment to given centers, cost,
silhouette, k sweeps, the knee rule and the table behind the maps.

Fitting uses Spark ML ``KMeans``. Assignment to known centers is a pure expression (the
centers are a handful of literals), so scoring needs no join and no shuffle. Silhouettes
with squared Euclidean distance are exact from per-cluster sums: the mean squared
distance from p to cluster C is |p|^2 - 2 p.S_C / n_C + Q_C / n_C.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Center = tuple[float, float]


def usable_points(df: DataFrame) -> DataFrame:
    """Rows with both coordinates that are not the (0, 0) placeholder."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                    & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def squared_distance(center: Center, lat: str = "lat", lon: str = "lon") -> Column:
    return F.pow(F.col(lat) - F.lit(center[0]), 2) + F.pow(F.col(lon) - F.lit(center[1]), 2)


def nearest_center(centers: list[Center], lat: str = "lat", lon: str = "lon") -> Column:
    """Number of the nearest center (ties to the lower number); null without coordinates."""
    pairs = F.array(*[F.struct(squared_distance(c, lat, lon).alias("d"), F.lit(i).alias("i"))
                      for i, c in enumerate(centers)])
    return F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(),
                  F.array_min(pairs)["i"]).cast("int")


def nearest_distance(centers: list[Center], lat: str = "lat", lon: str = "lon") -> Column:
    return F.least(*[squared_distance(c, lat, lon) for c in centers]) if len(centers) > 1 \
        else squared_distance(centers[0], lat, lon)


def assign_clusters(df: DataFrame, centers: list[Center], name: str = "cluster") -> DataFrame:
    return df.withColumn(name, nearest_center(centers))


def cluster_sizes(assigned: DataFrame, col: str = "cluster") -> DataFrame:
    return (assigned.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")))


def cluster_cost(df: DataFrame, centers: list[Center]) -> DataFrame:
    """Sum of squared distances of rows with both coordinates to their nearest center."""
    return (df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .agg(F.sum(nearest_distance(centers)).alias("cost")))


def silhouette(assigned: DataFrame, col: str = "cluster",
               origin: Center | None = None) -> DataFrame:
    """Mean squared-Euclidean silhouette over points with a cluster; null with fewer than
    two non-empty clusters. One aggregate for the per-cluster sums (k rows reach the
    driver), then one pass over the points.

    Coordinates are shifted by ``origin`` (default: the mean of the cluster means, which
    costs one more small aggregate) to keep the sums well conditioned; pass the mean of
    the centers when they are known.
    """
    pts = assigned.where(F.col(col).isNotNull() & F.col("lat").isNotNull()
                         & F.col("lon").isNotNull())
    spark = assigned.sparkSession
    if origin is None:
        stats = pts.groupBy(col).agg(F.avg("lat").alias("mlat"), F.avg("lon").alias("mlon")).collect()
        if len(stats) < 2:
            return spark.createDataFrame([(None,)], "silhouette double")
        origin = (sum(r.mlat for r in stats) / len(stats), sum(r.mlon for r in stats) / len(stats))
    olat, olon = origin
    x, y = F.col("lat") - olat, F.col("lon") - olon
    sums = (pts.groupBy(col).agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"),
                                 F.sum(y).alias("sy"), F.sum(x * x + y * y).alias("q"))
            .collect())
    if len(sums) < 2:
        return spark.createDataFrame([(None,)], "silhouette double")
    norm = x * x + y * y
    own_a, other_b = None, None
    for r in sums:
        total = F.lit(float(r.n)) * norm - 2 * (x * r.sx + y * r.sy) + F.lit(float(r.q))
        mine = F.col(col) == F.lit(r[col])
        a = F.when(F.lit(r.n) > 1, total / F.lit(float(r.n - 1)))
        b = total / F.lit(float(r.n))
        own_a = F.when(mine, a) if own_a is None else own_a.when(mine, a)
        cand = F.when(~mine, b)
        other_b = cand if other_b is None else F.least(other_b, cand)
    a_col, b_col = own_a, other_b
    s = (F.when(a_col.isNull(), F.lit(0.0))
         .when(a_col < b_col, 1 - a_col / b_col)
         .when(a_col > b_col, b_col / a_col - 1)
         .otherwise(F.lit(0.0)))
    return pts.agg(F.avg(s).alias("silhouette"))


def mean_point(centers: list[Center]) -> Center:
    """The unweighted mean of the centers."""
    return (sum(c[0] for c in centers) / len(centers), sum(c[1] for c in centers) / len(centers))


def map_points(df: DataFrame, centers: list[Center]) -> DataFrame:
    """Labelled points, the centroids and a map center (the unweighted centroid mean)."""
    spark = df.sparkSession
    points = (df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select(F.lit("point").alias("kind"), nearest_center(centers).alias("cluster"),
                      "lat", "lon"))
    mid = mean_point(centers)
    fixed = spark.createDataFrame(
        [("centroid", i, float(c[0]), float(c[1])) for i, c in enumerate(centers)]
        + [("center", None, float(mid[0]), float(mid[1]))],
        "kind string, cluster int, lat double, lon double")
    return points.unionByName(fixed)


# ---- fitting ------------------------------------------------------------------------


def _renumber_stage(order: list[int], source: str = "prediction", target: str = "cluster"):
    cases = " ".join(f"WHEN {old} THEN {new}" for new, old in enumerate(order))
    return SQLTransformer(statement=f"SELECT *, CAST(CASE `{source}` {cases} END AS INT) "
                                    f"AS `{target}` FROM __THIS__")


def kmeans(k: int, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
           features: str = "features") -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features,
                  initMode="k-means||")


def fit_coordinate_model(points: DataFrame, k: int, seed: int = 1, max_iter: int = 20,
                         tol: float = 1e-4) -> tuple[PipelineModel, list[Center]]:
    """Fit k-means on (lat, lon) and return a saveable pipeline whose ``cluster`` output
    numbers the centers by ascending lat, then lon, together with those centers.

    A fit that still moves at its last iteration is repeated from another start, drawn with more
    initialization steps; if none of the starts settles, the last fit stands."""
    assembler = VectorAssembler(inputCols=["lat", "lon"], outputCol="features",
                                handleInvalid="skip")
    for steps in (2, 5, 8, 12, 16):
        fitted = Pipeline(stages=[assembler, kmeans(k, seed, max_iter, tol).setInitSteps(steps)]).fit(points)
        if fitted.stages[-1].summary.numIter < max_iter:
            break
    raw = [tuple(float(v) for v in c) for c in fitted.stages[-1].clusterCenters()]
    order = sorted(range(len(raw)), key=lambda i: raw[i])
    model = PipelineModel(stages=fitted.stages + [_renumber_stage(order)])
    return model, [raw[i] for i in order]


def centroid_model(centers: list[Center]) -> PipelineModel:
    """A saveable model that labels (lat, lon) rows with the nearest given center."""
    terms = ", ".join(f"named_struct('d', pow(lat - ({c[0]!r}), 2) + pow(lon - ({c[1]!r}), 2), "
                      f"'i', {i})" for i, c in enumerate(centers))
    stmt = (f"SELECT *, CAST(array_min(array({terms})).i AS INT) AS cluster FROM __THIS__ "
            f"WHERE lat IS NOT NULL AND lon IS NOT NULL")
    return PipelineModel(stages=[SQLTransformer(statement=stmt)])


def sweep_k(points: DataFrame, ks: list[int], seed: int = 1, max_iter: int = 20,
            tol: float = 1e-4, parallelism: int = 4) -> list[tuple[int, float, float, list[Center]]]:
    """Fit coordinates for each k: (k, cost, silhouette, centers).

    The points are persisted for the sweep and released afterwards. The fits are
    independent, so up to ``parallelism`` of them run at once from driver threads; each
    fit's jobs are small, and running them side by side keeps the executors busy.
    """
    cached = points.select("lat", "lon").persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()

    def one(k: int):
        _, centers = fit_coordinate_model(cached, k, seed, max_iter, tol)
        cost = cluster_cost(cached, centers).first().cost
        sil = silhouette(assign_clusters(cached, centers), origin=mean_point(centers)).first().silhouette
        return (k, float(cost), sil, centers)

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
            return list(pool.map(one, ks))
    finally:
        cached.unpersist()


def knee(costs: dict[int, float]) -> int:
    """The k farthest below the chord of the normalized cost curve (ties to smaller k)."""
    ks = sorted(costs)
    lo_k, hi_k = ks[0], ks[-1]
    c_min, c_max = min(costs.values()), max(costs.values())
    span = (c_max - c_min) or 1.0
    best, best_score = None, None
    for k in ks:
        x = (k - lo_k) / ((hi_k - lo_k) or 1)
        y = (costs[k] - c_min) / span
        score = (1 - x) - y
        if best_score is None or score > best_score:
            best, best_score = k, score
    return best


def single_cluster_cost(points: DataFrame) -> float:
    """Cost of k = 1: squared distances to the mean point, n x (var_pop(lat) + var_pop(lon))."""
    r = points.agg((F.count(F.lit(1)) * (F.var_pop("lat") + F.var_pop("lon"))).alias("c")).first()
    return float(r.c or 0.0)


def vector_silhouette(predictions: DataFrame, features: str = "features",
                      prediction: str = "prediction") -> float | None:
    """Squared-Euclidean silhouette of vector features (Spark ML's evaluator); None when
    fewer than two clusters are populated."""
    if predictions.select(prediction).distinct().limit(2).count() < 2:
        return None
    return ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                               distanceMeasure="squaredEuclidean").evaluate(predictions)


def centers_table(spark: SparkSession, centers: list[Center]) -> DataFrame:
    return spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
                                 "cluster int, lat double, lon double")
