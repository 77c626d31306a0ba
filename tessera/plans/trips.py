"""Trip jobs over ride_pickups: event times, documents, sequencing, sampling, features and
k-means clustering."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import cluster, demand, features, ordering, trips
from tessera.session import delete_at_exit, new_run_dir
from tessera.sources.csv import read_csv_inferred
from tessera.sources.tables import read_table

# Default centers (lat, lon) of the four pickup areas used for scoring and checks.
DEFAULT_CENTERS = [(44.437, 26.097), (44.478, 26.152), (44.404, 26.181), (44.461, 26.031)]
PICKUP_COLUMNS = ["date_time", "lat", "lon", "base"]
HASH_SIZE = 1 << 18


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_pickups")


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups with ts (UTC instant) and epoch_s parsed from date_time."""
    return trips.with_event_time(_pickups(spark, data_dir))


def trip_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date_time, date, day, time) text parts of each pickup time, in UTC."""
    timed = trips.with_event_time(_pickups(spark, data_dir))
    parts = trips.calendar_parts("epoch_s")
    return timed.select("date_time", *[parts[k].alias(k) for k in ("date", "day", "time")])


def assign_trip_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uuid, ...): pickups numbered 1..n in the publisher's total order."""
    return trips.assign_sequence(_pickups(spark, data_dir)).select("uuid", *PICKUP_COLUMNS)


def trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-field document of every pickup (uuid, coordinates, times, location)."""
    return trips.trip_documents(trips.assign_sequence(_pickups(spark, data_dir)))


def shuffle_trips(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """(rank, ...): a seeded permutation of the pickups, independent of partitioning."""
    return ordering.seeded_permutation(_pickups(spark, data_dir), seed).select("rank", *PICKUP_COLUMNS)


def sample_trips_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                          seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of about ``fraction`` of the pickups."""
    return ordering.bernoulli_sample(_pickups(spark, data_dir), fraction, seed)


def sample_trips_exact(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                       seed: int = 7) -> DataFrame:
    """A seeded sample of exactly floor(fraction x n) pickups."""
    return ordering.exact_sample(_pickups(spark, data_dir), fraction, seed)


def forecast_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real and expected trips per dispatch base and hour of the last seven days.

    The pickups are read once; their hourly counts are written to the shared folder and deleted when the
    application ends.
    """
    path = new_run_dir(spark, "hourly-trips")
    demand.hourly_trips(trips.with_event_time(_pickups(spark, data_dir))).write.parquet(path)
    delete_at_exit(spark, path)
    return demand.forecast_demand(spark.read.parquet(path))


def trip_base_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups with one 0/1 indicator column per dispatch base."""
    return features.dummy_columns(_pickups(spark, data_dir), "base", "base_")


def hashed_trip_features(df: DataFrame) -> DataFrame:
    """Add the hashed (lat, lon, base) feature vector as ``features``."""
    return features.hash_features(df, ["lat", "lon"], ["base"], HASH_SIZE)


def trip_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups with the used slots and values of their hashed feature vector."""
    hashed = hashed_trip_features(_pickups(spark, data_dir))
    return features.sparse_parts(hashed, "features").select(*PICKUP_COLUMNS, "indices", "values")


def fit_trip_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """(cluster, lat, lon): k-means centers of the pickup coordinates, by lat then lon."""
    _, centers = cluster.fit_coordinate_model(cluster.usable_points(_pickups(spark, data_dir)), k)
    return cluster.centers_table(spark, centers)


def trip_cluster_centers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """(cluster, lat, lon, n): fitted centers with the number of pickups nearest each."""
    points = cluster.usable_points(_pickups(spark, data_dir))
    _, centers = cluster.fit_coordinate_model(points, k)
    sizes = cluster.cluster_sizes(cluster.assign_clusters(points, centers))
    return (cluster.centers_table(spark, centers).join(sizes, "cluster", "left")
            .select("cluster", "lat", "lon", F.coalesce("n", F.lit(0)).alias("n")))


def fit_mixed_trip_clusters(spark: SparkSession, data_dir: str, k: int = 5,
                            category_weight: float = 1.0) -> DataFrame:
    """k-means on coordinates plus one 0/1 indicator per base value.

    Indicators are unscaled by default; ``category_weight`` scales them, since a unit
    indicator outweighs coordinate differences of a few hundredths of a degree.
    """
    points = cluster.usable_points(_pickups(spark, data_dir)).where(F.col("base").isNotNull())
    dummies = features.dummy_columns(points, "base", "base_")
    indicator_cols = [c for c in dummies.columns if c.startswith("base_")]
    if category_weight != 1.0:
        dummies = dummies.withColumns({c: F.col(c) * float(category_weight) for c in indicator_cols})
    assembler = VectorAssembler(inputCols=["lat", "lon"] + indicator_cols, outputCol="features")
    model = Pipeline(stages=[assembler, cluster.kmeans(k)]).fit(dummies)
    scored = model.transform(dummies)
    per_base = scored.groupBy("prediction", "base").agg(F.count(F.lit(1)).alias("nb"))
    top = (per_base.withColumn("_r", F.row_number().over(
        Window.partitionBy("prediction").orderBy(F.col("nb").desc(), F.col("base").asc())))
        .where("_r = 1").select("prediction", F.col("base").alias("top_base")))
    described = (scored.groupBy("prediction")
                 .agg(F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"),
                      F.avg("lon").alias("lon"))
                 .join(top, "prediction"))
    numbered = described.withColumn("cluster", (F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("lat").asc())) - 1).cast("int"))
    return numbered.select("cluster", "n", "lat", "lon", "top_base")


def assign_trip_clusters(spark: SparkSession, data_dir: str, centers=None) -> DataFrame:
    """Pickups labelled with their nearest given center (default the four areas)."""
    return cluster.assign_clusters(_pickups(spark, data_dir), centers or DEFAULT_CENTERS)


def trip_cluster_sizes(spark: SparkSession, data_dir: str, centers=None) -> DataFrame:
    """(cluster, n): pickups per nearest given center."""
    return cluster.cluster_sizes(assign_trip_clusters(spark, data_dir, centers))


def trip_cluster_cost(spark: SparkSession, data_dir: str, centers=None) -> DataFrame:
    """(cost): sum of squared distances to the nearest given center."""
    return cluster.cluster_cost(_pickups(spark, data_dir), centers or DEFAULT_CENTERS)


def trip_cluster_silhouette(spark: SparkSession, data_dir: str, centers=None) -> DataFrame:
    """(silhouette): mean squared-Euclidean silhouette under the given centers."""
    centers = centers or DEFAULT_CENTERS
    return cluster.silhouette(assign_trip_clusters(spark, data_dir, centers),
                              origin=cluster.mean_point(centers))


def cluster_map_points(spark: SparkSession, data_dir: str, centers=None) -> DataFrame:
    """(kind, cluster, lat, lon): labelled points, centroids and the map center."""
    return cluster.map_points(_pickups(spark, data_dir), centers or DEFAULT_CENTERS)


def sweep_trip_k(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 9) -> DataFrame:
    """(k, cost, silhouette) of a coordinate k-means fit for each k in the range."""
    points = cluster.usable_points(_pickups(spark, data_dir))
    rows = cluster.sweep_k(points, list(range(k_min, k_max + 1)))
    return spark.createDataFrame([(k, cost, sil) for k, cost, sil, _ in rows],
                                 "k int, cost double, silhouette double")


def fit_best_trip_k(spark: SparkSession, data_dir: str, k_max: int = 9) -> DataFrame:
    """(k, cost, chosen): costs for k = 1..k_max and the knee of the curve."""
    points = cluster.usable_points(_pickups(spark, data_dir))
    costs = {1: cluster.single_cluster_cost(points)}
    costs.update({k: cost for k, cost, _, _ in cluster.sweep_k(points, list(range(2, k_max + 1)))})
    chosen = cluster.knee(costs)
    return spark.createDataFrame([(k, costs[k], k == chosen) for k in sorted(costs)],
                                 "k int, cost double, chosen boolean")


def save_coordinate_model(spark: SparkSession, data_dir: str, path: str, k: int = 3) -> PipelineModel:
    """Fit the coordinate model and save it (with its assembler) to ``path``."""
    model, _ = cluster.fit_coordinate_model(cluster.usable_points(_pickups(spark, data_dir)), k)
    model.write().save(path)
    return model


def score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           k: int = 3) -> DataFrame:
    """Fit and save the coordinate model, then reload it in a separate session and score
    every pickup that has both coordinates."""
    path = model_path or new_run_dir(spark, "trip-model")
    save_coordinate_model(spark, data_dir, path, k)
    scorer = spark.newSession()
    loaded = PipelineModel.load(path)
    scored = loaded.transform(read_table(scorer, data_dir, "ride_pickups"))
    return scored.select(*PICKUP_COLUMNS, "cluster")


def trip_cluster_training(spark: SparkSession, csv_path: str, model_path: str | None = None,
                          k_min: int = 2, k_max: int = 15, chosen_k: int = 5,
                          parallelism: int = 4) -> DataFrame:
    """Offline model job: read the pickup CSV (inferred types), hash coordinates and base,
    sweep k, and save the chosen-k model with its hashing stage as one pipeline."""
    return train_hashed_models(read_csv_inferred(spark, csv_path), model_path, k_min, k_max, chosen_k, parallelism)


def train_hashed_models(pickups: DataFrame, model_path: str | None = None, k_min: int = 2, k_max: int = 15,
                        chosen_k: int = 5, parallelism: int = 4) -> DataFrame:
    """Fit k-means on hashed coordinates and bases for each k, save the model of ``chosen_k`` and
    return (k, cost, silhouette).

    The hashed vectors have 2^18 slots but only a few are ever set (one per coordinate
    column and one per base value). A ``VectorSlicer`` keeps just the used slots, read
    from the data, before k-means: squared distances are the same as in the full space,
    while centers and per-iteration sums shrink from 2^18 entries to a handful. The slicer
    is a stage of the saved pipeline, which still scores raw pickups.
    """
    spark = pickups.sparkSession
    points = cluster.usable_points(pickups).where(F.col("base").isNotNull())
    hasher = features.hasher(["lat", "lon"], ["base"], HASH_SIZE)
    hashed = hasher.transform(points)
    used = sorted(r.i for r in features.sparse_parts(hashed, "features")
                  .select(F.explode("indices").alias("i")).distinct().collect())
    slicer = VectorSlicer(inputCol="features", outputCol="slots", indices=used)
    compact = slicer.transform(hashed).select("slots").persist(StorageLevel.MEMORY_AND_DISK)
    compact.count()

    def one(k: int):
        km = cluster.kmeans(k, features="slots").fit(compact)
        preds = km.transform(compact)
        centers = [list(c) for c in km.clusterCenters()]
        cost = preds.select(F.sum(_squared_to_center(centers)).alias("c")).first().c
        return k, km, float(cost), cluster.vector_silhouette(preds, "slots")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = list(pool.map(one, range(k_min, k_max + 1)))
    finally:
        compact.unpersist()
    for k, km, _, _ in fits:
        if k == chosen_k:
            km.setPredictionCol("cluster")  # what the stream scorer reads
            PipelineModel(stages=[hasher, slicer, km]).write().save(
                model_path or new_run_dir(spark, "trip-hashed-model"))
    return spark.createDataFrame([(k, cost, sil) for k, _, cost, sil in fits],
                                 "k int, cost double, silhouette double")


def _squared_to_center(centers: list[list[float]]):
    """Squared distance from the ``slots`` vector to its assigned center."""
    arr = vector_to_array("slots")
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    center = F.element_at(table, F.col("prediction") + 1)
    return F.aggregate(F.zip_with(arr, center, lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, v: acc + v)


# ---- expected results as DuckDB SQL --------------------------------------------------

_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)$"


def _stamp(pattern: str, y: int, mo: int, d: int, h: int, mi: int, s: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract(date_time, '{pattern}', {i})"
    return (f"TRY_CAST(printf('%s-%s-%s %s:%s:%s', {g(y)}, lpad({g(mo)}, 2, '0'), "
            f"lpad({g(d)}, 2, '0'), lpad({g(h)}, 2, '0'), {g(mi)}, {g(s)}) AS TIMESTAMP)")


_TS = (f"CASE WHEN regexp_matches(date_time, '{_MDY}') THEN {_stamp(_MDY, 3, 1, 2, 4, 5, 6)} "
       f"WHEN regexp_matches(date_time, '{_ISO}') THEN {_stamp(_ISO, 1, 2, 3, 4, 5, 6)} END")

PARSE_TRIP_TIMES_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM ride_pickups)
SELECT date_time, lat, lon, base, ts, CAST(floor(epoch(ts)) AS BIGINT) AS epoch_s FROM t"""

TRIP_CALENDAR_PARTS_SQL = f"""
SELECT date_time, strftime(ts, '%Y-%m-%d') AS date, CAST(day(ts) AS VARCHAR) AS day,
       strftime(ts, '%H:%M:%S') AS time
FROM ({PARSE_TRIP_TIMES_SQL})"""

ASSIGN_TRIP_SEQUENCE_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY ts NULLS LAST, date_time NULLS LAST, base NULLS LAST,
                                   lat NULLS LAST, lon NULLS LAST) AS uuid,
       date_time, lat, lon, base
FROM ({PARSE_TRIP_TIMES_SQL})"""

_LOC = ("CAST(CAST(lat AS DECIMAL(20,4)) AS VARCHAR) || ',' || "
        "CAST(CAST(lon AS DECIMAL(20,4)) AS VARCHAR)")

TRIP_DOCUMENTS_SQL = f"""
WITH s AS (SELECT ROW_NUMBER() OVER (ORDER BY ts NULLS LAST, date_time NULLS LAST,
                  base NULLS LAST, lat NULLS LAST, lon NULLS LAST) AS uuid, *
           FROM ({PARSE_TRIP_TIMES_SQL}))
SELECT uuid, lat, lon, date_time, strftime(ts, '%Y-%m-%d') AS date,
       CAST(day(ts) AS VARCHAR) AS day, strftime(ts, '%H:%M:%S') AS time,
       ts AS timestamp, epoch_s, {_LOC} AS location
FROM s"""


def _nearest_sql(centers, lat: str = "lat", lon: str = "lon") -> str:
    d = [f"(({lat} - ({c[0]!r})) * ({lat} - ({c[0]!r})) + ({lon} - ({c[1]!r})) * ({lon} - ({c[1]!r})))"
         for c in centers]
    cases = []
    for i in range(len(centers) - 1):
        cond = " AND ".join(f"{d[i]} <= {d[j]}" for j in range(i + 1, len(centers)))
        cases.append(f"WHEN {cond} THEN {i}")
    return (f"CAST(CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN NULL "
            + " ".join(cases) + f" ELSE {len(centers) - 1} END AS INTEGER)")


def _least_sql(centers) -> str:
    return "least(" + ", ".join(
        f"(lat - ({c[0]!r})) * (lat - ({c[0]!r})) + (lon - ({c[1]!r})) * (lon - ({c[1]!r}))"
        for c in centers) + ")"


ASSIGN_TRIP_CLUSTERS_SQL = f"""
SELECT date_time, lat, lon, base, {_nearest_sql(DEFAULT_CENTERS)} AS cluster FROM ride_pickups"""

TRIP_CLUSTER_SIZES_SQL = f"""
SELECT cluster, COUNT(*) AS n FROM ({ASSIGN_TRIP_CLUSTERS_SQL})
WHERE cluster IS NOT NULL GROUP BY cluster"""

TRIP_CLUSTER_COST_SQL = f"""
SELECT SUM({_least_sql(DEFAULT_CENTERS)}) AS cost FROM ride_pickups
WHERE lat IS NOT NULL AND lon IS NOT NULL"""

TRIP_CLUSTER_SILHOUETTE_SQL = f"""
WITH p AS (SELECT ROW_NUMBER() OVER () AS id, lat, lon, cluster
           FROM ({ASSIGN_TRIP_CLUSTERS_SQL}) WHERE cluster IS NOT NULL),
sizes AS (SELECT cluster, COUNT(*) AS n FROM p GROUP BY cluster),
d AS (SELECT a.id, a.cluster AS ca, b.cluster AS cb,
             SUM((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS s
      FROM p a JOIN p b ON a.id <> b.id GROUP BY ALL),
m AS (SELECT d.id, d.ca, d.cb,
             d.s / CASE WHEN d.ca = d.cb THEN sz.n - 1 ELSE sz.n END AS mean_d
      FROM d JOIN sizes sz ON sz.cluster = d.cb),
pt AS (SELECT p.id,
              MAX(CASE WHEN m.ca = m.cb THEN m.mean_d END) AS a,
              MIN(CASE WHEN m.ca <> m.cb THEN m.mean_d END) AS b
       FROM p LEFT JOIN m ON m.id = p.id GROUP BY p.id)
SELECT CASE WHEN (SELECT COUNT(*) FROM sizes) < 2 THEN NULL ELSE
       AVG(CASE WHEN a IS NULL THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1
                ELSE 0.0 END) END AS silhouette
FROM pt"""

CLUSTER_MAP_POINTS_SQL = f"""
SELECT 'point' AS kind, {_nearest_sql(DEFAULT_CENTERS)} AS cluster, lat, lon FROM ride_pickups
WHERE lat IS NOT NULL AND lon IS NOT NULL
UNION ALL SELECT * FROM (VALUES {", ".join(f"('centroid', {i}, {c[0]!r}, {c[1]!r})" for i, c in enumerate(DEFAULT_CENTERS))})
UNION ALL SELECT 'center', NULL, {sum(c[0] for c in DEFAULT_CENTERS) / len(DEFAULT_CENTERS)!r},
                 {sum(c[1] for c in DEFAULT_CENTERS) / len(DEFAULT_CENTERS)!r}"""
