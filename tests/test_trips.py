import math
import os
import struct

import pytest
from pyspark.sql import functions as F

from tessera.operators import cluster, demand, ordering, trips as trip_ops
from tessera.plans import trips
from tests.oracle import duck


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def _slot(term: str) -> int:
    return _murmur3_32(term.encode("utf-8")) % (1 << 18)


def test_event_time_formats(spark):
    df = spark.createDataFrame([(s,) for s in [
        "1/5/2024 0:03:00", "01/05/2024 00:03:00", "soon", "", "4/31/2026 7:15:00",
        "4/3/2026 25:00:00", " 4/3/2026 7:15:00", "2026-04-03T07:15:00.123456",
        "2026-04-03T07:15:00", "2026-04-03 07:15:00"]], "date_time string")
    rows = trip_ops.with_event_time(df).collect()
    assert rows[0].ts == rows[1].ts and rows[0].ts is not None
    assert [r.ts for r in rows[2:7]] == [None] * 5
    assert rows[7].epoch_s == rows[8].epoch_s == 1775200500
    assert rows[9].ts is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([("4/5/2026 7:03:09",), ("2026-04-05T23:59:59.999",), ("x",)],
                               "date_time string")
    timed = trip_ops.with_event_time(df)
    parts = trip_ops.calendar_parts("epoch_s")
    got = timed.select(*[parts[k].alias(k) for k in ("date", "day", "time")]).collect()
    assert tuple(got[0]) == ("2026-04-05", "5", "07:03:09")
    assert tuple(got[1]) == ("2026-04-05", "5", "23:59:59")
    assert tuple(got[2]) == (None, None, None)


def test_sequence_is_gapless_and_ordered(spark, small_dir):
    seq = trips.assign_trip_sequence(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/ride_pickups.parquet").count()
    ids = [r.uuid for r in seq.select("uuid").collect()]
    assert sorted(ids) == list(range(1, n + 1))
    timed = trip_ops.with_event_time(seq).orderBy("uuid").select("ts").collect()
    stamps = [r.ts for r in timed]
    seen_null = False
    for a, b in zip(stamps, stamps[1:]):
        if a is None:
            seen_null = True
        assert not (seen_null and b is not None)
        if a is not None and b is not None:
            assert a <= b


def test_numbering_splits_a_hot_run(spark):
    df = spark.createDataFrame([("x",)] * 500 + [("y",)] * 5, "v string")
    ranked = ordering.number_rows(df, [F.col("v")], "rank", partitions=4)
    got = ranked.orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 506))
    assert [r.v for r in got[-5:]] == ["y"] * 5


def test_shuffle_independent_of_partitioning(spark, small_dir):
    a = trips.shuffle_trips(spark, small_dir, seed=3)
    pickups = spark.read.parquet(f"{small_dir}/ride_pickups.parquet").repartition(5)
    b = ordering.seeded_permutation(pickups, 3)
    key = ["date_time", "lat", "lon", "base"]
    assert sorted(map(tuple, a.select("rank", *key).collect())) == \
        sorted(map(tuple, b.select("rank", *key).collect()))


def test_exact_sample(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/ride_pickups.parquet").count()
    s1 = trips.sample_trips_exact(spark, small_dir, 0.2, 11)
    assert s1.count() == math.floor(0.2 * n)
    s2 = ordering.exact_sample(spark.read.parquet(f"{small_dir}/ride_pickups.parquet").repartition(3), 0.2, 11)
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(map(tuple, s2.collect()), key=str)


def test_fraction_sample(spark, data_root):
    d = f"{data_root}/sf0.1"
    n = spark.read.parquet(f"{d}/ride_pickups.parquet").count()
    k = trips.sample_trips_fraction(spark, d, 0.2, 5).count()
    assert abs(k - 0.2 * n) <= 0.01 * n


def test_hashed_slots_match_murmur3(spark):
    df = spark.createDataFrame([(44.5, 26.1, "K2101"), (None, 2.0, None)], "lat double, lon double, base string")
    from tessera.operators import features
    out = features.sparse_parts(trips.hashed_trip_features(df), "features").collect()
    expected = sorted([(_slot("lat"), 44.5), (_slot("lon"), 26.1), (_slot("base=K2101"), 1.0)])
    assert list(zip(out[0].indices, out[0]["values"])) == expected
    assert list(zip(out[1].indices, out[1]["values"])) == [(_slot("lon"), 2.0)]


def test_dummies(spark, small_dir):
    d = trips.trip_base_dummies(spark, small_dir)
    cols = [c for c in d.columns if c.startswith("base_")]
    assert cols == sorted(cols) and len(cols) == 6
    total = sum((F.col(c) for c in cols), F.lit(0))
    assert d.where(F.col("base").isNotNull() & (total != 1)).count() == 0


def _brute_silhouette(points, labels):
    def d(p, q):
        return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2
    clusters = sorted(set(labels))
    total = 0.0
    for i, p in enumerate(points):
        own = [q for j, q in enumerate(points) if labels[j] == labels[i] and j != i]
        if not own:
            continue
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for j, q in enumerate(points) if labels[j] == c) /
                sum(1 for x in labels if x == c) for c in clusters if c != labels[i])
        total += 0 if a == b else (1 - a / b if a < b else b / a - 1)
    return total / len(points)


def test_silhouette_and_cost_match_brute_force(spark, small_dir):
    pts = (spark.read.parquet(f"{small_dir}/ride_pickups.parquet")
           .where("lat is not null and lon is not null").orderBy("date_time", "lat", "lon").limit(150))
    assigned = cluster.assign_clusters(pts, trips.DEFAULT_CENTERS)
    rows = assigned.collect()
    points = [(r.lat, r.lon) for r in rows]
    labels = [r.cluster for r in rows]
    got = cluster.silhouette(assigned).first().silhouette
    assert abs(got - _brute_silhouette(points, labels)) < 1e-9
    cost = cluster.cluster_cost(pts, trips.DEFAULT_CENTERS).first().cost
    brute = sum(min((p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for c in trips.DEFAULT_CENTERS) for p in points)
    assert abs(cost - brute) < 1e-9


def test_assignment_ties_go_low(spark):
    df = spark.createDataFrame([(0.5, 0.0), (None, 1.0)], "lat double, lon double")
    got = [r.cluster for r in cluster.assign_clusters(df, [(0.0, 0.0), (1.0, 0.0)]).collect()]
    assert got == [0, None]


def test_fit_laws(spark, small_dir):
    centers = [(r.lat, r.lon) for r in trips.fit_trip_clusters(spark, small_dir).orderBy("cluster").collect()]
    assert len(centers) == 3 and centers == sorted(centers)
    pts = cluster.usable_points(spark.read.parquet(f"{small_dir}/ride_pickups.parquet"))
    means = (cluster.assign_clusters(pts, centers).groupBy("cluster")
             .agg(F.avg("lat").alias("a"), F.avg("lon").alias("o"), F.count("*").alias("n")).collect())
    assert len(means) == 3
    for m in means:
        c = centers[m.cluster]
        assert abs(m.a - c[0]) < 1e-3 and abs(m.o - c[1]) < 1e-3


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sweep_fits_are_fixed_points(spark, scale):
    pts = cluster.usable_points(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{scale}/ride_pickups.parquet"))
    for k, _, _, centers in cluster.sweep_k(pts, list(range(2, 10))):
        means = cluster.assign_clusters(pts, centers).groupBy("cluster").agg(F.avg("lat").alias("a"), F.avg("lon").alias("o"))
        drift = [max(abs(m.a - centers[m.cluster][0]), abs(m.o - centers[m.cluster][1])) for m in means.collect()]
        assert len(drift) == k and max(drift) < 1e-3, k


def test_mixed_clusters_cover_used_rows(spark, small_dir):
    out = trips.fit_mixed_trip_clusters(spark, small_dir).collect()
    used = cluster.usable_points(spark.read.parquet(f"{small_dir}/ride_pickups.parquet")) \
        .where("base is not null").count()
    assert len(out) == 5 and sum(r.n for r in out) == used
    assert [r.n for r in out] == sorted((r.n for r in out), reverse=True)


def test_knee_rule():
    assert cluster.knee({1: 100.0, 2: 40.0, 3: 20.0, 4: 18.0, 5: 17.0}) == 2
    assert cluster.knee({1: 10.0, 2: 10.0}) == 1


def test_saved_model_scores_like_fitted(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel
    pts = spark.read.parquet(f"{small_dir}/ride_pickups.parquet")
    model, centers = cluster.fit_coordinate_model(cluster.usable_points(pts), 3)
    model.write().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = model.transform(pts).select("date_time", "lat", "lon", "cluster").collect()
    b = again.transform(pts).select("date_time", "lat", "lon", "cluster").collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    expected = cluster.assign_clusters(pts.where("lat is not null and lon is not null"), centers)
    assert sorted(map(tuple, expected.select("date_time", "lat", "lon", "cluster").collect()), key=str) \
        == sorted(map(tuple, a), key=str)


def test_map_points(spark, small_dir):
    rows = trips.cluster_map_points(spark, small_dir).where("kind != 'point'").collect()
    center = [r for r in rows if r.kind == "center"][0]
    assert center.cluster is None
    assert abs(center.lat - sum(c[0] for c in trips.DEFAULT_CENTERS) / 4) < 1e-12


def test_sweep_and_knee_laws(spark, small_dir):
    sweep = trips.sweep_trip_k(spark, small_dir, 2, 5).orderBy("k").collect()
    assert [r.k for r in sweep] == [2, 3, 4, 5]
    assert all(r.cost > 0 and math.isfinite(r.cost) and -1 <= r.silhouette <= 1 for r in sweep)
    best = trips.fit_best_trip_k(spark, small_dir, 5).orderBy("k").collect()
    costs = {r.k: r.cost for r in best}
    assert sum(r.chosen for r in best) == 1
    assert [r.k for r in best if r.chosen][0] == cluster.knee(costs)
    pts = cluster.usable_points(spark.read.parquet(f"{small_dir}/ride_pickups.parquet"))
    total = pts.agg(F.count("*").alias("n"), F.var_pop("lat").alias("a"), F.var_pop("lon").alias("b")).first()
    assert abs(costs[1] - total.n * (total.a + total.b)) < 1e-6


def test_centers_table_counts(spark, small_dir):
    rows = trips.trip_cluster_centers(spark, small_dir, 4).collect()
    used = cluster.usable_points(spark.read.parquet(f"{small_dir}/ride_pickups.parquet")).count()
    assert len(rows) == 4 and sum(r.n for r in rows) == used


def test_hashed_training_sweep(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel
    csv = str(tmp_path / "pickups")
    spark.read.parquet(f"{small_dir}/ride_pickups.parquet").write.option("header", "true").csv(csv)
    model_dir = str(tmp_path / "model")
    rows = trips.trip_cluster_training(spark, csv, model_dir, 2, 6, 5).orderBy("k").collect()
    assert [r.k for r in rows] == [2, 3, 4, 5, 6]
    assert all(r.cost > 0 and -1 <= r.silhouette <= 1 for r in rows)
    scored = PipelineModel.load(model_dir).transform(
        cluster.usable_points(spark.read.option("header", "true").option("inferSchema", "true").csv(csv))
        .where("base is not null"))
    assert scored.select("cluster").distinct().count() == 5


def test_exact_sample_edges(spark):
    df = spark.createDataFrame([("x",)] * 40 + [(str(i),) for i in range(60)], "v string")
    assert ordering.exact_sample(df, 0.0, 1).count() == 0
    assert ordering.exact_sample(df, 1.0, 1).count() == 100
    got = ordering.exact_sample(df, 0.35, 2).collect()
    assert len(got) == 35 and sum(1 for r in got if r.v == "x") <= 40
    again = ordering.exact_sample(df.repartition(7), 0.35, 2).collect()
    assert sorted(r.v for r in got) == sorted(r.v for r in again)


def test_demand_forecast(spark, data_root, small_dir):
    for folder in (small_dir, f"{data_root}/sf0.1"):
        got = trips.forecast_trip_demand(spark, folder).toPandas()
        con = duck(folder)
        past = con.sql(f"""WITH p AS (SELECT base, ts, CAST(ts AS DATE) AS day FROM ({trips.PARSE_TRIP_TIMES_SQL}) WHERE ts IS NOT NULL),
            l AS (SELECT min(day) AS first, max(day) - 6 AS split FROM p)
            SELECT base, hour(ts) AS h, count(*) / (any_value(split) - any_value(first)) AS plain FROM p, l WHERE day < split GROUP BY ALL""").df()
        real = con.sql(f"""SELECT base, date_trunc('hour', ts) AS hour, count(*) AS n FROM ({trips.PARSE_TRIP_TIMES_SQL})
            WHERE ts IS NOT NULL GROUP BY ALL""").df()
        assert len(got) == 168 * got.base.nunique() == 168 * past.base.nunique() and not got.duplicated(["base", "hour"]).any()
        both = got.assign(h=got.hour.dt.hour).merge(past, "left", ["base", "h"]).merge(real, "left", ["base", "hour"]).fillna(0)
        assert (both.trips == both.n).all() and (both.forecast >= 0).all()
        error, plain = ((both[c] - both.trips).pow(2).sum() for c in ("forecast", "plain"))
        print("squared errors", error, plain)
        assert error <= 1.1 * plain


def test_demand_learns_weekdays(spark):
    # Invented pickups: twice as many on every seventh day, none at night.
    rows = [("b", (day * 24 + hour) * 3600) for day in range(100, 135) for hour in (8, 9) for _ in range(20 if day % 7 == 0 else 10)]
    timed = spark.createDataFrame(rows + [(None, 5), ("b", None)], "base string, epoch_s long")
    got = demand.forecast_demand(demand.hourly_trips(timed)).collect()
    assert len(got) == 168 and max(abs(r.trips - r.forecast) for r in got) < 1e-6
    assert demand.forecast_demand(demand.hourly_trips(timed.limit(0))).count() == 0
    assert demand.forecast_demand(demand.hourly_trips(timed.limit(20))).count() == 0
