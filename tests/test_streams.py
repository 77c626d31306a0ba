from datetime import datetime
from pyspark.ml import PipelineModel
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.sources import documents
from tessera.sources.tables import SCHEMAS
from tessera.plans import trips as trips_plan
from tessera.operators import cluster, trips as trip_ops
from tessera.plans import streams
from tessera.plans.trips import DEFAULT_CENTERS
from tessera.sources.messages import MessageSink, MessageSource
from tessera.streaming import trips as stream_jobs
from tests.oracle import assert_same, duck


def _messages(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/ride_messages.parquet")


def test_decode_edge_cases(spark):
    # Messages made up for the test: reordered keys, a comma in Base, numbers, broken JSON.
    values = ['{"Base": "B1", "uuid": 1, "Lat": "40.7100", "Lon": "-73.9000", "Date/Time": "1/5/2024 0:03:00"}',
              '{"Date/Time": "1/5/2024 0:03:00", "Lat": 40.71, "Lon": -73.9, "Base": "B,2", "uuid": 2}',
              '{"Date/Time": "1/5/2024 0:0', None]
    df = spark.createDataFrame([(0, i, v.encode() if v else None) for i, v in enumerate(values)],
                               "partition int, offset long, value binary") \
        .withColumn("timestamp", F.current_timestamp())
    rows = trip_ops.decode_messages(df).orderBy("offset").collect()
    assert (rows[0].uuid, rows[0].Lat, rows[0].Base) == (1, 40.71, "B1")
    assert (rows[1].uuid, rows[1].Lon, rows[1].Base) == (2, -73.9, "B,2")
    assert rows[2].uuid is None and rows[2].Lat is None and rows[3].Lat is None


def test_only_complete_json_objects_decode(spark):
    # Messages made up for the test: text around and between objects, quotes that JSON doesn't have.
    good = '{"uuid": 7, "Lat": "1.5", "Lon": "2", "Base": "]} {"}'
    values = [good, f" {good}\n", f"{good} tail", f"{good}{good}", f"{good},{good}", f"[{good}]", "{'uuid': 7}", "7", "null", ""]
    df = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    rows = trip_ops.decode_messages(df.withColumn("timestamp", F.current_timestamp())).orderBy("offset").collect()
    assert [r.uuid for r in rows] == [7, 7] + [None] * 8 and rows[1].Base == "]} {"


def test_documents_are_replaced_by_id(spark, small_dir, tmp_path):
    fields, path = "id bigint, v string", str(tmp_path / "store")
    documents.fill_documents(spark.createDataFrame([(i, "old") for i in range(100)], fields), path, fields, "id")
    for _ in range(2):
        new = spark.createDataFrame([("new", 5, 1), (None, 7, 1), ("added", 200, 1), ("lost", None, 1)], "v string, id int, more int")
        documents.replace_documents(new, path, fields, "id")
        got = {r.id: r.v for r in documents.read_documents(spark, path, fields).collect()}
        assert got == {i: "old" for i in range(100)} | {5: "new", 7: None, 200: "added"}
    documents.fill_documents(spark.createDataFrame([(1, "only")], fields), path, fields, "id")
    assert [tuple(r) for r in documents.read_documents(spark, path, fields).collect()] == [(1, "only")]
    other = str(tmp_path / "other")
    spark.range(3).write.parquet(other)
    with pytest.raises(ValueError):
        documents.fill_documents(spark.createDataFrame([(1, "only")], fields), other, fields, "id")


def test_refresh_twice_into_one_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "store")
    streams.refresh_trip_documents(spark, small_dir, out)
    assert_same(streams.refresh_trip_documents(spark, small_dir, out), duck(small_dir), streams.REFRESH_TRIP_DOCUMENTS_SQL)
    assert_same(streams.backfill_trip_documents(spark, small_dir, out), duck(small_dir), streams.BACKFILL_TRIP_DOCUMENTS_SQL)


def test_publish_round_trip(spark, small_dir):
    out = streams.publish_trip_messages(spark, small_dir).collect()
    assert sorted(r.uuid for r in out) == list(range(1, len(out) + 1))
    first = json.loads(out[0].value)
    assert list(first) == ["Date/Time", "Lat", "Lon", "Base", "uuid"]
    assert first["Lat"] is None or len(first["Lat"].split(".")[1]) == 4


def _split_messages(spark, small_dir, parts):
    root = tempfile.mkdtemp(prefix="msgs-")
    msgs = _messages(spark, small_dir).orderBy("partition", "offset")
    n = msgs.count()
    chunks = []
    rows = msgs.collect()
    size = (n + parts - 1) // parts
    for i in range(parts):
        chunks.append(spark.createDataFrame(rows[i * size:(i + 1) * size], msgs.schema))
    return root, chunks, n


def test_stream_restart_has_no_loss_or_repeat(spark, small_dir):
    root, chunks, n = _split_messages(spark, small_dir, 4)
    src_dir, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    for i, c in enumerate(chunks[:2]):
        c.coalesce(1).write.parquet(f"{src_dir}/batch={i}")
    source = MessageSource.folder(src_dir, files_per_batch=1)
    stream_jobs.read_message_stream(spark, source, out, ckpt)
    for i, c in enumerate(chunks[2:], start=2):
        c.coalesce(1).write.parquet(f"{src_dir}/batch={i}")
    got = stream_jobs.read_message_stream(spark, source, out, ckpt)
    keys = [(r.partition, r.offset) for r in got.select("partition", "offset").collect()]
    assert len(keys) == n and len(set(keys)) == n


def test_stream_scores_like_batch(spark, small_dir):
    scored = streams.score_trip_stream(spark, small_dir)
    decoded = trip_ops.decode_messages(_messages(spark, small_dir)) \
        .where("Lat is not null and Lon is not null")
    batch = cluster.assign_clusters(decoded.withColumns({"lat": F.col("Lat"), "lon": F.col("Lon")}),
                                    DEFAULT_CENTERS)
    a = sorted((r.partition, r.offset, r.cluster) for r in scored.collect())
    b = sorted((r.partition, r.offset, r.cluster) for r in batch.collect())
    assert a == b


def test_republish_restart(spark, small_dir):
    root, chunks, n = _split_messages(spark, small_dir, 2)
    src_dir = f"{root}/src"
    chunks[0].coalesce(1).write.parquet(f"{src_dir}/batch=0")
    model = streams.default_model(spark)
    sink = MessageSink.folder(f"{root}/sink")
    source = MessageSource.folder(src_dir)
    stream_jobs.republish_scored_trips(spark, source, model, sink, f"{root}/ckpt")
    chunks[1].coalesce(1).write.parquet(f"{src_dir}/batch=1")
    out = stream_jobs.republish_scored_trips(spark, source, model, sink, f"{root}/ckpt").collect()
    keys = [(r.source_partition, r.source_offset) for r in out]
    assert len(keys) == len(set(keys))
    decodable = trip_ops.decode_messages(_messages(spark, small_dir)) \
        .where("Lat is not null and Lon is not null").count()
    assert len(keys) == decodable
    body = json.loads(out[0].value)
    assert isinstance(body["Lat"], float) and "prediction" in body


def test_backfill_documents(spark, small_dir):
    root = tempfile.mkdtemp(prefix="backfill-")
    docs = streams.backfill_trip_documents(spark, small_dir, f"{root}/store")
    n = spark.read.parquet(f"{small_dir}/ride_pickups.parquet").count()
    assert docs.count() == n and docs.select("uuid").distinct().count() == n
    bad = docs.where("(lat is null or lon is null) != (prediction is null)").count()
    assert bad == 0


def test_extract_fields(spark):
    from tessera.functions.text import extract_fields
    # A made-up loosely formatted record, split by position as a hand parser would.
    df = spark.createDataFrame([('{"Date/Time": "4/1/2026 0:10:00", "Lat": "44.4", "Base": "K1"}',), ("x",)],
                               "v string")
    fields = extract_fields("v", {"when": ": ", "lat": ":", "base": ":", "extra": ":"})
    rows = df.select(*[c.alias(k) for k, c in fields.items()]).collect()
    assert tuple(rows[0]) == ("4/1/2026 0:10:00", "44.4", "K1", None)
    assert tuple(rows[1]) == (None, None, None, None)


def test_stream_to_views_and_monitor(spark, small_dir):
    root = tempfile.mkdtemp(prefix="views-")
    raw, decoded = stream_jobs.stream_to_views(spark, streams.message_source(small_dir), "raw_msgs",
                                               "decoded_msgs", root)
    n = _messages(spark, small_dir).count()
    assert spark.sql("SELECT COUNT(*) FROM raw_msgs").first()[0] == n
    assert spark.sql("SELECT COUNT(*) FROM decoded_msgs WHERE Lat IS NOT NULL").first()[0] > 0
    query = stream_jobs.monitor_stream(
        stream_jobs.scored_trips(streams.message_source(small_dir).read_stream(spark),
                                 cluster.centroid_model(DEFAULT_CENTERS)))
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


def test_backfill_of_empty_pickups(spark, tmp_path):
    from tessera.sources.tables import SCHEMAS
    d = tmp_path / "data"
    spark.createDataFrame([], SCHEMAS["ride_pickups"]).write.parquet(str(d / "ride_pickups.parquet"))
    docs = streams.backfill_trip_documents(spark, str(d), str(tmp_path / "store"))
    assert docs.count() == 0 and "prediction" in docs.columns


def test_newest_document_survives_late_delivery(spark, tmp_path):
    """An older message of a uuid that arrives in a later batch doesn't replace the newer one."""
    messages = [(0, 1, "1.0"), (0, 5, "5.0"), (0, 1, "1.0")]
    source = MessageSource.folder(str(tmp_path / "in"))
    model = streams.default_model(spark)
    for i, (partition, offset, lat) in enumerate(messages):
        # A made-up trip message.
        text = f'{{"uuid": 7, "Date/Time": "4/3/2026 7:15:00", "Lat": "{lat}", "Lon": "2.0", "Base": "K1"}}'
        row = (None, bytearray(text.encode()), "t", partition, offset, datetime(2026, 4, 3), 0)
        spark.createDataFrame([row], SCHEMAS["ride_messages"]).coalesce(1).write.parquet(str(tmp_path / "in" / f"b={i}"))
        docs = stream_jobs.index_trip_stream(spark, source, model, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert [(r.uuid, r.lat) for r in docs.collect()] == [(7, 5.0)]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1  # replaced documents are gone from the files


def test_stream_scores_with_trained_model(spark, small_dir, tmp_path):
    """A model saved by the training job labels the stream as it labels the same rows in a batch."""
    pickups = spark.read.parquet(f"{small_dir}/ride_pickups.parquet").limit(500)
    pickups.coalesce(1).write.csv(str(tmp_path / "csv"), header=True)
    trips_plan.trip_cluster_training(spark, str(tmp_path / "csv"), str(tmp_path / "model"), 2, 3, 3)
    scored = streams.score_trip_stream(spark, small_dir, str(tmp_path / "model"))
    batch = stream_jobs.scored_trips(_messages(spark, small_dir), PipelineModel.load(str(tmp_path / "model")))
    key = ["partition", "offset", "cluster"]
    assert scored.count() > 0 and scored.select(key).exceptAll(batch.select(key)).count() == 0
    assert scored.where("cluster is null").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", [
    ("query_trip_stream_views", streams.QUERY_TRIP_STREAM_VIEWS_SQL),
    ("extract_trip_fields", streams.EXTRACT_TRIP_FIELDS_SQL),
    ("stream_hourly_demand", streams.STREAM_HOURLY_DEMAND_SQL),
])
def test_message_reports_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(streams, name)(spark, data_dir), duck(data_dir), sql)


def test_stream_is_scored_with_the_model_of_the_pickups(spark, small_dir, tmp_path):
    scored = streams.score_stream_with_trained_model(spark, small_dir, str(tmp_path / "model"))
    decoded = trip_ops.decode_messages(_messages(spark, small_dir)).where("Lat + Lon is not null and Base is not null")
    assert scored.count() == decoded.count() and scored.where("cluster is null").count() == 0
    mixed = scored.groupBy("Lat", "Lon", "Base").agg({"cluster": "min"}).count()
    assert mixed == scored.select("Lat", "Lon", "Base", "cluster").distinct().count()


def test_index_stream_restart_keeps_one_document_per_uuid(spark, small_dir):
    root, chunks, n = _split_messages(spark, small_dir, 2)
    src_dir = f"{root}/src"
    chunks[0].coalesce(1).write.parquet(f"{src_dir}/batch=0")
    model = streams.default_model(spark)
    source = MessageSource.folder(src_dir)
    stream_jobs.index_trip_stream(spark, source, model, f"{root}/out", f"{root}/ckpt")
    chunks[1].coalesce(1).write.parquet(f"{src_dir}/batch=1")
    # The first half again, as a replay arriving later.
    chunks[0].coalesce(1).write.parquet(f"{src_dir}/batch=2")
    docs = stream_jobs.index_trip_stream(spark, source, model, f"{root}/out", f"{root}/ckpt")
    decoded = trip_ops.decode_messages(_messages(spark, small_dir)) \
        .where("uuid is not null and Lat is not null and Lon is not null")
    assert docs.count() == docs.select("uuid").distinct().count() == \
        decoded.select("uuid").distinct().count()


def test_corrections_do_not_depend_on_batches(spark, small_dir):
    root, chunks, _ = _split_messages(spark, small_dir, 3)
    source = MessageSource.folder(f"{root}/src", files_per_batch=1)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{root}/src/batch={i}")
        got = stream_jobs.follow_corrections(spark, source, f"{root}/out", f"{root}/ckpt")
    assert_same(got, duck(small_dir), streams.FOLLOW_TRIP_CORRECTIONS_SQL)
    assert got.count() > 0


def test_corrections_of_one_trip(spark, tmp_path):
    # Messages made up for the test: a missing, a not-a-number and a changed coordinate, and replays of each.
    texts = ['{"uuid": 1, "Lat": "1", "Lon": "2", "Base": "a"}', '{"uuid": 1, "Lon": "2", "Base": "a"}',
             '{"uuid": 1, "Lat": "NaN", "Lon": "2", "Base": "a"}', '{"uuid": 1, "Lat": 1.0, "Lon": "2", "Base": "a"}',
             '{"uuid": 1, "Lat": "1", "Lon": "2", "Base": "a "}', '{"Lat": "1"}', '{"uuid": 1, "Lat": null, "Lon": 2, "Base": "a"}']
    rows = [(None, t.encode(), "t", 0, i, datetime(2026, 4, 1), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMAS["ride_messages"]).repartition(3).write.parquet(str(tmp_path / "in"))
    got = stream_jobs.follow_corrections(spark, MessageSource.folder(str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert [(r.offset, str(r.Lat), r.Base, str(r.old_Lat), r.old_Base) for r in got.orderBy("offset").collect()] == [
        (1, "None", "a", "1.0", "a"), (2, "nan", "a", "None", "a"), (4, "1.0", "a ", "nan", "a")]


def _in_parts(spark, data_dir, folder):
    """A copy of the trip tables whose messages are a folder of files."""
    _messages(spark, data_dir).repartition(3).write.parquet(f"{folder}/ride_messages.parquet")
    os.symlink(f"{data_dir}/ride_pickups.parquet", f"{folder}/ride_pickups.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [
    "query_trip_stream_views", "index_trip_stream", "follow_trip_corrections", "read_message_stream", "stream_hourly_demand", "score_trip_stream", "republish_scored_trips"])
def test_messages_stored_in_several_files(spark, small_dir, tmp_path, name):
    got = getattr(streams, name)(spark, _in_parts(spark, small_dir, tmp_path))
    assert_same(got, duck(small_dir), getattr(streams, f"{name.upper()}_SQL"))


def test_trained_model_scores_messages_in_several_files(spark, small_dir, tmp_path):
    scored = streams.score_stream_with_trained_model(spark, _in_parts(spark, small_dir, tmp_path))
    decoded = trip_ops.decode_messages(_messages(spark, small_dir)).where("Lat + Lon is not null and Base is not null")
    assert scored.count() == decoded.count() > 0
