"""Trip message jobs: publish, subscribe, decode, score, republish and store documents.

Each job reads the message table of a data folder as a stream source (a folder of
message files stands in for the topic; ``MessageSource.kafka`` reads a real topic) and
writes under a fresh folder in the session's shared folder unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import read_double, read_integer
from tessera.functions.text import extract_fields
from tessera.operators import cluster, trips
from tessera.plans.trips import (_LOC, _TS, DEFAULT_CENTERS, PARSE_TRIP_TIMES_SQL,
                                 TRIP_DOCUMENTS_SQL, _nearest_sql, train_hashed_models)
from tessera.session import new_run_dir
from tessera.sources.documents import fill_documents, read_documents, replace_documents
from tessera.sources.messages import MessageSink, MessageSource
from tessera.sources.tables import read_table
from tessera.streaming import trips as stream_jobs

MESSAGE_TABLE = "ride_messages.parquet"


def message_source(data_dir: str) -> MessageSource:
    """The message table of a data folder, one file or a folder of files, as a stream source."""
    # As a pattern, since a stream takes a plain path only for a folder.
    return MessageSource.folder(f"{data_dir}/{{{MESSAGE_TABLE}}}")


def default_model(spark: SparkSession) -> str:
    """Save the centroid model of the default centers and return its folder."""
    path = new_run_dir(spark, "centroid-model")
    cluster.centroid_model(DEFAULT_CENTERS).write().save(path)
    return path


def publish_trip_messages(spark: SparkSession, data_dir: str, sink: MessageSink | None = None,
                          topic: str = "trip-events") -> DataFrame:
    """Number pickups, encode them as JSON messages and write them to ``sink``; returns
    (uuid, value text, timestamp) of the written messages."""
    sink = sink or MessageSink.folder(new_run_dir(spark, "trip-messages"))
    messages = trips.encode_messages(trips.assign_sequence(read_table(spark, data_dir, "ride_pickups")),
                                     topic)
    sink.write(messages.drop("uuid") if sink.format == "kafka" else messages)
    if sink.format == "kafka":
        return messages.select("uuid", F.col("value").cast("string").alias("value"), "timestamp")
    return (spark.read.parquet(sink.path)
            .select("uuid", F.col("value").cast("string").alias("value"), "timestamp"))


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the table decoded into typed trip fields (null when undecodable)."""
    return trips.decode_messages(read_table(spark, data_dir, "ride_messages"))


def extract_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fields cut out of each message text by position, for producers whose text isn't quite JSON."""
    texts = stream_jobs.message_texts(read_table(spark, data_dir, "ride_messages"))
    found = extract_fields("text", {"date_time": ": ", "Lat": ":", "Lon": ":", "Base": ":", "uuid": ":"})
    return texts.select("partition", "offset", found["date_time"].alias("date_time"),
                        read_double(found["Lat"]).alias("Lat"), read_double(found["Lon"]).alias("Lon"),
                        found["Base"].alias("Base"), read_integer(found["uuid"]).alias("uuid"))


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the message stream into (partition, offset, timestamp, text) with a checkpoint."""
    run = new_run_dir(spark, "message-texts")
    return stream_jobs.read_message_stream(spark, message_source(data_dir), f"{run}/out",
                                           f"{run}/checkpoint")


def score_trip_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the message stream in 5-second micro-batches with a model loaded once."""
    run = new_run_dir(spark, "scored-trips")
    scored = stream_jobs.score_trip_stream(spark, message_source(data_dir),
                                           model_path or default_model(spark),
                                           f"{run}/out", f"{run}/checkpoint")
    return scored.select("partition", "offset", "uuid", "Lat", "Lon", "Base", "cluster")


def republish_scored_trips(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           sink: MessageSink | None = None) -> DataFrame:
    """Send each scored message to a sink as JSON with its cluster, with a checkpoint."""
    run = new_run_dir(spark, "republished-trips")
    sink = sink or MessageSink.folder(f"{run}/out")
    return stream_jobs.republish_scored_trips(spark, message_source(data_dir),
                                              model_path or default_model(spark), sink,
                                              f"{run}/checkpoint")


def backfill_trip_documents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Empty the document table at ``output`` and store one scored document for each pickup."""
    output = output or new_run_dir(spark, "trip-documents")
    docs = trips.trip_documents(trips.assign_sequence(read_table(spark, data_dir, "ride_pickups")))
    fields = f"{trips.DOCUMENT_FIELDS}, prediction int"
    fill_documents(docs.withColumn("prediction", cluster.nearest_center(DEFAULT_CENTERS)), output, fields, "uuid")
    return read_documents(spark, output, fields)


def refresh_trip_documents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Empty the document table at ``output``, fill it from the pickups, and let the topic's messages
    replace documents or add new ones."""
    output = output or new_run_dir(spark, "trip-documents")
    docs = trips.trip_documents(trips.assign_sequence(read_table(spark, data_dir, "ride_pickups")))
    fill_documents(docs, output, trips.DOCUMENT_FIELDS, "uuid")
    corrected = trips.corrected_documents(read_table(spark, data_dir, "ride_messages"))
    replace_documents(corrected, output, trips.DOCUMENT_FIELDS, "uuid")
    return read_documents(spark, output, trips.DOCUMENT_FIELDS)


def index_trip_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the message stream and return the newest document per uuid."""
    run = new_run_dir(spark, "indexed-trips")
    docs = stream_jobs.index_trip_stream(spark, message_source(data_dir),
                                         model_path or default_model(spark), f"{run}/documents",
                                         f"{run}/checkpoint")
    return docs.drop("partition", "offset")


def query_trip_stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received and trips decoded per topic partition, read by SQL through the stream's two views."""
    run = new_run_dir(spark, "trip-views")
    stream_jobs.stream_to_views(spark, message_source(data_dir), "qraw", "qpoints", run)
    return spark.sql("""
        SELECT topic, partition, messages, coalesce(points, 0) AS points, last_time
        FROM (SELECT topic, partition, count(*) AS messages, max(timestamp) AS last_time
              FROM qraw GROUP BY topic, partition)
        LEFT JOIN (SELECT topic, partition, count(*) AS points FROM qpoints GROUP BY topic, partition)
        USING (topic, partition)""")


def score_stream_with_trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the hashed trip model on the pickups, save it to ``model_path``, a new folder, and label
    every streamed trip that has coordinates and a base with the saved model."""
    model_path = model_path or new_run_dir(spark, "trip-hashed-model")
    train_hashed_models(read_table(spark, data_dir, "ride_pickups"), model_path, k_min=5, k_max=5, chosen_k=5)
    return score_trip_stream(spark, data_dir, model_path).where("Base is not null")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, base, trips): different trips per UTC hour and dispatch base of the message stream."""
    run = new_run_dir(spark, "hourly-demand")
    return stream_jobs.hourly_demand(spark, message_source(data_dir), f"{run}/out", f"{run}/checkpoint")


def follow_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every correction of a streamed trip, with its new and old coordinates and base."""
    run = new_run_dir(spark, "trip-corrections")
    return stream_jobs.follow_corrections(spark, message_source(data_dir), f"{run}/out", f"{run}/checkpoint")


# ---- expected results as DuckDB SQL --------------------------------------------------

_TEXT = "decode(value)"
_FIELD = "CASE WHEN json_valid({t}) THEN json_extract_string({t}, '$.\"{k}\"') END"


def _num(expr: str) -> str:
    t = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return (f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


DECODE_TRIP_MESSAGES_SQL = f"""
WITH m AS (SELECT "partition", "offset", "timestamp", {_TEXT} AS t FROM ride_messages)
SELECT "partition", "offset", "timestamp",
       CASE WHEN json_valid(t) THEN TRY_CAST(json_extract(t, '$.uuid') AS BIGINT) END AS uuid,
       {_FIELD.format(t="t", k="Date/Time")} AS "Date/Time",
       {_num(_FIELD.format(t="t", k="Lat"))} AS Lat,
       {_num(_FIELD.format(t="t", k="Lon"))} AS Lon,
       {_FIELD.format(t="t", k="Base")} AS Base
FROM m"""

READ_MESSAGE_STREAM_SQL = f"""
SELECT "partition", "offset", "timestamp", {_TEXT} AS text FROM ride_messages"""

SCORE_TRIP_STREAM_SQL = f"""
SELECT "partition", "offset", uuid, Lat, Lon, Base,
       {_nearest_sql(DEFAULT_CENTERS, "Lat", "Lon")} AS cluster
FROM ({DECODE_TRIP_MESSAGES_SQL}) WHERE Lat IS NOT NULL AND Lon IS NOT NULL"""

BACKFILL_TRIP_DOCUMENTS_SQL = f"""
SELECT *, {_nearest_sql(DEFAULT_CENTERS)} AS prediction FROM ({TRIP_DOCUMENTS_SQL})"""

_FIXED4 = "CAST(CAST({c} AS DECIMAL(20,4)) AS VARCHAR)"

PUBLISH_TRIP_MESSAGES_SQL = f"""
WITH s AS (SELECT ROW_NUMBER() OVER (ORDER BY ts NULLS LAST, date_time NULLS LAST,
                  base NULLS LAST, lat NULLS LAST, lon NULLS LAST) AS uuid, *
           FROM ({PARSE_TRIP_TIMES_SQL}))
SELECT uuid, CAST(json_object('Date/Time', date_time, 'Lat', {_FIXED4.format(c="lat")},
                              'Lon', {_FIXED4.format(c="lon")}, 'Base', base, 'uuid', uuid)
                  AS VARCHAR) AS value,
       ts AS timestamp
FROM s"""

REPUBLISH_SCORED_TRIPS_SQL = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset,
       CAST(uuid AS VARCHAR) AS key,
       CAST(json_object('Date/Time', "Date/Time", 'Lat', Lat, 'Lon', Lon, 'Base', Base,
                        'uuid', uuid, 'prediction', {_nearest_sql(DEFAULT_CENTERS, "Lat", "Lon")})
            AS VARCHAR) AS value
FROM ({DECODE_TRIP_MESSAGES_SQL}) WHERE Lat IS NOT NULL AND Lon IS NOT NULL"""

INDEX_TRIP_STREAM_SQL = f"""
WITH d AS (SELECT * FROM ({DECODE_TRIP_MESSAGES_SQL})
           WHERE uuid IS NOT NULL AND Lat IS NOT NULL AND Lon IS NOT NULL),
newest AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY uuid ORDER BY "offset" DESC,
                                        "partition" DESC) AS r FROM d),
t AS (SELECT uuid, Lat AS lat, Lon AS lon, "Date/Time" AS date_time
      FROM newest WHERE r = 1),
p AS (SELECT *, {_TS} AS ts FROM t)
SELECT uuid, lat, lon, date_time, strftime(ts, '%Y-%m-%d') AS date,
       CAST(day(ts) AS VARCHAR) AS day, strftime(ts, '%H:%M:%S') AS time, ts AS timestamp,
       CAST(floor(epoch(ts)) AS BIGINT) AS epoch_s, {_LOC} AS location,
       {_nearest_sql(DEFAULT_CENTERS)} AS prediction
FROM p"""

REFRESH_TRIP_DOCUMENTS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN json_type({_TEXT}, '$."Date/Time"') = 'VARCHAR' THEN 1 END AS is_text,
                  topic AS t FROM ride_messages WHERE json_valid({_TEXT})),
d AS (SELECT s.uuid, s.Lat AS lat, s.Lon AS lon, CASE WHEN is_text = 1 THEN s."Date/Time" END AS date_time,
             ROW_NUMBER() OVER (PARTITION BY s.uuid ORDER BY s."timestamp" DESC, s."offset" DESC, s."partition" DESC) AS r
      FROM ({DECODE_TRIP_MESSAGES_SQL}) s JOIN m ON s."partition" = m."partition" AND s."offset" = m."offset"
      WHERE s.uuid IS NOT NULL),
p AS (SELECT *, {_TS} AS ts FROM d WHERE r = 1),
new AS (SELECT uuid, lat, lon, date_time, strftime(ts, '%Y-%m-%d') AS date, CAST(day(ts) AS VARCHAR) AS day,
               strftime(ts, '%H:%M:%S') AS time, ts AS timestamp, CAST(floor(epoch(ts)) AS BIGINT) AS epoch_s,
               {_LOC} AS location FROM p)
SELECT * FROM new
UNION ALL SELECT * FROM ({TRIP_DOCUMENTS_SQL}) WHERE uuid NOT IN (SELECT uuid FROM new)"""

QUERY_TRIP_STREAM_VIEWS_SQL = f"""
SELECT topic, "partition", count(*) AS messages, count(s."offset") AS points, max("timestamp") AS last_time
FROM ride_messages LEFT JOIN ({SCORE_TRIP_STREAM_SQL}) s USING ("partition", "offset")
GROUP BY ALL"""

STREAM_HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, Base AS base, count(DISTINCT uuid) AS trips
FROM ({DECODE_TRIP_MESSAGES_SQL}) WHERE uuid IS NOT NULL GROUP BY ALL"""

FOLLOW_TRIP_CORRECTIONS_SQL = f"""
WITH firsts AS (SELECT topic, "partition", uuid, Lat, Lon, Base, min("offset") AS "offset"
                FROM ({DECODE_TRIP_MESSAGES_SQL}) JOIN ride_messages USING ("partition", "offset")
                WHERE uuid IS NOT NULL GROUP BY ALL)
SELECT topic, "partition", "offset", uuid, Lat, Lon, Base,
       lag(Lat) OVER trip AS old_Lat, lag(Lon) OVER trip AS old_Lon, lag(Base) OVER trip AS old_Base
FROM firsts WINDOW trip AS (PARTITION BY topic, "partition", uuid ORDER BY "offset")
QUALIFY row_number() OVER trip > 1"""


def _item(i: int, mark: str = ":") -> str:
    value = f"string_split(string_split({_TEXT}, ',')[{i}], '{mark}')[2]"
    return f"trim(replace(replace({value}, '\"', ''), '}}', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


EXTRACT_TRIP_FIELDS_SQL = f"""
SELECT "partition", "offset", {_item(1, ": ")} AS date_time, {_num(_item(2))} AS Lat, {_num(_item(3))} AS Lon,
       {_item(4)} AS Base,
       CASE WHEN regexp_full_match({_item(5)}, '[+-]?[0-9]+') THEN TRY_CAST({_item(5)} AS BIGINT) END AS uuid
FROM ride_messages"""
