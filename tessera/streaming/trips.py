"""Streaming trip jobs: subscribe, decode, score with a model loaded once, republish and
index as documents.

Every query keeps its progress in a checkpoint folder. File sinks commit each micro-batch
through their metadata log, so a stopped and restarted query neither loses nor repeats
output. Documents are kept in a table that holds the newest of each uuid.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import trips
from tessera.sources.documents import create_documents, newest, read_documents, replace_documents
from tessera.sources.messages import MessageSink, MessageSource

TRIGGER = "5 seconds"
#: Stored documents of the stream, with their place in the topic.
INDEXED_FIELDS = f"{trips.DOCUMENT_FIELDS}, prediction int, partition int, offset bigint"


def message_texts(stream: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the value decoded as UTF-8 text."""
    return stream.select("partition", "offset", "timestamp",
                         trips.message_text("value").alias("text"))


def scored_trips(stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Decode messages and label those whose Lat and Lon decode with ``model``'s cluster.

    The model expects ``lat``, ``lon`` and ``base`` columns and adds ``cluster``; it is loaded once by
    the caller and applied as a projection, so scoring adds no shuffle.
    """
    decoded = trips.decode_messages(stream).where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull())
    scored = model.transform(decoded.withColumns({"lat": F.col("Lat"), "lon": F.col("Lon"), "base": F.col("Base")}))
    return scored.select("partition", "offset", "timestamp", "uuid", "Date/Time", "Lat", "Lon",
                         "Base", "cluster")


def republished(scored: DataFrame) -> DataFrame:
    """Output messages: key = uuid text, JSON value with the cluster as ``prediction``."""
    body = F.struct(F.col("Date/Time"), F.col("Lat"), F.col("Lon"), F.col("Base"),
                    F.col("uuid"), F.col("cluster").alias("prediction"))
    return scored.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("uuid").cast("string").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"))


def stream_documents(scored: DataFrame) -> DataFrame:
    """Trip documents built from decoded, scored messages (event time from Date/Time)."""
    timed = scored.withColumns({"lat": F.col("Lat"), "lon": F.col("Lon"),
                                "date_time": F.col("Date/Time")})
    timed = trips.with_event_time(timed)
    parts = trips.calendar_parts("epoch_s")
    return timed.select("uuid", "lat", "lon", "date_time", parts["date"].alias("date"),
                        parts["day"].alias("day"), parts["time"].alias("time"),
                        F.col("ts").alias("timestamp"), "epoch_s",
                        trips.location_text().alias("location"),
                        F.col("cluster").alias("prediction"), "partition", "offset")


def run_to_end(writer, processing_time: str | None = TRIGGER):
    """Start a streaming write, process everything available, and stop it."""
    if processing_time:
        query = writer.trigger(processingTime=processing_time).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def _stored(stream: DataFrame, output: str) -> DataFrame:
    """What ``stream`` has written to ``output``; without rows if no message has come yet."""
    return stream.sparkSession.read.schema(stream.schema).parquet(output)


def read_message_stream(spark: SparkSession, source: MessageSource, output: str,
                        checkpoint: str) -> DataFrame:
    """Drain ``source`` into a Parquet folder of (partition, offset, timestamp, text)."""
    texts = message_texts(source.read_stream(spark))
    run_to_end(texts.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint), processing_time=None)
    return _stored(texts, output)


def score_trip_stream(spark: SparkSession, source: MessageSource, model_path: str,
                      output: str, checkpoint: str) -> DataFrame:
    """Score the stream in 5-second micro-batches with a model loaded once."""
    model = PipelineModel.load(model_path)
    scored = scored_trips(source.read_stream(spark), model)
    run_to_end(scored.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint))
    return _stored(scored, output)


def republish_scored_trips(spark: SparkSession, source: MessageSource, model_path: str,
                           sink: MessageSink, checkpoint: str) -> DataFrame:
    """Send every scored message to ``sink`` as JSON with its cluster."""
    model = PipelineModel.load(model_path)
    out = republished(scored_trips(source.read_stream(spark), model))
    if sink.format == "kafka":
        run_to_end(sink.write_stream(out.drop("source_partition", "source_offset"), checkpoint))
        return republished(scored_trips(source.read(spark), model)).withColumns(
            {c: F.col(c).cast("string") for c in ("key", "value")})
    run_to_end(sink.write_stream(out, checkpoint))
    written = _stored(out, sink.path)
    return written.select("source_partition", "source_offset",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def index_trip_stream(spark: SparkSession, source: MessageSource, model_path: str,
                      output: str, checkpoint: str) -> DataFrame:
    """Keep the newest scored document of each uuid in the table at ``output``; returns the table.

    The newest is that of the highest offset, then partition: corrections carry the time of the original,
    so only their offset tells that they are newer. Each batch takes all messages that wait and rewrites the
    parts of the table that hold its trips, so reading never goes through replaced documents. A batch that
    runs again after a failure changes nothing.
    """
    model = PipelineModel.load(model_path)
    docs = stream_documents(scored_trips(source.read_stream(spark), model)).where(F.col("uuid").isNotNull())
    create_documents(spark, output, INDEXED_FIELDS)

    def store(batch: DataFrame, _: int) -> None:
        latest = newest(batch, "uuid", "offset", "partition").persist()
        replace_documents(latest, output, INDEXED_FIELDS, "uuid", ("offset", "partition"))
        latest.unpersist()

    run_to_end(docs.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), processing_time=None)
    return read_documents(spark, output, INDEXED_FIELDS)


def hourly_demand(spark: SparkSession, source: MessageSource, output: str, checkpoint: str) -> DataFrame:
    """Append the hour, base and uuid of each trip message to ``output``; returns the number of
    different trips per UTC hour and base.

    Trips are counted on reading, so a message counts in its own hour however late it comes, a replay
    adds nothing, and no state is held in memory between batches.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    used = trips.decode_messages(source.read_stream(spark)).where("uuid is not null")
    used = used.select(hour.alias("hour"), F.col("Base").alias("base"), "uuid")
    run_to_end(used.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint), processing_time=None)
    return _stored(used, output).groupBy("hour", "base").agg(F.count_distinct("uuid").alias("trips"))


def follow_corrections(spark: SparkSession, source: MessageSource, output: str, checkpoint: str) -> DataFrame:
    """Append the place and values of each trip message to ``output``; returns every correction of a trip: its
    place in the topic, new values and old ones.

    A message corrects its trip (topic, partition and uuid) if the trip never had its coordinates and base
    before; any other is a replay and ignored. Both are told apart on reading, so a replay or an earlier
    message may come at any time, and no state is held in memory between batches.
    """
    trip, values = ["topic", "partition", "uuid"], ["Lat", "Lon", "Base"]
    decoded = trips.decode_messages(source.read_stream(spark), "topic").where("uuid is not null")
    decoded = decoded.select(*trip, "offset", *values)
    run_to_end(decoded.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint), processing_time=None)
    first = _stored(decoded, output).groupBy(*trip, *values).agg(F.min("offset").alias("offset"))
    order = Window.partitionBy(*trip).orderBy("offset")
    changes = first.withColumns({"change": F.row_number().over(order), **{f"old_{c}": F.lag(c).over(order) for c in values}})
    return changes.where("change > 1").select("topic", "partition", "offset", "uuid", *values, *[f"old_{c}" for c in values])


def monitor_stream(scored: DataFrame, interval: str = TRIGGER, num_rows: int = 20):
    """Print scored micro-batches to the console in update mode until stopped; returns
    the running query."""
    return (scored.writeStream.outputMode("update").format("console")
            .option("numRows", num_rows).option("truncate", "false")
            .trigger(processingTime=interval).start())


def stream_to_views(spark: SparkSession, source: MessageSource, raw_view: str,
                    decoded_view: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Run a raw and a decoded query from one source into Parquet folders under ``root``
    and register them as temporary views, so both can be queried with SQL: every message as it
    came, and each trip whose coordinates decode.

    Each query has its own checkpoint; the views read the file sinks' committed output.
    """
    stream = source.read_stream(spark)
    decoded = (trips.decode_messages(stream, "topic").where("Lat is not null and Lon is not null")
               .select("topic", "partition", "offset", "uuid", "Lat", "Lon", "Base"))
    for name, df in ((raw_view, stream), (decoded_view, decoded)):
        run_to_end(df.writeStream.format("parquet").option("path", f"{root}/{name}")
                   .option("checkpointLocation", f"{root}/_checkpoints/{name}"),
                   processing_time=None)
    out = []
    for name, df in ((raw_view, stream), (decoded_view, decoded)):
        view = _stored(df, f"{root}/{name}")
        view.createOrReplaceTempView(name)
        out.append(view)
    return out[0], out[1]
