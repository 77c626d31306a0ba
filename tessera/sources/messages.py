"""Message sources and sinks with the columns of a Kafka topic.

A Kafka topic and a folder of Parquet files holding the same columns (key, value, topic,
partition, offset, timestamp, timestampType) are interchangeable here: jobs take a
``MessageSource``/``MessageSink`` and never look at which one they got.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["ride_messages"]


@dataclass
class MessageSource:
    """Where messages come from: ``format`` is 'kafka' or 'parquet' (a message folder)."""

    format: str
    path: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def folder(cls, path: str, glob: str | None = None, files_per_batch: int | None = None):
        opts = {}
        if glob:
            opts["pathGlobFilter"] = glob
        if files_per_batch:
            opts["maxFilesPerTrigger"] = str(files_per_batch)
        return cls("parquet", path=path, options=opts)

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str):
        return cls("kafka", topic=topic, options={"kafka.bootstrap.servers": servers, **options})

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe from the earliest available message."""
        if self.format == "kafka":
            return (spark.readStream.format("kafka").option("subscribe", self.topic)
                    .option("startingOffsets", "earliest").options(**self.options).load())
        return (spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
                .format(self.format).load(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages currently in the source, as a batch."""
        if self.format == "kafka":
            return (spark.read.format("kafka").option("subscribe", self.topic)
                    .option("startingOffsets", "earliest").options(**self.options).load())
        return (spark.read.schema(MESSAGE_SCHEMA).options(**self.options)
                .format(self.format).load(self.path))


@dataclass
class MessageSink:
    """Where messages go: a Kafka topic, or a message folder (exactly-once file sink)."""

    format: str
    path: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def folder(cls, path: str):
        return cls("parquet", path=path)

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str):
        return cls("kafka", topic=topic, options={"kafka.bootstrap.servers": servers, **options})

    def write(self, df: DataFrame) -> None:
        if self.format == "kafka":
            df.write.format("kafka").option("topic", self.topic).options(**self.options).save()
        else:
            df.write.mode("errorifexists").format(self.format).save(self.path)

    def write_stream(self, df: DataFrame, checkpoint: str):
        writer = df.writeStream.option("checkpointLocation", checkpoint)
        if self.format == "kafka":
            return writer.format("kafka").option("topic", self.topic).options(**self.options)
        return writer.format(self.format).option("path", self.path)
