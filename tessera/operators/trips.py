"""Trip enrichment: event times, calendar parts, documents and message encoding/decoding.

Calendar fields are derived from epoch seconds by arithmetic, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import parse_event_time, read_double
from tessera.operators.ordering import number_rows
from tessera.sources.documents import newest

SECONDS_PER_DAY = 86400


def with_event_time(df: DataFrame, col: str = "date_time") -> DataFrame:
    """Add ts (UTC instant) and epoch_s (whole seconds, rounded down)."""
    ts = parse_event_time(col)
    return df.withColumn("ts", ts).withColumn("epoch_s", F.unix_seconds("ts"))


def calendar_parts(epoch_s: str | Column = "epoch_s") -> dict[str, Column]:
    """date 'yyyy-MM-dd', day of month without a leading zero and time 'HH:mm:ss' (UTC)."""
    s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    day = F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(s, F.lit(SECONDS_PER_DAY))
    time = F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                           (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60)))
    return {"date": day.cast("string"), "day": F.dayofmonth(day).cast("string"),
            "time": F.when(s.isNotNull(), time)}


def fixed4(c: str | Column) -> Column:
    """A number in plain decimal with exactly four fraction digits (no exponent)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(20,4)").cast("string")


def location_text(lat: str = "lat", lon: str = "lon", order: str = "lat,lon") -> Column:
    """'lat,lon' (or 'lon,lat') with four fraction digits; null when a coordinate is."""
    first, second = (lat, lon) if order == "lat,lon" else (lon, lat)
    return F.concat(fixed4(first), F.lit(","), fixed4(second))


def sequence_order() -> list[Column]:
    """The publisher's total order: event time, then the raw columns, nulls last."""
    return [F.col(c) for c in ("ts", "date_time", "base", "lat", "lon")]


def assign_sequence(pickups: DataFrame) -> DataFrame:
    """uuid 1..n in the publisher's order, plus ts and epoch_s."""
    timed = with_event_time(pickups)
    return number_rows(timed, sequence_order(), "uuid")


#: Columns of a stored trip document.
DOCUMENT_FIELDS = ("uuid bigint, lat double, lon double, date_time string, date string, day string, time string, "
                   "timestamp timestamp, epoch_s bigint, location string")


def trip_documents(sequenced: DataFrame) -> DataFrame:
    """The stored document: id, coordinates, raw time, calendar parts, time, location."""
    parts = calendar_parts("epoch_s")
    return sequenced.select(
        "uuid", "lat", "lon", "date_time", parts["date"].alias("date"),
        parts["day"].alias("day"), parts["time"].alias("time"), F.col("ts").alias("timestamp"),
        "epoch_s", location_text().alias("location"))


def corrected_documents(messages: DataFrame) -> DataFrame:
    """The document of each ``uuid`` by its latest message, as in ``trip_documents``, missing coordinates included.

    Latest is the highest message timestamp, then offset, partition and topic. A ``Date/Time`` that isn't
    text counts as missing.
    """
    when = F.try_variant_get(F.try_parse_json(message_text("value")), '$["Date/Time"]', "variant")
    decoded = decode_messages(messages.withColumn("is_text", F.schema_of_variant(when) == "STRING"), "topic", "is_text")
    latest = newest(decoded.where("uuid is not null"), "uuid", "timestamp", "offset", "partition", "topic")
    return trip_documents(with_event_time(latest.select(
        "uuid", F.col("Lat").alias("lat"), F.col("Lon").alias("lon"), F.when(F.col("is_text"), F.col("Date/Time")).alias("date_time"))))


def encode_messages(sequenced: DataFrame, topic: str | None = None) -> DataFrame:
    """Keyless messages: UTF-8 JSON with Date/Time, Lat, Lon, Base as text and uuid as a
    number (nulls written as JSON null), stamped with the event time."""
    body = F.struct(F.col("date_time").alias("Date/Time"), fixed4("lat").alias("Lat"),
                    fixed4("lon").alias("Lon"), F.col("base").alias("Base"), F.col("uuid"))
    out = sequenced.select(
        "uuid", F.lit(None).cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        F.col("ts").alias("timestamp"))
    return out.withColumn("topic", F.lit(topic)) if topic else out


MESSAGE_FIELDS = T.StructType([
    T.StructField("Date/Time", T.StringType()), T.StructField("Lat", T.StringType()),
    T.StructField("Lon", T.StringType()), T.StructField("Base", T.StringType()),
    T.StructField("uuid", T.LongType()),
])


def message_text(value: str | Column = "value") -> Column:
    """Binary value to text; invalid UTF-8 sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def read_message(text: Column) -> Column:
    """The fields of a text that is one complete JSON object; null for any other text."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As an array, text that goes on after the first object has two elements or none.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE_FIELDS), strict)
    return F.when(text.rlike(r"^\s*\{[\s\S]*\}\s*$") & (F.size(parsed) == 1), F.get(parsed, F.lit(0)))


def decode_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each message's JSON into typed trip fields.

    The fields are read as text (a JSON number becomes its text) and then as doubles,
    so quoted and unquoted coordinates both decode; key order does not matter and
    text that is not one complete JSON object yields null fields instead of failing the batch.
    Columns named in ``keep`` are passed through.
    """
    body = read_message(message_text("value"))
    return messages.select(
        *keep, "partition", "offset", "timestamp", body["uuid"].alias("uuid"),
        body["Date/Time"].alias("Date/Time"), read_double(body["Lat"]).alias("Lat"),
        read_double(body["Lon"]).alias("Lon"), body["Base"].alias("Base"))
