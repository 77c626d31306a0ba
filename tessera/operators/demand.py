"""Hourly trip demand: counts per dispatch base and hour, and a forecast learned from past days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.trips import SECONDS_PER_DAY


def hourly_trips(timed: DataFrame) -> DataFrame:
    """``trips`` per ``base``, ``day`` (since 1970, UTC) and ``hour`` of the day; rows without a time or base are left out."""
    day = F.floor(F.col("epoch_s") / SECONDS_PER_DAY).cast("int")
    hour = F.floor(F.pmod("epoch_s", F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return (timed.where("epoch_s is not null and base is not null")
            .groupBy("base", day.alias("day"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips")))


def _usual_trips(hourly: DataFrame, first: int, end: int) -> DataFrame:
    """Mean trips ``usual`` of each base and hour of the day, over the days from ``first`` to before ``end``."""
    past = hourly.where(F.col("day").between(first, end - 1))
    return past.groupBy("base", "hour").agg((F.sum("trips") / (end - first)).alias("usual"))


def _weekday_lift(hourly: DataFrame, first: int, end: int) -> Column:
    """By how much of the usual trips the weekday of ``day`` lies above or below an average day."""
    sums = dict(hourly.where(F.col("day").between(first, end - 1)).groupBy((F.col("day") % 7).alias("weekday"))
                .agg(F.sum("trips")).collect())
    average = sum(sums.values()) / (end - first)
    days = [sum(day % 7 == weekday for day in range(first, end)) for weekday in range(7)]
    lifts = [sums.get(w, 0) / days[w] / average - 1 if days[w] else 0.0 for w in range(7)]
    return F.get(F.array(*map(F.lit, lifts)), F.col("day") % 7)


def _weekday_weight(hourly: DataFrame, first: int, end: int) -> float:
    """The share, 0 to 1, of the weekday lift that would have forecast the last week before ``end`` best.

    0 if less than two weeks lie before that week.
    """
    week = end - 7
    if week - first < 14:
        return 0.0
    lift = _weekday_lift(hourly, first, week)
    hours = _every_hour(_usual_trips(hourly, first, week), hourly, week, end)
    change = F.col("usual") * lift
    fit = hours.agg(F.sum((F.col("trips") - F.col("usual")) * change), F.sum(change * change)).first()
    return min(max(fit[0] / fit[1], 0.0), 1.0) if fit[1] else 0.0


def _every_hour(usual: DataFrame, hourly: DataFrame, first: int, end: int) -> DataFrame:
    """``usual`` and real ``trips`` of every base in ``usual`` for each hour of the days from ``first`` to before ``end``."""
    hours = (usual.select("base").distinct()
             .withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(end - 1))))
             .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return hours.join(usual, ["base", "hour"], "left").join(hourly, ["base", "day", "hour"], "left").na.fill(0, ["usual", "trips"])


def forecast_demand(hourly: DataFrame, test_days: int = 7) -> DataFrame:
    """Real and expected trips of each base for every hour of the last ``test_days`` days of ``hourly_trips``.

    The forecast is the base's usual number of trips at that hour, moved by the weekday as far as this has
    helped before. It is learned from the days before the last ones only; bases without trips then have no row.
    ``hourly`` is read several times.
    """
    first, last = hourly.agg(F.min("day"), F.max("day")).first()
    if first is None or last - test_days < first:
        return hourly.select("base", F.timestamp_seconds("hour").alias("hour"), "trips", F.lit(0.0).alias("forecast")).limit(0)
    end = last - test_days + 1
    lift = _weekday_lift(hourly, first, end) * _weekday_weight(hourly, first, end)
    hours = _every_hour(_usual_trips(hourly, first, end), hourly, end, last + 1)
    start = F.timestamp_seconds(F.col("day").cast("long") * SECONDS_PER_DAY + F.col("hour") * 3600)
    return hours.select("base", start.alias("hour"), "trips", (F.col("usual") * (1 + lift)).alias("forecast"))
