"""Forecasts of hourly traffic from the same hours of earlier days and weeks.

Each model is a weighted average of earlier values one season apart, newer ones weighing more.
All models forecast every past hour too, a day ahead, from what was known then. The one with
the smallest error over these hours makes the forecast, and the spread of its errors gives the
range. ``last week``, the same hour a week earlier, is the yardstick among them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.plans.inputs import typed_access
from lineflow.session import materialize

#: Name, hours in a season, seasons looked back, and what a value keeps of its weight each season.
MODELS = (
    ("last week", 168, 1, 1.0),
    ("yesterday", 24, 1, 1.0),
    ("recent days", 24, 7, 0.5),
    ("same hour", 24, 28, 0.8),
    ("long average", 24, 56, 0.97),
    ("same weekday", 168, 8, 0.7),
)
HISTORY_HOURS = 84 * 24
TESTED_HOURS = 28 * 24


def hourly_series(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, at, value`` for every hour (counted from 1970) up to the last complete one.

    ``rows`` has ``event_ts, ingest_ts, value``. Hours without rows count 0. A time after its
    arrival is a wrong clock's and is left out; of the rest, the latest hour may still be going on.
    """
    hour = lambda column: F.floor(F.unix_seconds(column) / 3600)
    hours = rows.where("event_ts <= ingest_ts").groupBy(*keys, hour("event_ts").alias("at")).agg(F.sum("value").alias("value"))
    hours = materialize(hours, "hours")
    last = hours.agg(F.max("at") - 1).scalar()
    recent = hours.where((F.col("at") <= last) & (F.col("at") > last - HISTORY_HOURS))
    span = recent.groupBy(*keys).agg(F.min("at").alias("first"))
    every = span.select(*keys, F.explode(F.sequence("first", last)).alias("at"))
    return every.join(recent, [*keys, "at"], "left").select(*keys, "at", F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value"))


def _expected(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, model, at, expected``: what each model says of every hour up to a day after the series."""
    models = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("model", "season", "most", "kept"), m)]) for m in MODELS])
    spread = series.select("*", F.inline(models)).select("*", F.explode(F.sequence(F.lit(1), "most")).alias("back"))
    weight = F.pow("kept", F.col("back") - 1)
    ahead = spread.select(*keys, "model", (F.col("at") + F.col("season") * F.col("back")).alias("at"), "value", weight.alias("weight"))
    return ahead.groupBy(*keys, "model", "at").agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("expected"))


def model_errors(series: DataFrame, expected: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, model, hours, error, low, high`` over the tested past hours.

    ``error`` is the sum of all misses as a share of the true sum; ``low`` and ``high`` are the 10th and
    90th percentile of true to expected value.
    """
    last = series.agg(F.max("at")).scalar()
    tested = expected.join(series, [*keys, "at"]).where(F.col("at") > last - TESTED_HOURS)
    ratio = F.try_divide("value", "expected")
    return tested.groupBy(*keys, "model").agg(
        F.count("*").alias("hours"),
        F.try_divide(F.sum(F.abs(F.col("value") - F.col("expected"))), F.sum("value")).alias("error"),
        F.coalesce(F.percentile(ratio, F.lit(0.1)), F.lit(1.0)).alias("low"),
        F.coalesce(F.percentile(ratio, F.lit(0.9)), F.lit(1.0)).alias("high"),
    )


def forecast_day(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, hour, forecast, low, high, model`` for the 24 hours after the series.

    A model needs a day of tested hours to be chosen; a series of less than two days has none and
    gets no forecast.
    """
    series = materialize(series, "series")
    expected = materialize(_expected(series, keys), "expected")
    errors = model_errors(series, expected, keys).where("hours >= 24")
    best = F.min(F.struct(F.coalesce("error", F.lit(0.0)).alias("error"), "model", "low", "high"))
    best = errors.groupBy(*keys).agg(best.alias("best")).select(*keys, "best.*")
    last = series.agg(F.max("at")).scalar()
    return expected.where(F.col("at") > last).where(F.col("at") <= last + 24).join(best, [*keys, "model"]).select(
        *keys,
        F.timestamp_seconds(F.col("at") * 3600).alias("hour"),
        F.col("expected").alias("forecast"),
        (F.col("expected") * F.col("low")).alias("low"),
        (F.col("expected") * F.col("high")).alias("high"),
        "model",
    )


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = typed_access(spark, data_dir, ["event_ts", "ingest_ts", "up", "down"])
    return hourly_series(rows.select("event_ts", "ingest_ts", (F.col("up") + F.col("down")).alias("value")))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected traffic in bytes, with its likely range, for each of the next 24 hours."""
    return forecast_day(_traffic(spark, data_dir))


def traffic_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model was off on past hours: the case for the one that makes the forecast."""
    series = materialize(_traffic(spark, data_dir), "series")
    return model_errors(series, _expected(series, ())).select("model", "hours", "error")
