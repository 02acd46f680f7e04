"""Next-day forecasts of fine particulates, learned from each station's past and its weather.

What is learned is a linear rule about deviations: how far a day lies from the station's usual level, given how far
its latest days did and how unusual the weather was the day before. All stations share the rule, so new ones
have it too. It is learned anew for every month, from the months before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from airlake.functions.statistics import exact_mean
from airlake.operators.pollution import daily_means

POLLUTANT = "PM2.5"
FIRST_DATE = "2024-01-01"
WEATHER = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
RECENT_VALUES = 7
FEATURES = ["always", "latest", "recent", *WEATHER]
#: Keeps the rule at "as usual" while there is little to learn from.
RIDGE = 5.0


def unusual_weather(hours: DataFrame) -> DataFrame:
    """Daily means of each station's weather, less the mean of its days up to then. Unknown values count as usual."""
    days = hours.groupBy("estacion_id", F.to_date("timestamp").alias("date")).agg(
        *[exact_mean(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in WEATHER])
    past = Window.partitionBy("estacion_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("estacion_id", "date", *[F.coalesce(F.col(c) - F.avg(c).over(past), F.lit(0.0)).alias(c) for c in WEATHER])


def _with_next_day(daily: DataFrame) -> DataFrame:
    """Add an unmeasured row for each station, on the day after the latest date of all."""
    stations = daily.groupBy("estacion_id").agg(F.max("date").alias("date"))
    # One row per station meets here.
    following = F.date_add(F.max("date").over(Window.partitionBy()), 1)
    return daily.unionByName(stations.select("estacion_id", following.alias("date"), F.lit(None).cast("double").alias("measured")))


def _known_before(daily: DataFrame, hours: DataFrame) -> DataFrame:
    """For every date of a station, what was known before it. A window holds one row per date at most.

    Levels are compared as logarithms, since concentrations vary by factors.
    """
    series = Window.partitionBy("estacion_id").orderBy("date")
    before, recent = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(-RECENT_VALUES, -1)
    level = F.log1p(F.greatest("measured", F.lit(0.0)))
    usual = F.avg(level).over(before)
    rows = _with_next_day(daily).select(
        "estacion_id", "date", "measured", F.last("measured").over(before).alias("last_value"), F.avg("measured").over(before).alias("past_mean"),
        F.max("measured").over(before).alias("highest"), usual.alias("usual"), (level - usual).alias("deviation"), F.lit(1.0).alias("always"),
        (F.last(level).over(before) - usual).alias("latest"), (F.avg(level).over(recent) - usual).alias("recent")).filter("last_value IS NOT NULL")
    day_before = unusual_weather(hours).withColumn("date", F.date_add("date", 1))
    return rows.join(day_before, ["estacion_id", "date"], "left").fillna(0.0, WEATHER).withColumn("month", F.trunc("date", "month"))


@F.pandas_udf(ArrayType(DoubleType()))
def _solved(sums: pd.Series) -> pd.Series:
    """Weights of the features by least squares, from the sums of their products and of those with the deviation."""
    def solve(values: np.ndarray) -> np.ndarray:
        *products, with_deviation = np.reshape(values, (-1, len(FEATURES)))
        return np.linalg.solve(products + RIDGE * np.eye(len(FEATURES)), with_deviation)
    return sums.map(solve)


def learned_weights(known: DataFrame) -> DataFrame:
    """For each month, the weights of the features as all months before it teach them.

    Tasks only add up products, as decimals, so that the order of rows never shows. A few dozen sums per month are left.
    """
    columns = [*FEATURES, "deviation"]
    pairs = [(a, b) for i, a in enumerate(columns) for b in FEATURES[:i + 1]]
    sums = known.filter("measured IS NOT NULL").groupBy("month").agg(*[F.sum((F.col(a) * F.col(b)).cast("decimal(28,10)")).alias(f"{a} {b}") for a, b in pairs])
    # Both orders of two features have the same products.
    every_pair = [F.col(f"{a} {b}" if (a, b) in pairs else f"{b} {a}") for a in columns for b in FEATURES]
    sums = sums.select("month", F.posexplode(F.array(*every_pair)).alias("place", "total"))
    # A month without measurements, as the last one can be, still needs weights.
    every = known.select("month").distinct().select("month", F.explode(F.sequence(F.lit(0), F.lit((len(FEATURES) + 1) * len(FEATURES) - 1))).alias("place"))
    earlier = Window.partitionBy("place").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    past = every.join(sums, ["month", "place"], "left").select(
        "month", "place", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("double").alias("total"))
    ordered = past.groupBy("month").agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias("sums"))
    return ordered.select("month", _solved("sums").alias("weights"))


def pollution_forecast(curated: DataFrame, hours: DataFrame, first_date: str = FIRST_DATE, report: Observation | None = None) -> DataFrame:
    """Forecasts of PM2.5 daily means from ``first_date`` on, each from earlier data alone, and for the day after the data.

    ``last_value`` and ``past_mean`` are the plain guesses to beat. Every action on the result reports the mean absolute errors
    of all three in the observed metrics named ``pollution_forecast``; ``report`` takes them for the caller.
    """
    daily = daily_means(curated.filter(F.col("msfl_code") == POLLUTANT)).select("estacion_id", "date", F.col("concentracion").alias("measured"))
    known = _known_before(daily, hours)
    deviation = sum((F.get("weights", F.lit(i)) * F.col(f) for i, f in enumerate(FEATURES)), F.lit(0.0))
    # A forecast never leaves the range of what the station has seen.
    forecast = F.round(F.greatest(F.least(F.expm1(F.col("usual") + deviation), "highest"), F.lit(0.0)), 6)
    found = known.join(learned_weights(known), "month").filter((F.col("date") >= F.lit(first_date).cast("date")) | F.col("measured").isNull()).select(
        "estacion_id", "date", "measured", "last_value", "past_mean", forecast.alias("forecast"))
    return found.observe(report or "pollution_forecast", *[
        F.avg(F.abs(F.col(guess) - F.col("measured"))).alias(guess) for guess in ("forecast", "last_value", "past_mean")])
