"""Seasonal forecasting of daily volume per channel."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
)

from contactloom.functions.aggregates import zero_if_null, weighted_count
from contactloom.functions.conditions import present
from contactloom.plans.staging import stage

LEVEL_DAYS = 56
YEAR_DAYS = 364
# Volume at which a channel's own weekly seasonality has the same weight as the global prior.
PATTERN_PRIOR_VOLUME = 2000.0
# Maximum factor by which yearly seasonality can scale the forecast up or down.
MAX_SEASON_FACTOR = 1.5


def _volume_between(start: int, end: int, weekday: int | None = None) -> Column:
    """Sum the positive, finite volume of historical days with ``offset`` in ``[start, end)``."""
    condition = (
        col("offset").between(start, min(end, 0) - 1)
        & (col("volume") > 0)
        & (col("volume") < math.inf)
    )
    if weekday is not None:
        condition &= F.weekday("call_date") == weekday
    return zero_if_null(F.sum(when(condition, col("volume"))))


def _volume_by_weekday() -> Column:
    return array(*(_volume_between(-YEAR_DAYS, 0, weekday) for weekday in range(7)))


def _estimate_global_seasonality(
    daily_volume: DataFrame, horizon_days: int
) -> tuple[list[float], float]:
    """Return the weekday shares and the yearly seasonal factor across all channels.

    The factor compares the forecast period a year ago with the weeks that preceded it.
    """
    min_offset, baseline_mean, horizon_mean, weekday_volumes = daily_volume.agg(
        zero_if_null(F.min("offset")),
        _volume_between(-YEAR_DAYS - LEVEL_DAYS, -YEAR_DAYS) / LEVEL_DAYS,
        _volume_between(-YEAR_DAYS, horizon_days - YEAR_DAYS)
        / min(horizon_days, YEAR_DAYS),
        _volume_by_weekday(),
    ).first()
    seasonal_factor = (
        horizon_mean / baseline_mean
        if baseline_mean and min_offset <= -YEAR_DAYS - LEVEL_DAYS
        else 1.0
    )
    shares = [(volume + 1) / (sum(weekday_volumes) + 7) for volume in weekday_volumes]
    return shares, min(max(seasonal_factor, 1 / MAX_SEASON_FACTOR), MAX_SEASON_FACTOR)


def forecast_volume(
    volume_facts: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual volume per channel for ``horizon_days`` days from ``start``.

    The forecast uses only data before ``start`` and is the product of three factors: the channel's
    level over the last eight weeks, its weekly seasonality over the last year, and a seasonal factor
    estimated across all channels from the same period a year earlier.
    """
    valid_facts = volume_facts.filter(
        present("canal") & (col("call_date") < lit(start + timedelta(horizon_days)))
    )
    totals = valid_facts.groupBy("canal", "call_date").agg(
        weighted_count("factor").alias("volume")
    )
    daily_volume = stage(
        totals.withColumn("offset", datediff("call_date", lit(start))), "daily-volume"
    )
    history = daily_volume.filter(col("offset") < 0)
    global_shares, seasonal_factor = _estimate_global_seasonality(history, horizon_days)

    channels = history.groupBy("canal").agg(
        (
            _volume_between(-LEVEL_DAYS, 0) / least(-F.min("offset"), lit(LEVEL_DAYS))
        ).alias("level"),
        _volume_by_weekday().alias("weekly"),
        _volume_between(-YEAR_DAYS, 0).alias("yearly"),
    )
    weekday = F.weekday("call_date")
    prior = get(lit(global_shares), weekday) * PATTERN_PRIOR_VOLUME
    weekday_share = (get("weekly", weekday) + prior) / (
        col("yearly") + PATTERN_PRIOR_VOLUME
    )

    horizon = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    horizon_df = channels.withColumn("call_date", explode(horizon)).join(
        daily_volume, ["canal", "call_date"], "left"
    )
    return horizon_df.select(
        "canal",
        "call_date",
        (col("level") * 7 * weekday_share * seasonal_factor).alias("forecast_volume"),
        zero_if_null("volume").alias("actual_volume"),
    )
