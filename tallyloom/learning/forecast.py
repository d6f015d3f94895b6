"""Forecast monthly spending per category.

A single category's history is short and noisy, but trend and seasonality are shared by all. The
total is therefore extrapolated with a robust trend and last year's seasonal factor, then allocated
by each category's recent share, measured from its first month with spending. All categories fall
back to the historical mean unless the trend forecast clearly beats it in a backtest on the last
months of the history. An individual category also falls back if it has no stable share or its
trend forecast performed clearly worse.
"""

import sys
from itertools import combinations
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    get,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from tallyloom.functions.amounts import is_charge, sum_or_zero
from tallyloom.functions.dates import period_to_month_index, month_index_to_period
from tallyloom.functions.evaluation import let
from tallyloom.sources.scratch import materialize

_SEASON_MONTHS = 12
# For fitting and backtesting, cap each month at this multiple of its category's median month.
_OUTLIER_FACTOR = 4
# The trend forecast is used only if its error is below this fraction of the mean forecast's error.
_REQUIRED_GAIN = 0.9
# Per-category backtests are noisy, so a category falls back to the mean only when its trend error
# exceeds this multiple of the mean forecast's error.
_MAX_ERROR_RATIO = 2


def forecast_spending(
    ledger: DataFrame, first_period: str, history_months: int, horizon: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per category for ``horizon`` months after the history."""
    if not 0 < horizon <= min(_SEASON_MONTHS, history_months - 2):
        raise ValueError(
            "the horizon must be 1 to 12 months, and the history two months longer"
        )
    first_month = period_to_month_index(lit(first_period))
    offset = period_to_month_index(col("settlement_period")) - first_month
    monthly_sums = [
        sum_or_zero(when(col("offset") == month, col("spent")))
        for month in range(history_months + horizon)
    ]
    series = materialize(
        ledger.filter(is_charge(col("value")) & col("category").isNotNull())
        .groupBy("category", "settlement_period")
        .agg(F.sum("value").alias("spent"), offset.alias("offset"))
        .groupBy("category")
        .agg(array(*monthly_sums).alias("spent"))
        .filter(array_max(F.slice("spent", 1, history_months)) > 0)
    )

    active_months = F.filter(
        F.slice("spent", 1, history_months), lambda spent: spent > 0
    )
    cap = _OUTLIER_FACTOR * _median(active_months)
    series = series.withColumn(
        "usual", transform("spent", lambda spent: least(spent, cap))
    )
    totals = series.agg(
        array(*[sum_or_zero(col("usual")[month]) for month in range(history_months)])
    ).first()[0]

    train_months = history_months - horizon
    errors = [
        _absolute_error(forecasts, train_months)
        for forecasts in (
            _trend_forecast(totals[:train_months], horizon),
            _mean_forecast(train_months, horizon),
        )
    ]
    series = series.withColumn("errors", array(*errors))
    trend_error = col("errors")[0]
    mean_error = col("errors")[1]
    trend_beats_mean = sum_or_zero(trend_error) < _REQUIRED_GAIN * sum_or_zero(
        mean_error
    )
    use_trend = (trend_error <= _MAX_ERROR_RATIO * mean_error) & series.agg(
        trend_beats_mean
    ).first()[0]
    candidates = zip(
        _trend_forecast(totals, horizon),
        _mean_forecast(history_months, horizon),
        strict=True,
    )
    forecasts = [when(use_trend, trend).otherwise(mean) for trend, mean in candidates]

    month = col("step") + history_months
    return series.select(
        "*", posexplode(array(*forecasts)).alias("step", "forecast")
    ).select(
        "category",
        month_index_to_period(first_month + month).alias("settlement_period"),
        get("spent", month).alias("actual"),
        least("forecast", lit(sys.float_info.max)).alias("forecast"),
    )


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        lower = shiftright(size(sorted_values) - 1, 1)
        upper = shiftright(size(sorted_values), 1)
        return get(sorted_values, lower) / 2 + get(sorted_values, upper) / 2

    return let(sort_array(values), median_of_sorted)


def _absolute_error(forecasts: list[Column], train_months: int) -> Column:
    return sum(
        F.abs(value - col("usual")[train_months + step])
        for step, value in enumerate(forecasts)
    )


def _mean_forecast(train_months: int, horizon: int) -> list[Column]:
    """Return a constant forecast equal to the mean of the first ``train_months`` months."""
    total = aggregate(
        F.slice("spent", 1, train_months), lit(0.0), lambda acc, x: acc + x
    )
    return [total / train_months] * horizon


def _trend_forecast(totals: list[float], horizon: int) -> list[Column]:
    """Forecast the months after ``totals`` as each category's share of the extrapolated total."""
    train_months = len(totals)
    recent_months = [month for month in range(train_months) if totals[month] > 0][
        -_SEASON_MONTHS:
    ]
    if len(recent_months) < 2:
        return _mean_forecast(train_months, horizon)
    first_active = array_position(transform("spent", lambda spent: spent > 0), True) - 1
    months = F.filter(lit(recent_months), lambda month: month >= first_active)
    share = _median(
        transform(months, lambda month: col("spent")[month] / lit(totals)[month])
    )
    candidates = zip(
        _extrapolate_totals(totals, horizon),
        _mean_forecast(train_months, horizon),
        strict=True,
    )
    return [
        when(share > 0, share * total).otherwise(mean) for total, mean in candidates
    ]


def _extrapolate_totals(totals: list[float], horizon: int) -> list[float]:
    """Extrapolate a series with a Theil-Sen trend, scaled by last year's seasonal factors."""
    points = [(month, total) for month, total in enumerate(totals) if total > 0]
    slope = median(
        (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
    )
    intercept = median(total - slope * month for month, total in points)

    def trend(month: int) -> float:
        return max(intercept + slope * month, 0.0)

    def seasonal_factor(month: int) -> float:
        if month < 0 or totals[month] == 0 or trend(month) == 0:
            return 1.0
        return min(max(totals[month] / trend(month), 0.5), 2.0)

    return [
        trend(m) * seasonal_factor(m - _SEASON_MONTHS)
        for m in range(len(totals), len(totals) + horizon)
    ]
