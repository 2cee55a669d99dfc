"""Forecast daily revenue using a linear trend and day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import epoch_day
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.sizing import materialize
from smeltery.plans.sales.model import (
    read_shop_tables,
    build_weighted_sales,
    weighted_value,
)
from smeltery.plans.sales.rules import FRAUD_CONDITION, SILVER_RULES

DAYS_PER_WEEK = 7


def weekday_trend_forecast(
    daily_revenue: DataFrame, series_col: str, horizon_days: int = 14
) -> DataFrame:
    """Fit ``revenue = slope * day + weekday intercept`` to each series and forecast ``horizon_days`` ahead.

    ``daily_revenue`` must contain ``series_col``, an epoch ``day`` and ``revenue``. The history spans the
    date range of all series, with missing days treated as 0. Less than two weeks gives an empty result.
    Least squares has a closed form here: the slope comes from regressing revenue on day within weekdays.
    This needs only eight sums per series, so rows for missing days are never generated.
    """
    first_day, last_day = daily_revenue.agg(F.min("day"), F.max("day")).first()
    if first_day is None or last_day - first_day + 1 < 2 * DAYS_PER_WEEK:
        return daily_revenue.selectExpr(
            series_col, "CAST(NULL AS date) AS date", "CAST(NULL AS double) AS forecast"
        ).limit(0)

    days_by_weekday = [
        range(first_day + offset, last_day + 1, DAYS_PER_WEEK)
        for offset in range(DAYS_PER_WEEK)
    ]
    day_means = [(days[0] + days[-1]) / 2 for days in days_by_weekday]
    sum_of_squares = sum(
        DAYS_PER_WEEK**2 * (len(days) ** 3 - len(days)) / 12 for days in days_by_weekday
    )
    weekday = (F.col("day") - first_day) % DAYS_PER_WEEK
    revenue_means = [
        F.sum(F.when(weekday == offset, F.col("revenue")).otherwise(0)) / len(days)
        for offset, days in enumerate(days_by_weekday)
    ]
    coefficients = daily_revenue.groupBy(series_col).agg(
        (
            F.sum((F.col("day") - F.get(F.lit(day_means), weekday)) * F.col("revenue"))
            / sum_of_squares
        ).alias("slope"),
        F.array(*revenue_means).alias("means"),
    )
    future_days = coefficients.withColumn(
        "day",
        F.explode(F.sequence(F.lit(last_day + 1), F.lit(last_day + horizon_days))),
    )
    forecast = F.get("means", weekday) + F.col("slope") * (
        F.col("day") - F.get(F.lit(day_means), weekday)
    )
    return future_days.select(
        series_col,
        F.date_from_unix_date("day").alias("date"),
        forecast.alias("forecast"),
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next two weeks of daily revenue per category from valid sales, excluding suspected fraud."""
    sales = build_weighted_sales(
        read_shop_tables(spark, data_dir), of_product=["category"]
    )
    valid_sales = sales.filter(
        passes_drop_rules(SILVER_RULES) & ~F.expr(FRAUD_CONDITION)
    )
    grouped_sales = valid_sales.groupBy(
        "category", epoch_day("order_date").alias("day")
    )
    daily_revenue = grouped_sales.agg(F.sum(weighted_value()).alias("revenue"))
    return weekday_trend_forecast(materialize(daily_revenue), "category")
