"""Daily active user forecasting with a linear trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.filters import before, filter_recent_days
from inktrail.operators.reports import count_daily_active_users


def forecast_daily_active_users(
    events: DataFrame, as_of: date, history_days: int = 90, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily active users for the `horizon_days` after `as_of`, clipped at zero.

    The model has one intercept per weekday and a shared slope, fitted by least squares. Days with
    no activity count as zero. The fit has a closed form: the slope is the pooled within-weekday
    covariance divided by the pooled variance, and each weekday's line passes through its means.
    """
    if history_days <= 7:
        raise ValueError(
            "A slope and seven weekday levels need more than seven days of history"
        )

    history = before(
        filter_recent_days(events, as_of, history_days), as_of + timedelta(days=1)
    )
    daily_counts = count_daily_active_users(history).select(
        F.datediff("event_date", F.lit(as_of)), "dau"
    )
    calendar = events.sparkSession.range(
        1 - history_days, horizon_days + 1, numPartitions=1
    )
    daily_series = (
        calendar.select(F.col("id").cast("int").alias("day"), F.lit(0).alias("dau"))
        .union(daily_counts)
        .groupBy("day")
        .agg(F.when(F.col("day") <= 0, F.sum("dau")).alias("dau"))
    )
    forecast_date = F.date_add(F.lit(as_of), F.col("day"))
    weekday_stats = daily_series.groupBy(F.weekday(forecast_date)).agg(
        F.regr_avgx("dau", "day").alias("mean_day"),
        F.regr_avgy("dau", "day").alias("mean_dau"),
        F.regr_sxy("dau", "day").alias("covariation"),
        F.regr_sxx("dau", "day").alias("variation"),
        F.collect_list(F.when(F.col("day") > 0, F.col("day"))).alias("days_ahead"),
    )
    slope = weekday_stats.agg(F.sum("covariation") / F.sum("variation")).scalar()
    prediction = F.col("mean_dau") + slope * (F.col("day") - F.col("mean_day"))
    return (
        weekday_stats.withColumn("day", F.explode("days_ahead"))
        .select(
            forecast_date.alias("forecast_date"),
            F.greatest(prediction, F.lit(0.0)).alias("dau_forecast"),
        )
        .orderBy("forecast_date")
    )
