"""Daily revenue forecasting using a linear trend with day-of-week and month seasonality."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    datediff,
    dayofweek,
    greatest,
    lit,
    sqrt,
)

from tallyhouse.functions.money import cents_to_double
from tallyhouse.plans.lineage import checkpoint

# Just enough regularisation for a unique fit: the one-hot weekday and month features are collinear.
RIDGE_PENALTY = 0.01


def forecast_revenue(
    sales: DataFrame, first_day: date, last_day: date, days: int = 28
) -> DataFrame:
    """Train on sales from `first_day` to `last_day` and forecast revenue for the next `days` days.

    Returns one row per `order_day` with the `actual` revenue, the historical mean as a `baseline`
    and the `forecast`. The regression is fitted to the square root of revenue, which reduces the
    influence of outlier orders and lets weekday effects grow with the revenue level.
    """
    training_days = (last_day - first_day).days + 1
    day, day_index = col("order_day"), col("id")
    daily_revenue = (
        sales.filter(day.between(first_day, last_day + timedelta(days)))
        .groupBy(datediff(day, lit(first_day)).alias("id"))
        .agg(F.sum("cents").alias("cents"))
    )
    features = array(
        day_index / training_days,
        *((dayofweek(day) == weekday).cast("double") for weekday in range(1, 8)),
        *((F.month(day) == month).cast("double") for month in range(1, 13)),
    )
    date_spine = sales.sparkSession.range(training_days + days, numPartitions=1)
    # Safe to broadcast: the filter above limits daily revenue to one row per day of the date spine.
    series = checkpoint(
        date_spine.join(broadcast(daily_revenue), "id", "left")
        .fillna({"cents": 0})
        .withColumn("order_day", date_add(lit(first_day), day_index.cast("int")))
        .withColumn("features", array_to_vector(features))
    )

    amount = cents_to_double(col("cents"))
    history = series.filter(day_index < training_days)
    baseline = history.agg(F.sum("cents")).first()[0] / (100 * training_days)
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        history.withColumn("label", sqrt(greatest(amount, lit(0.0))))
    )
    return model.transform(series.filter(day_index >= training_days)).select(
        day,
        amount.alias("actual"),
        lit(baseline).alias("baseline"),
        F.round(greatest("prediction", lit(0.0)) ** 2, 2).alias("forecast"),
    )
