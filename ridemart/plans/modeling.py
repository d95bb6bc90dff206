"""Daily demand models: how ride volume moves with weather and the calendar, and forecasts of it.

Both models work on one row per day.  Ride counts per day are a distributed aggregate over the
clean rides; the daily design matrix has one row per calendar day, so it stays small however
many rides there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.relational import join_dimension
from ridemart.plans.analytics import ride_date_bounds
from ridemart.plans.star import Star
from ridemart.plans.warehouse import warehouse_star

# Regression terms after the intercept, in output order.
REGRESSION_TERMS = [
    "temperature_mean",
    "rain_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
    "is_weekend",
    "is_national_holiday",
]
WEATHER_MEASURES = [
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "shortwave_radiation_sum",
    "weather_code",
]


def daily_design(star: Star) -> DataFrame:
    """One row per day between the first and last ride date that has complete weather and a
    calendar row: the weather measures (as doubles), calendar flags and the day's ride count."""
    lo, hi = ride_date_bounds(star)
    complete = F.lit(True)
    for m in WEATHER_MEASURES:
        complete = complete & ~F.isnan(m)
    weather = star.silver_weather.where(F.col("date").between(F.lit(lo), F.lit(hi)) & complete)
    days = join_dimension(weather, star.silver_holidays, "date")
    counts = star.silver_trips.groupBy(F.col("ride_date").alias("date")).agg(F.count("*").alias("rides"))
    joined = join_dimension(days, counts, "date", "left")
    return joined.select(
        "date",
        *[F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES],
        "is_weekend",
        "is_national_holiday",
        "is_new_york_holiday",
        F.month("date").alias("month"),
        F.coalesce("rides", F.lit(0)).cast("double").alias("rides"),
    )


def least_squares(design: DataFrame, terms: list[str], target: str) -> list[float]:
    """Ordinary least squares through the normal equations.

    X'X and X'y are sums over the rows, computed by one Spark aggregation (partial sums on
    every partition); only the (k+1) x (k+1) system reaches the driver.
    """
    cols = ["_one", *terms]
    x = design.select(F.lit(1.0).alias("_one"), *[F.col(t).cast("double").alias(t) for t in terms], F.col(target).cast("double").alias("_y"))
    sums = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            sums.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        sums.append(F.sum(F.col(a) * F.col("_y")).alias(f"xy_{a}"))
    row = x.agg(*sums).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(cols):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{a}_{cols[j]}"] or 0.0
        xty[i] = row[f"xy_{a}"] or 0.0
    return list(np.linalg.solve(xtx, xty))


def weather_effect_regression(star: Star) -> DataFrame:
    """Least-squares coefficients of daily rides on weather, weekend and national holiday."""
    coefficients = least_squares(daily_design(star), REGRESSION_TERMS, "rides")
    terms = ["intercept", *REGRESSION_TERMS]
    spark = star.silver_trips.sparkSession
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, coefficients)], "term string, coefficient double")


def weather_effect_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression of daily ride volume on weather and calendar over the warehouse."""
    return weather_effect_regression(warehouse_star(spark, data_dir))


# Features of the demand forecaster.
DEMAND_FEATURES = [
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "shortwave_radiation_sum",
    "is_weekend",
    "is_national_holiday",
    "is_new_york_holiday",
    "month",
]

# Share of the most recent days held out for evaluation.
HOLDOUT_SHARE = 0.2


def split_by_date(design: DataFrame, holdout_share: float = HOLDOUT_SHARE):
    """Chronological split: the most recent share of days is held out (forecasting never
    trains on days after the ones it predicts)."""
    dates = design.agg(F.percentile_approx("date", 1.0 - holdout_share, 10_000).alias("cut")).first()["cut"]
    return design.where(F.col("date") < F.lit(dates)), design.where(F.col("date") >= F.lit(dates))


def daily_demand_model(star: Star, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted forecaster of daily rides and score the held-out recent days.

    Returns one row per held-out day with the actual and forecast ride counts and, for
    comparison, the naive forecast (mean daily rides of the training days).
    """
    design = daily_design(star).withColumn("is_weekend", F.col("is_weekend").cast("double")).cache()
    train, test = split_by_date(design)
    assembler = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features")
    model = Pipeline(
        stages=[assembler, GBTRegressor(featuresCol="features", labelCol="rides", maxIter=60, maxDepth=4, seed=seed)]
    ).fit(train)
    baseline = train.agg(F.avg("rides")).first()[0]
    scored = model.transform(test)
    return scored.select(
        F.col("date").alias("ride_date"),
        F.col("rides").cast("bigint").alias("actual_rides"),
        F.col("prediction").alias("forecast_rides"),
        F.lit(baseline).cast("double").alias("naive_forecast_rides"),
        F.abs(F.col("prediction") - F.col("rides")).alias("abs_error"),
    ).orderBy("ride_date")


def daily_demand_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand forecast for the most recent held-out days of the warehouse."""
    return daily_demand_model(warehouse_star(spark, data_dir))
