"""Expected points of riders, learned from past editions of races."""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.ml import Pipeline
from pyspark.ml.feature import VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.operators.favorites import FEATURES, GROUP, RACE
from gruppetto.session import materialize

#: Keeps weights finite where features say the same.
REGULARIZATION = 0.001
#: Digits to which expected points are told apart; sums in another order differ less.
DIGITS = 6
#: Riders whose races one task compares; every feature sorts them once more.
TASK_RIDERS = 50_000


def _standing(feature: str) -> list[Column]:
    """Share of the race's other riders with a lower value, from 0 to 1, its square, and whether the value is missing."""
    race = Window.partitionBy(*GROUP)
    missing = F.count("*").over(race) - F.count(feature).over(race)
    below = F.rank().over(race.orderBy(F.asc_nulls_first(feature))) - 1 - missing
    share = F.coalesce(F.try_divide(below, F.count(feature).over(race) - 1), F.lit(0.0))
    share = F.when(F.col(feature).isNull(), 0.0).otherwise(share)
    return [share.alias(f"{feature}_share"), (share * share).alias(f"{feature}_square"),
            F.col(feature).isNull().cast("double").alias(f"{feature}_missing")]


def _compared(riders: DataFrame, *others: str) -> DataFrame:
    """``riders`` with their features compared within each race, as one vector ``features``."""
    inputs = [column for feature in FEATURES for column in _standing(feature)]
    riders = materialize(riders)
    tasks = max(riders.sparkSession.sparkContext.defaultParallelism, ceil(riders.count() / TASK_RIDERS))
    compared = riders.repartition(tasks, *GROUP).select(*GROUP, *others, *inputs)
    names = [c for c in compared.columns if c not in (*GROUP, *others)]
    return VectorAssembler(inputCols=names, outputCol="features").transform(compared).select(*GROUP, *others, "features")


def learned_ratings(past: DataFrame, typed: DataFrame) -> DataFrame:
    """What every rider of a startlist may be expected to earn, and their order within the race.

    ``past`` holds riders of past editions with their features and ``race_points``; ``typed`` is
    the typed startlist.  A race learns from all editions before its year and from nothing
    later; with none, its riders expect null and rank by id.  Points are taken to grow
    exponentially with a weighted sum of how the rider's ranks and form compare with the race's
    other riders (Poisson regression), so they are never negative and stay finite for any input.
    Missing features have weights of their own.  A rider listed twice takes the higher value.

    There is one model for each year with startlists; only its weights reach the driver.
    """
    known = materialize(_compared(past.distinct(), "race_points").where("race_points is not null").withColumn(
        "points", F.greatest("race_points", F.lit(0)).cast("double")))
    riders = materialize(_compared(typed.where("valid"), "rider_id").withColumn("event_year", F.year("event_date")))
    rated = riders.select(*RACE, "rider_id", F.lit(None).cast("double").alias("expected_points")).limit(0)
    for (year,) in sorted(riders.select("event_year").distinct().collect()):
        rated = rated.union(_expected(known.where(F.col("event_date") < F.lit(dt.date(year, 1, 1))),
                                      riders.where(F.col("event_year") == year)))
    best = rated.groupBy(*RACE, "rider_id").agg(F.max("expected_points").alias("expected_points"))
    order = Window.partitionBy(*RACE).orderBy(F.desc_nulls_last("expected_points"), "rider_id")
    return best.withColumn("rank", F.row_number().over(order))


def _expected(known: DataFrame, riders: DataFrame) -> DataFrame:
    most = known.agg(F.max("points")).first()[0]
    if not most:  # nothing to learn from, or nobody ever earned a point
        return riders.select(*RACE, "rider_id", F.lit(most).cast("double"))
    varying = VarianceThresholdSelector(featuresCol="features", outputCol="varying")
    poisson = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="varying", labelCol="points",
                                          regParam=REGULARIZATION)
    return Pipeline(stages=[varying, poisson]).fit(known).transform(riders).select(*RACE, "rider_id", F.round("prediction", DIGITS))
