"""How well rating profiles foretold the points that riders then earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACE = ["event_id", "event_year"]
PROFILES = {"gc": "gc_score", "classic": "classic_score", "sprinter": "sprinter_score",
            "stage_form": "stage_form_score", "combined": "combined_score"}
TOP = 15


def _mean_rank(value: str) -> Column:
    """Rank within a race and profile; equal values share the mean of their ranks."""
    group = Window.partitionBy(*RACE, "profile")
    return F.rank().over(group.orderBy(value)) + (F.count("*").over(Window.partitionBy(*RACE, "profile", value)) - 1) / 2


def score_backtest(scored: DataFrame, summary: DataFrame) -> DataFrame:
    """Rank correlation of scores and points, and what the best-scored riders earned of the
    most that as many riders could, for every race and profile.

    ``scored`` holds the profile scores of startlist riders, ``summary`` the riders' points by stage.
    A rider with several scores takes the highest.  The correlation is null for fewer than two
    riders or where one side doesn't vary.  The windows cover one race's startlist.
    """
    points = summary.groupBy(*RACE, "rider_id").agg(F.sum("stage_points").alias("points"))
    rated = scored.select(*RACE, "rider_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("profile"), F.col(column).alias("score")) for name, column in PROFILES.items()]))).where(
        "score is not null").groupBy(*RACE, "profile", "rider_id").agg(F.max("score").alias("score"))
    both = (rated.join(summary.select(*RACE).distinct(), RACE, "left_semi").join(points, [*RACE, "rider_id"], "left")
            .withColumn("points", F.coalesce("points", F.lit(0))))
    group = Window.partitionBy(*RACE, "profile")
    placed = both.select(
        "*", _mean_rank("score").alias("by_score"), _mean_rank("points").alias("by_points"),
        F.row_number().over(group.orderBy(F.desc("score"), "rider_id")).alias("nth_score"),
        F.row_number().over(group.orderBy(F.desc("points"))).alias("nth_points"))
    varies = (F.min("score") < F.max("score")) & (F.min("points") < F.max("points"))
    most = F.sum(F.when(F.col("nth_points") <= TOP, F.col("points")))
    return placed.groupBy(*RACE, "profile").agg(
        F.count("*").alias("n_riders"),
        F.when(varies, F.try_divide(F.covar_pop("by_score", "by_points"), F.stddev_pop("by_score") * F.stddev_pop("by_points")))
        .alias("rank_correlation"),
        F.when(most != 0, F.sum(F.when(F.col("nth_score") <= TOP, F.col("points"))) / most).alias("top_share"))
