"""Chance quality of goals for which none was recorded.

Feeds record expected goals only from 1990 on, and not for every goal. A
linear regression over what a goal record says of its shot fills the rest, so
that decades can be compared.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.plans.football import distinct_goals
from bandwise.plans.segments import GOAL_COLUMNS
from bandwise.sources.tables import Tables

LOWEST, HIGHEST = 0.01, 0.99
#: Estimate when no record to learn from has expected goals: about the quality of a shot in open play.
WITHOUT_RECORDS = 0.1


def shot_features() -> dict[str, Column]:
    """What a goal record says of its shot; each gap is a feature of its own, as gaps are not random."""
    minute = F.when(F.col("minute").between(1, 120), F.col("minute"))
    return {
        "is_penalty": F.coalesce("penalty", F.lit(False)), "penalty_unknown": F.col("penalty").isNull(),
        "is_own_goal": F.coalesce("own_goal", F.lit(False)), "own_goal_unknown": F.col("own_goal").isNull(),
        "progress": F.coalesce(minute / 90, F.lit(0.5)), "minute_unknown": minute.isNull(),
        "extra_time": F.coalesce(minute > 90, F.lit(False)),
    }


def expected_goals_backfill(goals: DataFrame, learn_before: str = "2016-01-01") -> DataFrame:
    """Goal records without expected goals, or from ``learn_before`` on, with an estimate.

    Only older records with expected goals are learnt from. The estimate is
    never null and lies between ``LOWEST`` and ``HIGHEST``.
    """
    features = {name: value.cast("double") for name, value in shot_features().items()}
    records = VectorAssembler(inputCols=list(features), outputCol="shot").transform(
        distinct_goals(goals).withColumns(features))
    learnt = F.col("expected_goals").isNotNull() & (F.col("date") < F.lit(learn_before).cast("date"))
    known = records.where(learnt).select("shot", F.col("expected_goals").cast("double").alias("quality"))
    asked = records.where(~learnt)
    if known.isEmpty():
        return asked.select(*GOAL_COLUMNS, F.lit(WITHOUT_RECORDS).alias("estimate"))
    model = LinearRegression(featuresCol="shot", labelCol="quality", regParam=1e-6).fit(known)
    return model.transform(asked).select(
        *GOAL_COLUMNS, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "prediction")).alias("estimate"))


def expected_goals_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_goals_backfill(Tables(spark, data_dir).goals)
