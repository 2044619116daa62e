"""Approximate aggregates with stated error bounds.

Distinct scorers are counted exactly, as small groups leave a sketch no room
for a collision. Memory per group stays fixed for the others: quantiles of a bounded integer domain use a histogram
(and ``percentile_approx`` otherwise), and heavy-hitter counts are combined
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.plans.football import MATCH_KEY, distinct_goals, matches_from_tables
from bandwise.plans.scorers import SCORER
from bandwise.sources.tables import Tables

# Quantile sketch accuracy: rank error at most n / 10000, well inside 1%.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def approx_distinct_scorers(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct (team, scorer) pairs per competition and decade.

    Scorers are first reduced to distinct (match, team, scorer) rows, then
    joined to the matches; the distinct pairs left are counted. A sketch would
    save memory, but in a group of a dozen scorers a single hash collision is
    already a large error.
    """
    scorers = (distinct_goals(goals).where(F.col("scorer").isNotNull())
               .select(*MATCH_KEY, *SCORER).distinct())
    joined = scorers.join(matches, MATCH_KEY, "inner").select("competition", "decade", *SCORER).distinct()
    return joined.groupBy("competition", "decade").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_scorers"))


def approx_distinct_scorers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_distinct_scorers(t.goals, matches_from_tables(t.results, t.competitions))


def approx_goal_minute_quantiles(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Record count and quartiles and 90th percentile of goal minutes.

    Minutes 1..120 form a bounded domain, so each group is summarised as a
    histogram of at most 120 counts (built with partial aggregation) and a
    quantile is read off its running total: the smallest minute whose
    cumulative count reaches ``q * n``.  That is the exact quantile, well
    inside the allowed 1% rank error, with memory fixed per group.  For an
    unbounded value domain use :func:`approx_quantiles` instead.
    """
    records = distinct_goals(goals).where(F.col("minute").between(1, 120))
    per_key = records.groupBy(*MATCH_KEY, "minute").agg(F.count(F.lit(1)).alias("n"))
    hist = (per_key.join(matches, MATCH_KEY, "inner")
            .groupBy("competition", "decade", "minute").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("competition", "decade")
    running = hist.withColumns({
        "cum": F.sum("n").over(group.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum("n").over(group)})
    return running.groupBy("competition", "decade").agg(
        F.max("total").alias("records"),
        *[F.min(F.when(F.col("cum") >= F.col("total") * q, F.col("minute"))).alias(name)
          for name, q in QUANTILES.items()])


def approx_quantiles(df: DataFrame, group: list[str], value: str, probabilities: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per-group approximate quantiles of any numeric column (rank error n / accuracy)."""
    sketch = F.percentile_approx(value, list(probabilities.values()), accuracy)
    summary = df.groupBy(*group).agg(F.count(value).alias("records"), sketch.alias("_q"))
    return summary.select(*group, "records",
                          *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])


def approx_goal_minute_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_goal_minute_quantiles(t.goals, matches_from_tables(t.results, t.competitions))


def approx_top_scorers(goals: DataFrame, support: float = 0.001) -> DataFrame:
    """Scorers holding at least ``support`` of all non-own-goal scorer rows.

    The count per scorer is exact: Spark's aggregate combines each map
    task's rows per scorer before the shuffle and spills when a task's
    table outgrows memory, so even a scorer with a third of all rows never
    sits whole in one task.  An exact count is within any stated error.
    """
    rows = goals.where(F.col("scorer").isNotNull() & ~F.coalesce(F.col("own_goal"), F.lit(False)))
    counts = rows.groupBy(*SCORER).agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.select(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= total * F.lit(support))


def approx_top_scorers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_scorers(Tables(spark, data_dir).goals)
