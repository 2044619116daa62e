"""How late and corrected deliveries change what the reports say.

Goal records that name a wrong day get their match back, every match gets the
time from which its goals and its score agree, and two runs of the segment
report are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.columns import decade_of
from bandwise.operators.range_join import range_join
from bandwise.operators.sizing import broadcast_if_small
from bandwise.plans.football import (GOAL_RECORDS_SQL, MATCH_KEY, RESULT_ORDER, SEGMENT_BOUNDS_SQL, competition_lookup,
                                     distinct_goals, segment_dimension)
from bandwise.plans.scorers import side_goals
from bandwise.plans.segments import GOAL_COLUMNS
from bandwise.sources.tables import Tables


def goal_match_repair(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Every goal record with the day of its match, which may be one day off.

    A record without a match on its own day takes the match of the same sides
    one day before or after, if only one of these days has one. Each match is
    offered to three days first, so one join on the full key finds everything.
    """
    offset = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    offered = results.select(*MATCH_KEY).distinct().withColumn("offset", offset).select(
        F.date_add("date", F.col("offset")).alias("date"), "home_team", "away_team",
        F.col("date").alias("match_day"), "offset")
    other = F.col("offset") != 0
    days = offered.groupBy(*MATCH_KEY).agg(
        F.bool_or(~other).alias("exact"), F.count_if(other).alias("near"),
        F.max(F.when(other, F.col("match_day"))).alias("near_day"))
    status = F.when(F.col("exact"), "exact").when(F.col("near") == 1, "repaired") \
        .when(F.col("near") == 2, "ambiguous").otherwise("no_match")
    return distinct_goals(goals).join(days, MATCH_KEY, "left").withColumn("status", status).select(
        *GOAL_COLUMNS, F.when(F.col("status") == "exact", F.col("date"))
        .when(F.col("status") == "repaired", F.col("near_day")).alias("match_date"), "status")


def goal_match_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return goal_match_repair(t.goals, t.results)


GOAL_MATCH_REPAIR_SQL = "WITH" + GOAL_RECORDS_SQL + """,
k AS (SELECT DISTINCT date, home_team, away_team FROM match_results)
SELECT g.*,
       CASE WHEN e.date IS NOT NULL THEN g.date
            WHEN b.date IS NULL OR a.date IS NULL THEN coalesce(b.date, a.date) END AS match_date,
       CASE WHEN e.date IS NOT NULL THEN 'exact' WHEN b.date IS NOT NULL AND a.date IS NOT NULL THEN 'ambiguous'
            WHEN b.date IS NOT NULL OR a.date IS NOT NULL THEN 'repaired' ELSE 'no_match' END AS status
FROM goal_records g
LEFT JOIN k e ON e.date = g.date AND e.home_team = g.home_team AND e.away_team = g.away_team
LEFT JOIN k b ON b.date = g.date - 1 AND b.home_team = g.home_team AND b.away_team = g.away_team
LEFT JOIN k a ON a.date = g.date + 1 AND a.home_team = g.home_team AND a.away_team = g.away_team"""


def match_completion_times(goals: DataFrame, results: DataFrame) -> DataFrame:
    """When each match's delivered goals first agreed with its delivered score.

    Deliveries are summed per match and arrival time before a window walks
    them in order, so repeated deliveries do not make a match large.
    """
    scores = results.select(*MATCH_KEY, "loaded_at", F.struct(*RESULT_ORDER[1:]).alias("score"))
    records = distinct_goals(goals).select(*MATCH_KEY, "loaded_at", side_goals("home_team").alias("home"),
                                           side_goals("away_team").alias("away"))
    arrivals = scores.unionByName(records, allowMissingColumns=True).groupBy(*MATCH_KEY, "loaded_at").agg(
        F.max("score").alias("score"), F.coalesce(F.sum("home"), F.lit(0)).alias("home"),
        F.coalesce(F.sum("away"), F.lit(0)).alias("away"))
    so_far = Window.partitionBy(*MATCH_KEY).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    states = arrivals.select(
        *MATCH_KEY, "loaded_at", F.col("score").isNotNull().alias("has_score"),
        F.last("score", ignorenulls=True).over(so_far).alias("current"),
        F.sum("home").over(so_far).alias("home"), F.sum("away").over(so_far).alias("away"))
    agree = (F.col("current.home_score") == F.col("home")) & (F.col("current.away_score") == F.col("away"))
    return states.groupBy(*MATCH_KEY).agg(
        F.min(F.when(F.col("has_score"), F.col("loaded_at"))).alias("first_result_at"),
        F.min(F.when(agree, F.col("loaded_at"))).alias("complete_at")).where("first_result_at is not null")


def match_completion_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return match_completion_times(t.goals, t.results)


MATCH_COMPLETION_TIMES_SQL = "WITH" + GOAL_RECORDS_SQL + """,
t AS (SELECT date, home_team, away_team, loaded_at AS at FROM match_results
      UNION SELECT date, home_team, away_team, loaded_at FROM goalscorers),
s AS (SELECT t.*, r.home_score, r.away_score, row_number() OVER (
        PARTITION BY t.date, t.home_team, t.away_team, t.at
        ORDER BY r.loaded_at DESC, r.home_score DESC NULLS LAST, r.away_score DESC NULLS LAST) AS n
      FROM t JOIN match_results r ON r.date = t.date AND r.home_team = t.home_team
       AND r.away_team = t.away_team AND r.loaded_at <= t.at),
c AS (SELECT s.date, s.home_team, s.away_team, s.at, s.home_score, s.away_score,
             coalesce(sum(CASE WHEN g.team = g.home_team THEN g.goals END), 0) AS h,
             coalesce(sum(CASE WHEN g.team = g.away_team THEN g.goals END), 0) AS a
      FROM s LEFT JOIN goal_records g ON g.date = s.date AND g.home_team = s.home_team
       AND g.away_team = s.away_team AND g.loaded_at <= s.at
      WHERE s.n = 1 GROUP BY ALL)
SELECT r.date, r.home_team, r.away_team, r.first_result_at, min(c.at) AS complete_at
FROM (SELECT date, home_team, away_team, min(loaded_at) AS first_result_at FROM match_results GROUP BY ALL) r
LEFT JOIN c ON c.date = r.date AND c.home_team = r.home_team AND c.away_team = r.away_team
           AND c.home_score = c.h AND c.away_score = c.a
GROUP BY ALL"""


def segment_report_revisions(goals: DataFrame, results: DataFrame, competitions: DataFrame, segments: DataFrame,
                             before: str = "2017-01-01", after: str = "2018-01-01") -> DataFrame:
    """Segment totals that differ between the report runs of two days (00:00 UTC).

    Both runs read the feeds once: every match carries its tournament as of
    either day, and every minute of it the goals known by then.
    """
    known = {name: F.col("loaded_at") < F.lit(f"{day} 00:00:00Z").cast("timestamp")
             for name, day in (("before", before), ("after", after))}
    either = known["before"] | known["after"]
    record = F.struct(*RESULT_ORDER[:RESULT_ORDER.index("tournament") + 1])
    matches = results.where(either).groupBy(*MATCH_KEY).agg(
        *[F.max(F.when(seen, record)).alias(name) for name, seen in known.items()])
    minutes = distinct_goals(goals.where(either)).groupBy(*MATCH_KEY, "minute").agg(
        *[F.sum(F.when(seen, F.col("goals"))).alias(f"goals_{name}") for name, seen in known.items()])
    runs = F.array(*[F.struct(F.col(name).getField("tournament").alias("tournament"), *[
        F.when(F.lit(name == run), F.col(f"goals_{run}")).alias(f"goals_{run}") for run in known]) for name in known])
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("goals_before", "goals_after")]
    changes = minutes.join(matches, MATCH_KEY).select("date", "minute", F.inline(runs)) \
        .groupBy("tournament", decade_of("date").alias("decade"), "minute").agg(*totals) \
        .join(broadcast_if_small(competition_lookup(competitions)), "tournament")
    return range_join(changes, segment_dimension(segments), "minute", "lower_bound", "upper_bound") \
        .groupBy("competition", "decade", "segment").agg(*totals).where("goals_before <> goals_after")


def segment_report_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return segment_report_revisions(t.goals, t.results, t.competitions, t.segments)


SEGMENT_REPORT_REVISIONS_SQL = "WITH" + SEGMENT_BOUNDS_SQL + """,
runs AS (SELECT unnest([TIMESTAMPTZ '2017-01-01 00:00:00+00', TIMESTAMPTZ '2018-01-01 00:00:00+00']) AS run),
r AS (SELECT run, m.*, row_number() OVER (
        PARTITION BY run, date, home_team, away_team
        ORDER BY loaded_at DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST,
                 tournament DESC NULLS LAST) AS n
      FROM match_results m JOIN runs ON m.loaded_at < run),
g AS (SELECT DISTINCT run, s.* FROM goalscorers s JOIN runs ON s.loaded_at < run),
l AS (SELECT DISTINCT tournament, competition FROM tournament_competitions),
t AS (SELECT l.competition, CAST(year(g.date) - year(g.date) % 10 AS INTEGER) AS decade, b.segment,
             CAST(coalesce(sum(g.goals) FILTER (year(g.run) = 2017), 0) AS BIGINT) AS goals_before,
             CAST(coalesce(sum(g.goals) FILTER (year(g.run) = 2018), 0) AS BIGINT) AS goals_after
      FROM g JOIN r ON r.run = g.run AND r.date = g.date AND r.home_team = g.home_team
                   AND r.away_team = g.away_team AND r.n = 1
      JOIN l ON l.tournament = r.tournament
      JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound GROUP BY ALL)
SELECT * FROM t WHERE goals_before <> goals_after"""
