"""Minute segment reports: how goals spread over the time segments of a match.

Plan shape shared by the aggregated reports: goal records are deduplicated
(partial aggregation, so repeated deliveries collapse before the shuffle),
pre-aggregated per match key and minute, joined to the matches by key,
re-aggregated per group and minute (a table whose size is bounded by groups
times distinct minutes, not by goals), and only then range-joined to the
segments.  The range join therefore never touches per-goal rows, and sums
over (goal, segment) pairs equal sums over minute totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.columns import decade_of, filter_min, recode, truncated_ratio_expr
from bandwise.operators.range_join import range_join
from bandwise.operators.sums import grouped_sums
from bandwise.plans.football import (GOAL_RECORDS_SQL, MATCH_KEY, MATCHES_SQL, SEGMENT_BOUNDS_SQL,
                                     distinct_goals, matches_from_tables, segment_dimension)
from bandwise.sources.tables import Tables

GOAL_COLUMNS = ["date", "home_team", "away_team", "team", "scorer", "minute", "own_goal",
                "penalty", "goals", "expected_goals", "loaded_at"]

# Flagship report settings: decades before 1950 are left out and one
# competition spelling is merged into the other after aggregation.
MIN_DECADE = 1950
COMPETITION_RECODES = {"African": "Africa"}
REPORT_COLUMNS = ["Competition", "Segment", "Decade", "Total Goals", "Expected number of Goals"]


def _minute_totals(goal_records: DataFrame, group: list[str], measures: dict[str, Column]) -> DataFrame:
    return goal_records.groupBy(*group, "minute").agg(*[c.alias(n) for n, c in measures.items()])


def _by_segment(minute_totals: DataFrame, segments: DataFrame) -> DataFrame:
    return range_join(minute_totals, segment_dimension(segments), "minute", "lower_bound", "upper_bound")


def _match_minute_totals(goal_records: DataFrame, matches: DataFrame,
                         measures: dict[str, Column], rollup: dict[str, Column]) -> DataFrame:
    """Per (competition, decade, minute) totals of goal records joined to matches."""
    per_key = _minute_totals(goal_records, MATCH_KEY, measures)
    joined = per_key.join(matches, MATCH_KEY, "inner")
    return joined.groupBy("competition", "decade", "minute").agg(
        *[c.alias(n) for n, c in rollup.items()])


# ---------------------------------------------------------------- dimension

def segment_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_dimension(Tables(spark, data_dir).segments)


SEGMENT_DIMENSION_SQL = "WITH" + SEGMENT_BOUNDS_SQL + "\nSELECT * FROM bounds"


# ------------------------------------------------------- per-goal assignment

def goal_segment_assignment(goals: DataFrame, segments: DataFrame) -> DataFrame:
    """Every goal row paired with every segment whose range holds its minute."""
    joined = range_join(goals, segment_dimension(segments), "minute", "lower_bound", "upper_bound")
    return joined.select(*GOAL_COLUMNS, "segment", "lower_bound", "upper_bound")


def goal_segment_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return goal_segment_assignment(t.goals, t.segments)


GOAL_SEGMENT_ASSIGNMENT_SQL = "WITH" + SEGMENT_BOUNDS_SQL + """
SELECT g.*, b.segment, b.lower_bound, b.upper_bound
FROM goalscorers g JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound"""


# ----------------------------------------------------------- goals by segment

def goals_by_segment(goals: DataFrame, segments: DataFrame) -> DataFrame:
    """Goal records and goals per segment label over the whole feed."""
    per_minute = _minute_totals(distinct_goals(goals), [],
                                {"n": F.count(F.lit(1)), "g": F.sum("goals")})
    return (_by_segment(per_minute, segments).groupBy("segment")
            .agg(F.sum("n").alias("goal_rows"), F.sum("g").alias("goals")))


def goals_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return goals_by_segment(t.goals, t.segments)


GOALS_BY_SEGMENT_SQL = "WITH" + SEGMENT_BOUNDS_SQL + "," + GOAL_RECORDS_SQL + """
SELECT b.segment, count(*) AS goal_rows, CAST(sum(g.goals) AS BIGINT) AS goals
FROM goal_records g JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound
GROUP BY b.segment"""


# ----------------------------------------------------- match-joined goal totals

def goal_match_join(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Every goal row (repeats kept) with competition and decade of its match.

    Both sides are large, so this is a sort-merge join on the match key;
    adaptive execution splits a key that holds a large share of goal rows.
    """
    return goals.join(matches, MATCH_KEY, "inner").select(*GOAL_COLUMNS, "competition", "decade")


def goal_match_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return goal_match_join(t.goals, matches_from_tables(t.results, t.competitions))


GOAL_MATCH_JOIN_SQL = "WITH" + MATCHES_SQL + """
SELECT g.*, m.competition, m.decade
FROM goalscorers g JOIN matches m USING (date, home_team, away_team)"""


def match_counts(matches: DataFrame) -> DataFrame:
    """Distinct matches per competition and decade (goalless ones included)."""
    return matches.groupBy("competition", "decade").agg(F.count(F.lit(1)).alias("match_count"))


def match_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return match_counts(matches_from_tables(t.results, t.competitions))


MATCH_COUNTS_SQL = "WITH" + MATCHES_SQL + """
SELECT competition, decade, count(*) AS match_count FROM matches GROUP BY competition, decade"""


def segment_goal_sums(goals: DataFrame, matches: DataFrame, segments: DataFrame) -> DataFrame:
    """Goals and expected goals per competition, segment and decade."""
    totals = _match_minute_totals(
        distinct_goals(goals), matches,
        {"g": F.sum("goals"), "xg": F.sum("expected_goals")},
        {"g": F.sum("g"), "xg": F.sum("xg")})
    sums = grouped_sums(_by_segment(totals, segments), ["competition", "segment", "decade"],
                        {"g": "total_goals", "xg": "expected_goals_sum"})
    return sums.withColumn("expected_goals_sum", F.col("expected_goals_sum").cast("decimal(14,2)"))


def segment_goal_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return segment_goal_sums(t.goals, matches_from_tables(t.results, t.competitions), t.segments)


SEGMENT_PAIRS_SQL = MATCHES_SQL + "," + SEGMENT_BOUNDS_SQL + "," + GOAL_RECORDS_SQL + """,
pairs AS (
  SELECT m.competition, m.decade, b.segment, g.*
  FROM goal_records g JOIN matches m USING (date, home_team, away_team)
  JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound
)"""

SEGMENT_GOAL_SUMS_SQL = "WITH" + SEGMENT_PAIRS_SQL + """
SELECT competition, segment, decade, CAST(sum(goals) AS BIGINT) AS total_goals,
       CAST(sum(expected_goals) AS DECIMAL(14,2)) AS expected_goals_sum
FROM pairs GROUP BY competition, segment, decade"""


# ------------------------------------------------------------------ flagship

def goal_segment_report(sums: DataFrame, counts: DataFrame, min_decade: int = MIN_DECADE,
                        recodes: dict[str, str] | None = None) -> DataFrame:
    """Total goals and whole goals per match by competition, segment and decade.

    ``sums`` comes from :func:`segment_goal_sums`, ``counts`` from
    :func:`match_counts`.  The rate truncates toward zero; a group without a
    match count gets a null rate.  The competition recode runs after the
    aggregation, so two spellings stay two rows.
    """
    recodes = COMPETITION_RECODES if recodes is None else recodes
    matches = counts.select(F.col("competition").alias("_competition"), F.col("decade").alias("_decade"), "match_count")
    joined = filter_min(sums, "decade", min_decade).join(
        matches, F.col("competition").eqNullSafe(F.col("_competition")) & (F.col("decade") == F.col("_decade")), "left")
    return joined.select(
        recode("competition", recodes).alias("Competition"),
        F.col("segment").alias("Segment"),
        F.col("decade").alias("Decade"),
        F.col("total_goals").alias("Total Goals"),
        truncated_ratio_expr("total_goals", "match_count").alias("Expected number of Goals"))


def goal_segment_report_from_tables(goals: DataFrame, results: DataFrame, competitions: DataFrame,
                                    segments: DataFrame, min_decade: int = MIN_DECADE) -> DataFrame:
    # The join with goals needs filled match keys. Asking for them here as well
    # gives the sums and the counts the same plan, which Spark then runs once.
    filled = results.where(" and ".join(f"{column} is not null" for column in MATCH_KEY))
    matches = filter_min(matches_from_tables(filled, competitions), "decade", min_decade)
    return goal_segment_report(segment_goal_sums(goals, matches, segments), match_counts(matches),
                               min_decade)


def goal_segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return goal_segment_report_from_tables(t.goals, t.results, t.competitions, t.segments)


GOAL_SEGMENT_REPORT_SQL = "WITH" + SEGMENT_PAIRS_SQL + """,
counts AS (SELECT competition, decade, count(*) AS match_count FROM matches GROUP BY ALL),
sums AS (SELECT competition, segment, decade, sum(goals) AS total_goals
         FROM pairs WHERE decade >= 1950 GROUP BY ALL)
SELECT CASE WHEN competition = 'African' THEN 'Africa' ELSE competition END AS "Competition",
       segment AS "Segment", decade AS "Decade", CAST(total_goals AS BIGINT) AS "Total Goals",
       CAST(trunc(total_goals / nullif(match_count, 0)) AS INTEGER) AS "Expected number of Goals"
FROM sums LEFT JOIN (SELECT competition AS c, decade AS d, match_count FROM counts)
  ON competition IS NOT DISTINCT FROM c AND decade = d"""


# ------------------------------------------------------ shares and layouts

def segment_goal_share(goals: DataFrame, matches: DataFrame, segments: DataFrame) -> DataFrame:
    """Share of each segment label in the goals of a competition and decade."""
    totals = _match_minute_totals(distinct_goals(goals), matches,
                                  {"g": F.sum(F.coalesce("goals", F.lit(0)))}, {"g": F.sum("g")})
    per_label = (_by_segment(totals, segments).groupBy("competition", "decade", "segment")
                 .agg(F.sum("g").alias("segment_goals")))
    # The window runs over the aggregated table: one row per label and group.
    group_total = F.sum("segment_goals").over(Window.partitionBy("competition", "decade"))
    return per_label.withColumn(
        "share", F.when(group_total != 0, F.col("segment_goals") / group_total))


def segment_goal_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return segment_goal_share(t.goals, matches_from_tables(t.results, t.competitions), t.segments)


SEGMENT_GOAL_SHARE_SQL = "WITH" + SEGMENT_PAIRS_SQL + """,
per_label AS (SELECT competition, decade, segment, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS segment_goals
              FROM pairs GROUP BY ALL)
SELECT *, CASE WHEN sum(segment_goals) OVER w <> 0
               THEN segment_goals / sum(segment_goals) OVER w END AS share
FROM per_label WINDOW w AS (PARTITION BY competition, decade)"""


def segment_report_rollup(goals: DataFrame, matches: DataFrame, segments: DataFrame) -> DataFrame:
    """Totals per (competition, decade, segment) with three subtotal levels.

    ``level`` 0 is the detail, 1 the per competition and decade subtotal, 2
    the per competition subtotal and 3 the grand total; rolled-up columns
    are null.
    """
    totals = _match_minute_totals(distinct_goals(goals), matches,
                                  {"g": F.sum("goals")}, {"g": F.sum("g")})
    rolled = (_by_segment(totals, segments).rollup("competition", "decade", "segment")
              .agg(F.sum("g").alias("total_goals"),
                   F.grouping_id("competition", "decade", "segment").alias("gid")))
    return rolled.select(F.bit_count("gid").cast("int").alias("level"),
                         "competition", "decade", "segment", "total_goals")


def segment_report_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return segment_report_rollup(t.goals, matches_from_tables(t.results, t.competitions), t.segments)


SEGMENT_REPORT_ROLLUP_SQL = "WITH" + SEGMENT_PAIRS_SQL + """
SELECT CAST(bit_count(CAST(grouping(competition, decade, segment) AS INTEGER)) AS INTEGER) AS level,
       competition, decade, segment, CAST(sum(goals) AS BIGINT) AS total_goals
FROM pairs GROUP BY ROLLUP (competition, decade, segment)"""


def segment_report_pivot(report: DataFrame, labels: list[str | None]) -> DataFrame:
    """Flagship totals with one column per segment label.

    Rows are (Competition, Decade); each label column holds that segment's
    total goals, null where no goal fell in it.  Spellings that the recode
    merges land in one row.
    """
    return (report.groupBy("Competition", "Decade").pivot("Segment", labels)
            .agg(F.sum("Total Goals")))


def segment_labels(segments: DataFrame) -> list[str | None]:
    """Distinct labels of the segment lookup, in code point order, nulls first.

    The pivot needs its columns up front, so the driver holds one label for
    each column of the result.
    """
    values = [r["segment"] for r in segments.select("segment").distinct().collect()]
    return sorted(values, key=lambda v: (v is not None, v or ""))


def segment_report_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    report = goal_segment_report_from_tables(t.goals, t.results, t.competitions, t.segments)
    return segment_report_pivot(report, segment_labels(t.segments))


def penalty_own_goal_share_by_segment(goals: DataFrame, segments: DataFrame) -> DataFrame:
    """Share of penalties and own goals among the goal records of each segment."""
    per_minute = _minute_totals(distinct_goals(goals), [], {
        "n": F.count(F.lit(1)),
        "pen": F.count_if(F.col("penalty")), "pen_known": F.count("penalty"),
        "own": F.count_if(F.col("own_goal")), "own_known": F.count("own_goal")})
    per_label = _by_segment(per_minute, segments).groupBy("segment").agg(
        *[F.sum(c).alias(c) for c in ["n", "pen", "pen_known", "own", "own_known"]])
    return per_label.select(
        "segment", F.col("n").alias("records"),
        F.when(F.col("pen_known") > 0, F.col("pen") / F.col("pen_known")).alias("penalty_share"),
        F.when(F.col("own_known") > 0, F.col("own") / F.col("own_known")).alias("own_goal_share"))


def penalty_own_goal_share_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return penalty_own_goal_share_by_segment(t.goals, t.segments)


PENALTY_OWN_GOAL_SHARE_SQL = "WITH" + SEGMENT_BOUNDS_SQL + "," + GOAL_RECORDS_SQL + """
SELECT b.segment, count(*) AS records,
       CASE WHEN count(penalty) > 0 THEN count_if(penalty) / count(penalty) END AS penalty_share,
       CASE WHEN count(own_goal) > 0 THEN count_if(own_goal) / count(own_goal) END AS own_goal_share
FROM goal_records g JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound
GROUP BY b.segment"""


def team_goals_by_segment(goals: DataFrame, segments: DataFrame) -> DataFrame:
    """Goals credited to each side in each segment (own goals included)."""
    per_minute = _minute_totals(distinct_goals(goals), ["team"], {"g": F.sum("goals")})
    return (_by_segment(per_minute, segments).groupBy("team", "segment")
            .agg(F.sum("g").alias("goals")))


def team_goals_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return team_goals_by_segment(t.goals, t.segments)


TEAM_GOALS_BY_SEGMENT_SQL = "WITH" + SEGMENT_BOUNDS_SQL + "," + GOAL_RECORDS_SQL + """
SELECT g.team, b.segment, CAST(sum(g.goals) AS BIGINT) AS goals
FROM goal_records g JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound
GROUP BY g.team, b.segment"""


# ------------------------------------------------------ minute-level reports

def goals_per_match_exact(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals per match per competition and decade, any minute, no truncation."""
    per_key = distinct_goals(goals).groupBy(*MATCH_KEY).agg(F.sum("goals").alias("g"))
    joined = matches.join(per_key, MATCH_KEY, "left")
    return (joined.groupBy("competition", "decade")
            .agg(F.count(F.lit(1)).alias("match_count"),
                 F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("total_goals"))
            .withColumn("goals_per_match", F.col("total_goals") / F.col("match_count")))


def goals_per_match_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return goals_per_match_exact(t.goals, matches_from_tables(t.results, t.competitions))


GOALS_PER_MATCH_EXACT_SQL = "WITH" + MATCHES_SQL + "," + GOAL_RECORDS_SQL + """,
per_key AS (SELECT date, home_team, away_team, sum(goals) AS g FROM goal_records GROUP BY ALL)
SELECT competition, decade, count(*) AS match_count,
       CAST(coalesce(sum(g), 0) AS BIGINT) AS total_goals,
       coalesce(sum(g), 0) / count(*) AS goals_per_match
FROM matches LEFT JOIN per_key USING (date, home_team, away_team)
GROUP BY competition, decade"""


def late_goal_share_by_decade(goals: DataFrame, late_from: int = 90) -> DataFrame:
    """Share of goals scored from minute ``late_from`` on, per decade."""
    records = distinct_goals(goals).where(F.col("minute").isNotNull() & F.col("goals").isNotNull())
    per_decade = records.groupBy(decade_of("date").alias("decade")).agg(
        F.sum("goals").alias("all_goals"),
        F.sum(F.when(F.col("minute") >= late_from, F.col("goals")).otherwise(0)).alias("late_goals"))
    return per_decade.withColumn(
        "late_share", F.when(F.col("all_goals") != 0, F.col("late_goals") / F.col("all_goals")))


def late_goal_share_by_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_goal_share_by_decade(Tables(spark, data_dir).goals)


LATE_GOAL_SHARE_BY_DECADE_SQL = "WITH" + GOAL_RECORDS_SQL + """
SELECT CAST(year(date) - year(date) % 10 AS INTEGER) AS decade,
       CAST(sum(goals) AS BIGINT) AS all_goals,
       CAST(sum(CASE WHEN minute >= 90 THEN goals ELSE 0 END) AS BIGINT) AS late_goals,
       CASE WHEN sum(goals) <> 0 THEN sum(CASE WHEN minute >= 90 THEN goals ELSE 0 END) / sum(goals) END
         AS late_share
FROM goal_records WHERE minute IS NOT NULL AND goals IS NOT NULL GROUP BY 1"""


def goal_minute_histogram(goals: DataFrame) -> DataFrame:
    """Goal records and goals at each recorded minute per decade, unfiltered."""
    return (distinct_goals(goals)
            .groupBy(decade_of("date").alias("decade"), "minute")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("goals").alias("goals")))


def goal_minute_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_minute_histogram(Tables(spark, data_dir).goals)


GOAL_MINUTE_HISTOGRAM_SQL = "WITH" + GOAL_RECORDS_SQL + """
SELECT CAST(year(date) - year(date) % 10 AS INTEGER) AS decade, minute,
       count(*) AS records, CAST(sum(goals) AS BIGINT) AS goals
FROM goal_records GROUP BY 1, 2"""
