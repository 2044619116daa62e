"""Scorer and goal-timeline reports over the goal records.

Goal records are the distinct goalscorers rows.  Scorer statistics count
goals credited to a player of the scoring side, so own goals (scored by an
opponent) are left out.  Heavy scorers are aggregated in two levels (per
match first), so a player with a large share of all goals is combined map
side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.plans.football import (GOAL_RECORDS_SQL, MATCH_KEY, MATCHES_SQL, SCORED_RESULTS_SQL,
                                     current_results, distinct_goals, matches_from_tables, scored)
from bandwise.sources.tables import Tables

SCORER = ["team", "scorer"]


def _not_own_goal() -> Column:
    return ~F.coalesce(F.col("own_goal"), F.lit(False))


def scorer_goals(goals: DataFrame) -> DataFrame:
    """Distinct goal records with a named scorer that are not own goals."""
    return distinct_goals(goals).where(F.col("scorer").isNotNull() & _not_own_goal())


def _goals_or_zero() -> Column:
    return F.coalesce(F.col("goals"), F.lit(0))


SCORER_GOALS_SQL = GOAL_RECORDS_SQL + """,
scorer_goals AS (SELECT * FROM goal_records WHERE scorer IS NOT NULL AND own_goal IS NOT TRUE)"""


# ------------------------------------------------------------ career summary

def scorer_career_summary(goals: DataFrame) -> DataFrame:
    """Goals, records, matches, penalties, first and last goal date per scorer."""
    per_match = scorer_goals(goals).groupBy(*SCORER, *MATCH_KEY).agg(
        F.sum(_goals_or_zero()).alias("g"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("penalty")).alias("p"))
    return per_match.groupBy(*SCORER).agg(
        F.sum("g").cast("bigint").alias("goals"), F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("matches"), F.sum("p").alias("penalties"),
        F.min("date").alias("first_goal_date"), F.max("date").alias("last_goal_date"))


def scorer_career_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorer_career_summary(Tables(spark, data_dir).goals)


SCORER_CAREER_SUMMARY_SQL = "WITH" + SCORER_GOALS_SQL + """
SELECT team, scorer, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals, count(*) AS records,
       count(DISTINCT (date, home_team, away_team)) AS matches, count(*) FILTER (WHERE penalty) AS penalties,
       min(date) AS first_goal_date, max(date) AS last_goal_date
FROM scorer_goals GROUP BY team, scorer"""


def hat_tricks(goals: DataFrame, at_least: int = 3) -> DataFrame:
    """Every match in which one player scored ``at_least`` goals for a side."""
    per_match = scorer_goals(goals).groupBy(*MATCH_KEY, *SCORER).agg(
        F.sum(_goals_or_zero()).cast("bigint").alias("goals"))
    return per_match.where(F.col("goals") >= at_least)


def hat_tricks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hat_tricks(Tables(spark, data_dir).goals)


HAT_TRICKS_SQL = "WITH" + SCORER_GOALS_SQL + """
SELECT date, home_team, away_team, team, scorer, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals
FROM scorer_goals GROUP BY ALL HAVING sum(coalesce(goals, 0)) >= 3"""


def top_scorers_by_competition_decade(goals: DataFrame, matches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` leading scorers of each competition and decade, ties kept.

    ``rank() <= top`` lets Spark insert a per-partition group limit before
    the shuffle, so each map task forwards only its own leaders per group.
    """
    per_match = scorer_goals(goals).groupBy(*MATCH_KEY, *SCORER).agg(
        F.sum(_goals_or_zero()).alias("g"))
    totals = per_match.join(matches, MATCH_KEY, "inner").groupBy(
        "competition", "decade", *SCORER).agg(F.sum("g").cast("bigint").alias("goals"))
    ranked = totals.withColumn("rank", F.rank().over(
        Window.partitionBy("competition", "decade").orderBy(F.col("goals").desc())).cast("int"))
    return ranked.where(F.col("rank") <= top)


def top_scorers_by_competition_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return top_scorers_by_competition_decade(t.goals, matches_from_tables(t.results, t.competitions))


TOP_SCORERS_BY_COMPETITION_DECADE_SQL = "WITH" + MATCHES_SQL + "," + SCORER_GOALS_SQL + """,
totals AS (SELECT competition, decade, team, scorer, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals
           FROM scorer_goals JOIN matches USING (date, home_team, away_team) GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY competition, decade ORDER BY goals DESC)
                          AS INTEGER) AS rank FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""


def scorer_name_normalization(goals: DataFrame) -> DataFrame:
    """Map each raw (team, scorer) spelling to one canonical spelling.

    Spellings that agree after trimming outer white space and lower-casing
    form a group; its canonical pair is the spelling with most rows, ties to
    the smallest by code point.  Both aggregates run over distinct spellings,
    far fewer than rows.
    """
    def norm(c: str) -> Column:
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))

    raw = goals.where(F.col("scorer").isNotNull()).groupBy(*SCORER).agg(
        F.count(F.lit(1)).alias("rows"))
    keyed = raw.withColumns({"_nt": norm("team"), "_ns": norm("scorer")})
    canonical = keyed.groupBy("_nt", "_ns").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("team"), F.col("scorer"))).alias("c"))
    return keyed.join(canonical, ["_nt", "_ns"]).select(
        "team", "scorer", F.col("c.team").alias("canonical_team"),
        F.col("c.scorer").alias("canonical_scorer"), "rows")


def scorer_name_normalization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorer_name_normalization(Tables(spark, data_dir).goals)


SCORER_NAME_NORMALIZATION_SQL = r"""
WITH raw AS (SELECT team, scorer, count(*) AS rows FROM goalscorers WHERE scorer IS NOT NULL GROUP BY ALL),
keyed AS (SELECT *, lower(regexp_replace(team, '^\s+|\s+$', '', 'g')) AS nt,
                    lower(regexp_replace(scorer, '^\s+|\s+$', '', 'g')) AS ns FROM raw),
canon AS (SELECT nt, ns, arg_min(team, (-rows, team, scorer)) AS ct,
                 arg_min(scorer, (-rows, team, scorer)) AS cs FROM keyed GROUP BY ALL)
SELECT team, scorer, ct AS canonical_team, cs AS canonical_scorer, rows
FROM keyed JOIN canon USING (nt, ns)"""


def expected_vs_actual_by_team(goals: DataFrame) -> DataFrame:
    """Goals against expected goals per side and year, where chance quality exists."""
    records = distinct_goals(goals).where(F.col("expected_goals").isNotNull())
    totals = records.groupBy("team", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(_goals_or_zero()).cast("bigint").alias("goals"),
        F.sum("expected_goals").cast("decimal(14,2)").alias("expected_goals"))
    return totals.withColumn(
        "difference", (F.col("goals").cast("decimal(20,0)") - F.col("expected_goals")).cast("decimal(15,2)"))


def expected_vs_actual_by_team_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_vs_actual_by_team(Tables(spark, data_dir).goals)


EXPECTED_VS_ACTUAL_BY_TEAM_SQL = "WITH" + GOAL_RECORDS_SQL + """
SELECT team, CAST(year(date) AS INTEGER) AS year, count(*) AS records,
       CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals,
       CAST(sum(expected_goals) AS DECIMAL(14,2)) AS expected_goals,
       CAST(sum(coalesce(goals, 0)) - sum(expected_goals) AS DECIMAL(15,2)) AS difference
FROM goal_records WHERE expected_goals IS NOT NULL GROUP BY 1, 2"""


# ------------------------------------------------------------- timelines

def first_goal_minute(goals: DataFrame) -> DataFrame:
    """Minute of each match's first goal and its side (null if several sides)."""
    records = distinct_goals(goals).where(F.col("minute").between(1, 120))
    firsts = records.groupBy(*MATCH_KEY).agg(
        F.min(F.struct("minute", "team")).alias("lo"),
        F.max(F.struct((-F.col("minute")).alias("neg"), F.col("team"))).alias("hi"))
    return firsts.select(
        *MATCH_KEY, F.col("lo.minute").alias("first_minute"),
        F.when(F.col("lo.team") == F.col("hi.team"), F.col("lo.team")).alias("first_team"))


def first_goal_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_goal_minute(Tables(spark, data_dir).goals)


FIRST_GOAL_MINUTE_SQL = "WITH" + GOAL_RECORDS_SQL + """,
r AS (SELECT * FROM goal_records WHERE minute BETWEEN 1 AND 120),
f AS (SELECT date, home_team, away_team, min(minute) AS first_minute FROM r GROUP BY ALL)
SELECT f.date, f.home_team, f.away_team, f.first_minute,
       CASE WHEN count(DISTINCT r.team) = 1 THEN min(r.team) END AS first_team
FROM f JOIN r ON r.date = f.date AND r.home_team = f.home_team AND r.away_team = f.away_team
             AND r.minute = f.first_minute
GROUP BY ALL"""


def side_goals(side: str) -> Column:
    """Goals of a record if it is credited to the side in this column, else 0."""
    return F.when(F.col("team") == F.col(side), _goals_or_zero()).otherwise(0)


def timeline_records(goals: DataFrame) -> DataFrame:
    """Distinct goal records with a minute, credited to one of the match's sides."""
    return distinct_goals(goals).where(
        F.col("minute").isNotNull()
        & ((F.col("team") == F.col("home_team")) | (F.col("team") == F.col("away_team"))))


def match_goal_timeline(goals: DataFrame) -> DataFrame:
    """Running score of each match after every recorded goal.

    Goals of the same minute share their running values, so records are
    first summed per match and minute (partial aggregation), the running
    sums are taken over those per-minute rows, and the records are joined
    back by (match, minute).  The window holds one row per distinct minute
    of a match, however many records the match has.
    """
    records = timeline_records(goals)
    per_minute = records.groupBy(*MATCH_KEY, "minute").agg(
        F.sum(side_goals("home_team")).alias("h"), F.sum(side_goals("away_team")).alias("a"))
    upto = Window.partitionBy(*MATCH_KEY).orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_minute.select(*MATCH_KEY, "minute",
                                F.sum("h").over(upto).cast("bigint").alias("home_running"),
                                F.sum("a").over(upto).cast("bigint").alias("away_running"))
    return records.select(*MATCH_KEY, "minute", "team", "scorer").join(
        running, [*MATCH_KEY, "minute"]).select(
        *MATCH_KEY, "minute", "team", "scorer", "home_running", "away_running")


def match_goal_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_goal_timeline(Tables(spark, data_dir).goals)


TIMELINE_RECORDS_SQL = GOAL_RECORDS_SQL + """,
timeline AS (SELECT * FROM goal_records WHERE minute IS NOT NULL
             AND (team = home_team OR team = away_team))"""

MATCH_GOAL_TIMELINE_SQL = "WITH" + TIMELINE_RECORDS_SQL + """
SELECT date, home_team, away_team, minute, team, scorer,
       CAST(sum(CASE WHEN team = home_team THEN coalesce(goals, 0) ELSE 0 END) OVER w AS BIGINT)
         AS home_running,
       CAST(sum(CASE WHEN team = away_team THEN coalesce(goals, 0) ELSE 0 END) OVER w AS BIGINT)
         AS away_running
FROM timeline WINDOW w AS (PARTITION BY date, home_team, away_team ORDER BY minute
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def comeback_wins(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Matches won by a side that trailed at some minute of the goal timeline.

    Only matches whose timeline ends at the current score count, so a match
    with missing goal records is never mistaken for a comeback.
    """
    per_minute = timeline_records(goals).groupBy(*MATCH_KEY, "minute").agg(
        F.sum(side_goals("home_team")).alias("h"), F.sum(side_goals("away_team")).alias("a"))
    upto = Window.partitionBy(*MATCH_KEY).orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_minute.select(*MATCH_KEY, "minute", F.sum("h").over(upto).alias("rh"),
                                F.sum("a").over(upto).alias("ra"))
    decided = scored(current_results(results)).where(F.col("home_score") != F.col("away_score"))
    joined = running.join(decided.select(*MATCH_KEY, "home_score", "away_score"), MATCH_KEY)
    home_won = F.col("home_score") > F.col("away_score")
    deficit = F.when(home_won, F.col("ra") - F.col("rh")).otherwise(F.col("rh") - F.col("ra"))
    per_match = joined.groupBy(*MATCH_KEY, "home_score", "away_score").agg(
        F.max(deficit).alias("max_deficit"),
        F.max_by(F.struct("rh", "ra"), "minute").alias("final"))
    return per_match.where(
        (F.col("final.rh") == F.col("home_score")) & (F.col("final.ra") == F.col("away_score"))
        & (F.col("max_deficit") >= 1)).select(
        *MATCH_KEY,
        F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
         .otherwise(F.col("away_team")).alias("winner"),
        F.col("max_deficit").cast("int").alias("max_deficit"))


def comeback_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return comeback_wins(t.goals, t.results)


COMEBACK_WINS_SQL = "WITH" + SCORED_RESULTS_SQL + "," + TIMELINE_RECORDS_SQL + """,
pm AS (SELECT date, home_team, away_team, minute,
              sum(CASE WHEN team = home_team THEN coalesce(goals, 0) ELSE 0 END) AS h,
              sum(CASE WHEN team = away_team THEN coalesce(goals, 0) ELSE 0 END) AS a
       FROM timeline GROUP BY ALL),
run AS (SELECT date, home_team, away_team, minute,
               sum(h) OVER w AS rh, sum(a) OVER w AS ra
        FROM pm WINDOW w AS (PARTITION BY date, home_team, away_team ORDER BY minute)),
j AS (SELECT r.*, s.home_score, s.away_score FROM run r
      JOIN scored_results s USING (date, home_team, away_team) WHERE s.home_score <> s.away_score),
agg AS (SELECT date, home_team, away_team, home_score, away_score,
               max(CASE WHEN home_score > away_score THEN ra - rh ELSE rh - ra END) AS max_deficit,
               arg_max(rh, minute) AS frh, arg_max(ra, minute) AS fra
        FROM j GROUP BY ALL)
SELECT date, home_team, away_team,
       CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner,
       CAST(max_deficit AS INTEGER) AS max_deficit
FROM agg WHERE frh = home_score AND fra = away_score AND max_deficit >= 1"""


def lead_steps(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Lead of the home side after each minute with a goal record, and what that minute changed.

    Only those of the scored ``matches`` take part whose recorded goals add up to the
    score. ``first`` marks one row of each match; a match without goal records has only
    that row, without a minute.
    """
    per_minute = distinct_goals(goals).where(F.col("minute").between(1, 120)).groupBy(*MATCH_KEY, "minute").agg(
        F.sum(side_goals("home_team")).alias("h"), F.sum(side_goals("away_team")).alias("a"))
    match = Window.partitionBy(*MATCH_KEY)
    upto = match.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    total = {s: F.coalesce(F.sum(s).over(match), F.lit(0)) for s in ("h", "a")}
    return matches.join(per_minute, MATCH_KEY, "left").select(
            *matches.columns, "minute", (F.col("h") - F.col("a")).alias("change"),
            F.sum(F.col("h") - F.col("a")).over(upto).alias("lead"), total["h"].alias("home"), total["a"].alias("away"),
            (F.row_number().over(match.orderBy("minute")) == 1).alias("first")) \
        .where("home = home_score and away = away_score").drop("home", "away")


def result_by_lead_and_minute(goals: DataFrame, results: DataFrame, last_minute: int = 90) -> DataFrame:
    """How matches ended that stood at a given lead of the home side after a given minute.

    Only matches whose recorded goals add up to the score take part. A match
    adds rows only where its lead changes; running totals per lead, over a
    table that is bounded by leads and minutes, fill the minutes between.
    """
    steps = lead_steps(goals, scored(current_results(results, "away_score")).select(*MATCH_KEY, "home_score", "away_score"))

    def stands(minute: Column, lead: Column, matches: int) -> Column:
        return F.struct(minute.cast("int").alias("minute"), lead.cast("int").alias("lead"),
                        F.lit(matches).alias("n"))

    moved = (F.col("change") != 0) & (F.col("minute") <= last_minute)
    none = F.array().cast("array<struct<minute:int,lead:int,n:int>>")
    changes = steps.select("home_score", "away_score", F.explode(F.concat(
        F.when(F.col("first"), F.array(stands(F.lit(0), F.lit(0), 1))).otherwise(none),
        F.when(moved, F.array(stands(F.col("minute"), F.col("lead") - F.col("change"), -1),
                              stands(F.col("minute"), F.col("lead"), 1))).otherwise(none))).alias("s"))
    margin = F.col("home_score") - F.col("away_score")
    endings = {"matches": F.lit(True), "home_wins": margin > 0, "draws": margin == 0, "away_wins": margin < 0}
    per_lead = changes.groupBy("s.lead", "s.minute").agg(
        *[F.sum(F.when(which, F.col("s.n")).otherwise(0)).alias(name) for name, which in endings.items()])
    in_order = Window.partitionBy("lead").orderBy("minute")
    running = per_lead.select(
        "lead", F.sequence("minute", F.lead("minute", 1, last_minute + 1).over(in_order) - 1).alias("minutes"),
        *[F.sum(name).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in endings])
    return running.where("matches > 0").select(F.explode("minutes").alias("minute"), "lead", *endings)


def result_by_lead_and_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return result_by_lead_and_minute(t.goals, t.results)


RESULT_BY_LEAD_AND_MINUTE_SQL = "WITH" + SCORED_RESULTS_SQL + "," + GOAL_RECORDS_SQL + """,
r AS (SELECT date, home_team, away_team, minute,
             CASE WHEN team = home_team THEN coalesce(goals, 0) ELSE 0 END AS h,
             CASE WHEN team = away_team THEN coalesce(goals, 0) ELSE 0 END AS a
      FROM goal_records WHERE minute BETWEEN 1 AND 120),
ok AS (SELECT s.date, s.home_team, s.away_team, s.home_score, s.away_score
       FROM scored_results s LEFT JOIN r USING (date, home_team, away_team) GROUP BY ALL
       HAVING coalesce(sum(r.h), 0) = s.home_score AND coalesce(sum(r.a), 0) = s.away_score),
l AS (SELECT ok.*, m.minute, CAST(coalesce(sum(r.h - r.a), 0) AS INTEGER) AS lead
      FROM ok CROSS JOIN (SELECT CAST(unnest(range(0, 91)) AS INTEGER) AS minute) m
      LEFT JOIN r ON r.date = ok.date AND r.home_team = ok.home_team AND r.away_team = ok.away_team
                 AND r.minute <= m.minute GROUP BY ALL)
SELECT minute, lead, count(*) AS matches, count_if(home_score > away_score) AS home_wins,
       count_if(home_score = away_score) AS draws, count_if(home_score < away_score) AS away_wins
FROM l GROUP BY ALL"""
