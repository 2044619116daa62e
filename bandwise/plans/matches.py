"""Match-level reports over the current record of every match.

All of them start from :func:`current_results`, one partial-then-final
aggregate per match key.  Per-team reports see each match twice (home and
away view, a ``union`` without a shuffle).  They aggregate by team, and
where they need a side's previous matches they look them up by table-wide
position instead of windowing over the side's whole history, so one side
with a large share of all matches does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.columns import decade_of, first_token
from bandwise.operators.ids import sequential_ids
from bandwise.operators.sequences import ordered_positions, over_preceding, previous_row
from bandwise.plans.football import (CURRENT_RESULTS_SQL, MATCH_KEY, SCORED_RESULTS_SQL, appearances,
                                     current_results, current_results_with_versions,
                                     matches_with_competition, points_expr, scored)
from bandwise.sources.sinks import save_table
from bandwise.sources.tables import Tables

ID_ORDER = ["date", "home_team", "away_team", "loaded_at", "tournament", "home_score", "away_score"]


def _outcome_counts(home: str = "home_score", away: str = "away_score") -> list:
    return [F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col(home) > F.col(away)).alias("home_wins"),
            F.count_if(F.col(home) == F.col(away)).alias("draws")]


# ------------------------------------------------------------- identifiers

def unique_match_id(results: DataFrame, output: str = "match_id") -> DataFrame:
    """A dense 1..N id over all result rows (repeats included).

    The order is date, home side, away side, then arrival, tournament and
    scores, nulls first; equal rows take consecutive ids.
    """
    return sequential_ids(results.select(*ID_ORDER), ID_ORDER, output)


def unique_match_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_match_id(Tables(spark, data_dir).results)


UNIQUE_MATCH_ID_SQL = """
SELECT row_number() OVER (ORDER BY date NULLS FIRST, home_team NULLS FIRST, away_team NULLS FIRST,
         loaded_at NULLS FIRST, tournament NULLS FIRST, home_score NULLS FIRST,
         away_score NULLS FIRST) AS match_id,
       date, home_team, away_team, loaded_at, tournament, home_score, away_score
FROM match_results"""


# ------------------------------------------------------ versions of a match

def latest_result_per_match(results: DataFrame) -> DataFrame:
    """The current record of every match key, with its number of distinct versions."""
    return current_results_with_versions(results)


def latest_result_per_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_result_per_match(Tables(spark, data_dir).results)


LATEST_RESULT_PER_MATCH_SQL = "WITH" + CURRENT_RESULTS_SQL + """,
versions AS (SELECT date, home_team, away_team, count(*) AS versions
             FROM (SELECT DISTINCT * FROM match_results) GROUP BY ALL)
SELECT c.*, v.versions FROM current_results c JOIN versions v USING (date, home_team, away_team)"""

HISTORY_ORDER = ["loaded_at", "home_score", "away_score", "tournament", "city", "country",
                 "neutral", "date_1", "home_team_1", "away_team_1"]


def result_version_history(results: DataFrame) -> DataFrame:
    """Every distinct version of a match with its validity interval.

    Versions are numbered by arrival (ties by the remaining columns, nulls
    first); a version is valid from its own arrival until the next one's.
    Exact repeats are removed by an aggregate, then versions get table-wide
    positions in (match key, arrival, ...) order; a version's number is its
    position minus the key's first position, and its successor is the row
    one position later, so no task has to hold all versions of one key.
    """
    positioned = ordered_positions(results.distinct(), MATCH_KEY, HISTORY_ORDER)
    first = positioned.groupBy(*MATCH_KEY).agg(F.min("pos").alias("_first"))
    nxt = positioned.select(*[F.col(k).alias(f"_n_{k}") for k in MATCH_KEY],
                            (F.col("pos") - 1).alias("_n_pos"), F.col("loaded_at").alias("valid_to"))
    condition = [positioned[k] == nxt[f"_n_{k}"] for k in MATCH_KEY] + \
        [positioned["pos"] == nxt["_n_pos"]]
    versions = positioned.join(first, MATCH_KEY).join(nxt, condition, "left")
    return versions.select(
        *MATCH_KEY, "home_score", "away_score", "tournament", "city", "country", "neutral",
        (F.col("pos") - F.col("_first") + 1).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"), "valid_to",
        F.col("_n_pos").isNull().alias("is_current"))


def result_version_history_job(spark: SparkSession, data_dir: str,
                               table: str = "result_version_history") -> DataFrame:
    """Build the history and save it as a table; returns the saved table."""
    return save_table(result_version_history(Tables(spark, data_dir).results), table)


RESULT_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
         lead(1) OVER w IS NULL AS is_current
  FROM (SELECT DISTINCT * FROM match_results)
  WINDOW w AS (PARTITION BY date, home_team, away_team
               ORDER BY loaded_at NULLS FIRST, home_score NULLS FIRST, away_score NULLS FIRST,
                        tournament NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
                        neutral NULLS FIRST, date_1 NULLS FIRST, home_team_1 NULLS FIRST,
                        away_team_1 NULLS FIRST))
SELECT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
       CAST(version AS INTEGER) AS version, loaded_at AS valid_from, valid_to, is_current
FROM v"""


# --------------------------------------------------------- match outcomes

def home_advantage_by_decade(results: DataFrame) -> DataFrame:
    """Home win share of scored matches per decade and venue neutrality."""
    counts = scored(current_results(results)).groupBy(
        decade_of("date").alias("decade"), "neutral").agg(*_outcome_counts())
    return counts.withColumn("home_win_share", F.col("home_wins") / F.col("matches"))


def home_advantage_by_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_advantage_by_decade(Tables(spark, data_dir).results)


HOME_ADVANTAGE_BY_DECADE_SQL = "WITH" + SCORED_RESULTS_SQL + """
SELECT CAST(year(date) - year(date) % 10 AS INTEGER) AS decade, neutral, count(*) AS matches,
       count_if(home_score > away_score) AS home_wins, count_if(home_score = away_score) AS draws,
       count_if(home_score > away_score) / count(*) AS home_win_share
FROM scored_results GROUP BY 1, 2"""


def scoreline_frequencies(results: DataFrame) -> DataFrame:
    """How often each final score occurs among scored matches."""
    lines = scored(current_results(results)).groupBy("home_score", "away_score") \
        .agg(F.count(F.lit(1)).alias("matches"))
    # The total is a scalar subquery over the (small) aggregated table.
    total = lines.select(F.sum("matches")).scalar()
    return lines.withColumn("share", F.col("matches") / total)


def scoreline_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoreline_frequencies(Tables(spark, data_dir).results)


SCORELINE_FREQUENCIES_SQL = "WITH" + SCORED_RESULTS_SQL + """
SELECT home_score, away_score, count(*) AS matches,
       count(*) / (SELECT count(*) FROM scored_results) AS share
FROM scored_results GROUP BY 1, 2"""


def association_goal_totals(results: DataFrame) -> DataFrame:
    """Scored matches and goals per association token (first ASCII word of
    the tournament) and decade."""
    current = scored(current_results(results))
    return current.groupBy(first_token("tournament").alias("association"),
                           decade_of("date").alias("decade")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_score").cast("bigint") + F.col("away_score")).alias("goals"))


def association_goal_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return association_goal_totals(Tables(spark, data_dir).results)


ASSOCIATION_GOAL_TOTALS_SQL = "WITH" + SCORED_RESULTS_SQL + """
SELECT regexp_extract(tournament, '([A-Za-z]+)', 1) AS association,
       CAST(year(date) - year(date) % 10 AS INTEGER) AS decade,
       count(*) AS matches, CAST(sum(home_score + away_score) AS BIGINT) AS goals
FROM scored_results GROUP BY 1, 2"""


def match_outcome_counts(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per competition and decade."""
    matches = matches_with_competition(scored(current_results(results)), competitions,
                                       ["home_score", "away_score"])
    return matches.groupBy("competition", "decade").agg(
        *_outcome_counts(),
        F.count_if(F.col("home_score") < F.col("away_score")).alias("away_wins"))


def match_outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return match_outcome_counts(t.results, t.competitions)


MATCH_OUTCOME_COUNTS_SQL = "WITH" + CURRENT_RESULTS_SQL + """
SELECT l.competition, CAST(year(c.date) - year(c.date) % 10 AS INTEGER) AS decade,
       count(*) AS matches, count_if(home_score > away_score) AS home_wins,
       count_if(home_score = away_score) AS draws, count_if(home_score < away_score) AS away_wins
FROM current_results c
JOIN (SELECT DISTINCT tournament, competition FROM tournament_competitions) l USING (tournament)
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY 1, 2"""


def head_to_head_records(results: DataFrame) -> DataFrame:
    """All-time record of every pair of sides, the smaller name as ``team_a``."""
    m = scored(current_results(results))
    home_is_a = F.col("home_team") <= F.col("away_team")
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = m.select(F.least("home_team", "away_team").alias("team_a"),
                     F.greatest("home_team", "away_team").alias("team_b"),
                     a_goals.alias("ga"), b_goals.alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("a_goals"),
        F.sum("gb").cast("bigint").alias("b_goals"))


def head_to_head_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_to_head_records(Tables(spark, data_dir).results)


HEAD_TO_HEAD_RECORDS_SQL = "WITH" + SCORED_RESULTS_SQL + """,
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team <= away_team THEN home_score ELSE away_score END AS ga,
             CASE WHEN home_team <= away_team THEN away_score ELSE home_score END AS gb
      FROM scored_results)
SELECT team_a, team_b, count(*) AS matches, count_if(ga > gb) AS a_wins, count_if(ga < gb) AS b_wins,
       count_if(ga = gb) AS draws, CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p GROUP BY 1, 2"""


# ---------------------------------------------------------- team timelines

def team_season_records(results: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and points per side and calendar year."""
    apps = appearances(scored(current_results(results)))
    return apps.groupBy("team", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).alias("wins"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).alias("draws"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum(points_expr()).cast("bigint").alias("points"))


def team_season_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_season_records(Tables(spark, data_dir).results)


APPEARANCES_SQL = SCORED_RESULTS_SQL + """,
appearances AS (
  SELECT date, home_team, away_team, home_team AS team, home_score AS goals_for,
         away_score AS goals_against FROM scored_results
  UNION ALL
  SELECT date, home_team, away_team, away_team AS team, away_score AS goals_for,
         home_score AS goals_against FROM scored_results
)"""

TEAM_SEASON_RECORDS_SQL = "WITH" + APPEARANCES_SQL + """
SELECT team, CAST(year(date) AS INTEGER) AS year, count(*) AS played,
       count_if(goals_for > goals_against) AS wins, count_if(goals_for = goals_against) AS draws,
       count_if(goals_for < goals_against) AS losses, CAST(sum(goals_for) AS BIGINT) AS goals_for,
       CAST(sum(goals_against) AS BIGINT) AS goals_against,
       CAST(sum(CASE WHEN goals_for > goals_against THEN 3
                     WHEN goals_for = goals_against THEN 1 ELSE 0 END) AS BIGINT) AS points
FROM appearances GROUP BY 1, 2"""


TEAM_ORDER = ["date", "home_team", "away_team", "side"]


def _sides(current: DataFrame) -> DataFrame:
    """Each match twice, home side first (``side`` 0) then away side (1)."""
    home = current.select(*MATCH_KEY, F.col("home_team").alias("team"), F.lit(0).alias("side"))
    away = current.select(*MATCH_KEY, F.col("away_team").alias("team"), F.lit(1).alias("side"))
    return home.unionByName(away)


def team_rest_days(results: DataFrame) -> DataFrame:
    """Days since each side's previous match, for every match (scored or not).

    A side's matches are ordered by date, home side and away side; the
    previous one is found by position rather than by a window over the
    side's whole history (see :mod:`bandwise.operators.sequences`).
    """
    sides = _sides(current_results(results).select(*MATCH_KEY))
    positioned = ordered_positions(sides, ["team"], TEAM_ORDER)
    with_prev = previous_row(positioned, ["team"], "pos", ["date"])
    return with_prev.select(*MATCH_KEY, "team",
                            F.date_diff(F.col("date"), F.col("prev_date")).cast("int").alias("rest_days"))


def team_rest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_rest_days(Tables(spark, data_dir).results)


TEAM_REST_DAYS_SQL = "WITH" + CURRENT_RESULTS_SQL + """,
sides AS (SELECT date, home_team, away_team, home_team AS team FROM current_results
          UNION ALL SELECT date, home_team, away_team, away_team AS team FROM current_results)
SELECT *, CAST(date - lag(date) OVER (PARTITION BY team ORDER BY date, home_team, away_team)
               AS INTEGER) AS rest_days
FROM sides"""


def team_form_last_five(results: DataFrame, span: int = 5) -> DataFrame:
    """Points each side took from its previous ``span`` scored matches.

    Sides with a very long history are spread over many tasks (see
    :func:`bandwise.operators.sequences.over_preceding`).
    """
    apps = appearances(scored(current_results(results))).withColumns({
        "points": points_expr(), "side": F.when(F.col("is_home"), 0).otherwise(1)})
    positioned = ordered_positions(apps.select(*MATCH_KEY, "team", "side", "points"), ["team"], TEAM_ORDER)
    form = over_preceding(positioned, ["team"], "pos", span,
                          {"pts": F.sum("points"), "n": F.count("points")})
    return form.select(
        *MATCH_KEY, "team", F.coalesce(F.col("pts"), F.lit(0)).cast("int").alias("points_last5"),
        F.col("n").cast("int").alias("matches_counted"))


def team_form_last_five_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_form_last_five(Tables(spark, data_dir).results)


TEAM_FORM_LAST_FIVE_SQL = "WITH" + APPEARANCES_SQL + """,
pts AS (SELECT *, CASE WHEN goals_for > goals_against THEN 3
                       WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points FROM appearances)
SELECT date, home_team, away_team, team,
       CAST(coalesce(sum(points) OVER w, 0) AS INTEGER) AS points_last5,
       CAST(count(points) OVER w AS INTEGER) AS matches_counted
FROM pts WINDOW w AS (PARTITION BY team ORDER BY date, home_team, away_team
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""


def team_scoring_streaks(results: DataFrame) -> DataFrame:
    """Longest run of consecutive scored matches in which each side scored.

    Gaps and islands without a per-team window: every appearance gets a
    table-wide position in (team, date, home, away) order and every scoring
    appearance a second position among scoring appearances in the same
    order.  Along a run both grow by one per appearance, so their difference
    names the run; runs become groups of an ordinary aggregate, and the
    earliest longest run wins.
    """
    apps = appearances(scored(current_results(results))).select(
        *MATCH_KEY, "team", F.when(F.col("is_home"), 0).otherwise(1).alias("side"),
        (F.col("goals_for") >= 1).alias("hit"))
    positioned = ordered_positions(apps, ["team"], TEAM_ORDER)
    hits = ordered_positions(positioned.where("hit"), ["team"], TEAM_ORDER, "hit_pos")
    runs = hits.groupBy("team", (F.col("pos") - F.col("hit_pos")).alias("island")).agg(
        F.count(F.lit(1)).alias("length"), F.min("pos").alias("first_pos"),
        F.min_by("date", "pos").alias("start"), F.max_by("date", "pos").alias("end"))
    best = runs.groupBy("team").agg(
        F.max(F.struct(F.col("length"), (-F.col("first_pos")).alias("neg_pos"),
                       F.col("start"), F.col("end"))).alias("b"))
    teams = apps.select("team").distinct()
    return teams.join(best, "team", "left").select(
        "team", F.coalesce(F.col("b.length"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def team_scoring_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_scoring_streaks(Tables(spark, data_dir).results)


TEAM_SCORING_STREAKS_SQL = "WITH" + APPEARANCES_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, home_team, away_team) AS pos
      FROM appearances),
runs AS (SELECT team, pos - row_number() OVER (PARTITION BY team ORDER BY pos) AS island, pos, date
         FROM n WHERE goals_for >= 1),
islands AS (SELECT team, island, count(*) AS length, min(pos) AS first_pos,
                   arg_min(date, pos) AS s, arg_max(date, pos) AS e FROM runs GROUP BY ALL),
best AS (SELECT team, length, s, e, row_number() OVER (PARTITION BY team
                ORDER BY length DESC, first_pos) AS r FROM islands)
SELECT t.team, CAST(coalesce(b.length, 0) AS INTEGER) AS longest_streak,
       b.s AS streak_start, b.e AS streak_end
FROM (SELECT DISTINCT team FROM appearances) t LEFT JOIN best b ON b.team = t.team AND b.r = 1"""
