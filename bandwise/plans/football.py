"""Shared football semantics: match keys, current records, matches, goals.

Vocabulary used by every report:

* *match key*: ``(date, home_team, away_team)``, text compared exactly.
* *current record* of a key: its ``match_results`` row with the latest
  ``loaded_at``; ties go to the row greater in the remaining columns in
  table order, nulls lowest.  Later deliveries correct earlier ones.
* *scored match*: a key whose current record has both scores.
* *match*: a key with the competitions of its current tournament.  A
  tournament listed under several competitions gives one row per
  competition; an unlisted or null tournament gives none.
* *goal records*: the distinct ``goalscorers`` rows (exact repeats once).
* *decade*: ``year - year % 10`` of the match date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.functions.bounds import lower_bound, upper_bound
from bandwise.functions.columns import decade_of
from bandwise.operators.latest import latest_per_key, latest_with_versions
from bandwise.operators.sizing import broadcast_if_small
from bandwise.session import ensure_checkpoint_dir
from bandwise.sources.schemas import MATCH_RESULTS

MATCH_KEY = ["date", "home_team", "away_team"]
# Order that decides which delivery of a match is current: arrival first,
# then the remaining columns in table order.
RESULT_ORDER = ["loaded_at"] + [f.name for f in MATCH_RESULTS.fields
                                if f.name not in MATCH_KEY and f.name != "loaded_at"]
LEFTOVER_COPIES = ["date_1", "home_team_1", "away_team_1"]


def current_results(results: DataFrame, upto: str | None = None) -> DataFrame:
    """One row per match key: its current record, all columns or those up to ``upto``.

    Columns decide between records in table order, so those behind ``upto`` only
    tell apart records that are equal up to there, and need not be moved.
    """
    order = RESULT_ORDER[:RESULT_ORDER.index(upto) + 1] if upto else [c for c in RESULT_ORDER if c in results.columns]
    return latest_per_key(results.select(*MATCH_KEY, *order) if upto else results, MATCH_KEY, order)


def current_results_with_versions(results: DataFrame, versions: str = "versions") -> DataFrame:
    """Current record per key plus the number of distinct records of the key."""
    return latest_with_versions(results, MATCH_KEY, RESULT_ORDER, versions)


def scored(current: DataFrame) -> DataFrame:
    return current.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def current_scores(results: DataFrame) -> DataFrame:
    """Match key and scores of every scored match, written once for all steps that read them."""
    ensure_checkpoint_dir(results.sparkSession)
    return scored(current_results(results, "away_score")).select(*MATCH_KEY, "home_score", "away_score").checkpoint()


def competition_lookup(competitions: DataFrame) -> DataFrame:
    """Distinct ``(tournament, competition)`` pairs; a null tournament matches nothing."""
    return competitions.where(F.col("tournament").isNotNull()) \
                       .select("tournament", "competition").distinct()


def matches_with_competition(current: DataFrame, competitions: DataFrame,
                             extra: list[str] | None = None) -> DataFrame:
    """Match key, competition and decade (plus ``extra`` columns of the
    current record) for every listed current record.

    The lookup is a hand-kept table of a few dozen rows.  It is broadcast
    after its row count is checked, so the match side is never shuffled by
    tournament (one tournament, friendlies, holds a large share of all
    matches); past the bound the planner's own choice applies.
    """
    extra = list(extra or [])
    lookup = broadcast_if_small(competition_lookup(competitions))
    joined = current.select(*MATCH_KEY, "tournament", *[c for c in extra if c != "tournament"]) \
                    .join(lookup, "tournament", "inner")
    return joined.select(*MATCH_KEY, "competition", decade_of("date").alias("decade"), *extra)


def matches_from_tables(results: DataFrame, competitions: DataFrame) -> DataFrame:
    return matches_with_competition(current_results(results, "tournament"), competitions)


def distinct_goals(goals: DataFrame) -> DataFrame:
    """Goal records: exact repeats once (partial aggregation before the shuffle)."""
    return goals.distinct()


def segment_dimension(segments: DataFrame, lower_default: int = 90,
                      upper_default: int = 180) -> DataFrame:
    """Range table of minute segments with no null bounds.

    One row per segment row, repeated and null labels kept.  ``0-15`` gives
    ``[0, 15)``; an absent or unreadable piece takes the default, so ``90+``
    gives ``[90, 180)``.  Inverted ranges are kept and match no minute.
    """
    return segments.select(
        F.col("segment"),
        lower_bound("segment", lower_default).alias("lower_bound"),
        upper_bound("segment", upper_default).alias("upper_bound"))


def appearances(matches: DataFrame) -> DataFrame:
    """Each scored match seen from both sides.

    Columns: match key, ``team``, ``opponent``, ``is_home``, ``goals_for``,
    ``goals_against``.
    """
    home = matches.select(*MATCH_KEY, F.col("home_team").alias("team"),
                          F.col("away_team").alias("opponent"), F.lit(True).alias("is_home"),
                          F.col("home_score").alias("goals_for"),
                          F.col("away_score").alias("goals_against"))
    away = matches.select(*MATCH_KEY, F.col("away_team").alias("team"),
                          F.col("home_team").alias("opponent"), F.lit(False).alias("is_home"),
                          F.col("away_score").alias("goals_for"),
                          F.col("home_score").alias("goals_against"))
    return home.unionByName(away)


def points_expr(goals_for: str = "goals_for", goals_against: str = "goals_against"):
    return (F.when(F.col(goals_for) > F.col(goals_against), 3)
             .when(F.col(goals_for) == F.col(goals_against), 1).otherwise(0))


# Reference SQL (DuckDB dialect) for the shared vocabulary above.  Report
# modules prepend these common table expressions to their own queries, and
# the tests run them over the same tables to check the Spark plans.
CURRENT_RESULTS_SQL = """
current_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, home_team, away_team
      ORDER BY loaded_at DESC NULLS LAST, home_score DESC NULLS LAST,
               away_score DESC NULLS LAST, tournament DESC NULLS LAST,
               city DESC NULLS LAST, country DESC NULLS LAST,
               neutral DESC NULLS LAST, date_1 DESC NULLS LAST,
               home_team_1 DESC NULLS LAST, away_team_1 DESC NULLS LAST) AS rn
    FROM match_results) WHERE rn = 1
)"""

SCORED_RESULTS_SQL = CURRENT_RESULTS_SQL + """,
scored_results AS (
  SELECT * FROM current_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)"""

MATCHES_SQL = CURRENT_RESULTS_SQL + """,
matches AS (
  SELECT c.date, c.home_team, c.away_team, l.competition,
         CAST(year(c.date) - year(c.date) % 10 AS INTEGER) AS decade
  FROM current_results c
  JOIN (SELECT DISTINCT tournament, competition FROM tournament_competitions) l
    ON c.tournament = l.tournament
)"""

GOAL_RECORDS_SQL = """
goal_records AS (SELECT DISTINCT * FROM goalscorers)"""

SEGMENT_BOUNDS_SQL = r"""
bounds AS (
  SELECT segment,
         coalesce(TRY_CAST(regexp_extract(split_part(segment, '-', 1),
                  '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER), 90) AS lower_bound,
         coalesce(TRY_CAST(regexp_extract(split_part(segment, '-', 2),
                  '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER), 180) AS upper_bound
  FROM minute_segments
)"""
