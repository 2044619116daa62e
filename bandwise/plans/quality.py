"""Data quality jobs: rule audits, orphans, unmapped lookups, reconciliation,
deduplication and feed latency.

Audits keep every input row and name the rules it breaks; accepted and
rejected rows are saved to separate tables so that downstream reports read
clean data while the quarantine stays inspectable.  Lookups are
broadcast after a row-count check, so the large side is never shuffled by
a skewed lookup key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.operators.ids import sequential_ids
from bandwise.operators.rules import apply_rules
from bandwise.operators.sizing import broadcast_if_small
from bandwise.plans.football import (GOAL_RECORDS_SQL, MATCH_KEY, SCORED_RESULTS_SQL, current_results,
                                     distinct_goals, scored)
from bandwise.plans.segments import GOAL_COLUMNS
from bandwise.session import ensure_checkpoint_dir
from bandwise.sources.sinks import save_table, table_overwrite
from bandwise.sources.schemas import MATCH_RESULTS
from bandwise.sources.tables import Tables

RESULT_COLUMNS = [f.name for f in MATCH_RESULTS.fields]


def _result_keys(results: DataFrame) -> DataFrame:
    return results.select(*MATCH_KEY).distinct()


# ------------------------------------------------------------------ audits

def audit_goal_rows(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Every goal row (repeats included) with the rules it breaks."""
    keys = _result_keys(results).withColumn("_matched", F.lit(True))
    joined = goals.join(keys, MATCH_KEY, "left").select(*GOAL_COLUMNS, "_matched")
    rules = [
        ("minute_missing", F.col("minute").isNull()),
        ("minute_out_of_range", (F.col("minute") < 1) | (F.col("minute") > 120)),
        ("team_not_in_match", ~F.col("team").eqNullSafe(F.col("home_team"))
         & ~F.col("team").eqNullSafe(F.col("away_team"))),
        ("goals_invalid", F.col("goals").isNull() | (F.col("goals") < 1)),
        ("no_match", F.col("_matched").isNull()),
    ]
    return apply_rules(joined, rules).drop("_matched")


def audit_result_rows(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Every result row (repeats included) with the rules it breaks."""
    listed = broadcast_if_small(
        competitions.where(F.col("tournament").isNotNull()).select("tournament").distinct()
        .withColumn("_listed", F.lit(True)))
    joined = results.join(listed, "tournament", "left").select(*RESULT_COLUMNS, "_listed")

    def differs(copy: str, original: str) -> Column:
        return F.col(copy).isNotNull() & ~F.col(copy).eqNullSafe(F.col(original))

    rules = [
        ("score_missing", F.col("home_score").isNull() | F.col("away_score").isNull()),
        ("score_negative", (F.col("home_score") < 0) | (F.col("away_score") < 0)),
        ("same_sides", F.col("home_team") == F.col("away_team")),
        ("tournament_missing", F.col("tournament").isNull()),
        ("tournament_unlisted", F.col("tournament").isNotNull() & F.col("_listed").isNull()),
        ("copy_mismatch", differs("date_1", "date") | differs("home_team_1", "home_team")
         | differs("away_team_1", "away_team")),
    ]
    return apply_rules(joined, rules).drop("_listed")


def split_audit(audited: DataFrame, accepted_table: str, quarantine_table: str,
                columns: list[str]) -> DataFrame:
    """Save accepted rows and the quarantine (with reasons) as two tables.

    The audit is computed once, kept in the checkpoint folder and written
    twice.  Returns both tables read back as one audit result.
    """
    spark = audited.sparkSession
    ensure_checkpoint_dir(spark)
    audited = audited.checkpoint(eager=True)
    table_overwrite(audited.where("accepted").select(*columns), accepted_table)
    table_overwrite(audited.where(~F.col("accepted")).select(*columns, "reasons"), quarantine_table)
    good = spark.table(accepted_table).select(
        *columns, F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("accepted"))
    bad = spark.table(quarantine_table).select(*columns, "reasons", F.lit(False).alias("accepted"))
    return good.unionByName(bad)


def goal_row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return split_audit(audit_goal_rows(t.goals, t.results), "goal_rows_accepted",
                       "goal_rows_quarantine", GOAL_COLUMNS)


def result_row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return split_audit(audit_result_rows(t.results, t.competitions), "result_rows_accepted",
                       "result_rows_quarantine", RESULT_COLUMNS)


GOAL_ROW_AUDIT_SQL = """
WITH k AS (SELECT DISTINCT date, home_team, away_team, true AS matched FROM match_results),
j AS (SELECT g.*, k.matched FROM goalscorers g LEFT JOIN k USING (date, home_team, away_team)),
r AS (SELECT * EXCLUDE (matched), list_filter([
        CASE WHEN minute IS NULL THEN 'minute_missing' END,
        CASE WHEN minute < 1 OR minute > 120 THEN 'minute_out_of_range' END,
        CASE WHEN team IS DISTINCT FROM home_team AND team IS DISTINCT FROM away_team
             THEN 'team_not_in_match' END,
        CASE WHEN goals IS NULL OR goals < 1 THEN 'goals_invalid' END,
        CASE WHEN matched IS NULL THEN 'no_match' END], lambda x: x IS NOT NULL) AS reasons FROM j)
SELECT *, len(reasons) = 0 AS accepted FROM r"""

RESULT_ROW_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT tournament, true AS listed FROM tournament_competitions
           WHERE tournament IS NOT NULL),
j AS (SELECT m.*, l.listed FROM match_results m LEFT JOIN l USING (tournament)),
r AS (SELECT * EXCLUDE (listed), list_filter([
        CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'score_missing' END,
        CASE WHEN home_score < 0 OR away_score < 0 THEN 'score_negative' END,
        CASE WHEN home_team = away_team THEN 'same_sides' END,
        CASE WHEN tournament IS NULL THEN 'tournament_missing' END,
        CASE WHEN tournament IS NOT NULL AND listed IS NULL THEN 'tournament_unlisted' END,
        CASE WHEN (date_1 IS NOT NULL AND date_1 IS DISTINCT FROM date)
               OR (home_team_1 IS NOT NULL AND home_team_1 IS DISTINCT FROM home_team)
               OR (away_team_1 IS NOT NULL AND away_team_1 IS DISTINCT FROM away_team)
             THEN 'copy_mismatch' END], lambda x: x IS NOT NULL) AS reasons FROM j)
SELECT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
       date_1, home_team_1, away_team_1, loaded_at, reasons, len(reasons) = 0 AS accepted FROM r"""


# ------------------------------------------------------ referential checks

def orphan_goal_rows(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Goal rows (repeats kept) whose match key has no result row."""
    return goals.join(_result_keys(results), MATCH_KEY, "left_anti").select(*GOAL_COLUMNS)


def orphan_goal_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orphan_goal_rows(t.goals, t.results)


ORPHAN_GOAL_ROWS_SQL = """
SELECT g.* FROM goalscorers g ANTI JOIN (SELECT DISTINCT date, home_team, away_team FROM match_results) k
  USING (date, home_team, away_team)"""


def unmapped_tournaments(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Tournament values with no exact lookup entry, their volume and a suggestion.

    The suggestion is the lookup entry equal after trimming and lower-casing.
    """
    def norm(c: str) -> Column:
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))

    volume = (results.groupBy("tournament", *MATCH_KEY).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("tournament").agg(F.sum("n").alias("result_rows"),
                                         F.count(F.lit(1)).alias("matches")))
    listed = competitions.where(F.col("tournament").isNotNull()).select("tournament").distinct()
    unmapped = volume.join(broadcast_if_small(listed), "tournament", "left_anti")
    suggestions = broadcast_if_small(listed.groupBy(norm("tournament").alias("_norm")).agg(
        F.min("tournament").alias("suggested")))
    return (unmapped.withColumn("_norm", norm("tournament"))
            .join(suggestions, "_norm", "left")
            .select("tournament", "result_rows", "matches", "suggested"))


def unmapped_tournaments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unmapped_tournaments(t.results, t.competitions)


UNMAPPED_TOURNAMENTS_SQL = r"""
WITH listed AS (SELECT DISTINCT tournament FROM tournament_competitions WHERE tournament IS NOT NULL),
vol AS (SELECT tournament, count(*) AS result_rows,
               count(DISTINCT (date, home_team, away_team)) AS matches
        FROM match_results GROUP BY tournament),
sug AS (SELECT lower(regexp_replace(tournament, '^\s+|\s+$', '', 'g')) AS norm,
               min(tournament) AS suggested FROM listed GROUP BY 1)
SELECT v.tournament, v.result_rows, v.matches, s.suggested
FROM vol v LEFT JOIN sug s ON lower(regexp_replace(v.tournament, '^\s+|\s+$', '', 'g')) = s.norm
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.tournament = v.tournament)"""


def score_goal_reconciliation(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Matches whose current score disagrees with the goals recorded per side."""
    def side(col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("team") == F.col(col), F.col("goals"))), F.lit(0))

    per_key = distinct_goals(goals).groupBy(*MATCH_KEY).agg(
        side("home_team").cast("bigint").alias("home_goals"),
        side("away_team").cast("bigint").alias("away_goals"))
    current = scored(current_results(results)).select(*MATCH_KEY, "home_score", "away_score")
    joined = current.join(per_key, MATCH_KEY, "inner")
    off = (F.col("home_goals") != F.col("home_score")) | (F.col("away_goals") != F.col("away_score"))
    missing = (F.col("home_goals") <= F.col("home_score")) & (F.col("away_goals") <= F.col("away_score"))
    return joined.where(off).withColumn(
        "status", F.when(missing, "goals_missing").otherwise("goals_excess"))


def score_goal_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return score_goal_reconciliation(t.results, t.goals)


SCORE_GOAL_RECONCILIATION_SQL = "WITH" + SCORED_RESULTS_SQL + "," + GOAL_RECORDS_SQL + """,
pk AS (SELECT date, home_team, away_team,
              CAST(coalesce(sum(CASE WHEN team = home_team THEN goals END), 0) AS BIGINT) AS home_goals,
              CAST(coalesce(sum(CASE WHEN team = away_team THEN goals END), 0) AS BIGINT) AS away_goals
       FROM goal_records GROUP BY ALL)
SELECT s.date, s.home_team, s.away_team, s.home_score, s.away_score, pk.home_goals, pk.away_goals,
       CASE WHEN pk.home_goals <= s.home_score AND pk.away_goals <= s.away_score
            THEN 'goals_missing' ELSE 'goals_excess' END AS status
FROM scored_results s JOIN pk USING (date, home_team, away_team)
WHERE pk.home_goals <> s.home_score OR pk.away_goals <> s.away_score"""


# ---------------------------------------------------------- deduplication

def goal_row_dedupe(goals: DataFrame) -> DataFrame:
    """One row per distinct goal row with its number of copies."""
    return goals.groupBy(*GOAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def goal_row_dedupe_job(spark: SparkSession, data_dir: str,
                        table: str = "goal_rows_deduplicated") -> DataFrame:
    return save_table(goal_row_dedupe(Tables(spark, data_dir).goals), table)


GOAL_ROW_DEDUPE_SQL = """
SELECT date, home_team, away_team, team, scorer, minute, own_goal, penalty, goals, expected_goals,
       loaded_at, count(*) AS copies
FROM goalscorers GROUP BY ALL"""


# ------------------------------------------------------------ feed latency

FEED_START = "2016-01-04"
LATE_HOURS = 168.0


def _delays(df: DataFrame, source: str, since: str) -> DataFrame:
    micros = F.unix_micros("loaded_at") - F.unix_date("date").cast("long") * F.lit(86_400_000_000)
    return df.where(F.col("date") >= F.lit(since).cast("date")).select(
        F.lit(source).alias("source"), F.year("date").alias("year"),
        (micros / F.lit(3_600_000_000.0)).alias("delay"))


def exact_lower_median(values: DataFrame, group: list[str], value: str, bucket_width: float = 1.0,
                       counts: dict[str, Column] | None = None) -> DataFrame:
    """Per group: row count and the smallest value with at least half the
    rows at or below it, without collecting or sorting whole groups.

    Pass one counts rows per group and ``bucket_width`` bucket (partial
    aggregation; the histogram is bounded by the value range, not by rows)
    and finds, with running totals over that small histogram, the bucket
    holding each group's median rank.  Pass two numbers only the rows of
    those buckets in value order (a range-partitioned sort, so even one huge
    bucket is spread over tasks) and picks the row at the remaining rank.

    ``counts`` names conditions whose rows pass one counts as well.
    """
    counts = counts or {}
    ensure_checkpoint_dir(values.sparkSession)
    bucketed = values.withColumn("_bucket", F.floor(F.col(value) / F.lit(bucket_width)))
    hist = bucketed.groupBy(*group, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(rows).alias(name) for name, rows in counts.items()]
    ).checkpoint(eager=True)
    in_group = Window.partitionBy(*group)
    running = hist.withColumns({
        **{name: F.sum(name).over(in_group) for name in counts},
        "_total": F.sum("_n").over(in_group),
        "_upto": F.sum("_n").over(in_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))})
    target = running.withColumn("_rank", F.ceil(F.col("_total") / 2)).where(
        (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))
    ).select(*group, "_bucket", "_total", *counts, (F.col("_rank") - (F.col("_upto") - F.col("_n"))).alias("_k"))
    candidates = bucketed.join(broadcast_if_small(target), [*group, "_bucket"], "inner")
    numbered = sequential_ids(candidates, [*group, value], "_pos")
    first = numbered.groupBy(*group).agg(F.min("_pos").alias("_first"))
    picked = numbered.join(first, group).where(F.col("_pos") - F.col("_first") + 1 == F.col("_k"))
    return picked.select(*group, F.col("_total").alias("records"), F.col(value).alias("median"), *counts)


def feed_latency_by_year(goals: DataFrame, results: DataFrame, since: str = FEED_START,
                         late_hours: float = LATE_HOURS) -> DataFrame:
    """Arrival delay of goal and result records after their match day.

    Per source table and match year: records, the exact lower median delay
    in hours (see :func:`exact_lower_median`) and the share arriving more
    than ``late_hours`` after the start of the match day.
    """
    delays = _delays(goals, "goalscorers", since).unionByName(_delays(results, "match_results", since))
    medians = exact_lower_median(delays, ["source", "year"], "delay", counts={"late": F.col("delay") > late_hours})
    return medians.select("source", "year", "records", F.col("median").alias("median_delay_hours"),
                          (F.col("late") / F.col("records")).alias("late_share"))


def feed_latency_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feed_latency_by_year(t.goals, t.results)


FEED_LATENCY_BY_YEAR_SQL = """
WITH d AS (
  SELECT 'goalscorers' AS source, year(date) AS year,
         (epoch_us(loaded_at) - (date - DATE '1970-01-01') * 86400000000) / 3600000000.0 AS delay
  FROM goalscorers WHERE date >= DATE '2016-01-04'
  UNION ALL
  SELECT 'match_results', year(date),
         (epoch_us(loaded_at) - (date - DATE '1970-01-01') * 86400000000) / 3600000000.0
  FROM match_results WHERE date >= DATE '2016-01-04')
SELECT source, CAST(year AS INTEGER) AS year, count(*) AS records,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY delay) AS median_delay_hours,
       count_if(delay > 168) / count(*) AS late_share
FROM d GROUP BY 1, 2"""
