"""Segment totals kept current by applying what each delivery changes.

A delivery brings new goal records and new or corrected results. New goals are
added under the tournament of their match. Where a correction changes the
tournament of a match, its earlier goals are taken from the old tournament and added
to the new one. Nothing else is read again: the goals and tournaments of
matches that a delivery does not mention stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.columns import decade_of
from bandwise.operators.range_join import range_join
from bandwise.operators.sizing import broadcast_if_small
from bandwise.plans.football import (GOAL_RECORDS_SQL, MATCH_KEY, SEGMENT_BOUNDS_SQL, competition_lookup,
                                     current_results, distinct_goals, segment_dimension)
from bandwise.session import fresh_shared_path
from bandwise.sources.tables import Tables

KEY = "date date, home_team string, away_team string"
STORED = {
    "goals": f"{KEY}, minute int, goals long, records long, delivery string",
    "tournaments": f"{KEY}, tournament string, loaded_at timestamp, delivery string",
}
TOTALS = "competition string, decade int, segment string, total_goals long, records long"
GROUP = ["competition", "decade", "segment"]


def _append(df: DataFrame, store: str, name: str, delivery: str, buckets: int) -> DataFrame:
    """Add rows to a stored table cut into buckets by match key, and return the table.

    Joins by match key read the buckets where they are, so only the rows of
    a delivery are shuffled, however much is stored.
    """
    table = f"{store.rstrip('/').rsplit('/', 1)[-1]}_{name}".replace("-", "_")
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({STORED[name]}) USING parquet PARTITIONED BY (delivery) "
              f"CLUSTERED BY ({', '.join(MATCH_KEY)}) INTO {buckets} BUCKETS LOCATION '{store}/{name}'")
    columns = [field.split()[0] for field in STORED[name].split(", ")]
    df.withColumn("delivery", F.lit(delivery)).select(*columns).write.insertInto(table)
    return spark.table(table)


def apply_delivery(spark: SparkSession, store: str, earlier: Sequence[str], delivery: str, goals: DataFrame,
                   results: DataFrame, competitions: DataFrame, segments: DataFrame, buckets: int) -> DataFrame:
    """Store the totals as they stand after ``delivery`` and return them.

    ``earlier`` names the deliveries applied before, in order; all their
    records were loaded earlier. One that was interrupted is applied again under
    another name. ``buckets`` is the same for all deliveries of a store.
    """
    new, past = F.col("delivery") == delivery, F.col("delivery").isin(list(earlier))
    scored = distinct_goals(goals).repartition(buckets, *MATCH_KEY).groupBy(*MATCH_KEY, "minute").agg(
        F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"), F.count("*").alias("records"))
    stored = _append(scored, store, "goals", delivery, buckets)
    tournaments = _append(current_results(results, "tournament"), store, "tournaments", delivery, buckets)
    now = tournaments.where(new).select(*MATCH_KEY, F.col("tournament").alias("now"), F.lit(True).alias("named"))
    touched = now.select(*MATCH_KEY).union(stored.where(new).select(*MATCH_KEY)).distinct()
    old = tournaments.where(past).join(touched.hint("shuffle_hash"), MATCH_KEY, "left_semi") \
        .groupBy(*MATCH_KEY).agg(F.max_by("tournament", "loaded_at").alias("old"))
    matches = touched.join(old, MATCH_KEY, "left").join(now, MATCH_KEY, "left") \
        .select(*MATCH_KEY, "old", F.when(F.col("named"), F.col("now")).otherwise(F.col("old")).alias("now")) \
        .where("old is not null or now is not null")

    def change(tournament: str, sign: int) -> Column:
        return F.struct(F.col(tournament).alias("tournament"), F.lit(sign).alias("sign"))

    moved = ~F.col("old").eqNullSafe(F.col("now"))
    changes = stored.where(new | past).join(matches.hint("shuffle_hash"), MATCH_KEY).where(new | moved).select(
        "date", "minute", "goals", "records",
        F.inline(F.when(new, F.array(change("now", 1))).otherwise(F.array(change("now", 1), change("old", -1))))) \
        .where("tournament is not null").groupBy("tournament", decade_of("date").alias("decade"), "minute") \
        .agg(F.sum(F.col("sign") * F.col("goals")).alias("goals"), F.sum(F.col("sign") * F.col("records")).alias("records")) \
        .join(broadcast_if_small(competition_lookup(competitions)), "tournament")
    covered = range_join(changes, segment_dimension(segments), "minute", "lower_bound", "upper_bound")
    totals = covered.select(*GROUP, F.col("goals").alias("total_goals"), "records")
    if earlier:
        totals = totals.union(spark.read.schema(TOTALS).parquet(f"{store}/totals/{earlier[-1]}"))
    totals.groupBy(*GROUP).agg(F.sum("total_goals").alias("total_goals"), F.sum("records").alias("records")) \
        .where("records > 0").write.parquet(f"{store}/totals/{delivery}")
    return spark.read.schema(TOTALS).parquet(f"{store}/totals/{delivery}")


def segment_report_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment totals after each yearly delivery of both feeds."""
    t = Tables(spark, data_dir)
    year = F.year("loaded_at")
    years = [row[0] for row in t.goals.select(year).union(t.results.select(year)).distinct().collect()]
    store, applied, reports = fresh_shared_path(spark, "segment-totals"), [], []
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for delivery in sorted(years):
        totals = apply_delivery(spark, store, applied, str(delivery), t.goals.where(year == delivery),
                                t.results.where(year == delivery), t.competitions, t.segments, buckets)
        applied.append(str(delivery))
        reports.append(totals.select(F.lit(delivery).alias("batch_year"), *GROUP, "total_goals"))
    if not reports:
        return spark.createDataFrame([], "batch_year int, " + TOTALS).drop("records")
    combined = reports[0]
    for report in reports[1:]:
        combined = combined.unionByName(report)
    return combined


SEGMENT_REPORT_INCREMENTAL_SQL = "WITH" + SEGMENT_BOUNDS_SQL + "," + GOAL_RECORDS_SQL + """,
batches AS (SELECT DISTINCT year(loaded_at) AS batch_year FROM (
  SELECT loaded_at FROM goalscorers UNION ALL SELECT loaded_at FROM match_results)),
current AS (SELECT batch_year, m.*, row_number() OVER (
    PARTITION BY batch_year, date, home_team, away_team
    ORDER BY loaded_at DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST, tournament DESC NULLS LAST) AS n
  FROM match_results m JOIN batches ON year(m.loaded_at) <= batch_year),
listed AS (SELECT DISTINCT tournament, competition FROM tournament_competitions)
SELECT CAST(c.batch_year AS INTEGER) AS batch_year, l.competition,
       CAST(year(g.date) - year(g.date) % 10 AS INTEGER) AS decade, b.segment,
       CAST(coalesce(sum(g.goals), 0) AS BIGINT) AS total_goals
FROM goal_records g
JOIN current c ON c.n = 1 AND year(g.loaded_at) <= c.batch_year AND c.date = g.date
              AND c.home_team = g.home_team AND c.away_team = g.away_team
JOIN listed l ON l.tournament = c.tournament
JOIN bounds b ON g.minute >= b.lower_bound AND g.minute < b.upper_bound GROUP BY ALL"""
