"""Title lineage, circles, name variants, incremental totals, intervals and sketches against plain versions."""

import datetime as dt
import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from bandwise.plans import chances, incremental, names, summaries, titles
from bandwise.plans.football import current_results, scored
from bandwise.sources.schemas import GOALSCORERS, MATCH_RESULTS
from bandwise.sources.tables import Tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (titles.winning_circles_job, titles.WINNING_CIRCLES_SQL),
    (names.scorer_name_variants_job, names.SCORER_NAME_VARIANTS_SQL),
    (incremental.segment_report_incremental_job, incremental.SEGMENT_REPORT_INCREMENTAL_SQL)])
def test_reports_match_their_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def plain_lineage(matches):
    reigns = []
    for date, home, away, ours, theirs in sorted(matches):
        winner = home if ours > theirs else away if theirs > ours else None
        if home == away:
            continue
        if not reigns or (reigns[-1][0] in (home, away) and winner not in (None, reigns[-1][0])):
            if winner:
                if reigns:
                    reigns[-1][5] = date
                reigns.append([winner, date, home, away, 0, None])
        elif reigns[-1][0] in (home, away):
            reigns[-1][4] += 1
    return [(i, *reign) for i, reign in enumerate(reigns, 1)]


def test_lineage_equals_a_plain_loop(spark, data_dir, monkeypatch):
    monkeypatch.setattr(titles, "BLOCK", 3)  # so that most defeats lie in a later block
    results = Tables(spark, data_dir).results
    rows = scored(current_results(results)).select("date", "home_team", "away_team", "home_score", "away_score").collect()
    expected = plain_lineage([tuple(row) for row in rows])
    assert [tuple(r) for r in titles.title_lineage(results).orderBy("reign").collect()] == expected
    assert len(expected) > 20


def made_up_results(spark, rows):
    """Results made up for these tests: (day, home, away, home score, away score)."""
    loaded = dt.datetime(2020, 1, 1)
    full = [{"date": dt.date(1990 + day // 300, 1, 1) + dt.timedelta(day % 300), "home_team": h, "away_team": a,
             "home_score": x, "away_score": y, "neutral": False, "loaded_at": loaded} for day, h, a, x, y in rows]
    return spark.createDataFrame([[r.get(f.name) for f in MATCH_RESULTS.fields] for r in full], MATCH_RESULTS)


def test_lineage_without_a_winner(spark):
    assert titles.title_lineage(made_up_results(spark, [(1, "A", "B", 1, 1), (2, "A", "A", 2, 1)])).count() == 0
    found = titles.title_lineage(made_up_results(spark, [(1, "A", "B", 2, 1), (2, "C", "A", 0, 0)])).collect()
    assert [(r.reign, r.holder, r.defences, r.lost_on) for r in found] == [(1, "A", 1, None)]


def test_circles_are_counted_without_shuffling_ways_over_two_leads(spark, monkeypatch):
    monkeypatch.setattr(titles, "WAYS_AT_ONCE", 7)
    monkeypatch.setattr(titles, "SIDES_PER_BLOCK", 3)
    draw = random.Random(5)
    sides = [f"S{n}" for n in range(30)]
    rows = [(n, x, y, draw.randint(0, 2), draw.randint(0, 2)) for n, (x, y) in enumerate(itertools.combinations(sides, 2)) if n % 5]
    leads = {(x, y) if i > j else (y, x) for _, x, y, i, j in rows if i != j}
    expected = {a: sum((a, b) in leads and (b, c) in leads and (c, a) in leads for b in sides for c in sides) for a in sides}
    found = titles.winning_circles(made_up_results(spark, rows))
    assert {r.team: r.circles for r in found.collect()} == expected and sum(expected.values()) > 100
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join Inner" in line and " AND " in line]


def test_estimated_chances_beat_the_mean(spark, mid_data_dir):
    goals = Tables(spark, mid_data_dir).goals
    found = chances.expected_goals_backfill(goals)
    asked = goals.distinct().where("expected_goals is null or date >= '2016-01-01'")
    assert found.count() == asked.count() and found.drop("estimate").exceptAll(asked).isEmpty()
    assert found.where("estimate is null or estimate < 0.01 or estimate > 0.99").isEmpty()
    mean = goals.distinct().where("date < '2016-01-01'").agg(F.avg("expected_goals")).first()[0]
    own, plain = found.where("expected_goals is not null").agg(
        F.avg((F.col("estimate") - F.col("expected_goals")) ** 2),
        F.avg((F.lit(float(mean)) - F.col("expected_goals")) ** 2)).first()
    assert own <= 0.8 * plain
    nothing = chances.expected_goals_backfill(goals.where("date < '1950-01-01'").withColumn(
        "expected_goals", F.lit(None).cast(GOALSCORERS["expected_goals"].dataType)))
    assert nothing.where("estimate is null").isEmpty() and not nothing.isEmpty()


def test_intervals_cover_the_resampled_means(spark, data_dir):
    results = Tables(spark, data_dir).results
    found = summaries.home_advantage_intervals(results).collect()
    assert sorted(found) == sorted(summaries.home_advantage_intervals(results.repartition(5)).collect())
    matches = scored(current_results(results)).where("not neutral").toPandas()
    for row in found:
        years = matches["date"].map(lambda day: day.year - day.year % 10)
        goals = (matches["home_score"] - matches["away_score"])[years == row.decade].to_numpy()
        assert row.matches == len(goals) and row.advantage == pytest.approx(goals.mean())
        assert row.low <= row.advantage <= row.high
        if len(goals) >= 30:
            means = np.random.default_rng(1).choice(goals, (20_000, len(goals))).mean(axis=1)
            assert (means < row.low - 1e-9).mean() <= 0.04 and (means <= row.low + 1e-9).mean() >= 0.01
            assert (means > row.high + 1e-9).mean() <= 0.04 and (means >= row.high - 1e-9).mean() >= 0.01


def test_spans_are_estimated_within_five_percent(spark, mid_data_dir):
    found = summaries.stored_scorer_sketches_job(spark, mid_data_dir).collect()
    exact = duckdb.sql(f"""
        WITH s AS (SELECT DISTINCT year(date) AS y, team, scorer FROM '{mid_data_dir}/goalscorers.parquet'
                   WHERE scorer IS NOT NULL), y AS (SELECT DISTINCT y FROM s)
        SELECT a.y, b.y, count(DISTINCT (team, scorer)) FROM y a JOIN y b ON a.y <= b.y
        JOIN s ON s.y BETWEEN a.y AND b.y GROUP BY ALL""").fetchall()
    exact = {(a, b): n for a, b, n in exact}
    assert {(r.from_year, r.to_year) for r in found} == set(exact)
    assert all(abs(r.distinct_scorers / exact[r.from_year, r.to_year] - 1) <= 0.05 for r in found)


def test_stored_goals_are_not_shuffled_for_a_delivery(spark, tmp_path):
    day = dt.date(2020, 1, 1)
    goals = spark.createDataFrame([(day, "A", "B", 5, 1, 1)], "date date, home_team string, away_team string, minute int, goals long, records long")
    stored = incremental._append(goals, f"{tmp_path}/shuffle-test", "goals", "first", 8)
    stored = incremental._append(goals.withColumn("minute", F.lit(9)), f"{tmp_path}/shuffle-test", "goals", "second", 8)
    changed = spark.createDataFrame([(day, "A", "B")], "date date, home_team string, away_team string").hint("shuffle_hash")
    joined = stored.join(changed, ["date", "home_team", "away_team"])
    assert sorted(row.minute for row in joined.collect()) == [5, 9]
    plan = joined._jdf.queryExecution().sparkPlan().toString() + joined._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
