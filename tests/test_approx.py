from pyspark.sql import functions as F

from bandwise.plans import approx
from tests.helpers import duck_rows

GOAL_MATCH_PAIRS = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY date, home_team, away_team
        ORDER BY loaded_at DESC NULLS LAST, home_score DESC NULLS LAST, away_score DESC NULLS LAST,
                 tournament DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                 neutral DESC NULLS LAST, date_1 DESC NULLS LAST, home_team_1 DESC NULLS LAST,
                 away_team_1 DESC NULLS LAST) AS rn FROM match_results) WHERE rn = 1),
m AS (SELECT c.date, c.home_team, c.away_team, l.competition,
             CAST(year(c.date) - year(c.date) % 10 AS INTEGER) AS decade
      FROM cur c JOIN (SELECT DISTINCT tournament, competition FROM tournament_competitions) l
      USING (tournament)),
g AS (SELECT DISTINCT * FROM goalscorers)
"""


def test_distinct_scorers_within_five_percent(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_scorers_job(spark, data_dir).collect()}
    exact, _ = duck_rows(data_dir, GOAL_MATCH_PAIRS + """
        SELECT competition, decade, count(DISTINCT (team, scorer)) FROM g JOIN m USING (date, home_team, away_team)
        WHERE scorer IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for comp, decade, n in exact:
        assert abs(got[(comp, decade)] - n) <= 0.05 * n


def test_minute_quantiles_within_rank_error(spark, data_dir):
    got = {(r["competition"], r["decade"]): r for r in
           approx.approx_goal_minute_quantiles_job(spark, data_dir).collect()}
    values, _ = duck_rows(data_dir, GOAL_MATCH_PAIRS + """
        SELECT competition, decade, list(minute) FROM g JOIN m USING (date, home_team, away_team)
        WHERE minute BETWEEN 1 AND 120 GROUP BY ALL""")
    assert len(got) == len(values)
    for comp, decade, minutes in values:
        row, n = got[(comp, decade)], len(minutes)
        assert row["records"] == n
        for name, q in approx.QUANTILES.items():
            v = row[name]
            assert sum(m <= v for m in minutes) >= (q - 0.01) * n
            assert sum(m < v for m in minutes) <= (q + 0.01) * n


def test_top_scorers_support_and_error(spark, data_dir):
    got = {(r["team"], r["scorer"]): r["est_records"] for r in
           approx.approx_top_scorers_job(spark, data_dir).collect()}
    counts, _ = duck_rows(data_dir, """SELECT team, scorer, count(*) FROM goalscorers
        WHERE scorer IS NOT NULL AND own_goal IS NOT TRUE GROUP BY ALL""")
    total = sum(c for _, _, c in counts)
    true = {(t, s): c for t, s, c in counts}
    for key, c in true.items():
        if c >= 0.001 * total:
            assert key in got
    for key, est in got.items():
        assert true[key] >= 0.0005 * total
        assert abs(est - true[key]) <= 0.0005 * total


def test_generic_quantiles(spark):
    df = spark.range(1, 1001).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    rows = approx.approx_quantiles(df, ["g"], "v", {"p50": 0.5}).collect()
    assert {r["g"]: r["records"] for r in rows} == {0: 500, 1: 500}
    assert all(abs(r["p50"] - 500) <= 2 for r in rows)
