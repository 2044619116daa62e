import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from bandwise.operators.softmax import fit_softmax, softmax
from bandwise.plans import models
from bandwise.plans.football import GOAL_RECORDS_SQL, SCORED_RESULTS_SQL, current_results, scored
from bandwise.sources.tables import Tables
from tests.helpers import duck_rows

SCORED = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY date, home_team, away_team
        ORDER BY loaded_at DESC NULLS LAST, home_score DESC NULLS LAST, away_score DESC NULLS LAST,
                 tournament DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                 neutral DESC NULLS LAST, date_1 DESC NULLS LAST, home_team_1 DESC NULLS LAST,
                 away_team_1 DESC NULLS LAST) AS rn FROM match_results) WHERE rn = 1)
SELECT date, home_team, away_team, home_score, away_score FROM cur
WHERE home_score IS NOT NULL AND away_score IS NOT NULL"""


def _scored(data_dir):
    import datetime as dt
    rows, _ = duck_rows(data_dir, SCORED)
    cut = dt.date(2016, 1, 1)
    return [r for r in rows if r[0] < cut], {r[:3]: r for r in rows if r[0] >= cut}


def _outcome(h, a):
    return 0 if h > a else (1 if h == a else 2)


def test_outcome_model_beats_base_rates(spark, data_dir):
    train, later = _scored(data_dir)
    got = {(r["date"], r["home_team"], r["away_team"]): r
           for r in models.match_outcome_model_job(spark, data_dir).collect()}
    assert set(got) == set(later)
    freq = [sum(_outcome(r[3], r[4]) == k for r in train) / len(train) for k in range(3)]
    loss, base = 0.0, 0.0
    for key, (_, _, _, h, a) in later.items():
        row = got[key]
        p = [row["p_home"], row["p_draw"], row["p_away"]]
        assert min(p) >= 0 and abs(sum(p) - 1) < 1e-6
        assert row["predicted"] == models.OUTCOMES[p.index(max(p))]
        loss -= math.log(max(p[_outcome(h, a)], 1e-15))
        base -= math.log(freq[_outcome(h, a)])
    assert loss / len(later) < base / len(later)


IN_PLAY = "WITH" + SCORED_RESULTS_SQL + "," + GOAL_RECORDS_SQL + """,
r AS (SELECT date, home_team, away_team, minute,
             CASE WHEN team = home_team THEN coalesce(goals, 0) ELSE 0 END AS h,
             CASE WHEN team = away_team THEN coalesce(goals, 0) ELSE 0 END AS a
      FROM goal_records WHERE minute BETWEEN 1 AND 120),
ok AS (SELECT s.date, s.home_team, s.away_team, s.home_score, s.away_score
       FROM scored_results s LEFT JOIN r USING (date, home_team, away_team) GROUP BY ALL
       HAVING coalesce(sum(r.h), 0) = s.home_score AND coalesce(sum(r.a), 0) = s.away_score),
m AS (SELECT date, home_team, away_team, 0 AS minute FROM ok
      UNION SELECT date, home_team, away_team, minute FROM r SEMI JOIN ok USING (date, home_team, away_team))
SELECT m.date, m.home_team, m.away_team, m.minute, CAST(coalesce(sum(r.h - r.a), 0) AS INTEGER) AS lead,
       ok.home_score, ok.away_score
FROM m JOIN ok USING (date, home_team, away_team)
LEFT JOIN r ON r.date = m.date AND r.home_team = m.home_team AND r.away_team = m.away_team AND r.minute <= m.minute
WHERE m.date >= DATE '2016-01-01' GROUP BY ALL"""


def test_in_play_odds_follow_the_goals(spark, data_dir):
    train, _ = _scored(data_dir)
    freq = [sum(_outcome(r[3], r[4]) == k for r in train) / len(train) for k in range(3)]
    expected = {r[:5]: _outcome(r[5], r[6]) for r in duck_rows(data_dir, IN_PLAY)[0]}
    got = {tuple(r)[:5]: tuple(r)[5:] for r in models.in_play_odds_job(spark, data_dir).collect()}
    assert set(got) == set(expected)
    assert all(min(p) >= 0 and abs(sum(p) - 1) < 1e-6 for p in got.values())
    loss = -sum(math.log(max(got[state][outcome], 1e-15)) for state, outcome in expected.items())
    assert loss <= -0.8 * sum(math.log(freq[outcome]) for outcome in expected.values())


def test_probabilities_are_fitted_in_few_passes(spark):
    """Features that nearly repeat each other cost a gradient method hundreds of passes."""
    rows = spark.range(4000).select((F.floor(F.rand(1) * 8) / 8).alias("a"), F.rand(2).alias("along"), F.rand(3).alias("c")).selectExpr(
        "a", "along", "CASE WHEN a + along > 1.2 + c / 4 THEN 0 WHEN along > c THEN 1 ELSE 2 END AS label").persist()
    features = [F.col("a"), F.sqrt("a"), F.lit(1.0), F.col("along"), F.col("along") * F.col("a")]
    fitted = softmax(features, fit_softmax(rows, ["a"], features, 3, penalty=1e-4, passes=15))
    data = rows.withColumn("features", array_to_vector(F.array(*features)))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=1000, tol=1e-12).fit(data)
    assert model.summary.totalIterations > 15
    for got in model.transform(data).select(vector_to_array("probability"), *fitted).collect():
        assert list(got[1:]) == pytest.approx(got[0], abs=1e-3) and sum(got[1:]) == pytest.approx(1)


def _deviance(y, mu):
    return 2 * ((y * math.log(y / mu) if y > 0 else 0.0) - (y - mu))


def test_goal_rate_model_beats_constant_rates(spark, data_dir):
    import datetime as dt
    train, later = _scored(data_dir)
    fit = [r for r in train if r[0] >= dt.date(1990, 1, 1)]
    home_rate = sum(r[3] for r in fit) / len(fit)
    away_rate = sum(r[4] for r in fit) / len(fit)
    got = {(r["date"], r["home_team"], r["away_team"]): r
           for r in models.team_goal_rate_model_job(spark, data_dir).collect()}
    assert set(got) == set(later)
    model, base = 0.0, 0.0
    for key, (_, _, _, h, a) in later.items():
        row = got[key]
        assert row["exp_home_goals"] > 0 and row["exp_away_goals"] > 0
        model += _deviance(h, row["exp_home_goals"]) + _deviance(a, row["exp_away_goals"])
        base += _deviance(h, home_rate) + _deviance(a, away_rate)
    assert model < base


def test_goal_rates_settle_in_few_passes(spark, data_dir):
    matches = scored(current_results(Tables(spark, data_dir).results)).where("year(date) between 1990 and 2015")
    factors, _, _ = models.fit_goal_rates(matches, passes=12)
    attacks, defences = factors.selectExpr("sum(attack)", "sum(defence)").first()
    assert attacks > 0 and abs(attacks - defences) < 1e-6 * attacks


def test_goal_rates_need_only_the_scores(spark, data_dir):
    results = Tables(spark, data_dir).results
    narrow = results.select("date", "home_team", "away_team", "loaded_at", "home_score", "away_score")
    assert models.team_goal_rate_model(narrow).count() == models.team_goal_rate_model(results).count()


def test_current_records_can_leave_out_later_columns(spark, data_dir):
    results = Tables(spark, data_dir).results
    short = current_results(results, "neutral")
    assert "home_team_1" not in short.columns
    assert sorted(map(str, short.collect())) == sorted(map(str, current_results(results).select(*short.columns).collect()))
