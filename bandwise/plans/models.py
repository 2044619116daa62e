"""Predictive models over match results: outcome probabilities and goal rates.

Features come from window aggregates over each team's earlier matches
(range frames that end the day before, so nothing of the predicted day or
later leaks in); the outcome model is Spark ML's multinomial logistic
regression, whose gradient is aggregated across executors.  The goal-rate
model fits per-team attack and defence factors by alternating
multiplicative updates, each a join of the pairs of teams that met with the
rate table and an aggregate, so it scales with both matches and teams.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.operators.sizing import broadcast_vector
from bandwise.operators.softmax import fit_softmax, softmax
from bandwise.plans.football import MATCH_KEY, appearances, current_results, current_scores, points_expr, scored
from bandwise.plans.scorers import lead_steps
from bandwise.session import ensure_checkpoint_dir
from bandwise.sources.tables import Tables

PREDICT_FROM = "2016-01-01"
OUTCOMES = ["home", "draw", "away"]
# Pseudo-matches of league-average form given to every team, so that teams
# with few earlier matches get moderate features.
FORM_PRIOR_MATCHES = 3.0
LEAGUE_POINTS_PER_MATCH = 1.35


def _date_before(cutoff: str) -> Column:
    return F.col("date") < F.lit(cutoff).cast("date")


def prior_form(matches: DataFrame) -> DataFrame:
    """Per (match, side): form from the side's matches on earlier days.

    ``ppg`` points per match and ``gd`` goal difference per match over all
    earlier matches, ``recent_ppg`` over the previous two years, each
    shrunk toward league average by a few pseudo-matches, and ``played``.
    Appearances are first summed per side and day, so the range windows run
    over a side's distinct match days, a number the calendar bounds however
    many matches the side has.
    """
    apps = appearances(matches).withColumns({"points": points_expr(), "day": F.unix_date("date")})
    per_day = apps.groupBy("team", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("points").alias("pts"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("gd_sum"))
    team = Window.partitionBy("team").orderBy("day")
    before = team.rangeBetween(Window.unboundedPreceding, -1)
    recent = team.rangeBetween(-730, -1)
    k = FORM_PRIOR_MATCHES

    def total(c: str, frame) -> Column:
        return F.coalesce(F.sum(c).over(frame), F.lit(0))

    form = per_day.select(
        "team", "day", total("n", before).alias("played"),
        ((total("pts", before) + k * LEAGUE_POINTS_PER_MATCH) / (total("n", before) + k)).alias("ppg"),
        (total("gd_sum", before) / (total("n", before) + k)).alias("gd"),
        ((total("pts", recent) + k * LEAGUE_POINTS_PER_MATCH) / (total("n", recent) + k))
        .alias("recent_ppg"))
    return apps.select(*MATCH_KEY, "team", "is_home", "day").join(form, ["team", "day"]).drop("day")


FEATURES = ["neutral_venue", "ppg_diff", "gd_diff", "recent_ppg_diff", "home_log_played",
            "away_log_played"]


def outcome_features(current: DataFrame) -> DataFrame:
    """Scored matches with outcome label and form-difference features."""
    matches = scored(current)
    form = prior_form(matches)
    home = form.where("is_home").select(*MATCH_KEY, *[F.col(c).alias(f"h_{c}") for c in
                                                      ["played", "ppg", "gd", "recent_ppg"]])
    away = form.where(~F.col("is_home")).select(*MATCH_KEY, *[F.col(c).alias(f"a_{c}") for c in
                                                             ["played", "ppg", "gd", "recent_ppg"]])
    label = (F.when(F.col("home_score") > F.col("away_score"), 0.0)
             .when(F.col("home_score") == F.col("away_score"), 1.0).otherwise(2.0))
    return matches.join(home, MATCH_KEY).join(away, MATCH_KEY).select(
        *MATCH_KEY, label.alias("label"),
        F.coalesce(F.col("neutral").cast("double"), F.lit(0.0)).alias("neutral_venue"),
        (F.col("h_ppg") - F.col("a_ppg")).alias("ppg_diff"),
        (F.col("h_gd") - F.col("a_gd")).alias("gd_diff"),
        (F.col("h_recent_ppg") - F.col("a_recent_ppg")).alias("recent_ppg_diff"),
        F.log1p("h_played").alias("home_log_played"), F.log1p("a_played").alias("away_log_played"))


MAX_ITERATIONS = 1000


def match_outcome_model(results: DataFrame, predict_from: str = PREDICT_FROM) -> DataFrame:
    """Home win, draw and away win probabilities for matches from ``predict_from`` on.

    Trained on scored matches before that date with multinomial logistic
    regression; every feature of a match uses only earlier days' matches.
    """
    ensure_checkpoint_dir(results.sparkSession)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        outcome_features(current_results(results, "neutral"))).checkpoint(eager=True)
    train = data.where(_date_before(predict_from))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=MAX_ITERATIONS).fit(train)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the outcome model did not converge in {MAX_ITERATIONS} iterations")
    scored_rows = model.transform(data.where(~_date_before(predict_from)))
    probs = vector_to_array("probability")
    best = F.array_position(F.array(*[probs[i] for i in range(3)]),
                            F.array_max(F.array(*[probs[i] for i in range(3)])))
    return scored_rows.select(
        *MATCH_KEY, probs[0].alias("p_home"), probs[1].alias("p_draw"), probs[2].alias("p_away"),
        F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), best.cast("int")).alias("predicted"))


def match_outcome_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_outcome_model(Tables(spark, data_dir).results)


# ------------------------------------------------------------ in-play odds

# Leads beyond this count as this.
LARGEST_LEAD = 3
# Matches without a goal difference given to every side.
STRENGTH_PRIOR_MATCHES = 5.0


def known_strength(matches: DataFrame, known_until: str) -> DataFrame:
    """Goal difference per match of each side before each of its match days.

    Only matches before ``known_until`` count, so the strength of a side stands
    still from then on. Sums per day keep the window within the calendar.
    """
    known = _date_before(known_until)
    per_day = appearances(matches).groupBy("team", "date").agg(
        F.count_if(known).alias("n"),
        F.sum(F.when(known, F.col("goals_for") - F.col("goals_against")).otherwise(0)).alias("difference"))
    before = Window.partitionBy("team").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    total = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "difference")}
    return per_day.select("team", "date", (total["difference"] / (total["n"] + STRENGTH_PRIOR_MATCHES)).alias("strength"))


def clipped_lead() -> Column:
    return F.greatest(F.least("lead", F.lit(LARGEST_LEAD)), F.lit(-LARGEST_LEAD))


def in_play_features(advantage: str = "advantage") -> list[Column]:
    """Each lead with its own course over the time left, and what the sides' strength and the venue add."""
    left = F.greatest(F.lit(90) - F.col("minute"), F.lit(0)) / F.lit(90.0)
    lead = clipped_lead()
    at_home = F.when(F.col("neutral"), 0.0).otherwise(1.0)
    parts = [F.when(lead == n, 1.0).otherwise(0.0) for n in range(-LARGEST_LEAD, LARGEST_LEAD + 1)]
    return [part * time for part in parts for time in (F.lit(1.0), left, F.sqrt(left))] \
        + [F.col(advantage) * left, F.col(advantage) * F.sqrt(left), at_home * left]


def in_play_odds(goals: DataFrame, results: DataFrame, predict_from: str = PREDICT_FROM) -> DataFrame:
    """Home win, draw and away win probabilities at kick-off and after every minute with a goal record.

    Covers matches from ``predict_from`` on whose recorded goals add up to the
    score. Learnt by multinomial logistic regression from such matches before
    that date, which have to include all three outcomes; nothing later is used
    but the match's own goals so far.
    """
    ensure_checkpoint_dir(results.sparkSession)
    current = scored(current_results(results, "neutral")).select(*MATCH_KEY, "home_score", "away_score", "neutral").checkpoint()
    strength = known_strength(current, predict_from).checkpoint()
    matches = current.join(strength.toDF("home_team", "date", "home_strength"), ["home_team", "date"]) \
        .join(strength.toDF("away_team", "date", "away_strength"), ["away_team", "date"]) \
        .select(*current.columns, (F.col("home_strength") - F.col("away_strength")).alias("advantage"))
    stands = F.array_compact(F.array(
        F.when(F.col("first"), F.struct(F.lit(0).alias("minute"), F.lit(0).alias("lead"))),
        F.when(F.col("minute").isNotNull(), F.struct("minute", F.col("lead").cast("int").alias("lead")))))
    margin = F.col("home_score") - F.col("away_score")
    states = lead_steps(goals, matches).select(
        *MATCH_KEY, "neutral", "advantage", F.when(margin > 0, 0).when(margin == 0, 1).otherwise(2).alias("label"),
        F.inline(stands)).checkpoint()
    features = in_play_features()
    known = states.where(_date_before(predict_from)).select(
        "minute", clipped_lead().alias("lead"), F.coalesce("neutral", F.lit(False)).alias("neutral"), F.col("advantage").alias("along"), "label")
    weights = fit_softmax(known, ["minute", "lead", "neutral"], in_play_features("along"), len(OUTCOMES), penalty=1e-4)
    home, draw, away = softmax(features, weights)
    return states.where(~_date_before(predict_from)).select(
        *MATCH_KEY, "minute", "lead", home.alias("p_home"), draw.alias("p_draw"), away.alias("p_away"))


def in_play_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return in_play_odds(t.goals, t.results)


# ----------------------------------------------------------- goal rates

FIT_FROM, FIT_UNTIL = "1990-01-01", "2016-01-01"
# Pseudo-goals at league rate added to every team's totals.
RATE_PRIOR_GOALS = 5.0
# Fitting ends when no factor changes by more than this, and fails after so many passes.
RATE_TOLERANCE, RATE_PASSES = 1e-4, 500


def fit_goal_rates(matches: DataFrame, passes: int = RATE_PASSES,
                   prior: float = RATE_PRIOR_GOALS, tolerance: float = RATE_TOLERANCE) -> tuple[DataFrame, float, float]:
    """Attack and defence factors per team and league home and away rates.

    Expected goals of a side = league rate (home or away) x its attack x the
    opponent's defence.  Each pass re-fits every attack factor with the
    defences fixed, then every defence with the attacks fixed (the
    closed-form Poisson maximum-likelihood step), shrunk toward 1 by
    ``prior`` pseudo-goals, until no factor changes by more than ``tolerance``.
    Attacks and defences have equal sums in the solution. Goals alone do not tell
    these sums apart, so each pass sets them equal instead of drifting there.
    """
    rates = matches.agg(F.avg("home_score"), F.avg("away_score")).first()
    # With no fitting matches the factors stay 1 and the rates fall back to 1.
    home_rate, away_rate = float(rates[0] or 1.0), float(rates[1] or 1.0)
    at_home, away = F.count_if("is_home"), F.count_if(~F.col("is_home"))
    pairs = appearances(matches).groupBy("team", "opponent").agg(
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
        (at_home * home_rate + away * away_rate).alias("base_for"),
        (at_home * away_rate + away * home_rate).alias("base_against")).repartition("team").persist()
    factors = pairs.groupBy("team").agg(
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
        F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence")).checkpoint(eager=True)
    teams = factors.count()

    def refitted(factor: str, goals: str, base: str, other: str) -> DataFrame:
        """``factors`` with one factor fitted anew to the ``other`` of the opponents, and the one before as ``old_``."""
        opponents = broadcast_vector(factors.select(F.col("team").alias("opponent"), F.col(other).alias("theirs")), teams)
        expected = pairs.join(opponents, "opponent").groupBy("team").agg(F.sum(F.col(base) * F.col("theirs")).alias("expected"))
        return factors.withColumn(f"old_{factor}", F.col(factor)).join(expected, "team") \
            .withColumn(factor, (F.col(goals) + prior) / (F.col("expected") + prior)).drop("expected").checkpoint(eager=True)

    for _ in range(passes):
        factors = refitted("attack", "goals_for", "base_for", "defence")
        factors = refitted("defence", "goals_against", "base_against", "attack")
        attacks, defences = factors.select(F.sum("attack"), F.sum("defence")).first()
        balance = math.sqrt(defences / attacks) if attacks else 1.0
        factors = factors.withColumns({"attack": F.col("attack") * balance, "defence": F.col("defence") / balance})
        change = factors.select(F.max(F.greatest(
            F.abs(F.col("attack") - F.col("old_attack")), F.abs(F.col("defence") - F.col("old_defence"))))).first()[0]
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"goal rates still change after {passes} passes")
    pairs.unpersist()
    return factors.select("team", "attack", "defence"), home_rate, away_rate


def team_goal_rate_model(results: DataFrame, fit_from: str = FIT_FROM, fit_until: str = FIT_UNTIL,
                         predict_from: str = PREDICT_FROM) -> DataFrame:
    """Expected home and away goals for every scored match from ``predict_from`` on.

    Rates are fitted on scored matches in ``[fit_from, fit_until)`` only; a
    team unseen there gets neutral factors of 1.
    """
    matches = current_scores(results)
    fit = matches.where(~_date_before(fit_from) & _date_before(fit_until))
    factors, home_rate, away_rate = fit_goal_rates(fit)
    later = matches.where(~_date_before(predict_from)).select(*MATCH_KEY)
    home = factors.select(F.col("team").alias("home_team"), F.col("attack").alias("ha"),
                          F.col("defence").alias("hd"))
    away = factors.select(F.col("team").alias("away_team"), F.col("attack").alias("aa"),
                          F.col("defence").alias("ad"))
    joined = later.join(home, "home_team", "left").join(away, "away_team", "left")
    one = F.lit(1.0)
    return joined.select(
        *MATCH_KEY,
        (F.lit(home_rate) * F.coalesce("ha", one) * F.coalesce("ad", one)).alias("exp_home_goals"),
        (F.lit(away_rate) * F.coalesce("aa", one) * F.coalesce("hd", one)).alias("exp_away_goals"))


def team_goal_rate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_goal_rate_model(Tables(spark, data_dir).results)
