"""Answers from small summaries: resampled means from counts, distinct scorers from stored sketches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.columns import decade_of
from bandwise.plans.football import current_results, scored
from bandwise.session import fresh_shared_path
from bandwise.sources.tables import Tables

RESAMPLES = 20_000
#: Registers of a sketch, as a power of two: 16 KB, and a standard error under 1%.
SKETCH_BITS = 14


def _interval(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("difference")
    matches, differences = int(counts["n"].sum()), counts["difference"].to_numpy()
    mean = float(differences @ counts["n"]) / matches
    draw = np.random.default_rng(int(counts["decade"].iloc[0]))
    means = draw.multinomial(matches, counts["n"] / matches, RESAMPLES) @ differences / matches
    low, high = np.quantile(means, [0.025, 0.975])
    return pd.DataFrame({"decade": counts["decade"].iloc[:1], "matches": matches, "advantage": mean,
                         "low": min(low, mean), "high": max(high, mean)})


def home_advantage_intervals(results: DataFrame) -> DataFrame:
    """Mean goal difference of home sides per decade, with the 95% interval of its resamples.

    A resample depends only on how often it draws each goal difference. So
    the matches are counted by difference, and the counts are resampled: a
    few dozen numbers per decade, however many matches there are. The draws are
    seeded by the decade, so the same matches give the same interval.
    """
    home = scored(current_results(results)).where("not neutral")
    counts = home.groupBy(decade_of("date").alias("decade"), (F.col("home_score") - F.col("away_score"))
                          .alias("difference")).agg(F.count("*").alias("n"))
    return counts.groupBy("decade").applyInPandas(
        _interval, "decade int, matches long, advantage double, low double, high double")


def home_advantage_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_advantage_intervals(Tables(spark, data_dir).results)


def scorer_sketches(goals: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the year's scorers per ``year``; a scorer is a ``(team, scorer)`` pair."""
    return goals.where("scorer is not null").groupBy(F.year("date").alias("year")).agg(
        F.hll_sketch_agg(F.xxhash64("team", "scorer"), F.lit(SKETCH_BITS)).alias("scorers"))


def distinct_scorers_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct scorers of every span of years, from stored yearly sketches.

    Each year's sketch goes to every span that begins in it or before, and is
    merged with those before it, year after year.
    """
    years = F.lit(sorted(row["year"] for row in sketches.select("year").collect())).cast("array<int>")
    begins = F.explode(F.filter(years, lambda year: year <= F.col("year")))
    span = Window.partitionBy("from_year").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("scorers").over(span)
    return sketches.withColumn("from_year", begins).select(
        "from_year", F.col("year").alias("to_year"), F.hll_sketch_estimate(merged).cast("double").alias("distinct_scorers"))


def stored_scorer_sketches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_shared_path(spark, "scorer-sketches")
    scorer_sketches(Tables(spark, data_dir).goals).write.parquet(folder)
    return distinct_scorers_by_span(spark.read.parquet(folder))
