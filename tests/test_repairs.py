"""Restarts, small groups, wide pivots and null keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bandwise.operators.sums import grouped_sums
from bandwise.plans import approx, revisions, segments
from bandwise.session import shared_root
from bandwise.sources.schemas import GOALSCORERS
from bandwise.sources.tables import Tables


def test_grouped_sums_keep_null_keys_and_all_null_groups(spark):
    df = spark.createDataFrame([(None, 1, 2.0), (None, 2, None), ("a", None, 1.0)], "k string, n int, x double")
    rows = {r["k"]: (r["total"], r["x"]) for r in grouped_sums(df, ["k"], {"n": "total", "x": "x"}).collect()}
    assert rows == {None: (3, 2.0), "a": (None, 1.0)}


def test_distinct_scorers_are_right_in_small_groups(spark):
    day = dt.date(2000, 1, 1)
    sizes = {f"c{i}": 5 + i % 16 for i in range(300)}
    goals = spark.createDataFrame(
        [(day, c, "b", c, f"{c}-{n}", 1) for c, size in sizes.items() for n in range(size)],
        "date date, home_team string, away_team string, team string, scorer string, minute int")
    for field in GOALSCORERS.fields:
        if field.name not in goals.columns:
            goals = goals.withColumn(field.name, F.lit(None).cast(field.dataType))
    matches = goals.select("date", "home_team", "away_team", F.col("home_team").alias("competition"),
                           F.lit(2000).alias("decade")).distinct()
    found = approx.approx_distinct_scorers(goals.select(*GOALSCORERS.fieldNames()), matches).collect()
    assert {r["competition"]: r["distinct_scorers"] for r in found} == sizes


def test_pivot_takes_any_number_of_labels(spark):
    labels = [f"{i}-{i + 1}" for i in range(1001)]
    table = spark.createDataFrame([(x,) for x in labels], "segment string")
    report = table.select(F.lit("c").alias("Competition"), F.lit(1990).alias("Decade"),
                          F.col("segment").alias("Segment"), F.lit(2).alias("Total Goals"))
    assert segments.segment_labels(table) == sorted(labels)
    row = segments.segment_report_pivot(report, segments.segment_labels(table)).first()
    assert len(row) == 1003 and set(row[2:]) == {2}


def test_pivot_agrees_with_the_report(spark, data_dir):
    report = segments.goal_segment_report_job(spark, data_dir).collect()
    pivot = {(r["Competition"], r["Decade"]): r.asDict() for r in
             segments.segment_report_pivot_job(spark, data_dir).collect()}
    totals = {}
    for r in report:
        key = (r["Competition"], r["Decade"], str(r["Segment"]) if r["Segment"] is not None else "null")
        if r["Total Goals"] is not None:
            totals[key] = totals.get(key, 0) + r["Total Goals"]
    assert totals == {(*k, label): n for k, row in pivot.items() for label, n in row.items()
                      if label not in ("Competition", "Decade") and n is not None}


def test_unlisted_competitions_have_a_rate(spark, mid_data_dir):
    rows = segments.goal_segment_report_job(spark, mid_data_dir).where("Competition is null").collect()
    assert rows and all(r["Expected number of Goals"] is not None for r in rows if r["Total Goals"] is not None)


def test_shared_root_does_not_depend_on_the_session(spark):
    assert shared_root(spark) == (spark.conf.get("spark.checkpoint.dir", None) or
                                  spark.conf.get("spark.sql.warehouse.dir"))


def test_report_revisions_read_each_feed_once(spark, data_dir):
    t = Tables(spark, data_dir)
    found = revisions.segment_report_revisions(t.goals, t.results, t.competitions, t.segments)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "loaded_at" in line for line in plan.splitlines()) == 2
